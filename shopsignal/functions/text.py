"""Human-readable formatting of results for log and console output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsignal.functions.epoch import as_column


def format_template(template: str, *values: Column | str) -> Column:
    """Replace each ``{}`` in ``template`` with the next value, rendering nulls as ``null``."""
    prefix, *suffixes = template.split("{}")
    parts = [F.lit(prefix)]
    for value, suffix in zip(values, suffixes, strict=True):
        parts += [
            F.coalesce(as_column(value).cast("string"), F.lit("null")),
            F.lit(suffix),
        ]
    return F.concat(*parts)


def prefix_with_label(label: Column | str, text: Column | str) -> Column:
    """Prefix ``text`` with its output label, as ``label> text``."""
    return format_template("{}> {}", label, text)
