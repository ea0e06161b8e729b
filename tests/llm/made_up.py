"""Synthetic texts and DataFrames, including edge cases that tend to break operators."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus some that require quoting.
CLASHING_NAMES = [
    *(
        "carried",
        "result",
        "id",
        "key",
        "key_0",
        "size",
        "range",
        "rank",
        "tie",
        "_at",
        "_n",
    ),
    *(
        "term",
        "weight",
        "sample",
        "lines",
        "removed",
        "segments",
        "n_words",
        "unit",
        "copies",
    ),
    *("a.b", "back`tick"),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\n\x0b\x0c",
    "x",
    "12 345 ?!",
    "  two  spaces,\ta tab\r\nand a trailing space ",
    "no break em 　 wide\u0085 next\x1c sep",
    "Ünïcödé ΣΟΦΟΣ İß ǅ 日本語のテキスト 🙂🙃 é \x00 nul",
    "it's we'll THEY'RE a.b,c;d <|endoftext|> <s> <0x41>  <|endoftext|>",
]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghij"
) -> str:
    """Generate a text of random words that is unlikely to share n-grams with any other."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word insertions, deletions and substitutions to ``text``."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [generate_text(rng, 1)], [generate_text(rng, 1), words[pos]]]
        )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and every column in ``CLASHING_NAMES``."""
    ids, texts = list(zip(*rows)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(partitions))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Assert that the clashing columns passed through unchanged and return rows without them."""
    assert len(set(df.columns)) == len(df.columns)
    records = df.toArrow().to_pylist()
    assert all(
        record.pop(name) == name for record in records for name in CLASHING_NAMES
    )
    return records


def compute_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by merging sets."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
