"""Command-line interface.

Each job is a subcommand named after its function. Path parameters become positional arguments and
keyword-only parameters become options, so the CLI and the function always share the same defaults.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from shopsignal import catalog
from shopsignal.plans.alerts.printing import TEXT_VIEWS
from shopsignal.sources.sinks import overwrite_table
from shopsignal.storage import join_path
from shopsignal.streaming.job import BatchHandler, LiveJob

# Help text for shared parameters. Job-specific parameters are documented in the job's docstring.
_PARAMETER_HELP = {
    "input_path": "the folder of input files",
    "output_path": "the folder to write to",
    "checkpoint_path": "where the job keeps its progress; use the same folder to resume",
    "job_name": ", ".join(TEXT_VIEWS),
    "delivery": "a name for this input; loading the same name again replaces it",
    "model_path": "where the trained model is saved and loaded",
    "top": "places per ranking",
    "window_seconds": "the length of a window",
    "slide_seconds": "the time between two windows",
    "within_seconds": "events match if they are less than this apart",
    "deadline_seconds": "the follow-up must come in less than this time",
    "delay_seconds": "how much event time to wait for records that are out of order",
    "time_zone": "the zone in which log times are written",
    "input_format": "text, or the format of a table with a line column",
    "fail_on_invalid": "stop at an invalid line instead of setting it aside",
    "snapshot_path": "start from this table, written by store-detector-snapshot",
    "train": "train and save the model, rather than use the saved one",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The master and other Spark settings come from ``spark-submit``."""
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("run")
    handler(SparkSession.builder.appName("shopsignal").getOrCreate(), **options)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``run``."""
    parser = argparse.ArgumentParser(
        prog="shopsignal", description="Web shop event analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(doc_source)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name.replace("_", "-"), help=summary, description=description
        )
        command.set_defaults(run=handler)
        return command

    for name, job in catalog.get_batch_jobs().items():
        _add_job_arguments(add_command(name, job, job), job)

    for name, job in catalog.get_streaming_jobs().items():
        command = add_command(name, job, partial(_run_streaming_job, job))
        _add_job_arguments(command, job)
        command.add_argument(
            "--until",
            choices=["stopped", "caught-up", "end-of-input"],
            default="stopped",
            help="keep running; stop after the files at hand; or also close all that is open",
        )
        command.add_argument(
            "--trigger-seconds", type=int, default=0, help="time between batches"
        )
        if view := TEXT_VIEWS.get(name.removeprefix("live_").replace("_", "-")):
            print_kwargs = {
                "action": "append_const",
                "const": view.print_all,
                "dest": "listeners",
            }
            command.add_argument(
                "--print", **print_kwargs, default=[], help="also print every result"
            )

    command = add_command("report", _run_report, _run_report)
    command.add_argument(
        "name", choices=catalog.reports(), metavar="name", help="%(choices)s"
    )
    command.add_argument("data_dir", help="the folder that holds the feeds")
    command.add_argument(
        "--output-path", help="where to write the table; default: print its start"
    )

    command = add_command("show", _show_results, _show_results)
    command.add_argument("results", choices=TEXT_VIEWS)
    command.add_argument(
        "output_path", help="the output path of a backfill or a live job"
    )
    mode_group = command.add_mutually_exclusive_group()
    mode_group.add_argument("--last", type=int, default=20, help="default: %(default)s")
    mode_group.add_argument(
        "--follow", action="store_true", help="print all results, old and new"
    )
    return parser


def _add_job_arguments(command: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        help_text = _PARAMETER_HELP.get(parameter.name, "")
        if parameter.kind is not parameter.KEYWORD_ONLY:
            command.add_argument(parameter.name, help=help_text)
            continue
        kwargs_by_type = {
            bool: {"action": argparse.BooleanOptionalAction},
            int: {"type": int},
        }
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            help=f"{help_text} (default: %(default)s)",
            **kwargs_by_type.get(parameter.annotation, {}),
        )


def _run_streaming_job(
    build_job: Callable[..., LiveJob],
    spark: SparkSession,
    until: str,
    trigger_seconds: int,
    listeners: Sequence[BatchHandler] = (),
    **options,
) -> None:
    job = build_job(spark, **options)
    job.listeners += listeners
    if until == "end-of-input":
        job.finish()
    elif until == "caught-up":
        job.catch_up()
    else:
        job.run(trigger_seconds)


def _run_report(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None
) -> None:
    """Run a report on a directory of feeds and save it under its name or print its first rows."""
    report_df = catalog.reports()[name](spark, data_dir)
    if output_path is None:
        report_df.show(truncate=False)
    else:
        overwrite_table(report_df, join_path(output_path, name))


def _show_results(
    spark: SparkSession, results: str, output_path: str, last: int, follow: bool
) -> None:
    """Print a job's latest reports, warnings or outcomes, prefixed with their labels."""
    if follow:
        TEXT_VIEWS[results].follow(spark, output_path).run(trigger_seconds=1)
    else:
        TEXT_VIEWS[results].show(spark, output_path, last)
