"""The command line: `python -m tillbook <job> <input folder> --output-dir <folder>`.

Every job is a command, and its keyword parameters are the command's options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillbook import jobs, streaming
from tillbook.errors import DataQualityError
from tillbook.session import build_session
from tillbook.sinks.output import Output

_OPTIONS = {
    "threshold": {"type": float, "help": "gross total from which a line is an anomaly"},
    "list_length": {"type": int, "help": "entries per list"},
    "strict": {
        "action": "store_true",
        "help": "fail on bad input instead of reporting it and going on",
    },
    "file_format": {
        "choices": ["parquet", "csv"],
        "help": "format of the report files",
    },
    "date_format": {
        "help": "pattern of the dates in the registry and promotion exports, such as dd.MM.yyyy"
    },
    "tolerance_cents": {
        "type": int,
        "help": "how far a price may be from the shelf price and still count as at it",
    },
    "false_discovery_rate": {
        "type": float,
        "help": "expected share of chance findings among those reported",
    },
    "months": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "a day in each reporting month",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day up to which membership is known",
    },
    "cutoff": {"type": date.fromisoformat, "help": "the first day to forecast"},
    "min_overlap_pct": {
        "type": int,
        "help": "share of their lines from which two feeds are linked",
    },
    "unusual_from": {
        "type": float,
        "help": "score from which a line is marked as unusual",
    },
    "grace_days": {
        "type": int,
        "help": "days after a week's end on which its lines are still on time",
    },
    "silence_hours": {
        "type": int,
        "help": "hours without a delivery that raise an alert",
    },
    "files_per_batch": {
        "type": int,
        "help": "most files that one batch of the stream takes",
    },
    "interval": {
        "help": "keep watching at this interval, such as '5 minutes', instead of ending when caught up"
    },
}


def _add_command(subparsers, job: Callable[..., DataFrame]) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__,
        help=description.partition("\n")[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    _, input_param, *other_params = inspect.signature(job).parameters.values()
    subparser.add_argument(input_param.name, help="folder or URI to read from")
    subparser.add_argument(
        "--output-dir", required=True, help="folder or URI to write to"
    )
    for param in other_params:
        if param.kind is param.KEYWORD_ONLY:
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(flag, default=param.default, **_OPTIONS[param.name])
    subparser.set_defaults(job=job)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Run a reporting job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for package in (jobs, streaming):
        for name in package.__all__:
            _add_command(subparsers, getattr(package, name))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and preview its result. If the job takes no `output_dir`, save the result as a table."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = build_session(f"tillbook {job.__name__}")
    output = Output.at(spark, arguments.pop("output_dir"))
    try:
        if "output_dir" in inspect.signature(job).parameters:
            result_df = job(spark, output_dir=output.root, **arguments)
        else:
            result_df = output.write_table(job.__name__, job(spark, **arguments))
    except DataQualityError as exc:
        raise SystemExit(f"{job.__name__} stopped: {exc}") from exc
    result_df.show(truncate=40)
    print(f"Output is in {output.root}")
