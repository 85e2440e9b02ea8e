"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

import inspect
import json
import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

from tallyhouse.functions.pricing import Tariff, tariff_from_json
from tallyhouse.jobs import JOBS
from tallyhouse.operators.constraints import ConstraintViolation
from tallyhouse.session import build_session, get_local_settings
from tallyhouse.sources.staging import staging_scope
from tallyhouse.sources.store import MissingTableError
from tallyhouse.streaming.runner import CATCH_UP_TRIGGER, StreamTrigger


def read_json(path: str) -> object:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"), parse_float=Decimal)
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(f"cannot read {path}: {error}") from error


def read_tariff(path: str) -> Tariff:
    return tariff_from_json(read_json(path))


_TARIFF_FILE_OPTION = {
    "type": read_tariff,
    "metavar": "FILE",
    "help": "JSON list of rates",
}

# `add_argument` kwargs for each parameter type. Parameters of other types can only be set from Python.
_OPTION_KWARGS_BY_TYPE = {
    str: {},
    str
    | None: {
        "metavar": "DIR",
        "help": "a job that needs this folder defaults to a new one in working space",
    },
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    Tariff: _TARIFF_FILE_OPTION,
    Tariff | None: _TARIFF_FILE_OPTION,
    Mapping[str, str]
    | None: {
        "type": read_json,
        "metavar": "FILE",
        "help": "JSON object of JDBC options",
    },
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tallyhouse",
        description="Load, warehouse and analyse talent-contest votes on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "source_dir",
            help="folder of extracts named TABLE.parquet, or of loaded tables",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output",
            metavar="DIR",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print if there is no output",
        )
        subparser.add_argument(
            "--local",
            action="store_true",
            help="run on this machine, tuned for small inputs",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name, output_dir, show_rows, is_local = (
        options.pop(name) for name in ("job", "output", "show", "local")
    )
    if "batch_bytes" in options:
        options["pace"] = StreamTrigger(
            options.pop("batch_bytes"), options.pop("every_seconds")
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = (
        build_session("local[*]", get_local_settings(os.cpu_count()))
        if is_local
        else build_session()
    )
    with staging_scope(spark):
        try:
            result_df = JOBS[job_name](spark, **options)
        except (ConstraintViolation, MissingTableError) as error:
            raise SystemExit(f"tallyhouse {job_name}: {error}") from error
        if output_dir:
            result_df.write.parquet(output_dir)
        else:
            result_df.show(show_rows, truncate=False)


def _add_option(subparser: ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is StreamTrigger:
        subparser.add_argument(
            "--batch-bytes",
            type=int,
            default=CATCH_UP_TRIGGER.batch_bytes,
            help="input per micro-batch",
        )
        subparser.add_argument(
            "--every-seconds",
            type=int,
            help="keep running, and look for new files this often",
        )
    elif parameter.annotation in _OPTION_KWARGS_BY_TYPE:
        kwargs = {
            "default": parameter.default,
            "help": "default: %(default)s",
            **_OPTION_KWARGS_BY_TYPE[parameter.annotation],
        }
        subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
