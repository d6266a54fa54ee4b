"""Run a job from the command line: ``python -m tallyloom JOB DATA_DIR --output-dir DIR``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tallyloom.jobs import JOBS
from tallyloom.operators.service import Service
from tallyloom.plans.archiving import generate_text, generate_text_hardened
from tallyloom.session import build_session
from tallyloom.sources.store import Workspace

Job = Callable[..., DataFrame]

COMMANDS = JOBS | {job.__name__: job for job in (generate_text, generate_text_hardened)}

# argparse settings by job parameter type. Other types, such as models, require the Python API.
ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    bool: {"action": "store_true"},
    str: {},
    str | None: {},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Service: {"type": pkgutil.resolve_name, "required": True, "metavar": "MODULE:NAME"},
}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] = COMMANDS
) -> None:
    """Run a job, write its output to the ``result`` table, and print the table's location."""
    options = vars(_build_parser(commands).parse_args(argv))
    job_name = options.pop("job")
    options.setdefault("store_dir", f"{options['output_dir']}/store")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)

    spark = build_session(f"tallyloom {job_name}")
    parameters = inspect.signature(commands[job_name]).parameters
    df = commands[job_name](
        spark, **{key: options[key] for key in options if key in parameters}
    )
    result_table = Workspace(spark, options["output_dir"]).table("result")
    result_table.replace(df)
    print(*result_table.folders())


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyloom")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--output-dir", required=True, help="the folder for what the job writes"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "data_dir":
            parser.add_argument(name, help="the folder of the input tables")
        elif name != "output_dir" and parameter.annotation in ARGPARSE_KWARGS_BY_TYPE:
            kwargs = ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **kwargs
            )
