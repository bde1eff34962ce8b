"""Run one job: ``python -m leadloom engagement_sync --data-dir tables --output-dir out``."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Mapping, Sequence

from leadloom.jobs import Job, discover_jobs
from leadloom.session import build_session
from leadloom.sources.outputs import publish
from leadloom.workspace import temporary_steps


def _argparse_options(annotation: object) -> dict[str, object]:
    """Return the argparse options for a parameter of type ``T``, ``T | None`` or ``Sequence[T]``."""
    origin = typing.get_origin(annotation)
    if origin is None:
        return {"type": annotation}
    value_type = typing.get_args(annotation)[0]
    return (
        {"type": value_type}
        if origin is types.UnionType
        else {"type": value_type, "nargs": "*"}
    )


def build_parser(
    jobs: Mapping[str, Job] | None = None, program: str = "leadloom"
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job keyword parameter."""
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--result-dir", help="store the result here instead of showing it"
        )
        subparser.add_argument(
            "--master", help="a Spark master URL, when not run by spark-submit"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_argparse_options(parameter.annotation),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the job named in ``argv``. The default ``parser`` includes all discovered jobs."""
    options = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("leadloom").setLevel(logging.INFO)
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    spark = build_session(options.pop("master"))
    with temporary_steps(spark):
        result_df = job(spark, **options)
        if result_dir:
            publish(result_df, result_dir)
        else:
            result_df.show()
