"""Command-line interface: ``python -m sheafline JOB --input FOLDER [--output FOLDER] [options]``."""

import argparse
import datetime
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from sheafline.registry import Job, discover_jobs
from sheafline.session import build_session
from sheafline.sources.published import publish

_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime.date: datetime.date.fromisoformat,
}


def _get_option_parser(annotation: object) -> Callable[[str], object]:
    """Return the parser for a type annotation. Optional types parse ``none`` as ``None``."""
    allowed_types = typing.get_args(annotation) or (annotation,)
    parse = _PARSERS[allowed_types[0]]

    def parse_option(text: str) -> object:
        return None if text == "none" and type(None) in allowed_types else parse(text)

    return parse_option


def _add_job_command(
    subparsers: argparse._SubParsersAction, name: str, job: Job
) -> None:
    """Add a subcommand for a job, exposing its keyword-only parameters as options."""
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(job=job)
    command.add_argument(
        "--input", required=True, help="folder that holds NAME.parquet tables"
    )
    command.add_argument(
        "--output", help="folder for the job's tables and for its result"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.annotation is bool:
            command.add_argument(flag, action="store_true")
        else:
            parse = _get_option_parser(parameter.annotation)
            default = parameter.default
            command.add_argument(
                flag, type=parse, default=default, help="default: %(default)s"
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and publish its result to ``OUTPUT/result``, or preview it if no output is set."""
    parser = argparse.ArgumentParser(prog="sheafline")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or discover_jobs()).items()):
        _add_job_command(subparsers, name, job)

    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sheafline").setLevel(logging.INFO)

    job, input_dir, output_dir = (
        options.pop(name) for name in ("job", "input", "output")
    )
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output_dir
    result_df = job(build_session(f"sheafline {job.__name__}"), input_dir, **options)
    if output_dir:
        publish(result_df, f"{output_dir}/result")
    else:
        result_df.show(truncate=40)
