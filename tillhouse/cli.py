"""Command-line interface: ``python -m tillhouse JOB SOURCE_DIR [options]``.

Each job's options are generated from its signature, and its help text from its docstring.
"""

import argparse
import inspect
import json
import logging
import warnings
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from tillhouse.jobs import Job, all_jobs
from tillhouse.marts.conventions import Conventions
from tillhouse.quality.freshness import source_freshness
from tillhouse.quality.outcome import overall_status
from tillhouse.quality.tables import dq_consistency, dq_report
from tillhouse.session import open_session
from tillhouse.staging.load_errors import LoadErrorWarning
from tillhouse.streaming.running import TriggerConfig

_DESCRIPTION = "Run one job. The exit status is 1 after a load error or a failed check."

# Data quality jobs whose status column determines the exit status.
_CHECK_JOBS = (dq_report, dq_consistency, source_freshness)

# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    date | None: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    Sequence[datetime]: {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "nargs": "*",
    },
    TriggerConfig: {
        "type": lambda interval: TriggerConfig(every=interval),
        "metavar": "INTERVAL",
    },
    Conventions: {
        "type": lambda text: Conventions(**json.loads(text)),
        "metavar": "JSON",
    },
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run the requested job, show or write its result, and return the exit status."""
    jobs = jobs or all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    with warnings.catch_warnings(
        record=True, action="always", category=LoadErrorWarning
    ) as caught_warnings:
        result_df = job(open_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)

    for warning in caught_warnings:
        if warning.category is not LoadErrorWarning:
            logging.warning("%s", warning.message)
    has_load_errors = any(
        warning.category is LoadErrorWarning for warning in caught_warnings
    )
    has_failed_checks = job in _CHECK_JOBS and overall_status(result_df) in (
        "fail",
        "error",
    )
    return int(has_load_errors or has_failed_checks)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=_DESCRIPTION)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add the job's options. Unlike in the Python API, ``today`` and ``now`` default to the system clock (UTC)."""
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    time_defaults = {"today": now.date(), "now": now}
    parser.add_argument("source_dir", help="the folder that holds the input")
    parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing its start",
    )
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if parameter.annotation not in _ARGPARSE_KWARGS_BY_TYPE:
            continue
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            default = (
                None
                if parameter.annotation == date | None
                else time_defaults.get(name, parameter.default)
            )
            kwargs = {"default": default, "help": "default: %(default)s"}
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            **kwargs,
            **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
        )
