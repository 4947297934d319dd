"""Load a postal directory release, look up a code, or run one of the jobs."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from postalmanac import __version__
from postalmanac.catalog import JOBS
from postalmanac.errors import PostalmanacError
from postalmanac.layouts import UNIFIED
from postalmanac.plans.loading.options import TableSet, stored_names
from postalmanac.plans.loading.salvage import salvage_release
from postalmanac.plans.loading.strict import load_release
from postalmanac.plans.lookups.answers import lookup_code
from postalmanac.session import build_session
from postalmanac.sinks.scratch import tidy_scratch
from postalmanac.sinks.warehouse import Warehouse

log = logging.getLogger("postalmanac")

DONE, FAILED, NOT_FOUND = 0, 1, 3


def _cmd_load(options: argparse.Namespace) -> int:
    table_names = stored_names(options.table_name)
    load_release(
        build_session(), options.source, options.target, options.tables, table_names
    )
    return DONE


def _cmd_salvage(options: argparse.Namespace) -> int:
    table_names = stored_names(options.table_name)
    salvage_release(
        options.source, Warehouse(build_session(), options.target), table_names
    )
    return DONE


def _cmd_lookup(options: argparse.Namespace) -> int:
    address = lookup_code(build_session(), options.target, options.code, options.table)
    if address is None:
        log.warning("the directory has no code %s", options.code)
        return NOT_FOUND
    print(json.dumps(address, ensure_ascii=False, indent=2))
    return DONE


def _cmd_list_jobs(options: argparse.Namespace) -> int:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return DONE


@tidy_scratch
def _cmd_run(options: argparse.Namespace) -> int:
    spark, job = build_session(), JOBS[options.job]
    accepts_target = "target" in inspect.signature(job).parameters
    result_df = job(
        spark, options.data, **({"target": options.target} if accepts_target else {})
    )
    result_df.write.parquet(options.output)
    return DONE


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postalmanac", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler, summary) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        return subparser

    load = add_command("load", _cmd_load, "publish a release if it breaks no rule")
    load.add_argument(
        "--tables", choices=[*map(str, TableSet)], default=TableSet.UNIFIED_ONLY
    )
    load.add_argument(
        "--target", required=True, help="a warehouse folder or a JDBC URL"
    )
    salvage = add_command(
        "salvage",
        _cmd_salvage,
        "publish a release's sound rows and quarantine the rest",
    )
    salvage.add_argument("--target", required=True, help="a warehouse folder")
    for loader in (load, salvage):
        loader.add_argument(
            "--source", required=True, help="the folder with the release's files"
        )
        loader.add_argument("--table-name", action="append", metavar="ORIGINAL=CUSTOM")

    lookup = add_command(
        "lookup",
        _cmd_lookup,
        f"print a code's address; exit with {NOT_FOUND} if unknown",
    )
    lookup.add_argument("code")
    lookup.add_argument(
        "--target", required=True, help="a warehouse folder or a JDBC URL"
    )
    lookup.add_argument(
        "--table", default=UNIFIED, help="the name of the unified table"
    )

    add_command("jobs", _cmd_list_jobs, "list the jobs and what each is for")
    run = add_command("run", _cmd_run, "run a job on a data folder")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="the folder with the input tables")
    run.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    run.add_argument(
        "--target", help="the warehouse for tables that the job keeps, if any"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.action(options)
    except (PostalmanacError, ValueError) as error:
        log.error("%s", error)
        return FAILED


if __name__ == "__main__":
    sys.exit(main())
