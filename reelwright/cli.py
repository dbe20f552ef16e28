"""The command line: list the jobs, run one, or load the tables from source files."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from reelwright.jobs import all_jobs
from reelwright.plans.loads import Sources, Targets, create_tables, replace_tables
from reelwright.session import build_session
from reelwright.sources.jdbc import Database

PASSWORD_ENV_VAR = "REELWRIGHT_DB_PASSWORD"


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    job = all_jobs()[args.job]
    job_kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result_df = job(build_session(args.master), args.data, **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _load_files(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    sources = Sources.from_files(
        spark, args.infoboxes, args.metadata, args.ratings, args.json_lines
    )
    if args.jdbc_url:
        credentials = {
            "user": args.jdbc_user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        database = Database(
            args.jdbc_url, {name: value for name, value in credentials.items() if value}
        )
        targets = Targets.in_database(spark, database, args.out)
    else:
        targets = Targets.in_folder(spark, args.out)
    (create_tables if args.first else replace_tables)(sources, targets)
    targets.audit.read().orderBy("load_no", ascending=False).show(2)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelwright", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of raw tables"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument("job", choices=sorted(all_jobs()), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder of raw Parquet tables"
    )
    run_parser.add_argument(
        "--out",
        help="the folder for any tables that the job stores; scratch space by default",
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new folder instead of showing its first rows",
    )

    load_parser = subparsers.add_parser(
        "load", help="load the movies and ratings tables from source files"
    )
    load_parser.set_defaults(command=_load_files)
    load_parser.add_argument(
        "--infoboxes",
        required=True,
        help="a JSON file of scraped pages, or a folder of them",
    )
    load_parser.add_argument(
        "--metadata", required=True, help="a metadata CSV file, or a folder of them"
    )
    load_parser.add_argument(
        "--ratings", required=True, help="a ratings CSV file, or a folder of them"
    )
    load_parser.add_argument(
        "--out",
        required=True,
        help="the folder for the tables, or with a database for its audit",
    )
    load_parser.add_argument(
        "--json-lines",
        action="store_true",
        help="the pages are one object per line, not arrays",
    )
    load_parser.add_argument(
        "--first",
        action="store_true",
        help="drop false matches, and fail if movies exists",
    )
    load_parser.add_argument(
        "--jdbc-url",
        help=f"load this database; its password is read from {PASSWORD_ENV_VAR}",
    )
    load_parser.add_argument("--jdbc-user", help="the database user")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelwright").setLevel(logging.INFO)
    args.command(args)
