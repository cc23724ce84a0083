"""The command line. Every stage is a command of its own, and any failure ends it with an error."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from firmlake.changes.snapshots import compare_extracts
from firmlake.jobs import JOB_GROUPS, JOBS, STREAMS
from firmlake.plans import acceptance, bronze, gold, silver
from firmlake.plans.extract import Extract
from firmlake.plans.full_run import refresh_marts, run_all
from firmlake.plans.marts import MARTS
from firmlake.register import CATALOGUE
from firmlake.session import build_session
from firmlake.sources.tables import BRONZE, Layout
from firmlake.streaming.job import FILES_PER_BATCH

FOLDER_HELP = {
    "delivery": "folder with the delivered files",
    "root": "root folder of the lake",
    "input": "folder with the landed tables, such as the lake's bronze layer",
    "inbox": "folder in which new files arrive",
    "old": "folder with the earlier landed extract",
    "new": "folder with the later landed extract",
}
VALUE_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}


def accept(args: argparse.Namespace) -> None:
    """Archive and check a delivery, and replace bronze only if all of it passes."""
    limits = args.max_malformed, args.max_unmatched
    report = acceptance.accept_delivery(
        build_session(), args.delivery, args.root, *limits
    ).orderBy("dataset")
    report.show()
    if failed := [row.dataset for row in report.filter("NOT passed").collect()]:
        raise SystemExit(
            f"the delivery was refused because of {', '.join(failed)}; bronze is unchanged"
        )


def land(args: argparse.Namespace) -> None:
    """Replace bronze tables from the delivered files."""
    bronze.ingest_to_bronze(
        build_session(),
        args.delivery,
        Layout(args.root),
        _select_tables(CATALOGUE, args.only),
    )


def refine(args: argparse.Namespace) -> None:
    """Replace silver tables from bronze."""
    layout = Layout(args.root)
    silver.build_silver_tables(
        Extract(build_session(), layout.path(BRONZE)),
        layout,
        _select_tables(silver.SILVER_TABLES, args.only),
    )


def publish(args: argparse.Namespace) -> None:
    """Replace gold marts from silver."""
    gold.publish(build_session(), Layout(args.root), _select_tables(MARTS, args.only))


def run(args: argparse.Namespace) -> None:
    """Take a delivery through bronze and silver to gold."""
    if args.only:
        refresh_marts(
            build_session(),
            args.delivery,
            args.root,
            _select_tables(MARTS, args.only),
            args.resume,
        )
    else:
        run_all(build_session(), args.delivery, args.root, args.resume)


def job(args: argparse.Namespace) -> None:
    """Run one of the jobs that the command "jobs" lists."""
    chosen = JOBS[args.name]
    options = _parse_parameters(chosen, args.set)
    if args.root:
        if "root" not in inspect.signature(chosen).parameters:
            raise SystemExit(
                f"{args.name} stores no tables in a lake; use --output to keep its result"
            )
        options["root"] = args.root
    _show_or_write(chosen(build_session(), args.input, **options), args.output)


def jobs(args: argparse.Namespace) -> None:
    """List the jobs and what each is for."""
    width = max(map(len, JOBS))
    for title, group in JOB_GROUPS.items():
        print(f"{title}:")
        for member in group:
            print(f"  {member.__name__:{width}}  {_get_docstring_summary(member)}")


def stream(args: argparse.Namespace) -> None:
    """Follow an inbox folder and keep tables of the lake current."""
    follower = STREAMS[args.name](
        Extract(build_session(), args.input), Layout(args.root)
    )
    follower.start(args.inbox, args.files_per_batch, args.every).awaitTermination()


def compare(args: argparse.Namespace) -> None:
    """List the establishments on which two landed extracts differ."""
    _show_or_write(compare_extracts(build_session(), args.old, args.new), args.output)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets ``action`` to the function that carries it out."""
    parser = argparse.ArgumentParser(
        prog="firmlake", description="Land, clean and analyse a company register."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *folders: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        added.set_defaults(action=action)
        if names:
            added.add_argument(
                "name", choices=names, metavar="name", help="one of %(choices)s"
            )
        for folder in folders:
            added.add_argument(folder, help=FOLDER_HELP[folder])
        return added

    def stage(
        action: Callable, tables: Sequence, *folders: str
    ) -> argparse.ArgumentParser:
        added = command(action, *folders)
        names = [table.name for table in tables]
        added.add_argument(
            "--only",
            nargs="+",
            choices=names,
            metavar="TABLE",
            help="some of %(choices)s",
        )
        return added

    gate = command(accept, "delivery", "root")
    for fault, share in (
        ("malformed", acceptance.MAX_MALFORMED),
        ("unmatched", acceptance.MAX_UNMATCHED),
    ):
        purpose = (
            f"share of a dataset's lines that may be {fault}, %(default)s by default"
        )
        gate.add_argument(
            f"--max-{fault}", type=float, default=share, metavar="SHARE", help=purpose
        )
    stage(land, CATALOGUE, "delivery", "root")
    stage(refine, silver.SILVER_TABLES, "root")
    stage(publish, MARTS, "root")
    whole_run = stage(run, MARTS, "delivery", "root")
    whole_run.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that an earlier run finished",
    )

    command(jobs)
    one_job = command(job, "input", names=list(JOBS))
    one_job.add_argument(
        "--root", help="lake to store the job's tables in; without it they are not kept"
    )
    one_job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a job's parameter",
    )
    for reporting in (one_job, command(compare, "old", "new")):
        reporting.add_argument(
            "--output",
            help="new folder to store the result in, instead of showing its start",
        )

    following = command(stream, "inbox", "input", "root", names=list(STREAMS))
    following.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )
    following.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Carry out the command in ``argv``, or in the process's arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("firmlake").setLevel(logging.INFO)
    args.action(args)


def _select_tables(tables: Sequence, names: Sequence[str] | None) -> list:
    return [table for table in tables if not names or table.name in names]


def _parse_parameters(function: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Read ``name=value`` settings, each as the type of that parameter's default."""
    kinds = {
        name: type(parameter.default)
        for name, parameter in inspect.signature(function).parameters.items()
    }
    readers = {
        name: VALUE_PARSERS[kind]
        for name, kind in kinds.items()
        if kind in VALUE_PARSERS
    }
    try:
        return {
            name: readers[name](value)
            for name, value in (setting.split("=", 1) for setting in settings)
        }
    except (KeyError, ValueError) as error:
        raise SystemExit(
            f"cannot set {error}; the job's parameters are: {', '.join(readers) or 'none'}"
        ) from error


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _show_or_write(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output, mode="errorifexists")
    else:
        result.show(truncate=40)
