"""Validate teaching assignments, maintain the audit log and publish workload reports."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadaudit.catalog import PACKAGES, all_queries, queries_of
from loadaudit.curation.view import NO_FILTER, CampusFilter
from loadaudit.issues.log import IssueLog
from loadaudit.issues.reports import exception_summary
from loadaudit.plans.erp import parse_layout
from loadaudit.plans.intake import FILES, load_deliveries
from loadaudit.plans.refresh import refresh
from loadaudit.plans.validation import ValidationRun
from loadaudit.schemas import ASSIGNMENTS, ENTITIES, IMPORT_FIELDS
from loadaudit.session import build_session
from loadaudit.sources.campus import Campus, Records
from loadaudit.sources.csv_files import export_csv
from loadaudit.sources.deliveries import read_lines, watch_lines
from loadaudit.sources.store import Store
from loadaudit.streaming.intake import ValidatedIntake
from loadaudit.validation import rules

_MAX_DISPLAY_ROWS = 40
_OPTIONAL_RULES = {
    rule.name: rule for rule in (rules.BAD_HOURS, *rules.SUPPLEMENTAL_RULES)
}

_OPTIONS = {
    "--input": {"required": True, "help": "folder with the campus tables"},
    "--output": {"required": True, "help": "folder for the results"},
    "--log": {"required": True, "help": "location of the audit log"},
    "--drop": {
        "required": True,
        "help": "folder with deliveries named <entity>/<name>.csv",
    },
    "--csv": {"help": "new folder to export the whole result to"},
    "--allowlist": {
        "action": "store_true",
        "help": "accept teaching between permitted departments",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "the time that names the run, by default now; repeat it to resume a stopped run",
    },
}
_FILTERS = {
    "--term": "terms",
    "--department": "departments",
    "--course": "course_codes",
    "--person": "faculty_ids",
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loadaudit").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="loadaudit", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *shared_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option in shared_options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command("list", _list)
    query_parser = add_command("query", _query, "--input", "--csv", "--run-time")
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    query_parser.add_argument(
        "--location", help="where a query that stores tables keeps them between runs"
    )
    query_parser.add_argument(
        "--field-list",
        action="store_true",
        help="lay out import files as the input says",
    )
    for option, name in _FILTERS.items():
        query_parser.add_argument(
            option, dest=name, action="append", help="narrow a report; may be repeated"
        )
    sql_parser = add_command("sql", _sql, "--input", "--csv")
    sql_parser.add_argument(
        "statement", help="such as 'SELECT * FROM campus_faculty LIMIT 5'"
    )
    add_command("intake", _intake, "--drop", "--output")
    watch_parser = add_command("watch", _watch, "--input", "--drop", "--output")
    watch_parser.add_argument(
        "--every", help="such as '1 minute'; without it, take what is there and stop"
    )
    validate_parser = add_command(
        "validate", _validate, "--input", "--log", "--run-time", "--allowlist"
    )
    validate_parser.add_argument(
        "--also", nargs="+", default=[], choices=_OPTIONAL_RULES, help="further rules"
    )
    validate_parser.add_argument(
        "--only-new", action="store_true", help="skip all logged problems"
    )
    close_parser = add_command("close", _close, "--input", "--log", "--allowlist")
    close_parser.add_argument(
        "--resolved", action="store_true", help="close what the data no longer has"
    )
    refresh_parser = add_command(
        "refresh", _refresh, "--input", "--output", "--run-time", "--allowlist"
    )
    refresh_parser.add_argument("--drop", help=_OPTIONS["--drop"]["help"])
    refresh_parser.add_argument(
        "--all-entities",
        action="store_true",
        help="also take people, courses and slots",
    )
    refresh_parser.add_argument(
        "--chair-reports", action="store_true", help="also publish the chairs' reports"
    )
    export_parser = add_command("export", _export, "--output")
    export_parser.add_argument(
        "store", help="location of a store, such as an audit log"
    )
    export_parser.add_argument("table", help="name of a table in that store")
    export_parser.add_argument(
        "--by", metavar="COLUMN", help="write one subfolder per value"
    )
    add_command("superseded", _list_superseded).add_argument(
        "store", help="location of a store"
    )
    return parser


def _create_session(options: Namespace) -> SparkSession:
    return build_session(options.local)


def _resolve_run_time(options: Namespace) -> datetime:
    run_time = options.run_time or datetime.now().replace(microsecond=0)
    logging.getLogger(__name__).info("Run time: %s", run_time.isoformat())
    return run_time


def _records(campus: Campus, options: Namespace) -> Records:
    return campus.records_with_allowlist if options.allowlist else campus.records


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=80)


def _show_or_export(df: DataFrame, options: Namespace) -> None:
    if options.csv:
        export_csv(df, options.csv)
    else:
        _show(df)


def _list(options: Namespace) -> None:
    """List the built-in queries."""
    for package in PACKAGES:
        print(package)
        for name, query in queries_of(package).items():
            print(f"  {name:32} {inspect.getdoc(query).splitlines()[0]}")


def _query(options: Namespace) -> None:
    """Run a built-in query and preview or export the result."""
    query = all_queries()[options.name]
    kwargs = {
        name: value
        for name in ("location", "run_time")
        if (value := getattr(options, name))
    }
    spark = _create_session(options)
    if (
        filters := CampusFilter(
            **{name: getattr(options, name) for name in _FILTERS.values()}
        )
    ) != NO_FILTER:
        kwargs["only"] = filters
    if options.field_list:
        kwargs["layout"] = parse_layout(
            Campus(spark, options.input).read(IMPORT_FIELDS)
        )
    if unsupported := kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{options.name} takes no {' or '.join(sorted(unsupported)).replace('only', 'filters')}"
        )
    _show_or_export(query(spark, options.input, **kwargs), options)


def _sql(options: Namespace) -> None:
    """Run a Spark SQL statement against the input tables."""
    campus = Campus(_create_session(options), options.input)
    campus.create_views()
    _show_or_export(campus.spark.sql(options.statement), options)


def _intake(options: Namespace) -> None:
    """Ingest new files from a drop folder into raw tables."""
    spark = _create_session(options)
    store = Store(spark, options.output)
    load_deliveries(store, read_lines(spark, options.drop))
    _show(store.read(FILES).orderBy("file_name"))


def _watch(options: Namespace) -> None:
    """Ingest and validate assignment files as they arrive in a drop folder."""
    campus = Campus(_create_session(options), options.input)
    job = ValidatedIntake(campus.spark, options.output, campus.faculty, campus.courses)
    stream_df = watch_lines(campus.spark, options.drop)
    if options.every:
        job.start(stream_df, every=options.every).awaitTermination()
    else:
        _show(job.catch_up(stream_df).orderBy("file_name"))


def _validate(options: Namespace) -> None:
    """Validate assignments and append the findings to an audit log."""
    campus = Campus(_create_session(options), options.input)
    enabled_rules = [
        *rules.STANDARD_RULES,
        *(_OPTIONAL_RULES[name] for name in options.also),
    ]
    dedup_rules = enabled_rules if options.only_new else ValidationRun.guarded
    run = ValidationRun(
        _records(campus, options),
        _resolve_run_time(options),
        enabled_rules,
        dedup_rules,
    )
    _show(exception_summary(run.execute(options.log, campus.logged_history).read()))


def _close(options: Namespace) -> None:
    """Close audit log issues: those requested in the input, or resolved ones with --resolved."""
    campus = Campus(_create_session(options), options.input)
    issue_log = IssueLog(campus.spark, options.log, create=False)
    if options.resolved:
        issue_log.close_resolved(
            _records(campus, options),
            [*rules.STANDARD_RULES, *_OPTIONAL_RULES.values()],
        )
    else:
        issue_log.close(campus.closures)
    _show(exception_summary(issue_log.read()))


def _refresh(options: Namespace) -> None:
    """Run the full pipeline: ingestion, validation, curation, dashboards and exports."""
    spark = _create_session(options)
    counts_df = refresh(
        spark,
        options.input,
        options.output,
        _resolve_run_time(options),
        read_lines(spark, options.drop) if options.drop else None,
        entities=ENTITIES if options.all_entities else [ASSIGNMENTS],
        allowlist=Campus(spark, options.input).allowlist if options.allowlist else None,
        chair_reports=options.chair_reports,
    )
    _show(counts_df)


def _export(options: Namespace) -> None:
    """Export a stored table as CSV."""
    export_csv(
        Store(_create_session(options), options.store).read(options.table),
        options.output,
        options.by,
    )


def _list_superseded(options: Namespace) -> None:
    """List a store's superseded version directories, which can be expired while no job is running."""
    for folder in Store(_create_session(options), options.store).superseded():
        print(folder)
