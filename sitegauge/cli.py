"""Command-line interface: plan audits, summarize scans, run streaming jobs or built-in queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import zlib
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.operators.reports import VERSION_KEY_SETTING
from sitegauge.operators.scans import DEFAULT_OPTIONS
from sitegauge.plans import live
from sitegauge.plans.catalog import get_all_queries
from sitegauge.plans.data import RESULTS_SETTING, AuditData
from sitegauge.plans.scan_job import (
    run_scans,
    write_new_run_ranges,
    load_planned_run_ranges,
    write_plan,
    write_queues,
)
from sitegauge.session import build_session
from sitegauge.sinks.summary_sql import SqlTable
from sitegauge.sources.report_tree import list_run_folders, read_planned_reports
from sitegauge.sources.tables import SCHEMAS
from sitegauge.sources.url_lists import read_url_list, read_url_lists
from sitegauge.stores.tables import StoredTable, save

log = logging.getLogger("sitegauge")

_SINGLE_SCAN_OPTIONS = ("url_target", "csv_input_file", "base_url", "output_dir")
_DISCOVERY_OPTIONS = ("probe_base_urls", "respect_robots")
_AUDITOR_OPTIONS = ("workers", "time_limit")
_SCAN_OPTIONS = (
    *_SINGLE_SCAN_OPTIONS,
    *_DISCOVERY_OPTIONS,
    *DEFAULT_OPTIONS,
    "started_at",
    "since",
    "until",
    "url_lists",
)

# Command-specific options. Commands that do not use them reject them.
_OPTIONS_BY_COMMAND = {
    "plan": (*_SCAN_OPTIONS, *_AUDITOR_OPTIONS, "report_tree"),
    "scan": (*_SCAN_OPTIONS, "report_tree", "db_url"),
    "watch": ("report_tree", "every", "disorder_minutes"),
}

_IDS_PER_SECOND = 10**9


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process arguments."""
    options = parse_options(argv)
    _set_up_logging(options)
    _COMMANDS[options.command](options)


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate options. Precedence is command line, then config file, then defaults."""
    parser = _build_parser()
    options = parser.parse_intermixed_args(argv)
    provided = {
        name
        for name, value in vars(options).items()
        if value != parser.get_default(name)
    }
    if ignored := sorted(provided & _get_ignored_options(options)):
        parser.error(
            f"--{ignored[0].replace('_', '-')} would have no effect on this command"
        )
    if options.config_file:
        try:
            settings = _read_config(Path(options.config_file))
        except (OSError, ValueError) as error:
            parser.error(f"cannot read {options.config_file}: {error}")
        if unknown := settings.keys() - vars(options).keys():
            parser.error(
                f"unknown options in {options.config_file}: {', '.join(sorted(unknown))}"
            )
        parser.set_defaults(**settings)
        options = parser.parse_intermixed_args(argv)
    if validation_error := _get_validation_error(options):
        parser.error(f"{options.command} needs {validation_error}")
    return options


def _get_ignored_options(options: argparse.Namespace) -> set[str]:
    """Return the options the command would ignore. A shared config file may still set them."""
    supported = set(_OPTIONS_BY_COMMAND.get(options.command, ()))
    if options.command == "query" and options.name in get_all_queries():
        parameters = inspect.signature(get_all_queries()[options.name]).parameters
        supported = {"db_url" if name == "database" else name for name in parameters}
    if options.name != "pairs":
        supported.discard("disorder_minutes")
    return set().union(*_OPTIONS_BY_COMMAND.values()) - supported


def _get_provided_options(options: argparse.Namespace, names: Iterable[str]) -> dict:
    return {
        name: vars(options)[name] for name in names if vars(options)[name] is not None
    }


def _get_validation_error(options: argparse.Namespace) -> str | None:
    """Describe the command's missing arguments, or return None if there are none."""
    command = options.command
    if command in ("plan", "scan", "watch") and not options.output:
        return "--output"
    has_urls = options.input or options.url_target or options.csv_input_file
    if command in ("plan", "scan") and not has_urls:
        return "--input, --url-target or --csv-input-file"
    if command == "query" and not (options.input and options.name in get_all_queries()):
        return "--input and a name from the command 'list'"
    if command == "watch" and options.report_tree:
        return (
            None
            if options.name == "results"
            else "the name 'results' to read --report-tree"
        )
    if command == "watch" and not (options.input and options.name in live.JOBS):
        return f"--input and one of the names {', '.join(live.JOBS)}"
    if command == "compact" and not options.name:
        return "the folder of a table"
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sitegauge", description=__doc__)
    command_help = " ".join(
        f"{name}: {handler.__doc__}" for name, handler in _COMMANDS.items()
    )
    parser.add_argument("command", choices=_COMMANDS, help=command_help)
    parser.add_argument(
        "name", nargs="?", help="the query, streaming job or table folder"
    )
    parser.add_argument(
        "--config-file", help="JSON or YAML file with values for absent options"
    )
    parser.add_argument(
        "--every", help="keep watching, with a batch so often, such as '1 minute'"
    )
    parser.add_argument(
        "--disorder-minutes",
        type=float,
        help="how far out of order 'watch pairs' takes reports",
    )
    parser.add_argument("--debug", action="store_true", help="log in more detail")
    parser.add_argument("--log-file", help="also write the log to this file")

    add = parser.add_argument_group("locations").add_argument
    add("--input", help="folder of the input tables")
    add("--url-lists", help="folder of CSV lists, in place of the table url_list_lines")
    add(
        "--report-tree",
        help="folder of report files, in place of reports and run_folders",
    )
    add(
        "--results",
        help="table kept by 'watch results', for queries to read instead of reports",
    )
    add("--version-key", help="the key under which reports state the auditor's version")
    add("--output", help="folder for everything that is written")
    add("--db-url", help="JDBC address of a database that is to get the summaries")
    add("--db-table", default=SqlTable.name, help="its table (default: %(default)s)")

    add = parser.add_argument_group(
        "options for scans that do not set their own"
    ).add_argument
    add(
        "--max-urls",
        type=int,
        help="most pages to take from a list or site (default: 99999)",
    )
    add("--runs-per-url", type=int, help="how often to audit each page (default: 1)")
    add("--disable-mobile", action="store_true", help="audit on desktop only")

    add = parser.add_argument_group("how sitemap scans find their pages").add_argument
    add(
        "--probe-base-urls",
        action="store_true",
        help="start from the address that answers",
    )
    add(
        "--respect-robots",
        action="store_true",
        help="leave out pages that robots files disallow",
    )

    add = parser.add_argument_group(
        "the auditors; with either, plan writes queues"
    ).add_argument
    add("--workers", type=int, help="how many work on one scan (default: 10)")
    add(
        "--time-limit",
        type=float,
        help="seconds after which an audit is given up (default: 120)",
    )

    add = parser.add_argument_group(
        "which scans to take, by their start in UTC"
    ).add_argument
    add("--since", help="only those from this time on")
    add("--until", help="only those before this time")

    add = parser.add_argument_group(
        "one scan, in place of the table scans"
    ).add_argument
    add("--url-target", help="audit this one page")
    add(
        "--csv-input-file",
        help="audit this list: a file, or a name among the given lists",
    )
    add(
        "--base-url",
        help="audit the pages in this site's sitemaps, as fetched in --input",
    )
    add(
        "--output-dir",
        default="audits",
        help="where its run folders go (default: %(default)s)",
    )
    add(
        "--started-at",
        help="its start in UTC; pass the same to plan and scan (default: now)",
    )
    return parser


def _read_config(path: Path) -> dict:
    text = path.read_text("utf-8")
    if path.suffix in (".yaml", ".yml"):
        try:
            import yaml
        except ImportError as error:
            raise ValueError("YAML needs the package pyyaml") from error
        settings = yaml.safe_load(text)
    else:
        settings = json.loads(text)
    if not isinstance(settings, dict):
        raise ValueError("expected a mapping from option names to values")
    return {name.replace("-", "_"): value for name, value in settings.items()}


def _set_up_logging(options: argparse.Namespace) -> None:
    file_handlers = (
        [logging.FileHandler(options.log_file, encoding="utf-8")]
        if options.log_file
        else []
    )
    log.handlers = [logging.StreamHandler(), *file_handlers]
    log.setLevel(logging.DEBUG if options.debug else logging.INFO)
    for handler in log.handlers:
        handler.setFormatter(
            logging.Formatter("%(asctime)s %(levelname)s %(name)s: %(message)s")
        )


def _create_spark_session(options: argparse.Namespace) -> SparkSession:
    spark = SparkSession.getActiveSession() or build_session()
    if options.version_key:
        spark.conf.set(VERSION_KEY_SETTING, options.version_key)
    if options.results:
        spark.conf.set(RESULTS_SETTING, options.results)
    if options.debug:
        spark.sparkContext.setLogLevel("INFO")
    return spark


def _is_single_scan(options: argparse.Namespace) -> bool:
    return bool(options.url_target or options.csv_input_file or options.base_url)


def _parse_utc_time(timestamp: str | datetime) -> datetime:
    parsed = datetime.fromisoformat(str(timestamp))
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def _filter_scans_by_period(scans: DataFrame, options: argparse.Namespace) -> DataFrame:
    def started_before(timestamp: str) -> Column:
        cutoff = _parse_utc_time(timestamp).replace(tzinfo=None).isoformat()
        return F.col("started_at") < F.lit(cutoff).cast("timestamp_ntz")

    if options.since:
        scans = scans.filter(~started_before(options.since))
    return scans.filter(started_before(options.until)) if options.until else scans


def _build_single_scan_df(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Build a one-row scans table. The ID is the start in epoch seconds, then a target hash."""
    started_at = _parse_utc_time(options.started_at or datetime.now(timezone.utc))
    log.info("This scan has --started-at %s", started_at.isoformat())
    target_hash = zlib.crc32(
        json.dumps(
            [
                _get_provided_options(options, _SINGLE_SCAN_OPTIONS),
                started_at.microsecond,
            ]
        ).encode()
    )
    scan_id = (
        int(started_at.timestamp()) * _IDS_PER_SECOND + target_hash % _IDS_PER_SECOND
    )
    scan_fields = {"scan_id": scan_id, "started_at": started_at.replace(tzinfo=None)}
    return spark.createDataFrame([vars(options) | scan_fields], SCHEMAS["scans"])


def _load_audit_data(options: argparse.Namespace) -> AuditData:
    data = AuditData(
        _create_spark_session(options),
        options.input,
        **_get_provided_options(options, _DISCOVERY_OPTIONS),
    )
    scans = (
        _build_single_scan_df(data.spark, options)
        if _is_single_scan(options)
        else data.table("scans")
    )
    scans = _filter_scans_by_period(scans, options)
    data.use_table(
        "scans", scans.fillna(_get_provided_options(options, DEFAULT_OPTIONS))
    )
    if options.url_lists:
        data.use_table("url_list_lines", read_url_lists(data.spark, options.url_lists))
    elif options.csv_input_file and not (options.input or options.url_target):
        data.use_table(
            "url_list_lines", read_url_list(data.spark, options.csv_input_file)
        )
    if options.report_tree:
        data.use_table("run_folders", list_run_folders(scans, options.report_tree))
    return data


def _get_sql_table(options: argparse.Namespace) -> SqlTable | None:
    return SqlTable(options.db_url, options.db_table) if options.db_url else None


def _run_plan(options: argparse.Namespace) -> None:
    """write the task list for the auditors."""
    data = _load_audit_data(options)
    tasks = write_plan(data, options.output)
    log.info("Planned %d audits in %s/tasks", tasks.count(), options.output)
    if auditor_options := _get_provided_options(options, _AUDITOR_OPTIONS):
        write_queues(data, options.output, **auditor_options)


def _run_scan(options: argparse.Namespace) -> None:
    """write each scan's summary from its reports."""
    data = _load_audit_data(options)
    if options.report_tree:
        load_planned_run_ranges(data, options.output)
        write_new_run_ranges(data, options.output)
        data.use_table("reports", read_planned_reports(data.tasks, options.report_tree))
    ledger = run_scans(data, options.output, _get_sql_table(options)).ledger
    ledger.groupBy("outcome").count().orderBy("outcome").show()


def _run_watch(options: argparse.Namespace) -> None:
    """bring a streaming job up to date with new files, and keep it running if --every is given."""
    data = AuditData(_create_spark_session(options), options.input)
    job_kwargs = {"identity": "report_path"} if options.report_tree else {}
    if options.name == "pairs" and options.disorder_minutes is not None:
        job_kwargs["disorder"] = timedelta(minutes=options.disorder_minutes)
    job = live.open_job(data, options.name, options.output, **job_kwargs)
    log.info("Publishing to %s", job.folder)
    if options.report_tree:
        live.watch_tree(job, options.report_tree, options.every)
    elif options.every:
        job.start(*live.input_streams(job, data), every=options.every)
    else:
        job.catch_up(*live.input_streams(job, data))
    if options.every:
        data.spark.streams.awaitAnyTermination()


def _run_query(options: argparse.Namespace) -> None:
    """show a query's first rows, and store all of them if --output is given."""
    query = get_all_queries()[options.name]
    available_kwargs = {"out_dir": options.output, "database": _get_sql_table(options)}
    available_kwargs |= _get_provided_options(options, _AUDITOR_OPTIONS)
    query_kwargs = {
        name: available_kwargs[name]
        for name in available_kwargs.keys() & inspect.signature(query).parameters
    }
    result_df = query(_create_spark_session(options), options.input, **query_kwargs)
    if options.output:
        result_df = save(result_df, f"{options.output}/{options.name}")
    result_df.show(truncate=60)


def _run_compact(options: argparse.Namespace) -> None:
    """rewrite a stored table in few files, and print the folders that it no longer needs."""
    table = StoredTable.open(_create_spark_session(options), options.name)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _run_list(options: argparse.Namespace) -> None:
    """list all queries."""
    for name, query in get_all_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


_COMMANDS = {
    "plan": _run_plan,
    "scan": _run_scan,
    "watch": _run_watch,
    "query": _run_query,
    "list": _run_list,
    "compact": _run_compact,
}
