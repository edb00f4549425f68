"""Command-line interface: ``python -m tenorline <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from tenorline.conventions import HISTORY_START, POLL_INTERVAL
from tenorline.operators.coverage import compute_summary_totals
from tenorline.plans import (
    backfill,
    exports,
    fetch,
    incremental,
    rebuild,
    snapshot,
    summaries,
)
from tenorline.plans.lookups import SELECTED_OBSERVATIONS, look_up_series
from tenorline.plans.named_tables import name_tables, publish_tables, reorganize_tables
from tenorline.queries.registry import all_queries
from tenorline.session import build_session
from tenorline.sources import outputs
from tenorline.sources.inputs import Inputs
from tenorline.sources.provider import HISTORY, NEWEST, Answerer, Provider, Question
from tenorline.sources.streams import read_stream
from tenorline.sources.tables import OBSERVATION_FEED, POLL_RESPONSES, Table
from tenorline.sources.warehouse import Warehouse
from tenorline.streaming import alerts, history, polling, polls, quarantine, snapshots
from tenorline.streaming.runner import DRAIN, REFRESH_INTERVAL

# Batch jobs that only require a source and a target.
JOBS = {
    "backfill-yields": backfill.backfill_yields,
    "backfill-indicators": backfill.backfill_indicators,
    "backfill-missing": backfill.backfill_missing,
    "refresh-yields": backfill.refresh_yields,
    "refresh-indicators": backfill.refresh_indicators,
    "publish-tables": publish_tables,
    "derive-spreads": backfill.materialize_spreads,
    "export-archive": exports.export_archive,
    "update-archive": exports.update_archive,
    "export-histories": exports.export_histories,
    "rebuild": rebuild.rebuild,
    "land-payloads": fetch.land_payloads,
    "append-yields": incremental.append_yields,
    "merge-indicators": incremental.merge_indicators,
    "apply-feed": incremental.apply_feed,
    "compact-feed": incremental.compact_feed,
    "load-feed": incremental.load_feed_strictly,
    "summarize-yields": summaries.summarize_yields,
}

# Streaming jobs, each paired with the log table it consumes.
STREAMS = {
    "snapshots": (snapshots.maintain_snapshots, OBSERVATION_FEED),
    "history": (history.maintain_history, OBSERVATION_FEED),
    "quarantine": (quarantine.land_feed, OBSERVATION_FEED),
    "inversion-alerts": (alerts.maintain_inversion_alerts, OBSERVATION_FEED),
    "range-breaks": (alerts.maintain_range_breaks, OBSERVATION_FEED),
    "live-spreads": (polls.emit_live_spreads, POLL_RESPONSES),
    "poll-health": (polls.maintain_poll_health, POLL_RESPONSES),
    "outages": (polls.maintain_outages, POLL_RESPONSES),
}

_LOCATION_HELP = {
    "source": "input location: a folder of <table>.parquet, or an earlier job's target",
    "target": "output location",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if ``spark`` is not provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tenorline").setLevel(logging.INFO)
    options.run(
        spark or build_session(f"tenorline {options.command}", options.local), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tenorline", description="Yield curve jobs on Apache Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(
        name: str, run: Callable, *locations: str, help_from: Callable | None = None
    ):
        description = inspect.getdoc(help_from or run).replace("``", "")
        sub = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for location in locations:
            sub.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        sub.set_defaults(run=run)
        return sub

    add_command("init", _run_init, "target", help_from=fetch.configure_united_states)

    sub = add_command("fetch", _run_fetch, "source", "target")
    sub.add_argument("what", choices=["histories", "failed", "latest"])
    sub.add_argument("--start", type=date.fromisoformat, default=HISTORY_START)
    _add_provider_options(sub)

    sub = add_command(
        "poll", _run_poll, "source", "target", help_from=polling.poll_provider
    )
    sub.add_argument(
        "--first-poll-at", type=datetime.fromisoformat, help="by default, now"
    )
    sub.add_argument(
        "--minutes", type=float, default=POLL_INTERVAL / timedelta(minutes=1)
    )
    sub.add_argument(
        "--drain", action="store_true", help="make the polls that are due, then stop"
    )
    _add_provider_options(sub)

    sub = add_command(
        "snapshot",
        _run_snapshot,
        "source",
        "target",
        help_from=snapshot.publish_snapshots,
    )
    sub.add_argument(
        "--since", type=datetime.fromisoformat, help="such as 2025-12-19T00:00Z"
    )
    sub.add_argument(
        "--keep-zeros", action="store_true", help="count a yield of zero as a quote"
    )

    add_command(
        "backfill", _run_backfill, "source", "target", help_from=backfill.backfill
    )
    sub = add_command(
        "refresh-recent",
        _run_refresh,
        "source",
        "target",
        help_from=backfill.refresh_recent,
    )
    sub.add_argument(
        "--start", type=date.fromisoformat, help="by default, that of the fetch"
    )
    for name, job in JOBS.items():
        add_command(name, _run_job, "source", "target", help_from=job)

    sub = add_command(
        "select", _run_select, "source", "target", help_from=look_up_series
    )
    sub.add_argument(
        "--ids", required=True, help="text file or folder with one series id per line"
    )

    sub = add_command("stream", _run_stream, "source", "target")
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--arrivals", required=True, help="folder in which the log's files arrive"
    )
    sub.add_argument("--files-per-batch", type=int)
    sub.add_argument("--interval", default=REFRESH_INTERVAL)
    sub.add_argument(
        "--drain", action="store_true", help="process what is there, then stop"
    )

    sub = add_command("query", _run_query, "source")
    sub.add_argument(
        "name", choices=all_queries(), metavar="name", help="see `queries`"
    )
    sub.add_argument(
        "--target", help="publish the whole result there, as a table of that name"
    )
    sub.add_argument(
        "--rows", type=int, default=40, help="how many rows to print otherwise"
    )

    sub = add_command(
        "name-tables", _run_register_tables, "target", help_from=name_tables
    )
    sub.add_argument(
        "--database", help="by default, the one used before, or the current one"
    )

    sub = add_command("sql", _run_sql, "source")
    sub.add_argument("statement", help="filter on obs_year to open only those years")
    sub.add_argument("--rows", type=int, default=40, help="how many rows to print")

    add_command("reorganize", _run_reorganize, "target", help_from=reorganize_tables)

    sub = add_command("recover", _run_recover, "target")
    sub.add_argument(
        "--undo", action="store_true", help="go back to the export before the last"
    )

    commands.add_parser("queries", help="List the queries.")
    add_command("unused", _list_unused_folders, "target")
    return parser


def _add_provider_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument("--endpoint", help="URL of the provider's observations")
    group.add_argument(
        "--recorded", metavar="SOURCE", help="play back its provider_recordings"
    )
    parser.add_argument(
        "--requests-per-second", type=float, default=Provider.requests_per_second
    )


def _create_provider(
    spark: SparkSession, options: argparse.Namespace, request: Question
) -> Answerer:
    if options.recorded:
        return fetch.recorded_provider(spark, options.recorded, request)
    return Provider(options.endpoint, requests_per_second=options.requests_per_second)


def _run_init(spark: SparkSession, options: argparse.Namespace) -> None:
    fetch.configure_united_states(spark, options.target)


def _run_snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    snapshot.publish_snapshots(
        spark, options.source, options.target, not options.keep_zeros, options.since
    )


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    summary = backfill.backfill(spark, options.source, options.target)
    compute_summary_totals(summary).show()
    print(
        "By economy:",
        *Warehouse(spark, options.target).current().folders(backfill.SUMMARY),
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    differences = backfill.refresh_recent(
        spark, options.source, options.target, options.start
    )
    differences.groupBy("difference").count().orderBy("difference").show()


def _run_select(spark: SparkSession, options: argparse.Namespace) -> None:
    series_ids = spark.read.text(options.ids).toDF("series_id")
    look_up_series(spark, options.source, options.target, series_ids)
    print(*Warehouse(spark, options.target).current().folders(SELECTED_OBSERVATIONS))


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    JOBS[options.command](spark, options.source, options.target)


def _run_fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch all series from the provider, or retry failed histories, and store the responses."""
    if options.what == "histories":
        provider = _create_provider(
            spark, options, HISTORY._replace(observation_start=options.start)
        )
        fetch.fetch_histories(
            spark, options.source, options.target, provider, options.start
        )
    elif options.what == "failed":
        start = Inputs(spark, options.source).history_start
        provider = _create_provider(
            spark, options, HISTORY._replace(observation_start=start)
        )
        fetch.resume_histories(spark, options.source, options.target, provider)
    else:
        fetch.fetch_latest(
            spark,
            options.source,
            options.target,
            _create_provider(spark, options, NEWEST),
        )


def _run_poll(spark: SparkSession, options: argparse.Namespace) -> None:
    polling.poll_provider(
        Inputs(spark, options.source).catalog,
        _create_provider(spark, options, NEWEST),
        options.first_poll_at or datetime.now(UTC),
        options.target,
        timedelta(minutes=options.minutes),
        options.drain,
    ).awaitTermination()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on a directory of incoming log files."""
    job, log_table = STREAMS[options.name]
    stream = read_stream(spark, log_table, options.arrivals, options.files_per_batch)
    interval = DRAIN if options.drain else options.interval
    job(
        stream, Inputs(spark, options.source), options.target, interval
    ).awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query and either print the first rows or publish the full result."""
    result = all_queries()[options.name](spark, options.source)
    if options.target:
        table = Table(options.name, ", ".join(map(" ".join, result.dtypes)))
        with Warehouse(spark, options.target).publish() as draft:
            draft.replace(table, result)
        print(*draft.folders(table))
    else:
        result.show(options.rows, truncate=False)


def _run_register_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    print("Named in the database", name_tables(spark, options.target, options.database))


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL on the registered yields, spreads and indicators tables and print the first rows."""
    if "names" not in Warehouse(spark, options.source).current().progress:
        raise SystemExit(
            f"Run name-tables or publish-tables with --target {options.source} first."
        )
    spark.catalog.setCurrentDatabase(name_tables(spark, options.source))
    spark.sql(options.statement).show(options.rows, truncate=False)


def _run_reorganize(spark: SparkSession, options: argparse.Namespace) -> None:
    reorganize_tables(spark, options.target)


def _run_recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Complete the renames of an interrupted export, or roll back those of the last export."""
    recover = outputs.undo_switch if options.undo else outputs.finish_switch
    print("Put in place:", ", ".join(recover(spark, options.target)) or "nothing")


def _list_unused_folders(spark: SparkSession, options: argparse.Namespace) -> None:
    """List folders no longer referenced by any published output, without deleting them."""
    unused = Warehouse(spark, options.target).current().unused_folders()
    unused += outputs.superseded_outputs(spark, options.target)
    print(*unused, *outputs.abandoned_staging(spark, options.target), sep="\n")
