"""Declared schemas and keys of the core tables. Schemas are never inferred from data."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.types import StructType

from tenorline.sources.layout import Layout


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and primary ``key``. Log tables have no key.

    ``partition_by`` holds integer SQL expressions over the key. A change rewrites only the
    affected partitions. Files are sorted by ``sort_by``, so that filters on its leading columns
    skip most pages. Writes to an ``audited`` table are rejected if they contain duplicate keys or
    nulls outside the ``nullable`` columns, as Parquet enforces neither constraint. If set,
    ``layout`` determines the partitioning and is recomputed from the data on every full load.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    audited: bool = False
    nullable: tuple[str, ...] = ()
    layout: Layout | None = None

    def laid_out(self, layout: Layout) -> "Table":
        return replace(self, layout=layout, partition_by=layout.partition_by)

    def partition_values(self) -> list[Column]:
        return [zeroifnull(F.expr(expr)) for expr in self.partition_by]

    def typed(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``rows`` to match this table's schema."""
        schema = StructType.fromDDL(self.columns)
        return rows.select(schema.names).to(schema)


# Ranges of 1,024 economy IDs. The modulo caps the number of ranges at 4,096 for any ID scheme.
ECONOMY_RANGE = "pmod(economy_id DIV 1024, 4096)"
YEAR = "year(obs_date)"


def utc_day(timestamp_col: str) -> str:
    """Return the partition expression for the UTC epoch day of a timestamp column."""
    return f"unix_seconds({timestamp_col}) DIV 86400"


TENORS = Table(
    "tenors", "maturity string, tenor_rank int, tenor_months int", key=("maturity",)
)

SERIES_CATALOG = Table(
    "series_catalog",
    "series_id string, economy_id bigint, kind string, series_name string, units string",
    key=("series_id",),
)

PROVIDER_RECORDINGS = Table(
    "provider_recordings",
    "recording_id bigint, series_id string, observation_start date, units string,"
    " sort_order string, row_limit int, wait_ms int, http_status int, body string",
    key=("recording_id",),
)

# Responses ingested by another tool may omit ``attempts``.
HISTORY_PAYLOADS = Table(
    "history_payloads",
    "series_id string, fetched_at timestamp, attempts int, http_status int, body string",
    key=("series_id",),
)

POLL_RESPONSES = Table(
    "poll_responses",
    "series_id string, run_at timestamp, fetched_at timestamp, http_status int, body string",
    partition_by=(utc_day("run_at"),),
)

OBSERVATION_FEED = Table(
    "observation_feed",
    "seq bigint, series_id string, obs_date date, value_text string, fetched_at timestamp",
)

PRICE_LEVELS = Table(
    "price_levels",
    "economy_id bigint, basket string, obs_date date, value_text string",
)

ECONOMY_EVENTS = Table(
    "economy_events",
    "event_id bigint, economy_id bigint, event_name string, event_date date",
    key=("event_id",),
)

RECESSIONS = Table("recessions", "economy_id bigint, start_date date, end_date date")

YIELDS = Table(
    "yields",
    "economy_id bigint, obs_date date, maturity string, yield_pct decimal(6,2)",
    key=("economy_id", "obs_date", "maturity"),
    sort_by=("maturity", "economy_id", "obs_date"),
    audited=True,
).laid_out(Layout())

SPREADS = Table(
    "spreads",
    "economy_id bigint, obs_date date, spread_10y_2y decimal(7,2)",
    key=("economy_id", "obs_date"),
    sort_by=("economy_id", "obs_date"),
    audited=True,
).laid_out(Layout())

INDICATORS = Table(
    "indicators",
    "economy_id bigint, obs_date date, series_id string, series_name string,"
    " obs_value decimal(10,2)",
    key=("economy_id", "obs_date", "series_name"),
    sort_by=("series_name", "economy_id", "obs_date"),
    audited=True,
).laid_out(Layout())

CORE_TABLES = (YIELDS, SPREADS, INDICATORS)
