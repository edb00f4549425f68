"""Build and parse JSON snapshots of each economy's latest curve, spread and indicators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    struct,
    transform,
    when,
)

from tenorline.conventions import (
    CURVE,
    INDICATOR,
    INDICATOR_NAMES,
    STANDARD_TENORS,
    Tenor,
)
from tenorline.functions.aggregates import collect_sorted_records, quoted_spread
from tenorline.functions.documents import to_json_document
from tenorline.functions.labels import label_rank, tenor_rank
from tenorline.functions.numbers import parse_double

SNAPSHOT_SCHEMA = """
    last_updated timestamp,
    yield_curve map<string, double>,
    spread_10y_2y double,
    economic map<string, struct<value: double, date: string>>
"""


def build_snapshot_documents(
    latest: DataFrame,
    tenors: Sequence[Tenor] = STANDARD_TENORS,
    zero_is_missing: bool = True,
) -> DataFrame:
    """Aggregate one row per configured series into one JSON ``document`` per economy.

    ``latest`` has ``economy_id``, ``kind``, ``series_name``, ``date_text``, ``value_text`` and
    ``last_updated``. Every series gets a key, with an explicit null if it has no value. Values
    keep the provider's precision, and the two legs of the spread may have different dates.
    """
    name = col("series_name")
    rank = when(col("kind") == CURVE, tenor_rank(name, tenors)).otherwise(
        label_rank(name, INDICATOR_NAMES)
    )
    economies = latest.groupBy("economy_id").agg(
        F.max("last_updated").alias("last_updated"),
        quoted_spread(zero_is_missing).alias("spread_10y_2y"),
        collect_sorted_records(
            rank.alias("rank"),
            "series_name",
            "kind",
            parse_double(col("value_text")).alias("value"),
            col("date_text").alias("date"),
        ).alias("series"),
    )
    curve = F.filter("series", lambda series: series["kind"] == CURVE)
    indicators = F.filter("series", lambda series: series["kind"] == INDICATOR)
    indicator_values = transform(
        indicators, lambda s: s.dropFields("rank", "series_name", "kind")
    )
    document = to_json_document(
        last_updated=col("last_updated"),
        yield_curve=map_from_arrays(curve["series_name"], curve["value"]),
        spread_10y_2y=col("spread_10y_2y"),
        economic=map_from_arrays(indicators["series_name"], indicator_values),
    )
    return economies.select("economy_id", document.alias("document"))


def flatten_snapshot_documents(documents: DataFrame) -> DataFrame:
    """Flatten snapshot documents into one row per economy and series."""

    def make_record(
        name: Column, kind: str, value: Column, date_text: Column
    ) -> Column:
        return struct(
            name.alias("series_name"),
            lit(kind).alias("kind"),
            value.alias("obs_value"),
            date_text.cast("string").alias("date_text"),
        )

    curve = transform(
        map_entries("snapshot.yield_curve"),
        lambda e: make_record(e["key"], CURVE, e["value"], lit(None)),
    )
    indicators = transform(
        map_entries("snapshot.economic"),
        lambda e: make_record(
            e["key"], INDICATOR, e["value"]["value"], e["value"]["date"]
        ),
    )
    return documents.withColumn(
        "snapshot", from_json("document", SNAPSHOT_SCHEMA)
    ).select(
        col("economy_id").cast("bigint"),
        inline(concat(curve, indicators)),
        "snapshot.spread_10y_2y",
        "snapshot.last_updated",
    )
