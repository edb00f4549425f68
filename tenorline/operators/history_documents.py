"""Per-economy JSON history documents: monthly curves, spreads, indicators and notable dates.

Each section is aggregated separately. Its arrays have at most one entry per month or per day, so a
document stays within a few megabytes regardless of the number of economies.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    flatten,
    from_json,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tenorline.conventions import (
    INDICATOR_NAMES,
    NOTABLE_DATES,
    SPREAD_NAME,
    STANDARD_TENORS,
    Tenor,
)
from tenorline.functions.aggregates import collect_sorted_records
from tenorline.functions.documents import make_struct, to_json_document
from tenorline.operators.curves import monthly_curves

HISTORY_SCHEMA = """
    exported_at timestamp,
    yield_curves_monthly array<struct<date: string, curve: map<string, double>, spread: double>>,
    spreads_all array<struct<date: string, spread: double>>,
    economic_indicators map<string, array<struct<date: string, value: double>>>,
    notable_dates map<string, string>
"""


def build_history_sections(
    economies: DataFrame,
    yields: DataFrame,
    spreads: DataFrame,
    indicators: DataFrame,
    tenors: Sequence[Tenor] = STANDARD_TENORS,
) -> DataFrame:
    """Return one row per economy in ``economies``, with a column for each document section."""
    obs_date = col("obs_date").alias("date")
    curve_lists = (
        monthly_curves(yields, tenors)
        .groupBy("economy_id")
        .agg(
            collect_sorted_records(
                obs_date, "maturities", "yield_values", "spread"
            ).alias("curves")
        )
    )
    spread_lists = spreads.groupBy("economy_id").agg(
        collect_sorted_records(
            obs_date, col("spread").cast("double").alias("spread")
        ).alias("spreads")
    )
    observation = struct(obs_date, col("obs_value").cast("double").alias("value"))
    indicator_lists = indicators.groupBy("economy_id").agg(
        *(
            sort_array(
                collect_list(when(col("series_name") == name, observation))
            ).alias(name)
            for name in INDICATOR_NAMES
        )
    )

    def array_or_empty(name: str) -> Column:
        return coalesce(name, array())

    def build_curve_record(monthly_curve: Column) -> Column:
        curve = map_from_arrays(
            monthly_curve["maturities"], monthly_curve["yield_values"]
        )
        return make_struct(
            date=monthly_curve["date"], curve=curve, spread=monthly_curve["spread"]
        )

    return (
        economies.select("economy_id")
        .distinct()
        .join(curve_lists.hint("merge"), "economy_id", "left")
        .join(spread_lists.hint("merge"), "economy_id", "left")
        .join(indicator_lists.hint("merge"), "economy_id", "left")
        .select(
            "economy_id",
            transform(array_or_empty("curves"), build_curve_record).alias(
                "yield_curves_monthly"
            ),
            array_or_empty("spreads").alias("spreads_all"),
            make_struct(**{n: array_or_empty(n) for n in INDICATOR_NAMES}).alias(
                "economic_indicators"
            ),
            make_struct(**{n: lit(d) for n, d in NOTABLE_DATES.items()}).alias(
                "notable_dates"
            ),
        )
    )


def build_history_documents(sections: DataFrame, exported_at: datetime) -> DataFrame:
    """Add each economy's JSON ``document`` and replace each section column with its entry count."""
    entry_counts = {
        "yield_curves_monthly": size("yield_curves_monthly"),
        "spreads_all": size("spreads_all"),
        "economic_indicators": sum(
            size(f"economic_indicators.{n}") for n in INDICATOR_NAMES
        ),
        "notable_dates": lit(len(NOTABLE_DATES)),
    }
    document = to_json_document(
        exported_at=lit(exported_at), **{name: col(name) for name in entry_counts}
    )
    return sections.withColumn("document", document).withColumns(entry_counts)


def extract_monthly_curves(documents: DataFrame) -> DataFrame:
    """Extract the monthly curves from history documents, one row per curve."""
    monthly_curves = from_json("document", HISTORY_SCHEMA)["yield_curves_monthly"]
    return documents.select("economy_id", inline(monthly_curves)).select(
        col("economy_id").cast("bigint"),
        col("date").cast("date").alias("obs_date"),
        map_keys("curve").alias("maturities"),
        map_values("curve").alias("yield_values"),
        "spread",
    )


def flatten_history_documents(documents: DataFrame) -> DataFrame:
    """Flatten history documents to one row per value; ``list_no`` is its 1-based array position."""

    def build_curve_entries(monthly_curve: Column, index: Column) -> Column:
        return transform(
            map_entries(monthly_curve["curve"]),
            lambda e: _build_entry(
                e["key"],
                monthly_curve["date"],
                index,
                e["value"],
                monthly_curve["spread"],
            ),
        )

    def build_spread_entry(record: Column, index: Column) -> Column:
        return _build_entry(
            lit(SPREAD_NAME), record["date"], index, spread=record["spread"]
        )

    def build_indicator_entries(series: Column) -> Column:
        return transform(
            series["value"],
            lambda e, index: _build_entry(series["key"], e["date"], index, e["value"]),
        )

    sections = {
        "yield_curves_monthly": flatten(
            transform("h.yield_curves_monthly", build_curve_entries)
        ),
        "spreads_all": transform("h.spreads_all", build_spread_entry),
        "economic_indicators": flatten(
            transform(map_entries("h.economic_indicators"), build_indicator_entries)
        ),
        "notable_dates": transform(
            map_entries("h.notable_dates"), lambda e: _build_entry(e["key"], e["value"])
        ),
    }
    section_structs = [
        make_struct(section=lit(name), entries=entries)
        for name, entries in sections.items()
    ]
    return (
        documents.withColumn("h", from_json("document", HISTORY_SCHEMA))
        .select(col("economy_id").cast("bigint"), inline(array(*section_structs)))
        .select("economy_id", "section", inline("entries"))
    )


def _build_entry(
    name: Column,
    date_text: Column,
    index: Column | None = None,
    value: Column | None = None,
    spread: Column | None = None,
) -> Column:
    return make_struct(
        entry_name=name,
        date_text=date_text,
        list_no=lit(index).cast("bigint") + 1,
        obs_value=lit(value).cast("double"),
        spread=lit(spread).cast("double"),
    )
