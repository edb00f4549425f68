"""Job that stores compact yearly summaries for later percentile queries."""

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators.distributions import build_yearly_summaries
from tenorline.sources.inputs import Inputs
from tenorline.sources.tables import Table
from tenorline.sources.warehouse import Warehouse

YIELD_SUMMARIES = Table(
    "yield_summaries",
    "maturity string, obs_year int, yield_pct decimal(6,2), at_or_below bigint, row_count bigint",
    key=("maturity", "obs_year", "yield_pct"),
)


def summarize_yields(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Publish and return ``yield_summaries``: at most 200 rows per maturity and year."""
    summaries = build_yearly_summaries(Inputs(spark, source).yields)
    return Warehouse(spark, target).replace(YIELD_SUMMARIES, summaries)
