"""Job that looks up stored histories by the provider's series IDs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tenorline.operators.selection import select_by_id
from tenorline.sources.inputs import Inputs
from tenorline.sources.tables import Table
from tenorline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SELECTED_OBSERVATIONS = Table(
    "selected_observations",
    "series_id string, kind string, economy_id bigint, series_name string, obs_date date,"
    " obs_value decimal(10,2)",
    key=("series_id", "kind", "economy_id", "series_name", "obs_date"),
)

UNMATCHED_IDS = Table("unmatched_ids", "series_id string", key=("series_id",))


def look_up_series(
    spark: SparkSession, source: str, target: str, ids: DataFrame
) -> DataFrame:
    """Publish and return the stored observations for each ``series_id`` in ``ids``.

    IDs that match no rows are written to the ``unmatched_ids`` table.
    """
    inputs = Inputs(spark, source)
    with Warehouse(spark, target).publish() as draft:
        # Staging lets Spark see that the ID list is small and filter the tables without a shuffle.
        ids = draft.stage(ids.select("series_id").distinct())
        catalog = draft.stage(inputs.catalog.join(ids, "series_id", "left_semi"))
        observations = select_by_id(ids, catalog, inputs.yields, inputs.indicators)
        draft.replace(SELECTED_OBSERVATIONS, observations)
        selected = draft.read(SELECTED_OBSERVATIONS)
        matched_ids = selected.select("series_id").distinct()
        draft.replace(UNMATCHED_IDS, ids.join(matched_ids, "series_id", "left_anti"))
    if unmatched_count := draft.read(UNMATCHED_IDS).count():
        log.warning(
            "%s ids select nothing; see the table %s",
            unmatched_count,
            UNMATCHED_IDS.name,
        )
    return selected
