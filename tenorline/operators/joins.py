"""As-of and skew-resistant joins that Spark does not provide natively."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc_nulls_first,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
NUM_SALT_BUCKETS = 32


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_date_col: str,
    right_date_col: str,
    look_ahead: bool = False,
) -> DataFrame:
    """Join each ``left`` row to the latest non-null value of every value column in ``right``.

    Only values dated on or before the left row qualify. With ``look_ahead``, the first value
    dated strictly after it is used instead. Both sides are unioned and filled over a window per
    key, which avoids a range join. Pass one row per key and date on each side so that window
    partition size is bounded by the number of dates.
    """
    value_cols = [
        name for name in right.columns if name not in (*join_keys, right_date_col)
    ]
    left_rows = left.select(
        *join_keys, col(left_date_col).alias("at"), struct("*").alias("probe")
    )
    right_rows = right.where(isnotnull(right_date_col)).withColumnRenamed(
        right_date_col, "at"
    )
    if look_ahead:
        sort_order = [desc_nulls_first("at"), isnull("probe")]
    else:
        sort_order = [asc_nulls_first("at"), isnotnull("probe")]
    fill_window = (
        Window.partitionBy(*join_keys)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left_rows.unionByName(right_rows, allowMissingColumns=True)
        .select(
            "probe",
            *(last(name, True).over(fill_window).alias(name) for name in value_cols)
        )
        .where(isnotnull("probe"))
        .select("probe.*", *value_cols)
    )


def join_dimension(
    events: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a potentially skewed event log or stream to a dimension table with one row per key.

    Stateful streams run without adaptive query execution, so skew must be handled explicitly. A
    small dimension, by estimated size, is broadcast. A large one is replicated for each salt
    bucket, and the events are salted by a hash of their ``salt_by`` column.
    """
    if _estimate_size_bytes(dimension) <= max_broadcast_bytes:
        return events.join(broadcast(dimension), list(join_keys), how)
    replicated_dimension = dimension.withColumn(
        "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    salted_events = events.withColumn(
        "salt", pmod(F.hash(salt_by), lit(NUM_SALT_BUCKETS))
    )
    return salted_events.join(replicated_dimension, [*join_keys, "salt"], how).drop(
        "salt"
    )


def prefilter_if_broadcastable(
    rows: DataFrame, keys: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` if the keys can be broadcast; otherwise return all rows.

    Intended for large rows, where a shuffle costs more than processing the unmatched ones.
    """
    if _estimate_size_bytes(keys) > max_broadcast_bytes:
        return rows
    return rows.join(broadcast(keys), keys.columns, "left_semi")


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
