"""Partitioning and bucketing for time series tables, designed to limit write amplification.

Economies are hashed into buckets, and the bucket count grows with the table. Within a bucket,
historical data is partitioned by year because it is rarely revised. Recent data, which receives
nearly all changes, is partitioned by week and compacted into yearly partitions as it ages. Weeks
are numbered from 1 January, so they never span two years. A partition is a (bucket, year, week)
tuple, where week 0 denotes a yearly partition.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tenorline.conventions import HISTORY_START
from tenorline.operators.evaluation import ROWS_PER_TASK

ECONOMIES_PER_BUCKET = 128
MAX_BUCKETS = 4096

# Each bucket needs one file per year regardless of its size. To avoid small files, the bucket
# count only exceeds this threshold based on the row count, not the number of economies.
CHEAP_BUCKETS = 16
ROWS_PER_BUCKET = 8_000_000

MIN_WRITERS_PER_BUCKET = 4

# Minimum and maximum period covered by weekly partitions, measured back from the latest date.
RECENT = timedelta(weeks=4)
OVERDUE = timedelta(weeks=26)

# The values of a table's ``partition_by``. An unpartitioned table has the single partition ``()``.
Partition = tuple[int, ...]


@dataclass(frozen=True)
class Layout:
    """A table's number of ``buckets`` and the ISO date on which weekly partitioning starts.

    Large tables also record ``rows_by_year``, starting at ``HISTORY_START``. These counts are only
    used to balance write tasks and do not affect which partition a row belongs to.
    """

    buckets: int = 1
    weekly_from: str = date.max.isoformat()
    rows_by_year: Sequence[int] = field(default=(), compare=False)

    @classmethod
    def fitting(cls, rows: DataFrame, weight: Column | int = 1) -> "Layout":
        """Choose a layout from the row count, economy count and latest ``obs_date`` up to today.

        Each row in ``rows`` represents ``weight`` rows of the table.
        """
        obs_date = col("obs_date")
        latest_date = F.max(when(obs_date.between(HISTORY_START, _today()), obs_date))
        count_exprs = approx_count_distinct("economy_id"), zeroifnull(
            F.sum(lit(weight))
        )
        economy_count, row_count, latest_date = rows.agg(
            *count_exprs, latest_date
        ).first()
        economy_buckets = min(economy_count / ECONOMIES_PER_BUCKET, CHEAP_BUCKETS)
        buckets = 1
        while (
            buckets < max(economy_buckets, row_count / ROWS_PER_BUCKET)
            and buckets < MAX_BUCKETS
        ):
            buckets *= 2
        rows_by_year = (
            _count_by_year(rows, weight) if row_count > buckets * ROWS_PER_TASK else ()
        )
        return cls(buckets, _first_recent_day(latest_date or _today()), rows_by_year)

    def writers(self) -> tuple[int, Column]:
        """Return the number of write tasks and each row's task ID. Equal keys get the same ID.

        For a small table, years and weeks are assigned round-robin. In a large table, one year can
        be too big for a task, so each bucket is divided into equal splits by cumulative row count,
        with the economy's hash as the offset within a year. Only years that cross a split boundary
        produce extra files.
        """
        bucket, year, week = (zeroifnull(F.expr(expr)) for expr in self.partition_by)
        *offsets, total_rows = accumulate(self.rows_by_year, initial=0)
        num_splits = max(
            MIN_WRITERS_PER_BUCKET, math.ceil(total_rows / self.buckets / ROWS_PER_TASK)
        )
        split_id = pmod(year + week, num_splits)
        if total_rows:
            index = _year_index(len(offsets))
            offset, size = (
                get(lit([*counts]), index) for counts in (offsets, self.rows_by_year)
            )
            position = offset + pmod(xxhash64("economy_id"), greatest(size, lit(1)))
            split_id = floor(position / (total_rows // num_splits + 1))
        return self.buckets * num_splits, (bucket * num_splits + split_id).cast("int")

    @property
    def partition_by(self) -> tuple[str, ...]:
        """SQL expressions for bucket, year and week. The first matches Spark's own bucket ID."""
        return (
            f"pmod(hash(economy_id), {self.buckets})",
            "year(obs_date)",
            f"if(obs_date < DATE '{self.weekly_from}', 0, (dayofyear(obs_date) + 6) DIV 7)",
        )

    def between(
        self, partitions: Iterable[Partition], start: date | None, end: date | None
    ) -> list[Partition]:
        """Prune ``partitions`` to those that can contain dates from ``start`` to ``end``."""

        def get_year_and_week(day: date) -> tuple[int, int]:
            return day.year, _week_of(day) if day.isoformat() >= self.weekly_from else 0

        lower = start and get_year_and_week(start)
        upper = end and get_year_and_week(end)
        return [
            partition
            for partition in partitions
            if (not lower or partition[1:] >= lower)
            and (not upper or partition[1:] <= upper)
        ]

    def aged(self, partitions: Iterable[Partition]) -> "Layout":
        """Return this layout, with ``weekly_from`` advanced if ``partitions`` need compaction."""
        today = _today()
        week_starts = [
            _week_start(y, week)
            for _, y, week in partitions
            if week and y <= today.year
        ]
        latest_week = max(
            (start for start in week_starts if start <= today), default=date.min
        )
        if latest_week - date.fromisoformat(self.weekly_from) <= OVERDUE:
            return self
        return replace(self, weekly_from=_first_recent_day(latest_week))

    def differs_at(self, partition: Partition, other: "Layout") -> bool:
        """Return whether ``partition`` may gain or lose rows under the ``other`` layout."""
        if self.buckets != other.buckets:
            return True
        start, end = sorted(
            date.fromisoformat(layout.weekly_from) for layout in (self, other)
        )
        _, year, week = partition
        if start == end or not start.year <= year <= end.year:
            return False
        return not week or _week_start(year, week) < end


def label(partition: Partition) -> str:
    return "_".join(map(str, partition))


def _count_by_year(rows: DataFrame, weight: Column | int) -> list[int]:
    years = _today().year - HISTORY_START.year + 1
    counts = dict(rows.groupBy(_year_index(years)).agg(F.sum(lit(weight))).collect())
    return [round(counts.get(index) or 0) for index in range(years)]


def _year_index(years: int) -> Column:
    """Return the year offset of ``obs_date`` from ``HISTORY_START``, clamped to ``[0, years)``."""
    offset = F.year("obs_date") - HISTORY_START.year
    return least(greatest(offset, lit(0)), lit(years - 1))


def _first_recent_day(latest_date: date) -> str:
    cutoff = latest_date - RECENT
    return _week_start(cutoff.year, _week_of(cutoff)).isoformat()


def _week_of(day: date) -> int:
    return (day.timetuple().tm_yday + 6) // 7


def _week_start(year: int, week: int) -> date:
    return date(year, 1, 1) + timedelta(weeks=week - 1)


def _today() -> date:
    return datetime.now(UTC).date()
