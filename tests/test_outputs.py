"""Tests that fixed-path outputs come from a single run, regardless of when a job is interrupted."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenorline.cli import main
from tenorline.plans import exports
from tenorline.sources.folders import Folder
from tests.support import write_inputs

NAMES = ("a", "b", "c")


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def list_runs(*locations: str) -> list[str]:
    return [
        run.name for location in locations for run in to_local_path(location).glob("*")
    ]


def list_target_runs(target: str) -> list[str]:
    return list_runs(*(f"{target}/{name}" for name in NAMES))


@contextmanager
def stopped_at(max_renames: int) -> Iterator[None]:
    """Allow ``max_renames`` renames, then interrupt the block just before the next one."""
    rename_counter = count()

    def move_or_fail(folder, name, destination, original_move=Folder.move):
        if next(rename_counter) == max_renames:
            raise InterruptedError
        original_move(folder, name, destination)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_fail)
        yield


def test_recover_command_completes_or_rolls_back_interrupted_export(
    spark, empty, target, tmp_path
):
    def get_row_counts() -> list[int]:
        return [
            len(pq.read_table(f"{target}/{table.name}.parquet"))
            for table in exports.ARCHIVE
        ]

    source = write_inputs(
        tmp_path / "source",
        stored_yields=[(1, "2025-11-24", "2Y", 1), (1, "2025-11-24", "10Y", 3)],
        stored_indicators=[(1, "2025-11-01", "1-fed_funds", "fed_funds", 5)],
    )
    exports.export_archive(spark, empty, target)
    with stopped_at(4):
        exports.export_archive(spark, source, target)
    assert [df.count() for df in exports.read_archive(spark, target).values()] == [
        2,
        1,
        1,
    ]
    main(["recover", "--target", target], spark)
    assert get_row_counts() == [2, 1, 1]
    main(["recover", "--target", target, "--undo"], spark)
    assert get_row_counts() == [0, 0, 0]
