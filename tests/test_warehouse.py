"""Tests for atomic warehouse commits and table constraint enforcement."""

import random
from dataclasses import replace
from pathlib import Path

import pytest

from tenorline.operators.constraints import (
    ConstraintViolation,
    count_constraint_violations,
)
from tenorline.sources.changes import append, upsert
from tenorline.sources.json_files import read_json_files, write_json_files
from tenorline.sources.scratch import create_scratch_folder, temporary_folder
from tenorline.sources.tables import YIELDS, Table
from tenorline.sources.warehouse import Warehouse
from tests.awkward_data import EDGE_CASE_IDS
from tests.support import make_df, collect_sorted

PRICES = Table(
    "prices", "id int, price int", key=("id",), partition_by=("id DIV 2",), audited=True
)
NOTES = Table("notes", "id int, price int")


def make_prices(spark, *rows):
    """Build a DataFrame from ``(id, price)`` rows. A negative price marks a deletion."""
    values = ", ".join(map(str, rows)).replace("None", "NULL")
    return spark.sql(
        f"SELECT *, price < 0 AS deleted FROM VALUES {values} AS t(id, price)"
    )


@pytest.fixture
def warehouse(spark, target):
    warehouse = Warehouse(spark, target)
    with warehouse.publish() as draft:
        draft.replace(PRICES, make_prices(spark, (1, 10), (2, 20)))
    return warehouse


def test_create_adds_empty_tables_with_schema_and_preserves_existing_tables(warehouse):
    warehouse.create(PRICES, YIELDS)
    warehouse.create(PRICES, YIELDS)
    assert warehouse.current().number == 2
    assert ", ".join(map(" ".join, warehouse.read(YIELDS).dtypes)) == YIELDS.columns
    assert (warehouse.read(YIELDS).count(), warehouse.read(PRICES).count()) == (0, 2)


def test_read_rejects_unknown_table_and_schema_mismatch(warehouse):
    with pytest.raises(LookupError):
        warehouse.read(NOTES)
    with pytest.raises(TypeError):
        warehouse.read(replace(PRICES, columns="id int, price string"))


@pytest.mark.parametrize("rows", [[(3, 1), (3, 2)], [(3, None)], [(None, 1)]], ids=str)
def test_constraint_violation_aborts_entire_draft(spark, warehouse, rows):
    with pytest.raises(ConstraintViolation), warehouse.publish() as draft:
        draft.replace_all(
            {
                NOTES: make_prices(spark, (1, None), (1, 2)),
                PRICES: make_prices(spark, *rows),
            }
        )
    assert not warehouse.current().holds(NOTES)
    assert collect_sorted(warehouse.read(PRICES)) == [(1, 10), (2, 20)]


def test_duplicate_date_keys_are_counted_exactly(spark):
    days = ["1969-10-29", "1969-12-31", "1970-01-01", "1970-03-05", "1970-03-06"]
    rows = [(1, day, "2Y", 1) for day in days + days[1:2] * 2] + [
        (2, days[0], "2Y", None)
    ]
    counts = count_constraint_violations(
        make_df(spark, "stored_yields", rows), YIELDS.key
    ).first()
    assert counts.asDict() == {"row_count": 8, "repeated_keys": 2, "rows_with_nulls": 1}


def test_reader_is_isolated_from_later_releases(spark, warehouse):
    original_df = warehouse.read(PRICES)
    with warehouse.publish() as draft:
        draft.replace(PRICES, original_df.where("id = 2"))
        assert warehouse.read(PRICES).count() == 2
    assert (original_df.count(), warehouse.read(PRICES).count()) == (2, 1)


def test_publish_fails_after_concurrent_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.publish() as stale_draft:
        stale_draft.create(YIELDS)
        warehouse.create(NOTES)
    assert warehouse.current().holds(NOTES) and not warehouse.current().holds(YIELDS)


def test_upserts_and_appends_match_reference_dict(spark, warehouse):
    rng, expected = random.Random(1), {1: 10, 2: 20}
    for step in range(6):
        changes = {key: rng.choice([-1, step]) for key in rng.sample(range(5), 3)}
        expected = {
            key: price for key, price in (expected | changes).items() if price >= 0
        }
        new_key = min(set(range(9)) - set(expected))
        expected[new_key] = 99
        with warehouse.publish() as draft:
            upsert(draft, PRICES, make_prices(spark, *changes.items()))
            append(draft, PRICES, make_prices(spark, (new_key, 99)))
        assert dict(collect_sorted(warehouse.read(PRICES))) == expected
        assert set(warehouse.current().partitions(PRICES)) == {
            (key // 2,) for key in expected
        }

    in_use = warehouse.current().folders(PRICES)
    unused = warehouse.current().unused_folders()
    assert dict(collect_sorted(spark.read.parquet(*in_use))) == expected
    assert unused and not any(folder.startswith(tuple(unused)) for folder in in_use)


def test_partition_is_dropped_when_last_row_is_deleted(spark, warehouse):
    with warehouse.publish() as draft:
        upsert(draft, PRICES, make_prices(spark, (2, -1), (-7, 5)))
    assert sorted(warehouse.current().partitions(PRICES)) == [(-3,), (0,)]


def test_rewrite_rejects_rows_outside_target_partitions(spark, warehouse):
    with pytest.raises(ValueError), warehouse.publish() as draft:
        draft.rewrite(PRICES, [(0,)], make_prices(spark, (3, 30)))


def test_current_release_is_readable_after_old_manifest_is_deleted(warehouse, target):
    warehouse.create(NOTES)
    min(Path(target, "_releases").glob("*.json")).unlink()
    assert (warehouse.current().number, warehouse.read(PRICES).count()) == (2, 2)


def test_json_files_round_trip_any_name_and_text_without_path_traversal(
    spark, tmp_path
):
    folder = tmp_path / "a folder"
    names = [*EDGE_CASE_IDS, "", "a b", "利" * 30, "利/" * 200, "." * 300]
    files = [(name, f'{{\r\n"é": "{name}"}}\n') for name in names] + [("blank", "")]
    files_df = spark.createDataFrame(files, "name string, text string")
    assert write_json_files(files_df, "name", "text", str(folder)).files == len(files)
    assert collect_sorted(
        read_json_files(spark, str(folder), "name", "text")
    ) == sorted(files)
    assert list(tmp_path.iterdir()) == [folder] and list(
        folder.glob(f"??/{'利' * 30}.json")
    )

    (folder / "by hand.json").write_text("{}")
    assert ("by hand", "{}") in collect_sorted(
        read_json_files(spark, str(folder), "name", "text")
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first, second = (
        Path(create_scratch_folder(spark, "test").removeprefix("file:"))
        for _ in range(2)
    )
    assert first != second and first.is_dir()
    assert first.parent == Path(checkpoint_dir.removeprefix("file:"))


def test_temporary_folder_is_deleted_on_context_exit(spark):
    with temporary_folder(spark, "test") as location:
        spark.range(1).write.parquet(f"{location}/rows")
    assert not Path(location.removeprefix("file:")).exists()
