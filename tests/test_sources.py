"""CSV files, Parquet tables and scratch space."""

from contextlib import suppress
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tarmac.sources import csv, scratch
from tarmac.sources.files import Folder
from tarmac.sources.stores import CatalogStore, FolderStore
from tarmac.sources.tables import ParquetTable, upsert_rows
from tests.support import (
    NOON,
    SimulatedCrash,
    make_csv_text,
    make_df,
    partition_files,
    report,
    values,
)


def make_key_value_df(spark, *rows):
    return make_df(
        spark, ({"key": key, "n": n} for key, n in rows), "key string, n int"
    )


def test_read_csv_adds_source_file_column(spark, tmp_path):
    path = tmp_path / "flights.csv"
    path.write_text(make_csv_text(report()))
    assert values(csv.read_csv(spark, str(path)), "source_file") == [f"file:{path}"]


def test_file_path_filter_prunes_unmatched_files(spark, tmp_path):
    (tmp_path / "new 100% é.csv").write_text(make_csv_text(report()))
    (tmp_path / "old.csv").write_text("another,header\n1,2\n")
    source_df = csv.read_csv(spark, str(tmp_path), **csv.SINGLE_LINE_OPTIONS)
    new_path, _ = values(csv.list_source_files(source_df), csv.FILE_PATH_COLUMN)
    assert values(
        source_df.filter(col(csv.FILE_PATH_COLUMN) == new_path), "flight_id"
    ) == ["F1"]


@pytest.mark.parametrize("line_breaks", [[], ["a\nb", "a\r\nb", "\r"]])
def test_csv_round_trip_preserves_text(spark, tmp_path, line_breaks):
    # Synthetic values covering every character that is special to a CSV parser.
    texts = [
        None,
        " ",
        " a ",
        "#a",
        'a,"b"',
        '"',
        '""',
        "\\",
        "\0",
        "\ufeffa",
        *line_breaks,
    ]
    df = make_key_value_df(spark, *((text, i) for i, text in enumerate(texts)))
    csv.write_csv(df, f"{tmp_path}/csv")
    assert values(csv.read_csv(spark, f"{tmp_path}/csv"), "key") == values(df, "key")


def test_read_csv_raises_on_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("origin,dest\nAAA,BBB\n")
    (tmp_path / "b.csv").write_text("dest,origin\nBBB,AAA\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        csv.read_csv(spark, str(tmp_path)).collect()


def test_upsert_rewrites_only_affected_partitions_including_null(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), "n")
    table.draft().append(
        make_key_value_df(
            spark, ("a", 1), ("a", 1), ("b", 2), (None, None), ("c", None)
        )
    ).publish()
    files_before = partition_files(table)
    updates_df = make_key_value_df(spark, ("a", 1), (None, None), ("d", 3))
    table.draft().merge(
        updates_df, lambda old_df, new_df: upsert_rows(old_df, new_df, ["key"], new_df)
    ).publish()

    expected = [(None, None), ("a", 1), ("b", 2), ("c", None), ("d", 3)]
    assert values(table.read(), "key", "n") == expected
    assert values(spark.read.parquet(table.path), "key", "n") == expected
    assert values(table.read([None, 3, 4]), "key") == [None, "c", "d"]
    assert [
        partition
        for partition, files in files_before.items()
        if partition_files(table)[partition] == files
    ] == ["n=2"]


def test_writer_deletes_only_its_own_files(spark, tmp_path):
    first, second = (ParquetTable(spark, str(tmp_path), "n") for _ in range(2))
    for table, key in (
        (first, "a"),
        (first, "b"),
        (second, "c"),
        (second, "d"),
        (first, "e"),
    ):
        table.draft().replace(make_key_value_df(spark, (key, 1))).publish()
    retired_df = spark.read.option("recursiveFileLookup", "true").parquet(
        f"{tmp_path}/_retired/*"
    )
    assert (values(first.read(), "key"), values(retired_df, "key")) == (
        ["e"],
        ["b", "d"],
    )


@pytest.mark.parametrize("moves", range(5))
def test_commit_is_atomic_and_recovers_from_crash_between_moves(spark, tmp_path, moves):
    def open_table():
        return ParquetTable(spark, str(tmp_path), "n")

    open_table().draft().append(
        make_key_value_df(spark, ("kept", 0), ("old", 1), ("old", 2))
    ).publish(run=1)
    draft = (
        open_table()
        .draft()
        .replace(make_key_value_df(spark, ("new", 2), ("new", 3)), [1, 2, 3])
    )
    remaining_moves = iter(range(moves))
    original_move = Folder.move

    def move_or_crash(*args):
        if next(remaining_moves, None) is None:
            raise SimulatedCrash
        original_move(*args)

    with mock.patch.object(Folder, "move", move_or_crash), suppress(SimulatedCrash):
        draft.publish(run=2)
    expected = [("kept", 0), ("new", 2), ("new", 3)]
    assert values(open_table().read(), "key", "n") == expected
    assert open_table().draft().state["run"] == 2
    assert values(spark.read.parquet(str(tmp_path)), "key", "n") == expected


def test_truncated_commit_marker_is_ignored(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.draft().append(make_key_value_df(spark, ("a", 1))).publish(run=1)
    table.folder.files.create_text("_markers/0000000002.json", '{"numb')
    assert table.state()["run"] == 1
    table.draft().append(make_key_value_df(spark, ("b", 2))).publish(run=2)
    assert (values(table.read(), "key"), table.state()["run"]) == (["a", "b"], 2)


def test_only_first_of_two_concurrent_writers_commits(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    first, second = (
        table.draft().append(make_key_value_df(spark, ("a", 1))) for _ in range(2)
    )
    first.publish(run="first")
    with pytest.raises(FileExistsError):
        second.publish(run="second")
    assert (table.read().count(), table.state()["run"]) == (1, "first")


def test_failed_write_preserves_table_and_unrelated_files(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    store.replace("flights", make_key_value_df(spark, ("a", 1)))
    (tmp_path / "flights" / "notes.txt").write_text("kept")
    with pytest.raises(Exception, match="broken"):
        store.replace(
            "flights", spark.range(1).selectExpr("string(raise_error('broken')) AS key")
        )
    assert values(store.read("flights"), "key", "n") == [("a", 1)]

    store.replace("flights", spark.range(1))
    assert store.read("flights").columns == ["id"]
    assert (tmp_path / "flights" / "notes.txt").exists()


def test_table_is_readable_after_its_folder_is_moved(spark, tmp_path):
    FolderStore(spark, f"{tmp_path}/before").append(
        "log", make_key_value_df(spark, ("a", 1))
    )
    (tmp_path / "before").rename(tmp_path / "after")
    assert values(FolderStore(spark, f"{tmp_path}/after").read("log"), "n") == [1]


def test_date_partitioned_tables_support_partition_pruning(spark, tmp_path, capsys):
    dates = [None, NOON.date()]
    daily_df = make_df(
        spark,
        [{"flight_date": day, "n": 1} for day in dates],
        "flight_date date, n int",
    )
    for store in FolderStore(spark, str(tmp_path), True), CatalogStore(
        spark, by_date=True
    ):
        store.replace("days", daily_df)
        store.replace("undated", make_key_value_df(spark, ("a", 1)))
        assert values(store.read("days"), "flight_date") == dates
        store.read("days").filter("flight_date = '2025-01-01'").explain()
        assert "PartitionFilters: [isnotnull(flight_date" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["", "..", "../other", "/etc", "a/b"])
def test_table_name_validation_prevents_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="Not a table name"):
        FolderStore(spark, str(tmp_path)).exists(name)


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "première"


def test_scratch_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch.scoped_scratch_folder(spark, "test") as folder:
        assert Path(folder) in checkpoint_dir.iterdir()
    assert Path(folder) not in checkpoint_dir.iterdir()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )
