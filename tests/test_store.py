from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from morrowcast import settings
from morrowcast.provenance import compute_source_digest
from morrowcast.runtime import materialize, new_scratch_path, get_shared_dir
from morrowcast.settings import DEFAULT_SETTINGS, TRAINING_SECTIONS
from morrowcast.sources import store
from morrowcast.sources.exports import export_files
from morrowcast.sources.folders import Folder
from morrowcast.sources.scratch import ScratchSpace
from morrowcast.sources.store import Table
from morrowcast.sources.tables import ContractError, read_table
from tests.compare import assert_rows_equal


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_overwrites_and_append_adds_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists and table.read("id bigint").isEmpty()
    table.replace(spark.range(3))
    table.replace(spark.range(2))
    assert ids(table.append(spark.range(5, 7))) == [5, 6]
    assert ids(table.read()) == [0, 1, 5, 6]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_append_with_same_tag_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for tag in ("first", "second", "second"):
        table.append(spark.range(2), tag)
    assert ids(table.read()) == [0, 0, 1, 1]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8, numPartitions=4).filter("assert_true(id < 7) IS NULL")
        )
    assert ids(table.read()) == [0, 1]
    assert ids(table.replace(spark.range(3))) == [0, 1, 2]


def test_upsert_writes_only_deduplicated_incoming_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.upsert(
        spark.range(1000).selectExpr("id", "2 AS edition"), ["id"], ["edition"]
    )
    table.upsert(
        spark.sql("VALUES (5L, 3), (5L, 1), (6L, 1) AS t(id, edition)"),
        ["id"],
        ["edition"],
    )
    assert spark.read.parquet(table.folders[-1]).count() == 2
    assert ids(table.read()) == list(range(1000))
    assert Table(spark, str(tmp_path)).read().filter("edition != 2").collect() == [
        (5, 3)
    ]


def test_compaction_preserves_rows_and_deletes_only_stale_folders_from_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "FAN_IN", 2)
    Table(spark, str(tmp_path)).upsert(
        spark.range(3).selectExpr("id", "0 AS edition"), ["id"]
    )
    table = Table(spark, str(tmp_path), keep_versions=0)
    (previous_run_folder,) = table.folders
    for version in range(1, 6):
        table.upsert(
            spark.range(2, 2 + version % 3).selectExpr("id", f"{version} AS edition"),
            ["id"],
        )
    assert sorted(table.read().collect()) == [(0, 0), (1, 0), (2, 5), (3, 5)]
    assert (table.version, len(table.folders)) == (6, 3)
    assert set(map(str, tmp_path.glob("v*"))) == {previous_run_folder, *table.folders}


def test_compaction_preserves_columns_missing_from_later_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "FAN_IN", 2)
    table = Table(spark, str(tmp_path))
    for df in (
        spark.range(1).selectExpr("id", "'first' AS note"),
        spark.range(1, 2),
        spark.range(2, 3),
    ):
        table.append(df)
    assert len(table.folders) == 2 and sorted(table.read().collect()) == [
        (0, "first"),
        (1, None),
        (2, None),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_export_overwrites_larger_export_and_preserves_unrelated_files(
    spark, tmp_path, file_format
):
    (tmp_path / "_notes.txt").write_text("not ours")
    export_files(spark.range(9, numPartitions=3), str(tmp_path), file_format)
    assert ids(
        export_files(spark.range(2, numPartitions=1), str(tmp_path), file_format)
    ) == [0, 1]
    assert sorted(path.name for path in tmp_path.glob("_*")) == [
        "_SUCCESS",
        "_notes.txt",
    ]


@pytest.mark.parametrize("moves_allowed", range(4))
def test_interrupted_export_never_mixes_versions_or_moves_part_files(
    spark, tmp_path, monkeypatch, moves_allowed
):
    export_dir = tmp_path / "export"
    original_move = Folder.move
    completed_moves = []

    def move_or_raise(self, *args):
        if len(completed_moves) == moves_allowed:
            raise InterruptedError("stopped by the test")
        completed_moves.append(original_move(self, *args))

    def read_exported_ids():
        return sorted(
            int(line)
            for file in export_dir.glob("*.csv")
            for line in file.read_text().split()[1:]
        )

    old_ids = list(range(9))
    new_ids = list(range(100, 112))
    export_files(spark.range(9, numPartitions=3), str(export_dir), "csv")
    with monkeypatch.context() as patch, suppress(InterruptedError):
        patch.setattr(Folder, "move", move_or_raise)
        export_files(spark.range(100, 112, numPartitions=6), str(export_dir), "csv")
    expected = [(old_ids, True), (old_ids, False), ([], False), (new_ids, True)][
        moves_allowed
    ]
    assert (read_exported_ids(), (export_dir / "_SUCCESS").exists()) == expected
    export_files(spark.range(2), str(export_dir), "csv")
    assert read_exported_ids() == [0, 1] and [
        path.name for path in export_dir.glob("_*")
    ] == ["_SUCCESS"]


def test_code_change_invalidates_stored_results(tmp_path, monkeypatch):
    def write_and_compute_digest(relative_path, content):
        (tmp_path / relative_path).parent.mkdir(exist_ok=True)
        (tmp_path / relative_path).write_text(content)
        monkeypatch.setattr(
            settings, "code_version", lambda: compute_source_digest(tmp_path)
        )
        return DEFAULT_SETTINGS.digest()

    baseline = write_and_compute_digest("learners/trees.py", "depth = 1")
    assert (
        write_and_compute_digest("learners/notes.txt", "no code")
        == write_and_compute_digest("llm/chat.py", "unrelated = 1")
        == baseline
    )
    assert write_and_compute_digest("learners/trees.py", "depth = 2") != baseline


@pytest.mark.parametrize("file_format", ["parquet", "json", "csv"])
def test_values_round_trip_in_every_format(spark, tmp_path, file_format):
    df = spark.createDataFrame(
        [
            (
                1,
                0.1 + 0.2,
                date(2024, 2, 29),
                datetime(2025, 3, 9, 2, 30, 0, 123456),
                'a "b", é',
            ),
            (2, float("nan"), None, None, None),
            (3, 5e-324, date(1999, 12, 31), datetime(2025, 1, 1), "x"),
        ],
        "id int, number double, day date, moment timestamp_ntz, text string",
    )
    assert_rows_equal(
        Table(spark, str(tmp_path), file_format).replace(df), df, rtol=0, atol=0
    )


def test_read_table_rejects_input_with_missing_columns(spark, tmp_path):
    spark.range(1).selectExpr("id AS event_id", "'x' AS event_type").write.parquet(
        str(tmp_path / "event_timeline.parquet")
    )
    with pytest.raises(
        ContractError, match="event_date, event_description, event_severity"
    ):
        read_table(spark, str(tmp_path), "event_timeline")


def test_scratch_data_is_written_to_shared_dir(spark):
    assert ids(materialize(spark.range(3))) == [0, 1, 2]
    assert new_scratch_path(spark, "one").startswith(get_shared_dir(spark))
    assert new_scratch_path(spark, "one") != new_scratch_path(spark, "one")
    with ScratchSpace(spark, "one") as scratch:
        assert ids(scratch.store(spark.range(2))) == [0, 1] and scratch.path.startswith(
            get_shared_dir(spark)
        )
    assert not Path(scratch.path).exists()


def test_settings_overrides_are_applied_validated_and_hashed():
    overridden = DEFAULT_SETTINGS.changed(
        {
            "validation": {"test_start": "2023-01-01"},
            "models": {"forest": {"params": {"trees": 5}}},
        }
    )
    assert overridden.validation.test_start == date(2023, 1, 1)
    assert overridden.models.forest.params == {"trees": 5, "depth": 10, "leaf_size": 20}
    assert overridden.digest(*TRAINING_SECTIONS) != DEFAULT_SETTINGS.digest(
        *TRAINING_SECTIONS
    )
    assert overridden.digest("backtest") == DEFAULT_SETTINGS.digest("backtest")
    for invalid_overrides in (
        {"backtest": {"cost": 1}},
        {"backtest": {"threshold": 1.5}},
        {"validation": {"train_mode": "sliding"}},
    ):
        with pytest.raises(ValueError):
            DEFAULT_SETTINGS.changed(invalid_overrides)
