"""Tests for text file I/O, stored tables and scratch directories."""

import random
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from shelfscore.plans.scratch import materialize, scratch_scope, shared_folder
from shelfscore.sources import stored
from shelfscore.sources.filesystem import Folder
from shelfscore.sources.lines import read_lines, unpack_lines
from shelfscore.sources.replay import split_evenly
from shelfscore.sources.stored import StoredTable, read_table
from shelfscore.sources.tables import LINE_SCHEMA
from tests.support import (
    assert_same_rows,
    make_df,
    read_text_files,
    collect_rows,
    settings,
    stop_before_commit,
    write_text,
)


def test_lines_are_numbered_and_ordered_across_splits_and_files(spark, tmp_path):
    lines = [
        "" if number % 7 == 0 else f"é{number}" * (number % 40) for number in range(900)
    ]
    for name, part in (
        ("a", lines[:100]),
        ("b", []),
        ("c", lines[100:800]),
        ("d", lines[800:]),
    ):
        write_text(part, tmp_path / name)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        numbered_df = read_lines(spark, str(tmp_path), numbered=True)
        assert_same_rows(
            numbered_df.select("line_no", "raw_line"), enumerate(lines, start=1)
        )
        assert collect_rows(
            read_lines(spark, str(tmp_path)).orderBy("position").select("raw_line")
        ) == list(zip(lines))


def test_unpack_lines_preserves_order(spark, tmp_path):
    numbered_lines = [
        (10 * number, f" line {number}" if number % 5 else "") for number in range(200)
    ]
    archive_df = make_df(
        spark, random.Random(1).sample(numbered_lines, len(numbered_lines)), LINE_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert read_text_files(unpack_lines(archive_df, str(tmp_path / "text"))) == [
            line for _, line in numbered_lines
        ]


def test_unpack_lines_caps_file_count_to_keep_file_names_sortable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shelfscore.sources.lines._MAX_ORDERED_FILES", 3)
    archive_df = make_df(
        spark, [(-number, str(number)) for number in range(200)], LINE_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        output_dir = unpack_lines(archive_df, str(tmp_path / "text"))
    assert read_text_files(output_dir) == [
        str(number) for number in reversed(range(200))
    ]
    assert len(list(Path(output_dir).glob("part-*"))) == 3


def test_appends_are_compacted_without_relisting_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "APPENDS_PER_MERGE", 3)
    table = StoredTable(spark, str(tmp_path))
    table.append(spark.range(1), progress=0)
    with monkeypatch.context() as patched:
        patched.delattr(Folder, "names")
        for batch_id in range(1, 14):
            table.append(spark.range(batch_id, batch_id + 1), progress=batch_id)
    df = read_table(spark, str(tmp_path))
    assert_same_rows(df, zip(range(14)))
    assert len({Path(file).parent for file in df.inputFiles()}) == 4
    assert table.progress() == 13


def test_upserts_match_reference_dict_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_CHANGE_SETS", 2)
    rng, expected, table = random.Random(1), {}, StoredTable(spark, str(tmp_path))
    for batch_id, size in enumerate([3000, 5, 0, 5, 5, 5, 3000, 3000, 5, 5]):
        changes = [
            (rng.random(), key, rng.random() < 0.3)
            for key in rng.sample(range(size + 3), size)
        ]
        table.upsert(
            make_df(spark, changes, "value double, key int, deleted boolean").coalesce(
                1
            ),
            ["key"],
            batch_id,
        )
        expected |= {key: None if deleted else value for value, key, deleted in changes}
        assert_same_rows(
            table.read(),
            [(value, key) for key, value in expected.items() if value is not None],
        )
        assert table.progress() == batch_id
    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_dirs) <= 3 and "v0000000001" not in active_dirs
    assert {Path(path).name for path in table.obsolete_paths()} == {
        path.name for path in tmp_path.iterdir()
    } - active_dirs


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    path = str(tmp_path / "log")
    table = StoredTable(spark, path)
    with stop_before_commit("log"):
        table.append(spark.range(9), progress=0)
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    table.append(spark.range(2), progress=0)
    with stop_before_commit("log"):
        table.append(spark.range(9), progress=1)
    table.append(spark.range(1), progress=1)
    assert_same_rows(table.read(), [(0,), (0,), (1,)])


def test_scratch_scope_removes_only_data_materialized_in_scope(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    with scratch_scope(spark):
        scoped_dir = (
            materialize(spark.range(3), "inside").inputFiles()[0].rpartition("/")[0]
        )
        assert (
            shared_folder(spark).removeprefix("file:") in scoped_dir
            and Folder(spark, scoped_dir).exists()
        )
    assert not Folder(spark, scoped_dir).exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_spark)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert shared_folder(fake_spark) == "hdfs:///shared"


def test_batches_are_consecutive_and_complete(spark):
    values = [*range(-50, 50), *[7] * 100]
    batches = split_evenly(make_df(spark, zip(values), "number bigint"), "number", 4)
    assert [
        value for batch in batches for (value,) in sorted(collect_rows(batch))
    ] == sorted(values)


def test_temp_file_from_interrupted_write_does_not_block_retry(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with mock.patch.object(
        Folder, "rename", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        folder.create_text("_LAYOUT", "first")
    folder.create_text("_LAYOUT", "second")
    assert folder.read_text("_LAYOUT") == "second"
