"""Tests for versioned tables and shared storage directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from barloom.sources import folders
from barloom.sources.versioned import Table

SCHEMA = "key int, value string"


def rows(spark, *pairs):
    return spark.sql(
        f"select * from values {', '.join(map(repr, pairs))} as pairs(key, value)"
    )


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_replace_and_time_travel(spark, out_dir):
    table = Table(spark, out_dir, ["key"], SCHEMA)
    assert collect_sorted(table.read()) == []
    table.add(rows(spark, (1, "a"), (2, "b")))
    table.add(rows(spark, (2, "c")))
    assert collect_sorted(table.read()) == [(1, "a"), (2, "c")]
    table.replace(rows(spark, (3, "d")))
    assert collect_sorted(table.read()) == [(3, "d")]
    assert collect_sorted(table.read(before=2)) == [(1, "a"), (2, "b")]


def test_precedence_overrides_write_order(spark, out_dir):
    table = Table(spark, out_dir, ["key"], precedence=["value"])
    table.add(rows(spark, (1, "b")))
    table.add(rows(spark, (1, "a")))
    assert collect_sorted(table.read()) == [(1, "b")]


def test_add_skips_already_committed_version(spark, out_dir):
    table = Table(spark, out_dir)
    table.add(rows(spark, (1, "a")), version=7)
    assert (
        collect_sorted(table.add(lambda: pytest.fail("built again"), version=7))
        == collect_sorted(table.read())
        == [(1, "a")]
    )


def test_uncommitted_write_is_ignored(spark, out_dir):
    table = Table(spark, out_dir)
    table.replace(rows(spark, (1, "a")))
    no_marker_writer = rows(spark, (9, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(f"{out_dir}/commit={2:018d}-full-abcdef")
    assert collect_sorted(table.read()) == [(1, "a")]
    table.replace(rows(spark, (2, "b")), version=2)
    assert collect_sorted(table.read()) == [(2, "b")]


def count_folders_read(table):
    return len({Path(file).parent for file in table.read().inputFiles()})


def test_deltas_are_compacted_into_full_snapshot(spark, out_dir):
    table = Table(spark, out_dir, ["key"], min_deltas=2)
    for i in range(4):
        table.add(rows(spark, (i % 3, str(i))))
    assert (
        collect_sorted(table.read()) == [(0, "3"), (1, "1"), (2, "2")]
        and count_folders_read(table) == 2
    )
    assert collect_sorted(table.written_in(3)) == [(2, "2")]


def test_large_snapshot_is_not_rewritten_for_small_deltas(spark, out_dir):
    table = Table(spark, out_dir, ["key"], min_deltas=2)
    table.replace(
        spark.range(10_000).selectExpr("int(id) as key", "string(id) as value")
    )
    for key in range(3):
        table.add(rows(spark, (key, "new")))
    assert (
        table.read().count() == 10_000
        and table.read().filter("value = 'new'").count() == 3
    )
    assert (
        len(list(Path(out_dir).glob("*-full-*"))) == 1
        and count_folders_read(table) == 3
    )


def test_compaction_limits_directories_read_over_many_appends(spark, out_dir):
    table = Table(spark, out_dir, schema=SCHEMA, min_deltas=3)
    dir_counts = []
    for i in range(30):
        table.add(rows(spark, (i, "a")), version=i)
        dir_counts.append(count_folders_read(table))
    assert (max(dir_counts), dir_counts[-1]) == (7, 4)
    assert collect_sorted(Table(spark, out_dir).read()) == [(i, "a") for i in range(30)]
    assert (
        collect_sorted(table.written_in(27)) == [(27, "a")]
        and table.read(before=20).count() == 20
    )


def test_reading_missing_table_without_schema_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        Table(spark, out_dir).read()


def test_list_names_handles_special_characters_in_path(spark, tmp_path):
    directory = tmp_path / "a, b%20"
    assert folders.list_names(spark, str(directory)) == []
    directory.mkdir()
    assert folders.list_names(spark, str(directory)) == []
    for name in ("x", "y,z"):
        (directory / name).mkdir()
    for path_variant in (f"{directory}/", f"file://{directory}", f"{directory}/x/.."):
        assert sorted(folders.list_names(spark, path_variant)) == ["x", "y,z"]


def test_cluster_requires_shared_checkpoint_dir():
    def make_session(master, **conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        folders.get_shared_root(
            make_session("yarn", **{folders.CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(folders.get_shared_root(make_session("local[2]"))).is_dir()
    with pytest.raises(ValueError, match=folders.CHECKPOINT_DIR_KEY):
        folders.get_shared_root(make_session("yarn"))


def test_scratch_context_removes_only_its_own_tables(spark):
    def create_scratch_file():
        return Path(
            folders.materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        )

    existing_file = create_scratch_file()
    with folders.short_lived_scratch(spark):
        scoped_file = create_scratch_file()
        assert scoped_file.exists()
    assert existing_file.exists() and not scoped_file.exists()
