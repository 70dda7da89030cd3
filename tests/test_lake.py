"""Lakes written by several jobs: whole writes, backfills, keyed merges, compaction and erasure, on made-up rows."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from basketflow.sources import lake, manifest

DAY = dt.date(2024, 1, 1)


def frame(spark, rows, schema="k string, v double, day date"):
    return spark.createDataFrame(rows, schema)


def held(spark, path):
    return sorted((tuple(r) for r in lake.lake_merged_scan(spark, path).collect()), key=str)


def test_appends_merge_fields_and_skip_retried_batches(spark, scratch):
    path = f"{scratch}/lake"
    assert lake.append_lake(frame(spark, [("a", 1.0, DAY)]), path, "day", writer="s1", batch=0)
    assert not lake.append_lake(frame(spark, [("a", 1.0, DAY)]), path, "day", writer="s1", batch=0)
    assert lake.append_lake(frame(spark, [("b", None, "x", 2)], "k string, day date, extra string, n int"), path, "day", writer="s2", batch=0)
    assert held(spark, path) == sorted([("a", 1.0, None, None, DAY), ("b", None, "x", 2, None)], key=str)
    with pytest.raises(ValueError, match="field k is string"):
        lake.append_lake(frame(spark, [(1, 1.0, DAY)], "k int, v double, day date"), path, "day")
    assert lake.partition_values(spark, path) == ["2024-01-01"]


def test_empty_writes_leave_a_readable_lake(spark, scratch):
    path = f"{scratch}/lake"
    lake.append_lake(frame(spark, []), path, "day")
    assert held(spark, path) == [] and lake.lake_merged_scan(spark, path).columns == ["k", "v", "day"]
    assert lake.backfill_lake(spark, frame(spark, [("a", 1.0, None), ("a", 1.0, None)]), path, ["k", "day"]) == 1
    assert lake.backfill_lake(spark, frame(spark, [("a", 2.0, None)]), path, ["k", "day"]) == 0


def test_two_writers_at_once_both_land(spark, scratch):
    """The second write is published between the first one's reading and publishing of the manifest."""
    path = f"{scratch}/lake"
    folders = manifest.write_part(frame(spark, [("a", 1.0, DAY)]), path, "day")
    turns = []

    def add(now):
        if not turns:
            lake.append_lake(frame(spark, [("b", 1.0, DAY)]), path, "day")
        turns.append(now.version)
        return lake._added(now, frame(spark, []), "day", folders)

    manifest.change_manifest(spark, path, add)
    assert turns == [0, 1] and [r[0] for r in held(spark, path)] == ["a", "b"]


def test_a_keyed_lake_holds_one_row_per_key(spark, scratch):
    path = f"{scratch}/keyed"

    def merge(rows, batch):
        return lake.merge_lake(frame(spark, rows, "k string, v double, b int"), path, ["k"], "b", "s", batch)

    assert merge([("a", 1.0, 0), ("b", 1.0, 1), (None, 1.0, None)], 0)
    before = manifest.read_manifest(spark, path)
    assert merge([("a", 2.0, 0), ("c", 3.0, 0)], 1) and not merge([("a", 9.0, 0)], 1)
    assert held(spark, path) == sorted([("a", 2.0, 0), ("b", 1.0, 1), ("c", 3.0, 0), (None, 1.0, None)], key=str)
    assert [p[-3:] for p in manifest.read_manifest(spark, path).superseded] == ["b=0"]
    assert manifest.remove_superseded(spark, path, keep=1) == [] and len(manifest.read_manifest(spark, path).superseded) == 1
    assert manifest.remove_superseded(spark, path) == [] and manifest.read_manifest(spark, path).superseded == ()
    untouched = {p for p in before.paths if not p.endswith("b=0")}
    assert untouched <= set(manifest.read_manifest(spark, path).paths)


def test_compaction_keeps_rows_and_readers(spark, scratch):
    path = f"{scratch}/lake"
    rows = [(f"k{i % 7}", None if i % 5 == 0 else float(i), DAY if i % 3 else None) for i in range(40)]
    for i in range(0, 40, 10):
        lake.append_lake(frame(spark, rows[i : i + 10]).repartition(3), path, "day")
    reader, before = lake.lake_merged_scan(spark, path), held(spark, path)
    report = {r.day: (r.rows, r.files_before > 3, r.files_after) for r in lake.compact_lake(spark, path, "day").collect()}
    assert report == {DAY: (26, True, 1), None: (14, True, 1)}
    assert held(spark, path) == before == sorted((tuple(r) for r in reader.collect()), key=str)
    assert len(manifest.read_manifest(spark, path).paths) == 2
    assert {r.files_before for r in lake.compact_lake(spark, path, "day").collect()} == {1}
    many = lake.compact_lake(spark, path, "day", file_bytes=300)
    assert max(r.files_after for r in many.collect()) > 1 and held(spark, path) == before


def test_compaction_that_would_change_rows_keeps_the_old_files(spark, scratch, monkeypatch):
    path = f"{scratch}/lake"
    lake.append_lake(frame(spark, [("a", 1.0, DAY), ("b", 1.0, DAY)]), path, "day")
    write = lake.write_part
    monkeypatch.setattr(lake, "write_part", lambda rows, *rest: write(rows.where("k = 'a'"), *rest))
    with pytest.raises(RuntimeError, match="changed rows"):
        lake.compact_lake(spark, path, "day")
    assert [r[0] for r in held(spark, path)] == ["a", "b"]


def test_compaction_writes_without_sorting(spark, scratch, monkeypatch):
    path, key, seen = f"{scratch}/lake", "spark.sql.maxConcurrentOutputFileWriters", []
    lake.append_lake(frame(spark, [("a", 1.0, DAY), ("b", 1.0, None)]), path, "day")
    write, before = lake.write_part, spark.conf.get(key)
    monkeypatch.setattr(lake, "write_part", lambda *args: seen.append(int(spark.conf.get(key))) or write(*args))
    lake.compact_lake(spark, path, "day")
    assert len(seen) == 1 and seen[0] > 0 and spark.conf.get(key) == before


def test_erasure_rewrites_rows_where_they_are_read(spark, scratch, monkeypatch):
    path, plans = f"{scratch}/lake", []
    lake.append_lake(frame(spark, [(f"k{i}", 1.0, DAY if i % 2 else None) for i in range(20)]).repartition(4), path, "day")
    before, files, write = held(spark, path), len(glob.glob(f"{path}/part=*/*/*.parquet")), lake.write_part
    monkeypatch.setattr(lake, "write_part", lambda rows, *rest: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or write(rows, *rest))
    lake.erase_rows(spark, path, "k", frame(spark, [("k1",), ("k2",)], "k string"))
    assert len(plans) == 1 and "Repartition" not in plans[0]
    assert held(spark, path) == [r for r in before if r[0] not in ("k1", "k2")]
    assert len(glob.glob(f"{path}/part=*/*/*.parquet")) <= files


def test_erased_rows_are_gone_from_every_file(spark, scratch):
    path = f"{scratch}/lake"
    for i in range(4):
        lake.append_lake(frame(spark, [(f"k{i}", 1.0, DAY), ("gone", float(i), DAY if i < 2 else None), (None, 1.0, DAY)][: 3 if i % 2 else 1]), path, "day")
    lake.append_lake(frame(spark, [(f"z{i}", 1.0, DAY) for i in range(50)] + [("gone", 1.0, DAY)]).repartition(4), path, "day")
    before = held(spark, path)
    report = lake.erase_rows(spark, path, "k", frame(spark, [("gone",), ("nobody",), ("gone",), (None,)], "k string"))
    assert [tuple(r) for r in report.collect()] == [("gone", 3)]
    assert held(spark, path) == [r for r in before if r[0] != "gone"]
    everything = spark.read.parquet(*glob.glob(f"{path}/part=*/*/*.parquet"))
    assert everything.where("k = 'gone'").isEmpty() and everything.count() == len(before) - 3
    assert lake.erase_rows(spark, path, "k", frame(spark, [("gone",)], "k string")).collect() == []


def test_only_own_files_are_removed(spark, scratch, monkeypatch):
    path = f"{scratch}/lake"
    lake.append_lake(frame(spark, [("a", 1.0, DAY)]), path, "day")
    monkeypatch.setattr(manifest, "_written", set())
    lake.erase_rows(spark, path, "k", frame(spark, [("a",)], "k string"))
    assert held(spark, path) == []
    assert len(manifest.remove_superseded(spark, path)) == 1 and glob.glob(f"{path}/part=*/*/*.parquet")


def test_plain_folders_read_with_merged_schemas(spark, scratch):
    frame(spark, [("a",)], "k string").write.parquet(f"{scratch}/x")
    frame(spark, [("b", 2)], "k string, n int").write.mode("append").parquet(f"{scratch}/x")
    assert sorted(lake.lake_merged_scan(spark, f"{scratch}/x").select("k", F.col("n")).collect()) == [("a", None), ("b", 2)]
