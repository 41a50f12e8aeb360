"""Maintained tables: latest wins, replays change nothing, batches write what they change."""

import datetime as dt

from courtside.sources.changes import compact, current_rows, is_outweighed, last_change, read_changes, upsert_latest, without_replaced

LATEST = ["k"], ["t"]
T0 = dt.datetime(2020, 1, 1)


def batches(spark):
    schema = "k long, v string, t timestamp"
    return [spark.createDataFrame(rows, schema) for rows in (
        [(1, "a", T0), (2, "b", T0)],
        [(1, "old", T0 - dt.timedelta(days=1)), (2, "same", T0), (3, "c", T0)],
        [(1, "new", T0 + dt.timedelta(days=1))])]


def test_upsert_latest_and_replay(spark, tmp_path):
    table = str(tmp_path / "tbl")
    parts = batches(spark)
    for b in parts:
        upsert_latest(b, table, *LATEST)

    def state(until=None):
        return {r.k: r.v for r in current_rows(spark, table, parts[0].schema, *LATEST, until).collect()}

    assert state() == {1: "new", 2: "b", 3: "c"} and state(1) == {1: "a", 2: "b"}
    added, replaced = upsert_latest(parts[1], table, *LATEST)
    assert added.isEmpty() and replaced.isEmpty() and last_change(spark, table) == 3


def test_a_change_holds_its_rows_only_and_compaction_alters_no_state(spark, tmp_path):
    table = str(tmp_path / "tbl")
    parts = batches(spark)
    schema = parts[0].schema
    for b in parts:
        upsert_latest(b, table, *LATEST)
    assert read_changes(spark, table, schema).count() == 4 and is_outweighed(spark, table)
    states = [sorted(current_rows(spark, table, schema, *LATEST, v).collect()) for v in (1, 2, 3)]
    compact(spark, table, schema, without_replaced(*LATEST))
    assert read_changes(spark, table, schema).count() == 3 and not is_outweighed(spark, table)
    assert [sorted(current_rows(spark, table, schema, *LATEST, v).collect()) for v in (1, 2, 3)] == states


def test_a_repeated_batch_takes_its_own_place(spark, tmp_path):
    table = str(tmp_path / "tbl")
    first, _, last = batches(spark)
    for b, version in ((first, 1), (last, 2), (last, 2)):
        added, replaced = upsert_latest(b, table, *LATEST, version=version)
    assert [r.v for r in added.collect()] == ["new"] and [r.v for r in replaced.collect()] == ["a"]


def test_repeated_null_and_equal_keys_within_a_batch(spark, tmp_path):
    table = str(tmp_path / "tbl")
    later = T0 + dt.timedelta(days=1)
    schema = "k long, v string, t timestamp"
    first = spark.createDataFrame([(1, "a", T0), (1, "a", T0), (2, "b", T0), (2, "newer", later), (None, "n", T0)], schema)
    second = spark.createDataFrame([(None, "n2", later), (1, "late", T0 - dt.timedelta(days=1)), (2, "newest", later + dt.timedelta(days=1)), (3, "c", T0)], schema)
    added, replaced = upsert_latest(first, table, *LATEST)
    assert sorted(r.v for r in added.collect()) == ["a", "n", "newer"] and replaced.isEmpty()
    added, replaced = upsert_latest(second, table, *LATEST)
    assert sorted(r.v for r in added.collect()) == ["c", "n2", "newest"] and sorted(r.v for r in replaced.collect()) == ["n", "newer"]
    assert sorted(r.v for r in current_rows(spark, table, first.schema, *LATEST).collect()) == ["a", "c", "n2", "newest"]


def test_reading_the_latest_rows_moves_no_whole_rows(spark, tmp_path, capsys):
    table = str(tmp_path / "tbl")
    parts = batches(spark)
    for b in parts:
        upsert_latest(b, table, *LATEST)
    now = current_rows(spark, table, parts[0].schema, *LATEST)
    now.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sorted(r.v for r in now.collect()) == ["b", "c", "new"]
