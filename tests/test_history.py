"""Histories of records on hand-written snapshots; all people here are made up."""

from datetime import date

import pytest

from tablewright.sources.history import load_snapshot, read_history

SCHEMA = "emp_id long, name string, salary int"
DAYS = [date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31)]


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def snap(spark, *people):
    return spark.createDataFrame(list(people), SCHEMA)


def test_changed_gone_new_and_returning_records(spark, scratch):
    path = f"{scratch}/history"
    load_snapshot(snap(spark, (1, "Ann", 10), (2, "Bob", None), (3, "Cy", 30), (4, None, None)), path, "emp_id", DAYS[0])
    load_snapshot(snap(spark, (1, "Ann", 11), (2, "Bob", None), (4, None, None), (5, "Di", 50)), path, "emp_id", DAYS[1])
    found = load_snapshot(snap(spark, (1, "Ann", 10), (2, "bob", None), (3, "Cy", 30), (4, None, None), (5, "Di", 50)),
                          path, "emp_id", DAYS[2])
    a, b, c = DAYS
    expected = sorted([
        (1, "Ann", 10, a, b, False), (1, "Ann", 11, b, c, False), (1, "Ann", 10, c, None, True),
        (2, "Bob", None, a, c, False), (2, "bob", None, c, None, True),
        (3, "Cy", 30, a, b, False), (3, "Cy", 30, c, None, True),
        (4, None, None, a, None, True), (5, "Di", 50, b, None, True)], key=str)
    assert rows(found) == expected


def test_loading_again_changes_nothing(spark, scratch):
    path = f"{scratch}/history"
    load_snapshot(snap(spark, (1, "Ann", 10), (2, "Bob", 20)), path, "emp_id", DAYS[0])
    second = snap(spark, (1, "Ann", 12), (3, "Cy", 30))
    first = rows(load_snapshot(second, path, "emp_id", DAYS[1]))
    assert rows(load_snapshot(second, path, "emp_id", DAYS[1])) == first
    # A snapshot put right on the same day replaces the versions opened on it.
    mended = rows(load_snapshot(snap(spark, (1, "Ann", 13), (3, "Cy", 30)), path, "emp_id", DAYS[1]))
    assert mended == sorted([(1, "Ann", 10, DAYS[0], DAYS[1], False), (1, "Ann", 13, DAYS[1], None, True),
                             (2, "Bob", 20, DAYS[0], DAYS[1], False), (3, "Cy", 30, DAYS[1], None, True)], key=str)


def test_a_stopped_load_leaves_the_history_as_it_was(spark, scratch):
    path = f"{scratch}/history"
    people = snap(spark, (1, "Ann", 10))
    before = rows(load_snapshot(people, path, "emp_id", DAYS[0]))
    # Versions of a load that never got listed.
    people.selectExpr("*", "date'2024-01-31' as valid_from", "date'2024-02-29' as valid_to", "'x' as load",
                      "'closed' as state").write.mode("append").partitionBy("load", "state").parquet(f"{path}/versions")
    assert rows(read_history(spark, path, people.schema)) == before
    assert rows(load_snapshot(people, path, "emp_id", DAYS[1])) == before


def test_null_and_repeated_keys_and_empty_snapshots(spark, scratch):
    path = f"{scratch}/history"
    assert rows(load_snapshot(snap(spark), path, "emp_id", DAYS[0])) == []
    found = load_snapshot(snap(spark, (None, "x", 1), (1, "b", 2), (1, "a", 3), (1, "a", 3)), path, "emp_id", DAYS[1])
    assert rows(found) == [(1, "a", 3, DAYS[1], None, True)]
    assert rows(load_snapshot(snap(spark), path, "emp_id", DAYS[2])) == [(1, "a", 3, DAYS[1], DAYS[2], False)]


def test_an_older_snapshot_is_refused(spark, scratch):
    load_snapshot(snap(spark, (1, "Ann", 10)), f"{scratch}/h", "emp_id", DAYS[1])
    with pytest.raises(ValueError, match="older"):
        load_snapshot(snap(spark), f"{scratch}/h", "emp_id", DAYS[0])
