"""Operators on small hand-built frames, including NULLs, ties, blanks and repeated rows.

All names, companies and amounts below are made up for the tests.
"""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.functions.dates import day_of_week, parse_mdy
from tablewright.functions.numeric import exact_mean
from tablewright.functions.text import ci_ai, str_concat
from tablewright.operators import cleaning as c
from tablewright.operators import mutation, quality, schema
from tablewright.operators.joins import join_null_safe, with_group_aggregate
from tablewright.operators.ranking import (
    dense_ids, number_within_groups, prefix_max_before, rank_within, running_sum, running_total, top_per_group)
from tablewright.sources import catalog


@pytest.fixture
def salaries(spark):
    rows = [(1, "A", Decimal("10.00")), (2, "A", Decimal("10.00")), (3, "A", Decimal("5.00")),
            (4, "A", None), (5, "B", Decimal("7.00")), (6, "B", Decimal("9.00")),
            (7, None, Decimal("1.00")), (8, None, Decimal("1.00")), (9, "C", None)]
    return spark.createDataFrame(rows, "id long, grp string, v decimal(8,2)")


def test_rank_within_equals_window_rank(salaries):
    for nulls_first in (True, False):
        order = F.col("v").desc_nulls_first() if nulls_first else F.col("v").desc_nulls_last()
        want = {r.id: r.r for r in salaries.select(
            "id", F.rank().over(Window.partitionBy("grp").orderBy(order)).alias("r")).collect()}
        got = {r.id: r.r for r in rank_within(salaries, ["grp"], "v", "r", nulls_first=nulls_first).collect()}
        assert got == want


def test_top_per_group_keeps_ties_and_nulls_first(salaries):
    got = sorted(r.id for r in top_per_group(salaries, ["grp"], "v").collect())
    assert got == [4, 6, 7, 8, 9]
    got_last = sorted(r.id for r in top_per_group(salaries, ["grp"], "v", nulls_first=False).collect())
    assert got_last == [1, 2, 6, 7, 8, 9]


def test_running_total_shares_totals_on_equal_dates(spark):
    rows = [(date(2020, 1, 1), Decimal("1.00")), (date(2020, 1, 1), Decimal("2.00")),
            (date(2020, 1, 3), None), (date(2020, 1, 2), Decimal("-4.00"))]
    df = spark.createDataFrame(rows, "d date, v decimal(8,2)")
    got = sorted((r.d, r.t) for r in running_total(df, "d", "v", "t").collect())
    want = sorted((r.d, r.t) for r in df.select(
        "d", F.sum("v").over(Window.orderBy("d").rangeBetween(Window.unboundedPreceding, 0)).alias("t")).collect())
    assert got == want


def test_number_within_groups_numbers_each_group_densely(spark):
    rows = [("x",)] * 50 + [("y",)] * 3 + [(None,)] * 4
    df = spark.createDataFrame(rows, "k string")
    out = number_within_groups(df, [F.col("k")], "n", salt_buckets=7).collect()
    by = {}
    for r in out:
        by.setdefault(r.k, []).append(r.n)
    assert {k: sorted(v) for k, v in by.items()} == {"x": list(range(1, 51)), "y": [1, 2, 3],
                                                      None: [1, 2, 3, 4]}


def test_dense_ids_follow_the_order(spark):
    rows = [(i % 7, f"n{i % 5}") for i in range(200)] + [(None, "z")]
    df = spark.createDataFrame(rows, "a int, b string")
    out = dense_ids(df, [F.col("a").asc_nulls_last(), F.col("b").asc()], "id", num_partitions=5).collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, 202))
    ordered = [(r.a, r.b) for r in sorted(out, key=lambda r: r.id)]
    assert ordered == sorted(ordered, key=lambda t: (t[0] is None, t[0] if t[0] is not None else 0, t[1]))


def test_prefix_max_before_matches_brute_force(spark):
    vals = [5, 3, 9, 1, 9, 2, 12, 4, 4, 13]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(vals)], "file string, pos long, v int")
    got = {r.pos: r.m for r in prefix_max_before(df, ["file", "pos"], "v", "m", block_rows=3).collect()}
    want = {i: (max(vals[:i]) if i else None) for i in range(len(vals))}
    assert got == want


def test_parse_mdy_edge_cases(spark):
    texts = ["3/6/2023", "03/06/2023", "2/30/2023", "13/1/2022", "2022-07-14", "3/6/23", None, " 3/6/2023"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_mdy("t").alias("d")).collect()]
    assert got == [date(2023, 3, 6), date(2023, 3, 6), None, None, None, None, None, None]


def test_day_of_week_sunday_is_zero(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-01-07 10:00:00' AS ts")
    assert df.select(day_of_week("ts")).first()[0] == 0


def test_exact_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.25"), 2), (Decimal("-0.25"), 2), (Decimal("1.00"), 3),
                                (None, 0), (Decimal("5.00"), 0)], "s decimal(10,2), n long")
    got = [r.m for r in df.select(exact_mean("s", "n").alias("m")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.33"), None, None]


def test_str_concat_skips_nulls(spark):
    df = spark.createDataFrame([("Ann", None), (None, None), ("Ann", "Lee")], "a string, b string")
    got = [r.x for r in df.select(str_concat(F.col("a"), F.lit(" "), F.col("b")).alias("x")).collect()]
    assert got == ["Ann ", " ", "Ann Lee"]


def test_case_and_accent_insensitive_equality(spark):
    df = spark.createDataFrame([("Dunténelly",), ("DUNTENELLY",), (" Duntenelly",), (None,)], "c string")
    assert c.lookup_entity(df, "c", "duntenelly").count() == 2
    assert df.where(ci_ai("c") == "dunténelly").count() == 2


@pytest.fixture
def reports(spark):
    # Made-up layoff-style rows: copies differing only in case/accents, blanks, NULLs.
    rows = [("Acme", "x", 1), ("ACME", "x", 1), ("Ácme", "x", 1), ("Acme", "x", 1),
            ("Acme ", "x", 1), (None, "y", None), (None, "y", None), ("Bo", None, 2)]
    return spark.createDataFrame(rows, "company string, place string, n int")


def test_find_and_remove_duplicates_laws(reports):
    total = reports.count()
    kept = c.remove_duplicates(reports)
    dups = c.find_duplicates(reports, reports.columns, "row_num")
    assert kept.count() + dups.count() == total
    assert c.remove_duplicates(kept).count() == kept.count()
    nums = sorted(r.row_num for r in dups.collect())
    assert nums == [2, 2, 3, 4]


def test_expand_range_splits_large_counts(spark):
    df = spark.createDataFrame([("a", 10, 25), ("b", 0, 1)], "k string, off long, n long")
    out = c.expand_range(df, "off", "n", "i", chunk=4).collect()
    assert sorted(r.i for r in out if r.k == "a") == list(range(11, 36))
    assert [r.i for r in out if r.k == "b"] == [1]


def test_backfill_prefers_non_blank_and_keeps_row_count(spark):
    rows = [("Acme", None), ("acme", " "), ("ACME", ""), ("Acme", "Retail"), ("Bo", " "),
            ("Bo", ""), (None, None), ("Cy", None)]
    df = spark.createDataFrame(rows, "company string, industry string")
    out = c.backfill_from_peers(df, "company", "industry").collect()
    assert len(out) == len(rows)
    got = sorted(("" if r.company is None else r.company, "-" if r.industry is None else r.industry)
                 for r in out)
    assert got == sorted([("Acme", "Retail"), ("acme", "Retail"), ("ACME", ""), ("Acme", "Retail"),
                          ("Bo", ""), ("Bo", ""), ("", "-"), ("Cy", "-")])


def test_preview_backfill_equals_self_join(spark):
    rows = [("Acme", None), ("acme", " "), ("ACME", ""), ("Acme", "Retail"), ("Bo", " "), (None, None)]
    df = spark.createDataFrame(rows, "company string, industry string")
    def key(pair):
        return tuple("<null>" if v is None else v for v in pair)
    got = sorted(((r.target_null, r.source_value) for r in c.preview_backfill(df, "company", "industry").collect()),
                 key=key)
    want = sorted(((t[1], d[1]) for t in rows for d in rows
                  if t[0] is not None and d[0] is not None and t[0].lower() == d[0].lower()
                  and (t[1] is None or t[1] == " ") and d[1] is not None), key=key)
    assert got == want


def test_update_where_sees_the_old_row(spark):
    df = spark.createDataFrame([(1, "a", Decimal("1.00"))], "id int, t string, s decimal(8,2)")
    out = mutation.update_where(df, F.col("t") == "a", {"t": F.lit("b"), "s": F.when(F.col("t") == "a", 9)})
    row = out.first()
    assert (row.t, row.s) == ("b", Decimal("9.00"))
    kept = mutation.delete_where(df, F.lit(None).cast("boolean"))
    assert kept.count() == 1


def test_quality_checks(spark):
    rows = [(1, "a", date(1990, 1, 1)), (1, None, date(2030, 1, 1)), (None, "c", None), (2, "d", date(1980, 1, 1))]
    df = spark.createDataFrame(rows, "id long, name string, born date")
    checked = quality.with_rule_violations(df, "id", not_null=["name"], keys=["id"],
                                           predicates=[("birth_check", F.col("born") < F.lit(date(2025, 1, 1)))])
    got = sorted((r.row_id or -1, r.rule) for r in quality.violation_rows(checked, "t", "id").collect())
    assert got == [(-1, "primary_key"), (1, "birth_check"), (1, "not_null:name"),
                   (1, "primary_key"), (1, "primary_key")]
    assert quality.check_not_null(df, ["name"], "id").count() == 1
    assert quality.check_primary_key(df, ["id"], "id").count() == 3
    assert quality.check_predicate(df, "b", F.col("born") < F.lit(date(2025, 1, 1)), "id").count() == 1


def test_schema_changes_raise_without_change(spark):
    df = spark.createDataFrame([(1, "x")], "id long, job_position string")
    with pytest.raises(schema.SchemaChangeError):
        schema.add_column(df, "id", "int")
    with pytest.raises(schema.SchemaChangeError):
        schema.rename_column(df, "missing", "x")
    out = schema.rename_column(schema.add_column(df, "end_date", "date"), "job_position", "position_title")
    assert out.columns == ["id", "position_title", "end_date"]


def test_apply_defaults_keeps_explicit_nulls(spark):
    from pyspark.sql import types as T
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("d", T.DateType()),
                           T.StructField("s", T.StringType())])
    given = spark.createDataFrame([(1, None)], "id long, s string")
    row = schema.apply_defaults(given, target, {"d": F.lit(date(2025, 1, 1))}).first()
    assert (row.id, row.d, row.s) == (1, date(2025, 1, 1), None)


def test_group_aggregate_join_is_null_safe(spark, salaries):
    out = with_group_aggregate(salaries, ["grp"], {"n": F.count("v")})
    assert {(r.id, r.n) for r in out.collect()} >= {(7, 2), (9, 0)}
    joined = join_null_safe(salaries, salaries.select("grp").distinct(), ["grp"])
    assert joined.count() == salaries.count()


def test_measured_size_counts_fixed_widths_and_text_octets(spark):
    from tablewright.operators.joins import ROW_OVERHEAD_BYTES, measured_size
    df = spark.createDataFrame([(1, "ab", 2.0), (2, None, 3.0), (3, "é", None)], "k int, s string, x double")
    rows, size = measured_size(df)
    assert rows == 3
    assert size == 3 * (4 + 8 + ROW_OVERHEAD_BYTES) + 2 + 2


def test_attach_small_joins_the_same_rows_either_way(spark):
    from tablewright.operators.joins import attach_small
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    stats = spark.createDataFrame([(1, 10), (None, 30)], "k int, n int")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    broadcast = sorted((tuple(r) for r in attach_small(rows, stats, ["k"]).collect()), key=key)
    shuffled = sorted((tuple(r) for r in attach_small(rows, stats, ["k"], max_bytes=0).collect()), key=key)
    assert broadcast == shuffled == [(1, "a", 10), (1, "b", 10), (None, "d", 30)]


def test_dense_ids_split_a_run_of_equal_rows_over_partitions(spark):
    from tablewright.operators.ranking import dense_ids
    rows = [(0, "hot")] * 300 + [(i, "cold") for i in range(1, 31)]
    df = spark.createDataFrame(rows, "v int, s string")
    ids = dense_ids(df, [F.col("v").asc()], "id", num_partitions=6)
    per_partition = ids.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_partition) < 300
    got = ids.collect()
    assert sorted(r.id for r in got) == list(range(1, 331))
    assert {r.id for r in got if r.s == "hot"} == set(range(1, 301))


def test_rank_within_splits_a_hot_group_and_keeps_exact_ranks(spark):
    from pyspark.sql import Window
    rows = [(1, i % 97) for i in range(400)] + [(2, i) for i in range(5)] + [(None, 3), (None, None)]
    df = spark.createDataFrame(rows, "g int, v int")
    want = sorted(tuple(r) for r in df.select(
        "g", "v", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())).alias("r"))
        .fillna(-1).collect())
    got = sorted(tuple(r) for r in rank_within(df, ["g"], "v", "r", num_partitions=5).fillna(-1).collect())
    assert got == want


def test_measured_size_counts_wide_decimals_dates_and_nested_values(spark):
    from datetime import date as day
    from decimal import Decimal as Dec
    from tablewright.operators.joins import ROW_OVERHEAD_BYTES, measured_size
    df = spark.createDataFrame([(Dec("1.50"), day(2024, 1, 2), [1, 2]), (None, None, None)],
                               "d decimal(38,2), t date, a array<int>")
    rows, size = measured_size(df)
    # Nested values count the bytes of their JSON text: {"a":[1,2]} and {}.
    assert rows == 2
    assert size == 2 * (16 + 4 + ROW_OVERHEAD_BYTES) + len('{"a":[1,2]}') + len("{}")


def test_running_sum_carries_over_partitions_and_splits_a_hot_group(spark):
    rows = [("hot" if i % 3 else None, i, i % 7 or None) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    got = running_sum(df, [F.col("o").desc()], "v", "s", ["g"], num_partitions=6)
    for group in ("hot", None):
        total, want = None, {}
        for g, o, v in reversed(rows):
            if g == group:
                total = total if v is None else (total or 0) + v
                want[o] = total
        assert {r.o: r.s for r in got.where(F.col("g").eqNullSafe(F.lit(group))).collect()} == want


def test_truncated_table_keeps_its_columns(spark, scratch):
    path = f"{scratch}/people"
    spark.createDataFrame([(1, "Ann")], "id long, name string").write.parquet(path)
    emptied = catalog.truncate_table(spark, path)
    assert emptied.collect() == [] and emptied.dtypes == [("id", "bigint"), ("name", "string")]
    catalog.append_rows(spark.createDataFrame([(2, "Bo")], "id long, name string"), path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, "Bo")]
