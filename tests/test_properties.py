"""Property tests on random small inputs, checked against plain-Python computations."""

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators import cleaning as c
from tablewright.operators.ranking import global_rank, rank_within, running_total
from tablewright.plans.rentals import reports
from tablewright.plans.workforce import analytics
from tablewright.sources.tables import Tables
from tests.compare import data_dir

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
names = st.sampled_from(["acme", "Acme", "ACME", "bo", "Bo ", None])
small = st.one_of(st.none(), st.integers(min_value=0, max_value=3))


@SETTINGS
@given(st.lists(st.tuples(names, small), min_size=1, max_size=30))
def test_duplicate_counts_add_up(spark, rows):
    df = spark.createDataFrame(rows, "name string, n int")
    kept = c.remove_duplicates(df)
    dups = c.find_duplicates(df, df.columns, "row_num")
    sets = Counter((None if r[0] is None else r[0].lower(), r[1]) for r in rows)
    assert kept.count() == len(sets)
    assert dups.count() == len(rows) - len(sets)
    assert c.remove_duplicates(kept).count() == kept.count()
    per_set = Counter((None if r.name is None else r.name.lower(), r.n) for r in dups.collect())
    assert per_set == Counter({k: v - 1 for k, v in sets.items() if v > 1})


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), small), min_size=1, max_size=30))
def test_rank_within_matches_window(spark, rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g string, v int")
    want = {r.id: r.r for r in df.select(
        "id", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())).alias("r")).collect()}
    got = {r.id: r.r for r in rank_within(df, ["g"], "v", "r").collect()}
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=3)), min_size=1, max_size=40),
       st.sampled_from([1, 3, 7]), st.booleans())
def test_global_rank_matches_unpartitioned_window(spark, values, partitions, descending):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    want = {r.id: r.r for r in df.select("id", F.rank().over(Window.orderBy(order)).alias("r")).collect()}
    got = global_rank(df, "v", "r", descending=descending, num_partitions=partitions)
    assert got.columns == ["id", "v", "r"]
    assert {r.id: r.r for r in got.collect()} == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=6),
                          st.one_of(st.none(), st.integers(min_value=-50, max_value=50))), min_size=1, max_size=30))
def test_running_total_matches_range_window(spark, rows):
    df = spark.createDataFrame([(d, None if v is None else Decimal(v)) for d, v in rows], "d int, v decimal(8,2)")
    got = Counter((r.d, r.t) for r in running_total(df, "d", "v", "t").collect())
    w = Window.orderBy("d").rangeBetween(Window.unboundedPreceding, 0)
    want = Counter((r.d, r.t) for r in df.select("d", F.sum("v").over(w).alias("t")).collect())
    assert got == want


def test_payroll_details_add_up_to_subtotals(spark):
    t = Tables(spark, data_dir("sf0.01"))
    rows = analytics.payroll_subtotals(t.employees, t.departments).collect()
    div = {r.division: r for r in rows if r.department is None}
    dept = {(r.division, r.department): r for r in rows if r.department is not None and r.position_title is None}
    detail = [r for r in rows if r.position_title is not None]
    for key, sub in dept.items():
        parts = [r for r in detail if (r.division, r.department) == key]
        assert sum(r.num_employees for r in parts) == sub.num_employees
        assert sum((r.total_salary or 0) for r in parts) == (sub.total_salary or 0)
    for name, sub in div.items():
        assert sum(r.num_employees for k, r in dept.items() if k[0] == name) == sub.num_employees


def test_repartitioning_changes_nothing(spark):
    t = Tables(spark, data_dir("sf0.01"))
    base = sorted(map(tuple, reports.sales_by_city(t.payment, t.store_customer, t.address).collect()))
    shuffled = t.payment.repartition(13, "payment_date")
    again = sorted(map(tuple, reports.sales_by_city(shuffled, t.store_customer, t.address).collect()))
    assert base == again
