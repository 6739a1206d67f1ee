"""Organisation totals, monthly payroll and numbered hires against plain Python; all people are made up."""

import random
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tablewright.plans.workforce import changes, jobs
from tablewright.plans.workforce.analytics import payroll_by_department_month
from tablewright.plans.workforce.organisation import manager_org_totals
from tablewright.sources.tables import SCHEMAS
from tests.compare import data_dir


def plain_totals(rows):
    boss = {e: m for e, m, _, _ in rows}
    below = {e: set() for e in boss}
    for e in boss:
        seen, at = set(), boss[e]
        while at in boss and at not in seen:
            seen.add(at)
            below[at].add(e)
            at = boss[at]
    out = {}
    for m, found in below.items():
        staff = [r for r in rows if r[0] in found - {m}]
        if staff:
            now = [r for r in staff if r[3] is None]
            out[m] = (sum(r[1] == m for r in staff), len(staff), len(now), sum((r[2] or Decimal(0) for r in now), Decimal(0)))
    return out


def check_totals(spark, rows):
    emp = spark.createDataFrame(rows, "emp_id long, manager_id long, salary decimal(8,2), end_date date")
    assert {r[0]: tuple(r[1:]) for r in manager_org_totals(emp).collect()} == plain_totals(rows)


def person(rng, e, m):
    return e, m, rng.choice([None, Decimal(rng.randrange(1, 999))]), rng.choice([None, None, date(2020, 1, 1)])


def test_totals_of_a_deep_hierarchy(spark):
    rng = random.Random(1)
    check_totals(spark, [person(rng, e, rng.choice([e - 1, e - 1, max(e - 3, 0), None, 999])) for e in range(1, 60)])


def test_totals_where_managers_form_circles(spark):
    rng = random.Random(2)
    loops = {1: 2, 2: 3, 3: 1, 10: 11, 11: 10, 20: 20}
    check_totals(spark, [person(rng, e, loops.get(e, rng.randrange(1, 45))) for e in range(1, 40)])


def test_monthly_payroll(spark):
    rng = random.Random(3)
    day = lambda: rng.choice([None, date(2023, 1, 31), date(2023, 3, 31), date(2022, 11, 1) + timedelta(rng.randrange(300))])
    rows = [(rng.choice([1, 2, 9, None]), rng.choice([None, Decimal(rng.randrange(99))]), day(), day()) for _ in range(300)]
    emp = spark.createDataFrame(rows, "department_id int, salary decimal(8,2), start_date date, end_date date")
    dept = spark.createDataFrame([(1, "A", "x"), (2, "A", "y"), (3, "B", "y")], "department_id int, department string, division string")
    want = {}
    for d in (1, 2, 3):
        for m in range(1, 7):
            end = date(2023, m + 1, 1) - timedelta(1)
            paid = [s or 0 for k, s, a, b in rows if k == d and a and a <= end and (b is None or b > end)]
            want[d, date(2023, m, 1)] = (len(paid), sum(paid))
    out = payroll_by_department_month(emp, dept, date(2023, 1, 5), date(2023, 6, 30)).collect()
    assert {(r.department_id, r.month): (r.headcount, r.payroll) for r in out} == want and len(out) == len(want)


def hires(spark, *people, ids=False):
    rows = spark.createDataFrame([(s, f"P{s}", m) for s, m in people], "source_id long, first_name string, manager_id long")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["employees"]
              if f.name not in (*rows.columns, "emp_id")]
    return rows.select("*", *others, *([F.col("source_id").alias("emp_id")] if ids else []))


def test_hires_are_numbered_on_and_added_once(spark, scratch):
    path = f"{scratch}/staff"
    ids = lambda df: {r.source_id: (r.emp_id, r.manager_id) for r in df.collect()}
    stored = {3: (3, None), 7: (7, 3)}
    assert ids(changes.add_hires(hires(spark, (3, 50), (7, 3), ids=True), path)) == stored
    first = hires(spark, (50, 7), (20, 50), (20, 50), (None, 3))
    # A delivery that was stopped leaves rows that are not listed; they take no ids.
    hires(spark, (99, 3), ids=True).write.parquet(f"{path}/rows/delivery=stopped")
    want = {3: (3, 9), 7: (7, 3), 20: (8, 9), 50: (9, 7)}
    assert ids(changes.add_hires(first, path)) == want
    assert ids(changes.add_hires(first, path)) == want
    out = changes.add_hires(hires(spark, (1, 20), (50, 3)), path)
    assert ids(out) == want | {1: (10, 8)} and out.count() == 5


def test_first_hires_of_an_empty_table_start_at_one(spark, scratch):
    assert changes.add_hires(hires(spark), f"{scratch}/t").count() == 0
    assert [r.emp_id for r in changes.add_hires(hires(spark, (5, None)), f"{scratch}/t").collect()] == [1]


def test_report_suite_shows_only_checked_staff_and_can_run_again(spark, scratch):
    first = {tuple(r) for r in jobs.workforce_report_suite(spark, data_dir("odd"), scratch).collect()}
    assert {tuple(r) for r in jobs.workforce_report_suite(spark, data_dir("odd"), scratch).collect()} == first
    assert {name for name, _ in first} == set(jobs.REPORTS) and len(first) == 14
    removed = spark.read.parquet(f"{scratch}/checked/quarantine").where("table_name = 'employees'").select(
        F.get_json_object("row", "$.emp_id").cast("long").alias("emp_id"))
    directory = spark.read.parquet(f"{scratch}/reports/employee_directory")
    assert removed.count() > 0 and directory.join(removed, "emp_id").count() == 0
