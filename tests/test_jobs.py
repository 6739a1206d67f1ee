"""Job-level laws that have no exact SQL: approximations, writes, failures and plan shape.

Rows built here (employees, departments) are made up for the tests.
"""

import math
import os
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.plans.layoffs import cleaning as lc
from tablewright.plans.layoffs import jobs as layoff_jobs
from tablewright.plans.rentals import dashboards as d
from tablewright.plans.rentals import jobs as rental_jobs
from tablewright.plans.rentals import reports
from tablewright.plans.workforce import analytics as a
from tablewright.plans.workforce import changes
from tablewright.operators.schema import SchemaChangeError
from tablewright.sources.catalog import SchemaMismatch
from tablewright.sources.tables import SCHEMAS, Tables, table_path
from tests.compare import data_dir, duck


def test_layoff_duplicates_law(spark):
    raw = Tables(spark, data_dir("odd")).layoffs
    dups = lc.layoff_duplicates(raw)
    sets = lc.c.remove_duplicates(raw).count()
    assert dups.count() == raw.count() - sets
    assert dups.where("row_num < 2").count() == 0


def test_company_lookup_ignores_case(spark):
    raw = Tables(spark, data_dir("sf0.01")).layoffs
    name = lc.most_frequent_company(raw)
    a1 = sorted(map(tuple, lc.layoff_company_lookup(raw, name).collect()), key=repr)
    a2 = sorted(map(tuple, lc.layoff_company_lookup(raw, name.upper()).collect()), key=repr)
    assert a1 == a2 and len(a1) > 0


def test_clean_layoffs_rerun_gives_the_same_table(spark, scratch):
    path = table_path(data_dir("odd"), "layoffs")
    first = lc.run_clean_layoffs(spark, path, os.path.join(scratch, "run"))
    rows1 = sorted(map(repr, first.collect()))
    second = lc.run_clean_layoffs(spark, path, os.path.join(scratch, "run"))
    assert sorted(map(repr, second.collect())) == rows1
    staging = spark.read.parquet(os.path.join(scratch, "run", "layoffs_staging"))
    assert staging.count() == Tables(spark, data_dir("odd")).layoffs.count()


def test_approx_distinct_customers_within_five_percent(spark):
    for scale in ("sf0.01", "sf0.1"):
        got = {r.month: r for r in rental_jobs.approx_distinct_customers_by_month(spark, data_dir(scale)).collect()}
        exact = duck(data_dir(scale)).execute(
            "SELECT CAST(date_trunc('month', payment_date) AS DATE), count(DISTINCT customer_id), count(*) "
            "FROM payment GROUP BY 1").fetchall()
        assert len(got) == len(exact)
        for month, n, rows in exact:
            assert abs(got[month].distinct_customers - n) <= 0.05 * n
            assert got[month].exact_payments == rows


def test_salary_quantiles_are_actual_values_within_rank_bound(spark):
    emp = Tables(spark, data_dir("sf0.1")).employees
    got = a.salary_quantiles_approx(emp).collect()
    by_title = {}
    for r in emp.where("salary IS NOT NULL").select("position_title", "salary").collect():
        by_title.setdefault(r.position_title, []).append(r.salary)
    for r in got:
        vals = sorted(by_title[r.position_title])
        assert r.n == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in vals
            target = math.ceil(q * len(vals))
            lo = vals.index(v) + 1
            hi = len(vals) - vals[::-1].index(v)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_heavy_renters_law(spark):
    rental = Tables(spark, data_dir("sf0.1")).rental
    got = {r.customer_id: r.rentals for r in d.approx_heavy_renters(rental).collect()}
    n = rental.count()
    exact = {r.customer_id: r["count"] for r in rental.groupBy("customer_id").count().collect()}
    for cid, cnt in exact.items():
        if cnt > 0.005 * n:
            assert cid in got
        if cnt <= 0.8 * 0.005 * n:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - exact[cid]) <= 0.001 * n


def test_late_payment_audit_matches_brute_force(spark):
    import pyarrow.parquet as pq
    base = data_dir("sf0.01")
    got = rental_jobs.late_payment_audit(spark, base).collect()
    pdf = pq.read_table(table_path(base, "payment")).to_pandas()
    prev = pdf["payment_date"].cummax().shift(1)
    late = pdf[(prev - pdf["payment_date"]).dt.total_seconds() > 86400]
    assert sorted(r.payment_id for r in got) == sorted(late["payment_id"].tolist())


def test_management_chain_on_made_up_hierarchy(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10)]
    emp = spark.createDataFrame(rows, "emp_id long, manager_id long")
    got = {r.emp_id: (r.top_manager_id, r.depth, r.broken) for r in a.management_chain(emp).collect()}
    assert got == {1: (1, 0, False), 2: (1, 1, False), 3: (1, 2, False), 4: (1, 3, False),
                   5: (5, 0, True), 6: (5, 1, True), 7: (None, None, False), 8: (None, None, False),
                   9: (None, None, False), 10: (None, None, False)}


def _emp_rows():
    return [
        (1, "Ann", "Lee", "SQL Analyst", Decimal("100.00"), date(2020, 1, 1), date(1990, 1, 1), 1, 1, None, None),
        (1, "Bob", None, "Intern", None, None, date(2030, 1, 1), 1, 2, 1, None),
        (None, "Cy", "Ng", "Intern", Decimal("1.00"), date(2020, 1, 1), None, 1, None, 1, None),
        (3, "Di", "Ho", "Clerk", Decimal("5.00"), date(2021, 1, 1), date(1980, 1, 1), 2, 17, 42, None),
    ]


def test_load_and_validate_quarantines_and_publishes_passing_rows(spark, scratch):
    emp = spark.createDataFrame(_emp_rows(), SCHEMAS["employees"])
    dept = spark.createDataFrame([(1, "Ops", "North"), (1, None, "South"), (2, "HR", None)], SCHEMAS["departments"])
    epath, dpath = os.path.join(scratch, "e"), os.path.join(scratch, "d")
    emp.write.parquet(epath)
    dept.write.parquet(dpath)
    out = os.path.join(scratch, "out")
    report = changes.load_and_validate(spark, epath, dpath, out, date(2025, 1, 1))
    got = sorted((r.table_name, -1 if r.row_id is None else r.row_id, r.rule) for r in report.collect())
    assert got == sorted([
        ("employees", 1, "primary_key"), ("employees", 1, "primary_key"), ("employees", 1, "not_null:last_name"),
        ("employees", 1, "not_null:start_date"), ("employees", 1, "birth_check"),
        ("employees", -1, "primary_key"), ("employees", -1, "not_null:birth_date"),
        ("employees", -1, "not_null:department_id"),
        ("departments", 1, "primary_key"), ("departments", 1, "primary_key"),
        ("departments", 1, "not_null:department"), ("departments", 2, "not_null:division")])
    assert [r.emp_id for r in spark.read.parquet(f"{out}/employees").collect()] == [3]
    assert spark.read.parquet(f"{out}/departments").count() == 0
    assert spark.read.parquet(f"{out}/quarantine").count() == 6


def test_load_publishes_nothing_for_wrong_schema(spark, scratch):
    bad = spark.createDataFrame([(1, "x")], "emp_id string, first_name string")
    epath = os.path.join(scratch, "e")
    bad.write.parquet(epath)
    dpath = table_path(data_dir("sf0.001"), "departments")
    out = os.path.join(scratch, "out")
    with pytest.raises(SchemaMismatch):
        changes.load_and_validate(spark, epath, dpath, out, date(2025, 1, 1))
    assert not os.path.exists(out)


def test_schema_upgrade_in_place_and_failure(spark, scratch):
    emp = Tables(spark, data_dir("sf0.001")).employees
    path = os.path.join(scratch, "emp")
    emp.drop("end_date").withColumnRenamed("position_title", "job_position").write.parquet(path)
    up = changes.upgrade_employee_table(spark, path)
    assert up.columns == SCHEMAS["employees"].fieldNames()
    assert up.where("end_date IS NOT NULL").count() == 0 and up.count() == emp.count()
    with pytest.raises(SchemaChangeError):
        changes.upgrade_employee_table(spark, path)
    assert spark.read.parquet(path).columns == SCHEMAS["employees"].fieldNames()


def test_insert_defaults_fill_only_omitted_columns(spark, scratch):
    emp = spark.createDataFrame(_emp_rows(), SCHEMAS["employees"])
    assert emp.where("start_date IS NULL").count() > 0
    batch_a = emp.where("start_date IS NULL").drop("start_date")
    table = changes.insert_employees(spark, os.path.join(scratch, "t"), [batch_a, emp.where("start_date IS NOT NULL")],
                                     date(2025, 1, 1))
    assert table.count() == emp.count()
    assert table.where("start_date IS NULL").count() == 0


def test_workforce_updates_promote_then_raise(spark):
    emp = spark.createDataFrame([(1, "Tavi", "Rundqvist", "Clerk", Decimal("10.00"), None, None, None, 1, None, None),
                                 (2, "A", "B", "Customer Support", Decimal("1.00"), None, None, None, 1, None, None),
                                 (3, "C", "D", "SQL Analyst", None, None, None, None, 1, None, None)],
                                SCHEMAS["employees"])
    got = {r.emp_id: (r.position_title, r.salary) for r in
           changes.apply_workforce_updates(emp, "Tavi", "Rundqvist").collect()}
    assert got == {1: ("Senior SQL Analyst", Decimal("7632.00")), 2: ("Customer Specialist", Decimal("1.00")),
                   3: ("SQL Analyst", None)}


def test_directory_view_shows_added_rows(spark, scratch):
    path = os.path.join(scratch, "employees.parquet")
    staff = [(1, "Ada", "Boss", "Clerk", Decimal("10.00"), None, None, None, 1, None, None),
             (2, "Bo", None, "Clerk", None, None, None, None, 1, 1, date(2024, 1, 1))]
    spark.createDataFrame(staff, SCHEMAS["employees"]).write.parquet(path)
    view = changes.publish_directory(spark, path, "v_staff")
    assert [tuple(r) for r in view.orderBy("emp_id").collect()] == [
        (1, "Ada", "Boss", "Clerk", Decimal("10.00"), " ", "true"), (2, "Bo", None, "Clerk", None, "Ada Boss", "false")]
    more = [(3, "Cy", "New", "Clerk", None, None, None, None, 1, 2, None)]
    spark.createDataFrame(more, SCHEMAS["employees"]).write.mode("append").parquet(path)
    assert {r.emp_id: r.manager for r in spark.table("v_staff").collect()} == {1: " ", 2: "Ada Boss", 3: "Bo "}


def test_running_payroll_net_by_hand(spark):
    def person(i, pay, start, end=None):
        return (i, "A", "B", "Clerk", pay and Decimal(pay), start, None, None, 1, None, end)

    staff = [person(1, "100.00", date(2019, 1, 5)), person(2, "50.00", date(2019, 1, 5)),
             person(3, "70.00", date(2019, 1, 1), date(2019, 1, 3)), person(4, None, date(2019, 2, 1)),
             person(5, "9.00", date(2018, 12, 31)), person(6, "9.00", None)]
    out = a.running_payroll_net(spark.createDataFrame(staff, SCHEMAS["employees"]))
    assert sorted((str(r.start_date), str(r.running_total)) for r in out.collect()) == [
        ("2019-01-03", "-70.00"), ("2019-01-05", "80.00"), ("2019-01-05", "80.00"), ("2019-02-01", "80.00")]


def test_top_film_by_category_by_hand(spark):
    payment = spark.createDataFrame([(1, 5), (1, 5), (2, 10), (3, 4), (None, 99), (4, None)], "rental_id long, a int") \
        .select("rental_id", F.col("a").cast("decimal(5,2)").alias("amount"))
    rental = spark.createDataFrame([(1, 11), (2, 12), (3, 13), (4, 14)], "rental_id long, inventory_id long")
    inventory = spark.createDataFrame([(11, 1, 1), (12, 2, 1), (13, 3, 1), (14, 4, 1)],
                                      "inventory_id long, film_id long, store_id int")
    film = spark.createDataFrame([(1, "One"), (2, "Two"), (3, None), (4, "Four")], "film_id long, title string")
    genres = spark.createDataFrame([(1, 1, "Drama"), (2, 1, "Drama"), (3, 1, "Drama"), (3, 2, "Sports"), (4, 3, "Music")],
                                   "film_id long, category_id int, name string")
    out = reports.top_film_by_category(payment, rental, inventory, film, genres)
    assert {(r.title, r.name, str(r.total_revenue)) for r in out.collect()} == {
        ("One", "Drama", "10.00"), ("Two", "Drama", "10.00"), (None, "Sports", "4.00")}


def test_films_longer_than_peers_by_hand(spark):
    rows = [("A", 10, "9.99"), ("B", 20, "9.99"), ("C", None, "9.99"), ("D", 15, "9.99"), ("E", 90, "10.99"), ("F", 99, None)]
    film = spark.createDataFrame([(t, n, c and Decimal(c)) for t, n, c in rows],
                                 "title string, length int, replacement_cost decimal(5,2)")
    assert [r.title for r in reports.films_longer_than_peers(film).collect()] == ["B"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sql_jobs_stay_in_the_jvm(spark):
    base = data_dir("sf0.001")
    for job in (rental_jobs.sales_by_city, rental_jobs.top_film_by_category, layoff_jobs.layoff_duplicates):
        plan = _plan(job(spark, base))
        assert "Python" not in plan


def test_scans_prune_columns_and_push_filters(spark):
    df = rental_jobs.films_in_categories(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(name), In(name, [Drama,Sports])" in plan or "In(name" in plan
    assert "description" not in plan


def test_rank_by_department_has_no_window_over_raw_rows(spark):
    emp_rows = Tables(spark, data_dir("sf0.001"))
    df = a.salary_rank_by_department(emp_rows.employees, emp_rows.departments)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # The rank window ran over per-(department, salary) counts, pinned before the join;
    # the employee rows themselves only pass through a broadcast join.
    assert "Window" not in plan
    assert "Join" in plan


def test_refunds_filter_at_the_scan_and_read_four_columns(spark):
    plan = _plan(rental_jobs.refunds_by_month(spark, data_dir("sf0.001")))
    assert "LessThan(amount,0.00)" in plan
    assert "ReadSchema: struct<payment_id:bigint,staff_id:int,amount:decimal(5,2),payment_date:timestamp_ntz>" in plan


def _ancestors(lines, i):
    """Operators above line ``i`` of a tree string, nearest first (by indentation)."""
    def depth(line):
        return len(line) - len(line.lstrip(" :+-"))
    out, level = [], depth(lines[i])
    for line in reversed(lines[:i]):
        if depth(line) < level:
            out.append(line.lstrip(" :+-"))
            level = depth(line)
    return out


def test_fact_tables_are_aggregated_before_they_meet_other_tables(spark):
    base = data_dir("sf0.001")
    checked = 0
    for job, table_cols in ((rental_jobs.customer_recency, "rental_date"),
                            (rental_jobs.sales_by_city, "payment_date"),
                            (rental_jobs.film_rental_turnover, "rental_date")):
        lines = job(spark, base)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        for i, line in enumerate(lines):
            if "Relation" in line and table_cols in line:
                ops = [op for op in _ancestors(lines, i) if op.startswith(("Aggregate", "Join"))]
                assert ops and ops[0].startswith("Aggregate"), (job.__name__, ops[:2])
                checked += 1
    assert checked >= 3


def test_report_suite_writes_each_report_whole(spark, tmp_path):
    from tests.compare import diff_rows
    out = str(tmp_path / "suite")
    base = data_dir("odd")
    summary = {r.report: r for r in rental_jobs.rental_report_suite(spark, base, out).collect()}
    assert set(summary) == set(rental_jobs.REPORTS) and len(summary) == 14
    for name, job in rental_jobs.REPORTS.items():
        expected = job(spark, base)
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == expected.columns
        got = [tuple(r) for r in written.collect()]
        assert summary[name].rows == len(got)
        assert diff_rows(got, [tuple(r) for r in expected.collect()]) is None, name


def test_incremental_merge_keeps_existing_rows_and_is_idempotent(spark, tmp_path):
    from tests.compare import normalise, sort_key
    raw = Tables(spark, data_dir("odd")).layoffs
    h = F.pmod(F.xxhash64(*raw.columns), F.lit(3))
    initial, batch = raw.where(h != 0), raw.where(h == 0)
    clean_path = str(tmp_path / "layoffs_clean")
    lc.clean_layoffs(initial).write.parquet(clean_path)
    before = [tuple(r) for r in spark.read.parquet(clean_path).collect()]
    merged = [tuple(r) for r in lc.merge_layoff_batch(spark, clean_path, batch).collect()]
    remaining = list(normalise(merged))
    for row in normalise(before):
        remaining.remove(row)
    added = remaining
    assert added, "the batch holds reports the table lacks"
    cols = lc.RAW_COLUMNS
    for row in added:
        rec = dict(zip(cols, row))
        assert rec["total_laid_off"] is not None or rec["percentage_laid_off"] is not None
    again = [tuple(r) for r in lc.merge_layoff_batch(spark, clean_path, batch).collect()]
    assert sorted(normalise(again), key=sort_key) == sorted(normalise(merged), key=sort_key)


def test_customer_recency_segment_boundaries(spark):
    from datetime import datetime
    from tablewright.plans.rentals import activity
    latest = datetime(2024, 12, 31, 18, 0, 0)
    rental = spark.createDataFrame(
        [(1, latest, 1, 10), (2, datetime(2024, 12, 1, 9, 0), 2, 10), (3, datetime(2024, 11, 30, 9, 0), 3, 10),
         (4, datetime(2024, 10, 2, 9, 0), 4, 10), (5, datetime(2024, 10, 1, 9, 0), 5, 10),
         (6, datetime(2024, 10, 1, 9, 0), 5, 10)],
        "rental_id bigint, rental_date timestamp_ntz, customer_id bigint, inventory_id bigint")
    customers = spark.createDataFrame([(c, 1) for c in range(1, 7)], "customer_id bigint, store_id int")
    got = {r.customer_id: (r.rentals, r.days_since_last, r.segment)
           for r in activity.customer_recency(rental, customers).collect()}
    assert got == {1: (1, 0, "active"), 2: (1, 30, "active"), 3: (1, 31, "lapsing"),
                   4: (1, 90, "lapsing"), 5: (2, 91, "lapsed"), 6: (0, None, "never")}


def test_payroll_subtotals_by_hand(spark):
    dept = spark.createDataFrame([(1, "Web", "Tech"), (2, "Ads", "Sales")], SCHEMAS["departments"])
    people = [(1, 1, "Dev", "10.00"), (2, 1, "Dev", "20.01"), (3, 1, "Lead", None), (4, 2, "Rep", "5.00"), (5, 9, "Dev", "1.00")]
    emp = spark.createDataFrame([(i, d, t, s and Decimal(s)) for i, d, t, s in people],
                                "emp_id long, department_id int, position_title string, salary decimal(8,2)")
    out = [(r.division, r.department, r.position_title, r.total_salary and str(r.total_salary), r.num_employees,
            r.avg_salary and float(r.avg_salary)) for r in a.payroll_subtotals(emp, dept).collect()]
    assert out == [
        ("Sales", "Ads", "Rep", "5.00", 1, 5.0), ("Sales", "Ads", None, "5.00", 1, 5.0), ("Sales", None, None, "5.00", 1, 5.0),
        ("Tech", "Web", "Dev", "30.01", 2, 15.01), ("Tech", "Web", "Lead", None, 1, None),
        ("Tech", "Web", None, "30.01", 3, 15.01), ("Tech", None, None, "30.01", 3, 15.01)]


def _reports(spark, *rows):
    """Made-up layoff reports (company, industry, country, date, people)."""
    return spark.createDataFrame([(c, "here", i, n, "0.1", d, "Seed", country, 1) for c, i, country, d, n in rows],
                                 SCHEMAS["layoffs"])


def test_top_companies_are_one_without_case_and_accents(spark):
    raw = _reports(spark, ("Dunténelly", "x", "y", "1/2/2024", 10), ("DUNTENELLY ", "x", "y", "1/3/2024", 5),
                   ("Duntenelly", "x", "y", "1/2/2024", 10), ("Other", "x", "y", "1/2/2024", 12), (" ", "x", "y", "1/2/2024", 99),
                   (None, "x", "y", "1/2/2024", 99), ("Late", "x", "y", "2/30/2024", 99), ("None", "x", "y", "5/5/2023", None))
    assert sorted(map(tuple, lc.layoff_top_companies_per_year(raw).collect())) == [
        (2023, "none", 0, 1), (2024, "duntenelly", 15, 1), (2024, "other", 12, 2)]


def test_cleaning_matches_prefixes_without_case_and_accents(spark):
    raw = _reports(spark, ("A", "CRÝPTO coin", "united statés..", "1/2/2024", 1), ("B", "xcrypto", "The United States.", "1/2/2024", 1),
                   ("C", "crypto", "United States.", "1/2/2024", 1))
    assert sorted((r.company, r.industry, r.country) for r in lc.clean_layoffs(raw).collect()) == [
        ("A", "Crypto", "united statés"), ("B", "xcrypto", "The United States."), ("C", "Crypto", "United States")]
