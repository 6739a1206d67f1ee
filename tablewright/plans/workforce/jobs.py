"""Runnable workforce jobs: each takes (spark, base folder of the raw tables)."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.workforce import analytics as a
from tablewright.plans.workforce import changes as c
from tablewright.plans.workforce import organisation
from tablewright.sources import catalog
from tablewright.session import fresh_run_dir
from tablewright.sources.tables import Tables, table_path

AS_OF = date(2025, 1, 1)
PROMOTED = ("Tavi", "Rundqvist")
PAYROLL_MONTHS = (date(2019, 1, 1), date(2024, 12, 1))


def workforce_updates(spark: SparkSession, base: str) -> DataFrame:
    """Apply one promotion, one title rename and the 6% raise for SQL analysts in order; write
    and return the next employee table."""
    out = fresh_run_dir(spark, "workforce_updates")
    return c.write_workforce_updates(Tables(spark, base).employees, f"{out}/employees", *PROMOTED)


def workforce_load_validate(spark: SparkSession, base: str) -> DataFrame:
    """Load employees and departments under their declared rules, report every violation and
    publish only rows that pass."""
    out = fresh_run_dir(spark, "workforce_load_validate")
    return c.load_and_validate(spark, table_path(base, "employees"), table_path(base, "departments"),
                               out, AS_OF)


def employee_directory(spark: SparkSession, base: str) -> DataFrame:
    """Employees with their manager's name and an active flag, published as a view."""
    return c.publish_directory(spark, f"{base}/employees.parquet")


def avg_salary_for_position(spark: SparkSession, base: str) -> DataFrame:
    """Exact mean salary of one job title, rounded to cents."""
    return a.avg_salary_for_position(Tables(spark, base).employees)


def avg_salary_by_position(spark: SparkSession, base: str) -> DataFrame:
    """Exact mean salary per job title, rounded to cents."""
    return a.avg_salary_by_position(Tables(spark, base).employees)


def avg_salary_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Exact mean salary per department name; employees without a known department are left
    out."""
    t = Tables(spark, base)
    return a.avg_salary_by_department(t.employees, t.departments)


def salary_vs_position_avg(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's salary beside the mean salary of their job title."""
    return a.salary_vs_position_avg(Tables(spark, base).employees)


def count_below_position_avg(spark: SparkSession, base: str) -> DataFrame:
    """Number of employees paid strictly less than the mean of their job title."""
    return a.count_below_position_avg(Tables(spark, base).employees)


def running_payroll(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative salary of people hired after the cutoff date, in hiring order."""
    return a.running_payroll(Tables(spark, base).employees)


def running_payroll_net(spark: SparkSession, base: str) -> DataFrame:
    """Running payroll that adds current staff at hire and subtracts leavers at their end date,
    after the cutoff."""
    return a.running_payroll_net(Tables(spark, base).employees)


def top_earners_by_position(spark: SparkSession, base: str) -> DataFrame:
    """The highest-paid employees of each job title, ties kept."""
    return a.top_earners_by_position(Tables(spark, base).employees)


def top_earners_by_position_with_avg(spark: SparkSession, base: str) -> DataFrame:
    """The highest-paid employees of each job title, ties kept, beside the title's mean salary."""
    return a.top_earners_by_position_with_avg(Tables(spark, base).employees)


def top_earners_above_avg(spark: SparkSession, base: str) -> DataFrame:
    """Top earners of each title whose pay differs from the title mean; sole holders and equal-
    pay titles drop out."""
    return a.top_earners_above_avg(Tables(spark, base).employees)


def payroll_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Salary total, headcount and mean at division, department and title level, subtotals
    after their details."""
    t = Tables(spark, base)
    return a.payroll_subtotals(t.employees, t.departments)


def salary_rank_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Rank of every employee's salary within their department name, highest first."""
    t = Tables(spark, base)
    return a.salary_rank_by_department(t.employees, t.departments)


def top_earners_by_department(spark: SparkSession, base: str) -> DataFrame:
    """The highest-paid employees of each department name, ties kept."""
    t = Tables(spark, base)
    return a.top_earners_by_department(t.employees, t.departments)


def management_chain(spark: SparkSession, base: str) -> DataFrame:
    """Each employee's top manager and depth, following manager links to the top."""
    return a.management_chain(Tables(spark, base).employees)


def headcount_by_division_status(spark: SparkSession, base: str) -> DataFrame:
    """Active and former headcount per division."""
    t = Tables(spark, base)
    return a.headcount_by_division_status(t.employees, t.departments)


def payroll_per_head_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Total salary, headcount and cost per head of current staff per department name."""
    t = Tables(spark, base)
    return a.payroll_per_head_by_department(t.employees, t.departments)


def salary_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate salary quartiles and median per job title from mergeable sketches."""
    return a.salary_quantiles_approx(Tables(spark, base).employees)


def department_attrition(spark: SparkSession, base: str) -> DataFrame:
    """Headcount, leavers, attrition rate and the leavers' median tenure per division and
    department."""
    t = Tables(spark, base)
    return a.department_attrition(t.employees, t.departments)


def headcount_flow_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Hires, leavers, net change and year-end headcount per calendar year."""
    return a.headcount_flow_by_year(Tables(spark, base).employees)


def department_seed_load(spark: SparkSession, base: str) -> DataFrame:
    """The department lookup table: its fixed rows, completed with the delivered departments."""
    return c.load_departments(Tables(spark, base).departments, f"{fresh_run_dir(spark, 'departments')}/departments")


def payroll_by_department_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly headcount and payroll of each department, from hire to leaving."""
    t = Tables(spark, base)
    return a.payroll_by_department_month(t.employees, t.departments, *PAYROLL_MONTHS)


def manager_org_totals(spark: SparkSession, base: str) -> DataFrame:
    """For every manager, the people and payroll on all levels below them."""
    return organisation.manager_org_totals(Tables(spark, base).employees)


REPORTS = {job.__name__: job for job in (
    employee_directory, avg_salary_for_position, avg_salary_by_position, avg_salary_by_department,
    salary_vs_position_avg, count_below_position_avg, running_payroll, running_payroll_net, top_earners_by_position,
    top_earners_by_position_with_avg, top_earners_above_avg, payroll_subtotals, salary_rank_by_department,
    top_earners_by_department)}


def workforce_report_suite(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load and check the staff tables, apply the changes, publish the directory and write every report.

    ``<out>/checked`` holds the rows that pass the rules and those that don't, ``<out>/tables`` the
    tables that the reports read, and ``<out>/reports`` one folder for each report.
    """
    out = out_dir or fresh_run_dir(spark, "workforce_report_suite")
    c.load_and_validate(spark, table_path(base, "employees"), table_path(base, "departments"), f"{out}/checked", AS_OF)
    staff, departments = (spark.read.schema(s).parquet(f"{out}/checked/{name}")
                          for name, s in (("employees", c.EMPLOYEES), ("departments", c.DEPARTMENTS)))
    c.write_workforce_updates(staff, table_path(f"{out}/tables", "employees"), *PROMOTED)
    catalog.overwrite_table(departments, table_path(f"{out}/tables", "departments"))
    written = catalog.write_reports(spark, {name: partial(job, spark, f"{out}/tables") for name, job in REPORTS.items()},
                                    f"{out}/reports")
    return written.select("report", "n_rows")
