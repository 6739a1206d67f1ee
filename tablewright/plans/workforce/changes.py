"""Workforce changes that produce a table's next state: loads, updates, upgrades, views."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import math_multiply
from tablewright.operators.mutation import update_where
from tablewright.operators.quality import violation_rows, with_rule_violations
from tablewright.operators.schema import add_column, apply_defaults, conform, rename_column
from tablewright.sources import catalog
from tablewright.sources.numbered import append_numbered
from tablewright.sources.tables import SCHEMAS
from tablewright.session import stable

EMPLOYEES = SCHEMAS["employees"]
DEPARTMENTS = SCHEMAS["departments"]
SQL_ANALYST_TITLES = ["SQL Analyst", "Senior SQL Analyst"]
# Departments that exist before any are delivered: id, name, division.
FIXED_DEPARTMENTS = [
    (1, "Analytics", "Business Intelligence"),
    (2, "Engineering", "Tech"),
    (3, "Marketing", "Sales"),
    (4, "Web", "Tech"),
    (5, "Support", "Customer Service"),
]


def apply_workforce_updates(emp: DataFrame, first_name: str, last_name: str) -> DataFrame:
    """The three changes in order, each seeing the previous state.

    (1) everyone named ``first_name last_name`` becomes Senior SQL Analyst at 7200.00;
    (2) 'Customer Support' is renamed 'Customer Specialist';
    (3) SQL analysts of both levels get 6%, rounded to cents, so a promoted person ends
    at 7632.00.  All three fuse into one projection stage.
    """
    promoted = update_where(
        emp, (F.col("first_name") == first_name) & (F.col("last_name") == last_name),
        {"position_title": F.lit("Senior SQL Analyst"), "salary": F.lit(Decimal("7200.00"))})
    renamed = update_where(promoted, F.col("position_title") == "Customer Support",
                           {"position_title": F.lit("Customer Specialist")})
    return update_where(renamed, F.col("position_title").isin(SQL_ANALYST_TITLES),
                        {"salary": math_multiply(F.col("salary"), "1.06")})


def write_workforce_updates(emp: DataFrame, out_path: str, first_name: str, last_name: str) -> DataFrame:
    """Write the updated employees as the new version at ``out_path`` (rerun-safe overwrite)."""
    catalog.overwrite_table(apply_workforce_updates(emp, first_name, last_name), out_path)
    return emp.sparkSession.read.schema(EMPLOYEES).parquet(out_path)


def publish_directory(spark: SparkSession, employees_path: str, view_name: str = "v_employees_info") -> DataFrame:
    """Publish the employee directory as a view over the table's files.

    The view is kept as SQL text, so every read lists the files anew and sees added rows.
    """
    source = f"parquet.`{employees_path}`"
    return catalog.create_view(spark, view_name, f"""
        SELECT staff.emp_id, staff.first_name, staff.last_name, staff.position_title, staff.salary,
               concat_ws('', boss.first_name, ' ', boss.last_name) AS manager,
               string(staff.end_date IS NULL) AS is_active
        FROM {source} AS staff LEFT JOIN {source} AS boss ON boss.emp_id = staff.manager_id""")


def employee_rules(emp: DataFrame, as_of: date) -> DataFrame:
    """The declared rules of the employee table: required columns, the key and row checks."""
    return with_rule_violations(
        emp, "emp_id",
        not_null=["first_name", "last_name", "position_title", "start_date", "birth_date",
                  "department_id"],
        keys=["emp_id"],
        predicates=[("birth_check", F.col("birth_date") < F.lit(as_of))])


def department_rules(dept: DataFrame) -> DataFrame:
    """The declared rules of the department table: required columns and the key."""
    return with_rule_violations(dept, "department_id", not_null=["department", "division"],
                                keys=["department_id"])


def load_and_validate(spark: SparkSession, employees_path: str, departments_path: str,
                      out_dir: str, as_of: date) -> DataFrame:
    """Load both tables under their declared rules and publish only rows that pass.

    Writes ``<out_dir>/employees`` and ``<out_dir>/departments`` (passing rows),
    ``<out_dir>/quarantine`` (violating rows with their rules) and returns the violation
    report.  Inputs are schema-checked before anything is written.
    """
    emp = catalog.read_declared(spark, employees_path, EMPLOYEES)
    dept = catalog.read_declared(spark, departments_path, DEPARTMENTS)
    emp_checked = stable(employee_rules(emp, as_of))
    dept_checked = stable(department_rules(dept))
    report = violation_rows(emp_checked, "employees", "emp_id").unionByName(
        violation_rows(dept_checked, "departments", "department_id"))
    quarantine = (emp_checked.where(F.size("violations") > 0)
                  .select(F.lit("employees").alias("table_name"),
                          F.to_json(F.struct(*EMPLOYEES.fieldNames())).alias("row"), "violations")
                  .unionByName(dept_checked.where(F.size("violations") > 0)
                               .select(F.lit("departments").alias("table_name"),
                                       F.to_json(F.struct(*DEPARTMENTS.fieldNames())).alias("row"),
                                       "violations")))
    catalog.overwrite_table(quarantine, f"{out_dir}/quarantine")
    catalog.overwrite_table(emp_checked.where(F.size("violations") == 0).select(*EMPLOYEES.fieldNames()),
                            f"{out_dir}/employees")
    catalog.overwrite_table(dept_checked.where(F.size("violations") == 0).select(*DEPARTMENTS.fieldNames()),
                            f"{out_dir}/departments")
    return report


def insert_employees(spark: SparkSession, table_path: str, batches: list[DataFrame],
                     as_of: date) -> DataFrame:
    """Append batches to the employees table; an omitted start_date defaults to ``as_of``.

    Columns a batch does not supply take their declared default (NULL unless stated);
    explicit NULLs in supplied columns stay NULL.
    """
    catalog.create_table(spark, table_path, EMPLOYEES)
    for batch in batches:
        rows = apply_defaults(batch, EMPLOYEES, {"start_date": F.lit(as_of)})
        catalog.append_rows(rows, table_path)
    return spark.read.schema(EMPLOYEES).parquet(table_path)


def upgrade_employee_layout(old: DataFrame) -> DataFrame:
    """Older layout to declared layout: job_position -> position_title, add end_date.

    Raises ``SchemaChangeError`` (and changes nothing) when the rename source is missing or
    the added column already exists.
    """
    renamed = rename_column(old, "job_position", "position_title")
    return conform(add_column(renamed, "end_date", "date"), EMPLOYEES)


def upgrade_employee_table(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the table at ``path`` in the declared layout, in place."""
    old = spark.read.parquet(path)
    upgraded = upgrade_employee_layout(old)
    catalog.replace_in_place(upgraded, path)
    return spark.read.schema(EMPLOYEES).parquet(path)



def load_departments(delivered: DataFrame, path: str) -> DataFrame:
    """Create the department table at the new folder ``path`` and return it, read back.

    The fixed rows come first and stay as they are; a delivered department is added once if
    its id is not there yet.
    """
    spark = delivered.sparkSession
    catalog.create_table(spark, path, DEPARTMENTS)
    catalog.append_rows(catalog.insert_values(spark, DEPARTMENTS, FIXED_DEPARTMENTS), path)
    table = spark.read.schema(DEPARTMENTS).parquet(path)
    once = delivered.groupBy("department_id").agg(F.min(F.struct("department", "division")).alias("row"))
    catalog.append_rows(once.select("department_id", "row.*").join(table, "department_id", "left_anti"), path)
    return spark.read.schema(DEPARTMENTS).parquet(path)


def add_hires(delivered: DataFrame, path: str) -> DataFrame:
    """Add delivered staff to the numbered employee table at ``path``; returns it with manager links.

    ``source_id`` and ``manager_id`` are ids of the delivering system.  Managers are linked when
    the table is read, so one who is delivered after their staff is found too.
    """
    staff = append_numbered(delivered, path, "emp_id", "source_id")
    managers = staff.select(F.col("source_id").alias("manager_id"), F.col("emp_id").alias("__manager"))
    linked = staff.join(managers, "manager_id", "left").withColumn("manager_id", F.col("__manager"))
    return linked.select("emp_id", "source_id", *[c for c in EMPLOYEES.fieldNames() if c != "emp_id"])
