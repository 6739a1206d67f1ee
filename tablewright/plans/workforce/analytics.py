"""Salary analytics over employees and departments.

Means are exact (sum / count in decimals, rounded once to cents, halves away from zero)
and compared unrounded as ``salary * n`` against the sum.  Per-title and per-department
statistics are aggregated and joined back rather than computed in windows, because a
title or department can hold a large share of all staff.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import exact_mean
from tablewright.operators.joins import attach_small, with_group_aggregate
from tablewright.operators.ranking import rank_within, running_total, top_per_group
from tablewright.operators.reporting import cost_per_entity, count_crosstab

DEFAULT_CUTOFF = date(2018, 12, 31)


def _with_department(emp: DataFrame, dept: DataFrame, cols=("department", "division")) -> DataFrame:
    """Employees paired with their department; NULL or unknown department_id drops out."""
    return emp.join(dept.select("department_id", *cols), "department_id")


def avg_salary_for_position(emp: DataFrame, title: str = "SQL Analyst") -> DataFrame:
    """Exact mean salary of one job title, rounded to cents."""
    return (emp.where(F.col("position_title") == title)
            .agg(exact_mean(F.sum("salary"), F.count("salary"), precision=12).alias("avg_salary")))


def avg_salary_by_position(emp: DataFrame) -> DataFrame:
    """Exact mean salary per job title, rounded to cents."""
    return (emp.groupBy("position_title")
            .agg(exact_mean(F.sum("salary"), F.count("salary"), precision=12).alias("avg_salary")))


def avg_salary_by_department(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Exact mean salary per department name; employees without a known department are left
    out."""
    return (_with_department(emp, dept, ("department",)).groupBy("department")
            .agg(exact_mean(F.sum("salary"), F.count("salary"), precision=12).alias("avg_salary")))


def _title_stats(emp: DataFrame) -> DataFrame:
    return with_group_aggregate(emp, ["position_title"],
                                {"__sum": F.sum("salary"), "__n": F.count("salary")})


def salary_vs_position_avg(emp: DataFrame) -> DataFrame:
    """Each employee's salary beside the mean salary of their job title."""
    return (_title_stats(emp)
            .select("emp_id", "first_name", "last_name", "position_title", "salary",
                    exact_mean(F.col("__sum"), F.col("__n"), precision=12).alias("avg_position_salary"))
            .orderBy("emp_id"))


def count_below_position_avg(emp: DataFrame) -> DataFrame:
    """Number of employees paid strictly less than the mean of their job title."""
    below = F.col("salary").isNotNull() & (F.col("salary") * F.col("__n") < F.col("__sum"))
    return _title_stats(emp).agg(F.count_if(below).cast("bigint").alias("below_average_count"))


def running_payroll(emp: DataFrame, after: date = DEFAULT_CUTOFF) -> DataFrame:
    """Hires after the cutoff with the cumulative salary of all kept hires up to their date."""
    hires = emp.where(F.col("start_date") > F.lit(after)).select("start_date", "salary")
    out = running_total(hires, "start_date", "salary", "running_total")
    return (out.select("start_date", "salary", F.col("running_total").cast("decimal(18,2)").alias("running_total"))
            .orderBy("start_date"))


def running_payroll_net(emp: DataFrame, after: date = DEFAULT_CUTOFF,
                        credit_leavers: bool = False) -> DataFrame:
    """Payroll events after the cutoff: current staff add salary at hire, leavers subtract at exit.

    As defined, a leaver's hire is never added, so totals can go negative; set
    ``credit_leavers`` to also add each leaver's hire event.
    """
    hires_src = emp if credit_leavers else emp.where(F.col("end_date").isNull())
    hires = hires_src.select(F.col("start_date").alias("event_date"), F.col("salary").alias("amount"))
    exits = emp.where(F.col("end_date").isNotNull()).select(
        F.col("end_date").alias("event_date"), (-F.col("salary")).alias("amount"))
    events = hires.unionByName(exits).where(F.col("event_date") > F.lit(after))
    out = running_total(events, "event_date", "amount", "running_total")
    return (out.select(F.col("event_date").alias("start_date"),
                       F.col("running_total").cast("decimal(18,2)").alias("running_total"))
            .orderBy("start_date"))


def top_earners_by_position(emp: DataFrame) -> DataFrame:
    """The highest-paid employees of each job title, ties kept."""
    return (top_per_group(emp, ["position_title"], "salary", nulls_first=True)
            .select("emp_id", "first_name", "position_title", "salary"))


def top_earners_by_position_with_avg(emp: DataFrame) -> DataFrame:
    """The highest-paid employees of each job title, ties kept, beside the title's mean salary."""
    top = top_per_group(emp, ["position_title"], "salary", nulls_first=True)
    stats = emp.groupBy("position_title").agg(
        exact_mean(F.sum("salary"), F.count("salary"), precision=12).alias("avg_salary"))
    return attach_small(top, stats, ["position_title"]).select(
        "emp_id", "first_name", "position_title", "salary", "avg_salary")


def top_earners_above_avg(emp: DataFrame) -> DataFrame:
    """Top earners of each title whose pay differs from the title mean; sole holders and equal-
    pay titles drop out."""
    top = top_per_group(emp, ["position_title"], "salary", nulls_first=True)
    stats = emp.groupBy("position_title").agg(F.sum("salary").alias("__sum"),
                                              F.count("salary").alias("__n"))
    kept = attach_small(top, stats, ["position_title"]).where(
        F.col("salary").isNotNull() & (F.col("salary") * F.col("__n") != F.col("__sum")))
    return kept.select("emp_id", "first_name", "position_title", "salary")


def payroll_subtotals(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Totals per division, per (division, department) and per (division, department, title).

    One grouping-sets aggregation (a single scan with Expand and partial aggregation);
    there is no grand total, and subtotal rows sort after their details.
    """
    joined = _with_department(emp, dept)
    out = joined.groupingSets(
        [["division"], ["division", "department"], ["division", "department", "position_title"]],
        "division", "department", "position_title",
    ).agg(F.sum("salary").cast("decimal(18,2)").alias("total_salary"),
          F.count(F.lit(1)).alias("num_employees"),
          exact_mean(F.sum("salary"), F.count("salary"), precision=12).alias("avg_salary"))
    return out.orderBy(F.col("division").asc_nulls_last(), F.col("department").asc_nulls_last(),
                       F.col("position_title").asc_nulls_last())


def salary_rank_by_department(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Rank of every employee's salary within their department name, highest first."""
    joined = _with_department(emp, dept, ("department",))
    ranked = rank_within(joined, ["department"], "salary", "salary_rank", descending=True,
                         nulls_first=True)
    return ranked.select("emp_id", "position_title", "department", "salary", "salary_rank")


def top_earners_by_department(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """The highest-paid employees of each department name, ties kept."""
    joined = _with_department(emp, dept, ("department",))
    return (top_per_group(joined, ["department"], "salary", nulls_first=True)
            .select("emp_id", "position_title", "department", "salary"))


def headcount_by_division_status(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Active and former headcount per division as conditional counts (a two-column crosstab)."""
    joined = _with_department(emp, dept, ("division",))
    status = F.when(F.col("end_date").isNull(), F.lit("active")).otherwise(F.lit("former"))
    return count_crosstab(joined, "division", status, {"active": "active", "former": "former"})


def payroll_per_head_by_department(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Total salary, headcount and cost per head of current staff per department name."""
    current = emp.where(F.col("end_date").isNull())
    joined = _with_department(current, dept, ("department",))
    return cost_per_entity(joined, ["department"], "emp_id", "salary",
                           names=("total_salary", "headcount", "cost_per_head"))


def salary_quantiles_approx(emp: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and median per title from a mergeable quantile sketch.

    ``percentile_approx`` returns actual salaries whose rank is within n/accuracy of the
    exact rank; partial sketches merge, so a huge title costs no single task more than a
    sketch.
    """
    sal = emp.where(F.col("salary").isNotNull())
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    out = sal.groupBy("position_title").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select("position_title", "n",
                      *[F.col("__q")[i].cast("decimal(8,2)").alias(name)
                        for i, name in enumerate(["p25", "p50", "p75"])])


def employee_directory(emp: DataFrame) -> DataFrame:
    """Employees with their manager's 'first last' name (' ' when none) and an active flag."""
    managers = emp.select(F.col("emp_id").alias("__mid"), F.col("first_name").alias("__mf"),
                          F.col("last_name").alias("__ml"))
    joined = emp.join(managers, emp.manager_id == managers.__mid, "left")
    manager = F.concat_ws("", F.col("__mf"), F.lit(" "), F.col("__ml"))
    active = F.when(F.col("end_date").isNull(), F.lit("true")).otherwise(F.lit("false"))
    return joined.select("emp_id", "first_name", "last_name", "position_title", "salary",
                         manager.alias("manager"), active.alias("is_active"))


def management_chain(emp: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Top manager, depth and broken flag per employee by pointer doubling.

    Each round joins every employee's current ancestor with that ancestor's own pointer,
    doubling the distance covered, so a hierarchy of depth d needs about log2(d) rounds of
    ordinary shuffled joins.  Each round's state is checkpointed to keep lineage short.
    A chain still open after the rounds that could cover every employee is a cycle.
    """
    from tablewright.session import stable

    nodes = emp.select("emp_id", "manager_id")
    ids = nodes.select(F.col("emp_id").alias("__known"))
    # One step: the parent when it exists; otherwise the chain stops here.
    first = nodes.join(ids, nodes.manager_id == ids.__known, "left")
    state = stable(first.select(
        "emp_id",
        F.when(F.col("__known").isNotNull(), F.col("manager_id")).otherwise(F.col("emp_id")).alias("anc"),
        F.when(F.col("__known").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.col("__known").isNull().alias("done"),
        (F.col("manager_id").isNotNull() & F.col("__known").isNull()).alias("broken")))
    total = state.count()
    rounds = 0
    covered = 1
    while rounds < max_rounds:
        open_rows = state.where(~F.col("done")).limit(1).count()
        if open_rows == 0 or covered > total:
            break
        hop = state.select(F.col("emp_id").alias("__a"), F.col("anc").alias("__anc2"),
                           F.col("dist").alias("__d2"), F.col("done").alias("__done2"),
                           F.col("broken").alias("__broken2"))
        nxt = state.join(hop, state.anc == hop.__a, "left")
        moving = ~F.col("done")
        state = stable(nxt.select(
            "emp_id",
            F.when(moving, F.col("__anc2")).otherwise(F.col("anc")).alias("anc"),
            F.when(moving, F.col("dist") + F.col("__d2")).otherwise(F.col("dist")).alias("dist"),
            F.when(moving, F.col("__done2")).otherwise(F.col("done")).alias("done"),
            F.when(moving, F.col("__broken2")).otherwise(F.col("broken")).alias("broken")))
        rounds += 1
        covered *= 2
    cyc = ~F.col("done")
    return state.select(
        "emp_id",
        F.when(cyc, F.lit(None)).otherwise(F.col("anc")).cast("bigint").alias("top_manager_id"),
        F.when(cyc, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
        F.when(cyc, F.lit(False)).otherwise(F.col("broken")).alias("broken"))


def department_attrition(emp: DataFrame, dept: DataFrame) -> DataFrame:
    """Per division and department: headcount, leavers, attrition rate, leavers' median tenure.

    Leavers have an end_date.  Tenure is end_date - start_date in days over leavers with
    both dates and an end not before the start (rows breaking that rule carry no tenure);
    the median is exact, and Spark's ``percentile`` keeps one counter per distinct day
    count, so its memory is bounded by the calendar, not by headcount.
    """
    joined = _with_department(emp, dept)
    tenure = F.when(F.col("end_date") >= F.col("start_date"), F.datediff("end_date", "start_date"))
    agg = joined.groupBy("division", "department").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("end_date").alias("leavers"),
        F.percentile(tenure, 0.5).alias("leaver_median_tenure_days"))
    return agg.select("division", "department", "headcount", "leavers",
                      (F.col("leavers") / F.col("headcount")).cast("double").alias("attrition_rate"),
                      F.col("leaver_median_tenure_days").cast("double"))


def headcount_flow_by_year(emp: DataFrame) -> DataFrame:
    """Per calendar year: hires, leavers, net change and the headcount at the year's end.

    A hire counts in the year of start_date, a leaver in the year of end_date; NULL
    dates do not count.  Hires and leavers are reduced to per-year counts first, and the
    year-end headcount is a running total over the (few) years.
    """
    events = (emp.where(F.col("start_date").isNotNull())
              .select(F.year("start_date").alias("year"), F.lit(1).alias("__hire"), F.lit(0).alias("__leave"))
              .unionByName(emp.where(F.col("end_date").isNotNull())
                           .select(F.year("end_date").alias("year"), F.lit(0).alias("__hire"),
                                   F.lit(1).alias("__leave"))))
    per_year = events.groupBy("year").agg(F.sum("__hire").cast("bigint").alias("hires"),
                                          F.sum("__leave").cast("bigint").alias("leavers"))
    flows = per_year.withColumn("net_change", F.col("hires") - F.col("leavers"))
    out = running_total(flows, "year", "net_change", "headcount_end")
    return out.select("year", "hires", "leavers", "net_change",
                      F.col("headcount_end").cast("bigint").alias("headcount_end"))


def payroll_by_department_month(emp: DataFrame, dept: DataFrame, first: date, last: date) -> DataFrame:
    """Headcount and payroll of every department in each month from ``first`` to ``last``.

    People count from the month of their hire until the one they leave in.  Hires and leavers are
    summed per month first, so a running sum has one row for each month of a department.
    """
    first, last = F.lit(first.replace(day=1)), F.lit(last.replace(day=1))
    hired, left = F.trunc("start_date", "month"), F.trunc("end_date", "month")
    stays = emp.where(F.coalesce(hired < left, hired.isNotNull())).select(
        "department_id", F.coalesce("salary", F.lit(0)).alias("salary"), hired.alias("hired"), left.alias("left"))
    changes = (stays.select("department_id", F.inline(F.array(
        F.struct(F.greatest("hired", first).alias("month"), F.lit(1).alias("people"), F.col("salary").alias("pay")),
        F.struct(F.when(F.col("left").isNotNull(), F.greatest("left", first)).alias("month"), F.lit(-1).alias("people"),
                 (-F.col("salary")).alias("pay")))))
        .where("month is not null")
        .groupBy("department_id", "month").agg(F.sum("people").alias("people"), F.sum("pay").alias("pay")))
    months = dept.select("*", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("department_id").orderBy("month")
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    return months.join(changes, ["department_id", "month"], "left").select(
        "department_id", "department", "division", "month", total("people").cast("long").alias("headcount"),
        total("pay").cast("decimal(18,2)").alias("payroll"))
