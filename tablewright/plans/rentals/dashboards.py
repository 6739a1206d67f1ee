"""Dashboard tables over payments: KPIs, store/genre/country revenue, pivots and trends.

Payments are enriched once through the dimension chain (rental -> copy -> film -> genre)
or pre-aggregated per customer before the customer/address joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import month_start
from tablewright.functions.numeric import exact_mean, zero_if_null
from tablewright.operators import approx, reporting
from tablewright.operators.joins import attach_small
from tablewright.operators.ranking import prefix_max_before
from tablewright.plans.rentals.paths import (
    customer_locations, payments_with_paths, rental_paths, totals_per_customer)

RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]
RATING_COLUMNS = ["g", "pg", "pg_13", "r", "nc_17"]


def revenue_kpis(payment: DataFrame, from_date: date | None = None, to_date: date | None = None,
                 staff_id: int | None = None) -> DataFrame:
    """Payment count, total and exact mean amount under optional date and staff filters."""
    cond = F.lit(True)
    day = F.to_date("payment_date")
    if from_date is not None:
        cond = cond & (day >= F.lit(from_date))
    if to_date is not None:
        cond = cond & (day <= F.lit(to_date))
    if staff_id is not None:
        cond = cond & (F.col("staff_id") == F.lit(staff_id))
    return reporting.kpi_summary(payment, {
        "payments": F.count(F.lit(1)),
        "total_sales": zero_if_null(F.sum("amount")),
        "avg_sales": exact_mean(F.sum("amount"), F.count("amount")),
    }, where=cond)


def _store_of_payment(payment, rental, inventory):
    paths = rental_paths(rental, inventory)
    return payments_with_paths(payment.select("rental_id", "amount", "payment_date"), paths)


def revenue_by_store(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Revenue and payments per store of the rented copy, ranked highest first."""
    rows = _store_of_payment(payment, rental, inventory)
    return reporting.measure_by_dimension(
        rows, ["store_id"], {"total_sales": zero_if_null(F.sum("amount")), "payments": F.count(F.lit(1))},
        rank_by="total_sales", rank_col="sales_rank")


def revenue_pivot_month_rating(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                               film: DataFrame) -> DataFrame:
    """Revenue per month x film rating; unknown films and other ratings go to 'unrated'."""
    paths = rental_paths(rental, inventory, film, film_cols=("rating",))
    rows = payments_with_paths(payment.select("rental_id", "amount", "payment_date"), paths)
    bucket = F.when(F.col("rating").isin(RATINGS), F.col("rating")).otherwise(F.lit("unrated"))
    rows = rows.withColumn("month", month_start("payment_date"))
    pivoted = reporting.pivot_table(rows, ["month"], bucket, RATINGS + ["unrated"], "amount",
                                    names=RATING_COLUMNS + ["unrated"])
    return pivoted.select("month", *[zero_if_null(F.col(c)).alias(c) for c in RATING_COLUMNS + ["unrated"]])


def inventory_subtotals(inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Copies in stock by store and film rating, with store subtotals and a grand total."""
    copies = inventory.select("film_id", "store_id").join(
        film.select("film_id", "rating"), "film_id", "left")
    out = reporting.nested_subtotals(copies, ["store_id", "rating"], {"copies": F.count(F.lit(1))})
    return out.select("level", "store_id", "rating", "copies")


def _genre_rows(payment, rental, inventory, film_category):
    paths = rental_paths(rental, inventory, film_category=film_category)
    return payments_with_paths(payment.select("rental_id", "amount", "payment_date"), paths)


def revenue_share_by_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                              film_category: DataFrame) -> DataFrame:
    """Revenue per genre (a film in two genres counts in both) over all revenue counted once."""
    total = payment.agg(F.sum("amount")).scalar()
    rows = _genre_rows(payment, rental, inventory, film_category)
    out = reporting.share_of_total(rows, "name", "amount", total)
    return out.select("name", F.col("amount").cast("decimal(25,2)").alias("revenue"), "share")


def genre_revenue(payment, rental, inventory, film_category) -> DataFrame:
    """Payment revenue per genre of the rented film (payments without a genre left out)."""
    rows = _genre_rows(payment, rental, inventory, film_category).where(F.col("name").isNotNull())
    return rows.groupBy("name").agg(F.sum("amount").cast("decimal(25,2)").alias("revenue"))


def best_worst_genres(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                      film_category: DataFrame, n: int = 3) -> DataFrame:
    """The three best and three worst selling genres by payment revenue."""
    agg = genre_revenue(payment, rental, inventory, film_category)
    out = reporting.top_bottom_n(agg, "name", "revenue", n)
    return out.select("end", F.col("position").cast("int").alias("position"), "name", "revenue")


def top_countries_by_revenue(payment: DataFrame, store_customer: DataFrame, address: DataFrame,
                             n: int = 10) -> DataFrame:
    """The ten customer countries with the most payment revenue."""
    per_customer = totals_per_customer(payment)
    located = per_customer.join(customer_locations(store_customer, address, ("country",)), "customer_id")
    agg = (located.where(F.col("country").isNotNull()).groupBy("country")
           .agg(zero_if_null(F.sum("total")).alias("total_sales")))
    order = [F.col("total_sales").desc(), F.col("country").asc()]
    top = agg.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "country", "total_sales")


def revenue_trend(payment: DataFrame, grain: str = "month") -> DataFrame:
    """Payment revenue per day, month or year."""
    if grain not in ("day", "month", "year"):
        raise ValueError("grain must be day, month or year")
    return reporting.period_trend(payment, "payment_date", grain, {
        "payments": F.count(F.lit(1)),
        "total_sales": zero_if_null(F.sum("amount")),
    })


def peak_rental_months(payment: DataFrame) -> DataFrame:
    """Calendar months ranked by payment revenue over all years."""
    out = reporting.peak_periods(payment, F.month("payment_date"),
                                 F.sum("amount").cast("decimal(25,2)"), "total_sales", "month", "month_rank")
    return out.select("month", "total_sales", F.col("month_rank").cast("int").alias("month_rank"))


def staff_monthly_revenue_rank(payment: DataFrame) -> DataFrame:
    """Staff members ranked by the payments they took in each month."""
    monthly = payment.groupBy(month_start("payment_date").alias("month"), "staff_id").agg(
        zero_if_null(F.sum("amount")).alias("total_sales"))
    w = Window.partitionBy("month").orderBy(F.col("total_sales").desc())
    return monthly.withColumn("staff_rank", F.rank().over(w).cast("int"))


def top_customers_per_city(payment: DataFrame, store_customer: DataFrame, address: DataFrame,
                           k: int = 3) -> DataFrame:
    """Per city_id, customers by total paid, rank <= k with ties (window group limit)."""
    per_customer = totals_per_customer(payment, "total_amount")
    located = per_customer.join(customer_locations(store_customer, address, ("city_id", "city")),
                                "customer_id").where(F.col("city_id").isNotNull())
    located = located.withColumn("total_amount", zero_if_null(F.col("total_amount")))
    w = Window.partitionBy("city_id").orderBy(F.col("total_amount").desc())
    ranked = located.withColumn("city_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("city_rank") <= k).select("city_id", "city", "customer_id",
                                                         "total_amount", "city_rank")


def genre_running_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                          film_category: DataFrame) -> DataFrame:
    """Monthly revenue per genre with its running total over time."""
    rows = _genre_rows(payment, rental, inventory, film_category).where(F.col("name").isNotNull())
    monthly = rows.groupBy("name", month_start("payment_date").alias("month")).agg(
        zero_if_null(F.sum("amount")).alias("revenue"))
    # At most one row per genre and month is left, so a window holds no more than the calendar.
    so_far = F.sum("revenue").over(Window.partitionBy("name").orderBy("month"))
    return monthly.select("name", "month", "revenue", so_far.cast("decimal(25,2)").alias("running_revenue"))


def late_payment_audit(payment_in_file_order: DataFrame, allowance_seconds: int = 86400) -> DataFrame:
    """Deliveries whose payment_date is more than the allowance behind the latest seen so far.

    ``payment_in_file_order`` carries ``file`` and ``pos`` (row position within the file);
    files are delivered in name order.  The running maximum is computed blockwise.
    """
    prior = prefix_max_before(payment_in_file_order, ["file", "pos"], "payment_date", "max_seen_before")
    late = prior.withColumn("lateness_seconds",
                            F.expr("timestampdiff(SECOND, payment_date, max_seen_before)").cast("bigint"))
    return late.where(F.col("lateness_seconds") > allowance_seconds).select(
        "payment_id", "payment_date", "max_seen_before", "lateness_seconds")


def approx_distinct_customers_by_month(payment: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct paying customers per month from HyperLogLog++ sketches, exact row counts.

    ``rsd`` 0.01 keeps a 5% error at five standard deviations with 16k registers per
    month; halving it quadruples the per-group sketch and the shuffle it sends.
    """
    return payment.groupBy(month_start("payment_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("distinct_customers"),
        F.count(F.lit(1)).alias("exact_payments"))


def approx_heavy_renters(rental: DataFrame, share: float = 0.005) -> DataFrame:
    """Customers holding more than a given share of all rentals, found with a frequent-items
    sketch and recounted exactly."""
    out = approx.heavy_hitters(rental.select("customer_id"), "customer_id", share, "rentals")
    return out.select("customer_id", F.col("rentals").cast("bigint").alias("rentals"))


def rental_revenue_fact(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame,
                        film_category: DataFrame, store_customer: DataFrame, address: DataFrame) -> DataFrame:
    """Each payment with its rental, copy, film, genre, customer and location (left joins)."""
    fc = film_category.select(F.col("film_id").alias("__gid"), F.col("name").alias("category"))
    films = film.select(F.col("film_id").alias("__fid"), "title")
    paths = (rental.select("rental_id", "inventory_id")
             .join(inventory.select("inventory_id", F.col("film_id").alias("__inv_film"), "store_id"),
                   "inventory_id", "left")
             .join(films, F.col("__inv_film") == F.col("__fid"), "left")
             .join(fc, F.col("__fid") == F.col("__gid"), "left")
             .select("rental_id", "inventory_id", "store_id", F.col("__fid").alias("film_id"), "title", "category"))
    places = customer_locations(store_customer, address, ("district", "city", "country"))
    # One row per customer: broadcast when counted small, else a shuffled join whose hot
    # customer partition adaptive execution splits.
    facts = attach_small(payment.join(paths, "rental_id", "left"), places, ["customer_id"], "left",
                         null_safe=False)
    return facts.select("payment_id", "payment_date", "amount", "staff_id", "customer_id", "rental_id",
                        "inventory_id", "store_id", "film_id", "title", "category", "district",
                        "city", "country")


def overdue_rentals_by_store(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per store of the rented copy: rentals, late returns, rentals still out, late share.

    A return is late when it comes after rental_date + the film's rental_duration days;
    rentals with an unknown copy or film count under their store (or NULL) but are never
    late.  One pass of rental rows joined to the copy/film dimension, one aggregation.
    """
    copies = inventory.select("inventory_id", "store_id", "film_id").join(
        film.select("film_id", "rental_duration"), "film_id", "left").drop("film_id")
    rows = rental.select("inventory_id", "rental_date", "return_date").join(copies, "inventory_id", "left")
    due = F.expr("timestampadd(DAY, rental_duration, rental_date)")
    late = F.col("return_date").isNotNull() & F.col("rental_duration").isNotNull() & (F.col("return_date") > due)
    agg = rows.groupBy("store_id").agg(F.count(F.lit(1)).alias("rentals"),
                                       F.count_if(late).alias("late_returns"),
                                       F.count_if(F.col("return_date").isNull()).alias("still_out"))
    return agg.select("store_id", "rentals", "late_returns", "still_out",
                      (F.col("late_returns") / F.col("rentals")).cast("double").alias("late_share"))
