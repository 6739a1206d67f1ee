"""Runnable rental reports: each takes (spark, base folder of the raw tables)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.rentals import activity, lookups, stock
from tablewright.plans.rentals import dashboards as d
from tablewright.plans.rentals import reports as r
from tablewright.session import fresh_run_dir
from tablewright.sources import catalog
from tablewright.sources.tables import SCHEMAS, Tables, table_path


def lowest_replacement_cost(spark: SparkSession, base: str) -> DataFrame:
    """The lowest replacement cost in the film catalogue."""
    return r.lowest_replacement_cost(Tables(spark, base).film)


def cost_bands(spark: SparkSession, base: str) -> DataFrame:
    """Films per replacement-cost band LOW, MEDIUM and HIGH."""
    return r.cost_bands(Tables(spark, base).film)


def films_in_categories(spark: SparkSession, base: str) -> DataFrame:
    """Drama and Sports films with their length, longest first."""
    t = Tables(spark, base)
    return r.films_in_categories(t.film, t.film_category)


def film_count_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Titled films per genre, most first."""
    t = Tables(spark, base)
    return r.film_count_by_category(t.film, t.film_category)


def film_count_by_actor(spark: SparkSession, base: str) -> DataFrame:
    """Film appearances per actor, most first, actors without films included."""
    return r.film_count_by_actor(Tables(spark, base).actor)


def unused_addresses(spark: SparkSession, base: str) -> DataFrame:
    """Addresses without a named customer, with the matched customer's columns (left join, then
    a NULL test)."""
    t = Tables(spark, base)
    return r.unused_addresses(t.address, t.store_customer)


def addresses_without_customer(spark: SparkSession, base: str) -> DataFrame:
    """Addresses that no customer points to."""
    t = Tables(spark, base)
    return r.addresses_without_customer(t.address, t.store_customer)


def sales_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Payment totals per customer city name, highest first."""
    t = Tables(spark, base)
    return r.sales_by_city(t.payment, t.store_customer, t.address)


def sales_by_location(spark: SparkSession, base: str) -> DataFrame:
    """Payment totals per 'country, city' label, lowest first, unknown locations kept."""
    t = Tables(spark, base)
    return r.sales_by_location(t.payment, t.store_customer, t.address)


def avg_customer_revenue_by_staff(spark: SparkSession, base: str) -> DataFrame:
    """Per staff member, the mean of what each customer paid through them."""
    return r.avg_customer_revenue_by_staff(Tables(spark, base).payment)


def avg_weekday_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Mean daily payment total over the Sundays that had payments."""
    return r.avg_weekday_revenue(Tables(spark, base).payment)


def films_longer_than_peers(spark: SparkSession, base: str) -> DataFrame:
    """Films longer than the mean length of films with the same replacement cost, shortest
    first."""
    return r.films_longer_than_peers(Tables(spark, base).film)


def lifetime_value_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Mean lifetime payment total of paying customers per district, highest first."""
    t = Tables(spark, base)
    return r.lifetime_value_by_district(t.payment, t.store_customer, t.address)


def payments_with_total(spark: SparkSession, base: str) -> DataFrame:
    """Every payment with its genre and the total that the correlated per-rental subquery
    yields for it."""
    t = Tables(spark, base)
    return r.payments_with_total(t.payment, t.rental, t.inventory, t.film_category)


def payments_with_category_total(spark: SparkSession, base: str) -> DataFrame:
    """Every payment with its genre and that genre's total revenue."""
    t = Tables(spark, base)
    return r.payments_with_category_total(t.payment, t.rental, t.inventory, t.film_category)


def top_film_by_category(spark: SparkSession, base: str) -> DataFrame:
    """The highest-revenue film title of each genre, ties kept."""
    t = Tables(spark, base)
    return r.top_film_by_category(t.payment, t.rental, t.inventory, t.film, t.film_category)


# Dashboard tables -----------------------------------------------------------------------

def revenue_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Payment count, total and mean, under optional date and staff filters."""
    return d.revenue_kpis(Tables(spark, base).payment)


def revenue_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Revenue and payments per store of the rented copy, ranked highest first."""
    t = Tables(spark, base)
    return d.revenue_by_store(t.payment, t.rental, t.inventory)


def revenue_pivot_month_rating(spark: SparkSession, base: str) -> DataFrame:
    """Revenue pivot: one row per month, one column per film rating."""
    t = Tables(spark, base)
    return d.revenue_pivot_month_rating(t.payment, t.rental, t.inventory, t.film)


def inventory_subtotals(spark: SparkSession, base: str) -> DataFrame:
    """Copies in stock by store and film rating, with store subtotals and a grand total."""
    t = Tables(spark, base)
    return d.inventory_subtotals(t.inventory, t.film)


def revenue_share_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Each genre's payment revenue and its share of all revenue."""
    t = Tables(spark, base)
    return d.revenue_share_by_category(t.payment, t.rental, t.inventory, t.film_category)


def top_countries_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The ten customer countries with the most payment revenue."""
    t = Tables(spark, base)
    return d.top_countries_by_revenue(t.payment, t.store_customer, t.address)


def best_worst_genres(spark: SparkSession, base: str) -> DataFrame:
    """The three best and three worst selling genres by payment revenue."""
    t = Tables(spark, base)
    return d.best_worst_genres(t.payment, t.rental, t.inventory, t.film_category)


def revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    """Payment revenue per day, month or year."""
    return d.revenue_trend(Tables(spark, base).payment, "month")


def peak_rental_months(spark: SparkSession, base: str) -> DataFrame:
    """Calendar months ranked by payment revenue over all years."""
    return d.peak_rental_months(Tables(spark, base).payment)


def staff_monthly_revenue_rank(spark: SparkSession, base: str) -> DataFrame:
    """Staff members ranked by the payments they took in each month."""
    return d.staff_monthly_revenue_rank(Tables(spark, base).payment)


def top_customers_per_city(spark: SparkSession, base: str) -> DataFrame:
    """The three highest-paying customers of each city, ties kept."""
    t = Tables(spark, base)
    return d.top_customers_per_city(t.payment, t.store_customer, t.address)


def genre_running_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Monthly revenue per genre with its running total over time."""
    t = Tables(spark, base)
    return d.genre_running_revenue(t.payment, t.rental, t.inventory, t.film_category)


def payments_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """The payment feed with each row's file and position, for delivery-order logic."""
    return (spark.read.schema(SCHEMAS["payment"]).parquet(path)
            .select("*", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.row_index").alias("pos")))


def late_payment_audit(spark: SparkSession, base: str) -> DataFrame:
    """Payment deliveries that arrived more than a day behind the latest payment already
    delivered."""
    return d.late_payment_audit(payments_in_file_order(spark, table_path(base, "payment")))


def approx_distinct_customers_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct paying customers and exact payment rows per month."""
    return d.approx_distinct_customers_by_month(Tables(spark, base).payment)


def approx_heavy_renters(spark: SparkSession, base: str) -> DataFrame:
    """Customers holding more than a given share of all rentals, found with a frequent-items
    sketch and recounted exactly."""
    return d.approx_heavy_renters(Tables(spark, base).rental)


def rental_revenue_fact(spark: SparkSession, base: str) -> DataFrame:
    """Build the denormalised revenue table, written partitioned by payment month."""
    t = Tables(spark, base)
    facts = d.rental_revenue_fact(t.payment, t.rental, t.inventory, t.film, t.film_category,
                                  t.store_customer, t.address)
    out = f"{fresh_run_dir(spark, 'rental_revenue_fact')}/rental_revenue_fact"
    # Rebalancing by month lets each task write files for one month (not one per month
    # per task); adaptive execution splits a large month over several tasks and merges
    # small ones, without the extra pass over the joins that range bounds would need.
    (facts.withColumn("payment_month", F.date_format("payment_date", "yyyy-MM"))
     .hint("rebalance", "payment_month")
     .write.mode("overwrite").partitionBy("payment_month").parquet(out))
    return spark.read.parquet(out).select(*facts.columns)


REPORTS = {
    "lowest_replacement_cost": lowest_replacement_cost,
    "cost_bands": cost_bands,
    "films_in_categories": films_in_categories,
    "film_count_by_category": film_count_by_category,
    "film_count_by_actor": film_count_by_actor,
    "unused_addresses": unused_addresses,
    "sales_by_city": sales_by_city,
    "sales_by_location": sales_by_location,
    "avg_customer_revenue_by_staff": avg_customer_revenue_by_staff,
    "avg_weekday_revenue": avg_weekday_revenue,
    "films_longer_than_peers": films_longer_than_peers,
    "lifetime_value_by_district": lifetime_value_by_district,
    "payments_with_total": payments_with_total,
    "top_film_by_category": top_film_by_category,
}


def rental_report_suite(spark: SparkSession, base: str, out_dir: str | None = None,
                        concurrency: int = 8) -> DataFrame:
    """Run the fourteen rental reports, write each to ``<out>/<report>``, return row counts."""
    reports = {name: partial(job, spark, base) for name, job in REPORTS.items()}
    written = catalog.write_reports(spark, reports, out_dir or fresh_run_dir(spark, "rental_report_suite"), concurrency)
    return written.withColumnRenamed("n_rows", "rows")


def overdue_rentals_by_store(spark: SparkSession, base: str) -> DataFrame:
    """Rentals, late returns, rentals still out and the late share per store."""
    t = Tables(spark, base)
    return d.overdue_rentals_by_store(t.rental, t.inventory, t.film)


def rental_return_time_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Returned rentals, mean and median days out, and rentals still out per genre."""
    t = Tables(spark, base)
    return activity.rental_return_time_by_genre(t.rental, t.inventory, t.film_category)


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Share of each first-rental-month cohort that rents again n months later."""
    return activity.customer_cohort_retention(Tables(spark, base).rental)


def actor_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of the films each actor appears in, with films credited and a rank."""
    t = Tables(spark, base)
    return activity.actor_revenue(t.actor, t.payment, t.rental, t.inventory)


def film_rental_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Copies, rentals and rentals per copy for each film in stock."""
    t = Tables(spark, base)
    return activity.film_rental_turnover(t.rental, t.inventory, t.film)


def refunds_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Refunds and the amount returned per month and staff member."""
    return activity.refunds_by_month(Tables(spark, base).payment)


def customer_recency(spark: SparkSession, base: str) -> DataFrame:
    """Every customer's rentals, last rental, days since it and recency segment."""
    t = Tables(spark, base)
    return activity.customer_recency(t.rental, t.store_customer)


def payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Rentals without a payment, and payments of no rental or of another customer's."""
    t = Tables(spark, base)
    return stock.payment_reconciliation(t.payment, t.rental)


def store_copies_out_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Copies on loan against copies held per store, film and day."""
    t = Tables(spark, base)
    return stock.store_copies_out_by_day(t.rental, t.inventory)


def films_rented_together(spark: SparkSession, base: str) -> DataFrame:
    """Films that customers take home on the same visit, for shelf placement and recommendations."""
    t = Tables(spark, base)
    return activity.films_rented_together(t.rental, t.inventory)


def copies_rented_while_out(spark: SparkSession, base: str) -> DataFrame:
    """Rentals of a copy that, by the records, another rental still had out."""
    return stock.copies_rented_while_out(Tables(spark, base).rental)


def rental_lookup_tables(spark: SparkSession, base: str) -> DataFrame:
    """Countries, cities, genres and the films' links to genres and actors, each stored as a table."""
    t = Tables(spark, base)
    return lookups.store_lookup_tables(spark, lookups.lookup_tables(t.address, t.film_category, t.actor),
                                       fresh_run_dir(spark, "rental_lookup_tables"))
