"""Rental activity: return times per genre, customer cohort retention and revenue per actor.

Each report reduces the large tables (rental, payment) with partial aggregations before it
joins them to dimensions, so a hot key (the corporate customer, a popular genre) is
collapsed on the map side and never gathers its raw rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.dates import month_start
from tablewright.operators.pairs import pair_lift
from tablewright.operators.ranking import global_rank
from tablewright.session import stable

SECONDS_PER_DAY = 86400.0


def film_genres(film_category: DataFrame) -> DataFrame:
    """film_id -> genre name, one row per pair (repeated bridge rows collapse)."""
    return film_category.select("film_id", F.col("name").alias("category")).distinct()


def rental_return_time_by_genre(rental: DataFrame, inventory: DataFrame,
                                film_category: DataFrame) -> DataFrame:
    """Per genre of the rented film: returned rentals, mean and median days out, still out.

    Days out is return_date - rental_date in seconds / 86400.  The median is exact (the
    mean of the two middle values for an even count).  Rentals are counted per genre and
    number of seconds first, so a genre's task gets one row per distinct length, bounded by
    the range of rental lengths, not by the number of rentals.  A film with two genres counts
    under both; rentals of films without a genre form the NULL group.
    """
    secs = F.expr("timestampdiff(SECOND, rental_date, return_date)")
    rows = (rental.select("inventory_id", secs.alias("secs"))
            .join(inventory.select("inventory_id", "film_id"), "inventory_id", "left")
            .join(film_genres(film_category), "film_id", "left"))
    returned = F.col("secs").isNotNull()
    agg = rows.groupBy("category", "secs").agg(F.count(F.lit(1)).alias("n")).groupBy("category").agg(
        F.sum(F.when(returned, F.col("n")).otherwise(0)).alias("returned_rentals"),
        F.sum(F.col("secs") * F.col("n")).alias("__sum"),
        F.percentile("secs", 0.5, F.col("n")).alias("__median"),
        F.sum(F.when(returned, 0).otherwise(F.col("n"))).alias("still_out"))
    return agg.select(
        "category", "returned_rentals",
        (F.try_divide("__sum", "returned_rentals") / F.lit(SECONDS_PER_DAY)).cast("double").alias("mean_days"),
        (F.col("__median") / F.lit(SECONDS_PER_DAY)).cast("double").alias("median_days"),
        "still_out")


def customer_cohort_retention(rental: DataFrame) -> DataFrame:
    """Share of each first-rental-month cohort that rents again 0, 1, 2, ... months later.

    cohort_month is the month of a customer's first rental; months_since counts calendar
    months from it; active_customers is how many of the cohort rented in that month;
    cohort_size is the cohort's number of customers (its months_since 0 count).
    """
    active = rental.select("customer_id", month_start("rental_date").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int")
    per_cell = (active.join(first, "customer_id")
                .groupBy("cohort_month", since.alias("months_since"))
                .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per_cell.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


def actor_revenue(actor: DataFrame, payment: DataFrame, rental: DataFrame,
                  inventory: DataFrame) -> DataFrame:
    """Payment revenue of the films each actor appears in, ranked highest first.

    Each payment counts once (delivered copies share a payment_id) and goes to the film
    of the rented copy.  Revenue is summed per film before it meets the actor list, so
    the join is films x credits, not payments x credits.  films counts the distinct
    films credited; actors without films or revenue get 0.
    """
    # Placed by rental once, which serves both the deduplication and the join.
    once = (payment.where(F.col("rental_id").isNotNull()).repartition("rental_id")
            .groupBy("rental_id", "payment_id").agg(F.max("amount").alias("amount")))
    per_film = (once.join(rental.select("rental_id", "inventory_id"), "rental_id")
                .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                .groupBy("film_id").agg(F.sum("amount").alias("__rev")))
    credits = (actor.select("actor_id", F.explode(F.array_distinct("film_ids")).alias("film_id"))
               .where(F.col("film_id").isNotNull()))
    per_actor = (credits.join(per_film, "film_id", "left")
                 .groupBy("actor_id").agg(F.count(F.lit(1)).alias("films"), F.sum("__rev").alias("__rev")))
    # One row per actor, pinned: the rank reads it twice and it sits on the payment pipeline.
    rows = stable(actor.select("actor_id", "first_name", "last_name")
                  .join(per_actor, "actor_id", "left")
                  .select("actor_id", "first_name", "last_name",
                          F.coalesce(F.col("films"), F.lit(0)).cast("bigint").alias("films"),
                          F.coalesce(F.col("__rev"), F.lit(0)).cast("decimal(18,2)").alias("revenue")))
    return global_rank(rows, "revenue", "revenue_rank")


def film_rental_turnover(rental: DataFrame, inventory: DataFrame, film: DataFrame) -> DataFrame:
    """Per film in stock: copies, rentals of those copies and rentals per copy.

    Rentals are counted per copy first (partial aggregation), so the joins to the copy
    and film dimensions see one row per copy.  Copies never rented count with 0.
    """
    per_copy = rental.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("__r"))
    copies = inventory.select("inventory_id", "film_id").join(per_copy, "inventory_id", "left")
    per_film = copies.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.coalesce(F.sum("__r"), F.lit(0)).cast("bigint").alias("rentals"))
    return (per_film.join(film.select("film_id", "title"), "film_id", "left")
            .select("film_id", "title", "copies", "rentals",
                    (F.col("rentals") / F.col("copies")).cast("double").alias("rentals_per_copy")))


def refunds_by_month(payment: DataFrame) -> DataFrame:
    """Refunds (negative amounts) per month and staff member: count and amount returned.

    Refund rows are filtered first, so only they are deduplicated (a payment delivered
    twice counts once); the bulk of the payment table is read once and never shuffled.
    """
    refunds = (payment.where(F.col("amount") < 0)
               .select("payment_id", "staff_id", "payment_date", "amount").distinct())
    return refunds.groupBy(month_start("payment_date").alias("month"), "staff_id").agg(
        F.count(F.lit(1)).alias("refunds"),
        (-F.sum("amount")).cast("decimal(18,2)").alias("refunded"))


def customer_recency(rental: DataFrame, store_customer: DataFrame,
                     active_days: int = 30, lapsing_days: int = 90) -> DataFrame:
    """Every customer with rentals, last rental, days since it and a recency segment.

    Days are counted to the date of the latest rental in the table.  Segments: 'active'
    (at most ``active_days``), 'lapsing' (at most ``lapsing_days``), 'lapsed' (longer)
    and 'never' for customers without rentals.  Rentals are reduced to one row per
    customer before the join, so the corporate account's rentals never meet in one task.
    """
    as_of = rental.agg(F.to_date(F.max("rental_date"))).scalar()
    per_customer = rental.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__n"), F.max("rental_date").alias("last_rental"))
    days = F.datediff(F.lit(as_of), F.to_date("last_rental"))
    segment = (F.when(F.col("last_rental").isNull(), F.lit("never"))
               .when(days <= active_days, F.lit("active"))
               .when(days <= lapsing_days, F.lit("lapsing"))
               .otherwise(F.lit("lapsed")))
    return (store_customer.select("customer_id", "store_id")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "store_id",
                    F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("rentals"),
                    "last_rental", days.cast("int").alias("days_since_last"),
                    segment.alias("segment")))


def films_rented_together(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Pairs of films that customers take home on one visit, with how often chance would pair them.

    A visit is all a customer rents from one store on one day.  Several copies of a film count
    once; rentals of unknown copies are left out.
    """
    visits = rental.join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id").select(
        "customer_id", "store_id", F.to_date("rental_date").alias("day"), "film_id")
    found = pair_lift(visits, ["customer_id", "store_id", "day"], "film_id")
    return found.toDF("film_a", "film_b", "visits", "visits_a", "visits_b", "lift")
