"""The rental reports: catalogue, customer geography, staff and genre revenue.

Each function takes the raw tables as DataFrames and returns the report; sorting is
applied only where the report is defined as an ordered list.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import day_of_week
from tablewright.functions.numeric import exact_mean
from tablewright.operators.joins import attach_small
from tablewright.plans.rentals.paths import (
    customer_locations, payments_with_paths, rental_paths, totals_per_customer)

CUSTOMER_COLS = ["customer_id", "store_id", "first_name", "last_name", "email",
                 "address_id", "active", "create_date"]
ADDRESS_COLS = ["address_id", "address", "address2", "district", "city_id", "city",
                "country_id", "country", "postal_code", "phone"]


def lowest_replacement_cost(film: DataFrame) -> DataFrame:
    """Smallest non-NULL replacement cost; one row, NULL for an empty catalogue."""
    return film.agg(F.min("replacement_cost").alias("lowest_replacement_cost"))


def cost_band(cost) -> F.Column:
    """LOW up to 19.99, MEDIUM 20.00-24.99 inclusive, anything else (NULL too) HIGH."""
    c = F.col(cost) if isinstance(cost, str) else cost
    return (F.when(c <= Decimal("19.99"), "LOW")
            .when(c.between(Decimal("20.00"), Decimal("24.99")), "MEDIUM")
            .otherwise("HIGH"))


def cost_bands(film: DataFrame) -> DataFrame:
    """Films per replacement-cost band LOW, MEDIUM and HIGH."""
    return (film.groupBy(cost_band("replacement_cost").alias("price_category"))
            .agg(F.count(F.lit(1)).alias("total_count")))


def films_in_categories(film: DataFrame, film_category: DataFrame,
                        names: Sequence[str] = ("Drama", "Sports")) -> DataFrame:
    """Films of the named genres (exact names), longest first with NULL lengths first."""
    genres = film_category.where(F.col("name").isin(list(names))).select("film_id", "name")
    return (film.select("film_id", "title", "length").join(genres, "film_id")
            .select("title", "length", "name")
            .orderBy(F.col("length").desc_nulls_first()))


def film_count_by_category(film: DataFrame, film_category: DataFrame) -> DataFrame:
    """Titled films per genre over film x bridge pairs, most first."""
    pairs = film.select("film_id", "title").join(film_category.select("film_id", "name"), "film_id")
    return (pairs.groupBy("name").agg(F.count("title").alias("total_count"))
            .orderBy(F.col("total_count").desc()))


def film_count_by_actor(actor: DataFrame) -> DataFrame:
    """Non-NULL entries of each actor's film list (a repeated film counts twice), most first."""
    n = F.coalesce(F.size(F.filter("film_ids", lambda x: x.isNotNull())), F.lit(0)).cast("bigint")
    return (actor.select("actor_id", "first_name", "last_name", n.alias("film_counts_of_actors"))
            .orderBy(F.col("film_counts_of_actors").desc()))


def unused_addresses(address: DataFrame, store_customer: DataFrame) -> DataFrame:
    """Address left-join customer, kept where the customer's first_name is NULL.

    This is the left-join test as written: it returns unpaired addresses and also
    addresses whose customer has no first name.  The customer's address_id is renamed
    ``customer_address_id`` so both copies survive.
    """
    cust = store_customer.select(
        *[F.col(c).alias("customer_address_id") if c == "address_id" else F.col(c)
          for c in CUSTOMER_COLS])
    joined = address.join(cust, address.address_id == cust.customer_address_id, "left")
    out_cols = ADDRESS_COLS + [c if c != "address_id" else "customer_address_id" for c in CUSTOMER_COLS]
    return joined.where(F.col("first_name").isNull()).select(*out_cols)


def addresses_without_customer(address: DataFrame, store_customer: DataFrame) -> DataFrame:
    """True anti join: addresses no customer row points to."""
    used = store_customer.select("address_id").where(F.col("address_id").isNotNull())
    return address.join(used, "address_id", "left_anti").select(*ADDRESS_COLS)


def sales_by_city(payment: DataFrame, store_customer: DataFrame, address: DataFrame) -> DataFrame:
    """Payment totals per city name (namesakes merge), highest first.

    Payments without a customer, address or city_id drop out.
    """
    per_customer = totals_per_customer(payment)
    located = per_customer.join(customer_locations(store_customer, address, ("city_id", "city")),
                                "customer_id").where(F.col("city_id").isNotNull())
    return (located.groupBy("city").agg(F.sum("total").cast("decimal(15,2)").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_first()))


def sales_by_location(payment: DataFrame, store_customer: DataFrame, address: DataFrame) -> DataFrame:
    """Payment totals per 'country, city' label, lowest first; unknown places give ', '."""
    per_customer = totals_per_customer(payment)
    located = per_customer.join(customer_locations(store_customer, address, ("city", "country")),
                                "customer_id", "left")
    label = F.concat_ws("", F.col("country"), F.lit(", "), F.col("city"))
    return (located.groupBy(label.alias("location"))
            .agg(F.sum("total").cast("decimal(15,2)").alias("total_sales"))
            .orderBy(F.col("total_sales").asc_nulls_last()))


def avg_customer_revenue_by_staff(payment: DataFrame) -> DataFrame:
    """Per staff member, the exact mean of per-customer totals, rounded to cents."""
    per_pair = payment.groupBy("staff_id", "customer_id").agg(F.sum("amount").alias("total"))
    return (per_pair.groupBy("staff_id")
            .agg(exact_mean(F.sum("total"), F.count("total")).alias("avg_revenue_per_customer")))


def avg_weekday_revenue(payment: DataFrame, dow: int = 0) -> DataFrame:
    """Unrounded mean of daily totals over the dates of one weekday (Sunday 0) with payments."""
    daily = (payment.where(day_of_week("payment_date") == dow)
             .groupBy(F.to_date("payment_date").alias("day"))
             .agg(F.sum("amount").alias("total")))
    return daily.agg(F.try_divide(F.sum("total"), F.count("total").cast("decimal(20,0)"))
                     .cast("double").alias("avg_revenue"))


def films_longer_than_peers(film: DataFrame) -> DataFrame:
    """Films strictly longer than the exact mean length at the same replacement cost.

    ``length > sum / count`` is tested as ``length * count > sum`` so no rounding enters.
    """
    peers = (film.where(F.col("replacement_cost").isNotNull())
             .groupBy("replacement_cost")
             .agg(F.sum("length").alias("__s"), F.count("length").alias("__n")))
    return (attach_small(film, peers, ["replacement_cost"], null_safe=False)
            .where(F.col("length").isNotNull() & (F.col("__n") > 0)
                   & (F.col("length") * F.col("__n") > F.col("__s")))
            .select("title", "length", "replacement_cost")
            .orderBy(F.col("length").asc()))


def lifetime_value_by_district(payment: DataFrame, store_customer: DataFrame,
                               address: DataFrame) -> DataFrame:
    """Mean lifetime total of paying customers per district, highest first (NULL first)."""
    per_customer = totals_per_customer(payment)
    located = per_customer.join(
        store_customer.select("customer_id", "address_id"), "customer_id").join(
        address.select("address_id", "district"), "address_id")
    return (located.groupBy("district")
            .agg(exact_mean(F.sum("total"), F.count("total")).alias("avg_lifetime_value"))
            .select("avg_lifetime_value", "district")
            .orderBy(F.col("avg_lifetime_value").desc_nulls_first()))


def _genre_paths(payment, rental, inventory, film_category, with_bridge_count=False):
    """Payment rows (payment_id, amount) with every genre path of their rental's film."""
    fc = film_category.select(F.col("film_id").alias("__gid"), "name")
    if with_bridge_count:
        # Bridge rows of the same film and genre name (repeated rows included).
        fc = fc.withColumn("__m", F.count(F.lit(1)).over(Window.partitionBy("__gid", "name")))
    paths = (rental.select("rental_id", "inventory_id")
             .join(inventory.select("inventory_id", "film_id"), "inventory_id", "left"))
    paths = paths.join(fc, F.col("film_id") == F.col("__gid"), "left").drop("__gid")
    return payments_with_paths(payment.select("payment_id", "rental_id", "amount"), paths)


def payments_with_total(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                        film_category: DataFrame) -> DataFrame:
    """Each payment and genre path with the total its scoped subquery yields.

    The report's subquery correlates on the outer payment's rental, so for a row of genre
    ``name`` it sums every payment in the table once per bridge row of this film with that
    name: grand total x that multiplicity; NULL without a genre.  The grand total is a
    scalar subquery evaluated once.
    """
    grand = payment.agg(F.sum("amount")).scalar()
    rows = _genre_paths(payment, rental, inventory, film_category, with_bridge_count=True)
    total = F.when(F.col("name").isNotNull(), grand * F.col("__m"))
    return (rows.select("amount", "payment_id", "name", total.cast("decimal(25,2)").alias("total_amount"))
            .orderBy(F.col("name").asc_nulls_last(), F.col("payment_id").asc()))


def payments_with_category_total(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                                 film_category: DataFrame) -> DataFrame:
    """Each payment and genre path with the total revenue of that genre over all paths.

    Payments are summed per rental before those sums meet the genres, and the few genre
    totals join the payment rows as a broadcast.
    """
    rows = _genre_paths(payment, rental, inventory, film_category)
    per_rental = (payment.where(F.col("rental_id").isNotNull()).groupBy("rental_id")
                  .agg(F.sum("amount").alias("__paid")))
    genre_totals = (per_rental.join(rental.select("rental_id", "inventory_id"), "rental_id")
                    .join(inventory.select("inventory_id", "film_id"), "inventory_id")
                    .join(film_category.select("film_id", "name"), "film_id")
                    .groupBy("name").agg(F.sum("__paid").alias("__total")))
    return (attach_small(rows, genre_totals, ["name"], "left", null_safe=False)
            .select("amount", "payment_id", "name", F.col("__total").cast("decimal(25,2)").alias("total_amount"))
            .orderBy(F.col("name").asc_nulls_last(), F.col("payment_id").asc()))


def top_film_by_category(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                         film: DataFrame, film_category: DataFrame) -> DataFrame:
    """Highest-revenue title per genre, ties kept; titles of different films merge.

    Revenue is aggregated once per (genre, title); the genre maximum is a window over
    those aggregated totals (one row per title), not a second pass over payments.
    """
    paths = rental_paths(rental, inventory, film, film_category, film_cols=("title",))
    rows = payments_with_paths(payment.select("rental_id", "amount"), paths)
    totals = (rows.where(F.col("name").isNotNull()).groupBy("name", "title")
              .agg(F.sum("amount").alias("total_revenue")))
    best = totals.withColumn("__best", F.max("total_revenue").over(Window.partitionBy("name")))
    return (best.where(F.col("total_revenue") == F.col("__best"))
            .select("title", "name", F.col("total_revenue").cast("decimal(25,2)").alias("total_revenue")))
