"""Shared enrichment of payments with rental, copy, film, genre, customer and location.

Payments are the fact table.  Dimension chains are joined among themselves first
(rental -> inventory -> film -> genre) so the payment side is shuffled once, on
``rental_id``, instead of once per hop.  Every join is a left join: a missing link gives
NULL for all later columns and never drops a payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rental_paths(rental: DataFrame, inventory: DataFrame, film: DataFrame | None = None,
                 film_category: DataFrame | None = None, film_cols=("title",),
                 genre_col: str = "name") -> DataFrame:
    """One row per rental and genre path: rental_id, inventory_id, store_id, film_id, ..."""
    paths = (rental.select("rental_id", "inventory_id")
             .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", "left"))
    if film is not None:
        film_side = film.select(F.col("film_id").alias("__fid"), *film_cols)
        paths = paths.join(film_side, paths.film_id == film_side.__fid, "left").drop("__fid")
    if film_category is not None:
        genres = film_category.select(F.col("film_id").alias("__gid"), F.col("name").alias(genre_col))
        paths = paths.join(genres, paths.film_id == genres.__gid, "left").drop("__gid")
    return paths


def payments_with_paths(payment: DataFrame, paths: DataFrame) -> DataFrame:
    """Each payment row (repeats kept) with every path of its rental, or one NULL path."""
    return payment.join(paths, "rental_id", "left")


def customer_locations(store_customer: DataFrame, address: DataFrame,
                       cols=("district", "city_id", "city", "country_id", "country")) -> DataFrame:
    """customer_id with the columns of its address (NULL when the address is missing)."""
    return (store_customer.select("customer_id", "address_id")
            .join(address.select("address_id", *cols), "address_id", "left")
            .drop("address_id"))


def totals_per_customer(payment: DataFrame, out: str = "total") -> DataFrame:
    """Sum of amounts per customer_id, computed before any join.

    Partial aggregation collapses the hottest customer on the map side, and the joins
    that follow see one row per customer instead of one per payment.
    """
    return payment.groupBy("customer_id").agg(F.sum("amount").alias(out))
