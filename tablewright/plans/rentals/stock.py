"""Copies on loan by day, and payments held against the rentals they pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def payment_reconciliation(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Rentals nobody paid for, and payments that fit no rental or another customer's.

    One full join finds both.  Payments without a rental id stay out of it, as they would all
    meet in one task.  Only findings are deduplicated, not the whole payment feed.
    """
    columns = ["payment_id", "rental_id", "customer_id", "amount"]
    without = payment.where(F.col("rental_id").isNull()).select(F.lit("no_rental_id").alias("finding"), *columns)
    paid = payment.where(F.col("rental_id").isNotNull()).select(*columns).alias("p")
    rented = rental.select("rental_id", "customer_id").alias("r")
    finding = (F.when(F.col("p.rental_id").isNull(), "no_payment")
               .when(F.col("r.rental_id").isNull(), "unknown_rental")
               .when(F.col("p.customer_id") != F.col("r.customer_id"), "other_customer"))
    matched = paid.join(rented, F.col("p.rental_id") == F.col("r.rental_id"), "full").select(
        finding.alias("finding"), "payment_id",
        F.coalesce("p.rental_id", "r.rental_id").alias("rental_id"),
        F.coalesce("p.customer_id", "r.customer_id").alias("customer_id"), "amount")
    return matched.where(F.col("finding").isNotNull()).unionByName(without).distinct()


def store_copies_out_by_day(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store, film and day with a copy on loan: copies out, copies held, and whether none is left.

    A copy is out from the day it is rented to the day before it comes back; copies still out
    count up to the latest rental day.  Loans of a copy are cut where they overlap, then each
    adds one at its start and takes one away at its end.  Days are only written out for the
    result, and no window holds more rows than the calendar has days.
    """
    after_last = F.date_add(rental.agg(F.to_date(F.max("rental_date"))).scalar(), 1)
    loans = (rental.select("inventory_id", F.to_date("rental_date").alias("start"),
                           F.least(F.to_date("return_date"), after_last).alias("end"))
             .where("start < end").groupBy("inventory_id", "start").agg(F.max("end").alias("end")))
    earlier = Window.partitionBy("inventory_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    apart = loans.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("start < end")
    changes = apart.join(inventory.select("inventory_id", "store_id", "film_id"), "inventory_id").select(
        "store_id", "film_id", F.inline(F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("change")),
                                                F.struct(F.col("end").alias("day"), F.lit(-1).alias("change")))))
    by_day = Window.partitionBy("store_id", "film_id").orderBy("day")
    levels = (changes.groupBy("store_id", "film_id", "day").agg(F.sum("change").alias("change"))
              .select("store_id", "film_id", "day", F.sum("change").over(by_day).alias("copies_out"),
                      F.lead("day").over(by_day).alias("next")).where("copies_out > 0"))
    held = inventory.groupBy("store_id", "film_id").agg(F.count(F.lit(1)).alias("copies_held"))
    return levels.join(held, ["store_id", "film_id"]).select(
        "store_id", "film_id", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("day"),
        "copies_out", "copies_held", (F.col("copies_out") == F.col("copies_held")).alias("out_of_stock"))


def copies_rented_while_out(rental: DataFrame) -> DataFrame:
    """Rentals of a copy that another rental still had out: missing returns and wrong scans.

    ``holder_rental_id`` is the latest of the open ones.  A window holds the rentals of one copy,
    which wears out after some hundreds.
    """
    before = (Window.partitionBy("inventory_id").orderBy("rental_date", "rental_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.collect_list(F.struct("rental_date", "rental_id", "return_date")).over(before)
    still_out = F.filter("earlier", lambda e: e["return_date"].isNull() | (e["return_date"] > F.col("rental_date")))
    return (rental.where(F.col("inventory_id").isNotNull()).withColumn("earlier", earlier)
            .withColumn("open", still_out).where(F.size("open") > 0)
            .select("rental_id", "inventory_id", "rental_date", F.size("open").cast("long").alias("open_rentals"),
                    F.array_max("open")["rental_id"].alias("holder_rental_id")))
