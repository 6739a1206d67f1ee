"""Copies rented while out, lookup tables and the cleaning log on small made-up rows."""

import random
from datetime import datetime, timedelta

from tablewright.plans.layoffs.cleaning import layoff_cleaning_log
from tablewright.plans.rentals.lookups import lookup_tables, store_lookup_tables
from tablewright.plans.rentals.stock import copies_rented_while_out
from tablewright.sources.tables import SCHEMAS


def test_copies_rented_while_out(spark):
    rng = random.Random(4)
    at = lambda: datetime(2024, 1, 1) + timedelta(days=rng.randrange(12))
    rows = [(i, rng.choice([1, 2, 3, 4, None]), at(), rng.choice([at(), at(), at(), None])) for i in range(60)]
    want = set()
    for i, copy, day, _ in rows:
        still_out = [(d, j) for j, c, d, back in rows
                     if c == copy is not None and (d, j) < (day, i) and (back is None or back > day)]
        if still_out:
            want.add((i, copy, day, len(still_out), max(still_out)[1]))
    rental = spark.createDataFrame(rows, "rental_id long, inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz")
    assert {tuple(r) for r in copies_rented_while_out(rental).collect()} == want


def test_lookup_tables(spark, scratch):
    address = spark.createDataFrame(
        [(2, 1, "Lyon", 7, "France"), (1, 1, None, 8, "Spain"), (3, 2, "Lyon", 7, "Francia"), (4, None, "x", None, "y")],
        "address_id long, city_id int, city string, country_id int, country string")
    genres = spark.createDataFrame([(5, 1, "Drama"), (5, 1, "Drama"), (4, 1, "Dramas"), (4, 2, "Drama")],
                                   "film_id long, category_id int, name string")
    actor = spark.createDataFrame([(1, [4, 4, None, 99]), (2, None), (3, [])], "actor_id long, film_ids array<long>")
    out = store_lookup_tables(spark, lookup_tables(address, genres, actor), scratch)
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted([
        ("country", 7, None, "France"), ("country", 8, None, "Spain"), ("city", 1, 8, None), ("city", 2, 7, "Lyon"),
        ("category", 1, None, "Dramas"), ("category", 2, None, "Drama"), ("film_category", 5, 1, None),
        ("film_category", 4, 1, None), ("film_category", 4, 2, None), ("film_actor", 4, 1, None),
        ("film_actor", 99, 1, None)], key=str)
    assert spark.read.parquet(f"{scratch}/film_actor").columns == ["film_id", "actor_id"]


def test_cleaning_log(spark):
    def report(company, industry="Retail", date="1/2/2023", country="Peru", total=1):
        return company, "Lima", industry, total, None, date, "Seed", country, 5

    rows = [report("Acme"), report("ácme"), report(" Acme", "CRYPTO coin"), report("Acme ", None), report("ACME", " "),
            report("Solo", " "), report("Two", " "), report("Two", " ", "2/2/2023"), report(None, None), report(None),
            report("Bad", date="soon", country="united states."), report("Gone", "Crypto", None, "United States", None)]
    raw = spark.createDataFrame(rows, SCHEMAS["layoffs"])
    assert [tuple(r) for r in layoff_cleaning_log(raw).orderBy("step_number").collect()] == [
        (1, "remove_copies", 12, 1), (2, "trim_company", 11, 2), (3, "unify_crypto", 11, 2), (4, "trim_country", 11, 1),
        (5, "parse_date", 11, 1), (6, "fill_industry", 11, 4), (7, "remove_empty", 11, 1)]
    assert [r.rows_affected for r in layoff_cleaning_log(raw.limit(0)).collect()] == [0] * 7
