"""Streaming jobs reach the batch answer regardless of batch cuts and restarts.

The raw table is cut into several files; the stream first sees some of them (one file per
trigger), stops, then resumes from its checkpoint after more files arrive.
"""

import os
import time

import pyarrow.parquet as pq
import pytest
from importlib.resources import files
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewright.sources.tables import Tables
from tablewright.streaming import jobs as s
from tablewright.streaming import runners, sinks
from tests.compare import data_dir, diff_rows, duck


def _land(table: str, scale: str, folder: str, parts: int, upto: int | None = None, start: int = 0):
    data = pq.read_table(os.path.join(data_dir(scale), f"{table}.parquet"))
    step = (data.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    for i in range(start, upto if upto is not None else parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def _expect(name, scale):
    return duck(data_dir(scale)).execute(files("tablewright.streaming").joinpath(f"{name}.sql").read_text()).fetchall()


@pytest.mark.parametrize("name", ["payment_feed_ingest", "customer_totals_upsert", "hourly_revenue_stream",
                                  "store_revenue_sliding_7d"])
def test_payment_streams_survive_restarts(spark, scratch, name):
    scale = "odd"
    land = os.path.join(scratch, "landing")
    _land("payment", scale, land, parts=5, upto=2)
    t = Tables(spark, data_dir(scale))

    def run():
        ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
        if name == "payment_feed_ingest":
            return s.run_payment_feed_ingest(spark, land, out, os.path.join(scratch, "bad"), ck,
                                             max_files_per_trigger=1)
        if name == "customer_totals_upsert":
            return s.run_customer_totals_upsert(spark, land, out, ck, max_files_per_trigger=1)
        if name == "hourly_revenue_stream":
            return s.run_hourly_revenue_stream(spark, land, out, ck, max_files_per_trigger=1)
        return s.run_store_revenue_sliding(spark, land, t.rental, t.inventory, out, ck, max_files_per_trigger=1)

    run()
    _land("payment", scale, land, parts=5, start=2)
    got = run()
    again = run()
    want = _expect(name, scale)
    assert diff_rows([tuple(r) for r in got.collect()], want) is None
    assert diff_rows([tuple(r) for r in again.collect()], want) is None


def test_payment_quarantine_holds_null_amounts(spark, scratch):
    land = os.path.join(scratch, "landing")
    _land("payment", "odd", land, parts=3)
    s.run_payment_feed_ingest(spark, land, os.path.join(scratch, "t"), os.path.join(scratch, "q"),
                              os.path.join(scratch, "ck"))
    bad = spark.read.parquet(os.path.join(scratch, "q"))
    assert bad.count() > 0 and bad.where("amount IS NOT NULL").count() == 0


def test_layoff_dedup_stream_survives_restart(spark, scratch):
    land = os.path.join(scratch, "landing")
    _land("layoffs", "odd", land, parts=4, upto=1)
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    s.run_layoff_stream_dedup(spark, land, out, ck, max_files_per_trigger=1)
    _land("layoffs", "odd", land, parts=4, start=1)
    got = s.run_layoff_stream_dedup(spark, land, out, ck, max_files_per_trigger=1)
    assert diff_rows([tuple(r) for r in got.collect()], _expect("layoff_stream_dedup", "odd")) is None


def test_streams_read_a_table_stored_as_a_folder(spark, scratch):
    single = data_dir("sf0.001")
    for table in ("payment", "layoffs", "rental", "inventory"):
        spark.read.parquet(f"{single}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    for job in (runners.payment_feed_ingest, runners.hourly_revenue_stream, runners.customer_totals_upsert,
                runners.layoff_stream_dedup, runners.store_revenue_sliding_7d):
        one, parts = ({tuple(r) for r in job(spark, base).collect()} for base in (single, scratch))
        assert one == parts and one, job.__name__


def test_upsert_refuses_other_columns_and_keeps_the_table(spark, scratch):
    path = f"{scratch}/totals"
    sinks.upsert_by_key(spark.range(100).withColumn("v", F.lit(1)), path, ["id"])
    with pytest.raises(AnalysisException):
        sinks.upsert_by_key(spark.range(40).withColumn("v", F.lit(2)).withColumn("w", F.lit(3)), path, ["id"])
    assert spark.read.parquet(path).where("v = 1").count() == 100


def test_upsert_finishes_a_swap_that_was_cut_short(spark, scratch):
    path = f"{scratch}/totals"
    rows = spark.range(100).withColumn("v", F.lit(1))
    sinks.upsert_by_key(rows, path, ["id"], bucket_rows=8)
    # A stop while buckets were swapped: the new rows are staged, the old buckets half gone.
    staged = spark.read.parquet(path).withColumn("v", F.lit(2)).where("bucket < 9").persist()
    moved = staged.count()
    staged.write.mode("overwrite").parquet(f"{path}__staging")
    for bucket in {r.bucket for r in staged.collect()}:
        spark.createDataFrame([(-5, 0)], "id long, v int").write.mode("overwrite").parquet(f"{path}/bucket={bucket}")
    sinks.upsert_by_key(spark.createDataFrame([(500, 7)], "id long, v int"), path, ["id"])
    table = spark.read.parquet(path)
    assert table.count() == 101 and table.where("v = 2").count() == moved


def test_buckets_split_so_that_a_change_rewrites_as_little_in_a_large_table(spark, scratch):
    path, want = f"{scratch}/totals", {}

    def files():
        return {r.f: r.n for r in spark.read.parquet(path).groupBy(F.input_file_name().alias("f"))
                .agg(F.count("*").alias("n")).collect()}

    rewritten = []
    for size in (1_000, 4_000, 16_000):
        sinks.upsert_by_key(spark.range(size).select("id", F.lit(size).alias("v")), path, ["id"], bucket_rows=100)
        want |= dict.fromkeys(range(size), size)
        before = files()
        changes = [(5, -size), (None, -size), (size - 1, -size)]
        sinks.upsert_by_key(spark.createDataFrame(changes, "id long, v int"), path, ["id"], bucket_rows=100)
        want |= dict(changes)
        rewritten.append(sum(n for f, n in files().items() if f not in before))
        rows = spark.read.parquet(path).select("id", "v").collect()
        assert len(rows) == len(want) and dict(map(tuple, rows)) == want
    assert max(rewritten) <= 3 * 200, rewritten


def test_a_bucket_whose_keys_all_hash_alike_stays_whole(spark, scratch):
    low = F.xxhash64("id").bitwiseAND(F.lit(7))
    ones = spark.range(2_000).where(low == 7).withColumn("v", F.lit(1))
    n = ones.count()
    for _ in range(2):
        sinks.upsert_by_key(ones, f"{scratch}/t", ["id"], bucket_rows=50)
    assert spark.read.parquet(f"{scratch}/t").count() == n
