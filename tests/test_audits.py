"""Profiles and references of the raw tables against direct counts, and the staging tables."""

import pytest
from pyspark.sql import functions as F

from tablewright.plans import audits
from tablewright.plans.heart import models
from tablewright.plans.layoffs import rounds
from tablewright.sources.tables import SCHEMAS, Tables
from tests.compare import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_matches_direct_counts(spark, scale):
    con = duck(data_dir(scale))
    got = audits.table_profile(spark, data_dir(scale)).collect()
    assert len(got) == sum(len(s.fields) for s in SCHEMAS.values())
    for r in got:
        c = f'"{r.column_name}"'
        text = SCHEMAS[r.table_name][r.column_name].dataType.simpleString() == "string"
        rows, filled, blanks, distinct = con.execute(
            f"SELECT count(*), count({c}), {f"count_if(trim({c}, ' ') = '')" if text else 0}, count(DISTINCT {c}) "
            f"FROM {r.table_name}").fetchone()
        assert (r.n_rows, r.nulls, r.blanks) == (rows, rows - filled, blanks or 0), r
        assert abs(r.distinct_values - distinct) <= 0.05 * distinct, r


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_references_match_direct_counts(spark, scale):
    con = duck(data_dir(scale))
    got = {r.reference: tuple(r)[1:] for r in audits.foreign_key_audit(spark, data_dir(scale)).collect()}
    assert set(got) == set(audits.REFERENCES)
    for column, target in audits.REFERENCES.items():
        (table, name), (other, key) = column.split("."), target.split(".")
        value = f"unnest({name})" if name == "film_ids" else name
        want = con.execute(
            f"WITH v AS (SELECT {value} AS x FROM {table}), "
            f"lost AS (SELECT x FROM v WHERE x IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {other} o WHERE o.{key} = x)) "
            "SELECT (SELECT count(*) FROM v), (SELECT count(*) FROM v WHERE x IS NULL), count(*), count(DISTINCT x) "
            "FROM lost").fetchone()
        assert got[column] == want, column


def test_staging_keeps_one_row_of_each_set_of_copies(spark, tmp_path):
    raw = Tables(spark, data_dir("odd")).layoffs
    final = rounds.refresh_staging(spark, raw, str(tmp_path / "first"))
    assert final.columns == raw.columns
    assert final.count() == rounds.remove_duplicates(raw).count() == rounds.remove_duplicates(final).count()
    assert final.exceptAll(raw).count() == 0
    assert spark.table("layoffs_copy").count() == raw.count()
    again = rounds.refresh_staging(spark, raw, str(tmp_path / "second"))
    assert again.exceptAll(raw).count() == 0 and again.count() == final.count()


def test_forest_does_not_depend_on_how_rows_are_stored(spark, tmp_path):
    scaled = models.patient_features_scaled(Tables(spark, data_dir("sf0.01")).patients)
    found = []
    for parts in (1, 7):
        path = str(tmp_path / str(parts))
        scaled.orderBy(F.xxhash64("patient_id", F.lit(parts))).repartition(parts).write.parquet(path)
        out = models.heart_forest_classify(spark.read.parquet(path))
        found.append(sorted((r.patient_id, r.probability) for r in out.collect()))
    assert found[0] == found[1] and found[0]
