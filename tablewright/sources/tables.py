"""Declared schemas of the raw tables and a reader that enforces them.

Every job reads its inputs with an explicit schema instead of inferring one, so a file
written with the wrong types fails at the scan instead of silently changing a result.
Tables live as ``<base>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _DT = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "layoffs": _struct(
        ("company", _S), ("location", _S), ("industry", _S), ("total_laid_off", _I),
        ("percentage_laid_off", _S), ("date", _S), ("stage", _S), ("country", _S),
        ("funds_raised_millions", _I)),
    "employees": _struct(
        ("emp_id", _L), ("first_name", _S), ("last_name", _S), ("position_title", _S),
        ("salary", T.DecimalType(8, 2)), ("start_date", _DT), ("birth_date", _DT),
        ("store_id", _I), ("department_id", _I), ("manager_id", _L), ("end_date", _DT)),
    "departments": _struct(("department_id", _I), ("department", _S), ("division", _S)),
    "film": _struct(
        ("film_id", _L), ("title", _S), ("description", _S), ("release_year", _I),
        ("language", _S), ("rental_duration", _I), ("rental_rate", T.DecimalType(4, 2)),
        ("length", _I), ("replacement_cost", T.DecimalType(5, 2)), ("rating", _S),
        ("special_features", T.ArrayType(_S)), ("last_update", _TS)),
    "film_category": _struct(("film_id", _L), ("category_id", _I), ("name", _S)),
    "actor": _struct(
        ("actor_id", _L), ("first_name", _S), ("last_name", _S),
        ("film_ids", T.ArrayType(_L)), ("last_update", _TS)),
    "address": _struct(
        ("address_id", _L), ("address", _S), ("address2", _S), ("district", _S),
        ("city_id", _I), ("city", _S), ("country_id", _I), ("country", _S),
        ("postal_code", _S), ("phone", _S)),
    "store_customer": _struct(
        ("customer_id", _L), ("store_id", _I), ("first_name", _S), ("last_name", _S),
        ("email", _S), ("address_id", _L), ("active", _I), ("create_date", _DT)),
    "inventory": _struct(("inventory_id", _L), ("film_id", _L), ("store_id", _I),
                         ("last_update", _TS)),
    "rental": _struct(
        ("rental_id", _L), ("rental_date", _TS), ("inventory_id", _L), ("customer_id", _L),
        ("return_date", _TS), ("staff_id", _I)),
    "payment": _struct(
        ("payment_id", _L), ("customer_id", _L), ("staff_id", _I), ("rental_id", _L),
        ("amount", T.DecimalType(5, 2)), ("payment_date", _TS)),
    "patients": _struct(
        ("patient_id", _L), ("age", _I), ("sex", _S), ("chest_pain_type", _S),
        ("resting_bp", _I), ("cholesterol", _I), ("fasting_blood_sugar", _I),
        ("resting_ecg", _S), ("max_heart_rate", _I), ("exercise_angina", _S),
        ("oldpeak", _D), ("st_slope", _S), ("clinic", _S), ("heart_disease", _I)),
}


def table_path(base: str, name: str) -> str:
    """Path of raw table ``name`` below the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the raw tables below one base folder: ``Tables(spark, base).payment``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
