"""Runnable layoff jobs: each takes (spark, base folder of the raw tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.layoffs import cleaning as lc
from tablewright.plans.layoffs import rounds
from tablewright.session import fresh_run_dir
from tablewright.sources.tables import Tables, table_path


def clean_layoffs(spark: SparkSession, base: str) -> DataFrame:
    """Clean layoff table: one copy per duplicate set, trimmed names, one crypto label,
    countries without trailing dots, typed dates, backfilled industries, reports without
    figures removed."""
    return lc.run_clean_layoffs(spark, table_path(base, "layoffs"), fresh_run_dir(spark, "clean_layoffs"))


def layoff_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Second and later copies of each set of raw reports that are equal ignoring case and
    accents, numbered 2..n, to review before deleting."""
    return lc.layoff_duplicates(Tables(spark, base).layoffs)


def layoff_missing_measures(spark: SparkSession, base: str) -> DataFrame:
    """Raw reports that carry neither the number nor the share of people laid off."""
    return lc.layoff_missing_measures(Tables(spark, base).layoffs)


def layoff_missing_industry(spark: SparkSession, base: str) -> DataFrame:
    """Raw reports whose industry is NULL or a single space."""
    return lc.layoff_missing_industry(Tables(spark, base).layoffs)


def layoff_missing_company(spark: SparkSession, base: str) -> DataFrame:
    """Raw reports whose company is NULL or a single space."""
    return lc.layoff_missing_company(Tables(spark, base).layoffs)


def layoff_company_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Spot check of the company with the most raw rows."""
    raw = Tables(spark, base).layoffs
    return lc.layoff_company_lookup(raw, lc.most_frequent_company(raw))


def layoff_backfill_preview(spark: SparkSession, base: str) -> DataFrame:
    """Each (missing industry, donor industry) pairing the backfill could use, one row per pair
    of reports of the same company."""
    return lc.layoff_backfill_preview(Tables(spark, base).layoffs)


def layoff_event_ids(spark: SparkSession, base: str) -> DataFrame:
    """Raw reports with dense ids 1..n in date-then-columns order."""
    return lc.layoff_event_ids(Tables(spark, base).layoffs)


def layoff_company_variants(spark: SparkSession, base: str) -> DataFrame:
    """Company keys written in more than one way (spaces, case, accents), with their spellings
    and row count."""
    return lc.layoff_company_variants(Tables(spark, base).layoffs)


def layoff_top_companies_per_year(spark: SparkSession, base: str) -> DataFrame:
    """The five companies with the most people laid off in each year, ties kept."""
    return lc.layoff_top_companies_per_year(Tables(spark, base).layoffs)


def layoffs_by_country_month(spark: SparkSession, base: str) -> DataFrame:
    """People laid off per country and month from the raw reports, with a running total per
    country."""
    return lc.layoffs_by_country_month(Tables(spark, base).layoffs)


def layoffs_by_industry_year(spark: SparkSession, base: str) -> DataFrame:
    """People laid off per industry and year of the clean table, with each industry's share of
    the year."""
    return lc.layoffs_by_industry_year(Tables(spark, base).layoffs)


def layoffs_by_stage(spark: SparkSession, base: str) -> DataFrame:
    """Reports and people laid off per funding stage of the clean table, with each stage's
    share."""
    return lc.layoffs_by_stage(Tables(spark, base).layoffs)


def layoff_full_shutdowns(spark: SparkSession, base: str) -> DataFrame:
    """Clean reports in which the whole workforce was laid off, best funded first."""
    return lc.layoff_full_shutdowns(Tables(spark, base).layoffs)


def layoff_staging_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The staging table rebuilt from the raw reports, one row of each set of copies."""
    return rounds.refresh_staging(spark, Tables(spark, base).layoffs, fresh_run_dir(spark, "layoff_staging"))


def layoff_rounds_by_company(spark: SparkSession, base: str) -> DataFrame:
    """Each company's layoff rounds with the days between them and the people laid off so far."""
    return rounds.layoff_rounds_by_company(Tables(spark, base).layoffs)


def layoff_cleaning_log(spark: SparkSession, base: str) -> DataFrame:
    """Rows that each step of the layoff cleaning finds and touches."""
    return lc.layoff_cleaning_log(Tables(spark, base).layoffs)
