"""Layoff reports: the staged cleaning job and its audits.

The cleaning order matters and is kept: deduplicate before trimming (so the clean table
can still hold rows that only differed in padding), and backfill before pruning (so a
row that is later dropped can still donate an industry).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_mdy
from tablewright.functions.text import ci_ai, fold_key, starts_with_ci_ai
from tablewright.operators import cleaning as c
from tablewright.operators.ranking import dense_ids
from tablewright.sources import catalog
from tablewright.session import stable
from tablewright.sources.tables import SCHEMAS

RAW_COLUMNS = SCHEMAS["layoffs"].fieldNames()
MEASURES = ["total_laid_off", "percentage_laid_off"]


def clean_country(col: str = "country", exact: bool = True):
    """'United States.' and 'United States..' lose their trailing periods.

    Without ``exact``, so do spellings that differ in letter case or accents.
    """
    cc = F.col(col)
    named = cc.startswith("United States") if exact else starts_with_ci_ai(cc, "United States")
    return F.when(named, F.rtrim(cc, F.lit("."))).otherwise(cc)


def clean_layoffs(raw: DataFrame) -> DataFrame:
    """Raw reports to the clean layoff table (nine columns, ``date`` typed).

    The deduplicated, standardised rows are pinned with a checkpoint (the staging
    table): the backfill reads them twice, once for donors and once for the rows it
    fills, and the case/accent-insensitive deduplication is the costly step.
    """
    staged = stable(raw.transform(c.remove_duplicates)
                    .transform(lambda d: c.trim_columns(d, ["company"]))
                    .transform(lambda d: c.canonicalize_prefix(d, "industry", "crypto", "Crypto"))
                    .withColumn("country", clean_country(exact=False))
                    .transform(lambda d: c.parse_date_column(d, "date")))
    return (staged.transform(lambda d: c.backfill_from_peers(d, "company", "industry"))
            .transform(lambda d: c.drop_all_null(d, MEASURES))
            .select(*RAW_COLUMNS))


def run_clean_layoffs(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Staged job: copy raw rows to ``<out>/layoffs_staging``, write ``<out>/layoffs_clean``.

    Both writes replace earlier runs, and every choice (kept copy, donor) is a minimum,
    so a rerun after a stop produces the same table.
    """
    raw = catalog.read_declared(spark, raw_path, SCHEMAS["layoffs"])
    staging = f"{out_dir}/layoffs_staging"
    catalog.overwrite_table(raw, staging)
    staged = spark.read.schema(SCHEMAS["layoffs"]).parquet(staging)
    clean_path = f"{out_dir}/layoffs_clean"
    catalog.overwrite_table(clean_layoffs(staged), clean_path)
    return spark.read.parquet(clean_path).select(*RAW_COLUMNS)


def layoff_duplicates(raw: DataFrame) -> DataFrame:
    """Second and later copies of each set of raw reports that are equal ignoring case and
    accents, numbered 2..n, to review before deleting."""
    return c.find_duplicates(raw, RAW_COLUMNS, "row_num").select(*RAW_COLUMNS, "row_num")


def layoff_missing_measures(raw: DataFrame) -> DataFrame:
    """Raw reports that carry neither the number nor the share of people laid off."""
    return c.audit_all_null(raw, MEASURES)


def layoff_missing_industry(raw: DataFrame) -> DataFrame:
    """Raw reports whose industry is NULL or a single space."""
    return c.audit_missing(raw, "industry", blank="space")


def layoff_missing_company(raw: DataFrame) -> DataFrame:
    """Raw reports whose company is NULL or a single space."""
    return c.audit_missing(raw, "company", blank="space")


def most_frequent_company(raw: DataFrame) -> str | None:
    """The raw company value with the most rows (ties: smallest by code point)."""
    top = (raw.where(F.col("company").isNotNull()).groupBy("company").count()
           .orderBy(F.col("count").desc(), F.col("company").asc()).limit(1).collect())
    return top[0]["company"] if top else None


def layoff_company_lookup(raw: DataFrame, name: str) -> DataFrame:
    """Every raw report of one company (by default the most frequent), matched ignoring case
    and accents, for spot checks."""
    return c.lookup_entity(raw, "company", name)


def layoff_backfill_preview(raw: DataFrame) -> DataFrame:
    """Each (missing industry, donor industry) pairing the backfill could use, one row per pair
    of reports of the same company."""
    trimmed = c.trim_columns(raw, ["company"])
    return c.preview_backfill(trimmed, "company", "industry")


def event_order(df: DataFrame):
    """Business order of reports: parsed date, then the columns, then the date text."""
    cols = ["company", "location", "industry", "stage", "country", "total_laid_off",
            "percentage_laid_off", "funds_raised_millions", "date"]
    return [parse_mdy("date").asc_nulls_last()] + [F.col(x).asc_nulls_last() for x in cols]


def layoff_event_ids(raw: DataFrame) -> DataFrame:
    """Dense ids 1..n in business order, computed with range partitions and offsets."""
    return dense_ids(raw, event_order(raw), "layoff_id").select("layoff_id", *RAW_COLUMNS)


def layoff_company_variants(raw: DataFrame) -> DataFrame:
    """Company keys (trimmed, lower-cased, accents removed) written in several ways.

    Spellings are counted first, so the key function (which needs Unicode decomposition)
    runs once per distinct spelling rather than once per row.
    """
    spellings = raw.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("__n"))
    keyed = spellings.withColumn("company_key", fold_key(F.col("company"))).where(F.col("company_key") != "")
    out = keyed.groupBy("company_key").agg(
        F.sort_array(F.collect_list("company")).alias("spellings"),
        F.sum("__n").cast("bigint").alias("n_rows"))
    return out.where(F.size("spellings") >= 2)


def layoff_top_companies_per_year(raw: DataFrame, k: int = 5) -> DataFrame:
    """Per year, the companies with the most people laid off (rank <= k, ties kept).

    Companies are one if their names are equal without case, accents and outer spaces.  Reports
    are summed per written name first, so names are folded once for each spelling.  The rank
    filter runs as a window group limit, which keeps only candidate rows per year inside each
    task before the shuffle.
    """
    dated = c.remove_duplicates(raw).select(F.trim("company").alias("company"), F.year(parse_mdy("date")).alias("year"),
                                            "total_laid_off")
    written = dated.where("company <> '' and year is not null").groupBy("company", "year").agg(
        F.sum("total_laid_off").alias("laid_off"))
    per_year = (written.select(fold_key(F.col("company")).alias("company_key"), "year", "laid_off")
                .where("company_key <> ''").groupBy("year", "company_key")
                .agg(F.coalesce(F.sum("laid_off"), F.lit(0)).cast("bigint").alias("laid_off")))
    w = Window.partitionBy("year").orderBy(F.col("laid_off").desc())
    ranked = per_year.withColumn("company_rank", F.rank().over(w))
    return ranked.where(F.col("company_rank") <= k).select("year", "company_key", "laid_off", "company_rank")


def layoffs_by_country_month(raw: DataFrame) -> DataFrame:
    """People laid off per country and month from the raw reports, with a running total per
    country."""
    rows = raw.select(clean_country().alias("country"),
                      F.trunc(parse_mdy("date"), "month").alias("month"), "total_laid_off")
    rows = rows.where(F.col("country").isNotNull() & F.col("month").isNotNull())
    monthly = rows.groupBy("country", "month").agg(
        F.coalesce(F.sum("total_laid_off"), F.lit(0)).cast("bigint").alias("laid_off"))
    so_far = F.sum("laid_off").over(Window.partitionBy("country").orderBy("month"))
    return monthly.select("country", "month", "laid_off", so_far.alias("running_laid_off"))


def merge_layoff_batch(spark: SparkSession, clean_path: str, new_raw: DataFrame,
                       broadcast_bytes: int | None = None) -> DataFrame:
    """Clean a new batch of raw reports and append what is new to the clean table.

    The batch is deduplicated, standardised and typed; missing industries are backfilled
    from rows of the same company in the batch or the table; empty reports are dropped.
    Only then are reports already in the table (equal ignoring case and accents) skipped,
    so a report is compared in the form the table stores it and merging the same batch
    twice adds nothing the second time.  The table is read only through joins keyed by
    the batch, which is broadcast only when its measured size is under ``broadcast_bytes``
    (by default the limit every measured broadcast uses).
    """
    from tablewright.operators.joins import BROADCAST_MAX_BYTES, join_null_safe, measured_size
    existing = spark.read.parquet(clean_path).select(*RAW_COLUMNS)
    # Pinned: the batch is measured, pooled with its peers and compared with the table.
    batch = stable(new_raw.transform(c.remove_duplicates)
                   .transform(lambda d: c.trim_columns(d, ["company"]))
                   .transform(lambda d: c.canonicalize_prefix(d, "industry", "crypto", "Crypto"))
                   .withColumn("country", clean_country(exact=False))
                   .transform(lambda d: c.parse_date_column(d, "date")))
    limit = BROADCAST_MAX_BYTES if broadcast_bytes is None else broadcast_bytes
    small = measured_size(batch)[1] <= limit
    companies = batch.select(ci_ai("company").alias("__c")).where(F.col("__c").isNotNull()).distinct()
    comp_probe = F.broadcast(companies) if small else companies
    peer_rows = existing.join(comp_probe, ci_ai("company") == F.col("__c"), "left_semi")
    pool = batch.withColumn("__new", F.lit(True)).unionByName(peer_rows.withColumn("__new", F.lit(False)))
    filled = c.backfill_from_peers(pool, "company", "industry").where(F.col("__new")).drop("__new")
    candidates = c.drop_all_null(filled, MEASURES).select(*RAW_COLUMNS)
    folded = [ci_ai(x).alias(f"__k{i}") if x not in ("total_laid_off", "funds_raised_millions", "date")
              else F.col(x).alias(f"__k{i}") for i, x in enumerate(RAW_COLUMNS)]
    key_names = [f"__k{i}" for i in range(len(RAW_COLUMNS))]
    candidate_keys = candidates.select(*folded).distinct()
    probe = F.broadcast(candidate_keys) if small else candidate_keys
    seen = join_null_safe(existing.select(*folded), probe, key_names, "left_semi").distinct()
    to_add = join_null_safe(candidates.select("*", *folded), seen, key_names, "left_anti").select(*RAW_COLUMNS)
    catalog.append_rows(to_add, clean_path)
    return spark.read.parquet(clean_path).select(*RAW_COLUMNS)


def layoffs_by_industry_year(raw: DataFrame) -> DataFrame:
    """People laid off per industry and year of the clean table, with the share of the year.

    Built on ``clean_layoffs`` (deduplicated, standardised, backfilled); rows without a
    date drop; a NULL industry is a group.  The share divides by the year's total over the
    (few) aggregated industry rows of that year.
    """
    clean = clean_layoffs(raw).where(F.col("date").isNotNull())
    per = clean.groupBy("industry", F.year("date").alias("year")).agg(
        F.coalesce(F.sum("total_laid_off"), F.lit(0)).cast("bigint").alias("laid_off"))
    year_total = F.sum("laid_off").over(Window.partitionBy("year"))
    return per.select("industry", "year", "laid_off",
                      F.when(year_total > 0, F.col("laid_off") / year_total).cast("double").alias("share_of_year"))


def layoffs_by_stage(raw: DataFrame) -> DataFrame:
    """Reports and people laid off per funding stage of the clean table, with shares.

    Built on ``clean_layoffs``; an unknown (NULL) stage is its own group.  The share
    divides by the total over the (few) aggregated stage rows.
    """
    per = clean_layoffs(raw).groupBy("stage").agg(
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum("total_laid_off"), F.lit(0)).cast("bigint").alias("laid_off"))
    total = F.sum("laid_off").over(Window.partitionBy(F.lit(0)))
    return per.select("stage", "reports", "laid_off",
                      F.when(total > 0, F.col("laid_off") / total).cast("double").alias("share_of_total"))


def layoff_full_shutdowns(raw: DataFrame) -> DataFrame:
    """Clean reports in which the whole workforce was laid off, best funded first.

    percentage_laid_off is text; a report qualifies when it reads as the number 1 (text
    that is no number, such as 'NULL', never does).
    """
    share = F.col("percentage_laid_off").try_cast("double")
    return (clean_layoffs(raw).where(share == 1.0)
            .select("company", "location", "industry", "country", "date", "stage",
                    "total_laid_off", "funds_raised_millions")
            .orderBy(F.col("funds_raised_millions").desc_nulls_last(), F.col("company").asc_nulls_last()))


CLEANING_STEPS = ("remove_copies", "trim_company", "unify_crypto", "trim_country", "parse_date", "fill_industry",
                  "remove_empty")


def layoff_cleaning_log(raw: DataFrame) -> DataFrame:
    """What each step of ``clean_layoffs`` finds and touches, one row per step.

    Counts are summed per company first, which also tells whether a report without an industry
    has another one to take it from.
    """
    rows = stable(c.remove_duplicates(raw))
    before, kept = raw.count(), rows.count()
    company, industry, country = F.col("company"), F.col("industry"), F.col("country")
    touched = {
        "trim_company": company.startswith(" ") | company.endswith(" "),
        "unify_crypto": starts_with_ci_ai(industry, "crypto"),
        "trim_country": starts_with_ci_ai(country, "United States") & country.endswith("."),
        "parse_date": F.col("date").isNotNull() & parse_mdy("date").isNull(),
        "remove_empty": F.col(MEASURES[0]).isNull() & F.col(MEASURES[1]).isNull(),
    }
    per_company = (c.trim_columns(rows.withColumns({f"__{step}": found for step, found in touched.items()}), ["company"])
                   .groupBy(ci_ai("company").alias("key"))
                   .agg(*[F.count_if(f"__{step}").alias(step) for step in touched],
                        F.count_if(industry.isNull()).alias("null"), F.count_if(industry == " ").alias("blank"),
                        F.count("industry").alias("donors")))
    # A blank industry is a donor itself, but not to its own row.
    filled = (F.when(F.col("donors") > 0, F.col("null")).otherwise(0)
              + F.when(F.col("donors") > 1, F.col("blank")).otherwise(0))
    sums = per_company.agg(*[F.sum(step).alias(step) for step in touched],
                           F.sum(F.when(F.col("key").isNotNull(), filled)).alias("fill_industry"))
    counts = sums.withColumn("remove_copies", F.lit(before - kept))
    return counts.select(F.inline(F.array(*[F.struct(
        F.lit(number).alias("step_number"), F.lit(step).alias("step"),
        F.lit(before if number == 1 else kept).cast("long").alias("rows_before"),
        F.coalesce(F.col(step), F.lit(0)).cast("long").alias("rows_affected"))
        for number, step in enumerate(CLEANING_STEPS, 1)])))
