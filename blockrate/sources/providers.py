"""Provider lists: choosing a snapshot and reducing it to one holder per id.

Provider list files are named ``bdc_us_provider_list_<L><YY>_<suffix>.<ext>``.
The *most recent* list is, by default, the one whose suffix is greatest as
text (so ``26nov2024`` beats ``04feb2025``); :func:`latest_by_date` offers the
calendar reading of the suffix instead.  Within a file, the later line for a
provider id is a correction and wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockrate.functions.constants import PROVIDER_FILE_REGEX
from blockrate.functions.joins import one_row
from blockrate.sources.tables import read_table

# English month abbreviations in calendar order.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def read_providers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged provider list table (all snapshots)."""
    return read_table(spark, base_dir, "providers")


def file_suffix(path_col: str = "provider_file"):
    """The date suffix of a provider list name; empty when the name differs."""
    return F.regexp_extract(F.col(path_col), PROVIDER_FILE_REGEX, 1)


def suffix_date_key(suffix):
    """``ddMMMyyyy`` suffix (any case) as an int ``yyyymmdd``; null when not a date."""
    s = F.lower(suffix)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(s, 3, 3))
    day = F.substring(s, 1, 2).try_cast("int")
    year = F.substring(s, 6, 4).try_cast("int")
    valid = (
        s.rlike(r"^[0-9]{2}[a-z]{3}[0-9]{4}$") & (month > 0) & (day >= 1) & (day <= 31)
    )
    key = year * 10000 + month.cast("int") * 100 + day
    checked = F.when(valid, key)
    # Reject impossible calendar dates such as 31feb.
    as_date = F.try_to_date(F.format_string("%08d", checked), "yyyyMMdd")
    return F.when(as_date.isNotNull(), checked)


def _clean(providers: DataFrame) -> DataFrame:
    return providers.withColumn(
        "holding_company",
        F.when(F.col("holding_company") == "", F.lit(None)).otherwise(F.col("holding_company")),
    )


def _latest_file(with_key: DataFrame) -> DataFrame:
    """Lines of the file with the greatest ``_key``; of several, the last by name."""
    best = one_row(with_key.agg(F.max(F.struct("_key", "provider_file")).alias("_best")))
    return _clean(with_key.join(best, F.col("provider_file") == F.col("_best.provider_file")).drop(
        "_key", "_best"))


def latest_by_text(providers: DataFrame) -> DataFrame:
    """Lines of the provider list whose suffix sorts last as text."""
    with_key = providers.withColumn("_key", file_suffix()).where(
        F.col("provider_file").rlike(PROVIDER_FILE_REGEX))
    return _latest_file(with_key)


def latest_by_date(providers: DataFrame) -> DataFrame:
    """Lines of the provider list whose suffix is the latest calendar date."""
    with_key = providers.withColumn("_key", suffix_date_key(file_suffix())).where(
        F.col("_key").isNotNull())
    return _latest_file(with_key)


def dedup_lines(lines: DataFrame) -> DataFrame:
    """One holder per (provider_file, provider_id): the line with the greatest
    ``row_seq`` wins; ``lines`` counts the pair's lines."""
    return _clean(lines).groupBy("provider_file", "provider_id").agg(
        F.max_by("holding_company", "row_seq").alias("holding_company"),
        F.count("*").cast("bigint").alias("lines"),
    )


def holder_map(providers: DataFrame, by_date: bool = False) -> DataFrame:
    """``provider_id → holding_company`` from the most recent list."""
    lines = latest_by_date(providers) if by_date else latest_by_text(providers)
    return dedup_lines(lines).select("provider_id", "holding_company")


def provider_snapshot_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the provider list whose date suffix sorts last as text."""
    return latest_by_text(read_providers(spark, base_dir)).select(
        "provider_file", "row_seq", "provider_id", "holding_company")


def provider_snapshot_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of the provider list with the latest calendar date suffix."""
    return latest_by_date(read_providers(spark, base_dir)).select(
        "provider_file", "row_seq", "provider_id", "holding_company")


def provider_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each provider list reduced to one holding company per provider id."""
    return dedup_lines(read_providers(spark, base_dir))


_SUFFIX = "regexp_extract(provider_file, 'bdc_us_provider_list_[A-Z][0-9]{2}_(.*)[.](zip|csv)$', 1)"

PROVIDER_SNAPSHOT_SCAN_SQL = f"""
SELECT provider_file, row_seq, provider_id, nullif(holding_company, '') AS holding_company
FROM providers
WHERE {_SUFFIX} = (SELECT max({_SUFFIX}) FROM providers
                   WHERE regexp_matches(provider_file, 'bdc_us_provider_list_[A-Z][0-9]{{2}}_(.*)[.](zip|csv)$'))"""

_DATE = f"try_strptime({_SUFFIX}, '%d%b%Y')"

PROVIDER_SNAPSHOT_BY_DATE_SQL = f"""
SELECT provider_file, row_seq, provider_id, nullif(holding_company, '') AS holding_company
FROM providers
WHERE {_DATE} = (SELECT max({_DATE}) FROM providers)"""

PROVIDER_DEDUP_SQL = """
SELECT provider_file, provider_id,
       nullif(arg_max_null(holding_company, row_seq), '') AS holding_company,
       count(*) AS lines
FROM providers GROUP BY provider_file, provider_id"""
