"""Availability filings: file discovery by name, state from the path, and
normalisation into one offer table.

Each filing row is one offer of fixed broadband at one location.  Only rows
from files named exactly ``bdc_NN_<Tech>_fixed_broadband.csv`` or ``.zip``
inside a state directory ``USA_FCC-bdc/<fips>_<abbr>_<Name>`` are filings; stale
copies such as ``.csv.bak`` are ignored.  The state of a row is its directory,
not its ``state_usps`` column.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockrate.functions.constants import (
    AVAILABILITY_DIR,
    FILING_NAME_REGEX,
    STATE_FOLDER_REGEX,
)
from blockrate.functions.service import latency_flag, pad_geoid
from blockrate.session import shuffle_partitions
from blockrate.sources.tables import read_table

# Largest number of distinct input files whose path facts are broadcast.
FILE_LIST_LIMIT = 1_000_000

# The twelve columns of a filing line, in file order.
FILING_COLUMNS = (
    "frn",
    "provider_id",
    "brand_name",
    "location_id",
    "technology",
    "max_advertised_download_speed",
    "max_advertised_upload_speed",
    "low_latency",
    "business_residential_code",
    "state_usps",
    "block_geoid",
    "h3_res8_id",
)

# Columns of a normalised offer; together they identify a filing line.
OFFER_COLUMNS = (
    "state_fips", "frn", "provider_id", "brand_name", "location_id", "technology",
    "download", "upload", "low_latency", "low_latency_flag", "class", "state_usps",
    "block_geoid", "h3_res8_id",
)

FILING_SCHEMA = T.StructType(
    [
        T.StructField("frn", T.StringType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("brand_name", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("technology", T.LongType()),
        T.StructField("max_advertised_download_speed", T.LongType()),
        T.StructField("max_advertised_upload_speed", T.LongType()),
        T.StructField("low_latency", T.LongType()),
        T.StructField("business_residential_code", T.StringType()),
        T.StructField("state_usps", T.StringType()),
        T.StructField("block_geoid", T.StringType()),
        T.StructField("h3_res8_id", T.StringType()),
    ]
)


def read_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged availability table, one row per filing line."""
    return read_table(spark, base_dir, "availability")


def _segment(path, from_end: int):
    """The path segment ``from_end`` places from the end (1 = file name)."""
    tail = F.substring_index(path, "/", -from_end)
    return tail if from_end == 1 else F.substring_index(tail, "/", 1)


def is_filing_file(path_col: str = "source_file"):
    """True for paths of correctly named availability files.

    Equivalent to matching the whole path against the file-name pattern, but
    cuts the last three segments with plain string functions and checks them
    with short anchored patterns, which is much cheaper per row.
    """
    path = F.col(path_col)
    slashes = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    return F.coalesce(
        (slashes >= 2)
        & (_segment(path, 3) == AVAILABILITY_DIR)
        & _segment(path, 2).rlike(STATE_FOLDER_REGEX)
        & _segment(path, 1).rlike(FILING_NAME_REGEX),
        F.lit(False),
    )


def _with_facts_per_row(rows: DataFrame) -> DataFrame:
    path = F.col("source_file")
    folder, name = _segment(path, 2), _segment(path, 1)
    return rows.where(is_filing_file()).select(
        *[c for c in rows.columns],
        F.substring(folder, 1, 2).alias("state_fips"),
        F.substring(folder, 4, 2).alias("state_abbr"),
        F.expr("substring(substring_index(substring_index(source_file, '/', -2), '/', 1), 7)")
        .alias("state_name"),
        F.substring_index(F.substring_index(name, "_fixed_broadband", 1), "_", -1).alias("file_tech"),
        F.substring_index(name, ".", -1).alias("file_format"),
    )


def _path_ranges(facts: list[Row]) -> Column:
    """One range of paths per state: a filter that the scan can prune row groups by."""
    paths: dict[str, list[str]] = {}
    for fact in facts:
        paths.setdefault(fact.state_fips, []).append(fact.source_file)
    ranges = [F.col("source_file").between(min(p), max(p)) for p in paths.values()]
    return reduce(or_, ranges, F.lit(False))


def filing_rows(raw: DataFrame, state_fips: list[str] | None = None) -> DataFrame:
    """Rows of correctly named files, with state and file facts from the path.

    Adds ``state_fips``, ``state_abbr``, ``state_name`` (directory name as
    written), ``file_tech`` and ``file_format``.  Repeated rows stay.  With
    ``state_fips``, only rows of these states are read.

    The path rules are evaluated once per input file: the distinct file list
    (one dictionary-encoded column, and no larger than the file listing Spark
    already keeps for the scan) is read, checked against a size limit, and
    joined back as a broadcast dimension, so each row costs one hash probe.
    Beyond the limit, and for streams, the rules are evaluated per row instead.
    """
    chosen = F.lit(True) if state_fips is None else F.col("state_fips").isin(state_fips)
    if raw.isStreaming:
        return _with_facts_per_row(raw).where(chosen)
    spark = raw.sparkSession
    names = raw.select("source_file").distinct().limit(FILE_LIST_LIMIT + 1).collect()
    if len(names) > FILE_LIST_LIMIT:
        return _with_facts_per_row(raw).where(chosen)
    # Rules run on the small local list, and the facts are rebuilt from plain
    # values, so the optimizer has no path predicate to copy onto the scan.
    listed = _with_facts_per_row(spark.createDataFrame(names, "source_file string"))
    files = listed.where(chosen).collect()
    facts = spark.createDataFrame(files, listed.schema)
    if state_fips is not None:
        raw = raw.where(_path_ranges(files))
    return raw.join(F.broadcast(facts), "source_file")


def offers(raw: DataFrame, state_fips: list[str] | None = None) -> DataFrame:
    """Normalised offers: filing rows with a padded block id and typed tiers.

    Keeps the filing columns (``block_geoid`` padded to 15 characters) and adds
    ``state_fips``, ``download``, ``upload``, ``low_latency_flag`` and ``class``.
    Repeated lines and csv/zip copies are still present; jobs whose answer
    depends on multiplicity call :func:`distinct_offers`.
    """
    return normalised(filing_rows(raw, state_fips))


def normalised(rows: DataFrame) -> DataFrame:
    """Filing rows with a padded block id and the columns of a typed offer."""
    return (
        rows.withColumn("block_geoid", pad_geoid("block_geoid"))
        .withColumn("download", F.col("max_advertised_download_speed"))
        .withColumn("upload", F.col("max_advertised_upload_speed"))
        .withColumn("low_latency_flag", latency_flag("low_latency"))
        .withColumn("class", F.col("business_residential_code"))
    )


def by_block(rows: DataFrame) -> DataFrame:
    """Rows dealt to tasks by their block, for jobs that group or rank most of them.

    Nearly every filing line is distinct, so grouping lines before they are dealt
    saves little and holds all lines of a scan task in memory.  Groupings whose keys
    include those of the block need no further shuffle.  The number of tasks is fixed,
    since filings compress so well that merging small shuffle blocks makes huge tasks.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *[c for c in ("state_fips", "block_geoid") if c in rows.columns])


def distinct_offers(offer_rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Collapse repeated lines and csv/zip copies of the same file.

    A line is identified by its state and the filing columns; by default all of
    them, under their normalised names.  Pass the columns a job actually reads
    to let the aggregation that removes duplicates shuffle only those.
    """
    keep = columns or list(OFFER_COLUMNS)
    return by_block(offer_rows.select(*keep)).distinct()


def load_offers(spark: SparkSession, base_dir: str,
                state_fips: list[str] | None = None) -> DataFrame:
    """Normalised offers of the staged availability table, of all or the given states."""
    return offers(read_availability(spark, base_dir), state_fips)
