"""Audits of the landed CSV files: formats, headers, load counts, rejected records and overlaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    min_by,
    octet_length,
    posexplode_outer,
    size,
    struct,
    when,
)

from tallyworks.functions.arithmetic import sum_or_zero, sum_where
from tallyworks.functions.times import descending_time_key
from tallyworks.marts.tallies import TALLY_KEY, with_normalized_key
from tallyworks.operators.joins import join_group_aggregates
from tallyworks.schemas import REJECTION_REASONS
from tallyworks.sources.csv_files import (
    HEADER_ALIASES,
    filter_landed_csv_files,
    parse_files,
    source_position,
    to_whole_file_blocks,
    with_format,
)
from tallyworks.sources.tables import read_input
from tallyworks.storage.folders import write_table
from tallyworks.workspace import materialize, make_unique_path


def detect_file_formats(files: DataFrame) -> DataFrame:
    """Return each landed CSV file's size, encoding and separator."""
    return with_format(filter_landed_csv_files(files)).select(
        "file_path",
        octet_length("content").cast("long").alias("size_bytes"),
        "encoding",
        "separator",
        "semicolons",
        "commas",
    )


def profile_header_layouts(files: DataFrame) -> DataFrame:
    """Classify each field of each header layout as used, shadowed by another field, or unknown.

    Field names containing "|" can make different headers collide on one layout string. That layout
    counts all their files and lists the header with the most fields, or the greatest on a tie.
    """
    headers = to_whole_file_blocks(filter_landed_csv_files(files))
    longest_header = F.max(struct(size("header"), "header"))["header"]
    layouts = (
        headers.groupBy("header")
        .agg(count("*").alias("files"))
        .groupBy(array_join("header", "|").alias("layout"))
        .agg(F.sum("files").alias("files"), longest_header.alias("header"))
    )
    fields = layouts.select(
        "layout",
        array(*map(source_position, HEADER_ALIASES)).alias("used"),
        "files",
        posexplode_outer("header").alias("index", "header"),
    ).dropna(subset="index")
    alias_matches = (
        when(col("header").isin(*aliases), raw_column)
        for raw_column, aliases in HEADER_ALIASES.items()
    )
    mapped = fields.withColumns(
        {"position": col("index") + 1, "raw_column": coalesce(*alias_matches)}
    )
    role = (
        when(col("raw_column").isNull(), "unknown")
        .when(array_contains("used", col("position")), "used")
        .otherwise("shadowed")
    )
    return mapped.select(
        "layout", "position", "header", "raw_column", role.alias("role"), "files"
    )


def count_records_by_file(files: DataFrame) -> DataFrame:
    """Count each landed CSV file's total records, accepted records and rejections by reason."""
    reason = col("reason")
    counts = (
        parse_files(files)
        .groupBy("file_path")
        .agg(
            count("*").alias("records"),
            *(count_if(reason == name).alias(name) for name in REJECTION_REASONS),
            count_if(reason.isNull()).alias("kept"),
            sum_where(reason.isNull(), "qt_votos").alias("votes_kept"),
        )
    )
    return (
        filter_landed_csv_files(files)
        .select("file_path")
        .join(counts, "file_path", "left")
        .fillna(0)
    )


def get_rejected_records(files: DataFrame) -> DataFrame:
    """Return each rejected record's file, position, rejection reason and original text."""
    rejected = parse_files(files).filter(col("reason").isNotNull())
    return rejected.select("file_path", "record_number", "reason", "record_text")


def find_file_overlaps(files: DataFrame) -> DataFrame:
    """Count each file's tally keys that are shared with other files or superseded by a newer one.

    For each tally key, the most recently modified file takes precedence. A file is redundant if
    all of its keys are superseded.
    """
    file_tallies = materialize(
        with_normalized_key(parse_files(files).filter(isnull("reason")))
        .groupBy("file_path", struct(*TALLY_KEY).alias("tally"))
        .agg(sum_or_zero("qt_votos").alias("votes"))
        .join(files.select("file_path", "modified_at"), "file_path")
    )
    latest_file = min_by(
        "file_path", struct(descending_time_key("modified_at"), "file_path")
    )
    shared_tallies = (
        file_tallies.groupBy("tally")
        .agg(count("*").alias("holders"), latest_file.alias("owner"))
        .filter(col("holders") > 1)
    )
    is_superseded = col("owner") != col("file_path")
    joined = join_group_aggregates(file_tallies, shared_tallies, ["tally"], "left")
    return joined.groupBy("file_path").agg(
        count("*").alias("tally_keys"),
        count("owner").alias("shared_keys"),
        count_if(is_superseded).alias("superseded_keys"),
        sum_where(is_superseded, "votes").alias("superseded_votes"),
        (count_if(is_superseded) == count("*")).alias("redundant"),
    )


def file_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the landed CSV files and detect each one's encoding and separator."""
    return detect_file_formats(read_input(spark, data_dir, "vote_files"))


def header_alias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which header fields of each layout map to raw columns and which are ignored."""
    return profile_header_layouts(read_input(spark, data_dir, "vote_files"))


def file_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accepted and rejected record counts for every landed file."""
    return count_records_by_file(read_input(spark, data_dir, "vote_files"))


def rejected_record_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write rejected records to a quarantine table for repair, and return the table."""
    rejected = get_rejected_records(read_input(spark, data_dir, "vote_files"))
    return write_table(rejected, folder or make_unique_path(spark, "rejected-records"))


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that share tally keys with other files and would double-count votes."""
    return find_file_overlaps(read_input(spark, data_dir, "vote_files"))
