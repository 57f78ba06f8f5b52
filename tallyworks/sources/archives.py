"""Inspect the publisher's ZIP archives and extract their CSV members into the raw store.

Archives are either rows with inline `content` or files of any size in a folder. Members are
streamed, so a task never holds a whole one in memory, and decompressed bytes are never shuffled.
"""

import hashlib
import io
import logging
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    concat,
    current_timestamp,
    desc,
    explode,
    inline,
    lit,
    min_by,
    sequence,
    sha2,
    sort_array,
    to_json,
    when,
)

from tallyworks.functions.arithmetic import sum_or_zero
from tallyworks.operators.joins import (
    broadcast_if_small,
    join_group_aggregates,
    materialize_with_join_hint,
)
from tallyworks.operators.ranking import (
    ascending,
    with_global_row_number,
    top_n_per_group,
)
from tallyworks.session import shuffle_width
from tallyworks.sources.csv_files import CSV_SUFFIX, LANDING_FOLDER
from tallyworks.sources.file_store import (
    ORIGIN_SCHEMA,
    STORED_FILE_SCHEMA,
    FileStore,
    list_files,
    store_file,
)
from tallyworks.sources.tables import read_input
from tallyworks.sources.task_io import BUFFER_BYTES, SharedFolder, map_files
from tallyworks.storage.folders import VersionedTable, exists, to_absolute_uri
from tallyworks.workspace import materialize, make_unique_path, materialize_as_parquet

logger = logging.getLogger(__name__)

# A stored archive gets one shard per this many bytes; its members are assigned round-robin.
SHARE_BYTES = 128 * 2**20

# Errors raised when extracting truncated, corrupt, encrypted or non-ZIP content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_DOWNLOAD_KEY = ["archive_name", "fetched_at", "mark"]
_PROCESSED_ARCHIVES_SCHEMA = """
    archive_id bigint, archive_name string, fetched_at timestamp_ntz, mark bigint, readable boolean
"""
_INSPECTION_SCHEMA = f"""
    {_PROCESSED_ARCHIVES_SCHEMA}, share int, sha256 string, csv_bytes bigint, other_members bigint,
    csv_members array<struct<entry: int, name: string>>
"""


@dataclass(frozen=True)
class LandingResult:
    """The `files` extracted into a store, and the archives found to be `unreadable`."""

    files: DataFrame
    unreadable: DataFrame


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the `.zip` files under `folder`, numbered by name, using mtime as the download time."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"there is no folder of archives at {folder}")
    uri = to_absolute_uri(spark, folder)
    files = list_files(spark, SharedFolder(uri), ".zip").select(
        col("location").alias("archive_name"),
        col("modified_at").alias("fetched_at"),
        lit(uri).alias("folder"),
        "size_bytes",
    )
    return with_global_row_number(files, ascending("archive_name"), "archive_id")


def _has_inline_content(archives: DataFrame) -> bool:
    return "content" in archives.columns


def _split_into_shards(archives: DataFrame) -> DataFrame:
    """Return one row per archive and shard index (`share`). Inline archives have one shard."""
    if _has_inline_content(archives):
        return archives.withColumns({"shares": lit(1), "share": lit(0)})
    with_shard_count = archives.withColumn(
        "shares", (col("size_bytes") / SHARE_BYTES).cast("int") + 1
    )
    return with_shard_count.withColumn(
        "share", explode(sequence(lit(0), col("shares") - 1))
    )


def _with_download_discriminator(archives: DataFrame) -> DataFrame:
    """Add `mark` to distinguish downloads with the same name and timestamp.

    Archives in a folder use their size, because their ids change as files are added.
    """
    return archives.withColumn(
        "mark", col("archive_id" if _has_inline_content(archives) else "size_bytes")
    )


def _repartition_shards(shares: DataFrame) -> DataFrame:
    """Repartition path-only rows, which are so small that Spark would put them all in one task."""
    if _has_inline_content(shares):
        return shares
    return shares.repartition(shuffle_width(shares.sparkSession), "archive_id", "share")


def _open_archive(archive: dict) -> AbstractContextManager[BinaryIO]:
    if "content" in archive:
        return io.BytesIO(archive["content"])
    return SharedFolder(archive["folder"]).open(archive["archive_name"])


def _iter_member_chunks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    """Yield a member's decompressed bytes in chunks. Reading to the end verifies its checksum."""
    with archive.open(member) as stream:
        yield from iter(partial(stream.read, BUFFER_BYTES), b"")


def _inspect_members(file: BinaryIO, share: int, shares: int) -> dict:
    summary = {"readable": True, "csv_members": [], "csv_bytes": 0, "other_members": 0}
    try:
        with zipfile.ZipFile(file) as archive:
            for entry_index, member in list(enumerate(archive.infolist()))[
                share::shares
            ]:
                if member.filename.endswith(CSV_SUFFIX):
                    summary["csv_bytes"] += sum(
                        map(len, _iter_member_chunks(archive, member))
                    )
                    summary["csv_members"].append(
                        {"entry": entry_index, "name": member.filename}
                    )
                elif not member.filename.endswith("/"):
                    summary["other_members"] += 1
    except _CORRUPT_ARCHIVE_ERRORS:
        return {"readable": False}
    return summary


def _hash_shard(file: BinaryIO, share: int, shares: int) -> str:
    """Return the SHA-256 digest of this shard's byte range of the archive file."""
    size = file.seek(0, io.SEEK_END)
    start = size * share // shares
    end = size * (share + 1) // shares
    file.seek(start)
    return hashlib.sha256(file.read(end - start)).hexdigest()


def _inspect_shard(with_digest: bool, row: dict) -> Iterator[dict]:
    shard = row["share"], row["shares"]
    shard_key = {name: row[name] for name in ("archive_id", *_DOWNLOAD_KEY, "share")}
    with _open_archive(row) as file:
        digest = _hash_shard(file, *shard) if with_digest else None
        yield {**shard_key, "sha256": digest, **_inspect_members(file, *shard)}


def _inspect_archives(archives: DataFrame, with_digest: bool = False) -> DataFrame:
    """Decompress and verify every CSV member, returning one row of names and sizes per shard."""
    shards = _repartition_shards(
        _split_into_shards(_with_download_discriminator(archives))
    )
    return map_files(shards, partial(_inspect_shard, with_digest), _INSPECTION_SCHEMA)


def _land_shard(folder: SharedFolder, row: dict) -> Iterator[dict]:
    origin = {"archive_id": row["archive_id"], "fetched_at": row["fetched_at"]}
    with _open_archive(row) as file, zipfile.ZipFile(file) as archive:
        members = archive.infolist()
        for entry_index in sorted(row["entries"]):
            member = members[entry_index]
            path, get_chunks = f"{LANDING_FOLDER}/{member.filename}", partial(
                _iter_member_chunks, archive, member
            )
            yield {
                **store_file(folder, path, member.file_size, get_chunks),
                **origin,
                "entry": entry_index,
            }


def land_archives(archives: DataFrame, store: FileStore) -> LandingResult:
    """Extract the CSV members of readable archives into the store's landing folder.

    Previously processed downloads are skipped. Members are deduplicated by name, keeping the one
    from the latest download, so the result is independent of task and run order. A stored file
    with the same name is overwritten unless its content is identical. Nothing is extracted from
    an archive with a corrupt CSV member.
    """
    spark = archives.sparkSession
    processed_table = VersionedTable(
        spark, f"{store.root}/archives", _PROCESSED_ARCHIVES_SCHEMA
    )
    if existing_versions := processed_table.versions():
        downloads = _with_download_discriminator(archives).select(
            "archive_id", *_DOWNLOAD_KEY
        )
        new_downloads = materialize_with_join_hint(
            downloads.join(
                processed_table.read(existing_versions), _DOWNLOAD_KEY, "left_anti"
            )
        )
        archives = (
            None
            if new_downloads.isEmpty()
            else archives.join(new_downloads, "archive_id", "left_semi")
        )
    if archives is not None:
        all_shards_readable = bool_and("readable").over(
            Window.partitionBy("archive_id")
        )
        inspected = materialize_as_parquet(
            _inspect_archives(archives).withColumn("readable", all_shards_readable),
            "inspected",
        )
        _land_latest_members(archives, inspected.filter("readable"), store)
        archive_statuses = inspected.filter(col("share") == 0)
        _report_unreadable(
            _filter_unreadable(archive_statuses), f"{store.root}/unreadable_archives"
        )
        processed_table.write(archive_statuses, processed_table.next_version())
    files = store.manifest().select("file_path", "archive_id", "size_bytes", "sha256")
    return LandingResult(
        files.dropna(subset="archive_id"),
        _filter_unreadable(processed_table.read(processed_table.versions())),
    )


def _land_latest_members(
    archives: DataFrame, inspected: DataFrame, store: FileStore
) -> None:
    """Extract the members not superseded by a later download, in this batch or a previous one."""
    members = inspected.select(
        "archive_id", "share", "fetched_at", inline("csv_members")
    )
    candidates = members.withColumn(
        "file_path", concat(lit(f"{LANDING_FOLDER}/"), "name")
    )
    candidates = candidates.unionByName(store.manifest(), allowMissingColumns=True)
    latest_first = [
        desc(name) for name in ("fetched_at", "archive_id", "entry", "share")
    ]
    entries_by_shard = materialize(
        top_n_per_group(candidates, ["file_path"], latest_first, 1, "place")
        .dropna(subset="share")
        .groupBy("archive_id", "share")
        .agg(collect_list("entry").alias("entries"))
    )
    (entry_count,) = entries_by_shard.agg(sum_or_zero(F.size("entries"))).first()
    shards = _split_into_shards(archives).join(
        broadcast_if_small(entries_by_shard, entry_count), ["archive_id", "share"]
    )
    land_shard = partial(_land_shard, store.folder)
    store.record(
        map_files(
            _repartition_shards(shards),
            land_shard,
            f"{STORED_FILE_SCHEMA}, {ORIGIN_SCHEMA}",
        )
    )


def _filter_unreadable(archive_statuses: DataFrame) -> DataFrame:
    return archive_statuses.filter(~col("readable")).select(
        "archive_id", "archive_name", "fetched_at"
    )


def _report_unreadable(unreadable: DataFrame, table_path: str) -> None:
    if count := unreadable.count():
        unreadable.withColumn("reported_at", current_timestamp()).write.parquet(
            table_path, "append"
        )
        logger.warning(
            "%d archives could not be read; they are listed in %s", count, table_path
        )


def describe_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's readability, member statistics and earliest identical download."""
    readable = bool_and("readable")
    shard_digests = sort_array(collect_list(F.struct("share", "sha256")))
    summaries = materialize(
        _inspect_archives(archives, with_digest=True)
        .groupBy("archive_id", "fetched_at")
        .agg(
            sha2(to_json(shard_digests), 256).alias("sha256"),
            readable.alias("readable"),
            when(readable, F.sum(F.size("csv_members"))).alias("csv_members"),
            when(readable, F.sum("csv_bytes")).alias("csv_bytes"),
            when(readable, F.sum("other_members")).alias("other_members"),
        )
    )
    first_archive_id = min_by("archive_id", F.struct("fetched_at", "archive_id"))
    first_downloads = summaries.groupBy("sha256").agg(
        first_archive_id.alias("first_archive_id")
    )
    return join_group_aggregates(summaries, first_downloads, ["sha256"]).drop(
        "sha256", "fetched_at"
    )


def archive_landing(
    spark: SparkSession, data_dir: str, store: FileStore | None = None
) -> DataFrame:
    """Extract the CSV members of the downloaded archives and list the files written."""
    store = store or FileStore(spark, make_unique_path(spark, "store"))
    return land_archives(read_input(spark, data_dir, "vote_archives"), store).files


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the downloaded archives without writing their members to the store."""
    return describe_archives(read_input(spark, data_dir, "vote_archives"))
