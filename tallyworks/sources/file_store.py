"""The raw store: a folder on shared storage that holds unmodified result files."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    lit,
    replace,
    transform,
    try_url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyworks.operators.ranking import top_n_per_group
from tallyworks.session import shuffle_width
from tallyworks.sources.csv_files import CSV_SUFFIX, LANDING_FOLDER
from tallyworks.sources.task_io import SharedFolder, map_files
from tallyworks.storage.folders import VERSION_COLUMN, VersionedTable, to_absolute_uri

# File names come from archives and are untrusted. These characters could be rejected by the file
# system, allow path traversal, or create a folder that collides with another file's name.
_UNSAFE_PATH_PATTERN = re.compile(
    r"[%:\\\x00-\x1f]|(?<![^/])(?:/|\.(?=\.?/))|(?<=\.csv)/"
)
# Names that exceed the file system's length limit are split across subfolders.
_MAX_NAME_BYTES = 255
_CONTINUATION_MARKER = "%/"

# Size of the byte ranges used to fingerprint files and to read large ones.
RANGE_BYTES = 8 * 2**20

_FILE_SCHEMA = (
    "file_path string, location string, size_bytes bigint, modified_at timestamp_ntz"
)
STORED_FILE_SCHEMA = f"{_FILE_SCHEMA}, sha256 string, ranges array<string>"
# Lineage of a landed file: the source download and the entry index within it.
ORIGIN_SCHEMA = "archive_id bigint, fetched_at timestamp_ntz, entry int"
_MANIFEST_SCHEMA = f"{_FILE_SCHEMA}, sha256 string, fingerprint bigint, {ORIGIN_SCHEMA}"
_LISTING_SCHEMA = (
    "location string, is_file boolean, size_bytes bigint, modified_at timestamp_ntz"
)


def _split_long_name(name: str) -> str:
    if len(name.encode()) <= _MAX_NAME_BYTES:
        return name
    return re.sub(r".{60}(?=.{4})", rf"\g<0>{_CONTINUATION_MARKER}", name)


def encode_location(file_path: str) -> str:
    """Convert a file path to its location in the store, percent-encoding unsafe characters."""
    encoded = _UNSAFE_PATH_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", file_path)
    return "/".join(map(_split_long_name, encoded.split("/")))


def _decode_location(location: str) -> Column:
    """Invert `encode_location`. Locations that cannot be decoded are returned unchanged."""
    joined = replace(location, lit(_CONTINUATION_MARKER))
    return coalesce(try_url_decode(replace(joined, lit("+"), lit("%2B"))), location)


def list_files(
    spark: SparkSession, folder: SharedFolder, suffix: str, subfolder: str = ""
) -> DataFrame:
    """Recursively list the files ending in `suffix`, with their `location` relative to `folder`.

    Tasks list subfolders in parallel. Spark's built-in listing skips empty files, but a file that
    is republished empty must still have its previously loaded rows removed.
    """

    def expand_entry(entry: dict) -> Iterable[dict]:
        if entry["is_file"]:
            return [entry]
        return folder.entries(
            entry["location"], recursive=entry["location"] != subfolder
        )

    root_entry = spark.range(1, numPartitions=1).select(
        lit(subfolder).alias("location"), lit(False).alias("is_file")
    )
    top_level = map_files(root_entry, expand_entry, _LISTING_SCHEMA).repartition(
        shuffle_width(spark), "location"
    )
    entries = map_files(top_level, expand_entry, _LISTING_SCHEMA)
    return entries.filter(col("is_file") & col("location").endswith(suffix)).drop(
        "is_file"
    )


def range_fingerprint(start: Column, sha256: Column) -> Column:
    """Hash a byte range's offset and digest. A file's fingerprint is the XOR of these hashes."""
    return xxhash64(start.cast("long"), sha256)


class _StreamHasher:
    """Tracks a byte stream's size and its SHA-256 digests, both overall and per byte range."""

    def __init__(self):
        self.size = 0
        self.whole = hashlib.sha256()
        self.ranges = [hashlib.sha256()]

    def passing(self, chunks: Iterable[bytes]) -> Iterator[bytes]:
        for chunk in chunks:
            self.whole.update(chunk)
            remaining = memoryview(chunk)
            while len(remaining) > (
                capacity := RANGE_BYTES * len(self.ranges) - self.size
            ):
                self.ranges[-1].update(remaining[:capacity])
                self.ranges.append(hashlib.sha256())
                self.size, remaining = self.size + capacity, remaining[capacity:]
            self.ranges[-1].update(remaining)
            self.size += len(remaining)
            yield chunk


def store_file(
    folder: SharedFolder,
    file_path: str,
    size_bytes: int,
    get_chunks: Callable[[], Iterable[bytes]],
) -> dict:
    """Write a file from a task unless it is unchanged, and return its `STORED_FILE_SCHEMA` row."""
    location, hasher = encode_location(file_path), _StreamHasher()
    is_unchanged = folder.info(location).size == size_bytes
    if is_unchanged:
        with folder.open(location) as file:
            is_unchanged = all(
                file.read(len(chunk)) == chunk for chunk in hasher.passing(get_chunks())
            )
    if not is_unchanged:
        hasher = _StreamHasher()
        folder.write(location, hasher.passing(get_chunks()))
    return {
        "file_path": file_path,
        "location": location,
        "size_bytes": hasher.size,
        "modified_at": folder.info(location).mtime,
        "sha256": hasher.whole.hexdigest(),
        "ranges": [digest.hexdigest() for digest in hasher.ranges],
    }


class FileStore:
    """The files under a root folder, which tasks read and write directly and in parallel.

    A manifest tracks the files stored by jobs, so a load does not have to list or hash them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.folder = SharedFolder(to_absolute_uri(spark, root))
        self._manifest = VersionedTable(spark, f"{root}/manifest", _MANIFEST_SCHEMA)

    def put(self, files: DataFrame) -> int:
        """Store each row's `content` under its `file_path`, and return the number of files."""
        folder = self.folder

        def write_file(row: dict) -> Iterator[dict]:
            content = row["content"]
            yield store_file(folder, row["file_path"], len(content), lambda: [content])

        return self.record(
            map_files(
                files.select("file_path", "content"), write_file, STORED_FILE_SCHEMA
            )
        ).count()

    def record(self, stored_files: DataFrame) -> DataFrame:
        """Fingerprint `store_file` results, add them to the manifest and return their entries."""
        range_bytes = lit(RANGE_BYTES).cast("long")
        range_hashes = transform(
            "ranges", lambda digest, i: range_fingerprint(i * range_bytes, digest)
        )
        fingerprint = aggregate(
            range_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
        )
        return self.enter(stored_files.withColumn("fingerprint", fingerprint))

    def enter(self, entries: DataFrame) -> DataFrame:
        """Upsert entries into the manifest by `file_path` and return them."""
        version = self._manifest.next_version()
        self._manifest.write(entries, version)
        return self._manifest.read([version])

    def manifest(self) -> DataFrame:
        """Return the latest entry for each file that a job has stored or discovered."""
        versions = self._manifest.versions()
        entries = self._manifest.read(versions)
        if len(versions) > 1:
            entries = top_n_per_group(
                entries, ["file_path"], [desc(VERSION_COLUMN)], 1, "_age"
            )
        return entries.drop(VERSION_COLUMN, "_age")

    def landed_files(self) -> DataFrame:
        """List the CSV files in the landing folder, including manually added ones."""
        files = list_files(self.spark, self.folder, CSV_SUFFIX, LANDING_FOLDER)
        return files.withColumn("file_path", _decode_location("location"))

    def read_ranges(self, ranges: DataFrame) -> DataFrame:
        """Add the `content` between `start` and `end` of the file at each row's `location`."""
        return self._map_ranges(ranges, "content", "binary", bytes)

    def digest_ranges(self, ranges: DataFrame) -> DataFrame:
        """Like `read_ranges`, but add only the `sha256` of the bytes."""
        return self._map_ranges(
            ranges, "sha256", "string", lambda data: hashlib.sha256(data).hexdigest()
        )

    def _map_ranges(
        self,
        ranges: DataFrame,
        name: str,
        data_type: str,
        convert: Callable[[bytes], object],
    ) -> DataFrame:
        folder = self.folder

        def read_range(byte_range: dict) -> Iterator[dict]:
            with folder.open(byte_range["location"]) as file:
                file.seek(byte_range["start"])
                yield {
                    **byte_range,
                    name: convert(file.read(byte_range["end"] - byte_range["start"])),
                }

        return map_files(
            ranges, read_range, StructType(list(ranges.schema)).add(name, data_type)
        )
