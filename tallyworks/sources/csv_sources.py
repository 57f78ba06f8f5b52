"""CSV sources for a load: a table of file contents, or the file store."""

import math
from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    explode,
    floor,
    lit,
    octet_length,
    sequence,
    sha2,
)

from tallyworks.operators.joins import broadcast_if_small
from tallyworks.session import shuffle_width
from tallyworks.sources.csv_files import (
    MAX_UNSPLIT_BYTES,
    filter_landed_csv_files,
    split_into_blocks,
    to_whole_file_blocks,
)
from tallyworks.sources.file_store import RANGE_BYTES, FileStore, range_fingerprint
from tallyworks.sources.large_files import (
    split_into_byte_ranges,
    read_large_file_blocks,
)

# Target input size per task. A task whose files span many states has to sort their rows, which
# takes several times this much memory.
_TASK_BYTES = 64 * 2**20


@dataclass(frozen=True)
class FileList:
    """Files to load, with the statistics used to plan the read."""

    files: DataFrame
    count: int
    total_bytes: int
    largest_bytes: int

    @property
    def mean_bytes(self) -> int:
        """The approximate mean file size, always at least 1."""
        return self.total_bytes // max(self.count, 1) + 1

    @classmethod
    def measure(cls, files: DataFrame) -> Self:
        """Compute the count of `files` and their total and maximum `size_bytes`."""
        stats = files.agg(
            F.count("*"), F.sum("size_bytes"), F.max("size_bytes")
        ).first()
        return cls(files, *(value or 0 for value in stats))


def _repartition_by_size(
    files: DataFrame, num_partitions: int, unit_bytes: int
) -> DataFrame:
    """Range-partition files by path, with roughly equal bytes per partition.

    Adjacent paths usually belong to one state, so each task writes to few slices. Range
    partitioning balances row counts, so each file is temporarily replicated once per `unit_bytes`.
    """
    units = sequence(lit(0), floor(col("size_bytes") / unit_bytes))
    weighted = files.withColumn("_unit", explode(units)).drop("_unit")
    return weighted.repartitionByRange(num_partitions, "file_path").distinct()


class CsvSource(Protocol):
    """Landed CSV files that can be listed and read."""

    def candidates(self) -> DataFrame:
        """Return each file's `file_path`, `size_bytes`, `modified_at` and content `fingerprint`."""

    def blocks(self, selected: FileList) -> DataFrame:
        """Read the selected candidate files as blocks of records."""


@dataclass(frozen=True)
class TableSource:
    """Files stored as rows of `file_path`, `modified_at` and `content`."""

    table: DataFrame

    def candidates(self) -> DataFrame:
        return filter_landed_csv_files(self.table).select(
            "file_path",
            octet_length("content").cast("long").alias("size_bytes"),
            "modified_at",
            range_fingerprint(lit(0), sha2("content", 256)).alias("fingerprint"),
        )

    def blocks(self, selected: FileList) -> DataFrame:
        paths = broadcast_if_small(selected.files.select("file_path"), selected.count)
        files = self.table.join(paths, "file_path", "left_semi")
        has_large_file = selected.largest_bytes > MAX_UNSPLIT_BYTES
        return (
            split_into_blocks(files) if has_large_file else to_whole_file_blocks(files)
        )


@dataclass(frozen=True)
class StoreSource:
    """Files in a file store. Only paths are shuffled; each task opens the files it parses."""

    store: FileStore
    range_bytes: int = RANGE_BYTES

    def candidates(self) -> DataFrame:
        self._take_stock()
        return filter_landed_csv_files(self.store.manifest())

    def _take_stock(self) -> None:
        """Upsert manually added or modified files into the manifest.

        Files whose size and mtime match the manifest are not opened. A file with a new mtime but
        unchanged content keeps its origin metadata.
        """
        listing = self.store.landed_files()
        manifest = self.store.manifest()
        changed_files = listing.join(
            manifest, ["file_path", "size_bytes", "modified_at"], "left_anti"
        )
        ranges = split_into_byte_ranges(changed_files, RANGE_BYTES).repartition(
            shuffle_width(self.store.spark)
        )
        fingerprint = bit_xor(range_fingerprint(col("start"), col("sha256")))
        digests_by_file = self.store.digest_ranges(ranges).groupBy(listing.columns)
        origins = manifest.drop("location", "size_bytes", "modified_at")
        fingerprints = digests_by_file.agg(fingerprint.alias("fingerprint"))
        self.store.enter(
            fingerprints.join(origins, ["file_path", "fingerprint"], "left")
        )

    def blocks(self, selected: FileList) -> DataFrame:
        parallelism = self.store.spark.sparkContext.defaultParallelism
        num_partitions = max(parallelism, math.ceil(selected.total_bytes / _TASK_BYTES))
        files = selected.files.select("file_path", "location", "size_bytes")
        is_small = col("size_bytes") <= self.range_bytes
        small_files = _repartition_by_size(
            files.filter(is_small), num_partitions, selected.mean_bytes
        )
        blocks = to_whole_file_blocks(
            self.store.read_ranges(
                split_into_byte_ranges(small_files, self.range_bytes)
            )
        )
        if selected.largest_bytes <= self.range_bytes:
            return blocks
        large_file_blocks = read_large_file_blocks(
            self.store, files.filter(~is_small), self.range_bytes, num_partitions
        )
        return blocks.unionByName(large_file_blocks)


class ManifestSource(StoreSource):
    """A source limited to files already in the store's manifest, avoiding listing and hashing."""

    def candidates(self) -> DataFrame:
        return filter_landed_csv_files(self.store.manifest())
