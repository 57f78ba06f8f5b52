"""Parquet storage utilities for any file system that Spark is configured to access."""

import re
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyworks.schemas import get_column_types
from tallyworks.session import building_tables

VERSION_COLUMN = "version"


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute, percent-encoded URI, defaulting to the session's file system."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or an empty list if it is missing."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_folder_numbers(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the numbers of the subfolders named `<column>=<number>`, in ascending order."""
    matches = (
        re.fullmatch(rf"{column}=(\d+)", name)
        for name in list_child_names(spark, folder)
    )
    return sorted(int(match[1]) for match in matches if match)


def get_storage_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total bytes under `path`, not counting its `_SUCCESS` marker."""
    file_system, hadoop_path = _locate(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount() - is_write_complete(spark, path), summary.getLength()


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(1).drop("id"), schema).limit(0)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast `df` to `schema` by name, filling missing columns with null and dropping extra ones."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        [
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in get_column_types(schema).items()
        ]
    )


def write_partitioned(
    writer: DataFrameWriter,
    spark: SparkSession,
    folder: str,
    partition_by: Sequence[str],
) -> None:
    """Write Parquet files to `folder`, partitioned by the `partition_by` columns."""
    with building_tables(spark) if partition_by else nullcontext():
        writer.partitionBy(*partition_by).parquet(folder)


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` to a folder that must not exist yet, and read it back."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class TableFiles:
    """A subset of a table's `folders`, with its base path `root` and partition columns `levels`."""

    root: str
    folders: Sequence[str]
    schema: str
    levels: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the selected folders without listing any others."""
        if not self.folders:
            return create_empty_dataframe(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.root)
            .parquet(*self.folders)
        )


class VersionedTable:
    """A table stored as numbered version folders, each visible only once its write has committed.

    Committed versions are immutable, so a job can read one while writing the next, and an
    interrupted job leaves the table unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def path(self, version: int) -> str:
        """Return the folder path of `version`."""
        return f"{self.folder}/{VERSION_COLUMN}={version}"

    def has(self, version: int) -> bool:
        """Return whether `version` has been committed."""
        return is_write_complete(self.spark, self.path(version))

    def _started_versions(self) -> list[int]:
        return list_folder_numbers(self.spark, self.folder, VERSION_COLUMN)

    def versions(self, after: int = -1) -> list[int]:
        """Return the committed versions greater than `after`, oldest first."""
        return [v for v in self._started_versions() if v > after and self.has(v)]

    def next_version(self) -> int:
        """Return the next version number not used by any write, committed or not."""
        return max(self._started_versions(), default=-1) + 1

    def write(
        self,
        df: DataFrame,
        version: int,
        partition_by: Sequence[str] = (),
        file_rows: int = 0,
    ) -> None:
        """Write `df` as `version`. This is a no-op if the version is already committed."""
        if self.has(version):
            return
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            "partitionOverwriteMode": "static",
            "maxRecordsPerFile": file_rows,
        }
        writer = (
            conform_to_schema(df, self.schema)
            .write.options(**options)
            .mode("overwrite")
        )
        write_partitioned(writer, df.sparkSession, self.path(version), partition_by)

    def files(self, versions: Sequence[int]) -> TableFiles:
        """Return the folders of the given versions."""
        folders = [self.path(version) for version in versions]
        return TableFiles(
            self.folder,
            folders,
            f"{self.schema}, {VERSION_COLUMN} bigint",
            [VERSION_COLUMN],
        )

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the `version` partition column."""
        return self.files(versions).read(self.spark)

    def latest(self) -> DataFrame:
        """Read the latest committed version, for tables where every version is a full snapshot."""
        latest_version = next(
            filter(self.has, reversed(self._started_versions())), None
        )
        return self.read([] if latest_version is None else [latest_version]).drop(
            VERSION_COLUMN
        )
