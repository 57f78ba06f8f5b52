"""Tables partitioned by round and state, so a refresh only touches the affected partitions."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, md5, when

from tallyworks import schemas
from tallyworks.storage.folders import (
    VERSION_COLUMN,
    TableFiles,
    VersionedTable,
    list_child_names,
    list_folder_numbers,
)

# The two partition columns. A partition is named by its relative path, such as "turno=1/state=BA".
PARTITION_COLUMN_TYPES = {"turno": "int", "state": "string"}
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BUILD_COLUMN = "build"


def build_partition_columns(round_col: Column, state_col: Column) -> dict[str, Column]:
    """Build the partition column expressions from the round and the normalized state code.

    Not every string round-trips through a folder name (an empty string reads back as null), so the
    state is also stored in the data files, and malformed codes are partitioned by their MD5 hash.
    """
    return {
        "turno": round_col,
        "state": when(state_col.rlike(r"\A[A-Z]{2}\z"), state_col).otherwise(
            md5(state_col)
        ),
    }


def get_partition_names(
    df: DataFrame, round_col: str = "turno", state_col: str = "uf"
) -> set[str]:
    """Return the names of the partitions that `df` would be written to."""
    path_segments = (
        concat(lit(f"{column}="), coalesce(value.cast("string"), lit(NULL_PARTITION)))
        for column, value in build_partition_columns(
            col(round_col), col(state_col)
        ).items()
    )
    partitions_df = (
        df.select(round_col, state_col)
        .distinct()
        .select(concat_ws("/", *path_segments))
    )
    return {name for (name,) in partitions_df.collect()}


def list_partition_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the relative paths of the partition folders two levels below `folder`."""
    parents = (name for name in list_child_names(spark, folder) if "=" in name)
    return [
        f"{parent}/{child}"
        for parent in parents
        for child in list_child_names(spark, f"{folder}/{parent}")
        if "=" in child
    ]


class PublishedTable:
    """An atomically published table: a full build plus later versions of individual partitions.

        <folder>/build=3/version=0/turno=1/state=BA   written by `replace`
        <folder>/build=3/version=1/turno=1/state=BA   written by `replace_slices`, takes precedence

    Files are never overwritten, and a write is visible only once committed. `partition_by` names
    the round and state columns; without them the table is unpartitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._slice_by = partition_by
        self._levels = PARTITION_COLUMN_TYPES if partition_by else {}
        self._stored_schema = schemas.extend_schema(schema, self._levels)

    def exists(self) -> bool:
        """Return whether the table has a committed build."""
        return self._current_build() is not None

    def replace(self, df: DataFrame) -> None:
        """Replace the whole table by publishing `df` as a new build."""
        build_ids = list_folder_numbers(self.spark, self.folder, _BUILD_COLUMN)
        self._write(self._build(max(build_ids, default=-1) + 1), df)

    def replace_slices(self, df: DataFrame) -> None:
        """Atomically replace the partitions present in `df`."""
        if not self._slice_by:
            raise ValueError(f"{self.folder} is not stored in slices")
        self._write(self._required_build(), df)

    def latest_version(self) -> int:
        """Return the latest committed `version` of the current build."""
        return self._required_build().versions()[-1]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of `partitions` (default: all), including the `version` column."""
        build = self._required_build()
        if partitions is None and not build.versions(after=0):
            # No partition was replaced, so there is no need to resolve each one's latest version.
            return build.read([0])
        return self.files(partitions).read(self.spark)

    def files(self, partitions: Collection[str] | None = None) -> TableFiles:
        """Return the current files of `partitions` (default: all)."""
        build = self._required_build()
        folders = [build.path(0)]
        if self._slice_by:
            latest_paths = {
                name: f"{build.path(version)}/{name}"
                for version in build.versions()
                for name in list_partition_paths(self.spark, build.path(version))
            }
            folders = [
                path
                for name, path in latest_paths.items()
                if partitions is None or name in partitions
            ]
        schema = schemas.extend_schema(self._stored_schema, {VERSION_COLUMN: "bigint"})
        return TableFiles(
            build.folder, folders, schema, (VERSION_COLUMN, *self._levels)
        )

    def _build(self, build_id: int) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{_BUILD_COLUMN}={build_id}", self._stored_schema
        )

    def _current_build(self) -> VersionedTable | None:
        builds = map(
            self._build,
            reversed(list_folder_numbers(self.spark, self.folder, _BUILD_COLUMN)),
        )
        return next((build for build in builds if build.has(0)), None)

    def _required_build(self) -> VersionedTable:
        if build := self._current_build():
            return build
        raise FileNotFoundError(
            f"there is no finished table in {self.folder}; build it first"
        )

    def _write(self, build: VersionedTable, df: DataFrame) -> None:
        if self._slice_by:
            df = df.withColumns(build_partition_columns(*map(col, self._slice_by)))
        build.write(df, build.next_version(), list(self._levels))
