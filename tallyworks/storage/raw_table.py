"""The raw vote table, with atomic appends and replacements per source.

A source is a landed file or a named batch, identified by each row's `file_path`. Each load writes
its rows to a new folder, partitioned by round and state, and then commits its sources to a ledger.
The table consists of each source's rows from the latest load that lists it. Loads are therefore
atomic, and replacing a file does not rewrite the rows of other files.
"""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyworks import schemas
from tallyworks.functions.ballots import normalize_state_code
from tallyworks.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    materialize_with_join_hint,
)
from tallyworks.operators.ranking import top_n_per_group
from tallyworks.session import OPEN_FILES, building_tables, shuffle_width
from tallyworks.storage.folders import (
    VERSION_COLUMN,
    TableFiles,
    VersionedTable,
    conform_to_schema,
)
from tallyworks.storage.slices import (
    PARTITION_COLUMN_TYPES,
    build_partition_columns,
    list_partition_paths,
)

LEDGER_SCHEMA = f"""
    file_path string, size_bytes bigint, modified_at timestamp_ntz, fingerprint bigint,
    archive_id bigint, {schemas.FILE_FORMAT},
    {", ".join(f"{reason} bigint" for reason in schemas.REJECTION_REASONS)},
    replaces bigint, rows_kept bigint
"""
FILE_ROWS = 10_000_000
# Row limits for input that skips the shuffle: the maximum per task and the minimum per file.
DELIVERY_TASK_ROWS = 3_000_000
SMALL_FILE_ROWS = 30_000
_SAMPLE_FRACTION = 0.01

# Besides valid rows, a load stores those with a `reason`: rejected records and file headers.
_STORED_SCHEMA = schemas.extend_schema(
    f"{schemas.LOADED_VOTES}, reason string, {schemas.FILE_FORMAT}, kept boolean",
    PARTITION_COLUMN_TYPES,
)
_PARTITION_LEVELS = ("kept", *PARTITION_COLUMN_TYPES)
# Partition name prefix for rows that are not partitioned by round and state.
_UNSORTED_PREFIX = "unsorted-"


def unsorted_layout(name: Column) -> dict[str, Column]:
    """Return a layout partitioned by `name` only. Refreshes cannot prune these partitions."""
    return {"turno": lit(None), "state": concat_ws("", lit(_UNSORTED_PREFIX), name)}


def _default_partition_layout() -> dict[str, Column]:
    return build_partition_columns(col("nr_turno"), normalize_state_code("sg_uf"))


def _ledger_counts() -> list[Column]:
    """Return aggregates that count a load's valid rows and its rejected rows per reason."""
    reason = col("reason")
    return [
        count_if("kept").alias("rows_kept"),
        *(count_if(reason == name).alias(name) for name in schemas.REJECTION_REASONS),
    ]


def repartition_for_write(
    raw: DataFrame, layout: Mapping[str, Column] | None = None
) -> DataFrame:
    """Repartition raw rows so that each output partition is written by as few tasks as possible.

    The default layout is round and state. Every input partition mixes all states, so writing it
    directly would produce a small file per task and output partition. Large partitions are still
    split across tasks, and the largest, for which every task reads enough rows for a file, skip
    the shuffle. `raw` is scanned more than once, so it should be a table or a checkpoint.
    """
    partition_cols = {
        f"_{name}": expr
        for name, expr in (layout or _default_partition_layout()).items()
    }

    def rebalance(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .drop(*partition_cols)
        )

    # Hashing unnormalized state codes is cheaper; rare spellings just go through the rebalance.
    partition_hash = xxhash64(*(layout.values() if layout else ("nr_turno", "sg_uf")))
    large_partitions, num_tasks = _find_large_partitions(raw, partition_hash)
    if not large_partitions:
        return rebalance(raw)
    is_large = partition_hash.isin(large_partitions)
    return (
        raw.filter(is_large)
        .coalesce(num_tasks)
        .unionByName(rebalance(raw.filter(~is_large)))
    )


def _find_large_partitions(raw: DataFrame, folder: Column) -> tuple[list[int], int]:
    """Return the `folder` hashes that can skip the shuffle, and the number of tasks to write them.

    At most `OPEN_FILES` are returned, so a task can keep all their files open. Output partitions
    concentrated in a few huge input partitions are still shuffled in order to split them. Sampling
    only affects whether a row is shuffled, never which output partition it is written to.
    """
    spark = raw.sparkSession
    with building_tables(spark):
        partition_stats = (
            raw.sample(_SAMPLE_FRACTION, seed=0)
            .select(folder.alias("folder"), spark_partition_id().alias("piece"))
            .groupBy("folder")
            .agg(
                (F.count("*") / _SAMPLE_FRACTION).alias("rows"), count_distinct("piece")
            )
            .orderBy(desc("rows"), "folder")
            .take(OPEN_FILES)
        )
    cores = spark.sparkContext.defaultParallelism
    num_tasks = cores * math.ceil(
        sum(num_rows for _, num_rows, _ in partition_stats) / DELIVERY_TASK_ROWS / cores
    )
    large_partitions = [
        partition_hash
        for partition_hash, num_rows, num_input_partitions in partition_stats
        if num_tasks * SMALL_FILE_ROWS
        <= num_rows
        <= num_input_partitions * DELIVERY_TASK_ROWS
    ]
    return large_partitions, num_tasks


class RawTable:
    """Raw vote rows tagged by source. Reads as empty, with a fixed schema, until the first load."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._rows = VersionedTable(spark, f"{folder}/rows", _STORED_SCHEMA)
        self._ledger = VersionedTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)

    def sources(self) -> DataFrame:
        """Return the latest ledger entry for each source, with the load ID in `version`."""
        entries = self._ledger.read(self._ledger.versions())
        return top_n_per_group(
            entries, ["file_path"], [desc(VERSION_COLUMN)], 1, "_age"
        ).drop("_age")

    def files(self) -> tuple[TableFiles, TableFiles]:
        """Return the files of active loads and of the ledger, whose `replaces` marks stale rows."""
        intact_loads, partially_replaced = self._live_loads()
        return self._row_files(
            [*intact_loads, *partially_replaced]
        ), self._ledger.files(self._ledger.versions())

    def thinned_loads(self) -> dict[int, int]:
        """Return the number of replaced sources for each partially replaced load."""
        return self._live_loads()[1]

    def read(
        self, partitions: Collection[str] | None = None, with_files: bool = False
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later loads.

        If `partitions` is given, folders that cannot contain their rows are pruned. `with_files`
        adds a `data_file` column with the path of each row's Parquet file.
        """
        columns = schemas.get_column_names(schemas.LOADED_VOTES)
        if with_files:
            columns.append("data_file")

        def read_loads(load_ids: Sequence[int]) -> DataFrame:
            files = self._row_files(load_ids, partitions)
            data_file = (
                col("_metadata.file_path")
                if files.folders
                else lit(None).cast("string")
            )
            df = files.read(self.spark).withColumn("data_file", data_file)
            return df.select(*columns, VERSION_COLUMN)

        intact_loads, partially_replaced = self._live_loads()
        if not partially_replaced:
            return read_loads(intact_loads).drop(VERSION_COLUMN)
        replaced_df = self._replaced().filter(
            col(VERSION_COLUMN).isin(list(partially_replaced))
        )
        replaced_df = broadcast_if_small(replaced_df, sum(partially_replaced.values()))
        active_df = read_loads(list(partially_replaced)).join(
            replaced_df, ["file_path", VERSION_COLUMN], "left_anti"
        )
        return read_loads(intact_loads).unionByName(active_df).drop(VERSION_COLUMN)

    def load(
        self,
        sources: DataFrame,
        rows: DataFrame,
        layout: Mapping[str, Column] | None = None,
        one_source: bool = False,
    ) -> int:
        """Replace all rows of `sources` with `rows`, and return the number of valid rows.

        `sources` has one row per `file_path`, including sources that yield no rows. Columns are
        matched by name, and missing ones become null. Rows with a `reason` are excluded from the
        table, but supply the ledger's rejection counts and file formats. With `one_source`, all
        rows must share a source and are counted during the write instead of being read back.
        """
        observation = Observation() if one_source else None
        load_id = self._write(
            rows, layout or _default_partition_layout(), counts=observation
        )
        written_df = self._rows.read([load_id])
        if one_source:
            totals = (lit(count).alias(name) for name, count in observation.get.items())
            counts_df = sources.select("file_path", *totals)
        else:
            counts_df = written_df.groupBy("file_path").agg(*_ledger_counts())
        # Only header rows have format metadata, so this reads one row per file.
        formats_df = written_df.filter(~col("kept") & col("encoding").isNotNull())
        entries = sources.join(counts_df, "file_path", "left").join(
            formats_df.select(
                "file_path", *schemas.get_column_names(schemas.FILE_FORMAT)
            ),
            "file_path",
            "left",
        )
        return self._commit(entries.fillna(0, counts_df.columns[1:]), load_id)

    def append(
        self, batch: DataFrame, name: str, layout: Mapping[str, Column] | None = None
    ) -> int:
        """Append all rows of `batch`, including duplicates, and return the number appended.

        `name` is the idempotency key: a batch whose name is already in the table is skipped, so
        the job that appends it can be retried safely.
        """
        if not self.sources().filter(col("file_path") == name).isEmpty():
            return 0
        source = self.spark.range(1, numPartitions=1).select(
            lit(name).alias("file_path")
        )
        rows = repartition_for_write(
            conform_to_schema(batch, schemas.RAW_VOTES), layout
        )
        return self.load(
            source, rows.withColumn("file_path", lit(name)), layout, one_source=True
        )

    def compact(self, file_rows: int = FILE_ROWS) -> int:
        """Rewrite the current rows unchanged into few files per partition and return the row count.

        Each file has at most `file_rows` rows. A partition that needs n files is distributed over
        n tasks, producing at most 2n - 1 files. All earlier loads can be expired afterwards.
        """
        partition_cols = list(PARTITION_COLUMN_TYPES)
        rows = self.read(with_files=True).withColumns(_default_partition_layout())
        num_files = ceil(F.count("*") / file_rows).alias("files")
        file_counts_df = materialize_with_join_hint(
            rows.groupBy(partition_cols).agg(num_files)
        )
        # With one task per file, each task writes to few enough partitions to avoid a sort.
        num_tasks = max(
            shuffle_width(self.spark),
            file_counts_df.agg(F.sum("files")).first()[0] or 0,
        )
        # The hash includes `data_file`, so that duplicate rows are spread across tasks.
        salt = pmod(xxhash64(*rows.columns), "files")
        salted_df = join_null_safe(rows, file_counts_df, partition_cols).withColumn(
            "part", salt
        )
        repartitioned_df = salted_df.drop("data_file", "files").repartition(
            num_tasks, *partition_cols, "part"
        )
        load_id = self._write(repartitioned_df, {}, file_rows)
        return self._commit(self.sources().drop("replaces", VERSION_COLUMN), load_id)

    def _write(
        self,
        rows: DataFrame,
        layout: Mapping[str, Column],
        file_rows: int = FILE_ROWS,
        counts: Observation | None = None,
    ) -> int:
        load_id = self._rows.next_version()
        output_df = conform_to_schema(rows, _STORED_SCHEMA).withColumn(
            "kept", isnull("reason")
        )
        partition_cols = {
            name: when(col("kept"), expr) for name, expr in layout.items()
        }
        output_df = output_df.withColumns(partition_cols)
        if counts is not None:
            # In a job's final stage, Spark counts each task's metrics once, even if it is retried.
            output_df = output_df.observe(counts, *_ledger_counts())
        self._rows.write(output_df, load_id, _PARTITION_LEVELS, file_rows)
        return load_id

    def _commit(self, entries: DataFrame, load_id: int) -> int:
        previous_df = self.sources().select(
            "file_path", col(VERSION_COLUMN).alias("replaces")
        )
        self._ledger.write(entries.join(previous_df, "file_path", "left"), load_id)
        return self._ledger.read([load_id]).agg(F.sum("rows_kept")).first()[0] or 0

    def _replaced(self) -> DataFrame:
        """Return the (`file_path`, `version`) pairs that a later load has replaced."""
        entries = self._ledger.read(self._ledger.versions())
        return entries.select(
            "file_path", col("replaces").alias(VERSION_COLUMN)
        ).dropna()

    def _live_loads(self) -> tuple[list[int], dict[int, int]]:
        """Return the intact load IDs, and the replaced source count per partially replaced load."""
        load_ids = self._ledger.versions()
        replaced_counts = (
            dict(self._replaced().groupBy(VERSION_COLUMN).count().collect())
            if load_ids[1:]
            else {}
        )
        source_counts = (
            dict(self._ledger.read(load_ids).groupBy(VERSION_COLUMN).count().collect())
            if replaced_counts
            else {}
        )
        partially_replaced = {
            load_id: count
            for load_id, count in replaced_counts.items()
            if count < source_counts[load_id]
        }
        return [
            load_id for load_id in load_ids if load_id not in replaced_counts
        ], partially_replaced

    def _row_files(
        self, load_ids: Sequence[int], partitions: Collection[str] | None = None
    ) -> TableFiles:
        folders = [
            f"{valid_path}/{name}"
            for valid_path in (
                f"{self._rows.path(load_id)}/kept=true" for load_id in load_ids
            )
            for name in list_partition_paths(self.spark, valid_path)
            if partitions is None or name in partitions or _UNSORTED_PREFIX in name
        ]
        partition_types = {
            VERSION_COLUMN: "bigint",
            "kept": "boolean",
            **PARTITION_COLUMN_TYPES,
        }
        schema = schemas.extend_schema(schemas.LOADED_VOTES, partition_types)
        return TableFiles(self._rows.folder, folders, schema, tuple(partition_types))
