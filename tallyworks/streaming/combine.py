"""Map-side pre-aggregation, which stateful streaming operators do not perform themselves.

Without it, every copy of a heavily duplicated row would be shuffled to the same task, causing skew.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def pre_aggregate_batches(df: DataFrame, sums: Sequence[str] = ()) -> DataFrame:
    """Sum the `sums` columns within each Arrow batch, grouping by all other columns."""
    columns = df.columns
    aggregations = [(name, "sum") for name in sums]
    group_keys = [name for name in columns if name not in sums]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(group_keys, use_threads=False)
                .aggregate(aggregations)
            )
            renames = {f"{name}_{function}": name for name, function in aggregations}
            yield from aggregated.rename_columns(renames).select(columns).cast(
                batch.schema
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)
