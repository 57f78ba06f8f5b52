"""Column expressions shared by the operators that run entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, sequence, struct, when


def with_columns_evaluated_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, regardless of downstream use.

    Catalyst inlines projected expressions into filters, including their lambdas, where they would
    be re-evaluated for every element. A generator acts as an optimization barrier.
    """
    row = struct(*(expr.alias(name) for name, expr in exprs.items()))
    return df.select("*", inline(array(row)))


def index_range(count: Column) -> Column:
    """Return the array [0, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
