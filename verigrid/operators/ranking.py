"""Running aggregates and row numbers over groups that are too large for a single window partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verigrid.runtime import broadcast_if_small, materialize, materialize_with_count


def with_row_index(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row index (`place`) and the group size (`n_places`). `order` must have no ties."""
    counted = _with_running_aggregate(
        df, order, by, F.count("*"), F.sum, lambda a, b: F.zeroifnull(a) + b
    )
    return counted.withColumnsRenamed({"before": "place", "overall": "n_places"})


def with_preceding_max(
    df: DataFrame, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of `value_col` over preceding rows (null for the first row). `order` must have no ties."""
    running_max = _with_running_aggregate(
        df, order, (), F.max(value_col), F.max, F.greatest
    )
    return running_max.withColumnRenamed("before", output_col).drop("overall")


def _with_running_aggregate(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str],
    aggregate: Column,
    merge_subtotals: Callable[[str], Column],
    apply_offset: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add an aggregate over each row's preceding rows (`before`) and over its whole group (`overall`).

    The data is range-partitioned, so each window runs either within one partition or over one
    subtotal per partition.
    """
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    range_keys = [*by, "range"]
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(range_keys)
        .agg(aggregate.alias("subtotal"))
        .select(
            *range_keys,
            merge_subtotals("subtotal")
            .over(preceding_rows.partitionBy(*by).orderBy("range"))
            .alias("offset"),
            merge_subtotals("subtotal").over(Window.partitionBy(*by)).alias("overall"),
        )
    )
    running_agg = apply_offset(
        F.col("offset"),
        aggregate.over(preceding_rows.partitionBy(range_keys).orderBy(*order)),
    )
    joined = partitioned.join(
        broadcast_if_small(*materialize_with_count(offsets)), range_keys
    )
    return joined.select(*df.columns, running_agg.alias("before"), "overall")
