"""Per-group aggregates, computed when rows are materialized and later attached to other rows of the same groups."""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from verigrid.runtime import broadcast_if_small, materialize, materialize_with_metrics

# An aggregate function that ignores nulls, and its input column.
Aggregate = tuple[Callable[[Column], Column], Column]


class GroupTotals(NamedTuple):
    """Materialized `rows` and their per-group aggregates.

    `largest` holds each aggregate's maximum across groups. `attach` adds the per-group values to a DataFrame.
    """

    rows: DataFrame
    n_groups: int
    largest: Mapping[str, Any]
    attach: Callable[[DataFrame], DataFrame]


class GroupSpec(NamedTuple):
    """A grouping of rows by non-null `keys`.

    When the groups are known from the job's parameters, `listed` enumerates the values of the keys that identify them.
    The aggregates then need no extra pass or join. Without `listed`, any number of groups is supported.
    """

    keys: Sequence[str]
    listed: Mapping[str, Sequence[str | int]] | None = None

    def store(self, df: DataFrame, **aggregates: Aggregate) -> GroupTotals:
        """Materialize a DataFrame and compute the aggregates for each group."""
        return (
            self._observed(df, aggregates)
            if self.listed
            else self._joined(df, aggregates)
        )

    def _joined(
        self, df: DataFrame, aggregates: Mapping[str, Aggregate]
    ) -> GroupTotals:
        rows, keys = materialize(df), list(self.keys)
        totals, metrics = materialize_with_metrics(
            rows.groupBy(keys).agg(*_alias_aggregates(aggregates)),
            n_groups=F.count("*"),
            **{name: F.max(name) for name in aggregates},
        )
        n_groups = metrics.pop("n_groups")
        return GroupTotals(
            rows,
            n_groups,
            metrics,
            lambda other: other.join(broadcast_if_small(totals, n_groups), keys),
        )

    def _observed(
        self, df: DataFrame, aggregates: Mapping[str, Aggregate]
    ) -> GroupTotals:
        group_id = F.lit(0)
        for key, values in self.listed.items():
            group_id = (
                group_id * len(values)
                + F.array_position(F.lit(list(values)), F.col(key)).cast("int")
                - 1
            )
        group_filters = [
            F.col("group_no") == i
            for i in range(math.prod(map(len, self.listed.values())))
        ]
        metric_exprs = {
            name: F.array(
                *(agg_func(F.when(in_group, column)) for in_group in group_filters)
            )
            for name, (agg_func, column) in {
                **aggregates,
                "group_size": (F.count, F.lit(1)),
            }.items()
        }
        rows, metrics = materialize_with_metrics(
            df.withColumn("group_no", group_id), **metric_exprs
        )
        lookups = {
            field.name: F.get(
                F.lit(metrics[field.name]).cast(ArrayType(field.dataType)), group_id
            )
            for field in rows.agg(*_alias_aggregates(aggregates)).schema
        }
        nonempty_groups = [i for i, size in enumerate(metrics["group_size"]) if size]
        maxima = {
            name: max(
                (
                    metrics[name][i]
                    for i in nonempty_groups
                    if metrics[name][i] is not None
                ),
                default=None,
            )
            for name in aggregates
        }
        return GroupTotals(
            rows.drop("group_no"),
            len(nonempty_groups),
            maxima,
            lambda other: other.withColumns(lookups),
        )


def _alias_aggregates(aggregates: Mapping[str, Aggregate]) -> list[Column]:
    return [
        agg_func(column).alias(name) for name, (agg_func, column) in aggregates.items()
    ]
