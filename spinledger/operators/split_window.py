"""Running aggregates over window partitions that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lit, zeroifnull

from spinledger.functions import ColumnOrName, as_column

# An aggregate function that can merge its own partial results (sum, min or max) and its input.
Measure = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


@dataclass(frozen=True)
class SplitWindow:
    """``Window.partitionBy(keys).orderBy(order)`` with each window partition split into blocks.

    ``block`` must be non-decreasing along ``order``, e.g. the date of a timestamp. Each block is
    sorted independently and prefixed with a carry row holding the aggregate of all preceding
    blocks. Only a partition's per-block aggregates are ever processed together in one task.
    """

    keys: Sequence[str]
    block: Column
    order: Sequence[ColumnOrName]

    def aggregate(
        self,
        df: DataFrame,
        before: Mapping[str, Measure],
        overall: Mapping[str, Measure] | None = None,
    ) -> DataFrame:
        """Add aggregates over preceding rows (``before``) and the whole partition (``overall``).

        ``before`` measures are null if there are no preceding rows. The ``max`` of a struct that
        starts with the sort key gives the latest preceding value, which can replace ``lag`` or an
        as-of join.
        """
        overall = overall or {}
        measures = {**before, **overall}
        aggs = {name: agg_func(name) for name, (agg_func, _) in measures.items()}
        input_cols = {name: as_column(column) for name, (_, column) in measures.items()}
        with_blocks = df.withColumns(
            {"_block": self.block, "_carried": lit(False), **input_cols}
        )

        partition = Window.partitionBy(*self.keys)
        preceding_blocks = partition.orderBy("_block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_rows = (
            with_blocks.groupBy(*self.keys, "_block")
            .agg(*[expr.alias(name) for name, expr in aggs.items()])
            .select(
                *self.keys,
                "_block",
                lit(True).alias("_carried"),
                *[aggs[name].over(preceding_blocks).alias(name) for name in before],
                *[aggs[name].over(partition).alias(name) for name in overall],
            )
        )
        preceding_rows = (
            Window.partitionBy(*self.keys, "_block")
            .orderBy(desc("_carried"), *self.order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        output_cols = {name: aggs[name].over(preceding_rows) for name in before}
        output_cols |= {name: first(name).over(preceding_rows) for name in overall}
        return (
            with_blocks.unionByName(carry_rows, allowMissingColumns=True)
            .withColumns(output_cols)
            .where(~col("_carried"))
            .drop("_block", "_carried")
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within the whole window partition."""
        with_counts = self.aggregate(df, before={output_col: (F.sum, lit(1))})
        return with_counts.withColumn(output_col, zeroifnull(output_col) + 1)
