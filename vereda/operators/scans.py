"""Running aggregates per key, for skewed keys with too many rows to sort in a single task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIONS_PER_BLOCK = 200_000

# An aggregate function that can combine its own partial results, such as sum or max, and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class Timeline:
    """An ordering of rows by their ``turn`` column, which ranges from 0 up to ``turns`` and is unique within a key."""

    turns: int
    per_block: int = POSITIONS_PER_BLOCK

    def with_earlier(
        self, df: DataFrame, keys: Sequence[str], **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates over the preceding rows with the same keys. They are null for a key's first row.

        Each window partition covers one block of positions. Earlier blocks contribute a single carry-in row,
        computed by a second window over the per-block totals. Null keys form their own group.
        """

        def aggregate_preceding(*partition_by: str, order_by: str) -> dict[str, Column]:
            window = (
                Window.partitionBy(*partition_by)
                .orderBy(order_by)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return {
                name: agg_func(name).over(window)
                for name, (agg_func, _) in aggregates.items()
            }

        input_cols = {name: input_col for name, (_, input_col) in aggregates.items()}
        df = df.withColumns(
            {**input_cols, "_block": F.expr(f"turn DIV {self.per_block}")}
        )
        if self.turns > self.per_block:
            block_totals = [
                agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items()
            ]
            carry_in_df = (
                df.groupBy(*keys, "_block")
                .agg(*block_totals)
                .withColumns(aggregate_preceding(*keys, order_by="_block"))
            )
            df = df.unionByName(carry_in_df, allowMissingColumns=True)
        return (
            df.withColumns(aggregate_preceding(*keys, "_block", order_by="turn"))
            .filter("turn IS NOT NULL")
            .drop("_block")
        )
