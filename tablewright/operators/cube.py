"""An OLAP cube that sums measures over every subset of its dimensions."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col, cols, quote, sql_string_literal


@dataclass(frozen=True)
class Cube:
    """A cube definition: its dimensions and measures.

    Each output row has a ``cuboid`` grouping id with one bit set per rolled-up dimension, the first
    dimension being the most significant bit. Rolled-up dimensions are set to ``total_label``; the grouping
    id distinguishes this from a real value equal to the label. Null is kept as a separate dimension value.
    """

    dimensions: Sequence[str]
    measures: Sequence[str]
    count: str = "n_rows"
    total_label: str = "total"

    def _sums(self) -> list[Column]:
        return [F.sum(col(name)).alias(name) for name in (self.count, *self.measures)]

    def query(self, table: str) -> str:
        """Return SQL for all cuboids. Pre-aggregates to the finest grain so ``CUBE`` expands only aggregated rows."""
        dimensions = ", ".join(map(quote, self.dimensions))
        count = quote(self.count)
        sums = "".join(f", sum({name}) AS {name}" for name in map(quote, self.measures))
        label = sql_string_literal(self.total_label)
        dim_exprs = (
            f"IF(grouping({dim}) = 1, {label}, string({dim})) AS {dim}"
            for dim in map(quote, self.dimensions)
        )
        return (
            f"SELECT int(grouping_id()) AS cuboid, {', '.join(dim_exprs)}, sum({count}) AS {count}{sums} "
            f"FROM (SELECT {dimensions}, count(*) AS {count}{sums} FROM {table} GROUP BY {dimensions}) "
            f"GROUP BY CUBE ({dimensions})"
        )

    def build(self, df: DataFrame) -> DataFrame:
        """Compute all cuboids of ``df``."""
        spark = df.sparkSession
        view = f"cubed_{uuid.uuid4().hex}"
        df.select(cols([*self.dimensions, *self.measures])).createTempView(view)
        try:
            return spark.sql(self.query(view))
        finally:
            spark.catalog.dropTempView(view)

    def merge(self, cube_df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Merge two cubes by summing their counts and measures."""
        return (
            cube_df.unionByName(other_df)
            .groupBy("cuboid", *cols(self.dimensions))
            .agg(*self._sums())
        )

    def slice(self, cube_df: DataFrame, group_by: Collection[str]) -> DataFrame:
        """Return the cuboid grouped by exactly the ``group_by`` dimensions, dropping the rolled-up columns."""
        unknown = set(group_by) - set(self.dimensions)
        if unknown:
            raise ValueError(
                f"{sorted(unknown)} not among the dimensions {list(self.dimensions)}"
            )
        rolled_up = [name for name in self.dimensions if name not in group_by]
        return cube_df.where(F.col("cuboid") == sum(map(self._bit, rolled_up))).drop(
            "cuboid", *rolled_up
        )

    def cuboids(self) -> list[tuple[str, ...]]:
        """Return each cuboid's grouping dimensions, indexed by grouping id."""
        grouping_ids = range(2 ** len(self.dimensions))
        return [
            tuple(name for name in self.dimensions if not mask & self._bit(name))
            for mask in grouping_ids
        ]

    def _bit(self, dimension: str) -> int:
        return 1 << (len(self.dimensions) - 1 - self.dimensions.index(dimension))
