"""Contingency tables and Pearson's chi-square test of independence, without continuity correction.

Computations use only the observed cells. Empty cells are accounted for through the marginal
totals, so the cost of a large, sparse table depends only on its non-empty cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    count_distinct,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tablewright.frames import create_small_df
from tablewright.functions.columns import col, cols, present, quote
from tablewright.functions.distributions import chi_square_p_value
from tablewright.operators.joins import GROUP_COUNT_COL, join_lookup, with_group_stats
from tablewright.scratch import materialize
from tablewright.session import choose_task_count

# A sum of squared deviations below this fraction of the row count is treated as rounding error.
NOISE_TOLERANCE = 1e-14

# Approximate number of categories per tile side when building the dense table.
TILE_SIZE = 256


def _clamp_noise_to_zero(statistic: Column, n_rows: Column) -> Column:
    return when(statistic > n_rows * NOISE_TOLERANCE, statistic).otherwise(0.0)


def _with_p_value(results_df: DataFrame) -> DataFrame:
    return results_df.withColumn(
        "p_value", chi_square_p_value(F.col("statistic"), F.col("dof"))
    )


@dataclass(frozen=True)
class ChiSquareResult:
    """A chi-square test result. ``p_value`` is None if ``dof`` is 0; for empty input, so are ``statistic`` and ``dof``."""

    n_rows: int = 0
    statistic: float | None = None
    dof: int | None = None
    p_value: float | None = None

    def columns(self) -> dict[str, Column]:
        """Return the result as literal columns."""
        return {
            "statistic": lit(self.statistic).cast("double"),
            "dof": lit(self.dof).cast("long"),
            "p_value": lit(self.p_value).cast("double"),
        }


@dataclass(frozen=True)
class ContingencyTable:
    """A cross-tabulation of two categorical columns, computed separately for each ``by`` group."""

    row: str
    column: str
    by: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        return [*self.by, self.row, self.column]

    def count(self, df: DataFrame) -> DataFrame:
        """Return the ``observed`` count of each non-empty cell. Rows with a missing key are excluded."""
        valid_df = df.select(*(present(df, name).alias(name) for name in self.keys))
        valid_df = valid_df.dropna(subset=[quote(name) for name in self.keys])
        return valid_df.groupBy(cols(self.keys)).agg(F.count("*").alias("observed"))

    def merge(self, cells: DataFrame, other_cells: DataFrame) -> DataFrame:
        """Merge two sets of cell counts by summing ``observed``."""
        return (
            cells.unionByName(other_cells)
            .groupBy(cols(self.keys))
            .agg(F.sum("observed").alias("observed"))
        )

    def row_sums(self, cells: DataFrame) -> DataFrame:
        """Return each row category's total and its sums of O^2/C and O/C, where C is the column total.

        ``cells`` is read twice, so it should be persisted or materialized.
        """
        with_totals = with_group_stats(
            cells, {"_column_total": F.sum("observed")}, [*self.by, self.column]
        )
        proportion = F.col("observed") / F.col("_column_total")
        return with_totals.groupBy(*cols(self.by), col(self.row)).agg(
            F.sum("observed").alias("n_rows"),
            F.sum(proportion * F.col("observed")).alias("_squares"),
            F.sum(proportion).alias("_shares"),
        )

    def tests(self, row_sums: DataFrame) -> DataFrame:
        """Run the test for each group, returning ``by``, ``n_rows``, ``statistic``, ``dof`` and ``p_value``.

        Over all cells, including empty ones, sum((O-E)^2/E) equals sum(O^2/E) minus the row count.
        The proportions O/C sum to 1 within each column, so their total is the number of columns.
        """
        n_rows = F.sum("n_rows")
        statistic = _clamp_noise_to_zero(
            n_rows * F.sum(F.col("_squares") / F.col("n_rows")) - n_rows, n_rows
        )
        dof = (F.count("*") - 1) * (F.round(F.sum("_shares")).cast("long") - 1)
        aggregates = [
            n_rows.alias("n_rows"),
            statistic.alias("statistic"),
            dof.alias("dof"),
        ]
        return _with_p_value(
            row_sums.groupBy(cols(self.by)).agg(*aggregates).dropna(subset="n_rows")
        )

    def test(self, row_sums: DataFrame) -> ChiSquareResult:
        """Run the chi-square test on an ungrouped contingency table."""
        if self.by:
            raise ValueError(
                "a grouped contingency table has one test per group; use tests()"
            )
        result = self.tests(row_sums).first()
        return ChiSquareResult(*result) if result else ChiSquareResult()

    def contributions(self, cells: DataFrame) -> DataFrame:
        """Return each row category's ``n_rows`` and ``contribution`` to the statistic, with the overall test result."""
        row_sums = materialize(self.row_sums(cells))
        result = self.test(row_sums)
        row_total = F.col("n_rows")
        contribution = _clamp_noise_to_zero(
            F.col("_squares") / row_total * result.n_rows - row_total, row_total
        )
        return row_sums.select(
            col(self.row), "n_rows", contribution.alias("contribution")
        ).withColumns(result.columns())

    def table(self, cells: DataFrame, tile_side: int = TILE_SIZE) -> DataFrame:
        """Return ``observed`` and ``expected`` for every combination of observed categories, including zero counts.

        This is the only output that includes empty cells. Column categories are hashed into buckets
        of about ``tile_side`` categories, and each row category is joined to every bucket by its ID.
        """
        if self.by:
            raise ValueError("the full table is laid out for one group at a time")
        row, column = col(self.row), col(self.column)
        n_rows, height, width = cells.agg(
            F.sum("observed"), count_distinct(row), count_distinct(column)
        ).first()
        n_buckets = width // tile_side + 1
        column_buckets = (
            cells.groupBy(column)
            .agg(F.sum("observed").alias("_column_total"))
            .groupBy(pmod(xxhash64(column), lit(n_buckets)).alias("_strip"))
            .agg(
                collect_list(struct(column, "_column_total")).alias("_columns"),
                lit(height).alias(GROUP_COUNT_COL),
            )
        )
        row_totals = cells.groupBy(row).agg(F.sum("observed").alias("_row_total"))
        row_totals = row_totals.withColumn(
            "_strip", explode(sequence(lit(0).cast("long"), lit(n_buckets - 1)))
        )
        if height * width > tile_side**2:
            row_totals = row_totals.repartition(
                choose_task_count(cells.sparkSession, height * width // tile_side**2),
                row,
                "_strip",
            )
        grid = join_lookup(row_totals, column_buckets, ["_strip"], "inner").select(
            row, "_row_total", inline("_columns")
        )
        return grid.join(cells, [self.row, self.column], "left").select(
            row,
            column,
            coalesce("observed", lit(0)).alias("observed"),
            (
                F.col("_row_total").cast("double")
                * F.col("_column_total")
                / (n_rows or 1)
            ).alias("expected"),
        )


def pairwise_independence(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Test every pair of categorical columns for independence in a single pass, using pairwise-complete rows."""
    pairs = list(enumerate(combinations(columns, 2)))
    string_cols = {name: present(df, name).cast("string") for name in columns}
    entries = [
        struct(
            lit(i).alias("pair_no"),
            string_cols[a].alias("a"),
            string_cols[b].alias("b"),
        )
        for i, (a, b) in pairs
    ]
    crosstab = ContingencyTable("a", "b", by=["pair_no"])
    cells = materialize(crosstab.count(df.select(inline(array(*entries)))))
    pairs_df = create_small_df(
        df.sparkSession,
        [(i, a, b) for i, (a, b) in pairs],
        "pair_no int, column_a string, column_b string",
    )
    results_df = pairs_df.join(
        crosstab.tests(crosstab.row_sums(cells)), "pair_no", "left"
    )
    return results_df.fillna({"n_rows": 0}).drop("pair_no")
