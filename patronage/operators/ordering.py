"""Row numbers, running totals and lagged values within groups of any size.

A window sorts each group in a single task, which fails when one group holds much of a large table. These operators
instead range-partition by the group and sort columns, splitting a large group into consecutive slices. The window runs
within each slice, and carry-over values from the preceding slices are added with a broadcast join.

Group columns must be non-null, and the sort order must have no ties within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.skew import split_heavy_keys
from patronage.sources.scratch import materialize

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class _SlicedWindow:
    """Rows range-partitioned into ordered slices, with SQL window clauses within and across a group's slices."""

    def __init__(
        self, df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
    ) -> None:
        indexed = df.orderBy(*by, *order).selectExpr(
            "*",
            "0 AS _table",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _position",
        )
        # Range boundaries are sampled, so materialize to give both downstream branches the same slice IDs.
        self.rows = materialize(indexed)
        self.group = list(by) or ["_table"]
        self._group_sql = ", ".join(f"`{name}`" for name in self.group)

    def inside(self, frame: str = "") -> str:
        return (
            f"OVER (PARTITION BY {self._group_sql}, _slice ORDER BY _position {frame})"
        )

    def across(self, frame: str) -> str:
        return f"OVER (PARTITION BY {self._group_sql} ORDER BY _slice {frame})"

    def with_carried(self, **aggregates: str) -> DataFrame:
        """Add cross-slice aggregates to the rows. They are null for groups contained in a single slice.

        Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
        """
        n_slices = self.rows.rdd.getNumPartitions()
        if n_slices <= 1:
            return self.rows.selectExpr(
                "*", *[f"NULL AS {name}" for name in aggregates]
            )
        aggregates["_spanned"] = f"count(*) {self.across(_FULL_FRAME)}"
        agg_exprs = [F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
        carryover = (
            self.rows.groupBy(*self.group, "_slice")
            .agg(*agg_exprs)
            .filter("_spanned > 1")
        )
        partitioned = self.rows.repartitionById(n_slices, "_slice")
        return partitioned.join(F.broadcast(carryover), [*self.group, "_slice"], "left")


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], **weights: str
) -> DataFrame:
    """For each SQL weight, add the inclusive running total ``<name>_so_far`` and the group total ``<name>_total``."""
    window = _SlicedWindow(df, by, order)
    carryover, exprs = {}, []
    for name, weight in weights.items():
        carryover[f"_{name}_before"] = (
            f"sum(sum({weight})) {window.across(_PRECEDING_FRAME)}"
        )
        carryover[f"_{name}_total"] = f"sum(sum({weight})) {window.across(_FULL_FRAME)}"
        exprs.append(
            f"coalesce(_{name}_before, 0) + sum({weight}) {window.inside(_RUNNING_FRAME)} AS {name}_so_far"
        )
        exprs.append(
            f"coalesce(_{name}_total, sum({weight}) {window.inside(_FULL_FRAME)}) AS {name}_total"
        )
    return window.with_carried(**carryover).select(*df.columns, *map(F.expr, exprs))


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within the group, and ``group_size``."""
    return with_running_totals(df, by, order, _row="1").toDF(
        *df.columns, "place", "group_size"
    )


def with_previous_value(
    df: DataFrame, key: str, value: str, tiebreaker: str
) -> DataFrame:
    """Order each key's rows by a non-null ``value``, and add the row number ``place`` and lagged value ``previous``.

    Intended for tables with many keys. Only heavy keys are sliced; the rest use a regular window with one shuffle.
    """
    regular, heavy = split_heavy_keys(df, key)
    over_clause = f"OVER (PARTITION BY `{key}` ORDER BY `{value}`, `{tiebreaker}`)"
    result = regular.selectExpr(
        "*",
        f"bigint(row_number() {over_clause}) AS place",
        f"lag(`{value}`) {over_clause} AS previous",
    )
    if heavy is None:
        return result

    window = _SlicedWindow(heavy, [key], [value, tiebreaker])
    preceding = window.across(_PRECEDING_FRAME)
    rows = window.with_carried(
        _rows_before=f"sum(count(*)) {preceding}",
        _value_before=f"max(max(`{value}`)) {preceding}",
    )
    row_number = F.expr(
        f"coalesce(_rows_before, 0L) + row_number() {window.inside()} AS place"
    )
    previous = F.expr(
        f"coalesce(lag(`{value}`) {window.inside()}, _value_before) AS previous"
    )
    return result.unionByName(rows.select(*df.columns, row_number, previous))
