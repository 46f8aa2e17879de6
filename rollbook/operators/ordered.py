"""Window functions over partitions that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from rollbook.functions.calendar import epoch_minute
from rollbook.operators.layout import repartition_by_hash

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_COMBINE_EXPRS = {
    "sum": "coalesce(_carried, 0) + coalesce(_within, 0)",
    "min": "least(_carried, _within)",
    "max": "greatest(_carried, _within)",
}


@dataclass(frozen=True)
class BlockedWindow:
    """Equivalent of ``PARTITION BY keys ORDER BY order`` that avoids shuffling all of a key's rows to one task.

    ``block`` is a SQL expression that is non-decreasing in ``order``, such as the minute of a timestamp. Rows
    are sorted only within their block, and results are combined across a key's blocks using one or two rows
    per block. Keys and blocks must not be null. ``tasks`` sets the partition count for the cross-block step of
    :meth:`lag` and :meth:`lead`; by default Spark chooses it.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block: str
    tasks: int | None = None

    def lag(self, df: DataFrame, value_expr: str, output_column: str) -> DataFrame:
        """Add ``output_column`` with the previous row's value. The sort order must have no ties."""
        return self._neighbour(
            df, "lag", value_expr, output_column, looks_outside="_first"
        )

    def lead(self, df: DataFrame, value_expr: str, output_column: str) -> DataFrame:
        """Add ``output_column`` with the next row's value. The sort order must have no ties."""
        return self._neighbour(
            df, "lead", value_expr, output_column, looks_outside="_last"
        )

    def preceding(
        self,
        df: DataFrame,
        aggregate: Literal["sum", "min", "max"],
        value_expr: str,
        output_column: str,
    ) -> DataFrame:
        """Add ``output_column`` with the aggregate of ``value_expr`` over all preceding rows. ``df`` is read twice."""
        with_blocks = df.selectExpr(
            "*", f"{self.block} AS _block", f"{value_expr} AS _value"
        )
        block_key = [*self.keys, "_block"]
        cross_block_window = (
            f"PARTITION BY {', '.join(self.keys)} ORDER BY _block {_PRECEDING_FRAME}"
        )
        prefix_aggregates = (
            with_blocks.groupBy(block_key)
            .agg({"_value": aggregate})
            .toDF(*block_key, "_total")
            .selectExpr(
                *block_key,
                f"{aggregate}(_total) OVER ({cross_block_window}) AS _carried",
            )
        )
        return (
            with_blocks.selectExpr(
                "*",
                f"{aggregate}(_value) OVER ({self._ordered_by('_block')} {_PRECEDING_FRAME}) AS _within",
            )
            .join(prefix_aggregates, block_key)
            .selectExpr(*df.columns, f"{_COMBINE_EXPRS[aggregate]} AS {output_column}")
        )

    def _neighbour(
        self,
        df: DataFrame,
        function: str,
        value_expr: str,
        output_column: str,
        looks_outside: str,
    ) -> DataFrame:
        block_window = self._ordered_by("_block")
        flagged = df.selectExpr("*", f"{self.block} AS _block").selectExpr(
            "*",
            f"{function}({value_expr}) OVER ({block_window}) AS _inner",
            f"lag(_block) OVER ({block_window}) IS NULL AS _first",
            f"lead(_block) OVER ({block_window}) IS NULL AS _last",
        )
        # Put the first and last rows of all of a key's blocks in one window partition; other rows stay in their blocks.
        flagged = flagged.selectExpr("*", "IF(_first OR _last, NULL, _block) AS _group")
        if self.tasks:
            flagged = repartition_by_hash(flagged, [*self.keys, "_group"], self.tasks)
        cross_block_window = self._ordered_by("_group")
        neighbour_expr = f"IF({looks_outside}, {function}({value_expr}) OVER ({cross_block_window}), _inner)"
        return flagged.selectExpr(*df.columns, f"{neighbour_expr} AS {output_column}")

    def _ordered_by(self, partition_column: str) -> str:
        return f"PARTITION BY {', '.join([*self.keys, partition_column])} ORDER BY {', '.join(self.order)}"


# A database applies changes to a row serially, which bounds the size of a one-minute block.
VERSION_WINDOW = BlockedWindow(["id"], ["cdc_ts", "cdc_seq"], epoch_minute("cdc_ts"))

# Offsets are unique within a partition, so each block holds at most 65,536 messages.
OFFSET_BLOCK = "shiftright(msg_offset, 16)"
