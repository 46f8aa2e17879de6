"""Row-level diff between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    live_condition: str = "true",
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per changed key: the key, ``op`` ('c', 'u' or 'd') and the ``before`` and ``after`` rows.

    Keys must be unique on each side. Comparison is null-safe for values and for the parts of a composite key.
    A single key column is joined directly, so a side already partitioned by it is not shuffled again.

    An old row that does not meet the SQL predicate ``live_condition`` is treated as absent. The old row's
    ``passthrough_columns`` are added to the result either way.
    """
    row_struct = f"struct({', '.join(new_df.columns)})"
    packed_key, unpacked_key = (
        (key[0], f"_key AS {key[0]}")
        if len(key) == 1
        else (f"struct({', '.join(key)})", "_key.*")
    )
    op_expr = "CASE WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END AS op"
    return (
        old_df.selectExpr(
            f"{packed_key} AS _key",
            f"IF({live_condition}, {row_struct}, NULL) AS before",
            *passthrough_columns,
        )
        .join(
            new_df.selectExpr(f"{packed_key} AS _key", f"{row_struct} AS after"),
            "_key",
            "full",
        )
        .filter("before IS DISTINCT FROM after")
        .selectExpr(unpacked_key, op_expr, "before", "after", *passthrough_columns)
    )
