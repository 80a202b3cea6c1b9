"""Size-checked broadcasting of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest dimension, in rows and in bytes of its values as text, that is shipped whole to
#: every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows and ``max_bytes`` bytes.

    The check reads at most ``max_rows + 1`` rows whatever the table's size.
    Larger tables are returned unmarked and Spark plans a shuffle join instead.

    Use it for tables read from storage, checkpoints included, where the check
    is one cheap scan. Tables derived inside a plan are stored first or joined
    without a hint: checking them would execute their whole upstream plan.
    """
    text = F.concat_ws("", *[F.col(f"`{c}`").cast("string") for c in df.columns])
    rows, size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df
