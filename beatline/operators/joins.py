"""Helpers for joins and shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sized_broadcast(df: DataFrame, max_rows: int = 100_000, counted: DataFrame | None = None) -> DataFrame:
    """``df`` marked for broadcast only when it has at most ``max_rows`` rows.

    The count is taken on the (small, usually aggregated) side before the
    join, or on ``counted``, a cheaper table with no fewer rows. Beyond the limit the side is returned unmarked and Spark plans a
    shuffle join instead.
    """
    n = (df if counted is None else counted).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_by(df: DataFrame, keys: list[str], rows: int, rows_per_task: int = 500_000) -> DataFrame:
    """``df``, of about ``rows`` rows, shuffled by ``keys`` to as many tasks as keep each small.

    With a fixed number of partitions the memory that a task sorts in would grow with the table.
    """
    return df.repartition(rows // rows_per_task + 1, *keys)
