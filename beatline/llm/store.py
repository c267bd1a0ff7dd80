"""Intermediate tables in the shared working folder, written once and read back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatline.session import new_run_dir


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back.

    Cuts the lineage: a lost executor costs at most the reading of these files,
    and stages that follow do not compute ``df`` again.
    """
    path = f"{new_run_dir(df.sparkSession, kind)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hand_over_few(df: DataFrame, rows: int = 1_000) -> DataFrame:
    """``df``, with its session set to pass Python workers at most ``rows`` rows at a time.

    Texts can be long, and a worker holds each batch several times over.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    return df


def text_or_empty(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit("")).alias("text")
