"""Access to the text tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, stored as Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> F.Column:
    """Fold of a document: the CRC-32 of its id written as text, modulo ``folds``. It depends on
    nothing but the id, so a document stays on its side of a split in every run."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")),
                  F.lit(folds)).cast("int")
