"""Exactly-once sinks for streaming aggregations.

An aggregation in ``update`` mode emits, each micro-batch, the new running value of every
key that changed. :func:`changes_sink` appends those rows to a Parquet table partitioned by
batch id; a replayed batch (after a failure) overwrites its own partition, so nothing is
counted twice. :func:`latest_values` reads the current value of every key: the row of its
newest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changes_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed rows to ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def latest_values(spark: SparkSession, path: str, keys: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """The newest emitted value of every key (an aggregate per key, no global sort)."""
    changes = spark.read.parquet(path)
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return (changes.groupBy(*keys).agg(newest)
            .select(*keys, *[F.col(f"v.{v}").alias(v) for v in values]))


def run_until_caught_up(writer):
    """Start a stream that processes everything available, then stops; wait for it and
    return the finished query (its last progress holds the event-time watermark)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
