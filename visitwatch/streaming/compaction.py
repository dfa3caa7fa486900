"""Running totals of a stream that stay quick to read, however many batches they come from.

Every batch writes the new values of its changed keys. A merge joins these changes with the base
table into a new one, in a folder of its own, and then adds a row to the merge log. Readers take
the newest base named there and the changes written since, so they never see half a merge, and
changes once merged are neither read nor listed again. A batch or merge that was stopped is
repeated: it replaces its own folder, and a change that is also in the base has equal values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MERGE_LOG = "merges"


def merge_log(spark: SparkSession, path: str) -> DataFrame:
    """Per merge: ``batch_id`` (its last batch), ``changed`` (changes merged), ``keys`` (rows of the
    new base) and the sum of every value."""
    return spark.read.parquet(f"{path}/{MERGE_LOG}").distinct()


def _merged_until(spark: SparkSession, path: str) -> int | None:
    try:
        return merge_log(spark, path).agg(F.max("batch_id")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _changes(path: str, merged: int | None) -> str:
    return f"{path}/changes-after-{'start' if merged is None else merged}"


def _read_changes(spark: SparkSession, path: str, merged: int | None) -> DataFrame | None:
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(_changes(path, merged))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _current(spark: SparkSession, path: str, keys: Sequence[str], merged: int | None,
             changes: DataFrame | None) -> DataFrame:
    """The newest values of every key and the batch they come from."""
    parts = [] if merged is None else [spark.read.parquet(f"{path}/base-{merged}")]
    parts += [] if changes is None else [changes]
    if not parts:
        raise ValueError(f"no batch has been written to {path}")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in rows.columns if c not in keys]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, "newest.*")


def running_totals(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The present value of every key."""
    merged = _merged_until(spark, path)
    return _current(spark, path, keys, merged, _read_changes(spark, path, merged)).drop("batch_id")


def merge_changes(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Merge all changes written so far into a new base table and switch over to it."""
    merged = _merged_until(spark, path)
    changes = _read_changes(spark, path, merged)
    if changes is None:
        return
    last, changed = changes.agg(F.max("batch_id"), F.count("*")).first()
    # A repeated batch may be merged already, and batches without changes leave nothing to merge.
    if last is None or last == merged:
        return
    base = f"{path}/base-{last}"
    _current(spark, path, keys, merged, changes).write.mode("overwrite").parquet(base)
    written = spark.read.parquet(base)
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in written.columns
            if c not in (*keys, "batch_id")]
    (written.agg(F.count("*").alias("keys"), *sums)
     .select(F.lit(last).cast("long").alias("batch_id"), F.lit(changed).cast("long").alias("changed"),
             "*").write.mode("append").parquet(f"{path}/{MERGE_LOG}"))


def compacting_sink(path: str, keys: Sequence[str],
                    merge_every: int = 1) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for an aggregation in ``update`` mode that writes each batch's
    changes and merges them after every ``merge_every`` batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{_changes(path, _merged_until(spark, path))}/{batch_id}"
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(folder))
        if (batch_id + 1) % merge_every == 0:
            merge_changes(spark, path, keys)
    return write
