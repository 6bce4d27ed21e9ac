"""Micro-batch outputs as a plain Parquet table partitioned by ``batch_id``.

A job writes each micro-batch into its own partition, replacing it. Spark
commits a batch only after the write returns, so a batch that is run again
after a failure or a restart replaces itself and nothing is stored twice. A
reader that follows the job filters on ``batch_id`` and opens new batches only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingpulse.sources.tables import is_missing


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Store one micro-batch's rows, replacing an earlier attempt of the same batch."""
    rows.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """Rows of every stored batch, with ``batch_id``; empty when nothing is stored yet."""
    with_batch = f"{ddl}, batch_id bigint"
    try:
        return spark.read.schema(with_batch).parquet(root)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], with_batch)


def latest_per_key(batches: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """For every key, the values of its row from the highest ``batch_id``.

    Running aggregates in update mode emit a key again with its full new value
    whenever it changes, so the latest row per key is the current value.
    """
    latest = F.max_by(F.struct(*values), "batch_id").alias("_latest")
    return batches.groupBy(*keys).agg(latest).select(*keys, "_latest.*")
