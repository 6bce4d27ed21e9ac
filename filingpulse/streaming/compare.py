"""The live-versus-normal comparison per second, kept current as the topic streams in.

The running count per second of the day lives in the state store. Every
micro-batch looks up the newest stored baseline (at most 86,400 rows,
broadcast), joins the seconds that it changed and stores them under its batch
id. A baseline refresh thus takes effect with the next micro-batch, without a
restart, and earlier batches keep the bands that were in force at their time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingpulse.operators import compare
from filingpulse.sources.baseline_table import read_baseline
from filingpulse.streaming.batches import latest_per_key, read_batches, write_batch
from filingpulse.streaming.common import counted_visits, start
from filingpulse.streaming.tables import start_quarantine_table
from filingpulse.streaming.totals import SECOND_KEYS, running_counts

COMPARISON_DDL = "tod string, visits bigint, p25 double, p75 double, p95 double"
VALUES = ("visits", "p25", "p75", "p95")


def start_live_vs_baseline(
    records: DataFrame, baseline_path: str, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``(tod, visits, p25, p75, p95)`` current under ``root`` after every micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        baseline = read_baseline(batch.sparkSession, baseline_path)
        write_batch(compare.live_vs_baseline(batch, baseline), root, batch_id)

    return start(running_counts(counted_visits(records), SECOND_KEYS), write, checkpoint, "update", trigger)


def start_live_monitor(
    records: DataFrame, baseline_path: str, folder: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """The comparison as a lasting job with all it keeps below ``folder``.

    ``comparison`` holds the compared seconds, ``rejected`` the records that
    cannot be counted, and ``progress`` the checkpoints. Started again on the
    same folder, it goes on where it stopped.
    """
    return [
        start_live_vs_baseline(
            records, baseline_path, f"{folder}/comparison", f"{folder}/progress/comparison", trigger
        ),
        start_quarantine_table(records, f"{folder}/rejected", f"{folder}/progress/rejected", trigger),
    ]


def newest_batch(spark: SparkSession, root: str) -> int | None:
    """Id of the newest stored batch of a comparison; None when nothing is stored."""
    return read_batches(spark, root, COMPARISON_DDL).agg(F.max("batch_id")).first()[0]


def read_live_vs_baseline(
    spark: SparkSession, root: str, after_batch: int | None = None, up_to_batch: int | None = None
) -> DataFrame:
    """The latest row of every live second, among the batches after one and up to another if given."""
    rows = read_batches(spark, root, COMPARISON_DDL)
    if after_batch is not None:
        rows = rows.where(F.col("batch_id") > after_batch)
    if up_to_batch is not None:
        rows = rows.where(F.col("batch_id") <= up_to_batch)
    return latest_per_key(rows, SECOND_KEYS, VALUES)
