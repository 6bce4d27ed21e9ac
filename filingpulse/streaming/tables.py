"""The live topic parsed into a visit table, with failing records kept apart.

Both tables are append-only, which is what Spark's streaming file sink is
for: it records the files of every committed micro-batch in a log next to the
data, so a batch run again after a restart is written once, and readers see
only committed files without listing the folder. The visit table is
partitioned by ``log_date`` like the day-partitioned store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql.utils import AnalysisException

from filingpulse.sources.tables import is_missing
from filingpulse.sources.topic import with_record_fields
from filingpulse.streaming.common import LIVE_TRIGGER

VISIT_TABLE_COLUMNS = [
    "partition",
    "offset",
    "ip",
    "log_date",
    "tod",
    "field3",
    "cik",
    "accession",
    "extension",
    "extra",
    "ts",
]
VISIT_TABLE_DDL = (
    "partition int, offset bigint, ip string, log_date date, tod string, field3 string, cik string, "
    "accession string, extension string, extra array<string>, ts timestamp"
)
QUARANTINE_DDL = "partition int, offset bigint, reason string"


def start_visit_table(
    records: DataFrame, table_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the kept records to a visit table partitioned by ``log_date`` (Spark's file sink)."""
    kept = with_record_fields(records).where(F.col("valid")).select(*VISIT_TABLE_COLUMNS)
    return (
        kept.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("log_date")
        .option("path", table_root)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )


def start_quarantine_table(
    records: DataFrame, quarantine_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the failing records, with their first reason, to the quarantine table (Spark's file sink)."""
    failing = with_record_fields(records).where(~F.col("valid")).select("partition", "offset", "reason")
    return (
        failing.writeStream.format("parquet")
        .outputMode("append")
        .option("path", quarantine_root)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE_TRIGGER))
        .start()
    )


def start_parse_to_table(
    records: DataFrame, table_root: str, quarantine_root: str, checkpoint: str, trigger: dict | None = None
) -> list[StreamingQuery]:
    """Parse the topic continuously into a visit table and a quarantine table; two queries, two checkpoints."""
    return [
        start_visit_table(records, table_root, f"{checkpoint}/visits", trigger),
        start_quarantine_table(records, quarantine_root, f"{checkpoint}/quarantine", trigger),
    ]


def read_visit_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The visit table; Spark reads the sink's commit log, so only committed files are seen."""
    try:
        return spark.read.schema(VISIT_TABLE_DDL).parquet(table_root).select(*VISIT_TABLE_COLUMNS)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], VISIT_TABLE_DDL)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    """The quarantine table: ``partition, offset, reason`` of every failing record."""
    try:
        return spark.read.schema(QUARANTINE_DDL).parquet(quarantine_root)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], QUARANTINE_DDL)
