"""The stored baseline table: one row per second of the day with its percentile bands.

Every write adds a version folder below the table's path, and readers take the
newest one. A refresh therefore never removes files that a running job is
reading, and a job that looks the table up again gets the new bands. A version
is one small file (at most 86,400 rows), so it appears at once or not at all.
One refresh runs at a time. The same table can live in a relational database
reached through JDBC connection parameters (:mod:`filingpulse.sources.relational`).
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from filingpulse import schema
from filingpulse.sources.tables import is_missing

_VERSION = re.compile(r"/version=(\d+)/")


def newest_version(spark: SparkSession, path: str) -> int:
    """Number of the table's newest version, from its file listing alone; 0 when there is none."""
    try:
        files = spark.read.schema(schema.BASELINE).parquet(path).inputFiles()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return 0
    return max((int(found[1]) for f in files if (found := _VERSION.search(f))), default=0)


def write_baseline(baseline: DataFrame, path: str) -> None:
    """Store the baseline at ``path``; it replaces the earlier copy for every later read."""
    version = newest_version(baseline.sparkSession, path) + 1
    one_file = baseline.select(*schema.BASELINE.names).repartition(1)  # leaves the work before it to all tasks
    one_file.write.mode("overwrite").parquet(f"{path}/version={version}")


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """The newest stored baseline: ``tod, p25, p75, p95``."""
    return spark.read.schema(schema.BASELINE).parquet(f"{path}/version={newest_version(spark, path)}")
