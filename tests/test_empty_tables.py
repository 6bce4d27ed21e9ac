"""Every job runs on tables with no rows and returns no rows (or only what empty input implies)."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from filingpulse.__main__ import available_jobs

TABLES = ("access_log", "log_lines", "log_archives", "log_messages", "counter_increments")


@pytest.fixture(scope="module")
def empty_tables(sf0001, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty-tables")
    for name in TABLES:
        schema = pq.read_schema(f"{sf0001}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_on_empty_tables(spark, empty_tables, name):
    result = available_jobs()[name](spark, empty_tables)
    assert result.count() == 0
