"""Column expressions: line parsing, record encoding and display labels."""

from filingpulse.functions.labels import archive_path, company_label, count_text, quarter_of
from filingpulse.functions.lines import (
    bucket_tod,
    failure_reason,
    is_real_time,
    is_valid_line,
    real_date,
    split_fields,
    visit_ts,
    visits_of,
    with_visit_fields,
)
from filingpulse.functions.records import restamp_line, utf8_bytes, visit_line

__all__ = [
    "archive_path",
    "bucket_tod",
    "company_label",
    "count_text",
    "failure_reason",
    "is_real_time",
    "is_valid_line",
    "quarter_of",
    "real_date",
    "restamp_line",
    "split_fields",
    "utf8_bytes",
    "visit_line",
    "visit_ts",
    "visits_of",
    "with_visit_fields",
]
