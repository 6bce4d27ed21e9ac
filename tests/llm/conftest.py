"""Helpers for tests of the training-data operators: small tables built in place."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts or (doc_id, text, source) rows."""

    def build(rows):
        full = []
        for i, row in enumerate(rows):
            doc_id, text, source = row if isinstance(row, tuple) else (i, row, "a")
            full.append((doc_id, text, "en", source, None if text is None else len(text)))
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return build
