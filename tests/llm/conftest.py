"""Made-up documents with the odd rows every operator has to take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, place int, row string"


def documents(spark, rows):
    """Rows of (doc_id, text, source), with extra columns whose names operators also use inside."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", 7, "y") for i, t, s in rows], SCHEMA)


@pytest.fixture
def make_documents(spark):
    return lambda rows: documents(spark, rows)
