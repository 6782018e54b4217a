"""Exact deduplication against plain grouping of made-up texts."""

from __future__ import annotations

import hashlib
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.llm.exact_dedup import duplicate_groups, keep_one_per_text

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LONG = "Ein Wort É " * 40
ROWS = [
    (1, "Same text", "a"), (2, "same TEXT", "a"), (3, "same text ", "b"), (4, None, None), (5, "", "a"),
    (6, LONG, "a"), (7, LONG.upper(), "a"), (8, LONG + "x", "a"), (9, LONG, None), (10, LONG[:-1], "a"),
    (11, "É", "a"), (12, "é", "a"), (13, "ab" * 16, "a"), (14, "ab" * 8, "a"), (15, "ab" * 8 + "\0" * 16, "a"),
    (2, "same TEXT", "a"), (None, "same text", "a"), (None, "alone", "a"),
]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda block: F.pmod(F.xxhash64(block), F.lit(3))])
def test_groups_equal_texts(make_documents, digest):
    """With the second digest nearly all blocks clash, so they are told apart by content."""
    got = duplicate_groups(make_documents(ROWS), block_chars=8, digest=digest).collect()
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[hashlib.sha256((text or "").translate(FOLD).encode()).hexdigest()].append(doc_id)
    assert len(got) == len(ROWS)
    for row in got:
        ids = groups[row.text_sha256]
        assert (row.keep_id, row.group_size) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in ROWS)
    assert sum(r.kept for r in got) == len(groups)


def test_keeps_one_full_row_per_text(make_documents):
    docs = make_documents(ROWS)
    kept = keep_one_per_text(docs)
    assert kept.columns == docs.columns
    texts = [(r.text or "").translate(FOLD) for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({(t or "").translate(FOLD) for _, t, _ in ROWS})


def test_empty_table(make_documents):
    assert duplicate_groups(make_documents([])).count() == 0
