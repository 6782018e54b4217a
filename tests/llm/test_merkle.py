"""The manifest against plain Python hashing of made-up documents."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from contrail.llm.merkle import build_manifest, leaf_digest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text) -> str:
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(level: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests before and after its ancestors."""
    paths, above = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for path, at in zip(paths, above):
            start = at - at % 3
            path.append(("".join(level[start:at]), "".join(level[at + 1 : start + 3])))
        above = [at // 3 for at in above]
        level = [digest(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


def expected(rows) -> dict:
    sources = defaultdict(list)
    for row in rows:
        sources[row.source].append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        leaves = sorted((r.doc_id is not None, r.doc_id or 0, leaf_of(r, r.text)) for r in sources[source])
        trees[source] = leaves, *climb([leaf for *_, leaf in leaves])
    root, tops = climb([trees[s][1] for s in order])
    found = defaultdict(list)
    for source, top in zip(order, tops):
        leaves, subroot, paths = trees[source]
        for (_, doc_id, leaf), path in zip(leaves, paths):
            proof = digest(*[part for pair in path + top for part in pair])
            found[leaf].append((subroot, root, proof))
    return found


def check(docs, rows):
    kept = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = leaf_digest(*kept, F.replace("text", F.lit("\n"), F.lit("")))
    got, wanted = build_manifest(docs, changed).collect(), expected(docs.collect())
    assert len(got) == len(rows)
    by_leaf = defaultdict(list)
    for row in got:
        by_leaf[row.leaf].append((row.subroot, row.root, row.proof_sha256))
    assert {k: sorted(v) for k, v in by_leaf.items()} == {k: sorted(v) for k, v in wanted.items()}
    return got


def test_small_sources_and_odd_rows(make_documents):
    """Sources of 1, 3 and 4 documents, NULL and empty ones, repeated rows."""
    rows = [(i, f"line {i}\nnext", "b") for i in range(4)] + [(9, "one", "a"), (7, None, None), (8, "", None), (8, "", None)]
    rows += [(None, "É\n", ""), (20, "x", "é"), (21, "y", "é"), (22, "-", "é")]
    got = check(make_documents(rows), rows)
    assert {r.doc_id for r in got if not r.verified} == {0, 1, 2, 3, None}
    assert all(r.folded_root == r.root for r in got if r.verified)


def test_source_of_many_blocks(make_documents):
    """A source that fills several blocks, with a size that leaves lone nodes on several levels."""
    rows = [(i * 3, f"text {i}", "big" if i % 9 else f"s{i % 7}") for i in range(1100)]
    got = check(make_documents(rows), rows)
    assert all(r.verified for r in got)


def test_one_document_and_none(make_documents):
    (only,) = build_manifest(make_documents([(1, "a", "s")])).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.path == [] and only.verified
    assert build_manifest(make_documents([])).count() == 0
