"""The language of texts, word by word, so that texts may switch between languages.

Every word gets a label from a linear-chain conditional random field. How well a
word fits a language follows from its beginnings, endings and other letter
groups, and from a lexicon of frequent words; how likely neighbours are to differ
is learned as well. Forward-backward sums over all labellings of a text, which
gives each word's probabilities; a text's language is the one that most of its
words are expected to be in.

The model is learned from a sample of labelled passages of bounded size.
Labelling is a narrow pass over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import parts_of
from contrail.sources.tables import read_table

UNKNOWN = "und"
# The model learns from about this many passages of each language, of this many words.
PASSAGES, PASSAGE_WORDS = 800, 25
SPLICED = 5  # passages joined into one text to learn from, so that languages switch in it
LEXICON_TIMES = 3  # words this frequent in the sample have weights of their own
GROUPS = range(2, 6)  # characters in a letter group; the edge of a word counts as one
BITS = 16
STEPS, RATE, DECAY = 20, 0.15, 1e-6
BLOCK_WORDS = 128
RESCALE_EVERY = 8  # steps; factors of e^-30 or more cannot vanish before
PIECE_CHARS = 300_000
GROUP_BYTES = 2_000_000  # texts labelled together; a longer text stands alone
SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Model:
    """Languages, weights of letter groups and lexicon words for each, and of one following another."""

    languages: list[str]
    groups: np.ndarray
    lexicon: np.ndarray
    words: np.ndarray
    follows: np.ndarray


@lru_cache(1)
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def pieces(text: str) -> Iterator[str]:
    """``text`` in parts of bounded size, cut at blanks where there are any."""
    at = 0
    while len(text) - at > PIECE_CHARS:
        cut = text.rfind(" ", at, at + PIECE_CHARS) + 1 or at + PIECE_CHARS
        yield text[at:cut]
        at = cut
    yield text[at:]


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words of ``texts``: the numbers of the letter groups around each
    letter (0 for none), where each word's letters begin among these, a hash of
    each word, and the number of words of each text. A word is a row of letters."""
    lower = [text.lower() for text in texts]
    codes = np.frombuffer("\n".join(["", *lower, "\n\n\n\n"]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    letter = letters()[codes]
    codes[~letter] = 0
    at = np.flatnonzero(letter)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    groups = np.zeros((len(at), len(GROUPS)), np.int64)
    hashed, inside = codes[at - 1], np.ones(len(at), bool)
    for column, size in enumerate(GROUPS):
        if size > 3:
            inside &= codes[at + size - 3] > 0  # only the last character may lie outside the word
        hashed = (hashed + np.uint64(size)) * SPREAD + codes[at + size - 2]
        groups[:, column] = np.where(inside, ((hashed * SPREAD) >> np.uint64(64 - BITS)).astype(np.int64), 0)
    place = np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))
    mixed = (codes[at] + SPREAD) * (place.astype(np.uint64) * np.uint64(2) + np.uint64(3)) * SPREAD
    mixed ^= mixed >> np.uint64(31)
    words = np.add.reduceat(mixed * SPREAD, first) if len(first) else np.zeros(0, np.uint64)
    ends = np.cumsum([len(text) + 1 for text in lower])
    return groups, first, words, np.diff(np.searchsorted(at[first], ends), prepend=0)


def found_in(lexicon: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Row of each word in the sorted ``lexicon``; behind its end if it is not there."""
    row = np.searchsorted(lexicon, words)
    return np.where(np.append(lexicon, 0)[row] == words, row, len(lexicon)) if len(lexicon) else row


def fits(model: Model, groups: np.ndarray, first: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How well each word fits each language, as positive factors."""
    score = model.words[found_in(model.lexicon, words)]
    if len(first):
        by_letter = model.groups[groups[:, 0]]
        for column in range(1, groups.shape[1]):
            by_letter += model.groups[groups[:, column]]
        score = score + np.add.reduceat(by_letter, first)
    return np.exp(np.maximum(score - score.max(1, keepdims=True), -30)) if len(score) else score


def forward(fit: np.ndarray, follows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each word, the weights of its labels given all words before it.

    All texts form one chain; where one ``starts``, every label follows every
    other equally. Blocks of the chain advance side by side, first for every
    label they could begin with, then for those they do begin with."""
    n, k = fit.shape
    blocks = -(-n // BLOCK_WORDS)
    spare = blocks * BLOCK_WORDS - n
    # One row for each step, so that a step reads neighbouring values.
    fit = np.ascontiguousarray(np.concatenate([fit, np.ones((spare, k))]).reshape(blocks, BLOCK_WORDS, k).swapaxes(0, 1))
    starts = np.append(starts, np.zeros(spare, bool)).reshape(blocks, BLOCK_WORDS).T

    def advance(weights: np.ndarray, step: int) -> np.ndarray:
        moved = (weights.reshape(-1, k) @ follows).reshape(weights.shape)
        new = np.flatnonzero(starts[step])
        moved[new] = weights[new].sum(-1, keepdims=True)
        moved *= fit[step][:, None]
        if step % RESCALE_EVERY == 0:
            moved /= moved.sum((1, 2), keepdims=True)
        return moved

    through = np.broadcast_to(np.eye(k), (blocks, k, k))
    for step in range(BLOCK_WORDS):
        through = advance(through, step)
    entry = np.full((blocks, 1, k), 1 / k)
    for block in range(1, blocks):
        entry[block] = entry[block - 1] @ through[block - 1]
        entry[block] /= entry[block].sum()
    weights = np.empty((BLOCK_WORDS, blocks, k))
    for step in range(BLOCK_WORDS):
        entry = advance(entry, step)
        weights[step] = entry[:, 0]
    return weights.swapaxes(0, 1).reshape(-1, k)[:n]


def forward_backward(fit: np.ndarray, follows: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Probabilities of each word's labels in texts of ``sizes`` words; also the
    weights given the words up to it, and given it and those behind it."""
    starts = np.zeros(len(fit) + 1, bool)
    starts[np.r_[0, np.cumsum(sizes)]] = True
    before = forward(fit, follows, starts[:-1])
    behind = forward(fit[::-1], follows.T, starts[:0:-1])[::-1]
    both = before * behind / fit
    return both / both.sum(1, keepdims=True), before, behind


def train(texts: list[str], labels: list[str]) -> Model:
    """Learn from passages, each of one language. Neighbours in the list are joined into texts."""
    languages = sorted(set(labels))
    k = len(languages)
    groups, first, words, sizes = features(texts)
    distinct, times = np.unique(words, return_counts=True)
    lexicon = distinct[times >= LEXICON_TIMES]
    model = Model(languages, np.zeros((1 << BITS, k), np.float32), lexicon, np.zeros((len(lexicon) + 1, k), np.float32), np.ones((k, k)))
    if not len(words):
        return model
    truth = np.repeat(np.searchsorted(languages, labels), sizes)
    joined = np.add.reduceat(sizes, np.arange(0, len(sizes), SPLICED))
    inner = np.ones(len(words) - 1, bool)
    inner[np.cumsum(joined)[:-1][np.cumsum(joined)[:-1] < len(words)] - 1] = False
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[:-1][inner], truth[1:][inner]), 1)
    rows = found_in(lexicon, words)
    of = np.repeat(np.arange(len(words)), np.diff(first, append=len(groups)))
    used, column = np.unique(groups, return_inverse=True)  # only these weights change
    column = column.reshape(groups.shape)
    follows = np.zeros((k, k))
    parameters = [np.zeros((len(used), k), np.float32), model.words, follows]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    for step in range(1, STEPS + 1):
        model.groups[used] = parameters[0]
        chance, before, behind = forward_backward(fits(model, groups, first, words), np.exp(follows), joined)
        error = -chance
        error[np.arange(len(words)), truth] += 1
        pairs = before[:-1][inner][:, :, None] * np.exp(follows) * behind[1:][inner][:, None]
        by_letter = error[of]
        slopes = [
            np.stack([sum(np.bincount(c, by_letter[:, i], len(used)) for c in column.T) for i in range(k)], 1),
            np.stack([np.bincount(rows, error[:, i], len(lexicon) + 1) for i in range(k)], 1),
            seen - (pairs / pairs.sum((1, 2), keepdims=True)).sum(0),
        ]
        slopes[0][used == 0] = 0  # number 0 stands for no group
        slopes[1][-1] = 0
        for parameter, (mean, square), slope in zip(parameters, moments, slopes):
            slope = slope / len(words) - DECAY * parameter
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            parameter += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.groups[used] = parameters[0]
    model.follows = np.exp(follows)
    return model


def labelled_passages(docs: DataFrame, passages: int = PASSAGES) -> tuple[list[str], list[str]]:
    """About ``passages`` passages of each language and their languages, from
    documents and places chosen by hash. Rows without a language are left out."""
    docs = docs.where("lang IS NOT NULL")
    counts = dict(docs.groupBy("lang").count().collect())  # one row for each language
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, passages / n)])[F.col("lang")]
    chance = F.pmod(F.xxhash64("doc_id", F.lit("passage")), F.lit(1_000_000)) / 1_000_000
    words = F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0))
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.size("words") - PASSAGE_WORDS, F.lit(0)) + 1).cast("int") + 1
    chosen = (
        docs.where(chance < share)
        .select("lang", "doc_id", words.alias("words"))
        .where(F.size("words") > 0)
        .select("lang", F.array_join(F.slice("words", place, PASSAGE_WORDS), " ").alias("passage"), F.xxhash64("doc_id", F.lit("order")).alias("at"))
    )
    rows = sorted(chosen.collect(), key=lambda r: (r["at"], r["passage"], r["lang"]))
    return [r["passage"] for r in rows], [r["lang"] for r in rows]


def label_texts(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's languages, and the number of words of each text."""
    parts, of = [], []
    for i, text in enumerate(texts):
        for piece in pieces(text or ""):
            parts.append(piece)
            of.append(i)
    fit, sizes, first = [np.zeros((0, len(model.languages)))], np.zeros(len(texts), np.int64), 0
    held = np.cumsum([len(p) for p in parts])
    while first < len(parts):
        last = max(first + 1, int(np.searchsorted(held, (held[first - 1] if first else 0) + PIECE_CHARS)))
        *found, counts = features(parts[first:last])
        fit.append(fits(model, *found))
        np.add.at(sizes, of[first:last], counts)
        first = last
    fit = np.concatenate(fit)
    return (forward_backward(fit, model.follows, sizes)[0] if len(fit) else fit), sizes


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, language, score, passages`` for each row of ``docs``.

    ``score`` is the share of words expected to be in ``language``. ``passages``
    lists, in order, the stretches of words whose likeliest language is the same,
    as ``language`` and number of ``words``. A text without letters, a NULL one
    included, is ``und`` with score 0 and has no passages; so is every text if the
    model knows no language. Repeated rows each give a row, other columns are not
    read, and an empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in parts_of(batches, 1, GROUP_BYTES):
            chance, sizes = label_texts(model, batch.column(1).to_pylist()) if model.languages else (np.zeros((0, 0)), np.zeros(len(batch), np.int64))
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            starts, some = np.cumsum(sizes) - sizes, sizes > 0
            offsets, changes = np.zeros(len(batch) + 1, np.int32), np.zeros(0, np.int64)
            if some.any():
                share = np.add.reduceat(chance, starts[some]) / sizes[some, None]
                best[some], score[some] = share.argmax(1), np.minimum(share.max(1), 1)
                likeliest = chance.argmax(1)
                new = np.diff(likeliest, prepend=-1) != 0
                new[starts[some]] = True
                changes = np.flatnonzero(new)
                offsets = np.searchsorted(changes, np.append(starts, len(chance))).astype(np.int32)
            words = np.diff(changes, append=len(chance))
            languages = names[likeliest[changes]] if some.any() else names[:0]
            columns = [
                batch.column(0), pa.array(names[best], pa.string()), pa.array(score),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(languages, pa.string())),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(words)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "language", "score", "languages", "words"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"id {id_type}, language string, score double, languages array<string>, words array<long>"
    return docs.select("doc_id", "text").mapInArrow(label, schema).select(
        F.col("id").alias("doc_id"),
        "language",
        "score",
        F.arrays_zip(F.col("languages").alias("language"), "words").alias("passages"),
    )


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the languages of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = is_held_out(F.col("doc_id"))
    model = train(*labelled_passages(docs.where(~held_out)))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
