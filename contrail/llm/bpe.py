"""Byte-level BPE encoding and decoding with reuse of shared passages.

Texts are cut where a rolling hash of their last bytes says so, which puts the
cuts in a passage at the same places in whatever document it stands. The chunks
between cuts are encoded once and reused wherever they come again. A cut can
fall inside a token, so every join is repaired: the text around it is encoded
again, out to the nearest places on both sides where the chunk's encoding and
that of the whole text must agree. The result is exactly the encoding of the
whole text.

Encoding is a narrow pass: each task keeps the chunks it has met, up to a
bounded size, and no text is moved. Bringing copies together first would cost a
shuffle of all texts to save the encoding of a few.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import read_table

WINDOW = 16  # bytes the rolling hash looks at; a power of two
CHUNK_MASK = np.uint32(1023)  # a cut about every 1024 bytes
STORED_TOKENS = 4_000_000  # per task, four bytes each
ROWS_AT_ONCE = 256
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern above sees it, in stretches too long to be matched by it.
LONGEST_BLANK = 10_000
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONGEST_BLANK)


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: printable
    Latin-1 characters for themselves, all other bytes for U+0100 onwards."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Tokenizer:
    """Encodes whole texts chunk by chunk, and decodes ids."""

    def __init__(self, definition: str, stored_tokens: int = STORED_TOKENS) -> None:
        """``definition`` is the JSON text of a byte-level BPE tokenizer without
        normaliser or prefix space, whose ids follow the order of its merges."""
        parsed, alphabet = json.loads(definition), byte_alphabet()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        ranks = {
            bytes(alphabet[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special
        }
        self.tokens = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self._bpe = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._piece = tiktoken.Encoding("piece", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self._special = set(special)
        self._chunks: dict[bytes, array] = {}
        self._stored, self._most = 0, stored_tokens

    def encode(self, text: str) -> array:
        """Ids of ``text``; special tokens written out in it count as such."""
        data, ids = text.encode(), array("i")
        edges, at = safe_edges(data), 0
        for cut in chunk_cuts(data):
            k = np.searchsorted(edges, cut, "right")
            before = int(edges[k - 1]) if k else 0
            after = before if before == cut else int(edges[k]) if k < len(edges) else len(data)
            if after <= at:
                continue  # already inside the last join
            if before > at:
                ids.extend(self._reused(data[at:before]))
                at = before
            ids.extend(self._encoded(data[at:after]))
            at = after
        ids.extend(self._reused(data[at:]))
        return ids

    def decode(self, ids) -> str:
        return b"".join([self.tokens[i] for i in ids]).decode("utf-8", "replace")

    def _encoded(self, data: bytes) -> list[int]:
        text, ids, at = data.decode(), [], 0
        for blank in LONG_BLANK.finditer(text) if len(text) >= LONGEST_BLANK else ():
            # The last blank belongs to the word behind it, unless there is none.
            end = blank.end()
            if end < len(text) and not text.startswith(tuple(self._special), end):
                end -= 1
            ids += self._bpe.encode(text[at : blank.start()], allowed_special=self._special)
            ids += self._piece.encode(text[blank.start() : end])
            at = end
        return ids + self._bpe.encode(text[at:], allowed_special=self._special)

    def _reused(self, chunk: bytes) -> array:
        ids = self._chunks.get(chunk)
        if ids is None:
            ids = self._chunks[chunk] = array("i", self._encoded(chunk))
            self._stored += len(ids)
            while self._stored > self._most:  # forget the oldest; it is encoded again if it comes again
                self._stored -= len(self._chunks.pop(next(iter(self._chunks))))
        return ids


def chunk_cuts(data: bytes) -> list[int]:
    """Where to cut: after every ``WINDOW`` bytes whose hash ends in ones."""
    rolling, step, factor = np.frombuffer(data, np.uint8).astype(np.uint32), 1, 0x9E3779B1
    if len(data) <= WINDOW:
        return []
    while step < WINDOW:  # hashes of twice as many bytes from those of neighbours
        rolling = rolling[:-step] * np.uint32(factor) + rolling[step:]
        step, factor = 2 * step, factor * factor % 2**32
    mixed = rolling ^ (rolling >> np.uint32(15))
    return (np.flatnonzero((mixed & CHUNK_MASK) == CHUNK_MASK) + WINDOW).tolist()


def safe_edges(data: bytes) -> np.ndarray:
    """Places where no token can reach across, whatever surrounds them: white
    space after a visible ASCII character."""
    codes = np.frombuffer(data, np.uint8)
    visible, space = (codes[:-1] > 0x20) & (codes[:-1] < 0x7F), (codes[1:] == 0x20) | (codes[1:] == 0x0A)
    return np.flatnonzero(visible & space) + 1


def tokenizer_functions(spark: SparkSession, tokenizer_file: str) -> tuple[Callable, Callable]:
    """``encode(text column)`` and ``decode(ids column)`` for DataFrames.

    ``encode`` gives a struct of the ``ids`` and the ``decoded_sha256`` of the
    text they decode to, so an encoding is checked where it is made. A NULL text
    is encoded as empty. The file is read here once and sent to the executors;
    it is a vocabulary of fixed size."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("ids array<int>, decoded_sha256 string")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(definition.value)
        for part in slices(texts):
            ids = [tokenizer.encode(t or "") for t in part]
            decoded = [hashlib.sha256(tokenizer.decode(i).encode()).hexdigest() for i in ids]
            yield pd.DataFrame({"ids": [np.frombuffer(i, np.int32) for i in ids], "decoded_sha256": decoded})

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer(definition.value)
        for part in slices(ids):
            yield pd.Series([tokenizer.decode(i.tolist()) for i in part], dtype=object)

    return encode, decode


def slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The same rows in small batches, so that few results are held at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.iloc[start : start + ROWS_AT_ONCE]


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(ids.cast("array<string>"), ","), 256)


def encoding_report(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the number of tokens, digests of the ids
    and of the text decoded from them, and the ``ids``.

    NULL and empty texts have no tokens, repeated rows each give a row, other
    columns are not read, and an empty table gives an empty result."""
    encode, _ = tokenizer_functions(docs.sparkSession, tokenizer_file)
    return docs.select("doc_id", encode("text").alias("encoded")).select(
        "doc_id",
        F.size("encoded.ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("encoded.ids")).alias("ids_sha256"),
        "encoded.decoded_sha256",
        "encoded.ids",
    )


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document with the 50,000-token byte-level vocabulary."""
    return encoding_report(read_table(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer()).drop("ids")


def default_tokenizer() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
