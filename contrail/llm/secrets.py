"""Secrets in texts: fixed patterns, and strings that look random.

Passwords, access keys and long hexadecimal strings follow patterns. Others are
found by two character Markov models, one of random strings and one of ordinary
identifiers: a string is reported when the first explains it so much better
than the second that chance is no good excuse. Both models are counted from
labelled samples; the ordinary one learns from the documents' own words.

Everything runs as Spark SQL expressions in one narrow pass over the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import cut_lineage
from contrail.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
# Characters of identifiers; the models know no others.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
RANDOM = f"[{ALPHABET}]{{16,}}"
# Natural logarithm of how many times likelier a string must be under the random model.
EVIDENCE = 15.0
TRAINING_DOCUMENTS = 1000
# Weight of overall frequencies against those after one character, in observations.
BACKED_OFF = 20
RANDOM_PLACE = 3  # behind the kinds of the fixed patterns
SPANS = "array<struct<start:int,place:int,end:int,kind:string>>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each entry of an array combined with all before it.

    Entries are combined with those 1, 2, 4, ... places before, so an array of
    a million entries takes twenty steps and no result is copied for each entry."""
    steps = F.array(*[F.lit(2**i) for i in range(31)])

    def add(sums: Column, step: Column) -> Column:
        return F.transform(sums, lambda v, i: F.when(i < step, v).otherwise(combine(v, F.get(sums, i - step))))

    return once(values, lambda v: F.aggregate(F.filter(steps, lambda s: s < F.size(v)), v, add))


def find(text: Column, place: int, kind: str, pattern: str, wanted: Callable[[Column], Column]) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` that are ``wanted``.

    Starts and ends count code points. They are added up from the lengths of the
    matches and of the text between them. ``place`` orders kinds that start
    together."""
    steps = F.zip_with(
        F.transform(F.split(text, pattern, -1), F.length),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct((gap + F.length(match)).alias("length"), match.alias("match")),
    )

    def spans(steps: Column) -> Column:
        ends = running(F.transform(steps, lambda s: s["length"]), lambda a, b: a + b)
        found = F.zip_with(steps, ends, lambda s, end: F.struct(s["match"].alias("match"), end.alias("end")))
        return F.transform(
            F.filter(found, lambda m: wanted(m["match"])),
            lambda m: F.struct(
                (m["end"] - F.length(m["match"])).alias("start"),
                F.lit(place).alias("place"),
                m["end"].alias("end"),
                F.lit(kind).alias("kind"),
            ),
        )

    found = once(F.filter(steps, lambda s: s["match"].isNotNull()), spans)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def apart(base: Column, added: Column) -> Column:
    """The ``added`` spans that overlap none of ``base``.

    Among all spans by start, one is apart when those of ``base`` before it have
    ended and none behind it begins inside."""
    in_base = lambda span: span["place"] < RANDOM_PLACE

    def choose(spans: Column) -> Column:
        ended = running(F.transform(spans, lambda s: F.when(in_base(s), s["end"]).otherwise(0)), F.greatest)
        backwards = F.transform(F.reverse(spans), lambda s: F.when(in_base(s), s["start"]).otherwise(2**31 - 1))
        begins = F.reverse(running(backwards, F.least))
        bounds = F.zip_with(ended, begins, lambda e, b: F.struct(e.alias("ended"), b.alias("begins")))
        free = F.zip_with(
            spans,
            bounds,
            lambda s, b: F.when(~in_base(s) & (b["ended"] <= s["start"]) & (s["end"] <= b["begins"]), s),
        )
        return F.filter(free, lambda s: s.isNotNull())

    mixed = (F.size(base) > 0) & (F.size(added) > 0)
    return F.when(mixed, once(F.sort_array(F.concat(base, added)), choose)).otherwise(added)


def train(samples: DataFrame) -> list[float]:
    """Evidence for randomness of each pair of neighbouring characters.

    ``samples`` has ``string`` and ``random`` (boolean). Entry ``a * n + b`` is
    the logarithm of how much likelier character b follows a in random strings,
    where 0 stands for the start and n is one more than the alphabet's size.
    """
    n = len(ALPHABET) + 1
    codes = F.transform(F.split("string", ""), lambda c: F.position(c, F.lit(ALPHABET)))
    pairs = F.zip_with(F.concat(F.array(F.lit(0)), "codes"), "codes", lambda a, b: a * n + b)
    counted = (
        samples.select("random", codes.alias("codes"))
        .select("random", F.explode(pairs).alias("pair"))
        .where(F.col("pair").isNotNull())
        .groupBy("random", "pair")
        .count()
    )
    counts = {True: [0] * (n * n), False: [0] * (n * n)}
    for row in counted.collect():  # at most two for each pair of characters
        counts[row["random"]][row["pair"]] = row["count"]
    random, ordinary = _chances(counts[True], n), _chances(counts[False], n)
    return [math.log(r / o) for r, o in zip(random, ordinary)]


def _chances(counts: list[int], n: int) -> list[float]:
    """Chance of each character after each other one. What follows a character
    that was rarely seen is taken from how common characters are overall."""
    common = [1 + sum(counts[b::n]) for b in range(n)]
    total = sum(common)
    return [
        (counts[a * n + b] + BACKED_OFF * common[b] / total) / (sum(counts[a * n : a * n + n]) + BACKED_OFF)
        for a in range(n)
        for b in range(n)
    ]


def labelled_samples(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Ordinary and random strings from at most ``documents`` texts, chosen by hash.

    The texts' own words are ordinary, leaving out what the fixed patterns
    match. Digests of those words are random by construction; they are written
    in hexadecimal, base 64 or capitals."""
    chosen = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id")).limit(documents)
    plain = F.col("text")
    for pattern in (ASSIGN, ACCESS, HEX):
        plain = F.regexp_replace(plain, pattern, " ")
    words = F.array_distinct(F.regexp_extract_all(plain, F.lit(f"[{ALPHABET}]{{4,}}"), F.lit(0)))
    ordinary = cut_lineage(
        docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.explode(words).alias("string")).distinct()
    )
    digest = F.sha2("string", 256)
    letters = F.translate(F.base64(F.unhex(digest)), "=", "")
    writing = F.pmod(F.xxhash64("string"), F.lit(3))
    random = F.when(writing == 0, F.substring(digest, 1, 40)).when(writing == 1, letters).otherwise(
        F.upper(F.translate(letters, "+/", ""))
    )
    in_capitals = ordinary.select(F.upper("string").alias("string"))  # as constants are written
    return ordinary.unionByName(in_capitals).select("string", F.lit(False).alias("random")).unionByName(
        ordinary.select(random.alias("string"), F.lit(True).alias("random"))
    )


def evidence(string: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of ``string``: random over ordinary."""
    n = len(ALPHABET) + 1
    table = F.split(F.lit(",".join(f"{w:.3f}" for w in model)), ",").cast("array<double>")
    return F.aggregate(
        F.transform(F.split(string, ""), lambda c: F.position(c, F.lit(ALPHABET))),
        F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total")),
        lambda so_far, code: F.struct(
            code.alias("last"), (so_far["total"] + F.get(table, so_far["last"] * n + code)).alias("total")
        ),
        lambda so_far: so_far["total"],
    )


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """``docs`` with arrays of spans: ``base`` from the fixed patterns, and
    ``added`` for other strings that look random.

    NULL and empty texts have none, repeated rows each get theirs, and an empty
    table stays empty. Columns of ``docs`` with these two names are replaced."""
    text = F.coalesce("text", F.lit(""))
    base = F.concat(
        find(text, 0, "assign", ASSIGN, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
        find(text, 1, "access", ACCESS, lambda m: F.lit(True)),
        find(text, 2, "hex", HEX, lambda m: F.lit(True)),
    )
    random = find(text, RANDOM_PLACE, "random", RANDOM, lambda m: evidence(m, model) >= EVIDENCE)
    # Exploding one element gives columns that are computed once, however often they are used.
    docs = docs.drop("base", "added")
    both = docs.select("*", F.explode(F.array(F.struct(F.sort_array(base).alias("base"), random.alias("added")))).alias("added"))
    return both.select(
        *[F.col(f"`{c}`") for c in docs.columns], "added.base", apart(F.col("added.base"), F.col("added.added")).alias("added")
    )


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each kind, and where all of them are."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.sort_array(F.concat("base", "added"))).alias("spans"),
    )
