"""Toxicity scores from gradient-boosted trees over a few dense features.

Insults are learned, not listed: the beginnings of words that occur in many
toxic training texts and hardly any clean ones form a lexicon, which also
catches inflected forms and languages nobody wrote a list for. Short words count
as a whole. The features of
a text are the density of such words, how often they stand near a
second-person pronoun, and the rates of capitals, expressive punctuation and
obfuscated spelling. Isotonic regression turns the trees' output into a
probability. It is fitted on texts that neither the lexicon nor the trees had
seen when they judged them, so probabilities are not too sure of themselves.

Training looks at a bounded number of labelled texts. Scoring is a narrow pass
over all texts inside the JVM and moves no rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.rows import free_name
from contrail.session import cut_lineage
from contrail.sources.tables import read_table

# At most so many labelled texts are read for training.
TRAINING_ROWS = 12_000
# Every fifth document by checksum is never trained on, so scores can be judged.
FOLDS = 5
STEM_LETTERS = (4, 8)
# Training texts are split into so many parts; each is judged by what the others teach.
PARTS = 4
# Models fitted at a time. Each keeps the driver busy with very short jobs, which costs it memory.
FITS_AT_ONCE = 2
# A stem must be so many times likelier in a toxic text than in a clean one,
# and occur in so many toxic texts: this share of them, but never under three.
STEM_RATIO = 20.0
STEM_SHARE = 0.01
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine deiner deinen euch euer "
    "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes"
).split()
NO_STEM = "(?!)"


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training. A NULL id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


@dataclass
class ToxicityModel:
    """A trained scorer. Without trees every text gets the ``base_rate``.

    ``stems`` holds beginnings of words, and whole words with a blank after them."""

    stems: list[str]
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def features(text: Column, stems: list[str]) -> Column:
    """Array of dense features of ``text``; a NULL text is empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.length(text) + 1
    parts = [re.escape(stem.strip()) + (r"(?!\p{L})" if stem.endswith(" ") else "") for stem in stems]
    insult = rf"(?<!\p{{L}})(?:{'|'.join(parts) or NO_STEM})"
    pronoun = rf"(?<!\p{{L}})(?:{'|'.join(SECOND_PERSON)})(?!\p{{L}})"
    between = r"(?:[^\p{L}]+\p{L}+){0,3}?[^\p{L}]+"

    def found(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(f"(?iu){pattern}")).cast("double")

    def share(characters: str) -> Column:
        return 1 - (F.length(F.regexp_replace(text, f"{characters}+", "")) + 1) / size

    hits = found(insult)
    near = found(rf"{pronoun}{between}{insult}|{insult}\p{{L}}*{between}{pronoun}")
    return F.array(
        F.log1p(hits),
        1000 * hits / size,
        1000 * near / size,
        share(r"\p{Lu}"),
        share(r"[!?*#$%&@]"),
        1000 * found(r"\p{L}[*@$!0-9]+\p{L}") / size,
    )


def one_text_each(sample: DataFrame, end: str) -> DataFrame:
    """One row of those with the same ``end`` (a column), the same one in every run."""
    rest = [c for c in sample.columns if c != end]
    first = F.min(F.struct(F.xxhash64("text"), *rest)).alias("first")
    return sample.groupBy(end).agg(first).select(end, *[f"first.{c}" for c in rest])


def learn_stems(sample: DataFrame) -> list[list[str]]:
    """Beginnings of words, and short words, that mark toxic texts.

    ``sample`` has ``text``, its ``head`` and ``tail``, ``toxic`` and ``part``. Returns one
    list for each part, learned from the other parts, and last one learned from all.

    Copies of one toxic text would make all of its words look like insults, so
    of texts with the same beginning or end only one is looked at.
    """
    least, most = STEM_LETTERS
    different = cut_lineage(one_text_each(one_text_each(sample, "head"), "tail").select("text", "toxic", "part"))
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: w != "")
    stems = F.transform(
        words,
        lambda w: F.when(F.length(w) < least, F.array(F.concat(w, F.lit(" ")))).otherwise(
            F.transform(F.sequence(F.lit(least), F.greatest(F.lit(least), F.least(F.lit(most), F.length(w)))),
                        lambda n: F.substring(w, F.lit(1), n))
        ),
    )
    # The last group leaves no part out.
    groups = [F.col("part") != part for part in range(PARTS)] + [F.lit(True)]
    counts = [c for i, group in enumerate(groups)
              for c in (F.count_if(group & (F.col("toxic") == 1)).alias(f"toxic_{i}"), F.count_if(group).alias(f"texts_{i}"))]
    totals = different.agg(*counts).first()
    marks = []
    for i in range(len(groups)):
        toxic, clean = F.col(f"toxic_{i}"), F.col(f"texts_{i}") - F.col(f"toxic_{i}")
        n_toxic, n_clean = totals[f"toxic_{i}"], totals[f"texts_{i}"] - totals[f"toxic_{i}"]
        ratio = ((toxic + 0.5) / (n_toxic + 1)) / ((clean + 0.5) / (n_clean + 1))
        marks.append((toxic >= max(3, STEM_SHARE * n_toxic)) & (ratio >= STEM_RATIO))
    counted = different.select("toxic", "part", F.explode(F.array_distinct(F.flatten(stems))).alias("stem")).groupBy("stem").agg(*counts)
    marked = counted.select("stem", F.array(*marks).alias("marks")).where(F.exists("marks", lambda m: m)).collect()
    lists: list[list[str]] = []
    for i in range(len(groups)):
        kept: list[str] = []
        for stem in sorted((row.stem for row in marked if row.marks[i]), key=lambda stem: (len(stem), stem)):
            if not any(stem.startswith(shorter) for shorter in kept):
                kept.append(stem)
        lists.append(kept)
    return lists


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled texts, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a NULL in either
    and held-out documents are not used; of repeated labels the highest counts.
    Where only one class is left, the model gives every text that class's rate.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out(F.col("doc_id")))
    chosen = (
        usable.groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    text = F.coalesce("text", F.lit(""))
    head = F.substring(text, 1, 64)
    sample = cut_lineage(
        docs.select(
            "doc_id", text.alias("text"), head.alias("head"), F.substring(text, -64, 64).alias("tail"),
            F.pmod(F.xxhash64(head), F.lit(PARTS)).alias("part"),  # copies share a part
        )
        .join(F.broadcast(chosen), "doc_id")
        .drop("doc_id")
    )
    base_rate = sample.agg(F.avg("toxic")).first()[0] or 0.0
    if base_rate in (0.0, 1.0):
        return ToxicityModel([], base_rate)
    *stems_without, stems = learn_stems(sample)
    values = F.coalesce(*[F.when(F.col("part") == i, features(F.col("text"), known)) for i, known in enumerate(stems_without)])
    # A few numbers for each training text: one task reads them faster than many.
    rows_in = cut_lineage(sample.select("toxic", "part", values.alias("values"))).coalesce(1).select(
        "toxic", "part", array_to_vector("values").alias("features")
    )
    learner = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1)
    # The last model learns from every part; the others judge the part they leave out.
    taught = [rows_in.where(F.col("part") != part) for part in range(PARTS)] + [rows_in]
    # A fit is a long row of very short jobs that leaves most cores idle, so fits run side by side.
    with ThreadPool(FITS_AT_ONCE) as pool:
        fit = inheritable_thread_target(docs.sparkSession)(lambda rows: None if rows.isEmpty() else learner.fit(rows))
        *judges, trees = pool.map(fit, taught, chunksize=1)
    judged = [
        judge.transform(rows_in.where(F.col("part") == part)).select("toxic", vector_to_array("probability")[1].alias("raw"))
        for part, judge in enumerate(judges) if judge
    ]
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="raw").fit(cut_lineage(reduce(DataFrame.unionAll, judged)))
    return ToxicityModel(stems, base_rate, trees, calibration)


def add_score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: the chance from 0 to 1 that a text is toxic."""
    if model.trees is None:
        return docs.withColumn(name, F.lit(model.base_rate))
    own = {part: free_name(docs, f"toxicity_{part}") for part in ("features", "raw", "chance", "class", "level")}
    trees = (
        model.trees.copy().setFeaturesCol(own["features"]).setRawPredictionCol(own["raw"])
        .setProbabilityCol(own["chance"]).setPredictionCol(own["class"])
    )
    calibration = model.calibration.copy().setFeaturesCol(own["chance"]).setPredictionCol(own["level"])
    # Exploding one element gives a column that is computed once, however often
    # later expressions and filters use it.
    values = docs.withColumn(own["features"], F.explode(F.array(features(F.col("text"), model.stems))))
    judged = trees.transform(values.withColumn(own["features"], array_to_vector(own["features"])))
    judged = calibration.transform(judged.withColumn(own["chance"], vector_to_array(own["chance"])[1]))
    # Calibration has steps; a trace of the trees' own output keeps the order within a step.
    score = 0.999 * F.col(own["level"]) + 0.001 * F.col(own["chance"])
    return judged.withColumn(name, score).drop(*own.values())


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return add_score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` scored under 0.5, with all their columns.

    NULL and empty texts are scored like any other and repeated rows get equal
    scores; an empty table stays empty."""
    name = free_name(docs, "score")
    return add_score(docs, train(docs, labels), name).where(F.col(name) < 0.5).drop(name)
