"""Chance that a flight arrives 15+ minutes late, from facts known before
departure.

Each categorical fact (carrier, scheduled hours, month, weekday, distance
band, and carrier by hour and by month) is encoded as the smoothed late
rate seen in the training period, computed out of fold so the model never
sees an encoding built from the row's own label; a logistic regression then
weighs the encodings. Airport and route keys were tried and added nothing
on held-out months.
Encodings are small aggregates joined back by key, the regression is
Spark ML's distributed optimiser, and the score is the area under the ROC
curve on flights after the cut-off date, so no future information leaks
into training.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.expressions import parse_iso_date
from contrail.session import MAX_BROADCAST_ROWS

# Prior weight, in flights, given to the overall late rate when smoothing.
SMOOTHING = 50.0

FEATURE_KEYS: dict[str, list[str]] = {
    "carrier": ["carrier"],
    "dep_hour": ["dep_hour"],
    "arr_hour": ["arr_hour"],
    "month": ["month"],
    "weekday": ["weekday"],
    "distance_band": ["distance_band"],
    "carrier_dep_hour": ["carrier", "dep_hour"],
    "carrier_month": ["carrier", "month"],
}


def labelled_flights(raw: DataFrame) -> DataFrame:
    """Rows with a known 15-minute arrival label and a valid date, with the
    pre-departure facts the model may use."""
    d = parse_iso_date("FlightDate")
    return raw.where(F.col("ArrDel15").isNotNull() & d.isNotNull()).select(
        d.alias("flight_date"),
        F.col("ArrDel15").cast("double").alias("label"),
        F.coalesce(F.col("Reporting_Airline"), F.lit("?")).alias("carrier"),
        F.coalesce(F.col("Origin"), F.lit("?")).alias("origin"),
        F.coalesce(F.col("Dest"), F.lit("?")).alias("dest"),
        F.coalesce((F.col("CRSDepTime") / 100).cast("int") % 24, F.lit(-1)).alias("dep_hour"),
        F.coalesce((F.col("CRSArrTime") / 100).cast("int") % 24, F.lit(-1)).alias("arr_hour"),
        F.coalesce(F.col("Month"), F.month(d)).alias("month"),
        F.coalesce(F.col("DayOfWeek"), F.lit(0)).alias("weekday"),
        F.coalesce(F.floor(F.col("Distance") / 250).cast("int"), F.lit(-1)).alias("distance_band"),
    )


FOLDS = 5


def _rate(total: str, count: str, prior: float):
    return (F.col(total) + F.lit(SMOOTHING * prior)) / (F.col(count) + F.lit(SMOOTHING))


def _logit(c):
    return F.log(c / (1 - c))


def _encodings(train: DataFrame, prior: float) -> tuple[dict[str, tuple[DataFrame, DataFrame]], bool]:
    """Per feature: smoothed late rate per key over all training rows
    (``full``) and, per fold, over the other folds only (``oof``), so the
    model is fitted on encodings that did not see the row's own label.

    Every feature's per-fold counts come from one grouping-sets aggregate,
    so the training rows are read once whatever the number of features.
    Every encoding is a slice of that aggregate, so one count of it bounds
    them all; the flag returned says whether they may be broadcast.
    """
    columns = sorted({k for keys in FEATURE_KEYS.values() for k in keys}) + ["fold"]
    sets = [[*keys, "fold"] for keys in FEATURE_KEYS.values()]
    stats = (
        train.groupingSets(sets, *columns)
        .agg(F.sum("label").alias("s"), F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
        .cache()
    )
    out = {}
    for name, keys in FEATURE_KEYS.items():
        in_set = set(keys) | {"fold"}
        gid = sum(1 << (len(columns) - 1 - i) for i, c in enumerate(columns) if c not in in_set)
        per_fold = stats.where(F.col("gid") == gid).select(*keys, "fold", "s", "n")
        totals = per_fold.groupBy(*keys).agg(F.sum("s").alias("ts"), F.sum("n").alias("tn"))
        oof = per_fold.join(totals, keys).select(
            *keys,
            "fold",
            ((F.col("ts") - F.col("s") + F.lit(SMOOTHING * prior)) / (F.col("tn") - F.col("n") + F.lit(SMOOTHING))).alias(f"te_{name}"),
        )
        full = totals.select(*keys, _rate("ts", "tn", prior).alias(f"te_{name}"))
        out[name] = (oof, full)
    return out, stats.count() <= MAX_BROADCAST_ROWS


def _encode(
    df: DataFrame, encodings: dict[str, tuple[DataFrame, DataFrame]], prior: float, in_sample: bool, small: bool
) -> DataFrame:
    """Join each encoding onto the flights. Encodings have one row per key
    (and fold); when their checked size allows, they are broadcast and the
    flights never shuffle."""
    out = df
    for name, keys in FEATURE_KEYS.items():
        oof, full = encodings[name]
        side = oof if in_sample else full
        side = F.broadcast(side) if small else side
        out = out.join(side, [*keys, "fold"] if in_sample else keys, "left")
    return out.select(
        "label",
        *[_logit(F.coalesce(F.col(f"te_{n}"), F.lit(prior))).alias(f"x_{n}") for n in FEATURE_KEYS],
    )


def delay_risk_model(raw: DataFrame, cutoff: _dt.date | str = "2022-07-01", max_iter: int = 20) -> DataFrame:
    """Fit on flights before ``cutoff``, score flights on or after it; one
    row with the training and test counts and the test AUC."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler

    flights = labelled_flights(raw)
    cut = F.lit(cutoff).cast("date")
    train = flights.where(F.col("flight_date") < cut).withColumn(
        "fold", F.pmod(F.xxhash64(*flights.columns), F.lit(FOLDS))
    )
    test = flights.where(F.col("flight_date") >= cut)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("p")).first()
    test_rows = test.count()
    prior = min(max(float(stats["p"] or 0.5), 1e-6), 1 - 1e-6)
    enc, small = _encodings(train, prior)
    assembler = VectorAssembler(inputCols=[f"x_{n}" for n in FEATURE_KEYS], outputCol="features")
    # The fit makes several passes over its input; keep the narrow feature
    # table (label and eight numbers per flight) instead of recomputing its
    # joins each pass. It spills to disk when memory is short and is rebuilt
    # from lineage if an executor is lost.
    train_x = (
        assembler.transform(_encode(train, enc, prior, in_sample=True, small=small))
        .select("label", "features")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    test_x = assembler.transform(_encode(test.withColumn("fold", F.lit(-1)), enc, prior, in_sample=False, small=small))
    try:
        model = LogisticRegression(maxIter=max_iter, regParam=0.001).fit(train_x)
    finally:
        train_x.unpersist()
    auc = None
    if test_rows:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability", metricName="areaUnderROC").evaluate(
            model.transform(test_x)
        )
    spark = raw.sparkSession
    return spark.createDataFrame(
        [(int(stats["n"]), int(test_rows), auc)], "train_rows bigint, test_rows bigint, test_auc double"
    )
