"""Reports whose answer is approximate, iterative or learned, checked
against brute force on the small tables."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from contrail.operators import analytics
from contrail.operators.risk import delay_risk_model
from contrail.plans.layers import load_silver
from contrail.sources import tables
from tests.conftest import scale_dir


def test_percentiles_within_rank_tolerance(spark):
    silver = load_silver(spark, scale_dir("sf0.01")).cache()
    got = {(r.flight_year, r.origin_code): r for r in analytics.delay_percentiles_airport(silver).collect()}
    values = defaultdict(list)
    for r in silver.where(~F.col("is_cancelled") & F.col("DepDelayMinutes").isNotNull()).select(
        "flight_year", "origin_code", "DepDelayMinutes"
    ).collect():
        values[(r[0], r[1])].append(r[2])
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].measured == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = math.floor(0.01 * n)
            allowed = set(vals[max(0, target - 1 - slack): min(n, target + slack)])
            assert getattr(got[key], col) in allowed, (key, q)
    silver.unpersist()


def test_approximate_distinct_within_five_percent(spark):
    silver = load_silver(spark, scale_dir("sf0.01"))
    approx = {(r.flight_year, r.airline_code): r.tails for r in analytics.approx_distinct_tails(silver).collect()}
    exact = {
        (r.flight_year, r.airline_code): r.n
        for r in silver.groupBy("flight_year", "airline_code").agg(F.count_distinct("Tail_Number").alias("n")).collect()
    }
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, k


def test_risk_model_beats_threshold(spark):
    row = delay_risk_model(tables.flight_records(spark, scale_dir("sf0.01"))).first()
    assert row.train_rows > 0 and row.test_rows > 0
    assert row.test_auc >= 0.56
