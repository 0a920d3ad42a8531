"""Learned models meet their quality bars on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import frames
from cartlens import jobs
from cartlens.plans import learning as ML


def _auc(labels, scores) -> float:
    y = np.asarray(labels, bool)
    r = pd.Series(np.asarray(scores, float)).rank().to_numpy()
    pos, neg = y.sum(), len(y) - y.sum()
    return (r[y].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.fixture(scope="module")
def folder():
    return frames.data_dir("sf0.01")


def test_rating_model_beats_the_mean(spark, folder):
    train, _ = ML.rating_split(jobs.read_feed(spark, folder, "ratings"), jobs.RATING_CUTOFF)
    pred = jobs.movie_rating_model(spark, folder).toPandas()
    assert pred.prediction.between(0.5, 5.0).all()
    mu = train.agg(F.avg("rating")).first()[0]
    rmse = np.sqrt(((pred.rating - pred.prediction) ** 2).mean())
    base = np.sqrt(((pred.rating - mu) ** 2).mean())
    assert rmse <= 0.9 * base


def test_recommendations_are_unseen_and_hit_liked_movies(spark, folder):
    train, test = ML.rating_split(jobs.read_feed(spark, folder, "ratings"), jobs.RATING_CUTOFF)
    recs = jobs.movie_recommendations(spark, folder).toPandas()
    seen = train.select("user_id", "movie_id").toPandas()
    assert recs.merge(seen, on=["user_id", "movie_id"]).empty
    assert (recs.groupby("user_id").size() == 10).all()
    assert recs.user_id.nunique() == seen.user_id.nunique()
    liked = test.filter("rating >= 4").select("user_id", "movie_id").toPandas()
    hits = len(liked.merge(recs, on=["user_id", "movie_id"])) / max(1, len(liked))
    # Baseline: the ten most-rated unseen movies (ties by id).
    counts = seen.groupby("movie_id").size().rename("n").reset_index().sort_values(["n", "movie_id"], ascending=[False, True])
    order = counts.movie_id.tolist()
    seen_by = seen.groupby("user_id").movie_id.apply(set).to_dict()
    base = {u: [m for m in order if m not in s][:10] for u, s in seen_by.items()}
    base_hits = sum(1 for u, m in liked.itertuples(index=False) if m in base.get(u, [])) / max(1, len(liked))
    assert hits >= 0.8 * base_hits


def test_churn_probability_ranks_at_least_like_recency(spark, folder):
    out = jobs.customer_churn_model(spark, folder).toPandas()
    assert out.churn_probability.between(0, 1).all()
    assert sorted(map(str, out.cutoff.unique())) == [f"{y}-01-01" for y in range(2021, 2025)]
    # Pairs of a lost and a kept customer of the same cutoff, over all cutoffs.
    pairs = model = recency = 0
    for at in jobs.CHURN_CUTOFFS:
        features = ML.churn_features(jobs._sales(spark, folder), at).toPandas()
        m = out[out.cutoff.astype(str) == at[:10]].merge(features, on="customer_id", how="outer")
        assert m.churned.notna().all() and m.recency_days.notna().all()
        lost = m.churned.astype(bool)
        n = int(lost.sum() * (~lost).sum())
        if n:
            pairs, model, recency = pairs + n, model + n * _auc(lost, m.churn_probability), recency + n * _auc(lost, m.recency_days)
    assert pairs and model >= recency - 0.02 * pairs


def test_demand_forecast_beats_carrying_the_last_month(spark, folder):
    fc = jobs.family_demand_forecast(spark, folder).toPandas()
    assert (fc.forecast_units >= 0).all()
    sept = (
        jobs._sales(spark, folder)
        .filter("family IS NOT NULL AND sold_on >= '2024-09-01' AND sold_on < '2024-10-01'")
        .groupBy("family").agg(F.sum("quantity").alias("sep")).toPandas()
    )
    m = fc.merge(sept, on="family", how="left").fillna({"sep": 0})
    err = (m.actual_units - m.forecast_units).abs().sum()
    naive = (m.actual_units - m.sep).abs().sum()
    assert err <= 1.25 * naive


def test_churn_model_on_made_up_sales(spark):
    # Made-up sales: steady buyers keep buying after the cutoff, fading buyers stop.
    import datetime as dt
    import random

    rng = random.Random(11)
    rows = []
    cart = 1
    for cust in range(1, 201):
        fading = cust % 3 == 0
        start = dt.date(2021, 1, 1)
        last = dt.date(2023, 3, 1) if fading and cust % 2 else (dt.date(2022, 6, 1) if fading else dt.date(2024, 12, 1))
        day = start
        while day < last:
            rows.append((cart, cust, 1, dt.datetime.combine(day, dt.time(12)), day, 100))
            cart += 1
            day += dt.timedelta(days=rng.randint(10, 60))
    sales = spark.createDataFrame(rows, "cart_id long, customer_id long, quantity int, sold_at timestamp, sold_on date, revenue int")
    sales = sales.withColumn("revenue", sales.revenue.cast("decimal(38,2)"))
    out = ML.churn_scores(sales, "2024-01-01 00:00:00", "2023-01-01 00:00:00").toPandas()
    feats = ML.churn_features(sales, "2024-01-01 00:00:00").toPandas()
    m = out.merge(feats, on="customer_id")
    assert m.churned.nunique() == 2
    assert _auc(m.churned, m.churn_probability) >= _auc(m.churned, m.recency_days) - 0.02


def test_behaviour_segments_are_tight_and_ordered_by_value(spark, folder):
    rfm = jobs.customer_rfm(spark, folder).toPandas()
    found = jobs.customer_behaviour_segments(spark, folder).toPandas().merge(rfm, on="customer_id")
    assert len(found) == len(rfm) and set(found.segment) == {1, 2, 3, 4, 5}
    assert found.groupby("segment").monetary.apply(lambda m: m.astype(float).mean()).is_monotonic_decreasing
    x = np.log1p(found[["recency_days", "frequency", "monetary"]].astype(float))
    x = (x - x.mean()) / x.std(ddof=0)

    def spread(groups):
        return ((x - x.groupby(groups).transform("mean")) ** 2).to_numpy().sum()

    rank = found.assign(m=found.monetary.astype(float)).sort_values(["m", "customer_id"]).index
    by_value = pd.Series(np.arange(len(found)) * 5 // len(found), index=rank).sort_index().to_numpy()
    assert spread(found.segment.to_numpy()) <= 0.75 * spread(by_value)
    assert (found.groupby(["recency_days", "frequency", "monetary"]).segment.nunique() == 1).all()


def test_behaviour_segments_of_few_and_no_customers(spark):
    schema = "customer_id BIGINT, recency_days INT, frequency BIGINT, monetary DECIMAL(38,2)"
    rows = spark.createDataFrame([(1, 3, 2, 10), (2, 3, 2, 10), (3, 90, 1, 500)], "customer_id BIGINT, r INT, f INT, m INT")
    rows = rows.selectExpr("customer_id", "r AS recency_days", "f AS frequency", "CAST(m AS DECIMAL(38,2)) AS monetary")
    assert {r.customer_id: r.segment for r in ML.behaviour_segments(rows).collect()} == {1: 2, 2: 2, 3: 1}
    assert ML.behaviour_segments(spark.createDataFrame([], schema)).collect() == []


def test_segments_read_the_figures_once(spark):
    # Made-up customers in two groups.
    read = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(x):
        read.add(1)
        return x

    rfm = spark.range(40).repartition(2).select(
        F.col("id").alias("customer_id"), counted("id").alias("recency_days"), (F.col("id") % 2 * 90 + 1).alias("frequency"), F.col("id").alias("monetary")
    )
    assert ML.behaviour_segments(rfm, segments=2).count() == 40
    assert read.value == 40


@pytest.mark.parametrize("kind, best", [("level", "mean_12"), ("yearly", "year_ago"), ("steps", "last_1")])
def test_forecasts_follow_the_best_rule_without_a_task_per_family(spark, kind, best):
    # Made-up series: noise around a level, the same every year, and a level that changed.
    make = {"level": lambda m: 10 + 6 * (-1) ** m, "yearly": lambda m: m % 12 * 10, "steps": lambda m: 5 if m < 96 else 5 * m}[kind]
    series = {"a": [make(m) for m in range(70, 100)], "b": [make(m) for m in range(92, 100)], "c": [7]}
    rows = [(f, 100 - len(u) + i, x) for f, u in series.items() for i, x in enumerate(u)]
    found = ML.family_forecast(spark.createDataFrame(rows, "family STRING, m INT, units BIGINT"), 99)

    def rule(past, name, h=0):
        if name == "year_ago":
            return past[h - 12] if len(past) >= 12 else past[-1]
        return np.mean(past[-int(name.split("_")[1]):])

    errors = {r: sum(abs(rule(u[:i], r) - u[i]) for u in series.values() for i in range(max(len(u) - 6, 1), len(u))) for r in ML.FORECAST_RULES}
    least = min(errors, key=lambda r: (round(errors[r], 6), r))
    assert least == best or kind == "level"
    want = {(f, 100 + h): pytest.approx(rule(u, least, h)) for f, u in series.items() for h in range(3)}
    assert {(r.family, r.m): r.forecast_units for r in found.collect()} == want
    assert "Pandas" not in found._jdf.queryExecution().toString()
