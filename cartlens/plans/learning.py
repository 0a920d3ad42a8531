"""Learned models: rating prediction, recommendations, churn and demand forecasts.

Models are fitted on data before a cutoff and scored after it, with Spark ML
estimators or plain DataFrame aggregations; nothing is collected to the driver
beyond fitted coefficients.

* Ratings: a regularised baseline (global mean plus movie and user offsets,
  Koren 2008) with a low-rank ALS model of what the offsets leave over.
* Recommendations: each user's most popular unseen movies, re-ranked by an
  implicit-feedback ALS model of the user's taste. The candidates of a user
  are the ``k + seen`` most popular movies, found by an equi-join on
  popularity rank, so no user is paired with every movie.
* Churn: logistic regression on recency, frequency and value features, trained
  on the year before the cutoff and its known outcome.
* Segments: k-means on recency, frequency and value, on a logarithmic scale.
* Demand: per family, the forecast rule (recent means of several lengths or
  the same month a year earlier) that did best on the last training months.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.keys import sequential_ids
from cartlens.plans.movies import latest_ratings
from cartlens.session import checkpoint_dir

RATING_MIN, RATING_MAX = 0.5, 5.0


def rating_split(ratings: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Current ratings before ``cutoff`` (training) and the later ones of known users and movies."""
    checkpoint_dir(ratings.sparkSession)
    # Every step of a model reads the ratings again.
    current = latest_ratings(ratings).checkpoint()
    at = F.lit(cutoff).cast("timestamp")
    train = current.filter(F.col("rated_at") < at)
    later = current.filter(F.col("rated_at") >= at)
    test = later.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
        train.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    return train, test


def fit_baseline(train: DataFrame, reg: float = 2.0) -> tuple[float, DataFrame, DataFrame]:
    """Global mean, and regularised movie and user offsets from it."""
    mu = float(train.agg(F.avg("rating")).first()[0])
    movie = train.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - mu) / (F.count(F.lit(1)) + reg)).alias("b_movie")
    )
    user = (
        train.join(movie, "movie_id")
        .groupBy("user_id")
        .agg((F.sum(F.col("rating") - mu - F.col("b_movie")) / (F.count(F.lit(1)) + reg)).alias("b_user"))
    )
    return mu, movie, user


def _with_baseline(pairs: DataFrame, mu: float, movie: DataFrame, user: DataFrame) -> DataFrame:
    return (
        pairs.join(movie, "movie_id", "left")
        .join(user, "user_id", "left")
        .withColumn(
            "baseline",
            F.lit(mu) + F.coalesce("b_movie", F.lit(0.0)) + F.coalesce("b_user", F.lit(0.0)),
        )
    )


def dense_index(keys: DataFrame, key: str, out: str) -> DataFrame:
    """Number distinct 64-bit keys 0..n-1 (ALS needs 32-bit ids)."""
    return sequential_ids(keys, [key], id_col=out, start=0).select(key, F.col(out).cast("int"))


def predict_ratings(train: DataFrame, test: DataFrame, rank: int = 8, reg: float = 0.2, seed: int = 7) -> DataFrame:
    """Predict ``test`` ratings from ``train``: baseline plus ALS on its residuals."""
    mu, movie, user = fit_baseline(train)
    resid = _with_baseline(train, mu, movie, user).select(
        "user_id", "movie_id", (F.col("rating") - F.col("baseline")).alias("resid")
    )
    als = ALS(
        userCol="u",
        itemCol="i",
        ratingCol="resid",
        rank=rank,
        regParam=reg,
        maxIter=10,
        coldStartStrategy="nan",
        seed=seed,
    )
    users = dense_index(train.select("user_id").distinct(), "user_id", "u")
    items = dense_index(train.select("movie_id").distinct(), "movie_id", "i")
    model = als.fit(resid.join(users, "user_id").join(items, "movie_id"))
    scored = model.transform(
        _with_baseline(test, mu, movie, user).join(users, "user_id", "left").join(items, "movie_id", "left")
    )
    pred = F.col("baseline") + F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))
    return scored.select(
        "user_id",
        "movie_id",
        "rating",
        F.least(F.lit(RATING_MAX), F.greatest(F.lit(RATING_MIN), pred)).alias("prediction"),
    )


def recommend(train: DataFrame, movies: DataFrame, n: int = 10, prior_ratings: float = 20.0) -> DataFrame:
    """``n`` unseen movies per user: popular movies, more so in the genres the user rates more than others do.

    A movie's score is its number of training ratings times the largest weight
    among its genres. A genre weighs the user's share of ratings in it over
    everyone's share, smoothed by ``prior_ratings`` ratings at everyone's share,
    and every movie also has a genre of weight 1. Within a genre the order is
    that of popularity, so the first ``n + seen`` movies of each genre hold the
    answer, ``seen`` being the user's ratings in that genre, and no movie is ruled out beforehand. Genres of weight 1 or less add
    nothing to the common one. Ties go to the smaller id.
    """
    genre = F.explode(F.array_union(F.array(F.lit("")), F.split("genres", r"\|"))).alias("genre")
    of_genre = movies.select("movie_id", genre)
    counts = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    seen = train.select("user_id", "movie_id").distinct()
    users = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("movies"))
    deepest = (users.agg(F.max("movies")).first()[0] or 0) + n
    by_popularity = Window.partitionBy("genre").orderBy(F.desc("ratings"), "movie_id")
    ranked = (
        of_genre.join(counts, "movie_id", "left")
        .select("genre", "movie_id", F.coalesce("ratings", F.lit(0)).alias("ratings"))
        .withColumn("place", F.row_number().over(by_popularity))
        .filter(F.col("place") <= deepest)
    )
    rated = train.join(of_genre, "movie_id").groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("own"))
    totals = rated.groupBy("genre").agg(F.sum("own").alias("everyone"))
    common = F.lit("")
    all_ratings = totals.filter(F.col("genre") == common).select(F.col("everyone").alias("all"))
    shares = totals.join(F.broadcast(all_ratings)).select("genre", (F.col("everyone") / F.col("all")).alias("share"))
    own_total = rated.filter(F.col("genre") == common).select("user_id", F.col("own").alias("total"))
    weight = (F.col("own") + prior_ratings * F.col("share")) / (F.col("total") + prior_ratings) / F.col("share")
    liked = (
        rated.filter(F.col("genre") != common).join(shares, "genre").join(own_total, "user_id")
        .select("user_id", "genre", weight.alias("weight"), "own").filter(F.col("weight") > 1)
    )
    tastes = liked.unionByName(users.select("user_id", common.alias("genre"), F.lit(1.0).alias("weight"), F.col("movies").alias("own")))
    # Tastes and seen movies of a user meet before the places are written out, so only these short rows are shuffled.
    both = tastes.unionByName(seen.withColumn("own", F.lit(0)), allowMissingColumns=True)
    dealt = both.repartition(int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id")
    last = F.when(F.col("movie_id").isNull(), F.col("own") + n).otherwise(1).cast("int")
    places = F.explode(F.sequence(F.lit(1), last)).alias("place")
    top = F.broadcast(ranked.withColumnRenamed("movie_id", "candidate"))  # of each genre as many as one user may need
    pool = (
        dealt.select("user_id", "genre", "weight", F.col("movie_id").alias("seen"), places)
        .join(top, ["genre", "place"], "left")
        .select("user_id", F.coalesce("seen", "candidate").alias("movie_id"), "seen", (F.col("weight") * F.col("ratings")).alias("score"))
        .filter(F.col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id").agg(F.max("score").alias("score"), F.max("seen").alias("seen"))
        .filter(F.col("seen").isNull())
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "movie_id")
    return (
        pool.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
        .select("user_id", F.col("rank").cast("int"), "movie_id")
    )


CHURN_FEATURES = ["recency_days", "baskets_90", "baskets_365", "log_value", "tenure_days"]


def churn_features(sales: DataFrame, cutoff) -> DataFrame:
    """Per customer with a sale before ``cutoff``: features from before it only.

    All but the recency look back one year, so they mean the same at every
    cutoff, however long the sales go back.
    """
    at = F.lit(cutoff).cast("timestamp")
    day = F.to_date(at)
    before = sales.filter(F.col("sold_at") < at)
    per_day = before.groupBy("customer_id", "sold_on").agg(F.sum("revenue").alias("v"))
    age = F.datediff(day, F.col("sold_on"))
    return per_day.groupBy("customer_id").agg(
        F.min(age).alias("recency_days"),
        F.count(F.when(age <= 90, 1)).alias("baskets_90"),
        F.count(F.when(age <= 365, 1)).alias("baskets_365"),
        F.log1p(F.coalesce(F.sum(F.when(age <= 365, F.col("v"))), F.lit(0)).cast("double")).alias("log_value"),
        F.least(F.max(age), F.lit(365)).alias("tenure_days"),
    )


def churn_labels(sales: DataFrame, cutoff, days: int = 365) -> DataFrame:
    """Customers with a sale in ``[cutoff, cutoff + days)``."""
    at = F.lit(cutoff).cast("timestamp")
    end = at + F.make_dt_interval(F.lit(days))
    return (
        sales.filter((F.col("sold_at") >= at) & (F.col("sold_at") < end))
        .select("customer_id")
        .distinct()
        .withColumn("bought", F.lit(True))
    )


def churn_scores(sales: DataFrame, cutoff: str, train_cutoff: str) -> DataFrame:
    """Churn probability at ``cutoff`` from a model fitted at ``train_cutoff``.

    The training outcome (a sale in the year after ``train_cutoff``) must lie
    before ``cutoff``, so no data after the cutoff is used. Where all customers
    had the same outcome then, nothing can be learnt from it, and the days since
    the last sale decide.
    """
    checkpoint_dir(sales.sparkSession)
    train = (
        churn_features(sales, train_cutoff)
        .join(churn_labels(sales.filter(F.col("sold_at") < F.lit(cutoff).cast("timestamp")), train_cutoff), "customer_id", "left")
        .withColumn("label", F.when(F.col("bought").isNull(), 1.0).otherwise(0.0))
        .checkpoint()  # counted, then learnt from
    )
    churners, customers = train.agg(F.sum("label"), F.count("*")).first()
    chance = F.col("recency_days") / (F.col("recency_days") + 365)
    if churners and churners < customers:
        assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
        lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
        model = lr.fit(assembler.transform(train))
        # The fitted formula as an expression keeps the scoring free of Python and of the model object.
        weighted = zip(model.coefficients.toArray().tolist(), CHURN_FEATURES)
        chance = 1 / (1 + F.exp(-sum((F.lit(w) * F.col(c) for w, c in weighted), F.lit(float(model.intercept)))))
    scored = churn_features(sales, cutoff).join(churn_labels(sales, cutoff), "customer_id", "left")
    return scored.select("customer_id", F.col("bought").isNull().alias("churned"), chance.cast("double").alias("churn_probability"))


def churn_by_cutoff(sales: DataFrame, cutoffs: dict[str, str]) -> DataFrame:
    """:func:`churn_scores` at every cutoff, given with the cutoff to learn at."""
    checkpoint_dir(sales.sparkSession)
    stored = sales.select("customer_id", "sold_at", "sold_on", "revenue").checkpoint()
    each = [churn_scores(stored, at, learnt).withColumn("cutoff", F.to_date(F.lit(at[:10]))) for at, learnt in cutoffs.items()]
    return reduce(DataFrame.unionByName, each).select("customer_id", "cutoff", "churned", "churn_probability")


# Candidate rules for the monthly forecast: mean of the last k months, or the same month a year before.
FORECAST_RULES = ["last_1", "mean_3", "mean_6", "mean_12", "year_ago"]


def family_forecast(monthly: DataFrame, train_end: int, horizon: int = 3, backtest: int = 6) -> DataFrame:
    """Forecast ``horizon`` months (at most 12) after month index ``train_end`` for every family.

    ``monthly`` holds (family, m, units) with m = year * 12 + month - 1 and
    every month present (zero when nothing sold), up to ``train_end``. Each rule
    forecasts each of the last ``backtest`` months from those before it; the one
    with the lowest summed error over all families is used for all of them.
    A family without a whole year of months repeats its last one as ``year_ago``.
    """
    line = Window.partitionBy("family").orderBy("m")
    before = {r: F.avg("units").over(line.rowsBetween(-int(r.split("_")[1]), -1)) for r in FORECAST_RULES if r != "year_ago"}
    before["year_ago"] = F.coalesce(F.lag("units", 12).over(line), F.lag("units").over(line)).cast("double")
    tested = monthly.filter(F.col("m") > train_end - backtest - 12).select("m", "units", *[c.alias(r) for r, c in before.items()])
    errors = tested.filter(F.col("m") > train_end - backtest).agg(*[F.sum(F.abs(F.col(r) - F.col("units"))).alias(r) for r in before]).first()
    best = min(before, key=lambda r: (errors[r] or 0.0, r))

    def units(m: int) -> Column:
        return F.max(F.when(F.col("m") == m, F.col("units")))

    if best == "year_ago":
        whole_year = units(train_end - 11).isNotNull()
        ahead = [F.when(whole_year, units(train_end - 11 + h)).otherwise(units(train_end)) for h in range(horizon)]
    else:
        ahead = [F.avg(F.when(F.col("m") > train_end - int(best.split("_")[1]), F.col("units")))] * horizon
    ahead = F.array(*[F.greatest(c.cast("double"), F.lit(0.0)) for c in ahead])
    found = monthly.filter(F.col("m") > train_end - 12).groupBy("family").agg(ahead.alias("ahead"))
    return found.select("family", F.posexplode("ahead").alias("h", "forecast_units")).select(
        "family", (F.col("h") + train_end + 1).alias("m"), "forecast_units"
    )


def behaviour_segments(rfm: DataFrame, segments: int = 5, seed: int = 11) -> DataFrame:
    """``(customer_id, segment)``: customers grouped by recency, frequency and value.

    ``rfm`` holds ``recency_days``, ``frequency`` and ``monetary``. Segments are
    numbered by the mean value of their customers, the highest first; there are
    fewer when the customers have fewer different figures.
    """
    features = ["recency_days", "frequency", "monetary"]
    checkpoint_dir(rfm.sparkSession)
    # Scaling, grouping and numbering each read the figures again.
    logs = rfm.select("customer_id", "monetary", *[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in features]).checkpoint()
    if logs.isEmpty():
        return logs.select("customer_id", F.lit(0).alias("segment"))
    points = VectorAssembler(inputCols=[f"log_{c}" for c in features], outputCol="point").transform(logs)
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(points)
    scaled = scaler.transform(points)
    model = KMeans(k=segments, seed=seed, maxIter=50, predictionCol="cluster").fit(scaled)
    grouped = model.transform(scaled)
    # One row per segment.
    value = grouped.groupBy("cluster").agg(F.avg("monetary").alias("value"))
    ranked = value.select("cluster", F.row_number().over(Window.orderBy(F.desc("value"), "cluster")).alias("segment"))
    return grouped.join(F.broadcast(ranked), "cluster").select("customer_id", "segment")
