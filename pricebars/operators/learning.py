"""Models over the bars and the request log, trained with Spark ML.

Both jobs build features with DataFrame windows and aggregations and fit a
distributed estimator (logistic regression, k-means), so they scale with the
tables like every other job. Feature tables are written once under the
checkpoint folder, since fitting reads them several times.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebars.operators import indicators as ind
from pricebars.operators import requests as rq
from pricebars.session import materialize

DIRECTION_FEATURES = ["rsi_14", "macd_histogram", "close_vs_sma_20", "sma_20_vs_sma_50", "band_position",
                      "ret_1"]
CLIENT_FEATURES = ["log_requests", "log_peak_per_minute", "log_mean_per_active_minute", "junk_share",
                   "watchlist_share", "preflight_share", "agents"]


def direction_features(prices: DataFrame) -> DataFrame:
    """One row per non-NULL daily close with indicator features and the label
    ``rises``: whether the symbol's next close is higher."""
    x = ind.indicator_frame(prices).where(F.col("close").isNotNull())
    w = Window.partitionBy("symbol").orderBy("date")
    c = F.col("close")
    width = F.col("bb_upper") - F.col("bb_lower")
    x = (x.withColumn("next_close", F.lead("close").over(w))
          .withColumn("prev_close", F.lag("close").over(w)))
    x = x.select(
        "symbol", "date", "rsi_14", "macd_histogram",
        F.when(F.col("sma_20") != 0, c / F.col("sma_20") - 1).alias("close_vs_sma_20"),
        F.when(F.col("sma_50") != 0, F.col("sma_20") / F.col("sma_50") - 1).alias("sma_20_vs_sma_50"),
        F.when(width > 0, (c - F.col("bb_lower")) / width).otherwise(F.lit(0.5)).alias("band_position"),
        F.when(F.col("prev_close") > 0, c / F.col("prev_close") - 1).alias("ret_1"),
        F.when(F.col("next_close").isNotNull(), (F.col("next_close") > c).cast("double")).alias("rises"))
    return x.dropna(subset=DIRECTION_FEATURES + ["rises"])


def learn_next_day_direction(prices: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Fit a logistic regression on the earlier dates and predict the later ones.

    The split is by date (the last ``holdout`` share of dates is held out), so
    the model never sees the period it is scored on. Returns the held-out rows
    with the label, the predicted probability of a rise and the prediction. The
    fitted model (six weights) is applied as a column expression.
    """
    # Fitting passes over the features several times; they are written once so
    # the indicators are not recomputed for each pass.
    dated = materialize(direction_features(prices).withColumn("_d", F.unix_date("date")), "direction-features")
    cut = dated.approxQuantile("_d", [1 - holdout], 0.001)[0]
    train = dated.where(F.col("_d") <= cut)
    test = dated.where(F.col("_d") > cut)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="rises", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    z = _standardized(model.stages[1], DIRECTION_FEATURES)
    lr = model.stages[2]
    margin = F.lit(float(lr.intercept))
    for w, col in zip(lr.coefficients.toArray(), z):
        margin = margin + F.lit(float(w)) * col
    p_rise = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return test.select("symbol", "date", F.col("rises").cast("int").alias("rises"), p_rise.alias("p_rise"),
                       (p_rise > 0.5).cast("int").alias("predicted"))


def _standardized(scaler, names: list[str]) -> list:
    """The scaler's transform as column expressions (a zero deviation maps to 0)."""
    mean, std = scaler.mean.toArray(), scaler.std.toArray()
    return [(F.col(n) - F.lit(float(m))) / F.lit(float(sd)) if sd > 0 else F.lit(0.0)
            for n, m, sd in zip(names, mean, std)]


def client_features(requests: DataFrame) -> DataFrame:
    """Per client: volume, peak and mean requests per active minute, and the
    shares of junk routes, watchlist calls and CORS preflights."""
    x = rq.with_route(rq.with_client(rq.unique_requests(requests)))
    per_minute = (x.groupBy("client", F.date_trunc("minute", "ts").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n")))
    rate = per_minute.groupBy("client").agg(F.max("n").alias("peak"), F.avg("n").alias("mean_active"))
    rt = F.col("route")
    mix = x.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg((rt == "other").cast("double")).alias("junk_share"),
        F.avg(rt.startswith("watchlist").cast("double")).alias("watchlist_share"),
        F.avg((F.col("method") == "OPTIONS").cast("double")).alias("preflight_share"),
        F.approx_count_distinct("user_agent").cast("double").alias("agents"))
    out = mix.join(rate, "client")
    return out.select("client", "requests", "peak", "mean_active",
                      F.log1p("requests").alias("log_requests"), F.log1p("peak").alias("log_peak_per_minute"),
                      F.log1p("mean_active").alias("log_mean_per_active_minute"),
                      "junk_share", "watchlist_share", "preflight_share", "agents")


def cluster_clients_by_behaviour(requests: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Group clients by standardized behaviour features with k-means. The largest
    cluster is taken for ordinary traffic; clusters whose mean peak rate is more than
    double that, and beyond three of its standard deviations, are labelled 'bot-like'."""
    # One row per client, written once: the fit and the scoring read it several
    # times, and each read would otherwise aggregate the whole log again.
    feats = materialize(client_features(requests), "client-features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CLIENT_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(feats)
    # Score with plain expressions over the k fitted centres: the nearest one wins.
    z = _standardized(model.stages[1], CLIENT_FEATURES)
    dists = []
    for centre in model.stages[2].clusterCenters():
        d = F.lit(0.0)
        for c, col in zip(centre, z):
            d = d + (col - F.lit(float(c))) * (col - F.lit(float(c)))
        dists.append(d)
    arr = F.array(*dists)
    scored = feats.withColumn("cluster", F.array_position(arr, F.array_min(arr)) - 1)
    # One row per cluster (k rows): comparing them in one task is bounded by k.
    peak = F.col("log_peak_per_minute")
    clusters = scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("_n"), F.avg(peak).alias("_peak"), F.stddev_pop(peak).alias("_spread"))
    largest = Window.orderBy(F.col("_n").desc(), "_peak", "cluster").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    usual, spread = F.first("_peak").over(largest), F.first("_spread").over(largest)
    far = F.col("_peak") > usual + F.greatest(3 * spread, F.log(F.lit(2.0)))
    labelled = scored.join(F.broadcast(clusters.select("cluster", far.alias("_far"))), "cluster")
    label = F.when(F.col("_far"), F.lit("bot-like")).otherwise(F.lit("regular"))
    return labelled.select("client", "requests", F.col("peak").alias("peak_per_minute"),
                           F.col("mean_active").alias("mean_per_active_minute"), "junk_share",
                           "watchlist_share", F.col("cluster").cast("int").alias("cluster"),
                           label.alias("behaviour"))
