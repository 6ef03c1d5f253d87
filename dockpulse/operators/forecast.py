"""Two-minute-ahead models of station availability, trained only on readings before a cutoff.

Features are read off each station's per-second grid of carried-forward
readings: the current available bikes, the value one and five minutes
earlier, and the mean over the last minute.  Training rows are taken at
regular anchor seconds before the cutoff whose label (the value two minutes
later) is also before the cutoff; the model then scores every station at
the cutoff.  Models are Spark ML pipelines saved with their feature
assembly, so the feature definition travels with the model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.functions.timecols import second_start
from dockpulse.session import checkpoint_root

FEATURES = [
    "bikes_now", "bikes_1m_ago", "bikes_5m_ago", "bikes_mean_1m", "bikes_min_1m", "empty_now", "empty_share_1m",
    "docks_now", "secs_since_report", "fill_now", "empty_share_all", "outage_share_all",
]


def second_grid(readings: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per station and whole second up to the cutoff, the latest reading before the end of the second.

    A second's reading is repeated until the station's next one, so the readings are
    computed once and not joined with a list of seconds.
    """
    before = readings.filter(F.col("publish_time") < F.lit(cutoff))
    per_sec = before.groupBy("station_id", second_start("publish_time").alias("second")).agg(
        F.max(F.struct("publish_time", "message_id", "available_bikes", "available_docks")).alias("_b")
    )
    one = F.expr("INTERVAL 1 SECOND")
    following = F.lead("second").over(Window.partitionBy("station_id").orderBy("second"))
    held = per_sec.select("station_id", "second", "_b", (F.coalesce(following, F.lit(cutoff)) - one).alias("_until"))
    return held.select("station_id", F.explode(F.sequence("second", "_until", one)).alias("second"), F.col("_b").alias("_r"))


def features(grid: DataFrame) -> DataFrame:
    """Feature columns for every station and second of the grid."""
    w = Window.partitionBy("station_id").orderBy("second")
    w60 = w.rowsBetween(-59, 0)
    w_all = w.rowsBetween(Window.unboundedPreceding, 0)
    g = grid.select(
        "station_id",
        "second",
        F.col("_r.available_bikes").cast("double").alias("bikes_now"),
        F.col("_r.available_docks").cast("double").alias("docks_now"),
        ((F.unix_micros("second") - F.unix_micros("_r.publish_time")) / 1e6).alias("secs_since_report"),
    )
    g = g.select(
        "*",
        F.lag("bikes_now", 60).over(w).alias("_b60"),
        F.lag("bikes_now", 300).over(w).alias("_b300"),
        F.avg("bikes_now").over(w60).alias("bikes_mean_1m"),
        F.min("bikes_now").over(w60).alias("bikes_min_1m"),
        F.avg((F.col("bikes_now") <= 0).cast("double")).over(w60).alias("empty_share_1m"),
        F.avg((F.col("bikes_now") <= 0).cast("double")).over(w_all).alias("empty_share_all"),
        F.avg(((F.col("bikes_now") <= 0) & (F.col("docks_now") <= 0)).cast("double")).over(w_all).alias("outage_share_all"),
        F.lead("bikes_now", 120).over(w).alias("label_bikes"),
    )
    return g.select(
        "station_id", "second", "bikes_now", "docks_now", "secs_since_report", "bikes_mean_1m", "bikes_min_1m",
        "empty_share_1m", (F.col("bikes_now") <= 0).cast("double").alias("empty_now"), "empty_share_all", "outage_share_all",
        F.coalesce(F.try_divide(F.col("bikes_now"), F.col("bikes_now") + F.col("docks_now")), F.lit(0.0)).alias("fill_now"),
        F.coalesce("_b60", "bikes_now").alias("bikes_1m_ago"),
        F.coalesce("_b300", "_b60", "bikes_now").alias("bikes_5m_ago"),
        "label_bikes",
    )


def _trains(anchor_every_seconds: int = 10) -> Column:
    anchors = (F.unix_seconds("second") % anchor_every_seconds) == 0
    return anchors & F.col("label_bikes").isNotNull() & F.col("bikes_now").isNotNull()


def _scores(cutoff: dt.datetime) -> Column:
    return (F.col("second") == F.lit(cutoff) - F.expr("INTERVAL 1 SECOND")) & F.col("bikes_now").isNotNull()


def training_rows(feats: DataFrame, anchor_every_seconds: int = 10) -> DataFrame:
    return feats.filter(_trains(anchor_every_seconds))


def scoring_rows(feats: DataFrame, cutoff: dt.datetime) -> DataFrame:
    return feats.filter(_scores(cutoff))


def model_rows(readings: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Features of the seconds that a model is trained on or scores, computed once and kept."""
    checkpoint_root(readings.sparkSession)
    return features(second_grid(readings, cutoff)).filter(_trains() | _scores(cutoff)).checkpoint(eager=True)


def fit_forecast(train: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="label_bikes", regParam=0.01, elasticNetParam=0.0)
    return Pipeline(stages=[assembler, reg]).fit(train)


def fit_empty_risk(train: DataFrame):
    labelled = train.withColumn("label_empty", (F.col("label_bikes") <= 0).cast("double"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    clf = GBTClassifier(featuresCol="features", labelCol="label_empty", maxIter=40, maxDepth=4, seed=7)
    return Pipeline(stages=[assembler, clf]).fit(labelled)


def forecast_available_bikes(readings: DataFrame, cutoff: dt.datetime, model_path: str | None = None) -> DataFrame:
    feats = model_rows(readings, cutoff)
    model = fit_forecast(training_rows(feats))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(scoring_rows(feats, cutoff))
    return scored.select("station_id", F.col("prediction").alias("predicted_available_bikes"))


def empty_risk(readings: DataFrame, cutoff: dt.datetime, model_path: str | None = None) -> DataFrame:
    feats = model_rows(readings, cutoff)
    model = fit_empty_risk(training_rows(feats))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(scoring_rows(feats, cutoff))
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select("station_id", p.alias("p_empty"))
