"""Trip duration model: gradient-boosted trees on log duration, trained with Spark ML.

Features come from pickup time, place, both distances, vendor and passengers;
the duration and dropoff time are never used. Missing or non-finite inputs
become a sentinel value plus a missing flag, so every row gets a prediction.
The model predicts log(1 + seconds), so its squared error is the squared log
error that measures the fit.
"""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.distance import is_finite
from tripyard.functions.time import day_of_week, pickup_hour
from tripyard.operators.enrich import with_distances
from tripyard.schema import COORDINATE_COLUMNS

SENTINEL = -999.0
MAX_DURATION = 86_399
_NUMERIC = [
    "haversine_distance",
    "manhattan_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]


def duration_features(trips: DataFrame) -> DataFrame:
    """Trips plus the model's feature columns (prefixed f_)."""
    t = with_distances(trips)
    feats = {}
    for c in _NUMERIC:
        ok = is_finite(c)
        feats[f"f_{c}"] = F.when(ok, F.col(c)).otherwise(F.lit(SENTINEL))
        feats[f"f_{c}_missing"] = F.when(ok, 0.0).otherwise(1.0)
    feats["f_hour"] = F.coalesce(pickup_hour().cast("double"), F.lit(SENTINEL))
    feats["f_weekday"] = F.coalesce(day_of_week().cast("double"), F.lit(SENTINEL))
    feats["f_minute_of_day"] = F.coalesce(
        (F.hour("pickup_datetime") * 60 + F.minute("pickup_datetime")).cast("double"), F.lit(SENTINEL)
    )
    feats["f_vendor"] = F.coalesce(F.col("vendor_id").cast("double"), F.lit(SENTINEL))
    feats["f_passengers"] = F.coalesce(F.col("passenger_count").cast("double"), F.lit(SENTINEL))
    feats["f_stored"] = F.when(F.upper(F.trim("store_and_fwd_flag")) == "Y", 1.0).otherwise(0.0)
    return t.withColumns(feats)


def feature_names(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("f_")]


def split_by_date(trips: DataFrame, cutoff: dt.date) -> tuple[DataFrame, DataFrame]:
    """(training rows before the cut-off with a usable duration, test rows on or after it)."""
    ts = F.col("pickup_datetime")
    start = F.lit(f"{cutoff} 00:00:00").cast("timestamp_ntz")
    d = F.col("trip_duration")
    train = trips.where((ts < start) & d.between(1, MAX_DURATION))
    test = trips.where(ts >= start)
    return train, test


def in_even_parts(trips: DataFrame, rows: int = 200_000) -> DataFrame:
    """The trips spread over parts of at most about `rows` each, however few files they come from.

    Training keeps its rows in memory, where a trip takes far more room than in its file.
    """
    return trips.repartition(max(trips.sparkSession.sparkContext.defaultParallelism, -(-trips.count() // rows)))


def fit_duration_model(train: DataFrame, max_iter: int = 10, max_depth: int = 5, seed: int = 7) -> PipelineModel:
    """Fit the feature assembly and boosted trees on training trips."""
    inputs = ["vendor_id", "pickup_datetime", "passenger_count", *COORDINATE_COLUMNS, "store_and_fwd_flag", "trip_duration"]
    f = duration_features(in_even_parts(train.select(inputs))).withColumn("label", F.log1p(F.col("trip_duration").cast("double")))
    assembler = VectorAssembler(inputCols=feature_names(f), outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(f)


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """trip_id, upload_id and a positive predicted duration in seconds for every row."""
    scored = model.transform(duration_features(trips))
    seconds = F.greatest(F.expm1(F.col("prediction")), F.lit(1.0))
    return scored.select("trip_id", "upload_id", seconds.alias("predicted_duration"))


def trip_duration_model(
    trips: DataFrame, model_path: str, cutoff: dt.date = dt.date(2025, 6, 1)
) -> DataFrame:
    """Train on trips before `cutoff`, store the model at `model_path`, predict the rest."""
    train, test = split_by_date(trips, cutoff)
    model = fit_duration_model(train)
    model.write().overwrite().save(model_path)
    return predict_durations(PipelineModel.load(model_path), test)


def rmsle(predictions: DataFrame, actual: DataFrame) -> float:
    """Root mean squared log error of predictions joined to actual durations (usable ones only)."""
    j = predictions.join(actual, ["trip_id", "upload_id"])
    j = j.where(F.col("trip_duration").between(1, MAX_DURATION))
    err = F.pow(F.log1p("predicted_duration") - F.log1p(F.col("trip_duration").cast("double")), 2)
    return j.agg(F.sqrt(F.avg(err))).first()[0]
