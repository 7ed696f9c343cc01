"""Hourly taxi-demand features, the demand model and its reports.

The feature table has one row per observed (pickup hour, pickup zone) with
the trip count, that hour's weather and air quality, and calendar fields.
The model is a Spark ML pipeline: median imputation of the seven numeric
features, frequency-ordered indexing and one-hot encoding of zone and
borough (NULL and unseen values share one extra slot), and a random-forest
regressor.  Everything runs as Spark jobs; only fitted model parameters
(medians, category labels, trees) live on the driver, as in any Spark ML
pipeline.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.time import hour_start, wall_clock_seconds
from tripflow.operators.enrich import CITY_COUNTIES, CITY_STATE, hourly_air_quality
from tripflow.operators.joins import bounded_broadcast, prepared_lookup
from tripflow.operators.keys import latest_per_key
from tripflow.operators.tables import append, read_table, stage
from tripflow.plans.layers import gold_trips, stored_air, stored_weather, stored_zones
from tripflow.plans.lakehouse import Lakehouse
from tripflow.session import checkpoint_dir
from tripflow.sources.raw import read_raw

log = logging.getLogger(__name__)

NUMERIC_FEATURES = ["hour_of_day", "day_of_week", "month", "temp", "rhum", "prcp", "air_quality_measurement"]
# Past demand, which the history model uses besides.
HISTORY_FEATURES = ["previous_hour_demand", "average_hour_demand"]
CATEGORICAL_FEATURES = ["pickup_zone", "pickup_borough"]
LABEL = "taxi_demand"

# Split boundaries: train before the first, validation until the second, test after.
VALIDATION_START = dt.datetime(2024, 5, 1)
TEST_START = dt.datetime(2024, 6, 1)

# Random-forest settings of the demand model.
FOREST = {"numTrees": 50, "maxDepth": 8, "seed": 42}

FEATURE_COLUMNS = [
    "pickup_hour",
    "pu_location_id",
    "pickup_zone",
    "pickup_borough",
    "taxi_demand",
    "temp",
    "rhum",
    "prcp",
    "coco",
    "air_quality_measurement",
    "air_quality_aqi",
    "hour_of_day",
    "day_of_week",
    "month",
]


def _calendar(df: DataFrame) -> DataFrame:
    ph = F.col("pickup_hour")
    return df.withColumns(
        {"hour_of_day": F.hour(ph), "day_of_week": F.dayofweek(ph), "month": F.month(ph)}
    )


def demand_features_of(gold: DataFrame) -> DataFrame:
    """Trips per (pickup hour, pickup zone) with that hour's weather and air quality.

    The hourly values depend only on the hour, so any non-NULL value of the
    group is the value; ``max`` picks it while aggregating partially per task.
    """
    out = gold.groupBy("pickup_hour", "pu_location_id", "pickup_zone", "pickup_borough").agg(
        F.count(F.lit(1)).alias("taxi_demand"),
        *[F.max(c).alias(c) for c in ("temp", "rhum", "prcp", "coco", "air_quality_measurement", "air_quality_aqi")],
    )
    return _calendar(out).select(*FEATURE_COLUMNS)


def demand_features_raw_of(
    trips: DataFrame, zones: DataFrame, weather: DataFrame, air: DataFrame
) -> DataFrame:
    """The feature table straight from the delivered rows, without the stored layers.

    Trips are filtered but not de-duplicated; zones and weather keep the row
    of their last file per key; air readings are averaged per hour as
    delivered.  Trips are counted per zone-hour first, and the small lookups
    are joined to those counts.
    """
    t = trips.where(
        F.col("tpep_pickup_datetime").isNotNull()
        & F.col("tpep_dropoff_datetime").isNotNull()
        & (F.col("trip_distance") >= 0)
    )
    counts = t.groupBy(
        hour_start("tpep_pickup_datetime").alias("pickup_hour"),
        F.col("PULocationID").alias("pu_location_id"),
    ).agg(F.count(F.lit(1)).alias("taxi_demand"))

    z = zones.select(
        _text_int("LocationID").alias("location_id"),
        F.col("Zone").alias("pickup_zone"),
        F.col("Borough").alias("pickup_borough"),
        "source_file",
    ).where(F.col("location_id").isNotNull())
    z = latest_per_key(z, ["location_id"]).drop("source_file")

    w = weather.select(
        *[_text_int(c).alias(c) for c in ("year", "month", "day", "hour")],
        *[_text_double(c).alias(c) for c in ("temp", "rhum", "prcp")],
        "source_file",
    ).where(F.col("rhum").between(0, 100) & (F.col("prcp") >= 0))
    w = w.withColumn(
        "pickup_hour", F.try_make_timestamp_ntz("year", "month", "day", "hour", F.lit(0), F.lit(0))
    ).where(F.col("pickup_hour").isNotNull())
    w = latest_per_key(w.select("pickup_hour", "temp", "rhum", "prcp", "source_file"), ["pickup_hour"]).drop(
        "source_file"
    )

    pattern = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-5][0-9])$"
    text = F.concat_ws(" ", "date_local", "time_local")
    parts = [F.regexp_extract(text, pattern, i).cast("int") for i in range(1, 5)]
    a = (
        air.where((F.col("state_name") == CITY_STATE) & F.col("county_name").isin(*CITY_COUNTIES))
        .where(text.rlike(pattern))
        .select(
            F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0)).alias("pickup_hour"),
            _text_double("sample_measurement").alias("m"),
        )
        .where(F.col("pickup_hour").isNotNull())
        .groupBy("pickup_hour")
        .agg(F.avg("m").alias("air_quality_measurement"))
    )

    out = (
        counts.join(bounded_broadcast(z), F.col("pu_location_id") == F.col("location_id"), "left")
        .drop("location_id")
        .join(bounded_broadcast(w), "pickup_hour", "left")
        .join(bounded_broadcast(a), "pickup_hour", "left")
    )
    return _calendar(out).select(
        "pickup_hour",
        "pu_location_id",
        "pickup_zone",
        "pickup_borough",
        "taxi_demand",
        "temp",
        "rhum",
        "prcp",
        "air_quality_measurement",
        "hour_of_day",
        "day_of_week",
        "month",
    )


def _text_double(c: str):
    d = F.col(c).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def _text_int(c: str):
    d = _text_double(c)
    t = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return F.when(t.between(-2147483648, 2147483647), t.cast("int"))


def split_of(features: DataFrame) -> DataFrame:
    """Add ``split``: train before May 2024, validation in May, test from June."""
    ph = F.col("pickup_hour")
    val = F.lit(VALIDATION_START).cast("timestamp_ntz")
    test = F.lit(TEST_START).cast("timestamp_ntz")
    return features.withColumn(
        "split", F.when(ph >= test, "test").when(ph >= val, "validation").otherwise("train")
    )


def with_history(features: DataFrame) -> DataFrame:
    """Add past demand: that of the hour before, and the mean of earlier rows of the same hour of day.

    ``previous_hour_demand`` is 0 when nothing was picked up in the zone
    exactly one hour earlier; ``average_hour_demand`` is NULL for a zone's
    first row of an hour of day.  A missing zone id counts as one zone.  A zone
    has at most one row an hour, which bounds the windows however busy it is.
    """
    zone = Window.partitionBy("pu_location_id")
    hour_before = zone.orderBy(wall_clock_seconds("pickup_hour")).rangeBetween(-3600, -3600)
    earlier = Window.partitionBy("pu_location_id", "hour_of_day").orderBy(wall_clock_seconds("pickup_hour")).rangeBetween(Window.unboundedPreceding, -1)
    return features.withColumns(
        {
            "previous_hour_demand": F.coalesce(F.sum(LABEL).over(hour_before), F.lit(0)),
            "average_hour_demand": F.avg(LABEL).over(earlier),
        }
    )


def demand_pipeline(numeric: list[str] = NUMERIC_FEATURES) -> Pipeline:
    """Unfitted preprocessing and forest, fitted and saved as one model."""
    imputed = [f"{c}_imputed" for c in numeric]
    indexed = [f"{c}_index" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vector" for c in CATEGORICAL_FEATURES]
    stages = [
        Imputer(strategy="median", inputCols=numeric, outputCols=imputed),
        StringIndexer(
            inputCols=CATEGORICAL_FEATURES,
            outputCols=indexed,
            handleInvalid="keep",
            stringOrderType="frequencyDesc",
        ),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + encoded, outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="label", **FOREST),
    ]
    return Pipeline(stages=stages)


def _model_input(df: DataFrame) -> DataFrame:
    cols = {c: F.col(c).cast("double") for c in [*NUMERIC_FEATURES, *HISTORY_FEATURES] if c in df.columns}
    out = df.withColumns(cols)
    if LABEL in df.columns:
        out = out.withColumn("label", F.col(LABEL).cast("double"))
    return out


def train_model(features: DataFrame, numeric: list[str] = NUMERIC_FEATURES) -> PipelineModel:
    """Fit the demand pipeline on the train split."""
    train = split_of(features).where(F.col("split") == "train")
    return demand_pipeline(numeric).fit(_model_input(train))


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save the fitted pipeline and return it loaded back from storage."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(_model_input(rows))


def metrics_of(predictions: DataFrame) -> DataFrame:
    """rows, RMSE, MAE and R-squared (NULL where demand is constant) per split, in one aggregation pass each."""
    err = F.col("label") - F.col("prediction")
    per_split = predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("_sse"),
        F.sum(F.abs(err)).alias("_sae"),
        F.sum("label").alias("_sum"),
        F.sum(F.col("label") * F.col("label")).alias("_sumsq"),
    )
    n = F.col("rows")
    sst = F.col("_sumsq") - F.col("_sum") * F.col("_sum") / n
    return per_split.select(
        "split",
        "rows",
        F.sqrt(F.col("_sse") / n).alias("rmse"),
        (F.col("_sae") / n).alias("mae"),
        (F.lit(1.0) - F.try_divide("_sse", sst)).alias("r2"),
    )


def medians_of(model: PipelineModel) -> DataFrame:
    """Training medians of the numeric features, from the fitted imputer."""
    imputer = model.stages[0]
    row = imputer.surrogateDF
    return reduce(
        DataFrame.unionByName,
        [row.select(F.lit(c).alias("feature"), F.col(c).cast("double").alias("median")) for c in NUMERIC_FEATURES],
    )


def category_indexes_of(train: DataFrame, model: PipelineModel) -> DataFrame:
    """Per categorical feature: each training value, its frequency and index."""
    indexer = model.stages[1]
    spark = train.sparkSession
    parts = []
    for col, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray):
        idx = spark.createDataFrame(
            [(v, i) for i, v in enumerate(labels)], "value string, category_index int"
        )
        freq = train.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("frequency")
        )
        parts.append(
            freq.join(idx, "value", "inner").select(
                F.lit(col).alias("feature"), "value", "frequency", "category_index"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def history_of(features: DataFrame) -> DataFrame:
    """Demand statistics per (pickup zone, hour of day) over observed hours."""
    return features.groupBy("pickup_zone", "hour_of_day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("taxi_demand").alias("average"),
        F.min("taxi_demand").alias("minimum"),
        F.max("taxi_demand").alias("maximum"),
    )


def history_lookup_of(requests: DataFrame, features: DataFrame) -> DataFrame:
    """For each request, the demand history of its zone and hour of day."""
    # One row per (zone, hour of day): bounded by the zone list, so it is
    # broadcast after a size check and the requests are never shuffled.
    hist, small = prepared_lookup(history_of(features).where(F.col("pickup_zone").isNotNull()))
    hist = F.broadcast(hist) if small else hist
    out = requests.select("request_id", "pickup_zone", "hour_of_day").join(
        hist, ["pickup_zone", "hour_of_day"], "left"
    )
    return out.select(
        "request_id",
        "pickup_zone",
        "hour_of_day",
        F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
        "average",
        "minimum",
        "maximum",
    )


# ----------------------------------------------------------------------- jobs


def _features(spark: SparkSession, data_dir: str, cache: bool = False) -> DataFrame:
    """The feature table; stored first when a model makes several passes."""
    features = demand_features_of(gold_trips(spark, data_dir))
    return _stored(features) if cache else features


def _stored(features: DataFrame) -> DataFrame:
    return stage(features, os.path.join(Lakehouse.fresh(features.sparkSession).root, "features"))


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir)


def demand_features_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_features_raw_of(
        read_raw(spark, data_dir, "taxi_trips"),
        read_raw(spark, data_dir, "taxi_zones"),
        read_raw(spark, data_dir, "weather"),
        read_raw(spark, data_dir, "air_quality"),
    )


def demand_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_of(_features(spark, data_dir)).select("pickup_hour", "pu_location_id", "taxi_demand", "split")


def _models_table(spark: SparkSession) -> str:
    return os.path.join(checkpoint_dir(spark), "demand-models")


def _trained(spark: SparkSession, data_dir: str, features: DataFrame) -> PipelineModel:
    """Train and save the demand model, and note where it is for later scoring."""
    path = os.path.join(Lakehouse.fresh(spark).root, "models", "demand_forest")
    model = save_model(train_model(features), path)
    saved = spark.createDataFrame([(data_dir, path, dt.datetime.now())], "data_dir string, path string, saved_at timestamp_ntz")
    append(saved, _models_table(spark))
    return model


def saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """The model at ``model_path``, or else the one last trained on the tables of ``data_dir``.

    Where none was trained yet, it is trained and saved first.
    """
    if model_path is None:
        models = read_table(spark, _models_table(spark))
        if models is not None:
            model_path = models.where(F.col("data_dir") == data_dir).agg(F.max_by("path", "saved_at")).first()[0]
    if model_path:
        return PipelineModel.load(model_path)
    return _trained(spark, data_dir, _features(spark, data_dir, cache=True))


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_of(_features(spark, data_dir)).where(F.col("split") == "train")
    model = Pipeline(stages=demand_pipeline().getStages()[:1]).fit(_model_input(train))
    return medians_of(model)


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_of(_features(spark, data_dir)).where(F.col("split") == "train")
    model = Pipeline(stages=demand_pipeline().getStages()[:2]).fit(_model_input(train))
    return category_indexes_of(train, model)


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on January-April, save and reload the model, predict the June test rows."""
    features = _features(spark, data_dir, cache=True)
    model = _trained(spark, data_dir, features)
    test = split_of(features).where(F.col("split") == "test")
    return predict(model, test).select("pickup_hour", "pu_location_id", "taxi_demand", "prediction")


def evaluate_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir, cache=True)
    model = _trained(spark, data_dir, features)
    held_out = split_of(features).where(F.col("split").isin("validation", "test"))
    return metrics_of(predict(model, held_out))


def score_demand_requests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every request with the saved model (see ``saved_model``)."""
    model = saved_model(spark, data_dir, model_path)
    requests = read_raw(spark, data_dir, "demand_requests")
    return predict(model, requests).select("request_id", "prediction")


def coming_day(zones: DataFrame, weather: DataFrame, air: DataFrame) -> DataFrame:
    """Every zone in each of the 24 hours after the latest stored weather, with the values of the day before.

    Measures that were not taken 24 hours earlier are NULL.
    """
    latest = weather.agg(F.max("observation_timestamp")).first()[0]
    if latest is None:
        ahead = F.array().cast("array<timestamp_ntz>")
    else:
        ahead = F.array(*[F.lit(latest + dt.timedelta(hours=h)).cast("timestamp_ntz") for h in range(1, 25)])
    grid = zones.select(
        F.explode(ahead).alias("pickup_hour"), "location_id", F.col("zone").alias("pickup_zone"), F.col("borough").alias("pickup_borough")
    )
    next_day = lambda c: (F.col(c) + F.make_dt_interval(F.lit(1))).alias("pickup_hour")
    recent = lambda c: F.col(c) > F.lit(latest).cast("timestamp_ntz") - F.make_dt_interval(F.lit(1))
    measured = weather.where(recent("observation_timestamp")).select(next_day("observation_timestamp"), "temp", "rhum", "prcp")
    air = air.where(recent("air_quality_hour")).select(next_day("air_quality_hour"), "air_quality_measurement")
    # One day of hourly rows each.
    return _calendar(grid.join(F.broadcast(measured), "pickup_hour", "left").join(F.broadcast(air), "pickup_hour", "left"))


def forecast_next_day_demand(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Demand of every zone and hour of the coming day by the saved model (see ``saved_model``)."""
    air = hourly_air_quality(stored_air(spark, data_dir))
    grid = coming_day(stored_zones(spark, data_dir), stored_weather(spark, data_dir), air)
    return predict(saved_model(spark, data_dir, model_path), grid).select(
        "pickup_hour", "location_id", "pickup_zone", "pickup_borough", "temp", "rhum", "prcp", "air_quality_measurement", "prediction"
    )


def history_model_metrics(spark: SparkSession, features: DataFrame, model: PipelineModel, plain: PipelineModel) -> DataFrame:
    """RMSE, MAE and R-squared of the history model beside those of the plain one, per held-out split."""
    held_out = split_of(features).where(F.col("split") != "train")
    named = {"history": model, "plain": plain}
    return reduce(DataFrame.unionByName, [metrics_of(predict(m, held_out)).withColumn("model", F.lit(n)) for n, m in named.items()])


def train_history_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the demand model with past demand as well, save and reload it, and predict the June test rows.

    Its metrics and those of the plain demand model are stored beside it.
    """
    root = Lakehouse.fresh(spark).root
    features = stage(with_history(_features(spark, data_dir)), os.path.join(root, "history_features"))
    model = save_model(train_model(features, NUMERIC_FEATURES + HISTORY_FEATURES), os.path.join(root, "models", "history_forest"))
    metrics = stage(history_model_metrics(spark, features, model, saved_model(spark, data_dir)), os.path.join(root, "models", "metrics"))
    for row in metrics.collect():
        log.info("%s model, %s: RMSE %s, MAE %s, R2 %s", row.model, row.split, row.rmse, row.mae, row.r2)
    test = split_of(features).where(F.col("split") == "test")
    # Predictions read whole numbers as the model does, but the stored counts are returned.
    kept = F.struct("pickup_hour", "pu_location_id", LABEL, *HISTORY_FEATURES).alias("kept")
    return predict(model, test.withColumn("kept", kept)).select("kept.*", "prediction")


def zone_prediction_error_of(predictions: DataFrame) -> DataFrame:
    """Rows, mean demand and errors of the predictions per pickup zone; positive where the model predicts too much."""
    error = F.col("prediction") - F.col(LABEL)
    return predictions.groupBy("pickup_zone").agg(
        F.count("*").alias("test_rows"),
        F.avg(LABEL).alias("avg_demand"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def zone_prediction_error(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Error of the saved model (see ``saved_model``) per pickup zone over the test rows."""
    test = split_of(_features(spark, data_dir)).where(F.col("split") == "test")
    return zone_prediction_error_of(predict(saved_model(spark, data_dir, model_path), test))


def demand_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_lookup_of(read_raw(spark, data_dir, "demand_requests"), _features(spark, data_dir))


def zone_hour_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_of(_features(spark, data_dir))


def compare_feature_sources_of(sources: dict[str, DataFrame]) -> DataFrame:
    """Per feature source: row counts per split and test metrics of the same model.

    Counts and metrics are two one-row aggregates per source; they are put
    side by side by a union and a grouping on the source name.
    """
    parts = []
    for name, features in sources.items():
        split = split_of(features)
        parts.append(
            split.agg(
                F.count(F.lit(1)).alias("feature_rows"),
                F.count_if(F.col("split") == "train").alias("train_rows"),
                F.count_if(F.col("split") == "validation").alias("validation_rows"),
                F.count_if(F.col("split") == "test").alias("test_rows"),
            ).withColumn("source", F.lit(name))
        )
        model = train_model(features)
        parts.append(
            metrics_of(predict(model, split.where(F.col("split") == "test"))).select(
                F.lit(name).alias("source"),
                F.col("rmse").alias("test_rmse"),
                F.col("mae").alias("test_mae"),
                F.col("r2").alias("test_r2"),
            )
        )
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    columns = ["feature_rows", "train_rows", "validation_rows", "test_rows", "test_rmse", "test_mae", "test_r2"]
    return merged.groupBy("source").agg(*[F.max(c).alias(c) for c in columns])


def compare_feature_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_feature_sources_of(
        {
            "stored": _features(spark, data_dir, cache=True),
            "raw": _stored(demand_features_raw(spark, data_dir)),
        }
    )
