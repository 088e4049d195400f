"""Learned views of the history: hotspot clusters, code imputation and alert forecasts.

All three train and score with Spark (MLlib estimators and DataFrame
aggregates), so fitting runs as distributed passes over the tables rather than
on one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators.messages import usable_messages
from curbwatch.operators.ticket_quality import KNOWN_CODE_PATTERN
from curbwatch.schema import ALERT_TYPES
from curbwatch.session import read_history, read_messages, work_root


CLUSTER_SCHEMA = "cluster int, latitude double, longitude double, tickets bigint, mean_distance double"


def ticket_coordinates(tickets: DataFrame) -> DataFrame:
    """Tickets with readable coordinates as doubles, within valid latitude and longitude."""
    lat = F.col("latitude").try_cast("double")
    lon = F.col("longitude").try_cast("double")
    return tickets.select("summons_number", "fiscal_year", lat.alias("lat"), lon.alias("lon")).where(
        F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    )


def ticket_geo_clusters(tickets: DataFrame, k: int = 8, seed: int = 11, max_iter: int = 20) -> DataFrame:
    """Enforcement hotspots: k-means centres of ticket coordinates with their ticket counts.

    MLlib's k-means (k-means|| start, then Lloyd refinement of the centres)
    runs each iteration as one distributed pass; the points are cached for the
    iterations. Output: ``cluster``, centre ``latitude`` and ``longitude``,
    ``tickets`` and the mean distance to the centre in degrees.
    """
    points = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(
        ticket_coordinates(tickets)
    ).select("lat", "lon", "features").cache()
    try:
        if points.isEmpty():
            return tickets.sparkSession.createDataFrame([], CLUSTER_SCHEMA)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(points)
        assigned = model.transform(points)
        centres = model.clusterCenters()
    finally:
        points.unpersist()
    centre_rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)]
    centre_df = tickets.sparkSession.createDataFrame(
        centre_rows, "cluster int, latitude double, longitude double"
    )
    spread = F.sqrt(
        (F.col("lat") - F.col("latitude")) ** 2 + (F.col("lon") - F.col("longitude")) ** 2
    )
    return (
        assigned.withColumnRenamed("prediction", "cluster")
        .join(F.broadcast(centre_df), "cluster")
        .groupBy("cluster", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("tickets"), F.avg(spread).alias("mean_distance"))
    )


def _model_text() -> Column:
    """The text a code is predicted from: description words plus vehicle and agency tags."""
    return F.concat_ws(
        " ",
        F.coalesce("violation_description", F.lit("")),
        F.concat(F.lit("body_"), F.coalesce("vehicle_body_type", F.lit(""))),
        F.concat(F.lit("agency_"), F.coalesce("issuing_agency", F.lit(""))),
    )


def code_imputation_model(training: DataFrame, num_features: int = 1 << 14):
    """Fit a model predicting the violation code from description text and vehicle fields.

    Returns the fitted feature-and-classifier pipeline and the code of each label index.
    """
    indexer = StringIndexer(inputCol="violation_code", outputCol="label", handleInvalid="skip")
    indexer_model = indexer.fit(training)
    labelled = indexer_model.transform(training.withColumn("model_text", _model_text()))
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="model_text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_]+"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1),
        ]
    )
    return pipeline.fit(labelled), list(indexer_model.labels)


def predict_codes(model, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_code`` and its ``confidence``; ``model`` as returned by the fit."""
    fitted, labels = model
    scored = fitted.transform(rows.withColumn("model_text", _model_text()))
    decode = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=labels)
    return decode.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array("probability"))
    )


def violation_code_imputation(tickets: DataFrame) -> DataFrame:
    """Predicted codes for tickets whose code is missing or not a known code 1 to 99.

    Trained on tickets with a known code. Output: ``summons_number``,
    ``fiscal_year``, ``violation_code`` as stored, ``violation_description``,
    ``predicted_code`` and ``confidence``, which are NULL if no code is known at all.
    """
    known = F.col("violation_code").isNotNull() & F.col("violation_code").rlike(KNOWN_CODE_PATTERN)
    missing = tickets.where(~F.coalesce(known, F.lit(False)))
    if tickets.where(known).isEmpty():
        predicted = missing.withColumns(
            {"predicted_code": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")}
        )
    else:
        predicted = predict_codes(code_imputation_model(tickets.where(known)), missing)
    return predicted.select(
        "summons_number",
        "fiscal_year",
        "violation_code",
        "violation_description",
        "predicted_code",
        "confidence",
    )


def daily_alerts(records: DataFrame) -> DataFrame:
    """Alerts per drone and event day, from unique, usable alert messages."""
    return (
        usable_messages(records, ["drone_id", "message_type", "event_time"])
        .where(F.col("message_type").isin(*ALERT_TYPES))
        .groupBy("drone_id", F.to_date("event_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


def forecast_from_daily(daily: DataFrame, last_day, half_life_days: float = 3.0) -> DataFrame:
    """Next-day alert forecast per drone from daily counts up to ``last_day``.

    The forecast is an exponentially weighted mean of all days since the first one in
    ``daily``; days without alerts count as 0, and newer days weigh more. Days after
    ``last_day`` come from wrong clocks and are ignored.
    """
    last = last_day if isinstance(last_day, Column) else F.lit(last_day)
    age = F.datediff(last, F.col("day"))
    decay = 0.5 ** (1 / half_life_days)
    past = daily.where(age >= 0)
    days = past.agg(F.max(age)).first()[0]
    total_weight = (1 - decay ** ((days or 0) + 1)) / (1 - decay)
    sums = past.groupBy("drone_id").agg(
        F.sum(F.col("alerts") * F.pow(F.lit(decay), age)).alias("weighted"),
        F.sum(F.when(age < 7, F.col("alerts"))).alias("recent"),
    )
    return daily.select("drone_id").distinct().join(sums, "drone_id", "left").select(
        "drone_id",
        F.date_add(last, 1).alias("forecast_day"),
        (F.coalesce("weighted", F.lit(0.0)) / F.lit(total_weight)).alias("forecast_alerts"),
        F.coalesce("recent", F.lit(0)).cast("bigint").alias("alerts_last_7_days"),
    )


def alert_volume_forecast(records: DataFrame) -> DataFrame:
    """Per drone, the forecast alert count for the day after the latest arrival.

    The daily counts (one row per drone and day) are checkpointed to the work folder, so
    the forecast reads that small table instead of decoding the topic again.
    """
    work_root(records.sparkSession)
    last_day = records.agg(F.to_date(F.max("received_at"))).first()[0]
    return forecast_from_daily(daily_alerts(records).checkpoint(), last_day)


def ticket_geo_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_geo_clusters(read_history(spark, tables_dir))


def violation_code_imputation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return violation_code_imputation(read_history(spark, tables_dir))


def alert_volume_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_volume_forecast(read_messages(spark, tables_dir))
