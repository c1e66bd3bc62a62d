"""A delay model: predicts a flight's reported delay from airline, route, weekday and hour.

Training rows are past DELAYED status updates with minutes, joined to the current passenger
version of their flight for the features. The split is by time: updates of flights departing
before the cut train the model, later ones are held out, as a forecast would be used. The model
is a Spark ML pipeline (one-hot categorical features into a regularised linear regression), so
fitting is distributed and the features stay sparse however many routes there are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.times import flight_instants
from changeflow.plans.travel import STATUS_FIELDS, TravelLogs, status_records, latest_flights
from changeflow.session import new_work_dir

CATEGORICAL = ("airline", "route", "departureAirport", "arrivalAirport", "weekday", "hour")


def delay_examples(logs: TravelLogs) -> DataFrame:
    """One row per reported delay with its flight's features."""
    delays = status_records(logs.status_updates, ("eventId", *STATUS_FIELDS)).where(
        (F.col("status") == "DELAYED") & F.col("delayMinutes").isNotNull()
    ).select("flight_key", "eventId", "partition", "offset", "delayMinutes")
    flights = latest_flights(logs)
    d, dep, _ = flight_instants(
        F.col("departureDate"), F.col("departureTime"), F.col("arrivalTime")
    )
    features = flights.select(
        "flight_key", "airline", "departureAirport", "arrivalAirport",
        F.concat_ws("-", "departureAirport", "arrivalAirport").alias("route"),
        d.alias("departure_date"),
        F.date_format(d, "E").alias("weekday"),
        F.coalesce(F.hour(dep).cast("string"), F.lit("unknown")).alias("hour"),
    ).where(F.col("departure_date").isNotNull())
    return delays.join(features, "flight_key", "inner").withColumn(
        "label", F.col("delayMinutes").cast("double")
    )


def delay_pipeline(reg_param: float = 0.1) -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL), outputCols=[f"{c}_ix" for c in CATEGORICAL], handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL],
        outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                          elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def split_by_departure(examples: DataFrame, train_fraction: float = 0.8):
    """Train on flights departing before the ``train_fraction`` quantile date, test on later."""
    cut = examples.select(F.unix_date("departure_date").alias("d")).approxQuantile(
        "d", [train_fraction], 0.001
    )[0]
    day = F.unix_date("departure_date")
    return examples.where(day < cut), examples.where(day >= cut)


REG_GRID = (0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)


def fit_delay_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the pipeline, choosing the regularisation on a validation split of the training rows.

    Weak features are shrunk towards the mean rather than fitted to noise. The features don't depend on the
    regularisation and are made once.
    """
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

    *stages, lr = delay_pipeline().getStages()
    features = Pipeline(stages=stages).fit(train)
    grid = ParamGridBuilder().addGrid(lr.regParam, list(REG_GRID)).build()
    search = TrainValidationSplit(
        estimator=lr, estimatorParamMaps=grid, trainRatio=0.75, seed=seed,
        evaluator=RegressionEvaluator(labelCol="label", metricName="mae"),
    )
    best = search.fit(features.transform(train).select("label", "features")).bestModel
    return PipelineModel([*features.stages, best])


def delay_minutes_model(logs: TravelLogs) -> DataFrame:
    """Held-out delay predictions of a model trained on earlier departures.

    Columns: flight_key, eventId, airline, route, weekday, hour, delayMinutes, predicted, and
    baseline (the training mean), so the model can be judged against a constant forecast.
    """
    spark = logs.flights.sparkSession
    work = new_work_dir(spark, "delay_examples")
    delay_examples(logs).write.parquet(work)  # the model reads them many times
    train, test = split_by_departure(spark.read.parquet(work))
    model = fit_delay_model(train)
    # The training mean is one number, read on the driver and carried as a literal.
    mean = train.agg(F.avg("label").alias("baseline")).first()["baseline"]
    return model.transform(test).select(
        "flight_key", "eventId", "airline", "route", "weekday", "hour", "delayMinutes",
        F.col("prediction").alias("predicted"),
        F.lit(mean).cast("double").alias("baseline"),
    )
