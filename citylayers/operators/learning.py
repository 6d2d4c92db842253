"""Models trained on silver requests with Spark ML, and a monthly volume forecast."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylayers.functions.dates import year_month_label
from citylayers.functions.text import is_blank
from citylayers.operators.analytics import hours_between
from citylayers.session import cut_lineage, written_aside

CLASSIFIER_FEATURES = ["descriptor", "agency", "location_type", "open_data_channel_type", "borough"]
REGRESSOR_FEATURES = ["complaint_type", "agency", "borough", "open_data_channel_type"]
NULL_TOKEN = "<null>"
EMPTY_TOKEN = "<empty>"
PLACEHOLDER_BEFORE = "2000-01-01 00:00:00"


def category(c: str) -> Column:
    """A feature value as a category name: null and the empty string get tokens of their own."""
    col = F.col(c)
    return F.when(col.isNull(), F.lit(NULL_TOKEN)).when(col == "", F.lit(EMPTY_TOKEN)).otherwise(col).alias(c)


def held_out(key: Column, every: int = 5) -> Column:
    """Test rows: keys that read as an integer divisible by ``every``."""
    return F.coalesce(key.try_cast("bigint") % F.lit(every) == 0, F.lit(False))


def _categorical_stages(cols: list[str]):
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cols]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cols], outputCols=[f"{c}_oh" for c in cols], handleInvalid="keep")
    return indexers, encoder


def complaint_type_classifier(silver: DataFrame) -> DataFrame:
    """Predict the normalised complaint type of held-out requests (multinomial naive Bayes).

    Training is two distributed aggregations (feature counts per label), so it scales
    with the data; unseen feature values fall into a reserved bucket.  Fitting reads the rows
    many times, so they are written once, with the columns it needs.
    """
    rows = silver.filter(F.col("unique_key").isNotNull() & ~is_blank(F.col("complaint_type"))).select(
        "unique_key",
        F.upper(F.trim(F.col("complaint_type"))).alias("label"),
        *[category(c) for c in CLASSIFIER_FEATURES],
    )
    rows = written_aside(rows, "classifier-rows")
    test_mask = held_out(F.col("unique_key"))
    train, test = rows.filter(~test_mask), rows.filter(test_mask)
    # Labels are indexed on the training rows only; held-out rows keep their own label,
    # seen in training or not, and are all scored.
    label_model = StringIndexer(inputCol="label", outputCol="label_ix").fit(train)
    indexers, encoder = _categorical_stages(CLASSIFIER_FEATURES)
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CLASSIFIER_FEATURES], outputCol="features")
    nb = NaiveBayes(featuresCol="features", labelCol="label_ix", modelType="multinomial", smoothing=0.5)
    model = Pipeline(stages=[*indexers, encoder, assembler, nb]).fit(label_model.transform(train))
    decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=label_model.labels)
    scored = decode.transform(model.transform(test))
    return scored.select(
        "unique_key", "label", "predicted", (F.col("predicted") == F.col("label")).alias("correct")
    )


def resolution_hours_regressor(silver: DataFrame) -> DataFrame:
    """Predict hours to close from type, agency, borough, channel and creation time.

    Linear regression of log(1 + hours) on one-hot categories plus hour of day, day of
    week and month, trained on closed requests outside the held-out keys and scored on the
    held-out ones.  Placeholder dates are left out, since their spans are not real.
    """
    floor_ts = F.lit(PLACEHOLDER_BEFORE).cast("timestamp_ntz")
    closed = silver.filter(
        F.col("unique_key").isNotNull()
        & (F.col("created_date") >= floor_ts)
        & (F.col("closed_date") >= F.col("created_date"))
    )
    rows = closed.select(
        "unique_key",
        *[category(c) for c in REGRESSOR_FEATURES],
        F.hour("created_date").cast("double").alias("hour_of_day"),
        F.dayofweek("created_date").cast("double").alias("day_of_week"),
        F.month("created_date").cast("double").alias("month_of_year"),
        hours_between(F.col("created_date"), F.col("closed_date")).alias("hours"),
    )
    # Fitting reads the rows many times.
    rows = written_aside(rows, "regressor-rows")
    test_mask = held_out(F.col("unique_key"))
    indexers, encoder = _categorical_stages(REGRESSOR_FEATURES)
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in REGRESSOR_FEATURES] + ["hour_of_day", "day_of_week", "month_of_year"],
        outputCol="features",
    )
    lr = LinearRegression(featuresCol="features", labelCol="log_hours", regParam=0.01, elasticNetParam=0.0)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(
        rows.filter(~test_mask).withColumn("log_hours", F.log1p("hours"))
    )
    scored = model.transform(rows.filter(test_mask))
    return scored.select(
        "unique_key",
        "complaint_type",
        F.col("hours").alias("actual_hours"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_hours"),
    )


def monthly_volume_forecast(silver: DataFrame, since_year: int = 2000) -> DataFrame:
    """Next month's request count per complaint type.

    Seasonal naive scaled by trend: the same month a year earlier times the ratio of the
    last twelve months to the twelve before; the mean of the last three months when a year
    of history is missing.  All from per-type monthly counts, in one aggregation.
    """
    monthly = cut_lineage(
        silver.filter(F.col("year") >= since_year)
        .groupBy("complaint_type", (F.col("year") * 12 + F.col("month") - 1).alias("m"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    latest = monthly.agg(F.max("m")).first()[0]
    if latest is None:
        latest = 0
    target = F.lit(latest + 1)
    with_last = monthly.withColumn("last", F.lit(latest))

    def window_sum(lo: int, hi: int) -> Column:
        age = target - F.col("m")
        return F.sum(F.when((age >= lo) & (age <= hi), F.col("c")).otherwise(0))

    per_type = with_last.groupBy("complaint_type", "last").agg(
        window_sum(12, 12).alias("same_month_last_year"),
        window_sum(1, 12).alias("last_12"),
        window_sum(13, 24).alias("prior_12"),
        window_sum(1, 3).alias("last_3"),
        F.min("m").alias("first_m"),
    )
    has_year = (target - F.col("first_m") >= 24) & (F.col("prior_12") > 0)
    seasonal = F.col("same_month_last_year") * (F.col("last_12") / F.col("prior_12"))
    forecast = F.when(has_year, seasonal).otherwise(F.col("last_3") / F.lit(3.0))
    return per_type.select(
        "complaint_type",
        year_month_label(F.floor(target / 12), target % 12 + 1).alias("forecast_month"),
        forecast.cast("double").alias("forecast_count"),
        F.when(has_year, F.lit("seasonal_trend")).otherwise(F.lit("recent_mean")).alias("method"),
    )
