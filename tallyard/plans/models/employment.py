"""Predict employment status from time use, and work hours from respondent attributes."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.numbers import row_sum
from tallyard.plans.diaries.activities import WORK
from tallyard.plans.diaries.categories import group_columns_by_category
from tallyard.plans.diaries.summary import (
    filter_employable,
    hours,
    is_employable,
    is_working,
)
from tallyard.plans.models.training import (
    held_out,
    filter_training_rows,
    with_probability,
)
from tallyard.workspace import materialize

_FEATURE_COLUMNS = ("telfs", "tesex", "teage", "diary_day")

# The diary_day codes for Sunday and Saturday.
_WEEKEND_DAYS = (1, 7)


def predict_working_status(diaries: DataFrame) -> DataFrame:
    """Predict the employment probability of each person in the labour force or of unknown status.

    The features are the minutes per category, square-root transformed to compress their long tails.
    """
    minutes = (
        row_sum(columns, null_as_zero=True)
        for columns in group_columns_by_category(diaries).values()
    )
    cases = diaries.filter(is_employable() | F.col("telfs").isNull()).select(
        "case_id",
        is_working().alias("is_working"),
        held_out("case_id"),
        F.array(*(F.sqrt(F.greatest(total, F.lit(0.0))) for total in minutes)).alias(
            "inputs"
        ),
    )
    dataset = materialize(cases.dropDuplicates(["case_id"]), "day-profiles")
    examples = filter_training_rows(dataset, "is_working").withColumn("count", F.lit(1))
    return with_probability(dataset, examples, "is_working", penalty=0.01).drop(
        "inputs"
    )


def predict_work_hours(diaries: DataFrame) -> DataFrame:
    """Return each employable person's actual work hours and the ridge regression prediction.

    Rows with identical features become one weighted example, so fitting cost does not grow with
    the table.
    """
    cases = filter_employable(diaries).select(
        "case_id",
        *_FEATURE_COLUMNS,
        hours(diaries, WORK).alias("work_hours"),
        held_out("case_id")
    )
    dataset = materialize(cases.dropna(subset="work_hours").distinct(), "work-hours")
    features = array_to_vector(_work_hours_features()).alias("features")
    # Average whole minutes so that the floating-point result does not depend on row order.
    mean_hours = F.avg(F.rint(F.col("work_hours") * 60)) / 60
    training = filter_training_rows(dataset, "work_hours")
    if training.isEmpty():
        predictions = dataset.withColumn("prediction", F.lit(0.0))
    else:
        examples = training.groupBy(*_FEATURE_COLUMNS).agg(
            mean_hours.alias("label"), F.count("*").alias("count")
        )
        regression = LinearRegression(weightCol="count", regParam=0.01, solver="normal")
        model = regression.fit(
            materialize(examples, "trait-means").select("*", features)
        )
        predictions = model.transform(dataset.select("*", features))
    clipped_hours = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(24.0))
    return predictions.select(
        "case_id", "work_hours", "held_out", clipped_hours.alias("predicted_hours")
    )


def _work_hours_features() -> Column:
    """Build indicators for status, weekend, sex and age, plus at-work interaction terms."""
    status, age = F.col("telfs"), F.col("teage")
    indicators = [
        F.col("diary_day").isin(*_WEEKEND_DAYS),
        F.col("tesex") == 1,
        age <= 22,
        age > 55,
    ]
    interactions = [(status == 1) & indicator for indicator in indicators]
    flags = [status == 1, status == 2, status.isin(3, 4), *indicators, *interactions]
    return F.array(*(flag.eqNullSafe(True).cast("double") for flag in flags))
