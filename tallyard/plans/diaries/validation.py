"""Validate diaries before reporting, since the derived labels mask invalid codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import quoted
from tallyard.functions.numbers import columns_to_array
from tallyard.operators.versions import latest_per_key
from tallyard.plans.diaries.activities import MINUTES_PER_DAY, minute_columns
from tallyard.sinks.store import Store, Table

CLEAN = Table("clean_diaries")
QUARANTINE = Table("quarantined_diaries")

_DUPLICATE_PROBLEM = "repeated"


def validate_diaries(store: Store, diaries: DataFrame) -> DataFrame:
    """Deduplicate cases and write each to the clean or the quarantine table.

    Both tables keep all input columns and add ``problems``. Duplication alone does not quarantine
    a case. Returns one row per ``case_id`` and ``problem``.
    """
    activity_cols = minute_columns(diaries.columns)
    other_cols = [name for name in diaries.columns if name not in activity_cols]
    packed = diaries.select(
        *other_cols,
        columns_to_array(activity_cols).alias("day"),
        F.lit(1).alias("copies"),
    )
    cases = latest_per_key(packed, ["case_id"], version=["case_id"], summed=["copies"])
    validated = cases.withColumn("problems", _failed_checks()).selectExpr(
        *map(quoted, other_cols),
        *(f"day[{index}] AS {name}" for index, name in enumerate(activity_cols)),
        "problems",
    )
    is_clean = F.size(F.array_remove("problems", _DUPLICATE_PROBLEM)) == 0
    destination = F.when(is_clean, CLEAN.name).otherwise(QUARANTINE.name)
    with store.transaction():
        store.drop(CLEAN, QUARANTINE)
        columns_by_table = dict.fromkeys((CLEAN, QUARANTINE), validated.columns)
        written = store.route(validated, destination, columns_by_table)
    clean, quarantined = (df.select("case_id", "problems") for df in written.values())
    return clean.union(quarantined).select(
        "case_id", F.explode("problems").alias("problem")
    )


def _failed_checks() -> Column:
    nonzero_minutes = F.array_remove("day", 0)
    total_minutes = F.aggregate(
        nonzero_minutes, F.lit(0.0), lambda acc, minutes: acc + minutes
    )
    checks = {
        _DUPLICATE_PROBLEM: F.col("copies") > 1,
        "bad_status": ~F.col("telfs").between(1, 5).eqNullSafe(True),
        "bad_sex": ~F.col("tesex").isin(1, 2).eqNullSafe(True),
        "bad_age": ~(F.col("teage") >= 15).eqNullSafe(True),
        "missing_minutes": total_minutes.isNull(),
        "negative_minutes": F.array_min("day") < 0,
        "not_full_day": total_minutes != MINUTES_PER_DAY,
    }
    return F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
