"""Summarize a diary's hundreds of columns as three demographic labels and three activity totals.

Every job summarizes before deduplicating, so wide rows are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.errors import InputError
from tallyard.functions.numbers import row_sum
from tallyard.plans.diaries.activities import DOCUMENTED_RULES, GROUPS, ActivityRules

LABELS = ("working", "sex", "age")

# The columns that hold labour force status, sex and age.
_DEMOGRAPHIC_COLUMNS = ("telfs", "tesex", "teage")


def is_employable() -> Column:
    """Return whether the person is in the labour force, or null if the status is null."""
    return F.col("telfs") <= 4


def is_working() -> Column:
    """Return whether the person is employed, or null if the status is null."""
    return (F.col("telfs") >= 1) & (F.col("telfs") < 3)


def labels() -> list[Column]:
    """Return the population group columns. Null or unknown codes get the ``otherwise`` label."""
    age = F.col("teage")
    age_group = F.when(age.between(15, 22), "young").when(age.between(23, 55), "active")
    return [
        F.when(is_working(), "working").otherwise("not working").alias("working"),
        F.when(F.col("tesex") == 1, "male").otherwise("female").alias("sex"),
        age_group.otherwise("elder").alias("age"),
    ]


def filter_employable(diaries: DataFrame) -> DataFrame:
    """Filter the diaries to people in the labour force."""
    if missing := [
        name for name in _DEMOGRAPHIC_COLUMNS if name not in diaries.columns
    ]:
        raise InputError(f"the diaries lack the column {', '.join(missing)}")
    return diaries.filter(is_employable())


def hours(
    diaries: DataFrame, group: str, rules: ActivityRules = DOCUMENTED_RULES
) -> Column:
    """Return a diary's hours in an activity group, or null if any column in the group is null."""
    return row_sum(rules.columns_of(group, diaries.columns)) / 60


def summarize(
    diaries: DataFrame,
    rules: ActivityRules = DOCUMENTED_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, labels and hours per activity group for each employable row."""
    employable_df = filter_employable(diaries)
    return employable_df.select(
        *keep,
        *labels(),
        *(hours(employable_df, name, rules).alias(name) for name in GROUPS),
    )


def summarize_cases(diaries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Run ``summarize`` with ``case_id`` included and drop duplicate rows."""
    return summarize(diaries, keep=["case_id", *keep]).distinct()
