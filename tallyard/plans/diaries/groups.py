"""Population group metrics: rule comparison, subtotals, trends and confidence intervals."""

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.numbers import row_sum
from tallyard.plans.diaries.activities import (
    AS_CODED_RULES,
    DOCUMENTED_RULES,
    GROUPS,
    OTHER,
    WORK,
)
from tallyard.plans.diaries.summary import (
    LABELS,
    filter_employable,
    hours,
    labels,
    summarize_cases,
)


def compute_group_totals(summary: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Aggregate the diary count, hour sums and non-null counts for each population group.

    Unlike means, these totals are additive, so they can be stored and merged with
    ``pooled_averages``.
    """
    return summary.groupBy(*extra_keys, *LABELS).agg(
        F.count("*").alias("diaries"),
        *(F.sum(name).alias(f"{name}_hours") for name in GROUPS),
        *(F.count(name).alias(f"{name}_values") for name in GROUPS),
    )


def pooled_averages() -> list[Column]:
    """Return aggregates for the diary count and mean hours over ``compute_group_totals`` rows."""
    means = (
        F.try_divide(F.sum(f"{name}_hours"), F.sum(f"{name}_values")) for name in GROUPS
    )
    aliased_means = (mean.alias(name) for mean, name in zip(means, GROUPS, strict=True))
    return [F.sum("diaries").alias("diaries"), *aliased_means]


def compare_rule_sets(diaries: DataFrame) -> DataFrame:
    """Compute each group's mean hours of work and other activities under both rule sets."""
    hour_exprs = {}
    for name, group in (("work", WORK), ("other", OTHER)):
        columns_by_rule_set = {
            rules.name: set(rules.columns_of(group, diaries.columns))
            for rules in (AS_CODED_RULES, DOCUMENTED_RULES)
        }
        # The rule sets share most columns; factor out their sum so Spark computes it only once.
        shared = set.intersection(*columns_by_rule_set.values())
        for rule_set, columns in columns_by_rule_set.items():
            hour_exprs[f"{name}_{rule_set}"] = (
                row_sum(shared) + row_sum(columns - shared)
            ) / 60
    means = (F.avg(name).alias(name) for name in hour_exprs)
    summary = filter_employable(diaries).withColumns(hour_exprs)
    return summary.groupBy(*labels()).agg(F.count("*").alias("diaries"), *means)


def compute_subtotals(diaries: DataFrame) -> DataFrame:
    """Compute mean hours and median work hours per label combination; "all" marks a subtotal.

    The cube is built over a histogram of work hours. This avoids expanding every case and limits
    the exact median's state to about one distinct value per minute of the day.
    """
    histogram_df = compute_group_totals(
        summarize_cases(diaries), F.col(WORK).alias("work")
    )
    median = F.percentile("work", 0.5, F.col("diaries")).alias("median_work")
    return (
        histogram_df.cube(*LABELS)
        .agg(*pooled_averages(), median)
        .fillna("all", list(LABELS))
    )


def compute_weighted_trend(diaries: DataFrame) -> DataFrame:
    """Compute yearly case-weighted means and the year-over-year change in work hours."""
    weight = F.col("case_weight")
    valid_df = diaries.where((weight > 0) & (weight < math.inf))

    def weighted_mean(column: str) -> Column:
        non_null_weight = F.sum(F.when(F.col(column).isNotNull(), weight))
        return (F.sum(weight * F.col(column)) / non_null_weight).alias(column)

    yearly_df = (
        summarize_cases(valid_df, keep=["survey_year", "case_weight"])
        .groupBy("survey_year", *LABELS)
        .agg(F.sum(weight).alias("people"), *map(weighted_mean, GROUPS))
    )
    prev_year_window = (
        Window.partitionBy(*LABELS).orderBy("survey_year").rangeBetween(-1, -1)
    )
    return yearly_df.withColumn(
        "work_change", F.col(WORK) - F.max(WORK).over(prev_year_window)
    )


def bootstrap_work_hours(
    diaries: DataFrame, resamples: int = 200, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Compute each group's mean work hours with a percentile bootstrap confidence interval.

    Resampling cases with replacement is equivalent to multinomial sampling from the histogram of
    their hours, so tasks receive only that histogram (about one row per minute of the day).
    """
    tail_probability = (1 - confidence) / 2

    def compute_interval(group_key: tuple, histogram_pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = histogram_pdf.sort_values("hours")
        values = sorted_pdf["hours"].to_numpy()
        counts = sorted_pdf["count"].to_numpy()
        num_cases = counts.sum()
        rng = np.random.default_rng([seed, zlib.crc32("/".join(group_key).encode())])
        means = (
            rng.multinomial(num_cases, counts / num_cases, size=resamples)
            @ values
            / num_cases
        )
        low, high = np.quantile(means, [tail_probability, 1 - tail_probability])
        return pd.DataFrame(
            [(*group_key, num_cases, counts @ values / num_cases, low, high)]
        )

    work_hours_df = filter_employable(diaries).select(
        "case_id", *labels(), hours(diaries, WORK).alias("hours")
    )
    histograms_df = work_hours_df.dropna().distinct().groupBy(*LABELS, "hours").count()
    return histograms_df.groupBy(*LABELS).applyInPandas(
        compute_interval,
        "working string, sex string, age string, diaries bigint, "
        "mean_hours double, low_hours double, high_hours double",
    )
