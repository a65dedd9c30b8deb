"""Per-activity metrics. Diaries are sparse, so zeros are filtered out in the scan stage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import nested_literal
from tallyard.functions.numbers import columns_to_array
from tallyard.operators.ranking import top_per_group
from tallyard.operators.small import create_local_table
from tallyard.plans.diaries.activities import (
    CODE_LENGTHS,
    DOCUMENTED_RULES,
    NO_GROUP,
    RULE_SETS,
    minute_columns,
)
from tallyard.plans.diaries.summary import LABELS, filter_employable, labels


def to_long_format(diaries: DataFrame) -> DataFrame:
    """Unpivot to one row per case and activity, dropping zeros and adding the activity group."""
    columns = minute_columns(diaries.columns)
    groups = [
        next(iter(DOCUMENTED_RULES.groups_of(name)), NO_GROUP) for name in columns
    ]
    entries_df = _unpivot_nonzero_minutes(diaries, "case_id").distinct()
    return entries_df.select(
        "case_id",
        _lookup_by_position(columns).alias("activity"),
        "minutes",
        _lookup_by_position(groups).alias("activity_group"),
    )


def audit_column_groups(diaries: DataFrame) -> DataFrame:
    """Return each minute column's groups under each rule set, with its total over all rows."""
    mapping_df = create_local_table(
        diaries.sparkSession,
        (
            (position, rules.name, name, group)
            for position, name in enumerate(minute_columns(diaries.columns))
            for rules in RULE_SETS.values()
            for group in rules.groups_of(name) or [NO_GROUP]
        ),
        "position int, rule_set string, column_name string, activity_group string",
    )
    totals_df = (
        _unpivot_nonzero_minutes(diaries)
        .groupBy("position")
        .agg(F.sum("minutes").alias("total_minutes"))
    )
    return (
        mapping_df.join(F.broadcast(totals_df), "position", "left")
        .fillna(0)
        .drop("position")
    )


def compute_hierarchy_totals(diaries: DataFrame) -> DataFrame:
    """Aggregate minutes and participants per category, subcategory and activity, even if unused."""
    prefixes = [
        [name[:n] for n in CODE_LENGTHS] for name in minute_columns(diaries.columns)
    ]
    exploded_prefix = F.explode(
        F.get(nested_literal(prefixes, "array<array<string>>"), F.col("position"))
    )
    per_case_df = (
        _distinct_positive_entries(diaries)
        .withColumn("code_prefix", exploded_prefix)
        .groupBy("case_id", "code_prefix")
        .agg(F.sum("minutes").alias("minutes"))
    )
    per_prefix_df = per_case_df.groupBy("code_prefix").agg(
        F.sum("minutes").alias("total_minutes"), F.count("*").alias("participants")
    )
    prefix_rows = sorted({(prefix,) for levels in prefixes for prefix in levels})
    all_prefixes_df = create_local_table(
        diaries.sparkSession, prefix_rows, "code_prefix string"
    )
    num_cases = diaries.agg(F.count_distinct("case_id")).scalar()
    totals_df = all_prefixes_df.join(
        F.broadcast(per_prefix_df), "code_prefix", "left"
    ).fillna(0)
    return totals_df.withColumns(
        {
            "participation": F.try_divide("participants", num_cases),
            "minutes_per_participant": F.try_divide("total_minutes", "participants"),
        }
    )


def get_top_activities(diaries: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` activities by total minutes for each population group."""
    employable_df = filter_employable(diaries)
    group_sizes_df = employable_df.groupBy(*labels()).agg(
        F.count_distinct("case_id").alias("diaries")
    )
    totals_df = (
        _distinct_positive_entries(employable_df, *labels())
        .groupBy(*LABELS, "position")
        .agg(F.sum("minutes").alias("total_minutes"))
    )
    top_df = top_per_group(
        totals_df, LABELS, [F.desc("total_minutes"), "position"], top_n
    )
    return top_df.join(F.broadcast(group_sizes_df), list(LABELS)).select(
        *LABELS,
        "place",
        _lookup_by_position(minute_columns(diaries.columns)).alias("activity"),
        "total_minutes",
        (F.col("total_minutes") / F.col("diaries")).alias("mean_minutes"),
    )


def _unpivot_nonzero_minutes(
    diaries: DataFrame, *id_columns: Column | str
) -> DataFrame:
    """Unpivot minute columns to ``position`` and ``minutes``, dropping zeros but keeping nulls."""
    array_df = diaries.select(
        *id_columns, columns_to_array(minute_columns(diaries.columns)).alias("day")
    )
    exploded_df = array_df.select(
        "*", F.posexplode_outer("day").alias("position", "minutes")
    ).drop("day")
    return exploded_df.filter(~F.col("minutes").eqNullSafe(0))


def _distinct_positive_entries(
    diaries: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Return distinct positive entries, shuffled as one row per case and partitioned by case."""
    positive_df = _unpivot_nonzero_minutes(diaries, "case_id", *extra_keys).filter(
        F.col("minutes") > 0
    )
    group_keys = positive_df.drop("position", "minutes").columns
    entries = F.collect_set(F.struct("position", "minutes")).alias("entries")
    return (
        positive_df.groupBy(*group_keys)
        .agg(entries)
        .select(*group_keys, F.inline("entries"))
    )


def _lookup_by_position(values: Sequence[str]) -> Column:
    return F.get(nested_literal(values, "array<string>"), F.col("position"))
