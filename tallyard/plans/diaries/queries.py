"""Entry points for the time-use jobs, which read a directory of input tables.

Jobs that write tables use ``output_dir``, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.plans.diaries import (
    breakdown,
    categories,
    groups,
    report,
    validation,
    yearly,
)
from tallyard.plans.diaries.summary import summarize
from tallyard.sinks.store import Store
from tallyard.sources.lines import export_lines
from tallyard.sources.survey_files import survey_from_archive
from tallyard.sources.tables import read_table
from tallyard.workspace import new_scratch_folder


def time_use_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and print the report from the archived CSV files, using the as-coded rules.

    Returns one row per population group of employable people, with mean daily hours to one decimal.
    Every data line is included, but totals with an unparseable field are excluded from the mean.
    """
    archive = survey_from_archive(read_table(spark, data_dir, "survey_lines"))
    csv_dir = export_lines(archive.lines, archive.header)
    report_df = report.build_report_from_files(spark, csv_dir)
    print(report.report_text(report_df))
    return report_df


def time_use_report_sql(
    spark: SparkSession, data_dir: str, view: str = "time_use_summary"
) -> DataFrame:
    """Register the summary as a view for SQL users and build the report from it.

    Returns mean hours per population group to one decimal, using the documented rules and including
    duplicates. See ``report.build_report_sql`` for the query.
    """
    return report.build_report_from_view(
        summarize(read_table(spark, data_dir, "diaries")), view
    )


def time_use_report_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report, enforcing the same schema on the aggregation's input and output.

    The values match ``time_use_report_sql``, with groups sorted in ascending order.
    """
    summary = summarize(read_table(spark, data_dir, "diaries"))
    return report.in_order(report.compute_typed_averages(summary))


def time_use_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employable person's diary as demographic labels and hours per activity group.

    Duplicates are kept. Totals are unrounded, and null if any of their minute columns is null.
    """
    return summarize(read_table(spark, data_dir, "diaries"), keep=["case_id"])


def time_use_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report under the two rule sets for classifying travel.

    Returns each population group's unrounded mean hours of work and other activities under both
    rule sets, including duplicates.
    """
    return groups.compare_rule_sets(read_table(spark, data_dir, "diaries"))


def time_use_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report by every combination of its three labels, adding median work hours.

    The label ``all`` marks a subtotal, which averages over people rather than groups. Cases are
    deduplicated.
    """
    return groups.compute_subtotals(read_table(spark, data_dir, "diaries"))


def time_use_weighted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the population's yearly time use from survey weights.

    Returns one row per year and population group. Only distinct cases with a positive, finite
    weight are included; ``people`` is the sum of the weights.
    """
    return groups.compute_weighted_trend(read_table(spark, data_dir, "diaries"))


def time_use_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each group's mean work hours.

    The bounds come from 200 seeded resamples of the distinct cases that have no missing work
    minutes.
    """
    return groups.bootstrap_work_hours(read_table(spark, data_dir, "diaries"))


def time_use_yearly_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally add the latest year to the cumulative report, reusing earlier years' totals.

    Each row covers a population group's diaries through that year, including duplicates.
    """
    diaries = read_table(spark, data_dir, "diaries")
    [(latest_year,)] = diaries.agg(F.max("survey_year")).collect()
    store = Store(spark, output_dir or new_scratch_folder(spark, "yearly-totals"))
    yearly.load_yearly_totals(store, diaries.filter(F.col("survey_year") < latest_year))
    yearly.load_yearly_totals(
        store, diaries.filter(F.col("survey_year") == latest_year)
    )
    return yearly.compute_cumulative_averages(store)


def diary_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the diaries into clean and quarantine tables, and report validation failures.

    Returns one row per case and failure: a duplicate case, an invalid status, sex or age, missing
    or negative minutes, or a day that does not total 1,440 minutes.
    """
    store = Store(spark, output_dir or new_scratch_folder(spark, "validated-diaries"))
    return validation.validate_diaries(store, read_table(spark, data_dir, "diaries"))


def diary_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the minute columns for tools that expect one row per case and activity.

    Zeros and duplicates are dropped; null and negative minutes are kept.
    """
    return breakdown.to_long_format(read_table(spark, data_dir, "diaries"))


def activity_column_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how each rule set maps minute columns to activity groups.

    Returns one row per rule set, column and group, with ``none`` for unmapped columns.
    ``total_minutes`` sums the column over all rows, without filtering or deduplication.
    """
    return breakdown.audit_column_groups(read_table(spark, data_dir, "diaries"))


def activity_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minutes and participants at all three levels of the activity code hierarchy.

    Returns one row per code prefix. Only positive minutes are included, and each case counts as one
    participant per prefix, however many of its activities match.
    """
    return breakdown.compute_hierarchy_totals(read_table(spark, data_dir, "diaries"))


def top_activities_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten activities by total minutes for each population group.

    Only positive minutes are included, and cases are deduplicated. ``mean_minutes`` averages over
    everyone in the group, including non-participants.
    """
    return breakdown.get_top_activities(read_table(spark, data_dir, "diaries"))


def activity_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily minutes between activity categories to identify time-use trade-offs.

    Returns one row per pair of categories. Only the distinct cases that total exactly 1,440
    minutes are used.
    """
    return categories.compute_correlations(read_table(spark, data_dir, "diaries"))


def activity_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of daily minutes per category.

    Returns one row per component and category, using the cases that total exactly 1,440 minutes.
    ``variance_share`` is the component's explained variance ratio.
    """
    return categories.compute_principal_components(
        read_table(spark, data_dir, "diaries")
    )
