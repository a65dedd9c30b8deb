"""The time-use report: mean hours per population group, with DataFrame, SQL and typed APIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tallyard.errors import InputError
from tallyard.functions.columns import quoted
from tallyard.operators.ranking import place
from tallyard.plans.diaries.activities import AS_CODED_RULES, GROUPS, ActivityRules
from tallyard.plans.diaries.summary import LABELS, summarize
from tallyard.sources.survey_files import parse_survey, read_survey_files
from tallyard.workspace import materialize

# Schema shared by per-person summaries and per-group averages.
TIME_USE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in LABELS]
    + [StructField(name, DoubleType()) for name in GROUPS]
)


def compute_rounded_averages(summary: DataFrame) -> DataFrame:
    """Compute mean hours per population group, rounded half away from zero to one decimal."""
    means = (F.expr(_rounded_mean_sql(name)).alias(name) for name in GROUPS)
    return summary.groupBy(*LABELS).agg(*means)


def in_order(averages: DataFrame, descending: Sequence[str] = ()) -> DataFrame:
    """Sort by label (ascending unless in ``descending``) and add the row number as ``place``."""
    sort_keys = [F.desc(name) if name in descending else F.asc(name) for name in LABELS]
    return averages.withColumn("place", place(sort_keys)).orderBy("place")


def build_report_from_files(
    spark: SparkSession, path: str, rules: ActivityRules = AS_CODED_RULES
) -> DataFrame:
    """Build the report from every data line of the CSV files at ``path``.

    Columns and activity groups are derived from the header. Non-numeric fields are treated as null.
    """
    diaries = parse_survey(read_survey_files(spark, path))
    averages = materialize(
        compute_rounded_averages(summarize(diaries, rules)), "time-use-report"
    )
    return in_order(averages, descending=("sex", "age"))


def report_text(report_df: DataFrame) -> str:
    """Format the report as a fixed-width text table, sorted by ``place``."""
    columns = [*LABELS, *GROUPS]
    rows = [columns, *report_df.orderBy("place").select(*columns).collect()]
    cells = [["" if value is None else str(value) for value in row] for row in rows]
    return "\n".join("{:<13}{:<8}{:<8}{:>13}{:>17}{:>18}".format(*row) for row in cells)


def build_report_sql(view: str) -> str:
    """Build the Spark SQL report query over a summary ``view``, sorted by label descending."""
    means = "".join(f"       {_rounded_mean_sql(name)} AS {name},\n" for name in GROUPS)
    return (
        f"SELECT working, sex, age,\n{means}"
        "       row_number() OVER (ORDER BY working DESC, sex DESC, age DESC) AS place\n"
        f"FROM {quoted(view)}\n"
        "GROUP BY working, sex, age\n"
        "ORDER BY place"
    )


def build_report_from_view(summary: DataFrame, view: str) -> DataFrame:
    """Register the summary as a temporary ``view`` for SQL users and run the report query on it."""
    summary.createOrReplaceTempView(quoted(view))
    return summary.sparkSession.sql(build_report_sql(view))


def enforce_time_use_schema(df: DataFrame) -> DataFrame:
    """Project to ``TIME_USE_SCHEMA``; raise ``InputError`` on a missing field or type mismatch."""
    actual_types = dict(df.dtypes)
    for field in TIME_USE_SCHEMA:
        expected = field.dataType.simpleString()
        if actual_types.get(field.name) != expected:
            actual = actual_types.get(field.name, "missing")
            raise InputError(
                f"the field {field.name} must be {expected}, but is {actual}"
            )
    return df.to(TIME_USE_SCHEMA)


def compute_typed_averages(summary: DataFrame) -> DataFrame:
    """Run ``compute_rounded_averages``, enforcing ``TIME_USE_SCHEMA`` on its input and output."""
    return enforce_time_use_schema(
        compute_rounded_averages(enforce_time_use_schema(summary))
    )


def _rounded_mean_sql(column: str) -> str:
    """Build SQL for mean hours, using decimal sums and integer division to round ties exactly.

    A tenth of an hour is 6 minutes, so an offset of 3 minutes per row rounds half away from zero.
    Values that overflow the decimal type are summed separately as doubles.
    """
    as_decimal = f"try_cast({column} * 60 AS DECIMAL(27, 9))"
    count = f"nullif(count({column}), 0)"
    minutes = f"coalesce(sum({as_decimal}), 0)"
    exact_mean = (
        f"({minutes} + if({minutes} < 0, -3, 3) * {count}) div (6 * {count}) / 10"
    )
    overflow_sum = f"sum(if({as_decimal} IS NULL, {column}, 0))"
    return f"if({overflow_sum} != 0, round(({overflow_sum} + double({minutes}) / 60) / {count}, 1), {exact_mean})"
