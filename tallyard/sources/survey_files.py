"""Reader for time-use survey files: unquoted CSV with hundreds of columns and identical headers.

Lines are parsed as a whole rather than field by field. This keeps query plans small and rejects
values such as ``1e3``, ``NaN`` or `` 5`` that Spark's CSV reader would accept as numbers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.errors import InputError
from tallyard.functions.columns import evaluate_once, quoted
from tallyard.functions.numbers import INTEGER_PATTERN, NUMBER_PATTERN
from tallyard.operators.small import create_local_table
from tallyard.sources.lines import read_lines

ID_COLUMN = "case_id"

# Column types from the narrowest to the widest.
_TYPES = ("int", "bigint", "double", "string")

# Matches a comma followed by a non-empty, non-numeric field.
_NON_NUMERIC_PATTERN = rf",(?!0,|{NUMBER_PATTERN}(?:,|\z))[^,]++"


@dataclass(frozen=True)
class SurveyLines:
    """The shared header and the data lines of a set of time-use survey files."""

    header: str
    lines: DataFrame

    @property
    def names(self) -> list[str]:
        """The column names from the header. The first is the case ID column."""
        return [name.strip('"') for name in self.header.split(",")]


def read_survey_files(spark: SparkSession, path: str) -> SurveyLines:
    """Read the CSV files at ``path``, each of which starts with the same header."""
    lines = read_lines(spark, path, "the time-use data")
    return _split_off_header(lines, F.col("piece_start") == 0)


def survey_from_archive(lines: DataFrame, id_column: str = ID_COLUMN) -> SurveyLines:
    """Build ``SurveyLines`` from unordered lines, detecting the header by its first field."""
    return _split_off_header(lines, F.col("line").startswith(id_column + ","))


def parse_survey(survey: SurveyLines) -> DataFrame:
    """Parse each line into a string ID and double columns, setting ``problem`` for malformed lines.

    Empty, missing and non-numeric fields become null and extra fields are ignored, so callers can
    either use malformed rows or quarantine them.
    """
    id_column, *measure_columns = survey.names
    lines = survey.lines
    cleaned_line = F.regexp_replace("line", _NON_NUMERIC_PATTERN, ",")
    cleaned_df = lines.withColumn("blanked", evaluate_once(cleaned_line))
    numeric_values = F.split("blanked", ",", len(survey.names) + 1).try_cast(
        "array<double>"
    )
    parsed_df = cleaned_df.withColumn("numbers", evaluate_once(numeric_values))
    parse_error = (
        F.when(F.size("numbers") != len(survey.names), "wrong_field_count")
        .when(F.col("line").startswith(","), "empty_id")
        .when(F.col("blanked") != F.col("line"), "not_numeric")
    )
    return parsed_df.withColumn("problem", parse_error).selectExpr(
        *map(quoted, lines.columns),
        f"substring_index(line, ',', 1) AS {quoted(id_column)}",
        *(
            f"get(numbers, {index}) AS {quoted(name)}"
            for index, name in enumerate(measure_columns, start=1)
        ),
        "problem",
    )


def infer_column_types(survey: SurveyLines) -> DataFrame:
    """Return each column's position, name, narrowest compatible type and null count in one pass."""
    num_columns = len(survey.names)
    header_df = create_local_table(
        survey.lines.sparkSession,
        enumerate([*survey.names, None]),
        "pos int, column_name string",
    )
    profile_df = header_df.join(
        F.broadcast(_profile_fields(survey.lines, num_columns)), "pos", "left"
    ).fillna(0)
    position_window = Window.orderBy("pos")
    missing_count = F.sum("line_ends").over(position_window)
    present_count = F.sum("line_ends").over(
        position_window.rowsBetween(1, Window.unboundedFollowing)
    )
    widest_type = F.get(F.lit(list(_TYPES)), F.col("widest"))
    column_stats_df = profile_df.select(
        (F.col("pos") + 1).alias("column_pos"),
        "column_name",
        F.when(present_count > F.col("empty"), widest_type)
        .otherwise("string")
        .alias("inferred_type"),
        (missing_count + F.col("empty")).alias("null_values"),
    )
    return column_stats_df.filter(F.col("column_pos") <= num_columns)


def with_inferred_types(survey: SurveyLines) -> DataFrame:
    """Parse the data lines into the header's columns, each cast to its inferred type."""
    types_by_position = dict(
        infer_column_types(survey).select("column_pos", "inferred_type").collect()
    )
    fields_df = survey.lines.select(evaluate_once(F.split("line", ",")).alias("fields"))
    return fields_df.selectExpr(
        *(
            f"CAST(nullif(get(fields, {index}), '') AS {types_by_position[index + 1]}) AS {quoted(name)}"
            for index, name in enumerate(survey.names)
        )
    )


def _split_off_header(lines: DataFrame, is_header_candidate: Column) -> SurveyLines:
    header_row = lines.filter(is_header_candidate).select("line").first()
    if header_row is None:
        raise InputError("the time-use data has no header line")
    line = F.col("line")
    mismatch_error = F.raise_error(
        F.concat(F.lit("a different header opens "), F.col("file_name"))
    )
    is_data = (
        F.when(line.isin("", header_row.line), False)
        .when(line.startswith(header_row.line.split(",")[0] + ","), mismatch_error)
        .otherwise(True)
    )
    return SurveyLines(header_row.line, lines.filter(is_data))


def _profile_fields(lines: DataFrame, num_columns: int) -> DataFrame:
    """Compute the ``widest`` type and the ``empty`` and ``line_ends`` counts per field position.

    A null sentinel marks the end of each line. Nearly all values are "0", which is valid for every
    type, so they are filtered out before any regex matching.
    """
    fields = F.slice(F.split("line", ",", num_columns + 1), 1, num_columns)
    fields_with_sentinel = F.concat(fields, F.array(F.lit(None).cast("string")))
    field = F.col("col")
    is_integer = field.rlike(rf"^{INTEGER_PATTERN}\z")
    narrowest_type_index = (
        F.when(is_integer & field.try_cast("int").isNotNull(), _TYPES.index("int"))
        .when(is_integer & field.try_cast("bigint").isNotNull(), _TYPES.index("bigint"))
        .when(field.rlike(rf"^{NUMBER_PATTERN}\z"), _TYPES.index("double"))
        .when(field != "", _TYPES.index("string"))
    )
    nonzero_df = lines.select(F.posexplode(fields_with_sentinel)).filter(
        ~field.eqNullSafe("0")
    )
    return nonzero_df.groupBy("pos").agg(
        F.max(narrowest_type_index).alias("widest"),
        F.count_if(field == "").alias("empty"),
        F.count_if(field.isNull()).alias("line_ends"),
    )
