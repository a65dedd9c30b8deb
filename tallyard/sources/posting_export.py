"""Parser for the question-and-answer export: CSV with no header or quoting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import evaluate_once
from tallyard.functions.numbers import INTEGER_PATTERN

# The leading integer fields of a line, in order, as (name, data type, nullable).
_INTEGER_FIELDS = (
    ("posting_type", "int", False),
    ("id", "bigint", False),
    ("accepted_answer", "bigint", True),
    ("parent_id", "bigint", True),
    ("score", "int", False),
)
FIELDS = (*(name for name, _, _ in _INTEGER_FIELDS), "tag")


def parse_postings(lines: DataFrame) -> DataFrame:
    """Parse each line into six typed columns, setting ``problem`` for malformed lines.

    Empty posting references and empty or missing tags become null. Fields after the tag are ignored.
    """
    fields_df = lines.withColumn(
        "fields", evaluate_once(F.split("line", ",", len(FIELDS) + 1))
    )
    raw_values = {
        name: F.expr(f"nullif(get(fields, {index}), '')")
        for index, name in enumerate(FIELDS)
    }
    parsed_values = raw_values | {
        name: raw_values[name].try_cast(dtype) for name, dtype, _ in _INTEGER_FIELDS
    }

    # The regex rejects whitespace that a cast would accept; the cast rejects out-of-range values.
    field_patterns = (
        f"(?:{INTEGER_PATTERN}){'?' if nullable else ''}"
        for _, _, nullable in _INTEGER_FIELDS
    )
    has_invalid_integer = ~F.col("line").rlike(rf"^{','.join(field_patterns)}(?:,|\z)")
    for name, _, _ in _INTEGER_FIELDS:
        has_invalid_integer |= (
            raw_values[name].isNotNull() & parsed_values[name].isNull()
        )
    has_too_few_fields = F.size("fields") < len(_INTEGER_FIELDS)
    parse_error = F.when(has_too_few_fields, "too_few_fields").when(
        has_invalid_integer, "bad_integer"
    )

    validated_df = fields_df.withColumn("problem", evaluate_once(parse_error))
    typed_columns = (
        F.when(F.col("problem").isNull(), parsed_values[name]).alias(name)
        for name in FIELDS
    )
    return validated_df.select(*lines.columns, *typed_columns, "problem")
