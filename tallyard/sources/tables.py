"""Input tables, each stored as a ``<name>.parquet`` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "line_id bigint, file_name string, line string"
_POSTING_FIELDS_DDL = (
    "posting_type int, accepted_answer bigint, parent_id bigint, score int, tag string"
)
_POSTINGS_SCHEMA = f"id bigint, {_POSTING_FIELDS_DDL}, created_at timestamp_ntz, received_at timestamp_ntz"

# Explicit schemas avoid a Spark job to read the Parquet footers. The diaries schema is inferred,
# because its activity columns change between survey editions.
SCHEMAS = {
    "article_lines": _LINES_SCHEMA,
    "posting_lines": _LINES_SCHEMA,
    "survey_lines": _LINES_SCHEMA,
    "articles": "article_id bigint, title string, text string",
    "article_edits": (
        "edit_id bigint, article_id bigint, is_deleted boolean, title string, text string, "
        "edited_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "postings": _POSTINGS_SCHEMA,
    "drifting_postings": _POSTINGS_SCHEMA,
    "posting_changes": (
        f"change_id bigint, posting_id bigint, is_deleted boolean, {_POSTING_FIELDS_DDL}, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "diaries": None,
    "languages": "lang_index int, lang string",
    "keyword_lists": "list_id bigint, list_pos int, keyword string",
    "center_sets": "set_name string, center_index int, x int, y int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name``."""
    reader = spark.read if SCHEMAS[name] is None else spark.read.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
