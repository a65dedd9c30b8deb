"""Incremental loaders, one per file format.

Each takes lines from ``sources.lines.read_lines`` or from an archive with ``line_id``, parses them
in one pass, and commits the records, quarantined lines and loaded file names in one transaction.
Previously loaded files are skipped without being read, so loads are idempotent. A loaded file whose
size has changed raises an error, because its earlier lines cannot be rolled back.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.errors import InputError
from tallyard.functions.numbers import columns_to_array
from tallyard.plans.diaries.activities import minute_columns
from tallyard.sinks.store import Store, Table
from tallyard.sources import article_dump, posting_export
from tallyard.sources.lines import assign_line_ids
from tallyard.sources.survey_files import ID_COLUMN, SurveyLines, parse_survey

log = logging.getLogger(__name__)

ARTICLES = Table("articles")
POSTINGS = Table("postings")
QUARANTINE = Table("quarantine")
LOADED_FILES = Table("loaded_files")

_LAST_LINE_ID = "last_line_id"


@dataclass(frozen=True)
class LoadReport:
    """Counts of the files, lines and quarantined lines added by a load."""

    files: int
    lines: int
    quarantined: int


def cases_table(id_column: str = ID_COLUMN) -> Table:
    """Return the diary table definition, keyed by case so that the latest line takes precedence."""
    return Table("cases", key=(id_column,), version=("line_id",))


def load_articles(
    store: Store,
    lines: DataFrame,
    strict: bool = False,
    head: int = article_dump.PREFIX_LENGTH,
    tail: int = article_dump.SUFFIX_LENGTH,
) -> LoadReport:
    """Parse dump lines and append their titles and texts to ``ARTICLES``."""

    def parse(new_lines: DataFrame) -> DataFrame:
        return article_dump.parse_articles(new_lines, head, tail)

    return _load_new_files(store, lines, parse, ARTICLES, ["title", "text"], strict)


def load_postings(store: Store, lines: DataFrame, strict: bool = False) -> LoadReport:
    """Parse export lines and append them to ``POSTINGS``, keeping duplicate lines and ids."""
    return _load_new_files(
        store,
        lines,
        posting_export.parse_postings,
        POSTINGS,
        posting_export.FIELDS,
        strict,
    )


def load_survey(store: Store, survey: SurveyLines, strict: bool = False) -> LoadReport:
    """Upsert data lines into ``cases_table``, with a string id and all other columns as doubles."""

    def parse(new_lines: DataFrame) -> DataFrame:
        return parse_survey(SurveyLines(survey.header, new_lines))

    return _load_new_files(
        store, survey.lines, parse, cases_table(survey.names[0]), survey.names, strict
    )


def write_parsed_lines(
    store: Store, parsed: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Write ``columns`` of valid lines to ``table``; quarantine and return the malformed lines."""
    is_malformed = F.col("problem").isNotNull()
    written = store.route(
        parsed.withColumn("line", F.when(is_malformed, F.col("line"))),
        F.when(is_malformed, QUARANTINE.name).otherwise(table.name),
        {table: columns, QUARANTINE: ["line_id", "file_name", "line", "problem"]},
    )
    return written[QUARANTINE]


def get_line_outcomes(store: Store, table: Table) -> DataFrame:
    """Return every loaded line with either its parsed record or its ``problem``."""
    problems = store.read(QUARANTINE).select("line_id", "problem")
    return (
        store.read(table)
        .drop("file_name")
        .unionByName(problems, allowMissingColumns=True)
    )


def get_case_overview(store: Store) -> DataFrame:
    """Return each stored case's line id, codes, sum of non-null minutes and null count."""
    table = cases_table()
    versions = store.versions(table)
    activity_cols = minute_columns(versions.columns)
    other_cols = [
        name for name in versions.columns if name not in (*activity_cols, *table.key)
    ]
    measure_cols = [name for name in other_cols if name not in ("line_id", "file_name")]
    packed = versions.select(
        *table.key,
        *other_cols,
        F.array_remove(columns_to_array(activity_cols), 0.0).alias("entered"),
    )
    total_minutes = F.aggregate(
        F.array_compact("entered"), F.lit(0.0), lambda acc, x: acc + x
    )
    nulls = F.filter(F.concat("entered", columns_to_array(measure_cols)), F.isnull)
    overview = packed.select(
        *table.key,
        "line_id",
        "telfs",
        "tesex",
        "teage",
        total_minutes.alias("total_minutes"),
        F.size(nulls).alias("null_fields"),
    )
    return table.resolve(overview)


def _load_new_files(
    store: Store,
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    table: Table,
    fields: Sequence[str],
    strict: bool,
) -> LoadReport:
    if store.has(LOADED_FILES):
        lines = _exclude_loaded_files(lines, store.read(LOADED_FILES))
    if "line_id" not in lines.columns:
        lines = assign_line_ids(lines, after=store.properties.get(_LAST_LINE_ID, 0))
    with store.transaction():
        quarantined = write_parsed_lines(
            store, parse(lines), table, ["line_id", "file_name", *fields]
        )
        report = _record_loaded_files(store, lines, quarantined)
        if strict and report.quarantined:
            raise InputError(
                f"{report.quarantined} of {report.lines} lines are malformed"
            )
    log.info("loaded into %s: %s", store.path, report)
    return report


def _exclude_loaded_files(lines: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Exclude loaded files whose size is unchanged, using a filter that is pushed down to the scan.

    Only one value per file is collected to the driver, as in Spark's own input file listing.
    """
    if "file_bytes" in lines.columns:
        hash_expr = "md5(concat_ws(' ', file_bytes, file_name))"
        loaded_hashes = ", ".join(
            f"'{value}'" for (value,) in loaded_files.selectExpr(hash_expr).collect()
        )
        return (
            lines.filter(f"{hash_expr} NOT IN ({loaded_hashes})")
            if loaded_hashes
            else lines
        )
    input_files = lines.groupBy("file_name").agg(F.count("*").alias("lines"))
    new_files = input_files.join(
        loaded_files, input_files.columns, "left_anti"
    ).collect()
    return lines.filter(F.col("file_name").isin([row.file_name for row in new_files]))


def _record_loaded_files(
    store: Store, lines: DataFrame, quarantined: DataFrame
) -> LoadReport:
    """Record the new lines' source files and the highest line id, and return the load counts."""
    file_size = (
        F.col("file_bytes")
        if "file_bytes" in lines.columns
        else F.lit(None).cast("bigint")
    )
    sources = lines.select("line_id", "file_name", file_size.alias("file_bytes"))
    outcomes = sources.unionByName(
        quarantined.select("file_name", "problem"), allowMissingColumns=True
    )
    file_stats = outcomes.groupBy("file_name").agg(
        F.count("line_id").alias("lines"),
        F.count("problem").alias("quarantined"),
        F.max("line_id").alias(_LAST_LINE_ID),
        F.max("file_bytes").alias("file_bytes"),
    )
    previous_files = store.read(LOADED_FILES) if store.has(LOADED_FILES) else None
    upserted = store.upsert(LOADED_FILES, file_stats)
    if previous_files is not None and (
        changed := upserted.join(previous_files, "file_name", "left_semi").first()
    ):
        raise InputError(f"{changed.file_name} has changed since it was loaded")
    totals = upserted.agg(
        F.count("*"), F.sum("lines"), F.sum("quarantined"), F.max(_LAST_LINE_ID)
    )
    *counts, max_line_id = (value or 0 for value in totals.first())
    store.properties[_LAST_LINE_ID] = max(
        store.properties.get(_LAST_LINE_ID, 0), max_line_id
    )
    return LoadReport(*counts)
