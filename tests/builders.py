"""Builders for small input DataFrames and files used in individual tests."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyard.operators.small import create_local_table
from tallyard.sources.tables import SCHEMAS

START = datetime(2022, 5, 1)


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after ``START``."""
    return START + timedelta(hours=hours)


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``name``."""
    return create_local_table(spark, rows, SCHEMAS[name])


def articles(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a DataFrame with one article per text and ids starting at 1."""
    rows = (
        (article_id, f"title {article_id}", text)
        for article_id, text in enumerate(texts, start=1)
    )
    return table(spark, "articles", rows)


def question(
    id_: int, tag: str | None = "Java", accepted=None, at: float = 0, delay: float = 0
):
    """Build a question row for the ``postings`` table."""
    return (
        id_,
        1,
        accepted,
        None,
        0,
        tag,
        timestamp_at_hour(at),
        timestamp_at_hour(at + delay),
    )


def make_answer(
    id_: int, parent_id: int | None, score: int = 0, at: float = 1, delay: float = 0
):
    """Build an answer row for the ``postings`` table."""
    return (
        id_,
        2,
        None,
        parent_id,
        score,
        None,
        timestamp_at_hour(at),
        timestamp_at_hour(at + delay),
    )


def diaries(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Create one diary per override dict, defaulting to an employed man of 30 with zero minutes."""
    defaults = {
        "survey_year": 2020,
        "diary_day": 2,
        "telfs": 1,
        "tesex": 1,
        "teage": 30,
    }
    defaults |= dict.fromkeys(
        ["t010101", "t020101", "t050101", "t120101", "t180101", "t180501"], 0
    )
    records = (
        {"case_id": case_id, **defaults, **row}
        for case_id, row in enumerate(overrides, start=1)
    )
    schema = ", ".join(["case_id bigint", *(f"{name} int" for name in defaults)])
    return create_local_table(
        spark, (tuple(record.values()) for record in records), schema
    )


def make_dump_line(title: str, text: str) -> str:
    """Build a well-formed article dump line."""
    return f" <page><title>{title}</title><text>{text}</text></page>  "


def write_lines(path: Path, *lines: str) -> str:
    """Write ``lines`` to a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)
