"""Tests for loading raw files into a store. The malformed lines are synthetic."""

import gzip

import pandas as pd
import pytest

from tallyard import InputError
from tallyard.plans.loads import loading, queries
from tallyard.plans.loads.loading import LoadReport
from tallyard.sinks.store import Store
from tallyard.sources.lines import read_lines
from tallyard.sources.survey_files import read_survey_files
from tests.builders import make_dump_line, table, write_lines
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_only_new_files_are_loaded(spark, store):
    first = [
        (1, "a", make_dump_line("A", "x")),
        (2, "a", make_dump_line("A", "x")),
        (3, "a", " cut "),
    ]
    second = [(4, "b", make_dump_line("B", "y"))]
    reports = [
        loading.load_articles(store, table(spark, "article_lines", lines))
        for lines in (first, first, first + second)
    ]
    assert reports == [LoadReport(1, 3, 1), LoadReport(0, 0, 0), LoadReport(1, 1, 0)]
    reopened = Store(spark, store.path)
    articles = reopened.read(loading.ARTICLES)
    assert collect_sorted_rows(articles, "line_id", "title") == [
        (1, "A"),
        (2, "A"),
        (4, "B"),
    ]
    assert collect_sorted_rows(reopened.read(loading.QUARANTINE)) == [
        (3, "a", " cut ", "no_mark")
    ]


def test_incremental_load_does_not_reread_loaded_files(spark, store, tmp_path):
    input_dir = write_lines(tmp_path / "in/a b.csv", "1,1,,,0")
    gzip_path = tmp_path / "in/b.csv.gz"
    gzip_path.write_bytes(gzip.compress(b"1,2,,,0\n"))
    assert loading.load_postings(store, read_lines(spark, input_dir)) == LoadReport(
        2, 2, 0
    )
    # Corrupt the loaded file so that reading it again would fail.
    gzip_path.write_bytes(b"?" * gzip_path.stat().st_size)
    write_lines(tmp_path / "in/c.csv", "1,3,,,0")
    assert loading.load_postings(store, read_lines(spark, input_dir)) == LoadReport(
        1, 1, 0
    )
    assert collect_sorted_rows(store.read(loading.POSTINGS), "line_id", "id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("archived", [False, True])
def test_rejects_file_appended_to_after_load(spark, store, tmp_path, archived):
    def make_source(*lines):
        if archived:
            return table(
                spark, "posting_lines", [(n, "a.csv", s) for n, s in enumerate(lines)]
            )
        return read_lines(spark, write_lines(tmp_path / "in/a.csv", *lines))

    loading.load_postings(store, make_source("1,1,,,0"))
    with pytest.raises(InputError, match="a.csv has changed since it was loaded"):
        loading.load_postings(store, make_source("1,1,,,0", "1,2,,,0"))
    assert collect_sorted_rows(store.read(loading.POSTINGS), "id") == [(1,)]


def test_posting_file_load_supports_strict_mode(spark, awkward_dir):
    with pytest.raises(InputError, match="lines are malformed"):
        queries.posting_file_load(spark, awkward_dir, strict=True)


def test_strict_load_with_malformed_line_commits_nothing(spark, store):
    loading.load_postings(
        store, table(spark, "posting_lines", [(1, "a", "1,1,,,0")]), strict=True
    )
    mixed_df = table(spark, "posting_lines", [(2, "b", "1,2,,,0"), (3, "b", "1,x,,,0")])
    with pytest.raises(InputError, match="1 of 2 lines"):
        loading.load_postings(store, mixed_df, strict=True)
    for reader in (store, Store(spark, store.path)):
        assert collect_sorted_rows(reader.read(loading.POSTINGS), "id") == [(1,)]
        assert reader.read(loading.QUARANTINE).isEmpty()
    assert loading.load_postings(store, mixed_df) == LoadReport(1, 2, 1)


def test_later_survey_release_upserts_valid_cases(spark, store, tmp_path):
    header = "case_id,teage,t010101"
    input_dir = write_lines(
        tmp_path / "in/b.csv", header, "01,20,1", "1,30,2", "02,40,3", "01,21,"
    )
    loading.load_survey(store, read_survey_files(spark, input_dir))
    write_lines(tmp_path / "in/a.csv", header, "1,31,4", "02,85+,5")
    for _ in range(2):
        loading.load_survey(store, read_survey_files(spark, input_dir))
        cases = store.read(loading.cases_table()).select(*header.split(","))
        assert cases.dtypes == [
            ("case_id", "string"),
            ("teage", "double"),
            ("t010101", "double"),
        ]
        assert collect_sorted_rows(cases) == [
            ("01", 21, None),
            ("02", 40, 3),
            ("1", 31, 4),
        ]
        quarantine = store.read(loading.QUARANTINE)
        assert collect_sorted_rows(quarantine, "line", "problem") == [
            ("02,85+,5", "not_numeric")
        ]


def test_schema_inference_preserves_all_values(spark, data_dir):
    typed_df = queries.survey_inferred_table(spark, data_dir)
    converters = [
        {"string": str, "double": float}.get(dtype, int) for _, dtype in typed_df.dtypes
    ]
    expected = []
    for line in pd.read_parquet(f"{data_dir}/survey_lines.parquet").line:
        fields = line.split(",")
        if line and fields != typed_df.columns:
            padded = zip(converters, fields + [""] * len(converters))
            expected.append(
                tuple(convert(field) if field else None for convert, field in padded)
            )
    assert_same_rows(collect_sorted_rows(typed_df), expected)
