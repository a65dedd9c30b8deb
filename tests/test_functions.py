"""Tests for the column expression helpers."""

from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyard.functions import numbers, text, times
from tallyard.functions.columns import evaluate_once
from tallyard.operators.small import create_local_table
from tests.comparing import get_physical_plan


def evaluate(spark, column, *texts):
    df = create_local_table(spark, [(value,) for value in texts], "text string")
    return [row[0] for row in df.select(column).collect()]


def test_tokens_are_split_on_ascii_spaces_only(spark):
    actual = evaluate(spark, text.tokens("text"), " a  b\tc d\u00a0e ", "", None)
    assert actual == [["a", "b\tc", "d\u00a0e"], [], []]


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        ("Java", ["Java"]),
        ("JavaScript Java Java C++", ["JavaScript", "Java", "Java", "C++"]),
        ("Java, java [[Java]] \tJava Java\n C+ CC", []),
        ("Visual Basic", []),
        ("a\\E.* axE", ["a\\E.*"]),
        (None, []),
    ],
)
def test_mentions_match_whole_tokens_only(spark, written, expected):
    words = ["Java", "JavaScript", "C++", "Visual Basic", "a\\E.*"]
    assert evaluate(spark, text.all_mentions("text", words), written) == [expected]
    mention_flags = F.array(*(text.mentions("text", word) for word in words))
    assert evaluate(spark, mention_flags, written) == [
        [word in expected for word in words]
    ]


def test_extract_loose_matches_preserves_overlapping_names(spark):
    words = ["C", "C++", "Objective", "Objective-C", "Haskell"]
    texts = ["objective-c!", "Objective-C++", "abc c# c3", "Has\u212aell", "(HASKELL)"]
    expected = [
        ["C", "Objective", "Objective-C"],
        ["C++", "Objective"],
        [],
        [],
        ["Haskell"],
    ]
    for source in ("text", text.extract_loose_matches("text", words)):
        matches = F.array(
            *(F.when(text.loosely_mentions(source, word), word) for word in words)
        )
        assert evaluate(spark, F.array_compact(matches), *texts) == expected


def test_row_sum_handles_very_wide_rows(spark):
    names = [f"column {i}" for i in range(900)]
    wide_df = spark.range(1).selectExpr(
        *(f"int(id) + {2**31 - 1} AS `{name}`" for name in names)
    )
    assert wide_df.select(numbers.row_sum(names)).first()[0] == 900 * (2**31 - 1)


def test_row_sum_null_handling(spark):
    df = create_local_table(spark, [(1, None, 2)], "a int, b int, c int")
    sums = df.select(numbers.row_sum("abc"), numbers.row_sum("abc", null_as_zero=True))
    assert tuple(sums.first()) == (None, 3)


def test_integer_divide_truncates_toward_zero(spark):
    df = create_local_table(spark, [(7, 2), (-7, 2), (1, 0)], "a bigint, b bigint")
    quotients = df.select(numbers.integer_divide(F.col("a"), F.col("b")))
    assert [row[0] for row in quotients.collect()] == [3, -3, None]


def test_ratio_sort_key_orders_beyond_double_precision(spark):
    base = 10**17
    ratios = [
        (base - 2, base - 1),
        (base - 1, base),
        (base - 3, base - 2),
        (1, 3),
        (5, 5),
    ]
    df = create_local_table(spark, ratios, "part bigint, whole bigint")
    ordered = df.orderBy(
        numbers.ratio_sort_key(F.col("part"), F.col("whole"))
    ).collect()
    assert list(map(tuple, ordered)) == sorted(
        ratios, key=lambda ratio: Fraction(*ratio)
    )


def test_time_differences_ignore_daylight_saving(spark):
    timestamps = [(datetime(2021, 3, 14, 1), datetime(2021, 3, 14, 4, 0, 0, 7))]
    df = create_local_table(spark, timestamps, "start timestamp_ntz, end timestamp_ntz")
    elapsed = df.select(times.micros_between(F.col("start"), F.col("end"))).first()[0]
    assert elapsed == 3 * times.MICROS_PER_HOUR + 7


def test_evaluate_once_prevents_inlining_into_filters(spark):
    split_col = evaluate_once(F.split(F.col("id").cast("string"), "1")).alias("pieces")
    filtered = spark.range(20).select(split_col).filter(F.size("pieces") > 1)
    assert get_physical_plan(filtered).count("split(") == 1
