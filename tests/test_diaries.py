"""Tests for time-use job behavior that the SQL equivalence tests cannot cover."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyard import InputError
from tallyard.plans.diaries import (
    categories,
    groups,
    queries,
    report,
    validation,
    yearly,
)
from tallyard.plans.diaries.activities import (
    AS_CODED_RULES,
    DOCUMENTED_RULES,
    OTHER,
    PRIMARY_NEEDS,
    WORK,
)
from tallyard.plans.diaries.summary import summarize
from tallyard.session import settings
from tallyard.sinks.store import Store
from tallyard.sources.tables import read_table
from tests import brute_force
from tests.builders import diaries, write_lines
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("column", "documented", "as_coded"),
    [
        ("t010101", [PRIMARY_NEEDS], [PRIMARY_NEEDS]),
        ("t180301", [PRIMARY_NEEDS], [PRIMARY_NEEDS, OTHER]),
        ("t050101", [WORK], [WORK]),
        ("t180501", [WORK], [OTHER]),
        ("t180201", [OTHER], [OTHER]),
        ("t170101", [], []),
    ],
)
def test_activity_rules(column, documented, as_coded):
    assert (DOCUMENTED_RULES.groups_of(column), AS_CODED_RULES.groups_of(column)) == (
        documented,
        as_coded,
    )


@pytest.mark.parametrize(
    ("code", "label", "expected"),
    [
        (
            "teage",
            "age",
            {14: "elder", 15: "young", 22: "young", 23: "active", 55: "active"},
        ),
        ("teage", "age", {56: "elder", None: "elder"}),
        ("tesex", "sex", {1: "male", 2: "female", None: "female"}),
        ("telfs", "working", {0: "not working", 2: "working", 4: "not working"}),
        ("telfs", "working", {1: "working", 5: None, None: None}),
    ],
)
def test_maps_survey_codes_to_labels(spark, code, label, expected):
    summary_df = summarize(
        diaries(spark, ({code: value} for value in expected)), keep=[code]
    )
    non_null_labels = {value: name for value, name in expected.items() if name}
    assert dict(collect_sorted_rows(summary_df, code, label)) == non_null_labels


@pytest.mark.parametrize(
    ("dropped", "message"),
    [(["tesex"], "lack the column tesex"), (["t050101", "t180501"], WORK)],
)
def test_summary_raises_on_missing_columns(spark, dropped, message):
    with pytest.raises(InputError, match=message):
        summarize(diaries(spark, [{}]).drop(*dropped))


def test_summary_pushes_down_filter_and_prunes_ungrouped_columns(spark, awkward_dir):
    plan = get_physical_plan(queries.time_use_summary(spark, awkward_dir))
    assert "LessThanOrEqual(telfs,4)" in plan
    assert "t170101" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("minutes", "expected"),
    [
        ([1, 5], 0.1),
        ([-1, -5], -0.1),
        ([1, 4], 0.0),
        ([6, 36], 0.4),
        ([87, None], 1.5),
        ([None], None),
    ],
)
def test_averages_round_half_away_from_zero(spark, minutes, expected):
    summary_df = summarize(diaries(spark, ({"t050101": value} for value in minutes)))
    for averages_df in (
        report.compute_typed_averages(summary_df),
        report.build_report_from_view(summary_df, "people"),
    ):
        assert collect_sorted_rows(averages_df, WORK) == [(expected,)]


def test_registered_view_is_queryable_with_sql(spark):
    summary_df = summarize(diaries(spark, [{"tesex": 2}, {"tesex": 1}]))
    report_rows = report.build_report_from_view(summary_df, "my people").collect()
    assert [row.sex for row in report_rows] == ["male", "female"]
    assert spark.sql(report.build_report_sql("my people")).collect() == report_rows
    assert collect_sorted_rows(spark.table("`my people`")) == collect_sorted_rows(
        summary_df
    )


def test_time_use_schema_is_enforced(spark):
    summary_df = summarize(diaries(spark, [{}]), keep=["case_id"])
    assert (
        report.compute_typed_averages(summary_df).dtypes
        == report.enforce_time_use_schema(summary_df).dtypes
    )
    with pytest.raises(InputError, match="sex must be string, but is missing"):
        report.enforce_time_use_schema(summary_df.drop("sex"))
    with pytest.raises(InputError, match=f"{WORK} must be double, but is int"):
        report.enforce_time_use_schema(summary_df.withColumn(WORK, F.lit(1)))


def test_report_reads_columns_from_csv_header(spark, tmp_path):
    header = "person,t059999,teage,t180177,tesex,t180599,telfs"
    input_dir = write_lines(
        tmp_path / "a.csv", header, "1,90,20,30,2,60,1", "2,NA,60,6,1,0,3", "3"
    )
    averages_df = report.build_report_from_files(spark, input_dir)
    assert list(map(tuple, averages_df.collect())) == [
        ("not working", "male", "elder", 0.1, None, 0.1, 1),
        ("working", "female", "young", 0.5, 1.5, 1.5, 2),
    ]
    last_line = report.report_text(averages_df).splitlines()[2]
    assert last_line.split() == "working female young 0.5 1.5 1.5".split()
    with pytest.raises(InputError, match=OTHER):
        report.build_report_from_files(spark, input_dir, DOCUMENTED_RULES)


@pytest.mark.parametrize("digits", [19, 30])
def test_very_large_value_affects_only_its_own_group(spark, tmp_path, digits):
    header = "case_id,telfs,tesex,teage,t010101,t020101,t050101"
    minutes = 6 * 10 ** (digits - 1)
    lines = [f"1,1,1,30,{minutes},3,0", "2,1,1,30,0,3,0", "3,1,2,30,9,0,0"]
    report_df = report.build_report_from_files(
        spark, write_lines(tmp_path / "a.csv", header, *lines)
    )
    assert_same_rows(
        collect_sorted_rows(report_df, "sex", PRIMARY_NEEDS, OTHER),
        [("female", 0.2, 0.0), ("male", minutes / 120, 0.1)],
    )


def test_validation_deduplicates_cases_and_preserves_all_columns(spark, tmp_path):
    full_day = {"t010101": 1000, "t180501": 440}
    diaries_df = diaries(
        spark, [full_day, {**full_day, "case_id": 1}, {"teage": 14, "t020101": -5}]
    )
    for _ in range(2):
        validation.validate_diaries(Store(spark, str(tmp_path)), diaries_df)
    store = Store(spark, str(tmp_path))
    assert (
        collect_sorted_rows(store.read(validation.CLEAN), *diaries_df.columns)
        == collect_sorted_rows(diaries_df)[:1]
    )
    quarantined = collect_sorted_rows(
        store.read(validation.QUARANTINE), *diaries_df.columns, "problems"
    )
    assert quarantined == [
        (
            *collect_sorted_rows(diaries_df)[2],
            ["bad_age", "negative_minutes", "not_full_day"],
        )
    ]


def test_reloading_year_overwrites_only_that_year(spark, tmp_path):
    def load_and_get_averages(*rows):
        yearly.load_yearly_totals(Store(spark, str(tmp_path)), diaries(spark, rows))
        averages_df = yearly.compute_cumulative_averages(Store(spark, str(tmp_path)))
        return collect_sorted_rows(averages_df, "survey_year", "diaries", WORK)

    diary_2019 = {"survey_year": 2019, "t050101": 60}
    diary_2020 = {"survey_year": 2020, "t050101": 180}
    assert load_and_get_averages(diary_2019, diary_2020) == [
        (2019, 1, 1.0),
        (2020, 2, 2.0),
    ]
    assert load_and_get_averages({**diary_2019, "t050101": 300}) == [
        (2019, 1, 5.0),
        (2020, 2, 4.0),
    ]
    assert load_and_get_averages({**diary_2019, "telfs": 5}) == [(2020, 1, 3.0)]


def test_bootstrap_intervals_match_normal_approximation(spark):
    rng = np.random.default_rng(1)
    minutes_by_sex = {
        1: rng.integers(0, 600, 900),
        2: rng.integers(0, 600, 400) * (rng.random(400) < 0.3),
    }
    cases = [
        {"tesex": sex, "t050101": value}
        for sex in minutes_by_sex
        for value in minutes_by_sex[sex]
    ]
    diaries_df = diaries(
        spark, [*cases, {"t180501": None}, {"telfs": 3, "t050101": 30}]
    )
    intervals = collect_sorted_rows(groups.bootstrap_work_hours(diaries_df))
    assert intervals == collect_sorted_rows(
        groups.bootstrap_work_hours(diaries_df.union(diaries_df).repartition(3))
    )
    assert intervals[0] == ("not working", "male", "active", 1, 0.5, 0.5, 0.5)
    for (*_, size, mean, lower, upper), sex in zip(intervals[1:], [2, 1], strict=True):
        hours = minutes_by_sex[sex] / 60
        std_error = hours.std(ddof=1) / len(hours) ** 0.5
        assert (size, mean) == (len(hours), pytest.approx(hours.mean()))
        assert [lower, upper] == pytest.approx(
            [mean - 1.96 * std_error, mean + 1.96 * std_error], abs=std_error
        )


def test_bootstrap_intervals_lie_within_group_value_range(spark, data_dir):
    cases = (
        queries.time_use_summary(spark, data_dir)
        .distinct()
        .toPandas()
        .dropna(subset=WORK)
    )
    hours_by_group = cases.groupby(["working", "sex", "age"])[WORK]
    intervals = collect_sorted_rows(
        queries.time_use_bootstrap_intervals(spark, data_dir)
    )
    assert [row[:3] for row in intervals] == sorted(hours_by_group.groups)
    for *group_key, size, mean, lower, upper in intervals:
        hours = hours_by_group.get_group(tuple(group_key))
        assert (size, mean) == (len(hours), pytest.approx(hours.mean()))
        assert hours.min() - 1e-9 <= lower <= upper <= hours.max() + 1e-9


@pytest.mark.parametrize("count", [330, 397, 440, 455])
def test_correlation_is_undefined_for_constant_category(spark, count):
    constant_minutes = {"t010101": 487, "t020101": 29, "t180101": 61}
    days = (
        {**constant_minutes, "t050101": n, "t120101": 863 - n} for n in range(count)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        correlations_df = categories.compute_correlations(diaries(spark, days)).dropna()
        assert_same_rows(
            collect_sorted_rows(correlations_df), [("t05", "t12", count, -1.0)]
        )


def test_principal_components_match_svd(spark, data_dir):
    days = brute_force.full_days(data_dir)
    _, singular_values, components = np.linalg.svd(
        days - days.mean(), full_matrices=False
    )
    actual = queries.activity_principal_components(spark, data_dir).toPandas()
    assert len(actual) == 3 * len(days.columns)
    for component_number, rows in actual.sort_values("category").groupby("component"):
        component = components[component_number - 1]
        expected_loadings = component * np.sign(component[np.abs(component).argmax()])
        assert list(rows.category) == list(days.columns)
        assert list(rows.loading) == pytest.approx(expected_loadings, abs=1e-8)
        explained_variance_ratio = singular_values[component_number - 1] ** 2 / sum(
            singular_values**2
        )
        assert rows.variance_share.mean() == pytest.approx(explained_variance_ratio)


def test_principal_components_are_empty_with_too_few_diaries(spark, sample_dir):
    diaries_df = read_table(spark, sample_dir, "diaries").limit(19)
    assert categories.compute_principal_components(diaries_df).isEmpty()
