"""Streaming jobs that update question clusters as postings arrive.

A higher-scoring answer changes its question's coordinates. Both jobs therefore maintain a small
table of question counts per location, where each batch retracts old points and adds new ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyard.functions.times import month_number
from tallyard.operators.small import create_local_table
from tallyard.plans.clusters import reports
from tallyard.plans.clusters.centers import Center, assign_nearest_center
from tallyard.plans.clusters.points import LanguageAxis, build_question_points
from tallyard.plans.questions.postings import (
    filter_threaded_postings,
    question_value,
    thread_id,
)
from tallyard.plans.questions.scores import high_score
from tallyard.sinks.store import Store, Table
from tallyard.streaming.increments import add_to_totals, upsert_with_retractions
from tallyard.streaming.target import StreamTarget

POINTS = Table("points", key=("question_id",))
LOCATIONS = Table("locations")
CLUSTER_SIZES = Table("cluster_sizes")
MOVING_CENTERS = Table("moving_centers")

_LOCATION_MONTH_COLUMNS = ("x", "y", "month")
_MOVING_CENTER_SCHEMA = (
    "center_index int, x double, y double, questions bigint, weight double"
)
_THREADS = Table("threads", key=("question_id",), highest=_LOCATION_MONTH_COLUMNS)
_ARRIVALS = Table("monthly_arrivals")
_MONTHLY_DELTAS = Table("monthly_moves")


def start_sizes(
    postings: DataFrame,
    target: StreamTarget,
    axis: LanguageAxis,
    centers: Sequence[Center],
) -> StreamingQuery:
    """Update ``CLUSTER_SIZES`` after each micro-batch, using fixed cluster centers."""

    def process_batch(store: Store, updates_df: DataFrame) -> None:
        store.replace(
            CLUSTER_SIZES, reports.sizes(_upsert_points(store, updates_df), centers)
        )

    return target.start(build_question_points(postings, axis), "update", process_batch)


def start_moving_centers(
    postings: DataFrame,
    target: StreamTarget,
    axis: LanguageAxis,
    centers: Sequence[Center],
    half_life_months: float = 6.0,
) -> StreamingQuery:
    """Update ``MOVING_CENTERS`` after each micro-batch, starting from ``centers``.

    Each batch runs one k-means iteration per ``received_at`` month it contains, over the postings
    received up to that month, so a backlog is tracked as closely as a live stream. Each question
    counts once, at its highest score so far, and its weight halves for every ``half_life_months``
    of age relative to the newest question. Each output row holds a center's coordinates, its
    ``questions`` count and their decayed ``weight``.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        center_rows = [(*center, 0, 0.0) for center in centers]
        if store.has(MOVING_CENTERS):
            center_rows = sorted(store.read(MOVING_CENTERS).collect())
        arrivals_df = store.replace(
            _ARRIVALS, _aggregate_monthly_arrivals(batch_df, axis)
        )
        deltas_df = store.replace(
            _MONTHLY_DELTAS, _compute_monthly_deltas(store, arrivals_df)
        )
        max_month_by_received = dict(
            deltas_df.groupBy("received").agg(F.max("month")).collect()
        )
        for (cutoff_month,) in sorted(
            arrivals_df.select("received").distinct().collect()
        ):
            latest_month = max(
                (
                    month
                    for received, month in max_month_by_received.items()
                    if received <= cutoff_month
                ),
                default=0,
            )
            decay_factor = F.pow(
                0.5, (latest_month - F.col("month")) / half_life_months
            )
            center_rows = _update_centers_with_decay(
                _locations(deltas_df.filter(F.col("received") <= cutoff_month)),
                center_rows,
                decay_factor,
            )
        store.upsert(_THREADS, arrivals_df.drop("received"))
        store.replace(LOCATIONS, _locations(deltas_df))
        store.replace(
            MOVING_CENTERS,
            create_local_table(store.spark, center_rows, _MOVING_CENTER_SCHEMA),
        )

    return target.start(postings, "append", process_batch)


def _upsert_points(store: Store, points_df: DataFrame) -> DataFrame:
    """Upsert changed points and return the locations with a positive question count."""
    location_columns = [name for name in points_df.columns if name not in POINTS.key]
    changes_df = upsert_with_retractions(store, POINTS, points_df)
    deltas_df = changes_df.select(*location_columns, F.col("sign").alias("questions"))
    return add_to_totals(store, LOCATIONS, deltas_df, location_columns).filter(
        F.col("questions") > 0
    )


def _aggregate_monthly_arrivals(postings: DataFrame, axis: LanguageAxis) -> DataFrame:
    """Aggregate postings by thread and received month. Duplicates do not affect these maxima."""
    received_month = month_number(F.col("received_at")).alias("received")
    grouped_postings = filter_threaded_postings(postings).groupBy(
        thread_id(), received_month
    )
    return grouped_postings.agg(
        question_value(axis.x_of(axis.languages.index_of("tag"))).alias("x"),
        high_score().alias("y"),
        question_value(month_number(F.col("created_at"))).alias("month"),
    )


def _compute_monthly_deltas(store: Store, arrivals_df: DataFrame) -> DataFrame:
    """Compute ``questions`` deltas per location and received month; month 0 holds stored counts."""
    baseline_month = F.lit(0).alias("received")
    if store.has(_THREADS):
        existing_df = store.read(_THREADS, arrivals_df.select("question_id"))
        arrivals_df = arrivals_df.unionByName(existing_df.select("*", baseline_month))
    question_window = Window.partitionBy("question_id").orderBy("received")

    def build_point_delta(lag: int, delta: int) -> Column:
        cumulative_window = question_window.rowsBetween(Window.unboundedPreceding, -lag)
        location_columns = (
            F.max(name).over(cumulative_window).alias(name)
            for name in _LOCATION_MONTH_COLUMNS
        )
        return F.struct(*location_columns, F.lit(delta).alias("questions"))

    transitions_df = arrivals_df.select(
        "received",
        F.array(build_point_delta(0, 1), build_point_delta(1, -1)).alias("steps"),
    )
    deltas_df = (
        transitions_df.filter(F.col("received") > 0)
        .select("received", F.inline("steps"))
        .dropna()
    )
    if store.has(LOCATIONS):
        deltas_df = deltas_df.unionByName(
            store.read(LOCATIONS).select("*", baseline_month)
        )
    return deltas_df.groupBy("received", *_LOCATION_MONTH_COLUMNS).agg(
        F.sum("questions").alias("questions")
    )


def _locations(deltas_df: DataFrame) -> DataFrame:
    totals_df = deltas_df.groupBy(*_LOCATION_MONTH_COLUMNS).agg(
        F.sum("questions").alias("questions")
    )
    return totals_df.filter(F.col("questions") > 0)


def _update_centers_with_decay(
    locations_df: DataFrame, center_rows: Sequence[tuple], decay_factor: Column
) -> list[tuple]:
    """Return the center rows after one k-means iteration. Zero-weight centers do not move."""
    centers = [Center(*row[:3]) for row in center_rows]
    weight = F.col("questions") * decay_factor
    weighted_means = (
        F.try_divide(F.sum(weight * F.col(axis)), F.sum(weight)) for axis in "xy"
    )
    clusters = assign_nearest_center(locations_df, centers).groupBy("center_index")
    cluster_stats = clusters.agg(
        *weighted_means, F.sum("questions"), F.sum(weight).alias("weight")
    ).collect()
    updated_centers = {
        row.center_index: tuple(row) for row in cluster_stats if row.weight
    }
    return [
        updated_centers.get(center.center_index, (*center, 0, 0.0))
        for center in centers
    ]
