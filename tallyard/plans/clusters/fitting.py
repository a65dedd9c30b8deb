"""K-means and k-medians fitting over weighted locations.

Each iteration is one Spark aggregation over the cached locations and collects only the new centers.
Fits are batched per iteration, so eight initializations take only as many jobs as the slowest one.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.small import create_local_table
from tallyard.plans.clusters.centers import (
    MANHATTAN,
    SQUARED_EUCLIDEAN,
    Center,
    NearestCenterSearch,
    centers_to_df,
    squared_norm,
    assign_nearest_center,
)
from tallyard.workspace import cached

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitIteration:
    """The centers before and after one iteration of a fit."""

    number: int
    old: Sequence[Center]
    new: Sequence[Center]

    @property
    def shifts(self) -> list[int]:
        """The squared distance each center moved."""
        return [
            old.squared_distance(new)
            for old, new in zip(self.old, self.new, strict=True)
        ]


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop when an iteration's total squared shift is below ``threshold``, or at ``max_rounds``."""

    threshold: float = 20.0
    max_rounds: int = 120

    def __post_init__(self):
        if self.max_rounds < 1:
            raise ValueError(f"a fit needs at least one round, not {self.max_rounds}")

    def converged(self, iteration: FitIteration) -> bool:
        """Return whether the total squared shift is below the threshold."""
        return sum(iteration.shifts) < self.threshold

    def ends_with(self, iteration: FitIteration) -> bool:
        """Return whether the fit should stop after ``iteration``."""
        return self.converged(iteration) or iteration.number >= self.max_rounds


DEFAULT_CONVERGENCE = StoppingCriteria()
EXACT_CONVERGENCE = StoppingCriteria(threshold=1)


def weighted_mean(coordinate: str) -> Column:
    """Return the exact mean coordinate, weighted by ``questions`` and truncated to an integer."""
    weighted_sum = f"sum(CAST(questions AS DECIMAL(19, 0)) * {coordinate})"
    return F.expr(f"int({weighted_sum} div sum(questions))")


def _compute_means(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("fit", "center_index").agg(
        weighted_mean("x"), weighted_mean("y")
    )


def _compute_lower_medians(assigned: DataFrame) -> DataFrame:
    """Compute each cluster's lower median on both axes, weighted by ``questions``."""
    by_cluster = "PARTITION BY fit, center_index"

    def mask_below_median(axis: str) -> str:
        cumsum = f"sum(questions) OVER ({by_cluster} ORDER BY {axis})"
        return f"if(2 * {cumsum} >= sum(questions) OVER ({by_cluster}), {axis}, NULL) AS {axis}"

    upper_halves = assigned.selectExpr(
        "fit", "center_index", *map(mask_below_median, "xy")
    )
    return upper_halves.groupBy("fit", "center_index").min("x", "y")


@dataclass(frozen=True)
class ClusteringMethod:
    """A distance metric for assigning points and a function for updating centers."""

    power: int
    relocate: Callable[[DataFrame], DataFrame]


K_MEANS = ClusteringMethod(SQUARED_EUCLIDEAN, _compute_means)
K_MEDIANS = ClusteringMethod(MANHATTAN, _compute_lower_medians)


def fit_all(
    locations: DataFrame,
    initial_center_sets: Mapping[str, Sequence[Center]],
    stop: StoppingCriteria = DEFAULT_CONVERGENCE,
    method: ClusteringMethod = K_MEANS,
    first_round: int = 1,
    after_round: Callable[[FitIteration], None] | None = None,
) -> dict[str, FitIteration]:
    """Run a fit from each named set of initial centers and return each fit's final iteration.

    Empty clusters keep their previous center. ``locations`` should be materialized, so that cached
    partitions lost with an executor only need to be read again.
    """
    active, latest, iteration_number = dict(initial_center_sets), {}, first_round
    search = NearestCenterSearch(locations, method.power)
    with cached(search.balanced(initial_center_sets)) as cached_locations:
        while active:
            rows = method.relocate(search.assign(cached_locations, active)).collect()
            updated = {(name, index): Center(index, x, y) for name, index, x, y in rows}
            for name, old in active.items():
                new = [
                    updated.get((name, center.center_index), center) for center in old
                ]
                latest[name] = FitIteration(iteration_number, old, new)
                _log_iteration(name, latest[name], stop)
                if after_round is not None:
                    after_round(latest[name])
            active = {
                name: latest[name].new
                for name in active
                if not stop.ends_with(latest[name])
            }
            iteration_number += 1
    return latest


def fit(
    locations: DataFrame, initial_centers: Sequence[Center], **options
) -> FitIteration:
    """Run ``fit_all`` with a single set of initial centers."""
    return fit_all(locations, {"fit": initial_centers}, **options)["fit"]


def run_kmeans_iteration(
    locations: DataFrame,
    centers: Sequence[Center],
    stop: StoppingCriteria = DEFAULT_CONVERGENCE,
) -> DataFrame:
    """Run one k-means iteration and return each cluster's size, new center and squared shift."""
    means = (
        assign_nearest_center(locations, centers)
        .groupBy("center_index")
        .agg(
            F.sum("questions").alias("questions"),
            weighted_mean("x").alias("new_x"),
            weighted_mean("y").alias("new_y"),
        )
    )
    joined = centers_to_df(locations.sparkSession, centers).join(
        means, "center_index", "left"
    )
    new_x = F.coalesce("new_x", "x")
    new_y = F.coalesce("new_y", "y")
    shift = squared_norm(
        new_x.cast("double") - F.col("x"), new_y.cast("double") - F.col("y")
    )
    total_shift = F.sum(shift).over(Window.partitionBy())
    return joined.fillna(0, "questions").select(
        "center_index",
        "questions",
        new_x.alias("new_x"),
        new_y.alias("new_y"),
        shift.alias("squared_shift"),
        total_shift.alias("total_shift"),
        (total_shift < stop.threshold).alias("converged"),
    )


def summarize_fitted_centers(
    locations: DataFrame, result: FitIteration, method: ClusteringMethod = K_MEANS
) -> DataFrame:
    """Return a fit's final centers with their question counts and the number of iterations."""
    assigned = assign_nearest_center(locations, result.new, method.power)
    sizes = assigned.groupBy("center_index").agg(F.sum("questions").alias("questions"))
    summary = centers_to_df(locations.sparkSession, result.new).join(
        sizes, "center_index", "left"
    )
    return summary.fillna(0, "questions").withColumn("rounds", F.lit(result.number))


def compare_fits(locations: DataFrame, fits: Mapping[str, FitIteration]) -> DataFrame:
    """Return each k-means fit's iterations, total squared distance and non-empty cluster count."""
    final_centers = {name: result.new for name, result in fits.items()}
    num_used_centers = F.size(F.collect_set("center_index"))
    costs = (
        NearestCenterSearch(locations)
        .assign(locations, final_centers)
        .groupBy("fit")
        .agg(total_cost().alias("cost"), num_used_centers.alias("used_centers"))
    )
    iteration_counts = [(name, result.number) for name, result in fits.items()]
    fits_df = create_local_table(
        locations.sparkSession, iteration_counts, "fit string, rounds int"
    )
    return fits_df.join(costs, "fit", "left").fillna(0)


def total_cost() -> Column:
    """Sum distances weighted by ``questions``, using decimals for an order-independent result."""
    cost = F.col("distance").cast("decimal(20, 0)") * F.col("questions").cast(
        "decimal(17, 0)"
    )
    return F.sum(cost).cast("double")


def _log_iteration(name: str, iteration: FitIteration, stop: StoppingCriteria) -> None:
    if log.isEnabledFor(logging.INFO):
        details = "".join(
            f"\n  center {old.center_index}: {old.x, old.y} -> {new.x, new.y}, shift {shift}"
            for old, new, shift in zip(
                iteration.old, iteration.new, iteration.shifts, strict=True
            )
        )
        template = "%s, round %d: shift %d, stopping under %s%s"
        log.info(
            template,
            name,
            iteration.number,
            sum(iteration.shifts),
            stop.threshold,
            details,
        )
