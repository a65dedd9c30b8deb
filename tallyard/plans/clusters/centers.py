"""Cluster centers and nearest-center assignment."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.errors import InputError
from tallyard.functions.columns import nested_literal
from tallyard.operators.small import create_local_table, collect_parameter_rows
from tallyard.sources.languages import MAX_LANGUAGES
from tallyard.sources.tables import read_table

MAX_CENTERS = 100_000

# Distance metrics, identified by the exponent applied to the x and y differences before summing.
MANHATTAN = 1
SQUARED_EUCLIDEAN = 2

_DISTANCES_PER_TASK = 200_000
_CENTERS_TYPE = "array<struct<center_index: int, x: double, y: double>>"


class Center(NamedTuple):
    """A cluster center."""

    center_index: int
    x: int
    y: int

    def squared_distance(self, other: "Center") -> int:
        """Return the squared Euclidean distance to ``other``."""
        return (self.x - other.x) ** 2 + (self.y - other.y) ** 2


def read_center_sets(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, list[Center]]:
    """Read the named sets from the ``center_sets`` table, each sorted by center index."""
    df = read_table(spark, data_dir, "center_sets").filter(
        F.col("set_name").isin(*names)
    )
    center_sets = {name: [] for name in names}
    for name, *center in sorted(
        collect_parameter_rows(df, MAX_CENTERS, "the choice of center sets")
    ):
        center_sets[name].append(Center(*center))
    if missing := [name for name in names if not center_sets[name]]:
        raise InputError(f"there is no center set named {', '.join(missing)}")
    return center_sets


def read_centers(spark: SparkSession, data_dir: str, name: str) -> list[Center]:
    """Read a single set from the ``center_sets`` table."""
    return read_center_sets(spark, data_dir, [name])[name]


def create_indexed_centers(coordinates: Sequence[tuple[int, int]]) -> list[Center]:
    """Create centers at the given coordinates, sorted by (x, y) and indexed from 0."""
    return [Center(index, x, y) for index, (x, y) in enumerate(sorted(coordinates))]


def centers_to_df(
    spark: SparkSession, centers: Sequence[Center], prefix: str = ""
) -> DataFrame:
    """Convert centers to a DataFrame, adding ``prefix`` to the ``x`` and ``y`` column names."""
    return create_local_table(
        spark, centers, f"center_index int, {prefix}x int, {prefix}y int"
    )


def squared_norm(dx: Column, dy: Column) -> Column:
    """Return the squared Euclidean norm of the vector (dx, dy)."""
    return dx * dx + dy * dy


def nearest_center(centers: Sequence[Center], power: int = SQUARED_EUCLIDEAN) -> Column:
    """Return the ``distance`` and ``center_index`` of the center nearest to a row's (x, y).

    Ties are broken by the lowest center index.
    """
    centers_json = json.dumps([center._asdict() for center in centers])
    return F.expr(
        _nearest_center_sql(f"from_json('{centers_json}', '{_CENTERS_TYPE}')", power)
    )


def assign_nearest_center(
    df: DataFrame, centers: Sequence[Center], power: int = SQUARED_EUCLIDEAN
) -> DataFrame:
    """Add the ``nearest_center`` columns. Pass locations instead of all points where possible."""
    return df.select("*", F.inline(F.array(nearest_center(centers, power))))


class NearestCenterSearch:
    """Nearest-center search over materialized locations, with candidate pruning.

    A language's locations lie on one vertical segment. A center is pruned for that language if its
    minimum distance to the segment exceeds another center's maximum, since it cannot be nearest.
    """

    def __init__(self, locations: DataFrame, power: int = SQUARED_EUCLIDEAN):
        segments = locations.groupBy("x").agg(F.min("y"), F.max("y"), F.count("*"))
        self._stretches = collect_parameter_rows(
            segments, MAX_LANGUAGES, "the language axis"
        )
        self._locations = locations
        self._power = power

    def comparisons(self, center_sets: Iterable[Sequence[Center]]) -> int:
        """Return the number of distances ``assign`` computes for these center sets."""
        return sum(
            num_locations * len(self._contenders(centers, x, min_y, max_y))
            for centers in center_sets
            for x, min_y, max_y, num_locations in self._stretches
        )

    def balanced(self, fits: Mapping[str, Sequence[Center]]) -> DataFrame:
        """Repartition the locations based on the number of distances to compute for ``fits``."""
        locations = self._locations
        cores = locations.sparkSession.sparkContext.defaultParallelism
        tasks = min(
            math.ceil(self.comparisons(fits.values()) / _DISTANCES_PER_TASK), cores
        )
        return (
            locations.repartition(tasks, "x", "y")
            if tasks > 1
            else locations.coalesce(1)
        )

    def assign(
        self, locations: DataFrame, fits: Mapping[str, Sequence[Center]]
    ) -> DataFrame:
        """Return one row per location and named ``fit``, with the ``nearest_center`` columns."""
        candidates_by_x = {
            x: [
                {"fit": name, "centers": self._contenders(centers, x, min_y, max_y)}
                for name, centers in fits.items()
            ]
            for x, min_y, max_y, _ in self._stretches
        }
        lookup = nested_literal(
            candidates_by_x,
            f"map<string, array<struct<fit: string, centers: {_CENTERS_TYPE}>>>",
        )
        nearest_sql = _nearest_center_sql("f.centers", self._power, "f.fit")
        return locations.withColumn("fits", lookup).selectExpr(
            *locations.columns,
            f"inline(transform(fits[string(x)], f -> {nearest_sql}))",
        )

    def _contenders(
        self, centers: Sequence[Center], x: int, min_y: int, max_y: int
    ) -> list[dict]:
        def distance(center: Center, y: int) -> int:
            return abs(center.x - x) ** self._power + abs(center.y - y) ** self._power

        bound = min(
            (max(distance(c, min_y), distance(c, max_y)) for c in centers), default=0
        )
        return [
            c._asdict()
            for c in centers
            if distance(c, min(max(c.y, min_y), max_y)) <= bound
        ]


def _nearest_center_sql(centers_sql: str, power: int, *extra_fields: str) -> str:
    distance = f"pow(abs(x - c.x), {power}D) + pow(abs(y - c.y), {power}D) AS distance"
    fields = ", ".join([distance, "c.center_index", *extra_fields])
    return f"array_min(transform({centers_sql}, c -> struct({fields})))"
