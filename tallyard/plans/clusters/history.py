"""Per-iteration checkpointing for k-means, so that an interrupted fit can resume."""

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyard import files
from tallyard.errors import InputError
from tallyard.plans.clusters.centers import Center
from tallyard.plans.clusters.fitting import (
    DEFAULT_CONVERGENCE,
    FitIteration,
    StoppingCriteria,
    fit,
)

_SCHEMA = (
    "round_no int, total_shift double, moves array<struct<"
    "center_index: int, old_x: int, old_y: int, new_x: int, new_y: int, squared_shift: double>>"
)


class FitHistory:
    """A directory with one JSON checkpoint per completed iteration. Truncated files are ignored."""

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self.spark = spark
        self.folder = checkpoint_dir
        self._rounds: dict[int, tuple[str, FitIteration]] = {}
        for file_name in files.list_names(spark, checkpoint_dir):
            path = f"{checkpoint_dir}/{file_name}"
            if iteration := _parse_iteration(files.read_text(spark, path)):
                self._rounds[iteration.number] = path, iteration

    def resume(
        self,
        locations: DataFrame,
        initial_centers: Sequence[Center],
        stop: StoppingCriteria = DEFAULT_CONVERGENCE,
    ) -> FitIteration:
        """Start the fit or resume from its latest checkpoint, and return the final iteration."""
        if not self._rounds:
            return fit(locations, initial_centers, stop=stop, after_round=self._record)
        (_, first), (_, last) = (
            self._rounds[min(self._rounds)],
            self._rounds[max(self._rounds)],
        )
        if list(first.old) != list(initial_centers):
            raise InputError(f"the history in {self.folder} began with other centers")
        if stop.ends_with(last):
            return last
        next_round = last.number + 1
        return fit(
            locations,
            last.new,
            stop=stop,
            first_round=next_round,
            after_round=self._record,
        )

    def table(self) -> DataFrame:
        """Return one row per checkpointed iteration and center."""
        paths = [path for path, _ in self._rounds.values()]
        records = self.spark.read.schema(_SCHEMA).json(paths)
        return records.selectExpr("round_no", "inline(moves)", "total_shift")

    def _record(self, iteration: FitIteration) -> None:
        path = f"{self.folder}/{iteration.number:04d}-{uuid.uuid4().hex}.json"
        files.write_text_atomic(self.spark, path, _serialize_iteration(iteration))
        self._rounds[iteration.number] = path, iteration


def _serialize_iteration(iteration: FitIteration) -> str:
    moves = [
        {
            "center_index": old.center_index,
            "old_x": old.x,
            "old_y": old.y,
            "new_x": new.x,
            "new_y": new.y,
            "squared_shift": shift,
        }
        for old, new, shift in zip(
            iteration.old, iteration.new, iteration.shifts, strict=True
        )
    ]
    return json.dumps(
        {
            "round_no": iteration.number,
            "total_shift": sum(iteration.shifts),
            "moves": moves,
        }
    )


def _parse_iteration(text: str) -> FitIteration | None:
    try:
        record = json.loads(text)
    except json.JSONDecodeError:
        return None
    moves = record["moves"]
    return FitIteration(
        record["round_no"],
        [Center(move["center_index"], move["old_x"], move["old_y"]) for move in moves],
        [Center(move["center_index"], move["new_x"], move["new_y"]) for move in moves],
    )
