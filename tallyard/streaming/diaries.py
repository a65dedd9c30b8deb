"""Streaming job that updates time-use averages as diaries arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyard.plans.diaries.groups import compute_group_totals, pooled_averages
from tallyard.plans.diaries.summary import LABELS, summarize
from tallyard.sinks.store import Store, Table
from tallyard.streaming.increments import add_to_totals, deduplicate_stream
from tallyard.streaming.target import StreamTarget

TOTALS = Table("time_use_totals")
AVERAGES = Table("time_use_averages")


def start_averages(diaries: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Update ``AVERAGES`` after each micro-batch. State is one narrow summary row per case."""

    def process_batch(store: Store, new_cases_df: DataFrame) -> None:
        totals_df = add_to_totals(
            store, TOTALS, compute_group_totals(new_cases_df), LABELS
        )
        store.replace(AVERAGES, totals_df.groupBy(*LABELS).agg(*pooled_averages()))

    return target.start(
        deduplicate_stream(summarize(diaries, keep=["case_id"])),
        "update",
        process_batch,
    )
