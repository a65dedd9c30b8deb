"""Update the report incrementally from stored yearly totals, without rereading old diaries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.plans.diaries.groups import compute_group_totals, pooled_averages
from tallyard.plans.diaries.summary import LABELS, summarize
from tallyard.sinks.store import Store, Table

YEARLY_TOTALS = Table("yearly_totals")


def load_yearly_totals(store: Store, diaries: DataFrame) -> None:
    """Overwrite the group totals for the years in ``diaries``, leaving other years unchanged."""
    totals = compute_group_totals(
        summarize(diaries, keep=["survey_year"]), "survey_year"
    )
    if store.has(YEARLY_TOTALS):
        incoming_years = diaries.select("survey_year").distinct()
        unchanged_totals = store.read(YEARLY_TOTALS).join(
            incoming_years, "survey_year", "left_anti"
        )
        totals = totals.unionByName(unchanged_totals)
    with store.transaction():
        store.replace(YEARLY_TOTALS, totals)


def compute_cumulative_averages(store: Store) -> DataFrame:
    """Return each group's cumulative diary count and mean hours through each stored year."""
    current_and_later_years = Window.orderBy(F.desc("survey_year"))
    totals = store.read(YEARLY_TOTALS)
    with_years = totals.withColumn(
        "years", F.collect_set("survey_year").over(current_and_later_years)
    )
    exploded = with_years.withColumn("survey_year", F.explode("years"))
    return exploded.groupBy("survey_year", *LABELS).agg(*pooled_averages())
