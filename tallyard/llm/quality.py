"""Score document quality with rules learned from labeled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import evaluate_once
from tallyard.llm.corpus import select_texts_with_id, text_or_empty
from tallyard.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tallyard.llm.text_statistics import text_statistics
from tallyard.operators.joins import lookup_join
from tallyard.workspace import materialize

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> RuleEnsemble:
    """Fit a model of ``labels.quality`` (0 or 1 per ``doc_id``) using only text statistics.

    At most ``max_examples`` labeled documents are sampled by id hash. Labels other than 0 and 1,
    and labels of unknown documents, are ignored. Documents and labels are deduplicated, and
    conflicting labels resolve to the lower one.
    """
    texts = select_texts_with_id(documents)
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    deduplicated_labels = labels_by_doc.agg(
        F.min("quality").cast("double").alias("label")
    )
    matched_labels = deduplicated_labels.join(
        texts.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples),
        "chosen-labels",
    )
    features = lookup_join(texts, sampled_labels, ["doc_id"]).select(
        "doc_id", "label", text_statistics(F.col("text")).alias("statistics")
    )
    # The random forest samples rows by position, so sort them to make training reproducible.
    examples = features.distinct().orderBy("doc_id", "statistics").limit(max_examples)
    return fit_rule_ensemble(materialize(examples, "quality-examples"))


def with_quality_scores(
    documents: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= min_score``).

    Every row is scored regardless of its id, and null text is treated as empty. Scoring takes one
    scan with no shuffle or Python UDF, and computes only the statistics that the rules use.
    """
    statistics = text_statistics(text_or_empty(), model.tested_statistics)
    # Stage the statistics in the score column to avoid a temporary column whose name could collide.
    with_statistics = documents.withColumn("score", evaluate_once(statistics))
    scored = with_statistics.withColumn("score", model.probability("score"))
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def drop_low_quality(
    documents: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    nested = documents.select("text", F.struct("*").alias("row"))
    return (
        with_quality_scores(nested, model, min_score)
        .filter("predicted = 1")
        .select("row.*")
    )
