"""Latent Dirichlet allocation (LDA) over the articles that mention a language.

Each iteration is one pass over the corpus: tasks compute expected token counts per topic, and Spark
sums them. Tokens are hashed into buckets, which bounds the model size without truncating the
vocabulary. Spark ML's LDA is not used because it supports neither initializing from given topics
nor stopping on convergence.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions import text
from tallyard.functions.columns import evaluate_once
from tallyard.operators.ranking import top_per_group
from tallyard.plans.articles.vocabulary import deduplicate_articles
from tallyard.plans.models.subjects import non_language_tokens
from tallyard.sources.languages import Languages
from tallyard.workers import bounded_slices, list_offsets, distribute_library
from tallyard.workspace import materialize

log = logging.getLogger(__name__)

MIN_DOC_FREQUENCY = 5
MAX_DOC_FRACTION = 0.25

_DOC_TOPIC_PRIOR = 0.1
_TOPIC_TOKEN_PRIOR = 0.01
_ITERATIONS_PER_ARTICLE = 12
# Sized so that a block's token probabilities stay in the CPU cache across inference iterations.
_TOKENS_PER_BLOCK = 8_000


class _TopicModel:
    """Expected token counts per bucket and topic, with ``buckets`` in ascending order."""

    def __init__(self, buckets: np.ndarray, counts: np.ndarray):
        self.buckets, self.counts = buckets, counts

    @cached_property
    def chances(self) -> np.ndarray:
        """Each topic's smoothed probability distribution over the buckets."""
        smoothed = self.counts + _TOPIC_TOKEN_PRIOR
        return smoothed / smoothed.sum(axis=0)

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        """Bucket-to-row lookup, -1 if unknown; the last entry covers all out-of-range buckets."""
        lookup = np.full(int(self.buckets.max(initial=0)) + 2, -1, dtype=np.int32)
        lookup[self.buckets] = np.arange(len(self.buckets))
        return lookup

    def article_sums(self, articles: pa.ListArray) -> np.ndarray:
        """Return the expected count of in-vocabulary tokens per article and topic."""
        topic_counts = np.zeros((len(articles), self.counts.shape[1]))
        for article_indices, rows, mask in self._blocks(articles):
            topic_counts[article_indices], _, _ = self._infer(rows, mask)
        return topic_counts

    def bucket_sums(self, batches: Iterable[pa.ListArray]) -> np.ndarray:
        """Return the expected token count per bucket and topic, summed over all batches."""
        factors = np.zeros(self.counts.shape[::-1])
        for articles in batches:
            for _, rows, mask in self._blocks(articles):
                _, weights, scales = self._infer(rows, mask)
                for factor, weight in zip(factors, weights.T, strict=True):
                    np.add.at(factor, rows.ravel(), (scales * weight[:, None]).ravel())
        return self.chances * factors.T

    def _blocks(self, articles: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield padded blocks of articles of similar length.

        Each block holds the article indices, the model row indices of their in-vocabulary tokens,
        and a mask that is false for padding.
        """
        rows = self._row_of_bucket.take(articles.flatten().to_numpy(), mode="clip")
        in_vocab = np.flatnonzero(rows >= 0)
        rows = rows[in_vocab].astype(np.intp)
        offsets = np.searchsorted(in_vocab, list_offsets(articles))
        lengths = np.diff(offsets)
        length_bins = np.ceil(4 * np.log2(lengths + 1))
        for length_bin in np.unique(length_bins[lengths > 0]):
            bin_members = np.flatnonzero(length_bins == length_bin)
            for block in bounded_slices(lengths[bin_members], _TOKENS_PER_BLOCK):
                article_indices = bin_members[block]
                positions = np.arange(lengths[article_indices].max())
                padded = rows.take(
                    offsets[article_indices, None] + positions, mode="clip"
                )
                yield article_indices, padded, positions < lengths[
                    article_indices, None
                ]

    def _infer(self, rows: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Infer a block's expected counts and weights per article and topic, and scales per token.

        A topic's responsibility for a token is probability * weight * scale. The iterations need
        only the summed responsibilities, which two matrix products give without materializing the
        individual values.
        """
        token_probs = self.chances.take(rows, axis=0)
        topic_counts = np.zeros((len(rows), token_probs.shape[2]))
        for _ in range(_ITERATIONS_PER_ARTICLE):
            # Approximate exp(digamma), which makes variational inference favour sparse mixtures.
            gamma = topic_counts + _DOC_TOPIC_PRIOR
            weights = np.where(gamma > 1, gamma - 0.5, gamma**2 / 2)
            scales = mask / (token_probs @ weights[:, :, None])[:, :, 0]
            topic_counts = weights * (scales[:, None, :] @ token_probs)[:, 0, :]
        return topic_counts, weights, scales


def fit_language_topics(
    articles: DataFrame,
    languages: Languages,
    topics: int = 15,
    top_tokens: int = 10,
    num_buckets: int = 2**18,
    tolerance: float = 0.005,
    max_iter: int = 100,
) -> DataFrame:
    """Fit topics to articles that mention a language and return each language's mean ``share``.

    The vocabulary excludes rare tokens and those in more than a quarter of these articles. Articles
    with no in-vocabulary tokens count toward no language. Each topic is initialized from one
    language's articles, then updated without constraints until an iteration reassigns a fraction of
    all tokens smaller than ``tolerance``.
    """
    distribute_library(articles.sparkSession)
    langs = evaluate_once(text.distinct_mentions("text", languages.names))
    with_mentions = articles.withColumn("langs", langs).filter(F.size("langs") > 0)
    words = F.array_distinct(non_language_tokens(languages)).alias("words")
    tokenized = deduplicate_articles(with_mentions.select("article_id", "langs", words))

    def hash_token(token: Column) -> Column:
        return F.pmod(F.xxhash64(token), F.lit(num_buckets)).cast("int")

    corpus = materialize(
        tokenized.withColumn("buckets", F.transform("words", hash_token)), "corpus"
    )
    max_doc_freq = max(MIN_DOC_FREQUENCY, corpus.count() * MAX_DOC_FRACTION)
    doc_freqs = (
        corpus.select(F.explode("words").alias("token")).groupBy("token").count()
    )
    vocab_tokens = doc_freqs.filter(
        F.col("count").between(MIN_DOC_FREQUENCY, max_doc_freq)
    )
    vocabulary = materialize(
        vocab_tokens.withColumn("bucket", hash_token(F.col("token"))), "vocabulary"
    )

    initial_model = _init_model(corpus, vocabulary, languages, topics)
    model = _fit_until_converged(
        corpus.select("buckets"), initial_model, tolerance, max_iter
    )
    broadcast_model = articles.sparkSession.sparkContext.broadcast(model)
    descriptions = F.broadcast(
        _describe_topics(vocabulary, broadcast_model, top_tokens)
    )
    mean_shares = _compute_mean_topic_shares(corpus, broadcast_model).join(
        descriptions, "topic"
    )
    return mean_shares.select("lang", "topic", "articles", "share", "top_tokens")


def _init_model(
    corpus: DataFrame, vocabulary: DataFrame, languages: Languages, topics: int
) -> _TopicModel:
    """Assign topics to languages round-robin, and hash each article to a topic of its language."""
    article_hash = F.abs(F.xxhash64("article_id") % 2**30)
    lang = F.get("langs", (article_hash % F.size("langs")).cast("int"))
    lang_index = (
        F.array_position(F.lit(languages.names).cast("array<string>"), lang) - 1
    )
    num_lang_topics = F.greatest(
        F.ceil((topics - lang_index) / max(1, len(languages))), F.lit(1)
    )
    topic = (
        lang_index + len(languages) * F.pmod(F.xxhash64(article_hash), num_lang_topics)
    ) % topics
    tokens = corpus.withColumn("topic", topic).withColumn(
        "bucket", F.explode("buckets")
    )
    # Safe to broadcast: the row count is bounded by num_buckets in fit_language_topics.
    in_vocab = tokens.join(
        F.broadcast(vocabulary.select("bucket").distinct()), "bucket"
    )
    return _aggregate_topic_counts(
        in_vocab, topics, lambda topic_id: (F.col("topic") == topic_id).cast("double")
    )


def _fit_until_converged(
    corpus: DataFrame, model: _TopicModel, tolerance: float, max_iter: int
) -> _TopicModel:
    for iteration in range(1, max_iter + 1):
        previous = model
        model = _update_model(corpus, model)
        delta = np.abs(model.counts - previous.counts).sum() / max(
            1, 2 * model.counts.sum()
        )
        log.info("topic round %d moved %.4f of the tokens", iteration, delta)
        if delta < tolerance:
            return model
    log.warning("the topics have not settled after %d rounds", max_iter)
    return model


def _update_model(corpus: DataFrame, model: _TopicModel) -> _TopicModel:
    broadcast_model = corpus.sparkSession.sparkContext.broadcast(model)
    topics = model.counts.shape[1]

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        counts = local_model.bucket_sums(batch["buckets"] for batch in batches)
        nonzero = counts.any(axis=1)
        yield pa.record_batch(
            {
                "bucket": local_model.buckets[nonzero],
                "counts": _to_list_array(counts[nonzero]),
            }
        )

    partial_counts = corpus.mapInArrow(
        compute_expected_counts, "bucket int, counts array<double>"
    )
    try:
        return _aggregate_topic_counts(
            partial_counts, topics, lambda topic_id: F.col("counts")[topic_id]
        )
    finally:
        broadcast_model.destroy()


def _aggregate_topic_counts(
    df: DataFrame, topics: int, count_expr: Callable[[int], Column]
) -> _TopicModel:
    sums = (
        F.sum(count_expr(topic_id)).alias(f"topic_{topic_id}")
        for topic_id in range(topics)
    )
    buckets, *counts = (
        df.groupBy("bucket").agg(*sums).toArrow().sort_by("bucket").columns
    )
    return _TopicModel(buckets.to_numpy(), np.column_stack(counts))


def _describe_topics(
    vocabulary: DataFrame, broadcast_model: Broadcast, top_tokens: int
) -> DataFrame:
    """Return each topic's top tokens, by document frequency times their bucket's topic share."""

    @F.arrow_udf("array<double>")
    def get_topic_shares(buckets: pa.Array) -> pa.Array:
        counts = broadcast_model.value.counts[
            np.searchsorted(broadcast_model.value.buckets, buckets.to_numpy())
        ]
        return _to_list_array(counts / counts.sum(axis=1, keepdims=True))

    shares = vocabulary.select(
        "*", F.posexplode(get_topic_shares("bucket")).alias("topic", "share")
    )
    order_by = [F.round(F.col("count") * F.col("share"), 6).desc(), "token"]
    top_per_topic = top_per_group(shares, ["topic"], order_by, top_tokens)
    ranked = F.sort_array(F.collect_list(F.struct("place", "token")))
    return top_per_topic.groupBy("topic").agg(ranked["token"].alias("top_tokens"))


def _compute_mean_topic_shares(
    corpus: DataFrame, broadcast_model: Broadcast
) -> DataFrame:
    @F.arrow_udf("array<double>")
    def infer_topic_shares(buckets: pa.Array) -> pa.Array:
        topic_counts = broadcast_model.value.article_sums(buckets)
        num_tokens = topic_counts.sum(axis=1, keepdims=True)
        return _to_list_array(
            topic_counts / np.maximum(num_tokens, 1), missing=num_tokens[:, 0] == 0
        )

    shares = corpus.select(
        "langs", F.posexplode(infer_topic_shares("buckets")).alias("topic", "share")
    )
    per_language = shares.withColumn("lang", F.explode("langs")).groupBy(
        "lang", "topic"
    )
    return per_language.agg(
        F.count("*").alias("articles"), F.avg("share").alias("share")
    )


def _to_list_array(
    matrix: np.ndarray, missing: np.ndarray | None = None
) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if missing is None else pa.array(missing)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)
