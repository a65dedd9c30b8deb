"""Benchmark contamination detection using only built-in Spark functions.

Document windows with the same length as a benchmark item are fingerprinted with SimHash.
Multi-index hashing over bit blocks finds every item within a Hamming radius, and each candidate is
verified using the weighted Jaccard similarity of the shingles.

Shingles shared by many items are down-weighted, so question templates contribute little to a match.
Shingles absent from the benchmark count against the similarity at full weight but do not affect the
fingerprint. They make up nearly all of a corpus and can be filtered out during the scan. Identical
windows are deduplicated, so a passage is scored once regardless of how many documents quote it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import nested_literal, evaluate_once
from tallyard.llm.bits import BITS, bit_flip_masks, bit_mask
from tallyard.llm.corpus import (
    case_folded_words,
    select_texts_with_id,
    text_or_empty,
    exclude_ids,
)
from tallyard.operators.joins import lookup_join, salted_join
from tallyard.workspace import materialize

# Weight of a shingle that appears in at most one item. Integer weights keep all sums exact.
FULL_WEIGHT = 1000


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match criteria and candidate search parameters for leak detection.

    At a similarity of 0.8, the Hamming distance between a window and its item is about 7 bits,
    versus about 32 for an unrelated window. A window truncated by the end of its text is about 9
    bits away, which ``radius`` must allow for. ``blocks`` affects only search cost, not results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self):
        is_valid_index = 2 <= self.blocks <= BITS and 0 <= self.radius < 4 * self.blocks
        if not (
            is_valid_index and self.shingle_words > 0 and 0 < self.min_similarity <= 1
        ):
            raise ValueError(f"cannot search with {self}")

    @property
    def block_bits(self) -> list[range]:
        """The bit positions in each block."""
        return [range(block, BITS, self.blocks) for block in range(self.blocks)]

    @property
    def block_radius(self) -> int:
        """The per-block Hamming radius, met in at least one block by any pair within ``radius``."""
        return self.radius // self.blocks

    def block_keys(self, fingerprint: Column) -> Column:
        """Return the masked value of ``fingerprint`` for each block."""
        return F.array(
            *(fingerprint.bitwiseAND(bit_mask(bits)) for bits in self.block_bits)
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the best window per (``doc_id``, ``item_id``) that meets the similarity threshold.

    Each row has the ``similarity``, the Hamming ``distance`` between fingerprints and the
    zero-based word offset ``word_start``. Ties go to the earliest window. Case and punctuation are
    ignored. A window starts at any shingle found in an item of the same size and is truncated at
    the end of the text. Items shorter than one shingle must match in full.

    Documents and items with null text or no words never match. Documents with a null ID are
    skipped. Duplicate rows count once, and different texts with the same ID are each searched.
    """
    items = _BenchmarkIndex(benchmark, config)
    windows = _build_windows(
        _match_benchmark_shingles(documents, items), items.longest, config
    )
    window_shingles = _count_window_shingles(windows)
    candidates = _find_candidates(window_shingles, items.index, config)
    scored = _with_similarity(candidates, window_shingles, items.shingles)
    matches = materialize(
        scored.filter(F.col("similarity") >= config.min_similarity), "matches"
    )
    leaks = lookup_join(
        windows.select("doc_id", "position", "content"), matches, ["content"]
    )
    window = F.struct("similarity", "distance", F.col("position").alias("word_start"))
    best = F.min_by(
        window, F.struct(-F.col("similarity"), "position", "distance")
    ).alias("best")
    with_item_ids = lookup_join(leaks, items.names, ["item"])
    return (
        with_item_ids.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop documents whose ID is null or flagged by ``find_leaks``, preserving all columns."""
    leaks = find_leaks(documents, benchmark, config)
    return exclude_ids(
        documents, materialize(leaks.select("doc_id").distinct(), "contaminated")
    )


class _BenchmarkIndex:
    """Lookup tables for a benchmark. Items with the same word sequence share one ``item`` key."""

    def __init__(self, benchmark: DataFrame, config: LeakSearchConfig):
        tokenized = benchmark.select(
            "item_id", case_folded_words(text_or_empty()).alias("words")
        )
        width = F.least(F.size("words"), F.lit(config.shingle_words))
        tokenized = tokenized.filter(width > 0).withColumns(
            {"item": F.xxhash64("words"), "width": width}
        )
        self.names = tokenized.select("item", "item_id")

        occurrences = _extract_shingles(
            tokenized.select("item", "words", "width").distinct(), ["item"]
        )
        grouped = occurrences.groupBy(
            "item", "width", F.col("shingles").alias("size"), "shingle"
        )
        self.shingles = materialize(
            grouped.agg(F.count("*").alias("in_item")), "item-shingles"
        )
        [(self.widths, self.longest)] = self.shingles.agg(
            F.collect_set("width"), F.coalesce(F.max("size"), F.lit(1))
        ).collect()

        weight = F.ceil(FULL_WEIGHT / (1 + F.ln(F.count("*")))).alias("weight")
        lexicon = self.shingles.groupBy("shingle").agg(
            weight, F.collect_set("size").alias("sizes")
        )
        self.lexicon = materialize(lexicon, "lexicon")
        self.index = materialize(self._multi_index(config), "item-index")

    def _multi_index(self, config: LeakSearchConfig) -> DataFrame:
        """Index each item under every block key within ``block_radius`` bits of its own key."""
        weighted = salted_join(self.shingles, self.lexicon.drop("sizes"), ["shingle"])
        fingerprints = weighted.groupBy("item", "width", "size").agg(
            F.sum(F.col("weight") * F.col("in_item")).alias("item_weight"),
            _simhash("in_item").alias("item_fingerprint"),
        )
        variants = [
            {"block": block, "flip": mask}
            for block, bits in enumerate(config.block_bits)
            for mask in bit_flip_masks(bits, config.block_radius)
        ]
        variant_cols = F.inline(
            nested_literal(variants, "array<struct<block:int,flip:bigint>>")
        )
        exploded = fingerprints.select("*", variant_cols)
        block_key = config.block_keys(F.col("item_fingerprint"))[F.col("block")]
        return exploded.withColumn("key", block_key.bitwiseXOR(F.col("flip"))).drop(
            "flip"
        )


def _extract_shingles(texts: DataFrame, key_cols: list[str]) -> DataFrame:
    """Explode ``words`` into hashed ``width``-word shingles with positions and a total count."""
    count = F.greatest(F.size("words") - F.col("width") + 1, F.lit(0))
    positions = F.when(count > 0, F.sequence(F.lit(0), count - 1))
    exploded = texts.select(
        "*", count.alias("shingles"), F.explode(positions).alias("position")
    )
    shingle = F.xxhash64(F.slice("words", F.col("position") + 1, F.col("width")))
    return exploded.select(
        *key_cols, "width", "shingles", "position", shingle.alias("shingle")
    )


def _match_benchmark_shingles(
    documents: DataFrame, items: _BenchmarkIndex
) -> DataFrame:
    """Return the document shingles that also appear in the benchmark, with their weights."""
    hashed = select_texts_with_id(documents).withColumn("text_hash", F.xxhash64("text"))
    tokenized = hashed.withColumn(
        "words", evaluate_once(case_folded_words(F.col("text")))
    )
    texts = tokenized.withColumn(
        "width", F.explode(nested_literal(items.widths, "array<int>"))
    )
    matched = lookup_join(
        _extract_shingles(texts, ["doc_id", "text_hash"]), items.lexicon, ["shingle"]
    )
    return matched.distinct()


def _build_windows(
    matched: DataFrame, max_size: int, config: LeakSearchConfig
) -> DataFrame:
    """Materialize the windows with enough matched weight to reach the similarity threshold.

    ``votes`` holds the matched shingles, and ``content`` is a position-independent window hash.
    """
    window_spec = Window.partitionBy("doc_id", "text_hash", "width").orderBy("position")
    vote = F.struct("position", "shingle", "weight")
    starts = matched.withColumn(
        "ahead", F.collect_list(vote).over(window_spec.rangeBetween(0, max_size - 1))
    )
    end = F.least(F.col("position") + F.col("size"), "shingles")
    windows = starts.withColumn("size", F.explode("sizes")).withColumn(
        "votes", evaluate_once(F.filter("ahead", lambda x: x["position"] < end))
    )
    matched_weight = F.aggregate(
        "votes.weight", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    num_unmatched = end - F.col("position") - F.size("votes")
    weighted = windows.withColumn(
        "window_weight", matched_weight + num_unmatched.cast("long") * FULL_WEIGHT
    )
    eligible = weighted.filter(
        matched_weight / F.col("window_weight") >= config.min_similarity
    )
    votes = F.transform("votes", lambda x: x.dropFields("position")).alias("votes")
    projected = eligible.select(
        "doc_id", "position", "width", "size", "window_weight", votes
    )
    content_hash = F.xxhash64("width", "size", "window_weight", "votes")
    return materialize(projected.withColumn("content", content_hash), "windows")


def _count_window_shingles(windows: DataFrame) -> DataFrame:
    """Materialize one row per distinct window and matched shingle, with its ``in_window`` count."""
    distinct_windows = windows.drop("doc_id", "position").distinct()
    shingles = distinct_windows.select("*", F.inline("votes")).drop("votes")
    counts = shingles.groupBy(shingles.columns).agg(F.count("*").alias("in_window"))
    return materialize(counts, "window-contents")


def _find_candidates(
    window_shingles: DataFrame, index: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Pair each window with same-size items whose fingerprints are within the Hamming radius."""
    windows = window_shingles.groupBy("content", "width", "size", "window_weight")
    fingerprints = materialize(
        windows.agg(_simhash("in_window").alias("fingerprint")), "simhashes"
    )
    keys = F.posexplode(config.block_keys(F.col("fingerprint"))).alias("block", "key")
    pairs = lookup_join(
        fingerprints.select("*", keys), index, ["width", "size", "block", "key"]
    )
    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    block_matches = F.transform(
        config.block_keys(diff_bits),
        lambda bits: F.bit_count(bits) <= config.block_radius,
    )
    # Deduplicate pairs that match in several blocks by keeping only the first matching block.
    unique_pairs = pairs.filter(
        F.array_position(block_matches, True) == F.col("block") + 1
    )
    with_distance = unique_pairs.withColumn("distance", F.bit_count(diff_bits))
    return with_distance.filter(F.col("distance") <= config.radius)


def _with_similarity(
    candidates: DataFrame, window_shingles: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Compute the weighted Jaccard similarity of the shingles for each window-item pair."""
    pair_cols = ["content", "item", "distance", "window_weight", "item_weight"]
    joined = candidates.join(
        window_shingles.drop("width", "size", "window_weight"), "content"
    )
    shared = lookup_join(
        joined, item_shingles.select("item", "shingle", "in_item"), ["item", "shingle"]
    )
    intersection_weight = F.sum(F.least("in_window", "in_item") * F.col("weight"))
    union_weight = F.col("window_weight") + F.col("item_weight") - intersection_weight
    return shared.groupBy(*pair_cols).agg(
        (intersection_weight / union_weight).alias("similarity")
    )


def _simhash(count_col: str) -> Column:
    """Aggregate shingles into a SimHash fingerprint, weighted by ``weight`` times ``count_col``."""
    weight = f"weight * {count_col}"
    majorities = (
        f"2 * sum(getbit(shingle, {bit}) * {weight}) > sum({weight})"
        for bit in range(BITS)
    )
    bits = (
        f"shiftleft(bigint({is_set}), {bit})" for bit, is_set in enumerate(majorities)
    )
    return F.expr(" | ".join(bits))
