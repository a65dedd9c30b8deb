"""Detect and redact personal data, including identifiers with no predefined format.

E-mail and IP addresses, card and phone numbers are detected by format and serve as seeds. Their
surrounding words form context patterns, such as ``reach me _``. Patterns and their slot fillers
form a bipartite graph over the corpus, through which confidence is propagated for a few rounds: a
pattern is trusted if most of its values are, and a value is trusted if it fills a trusted pattern.

The graph covers every token of every text, so it is never fully materialized. Each round scans the
texts for the reachable subgraph only: the slot fillers of the current values' patterns, and the
other occurrences of newly discovered values.
"""

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.corpus import materialize_text_scan, text_or_empty
from tallyard.llm.identifiers import (
    BASE_KINDS,
    LEARNED_KIND,
    SEED_CHARACTERS,
    Mention,
    WordFilter,
    could_end_seed,
    fillers,
    get_lookup_word,
    mentions,
    normalize_value,
    find_phrases,
)
from tallyard.operators.joins import lookup_join, salted_join
from tallyard.workers import distribute_library
from tallyard.workspace import materialize

# Maximum number of patterns or values sent to the workers to filter during the scan. Above this
# limit the workers emit every candidate, and a join produces the same result.
MAX_SHIPPED_KEYS = 250_000
# A worker flushes its buffer of distinct slot fillers when it reaches this size.
HELD_FILLERS = 200_000

_BATCH_ROWS = 10_000
_TEXT_KEY = ["id_or_zero", "text_hash"]
_MENTIONS_TYPE = (
    "array<struct<kind:string,start:int,end:int,value:string,patterns:array<string>>>"
)
_MENTIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value": pa.string(),
            "patterns": pa.list_(pa.string()),
        }
    )
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Round limit and trust thresholds for pattern bootstrapping.

    A pattern's confidence is the sum of its n distinct values' confidences divided by n + 1. It is
    trusted if it reaches ``min_confidence`` and has at least ``min_support`` trusted values.
    Seeds have confidence 1; other values take the confidence of their best trusted pattern.

    A value is always flagged where it fills a trusted pattern. It becomes trusted, and is flagged
    everywhere, if at least half of its distinct contexts have a trusted pattern or if it looks like
    an identifier: six or more characters with a digit, ``@`` or ``_``. This prevents "reach me at
    the office" from redacting every "the" in the corpus.
    """

    rounds: int = 3
    min_confidence: float = 0.6
    min_support: int = 3

    def __post_init__(self):
        if self.rounds < 1:
            raise ValueError("bootstrapping takes at least one round")


@dataclass(frozen=True)
class PersonalDataResult:
    """Detection results for ``documents``: the trusted ``patterns`` and each text's ``spans``."""

    documents: DataFrame
    patterns: DataFrame
    spans: DataFrame

    def per_document(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``spans``, with spans sorted by start and then kind.

        Each span has a ``kind``, ``start`` and ``end`` code point offsets, and a ``confidence``.
        """
        joined = self._joined(F.col("doc_id"))
        return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))

    def redacted(self) -> DataFrame:
        """Return the documents with each span in ``text`` replaced by a tag such as ``[EMAIL]``.

        Overlapping spans are merged under the first span's tag. Null texts stay null.
        """

        @F.arrow_udf("string")
        def mask(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
            rows = zip(texts, span_lists, strict=True)
            return pa.array(
                [_mask_spans(text.as_py(), spans.as_py()) for text, spans in rows],
                pa.string(),
            )

        text = F.col("row.text")
        masked = F.coalesce(
            mask(F.when(F.col("spans").isNotNull(), text), "spans"), text
        )
        joined = self._joined(F.struct("*").alias("row"))
        return joined.select(
            F.col("row").withField("text", masked).alias("row")
        ).select("row.*")

    def _joined(self, passthrough_col: Column) -> DataFrame:
        keyed = self.documents.select(*_text_key(), passthrough_col)
        return lookup_join(keyed, self.spans, _TEXT_KEY, "left")


def find_personal_data(
    documents: DataFrame,
    known_values: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> PersonalDataResult:
    """Detect personal data in ``documents``, with optional extra seeds from ``known_values.value``.

    A known or trusted value is flagged wherever its tokens appear consecutively within a line,
    ignoring case. Every row is scanned and kept, even with a null or duplicate id. Null and empty
    texts have no spans. Duplicate texts add no evidence, because each value counts once per
    pattern.
    """
    distribute_library(documents.sparkSession)
    texts = documents.select(*_text_key(), text_or_empty().alias("text"))
    seeds, mentions_df = _find_seeds(texts, known_values)
    values = seed_values = seeds.select("value", F.lit(1.0).alias("confidence"))
    searched = seeds.select("value")
    contexts = _extract_contexts(mentions_df)
    for _ in range(bootstrap.rounds):
        patterns, slot_fillers = _select_trusted_patterns(
            texts, contexts, values, bootstrap
        )
        if patterns.isEmpty():
            confirmed_mentions = lookup_join(mentions_df, values, ["value"])
            break
        extracted = lookup_join(
            slot_fillers, patterns.select("pattern"), ["pattern"], "left_semi"
        )
        unseen = (
            extracted.drop("pattern").distinct().join(searched, "value", "left_anti")
        )
        if not (new_values := materialize(unseen, "new-values")).isEmpty():
            mentions_df = mentions_df.unionByName(
                _find_occurrences(
                    texts, new_values, _build_last_token_filter(new_values)
                )
            )
            searched = searched.union(new_values.select("value"))
            contexts = _extract_contexts(mentions_df)
        scored_contexts = _score_contexts(contexts, patterns)
        previous_values = values
        values = _select_trusted_values(scored_contexts, seed_values)
        confirmed_mentions = _with_confidence(mentions_df, scored_contexts, values)
        if values.count() == previous_values.count():
            break
    return PersonalDataResult(
        documents,
        patterns,
        materialize(_collect_spans_per_text(confirmed_mentions), "spans"),
    )


def _find_seeds(
    texts: DataFrame, known_values: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct seed values and all their mentions."""

    @F.arrow_udf("string")
    def normalize(values: pa.Array) -> pa.Array:
        return pa.array(
            [normalize_value(value or "") for value in values.to_pylist()], pa.string()
        )

    candidate_texts = texts.filter(F.col("text").rlike(SEED_CHARACTERS))
    mentions_df = materialize_text_scan(
        _extract_mentions(candidate_texts, mentions), "mentions"
    )
    seeds = materialize(mentions_df.select(*_value_keys()).distinct(), "seeds")
    mentions_df = mentions_df.unionByName(
        _find_occurrences(candidate_texts, seeds, could_end_seed)
    )
    if known_values is not None:
        normalized = known_values.select(
            normalize(F.col("value").cast("string")).alias("value")
        )
        keyed = normalized.filter(F.col("value") != "").withColumns(_value_keys())
        extra_seeds = materialize(
            keyed.distinct().join(seeds, "value", "left_anti"), "known-values"
        )
        mentions_df = mentions_df.unionByName(
            _find_occurrences(texts, extra_seeds, _build_last_token_filter(extra_seeds))
        )
        seeds = seeds.unionByName(extra_seeds)
    return seeds, mentions_df


def _extract_mentions(
    texts: DataFrame, find_mentions: Callable[[str], list[Mention]]
) -> DataFrame:
    @F.arrow_udf(_MENTIONS_TYPE)
    def extract(texts: pa.Array) -> pa.Array:
        empty = pa.array([[]], _MENTIONS_ARROW_TYPE)
        per_text = (find_mentions(text.as_py()) for text in texts)
        arrays = [
            pa.array([matches], _MENTIONS_ARROW_TYPE) if matches else empty
            for matches in per_text
        ]
        return pa.concat_arrays(arrays)

    mentions_df = texts.select(*_TEXT_KEY, F.inline(extract("text")))
    is_code = (F.length("value") >= 6) & F.col("value").rlike("[0-9@_]")
    enriched = mentions_df.withColumns(
        {"is_code": is_code, "context": F.xxhash64("patterns")}
    )
    return enriched.withColumns(_value_keys())


def _find_occurrences(
    texts: DataFrame, values: DataFrame, last_token_filter: WordFilter
) -> DataFrame:
    """Materialize the mentions of ``values``, whose last tokens must pass ``last_token_filter``."""
    [(widths,)] = values.agg(F.collect_set("width")).collect()
    candidates = _extract_mentions(
        texts, lambda text: find_phrases(text, widths, last_token_filter)
    )
    occurrences = lookup_join(
        candidates, values.select("value"), ["value"], "left_semi"
    )
    return materialize_text_scan(occurrences, "occurrences")


def _build_last_token_filter(values: DataFrame) -> WordFilter:
    if values.count() > MAX_SHIPPED_KEYS:
        return set
    checksums = {checksum for (checksum,) in values.select("last_token").collect()}
    return lambda words: {
        word for word in words if zlib.crc32(word.encode()) in checksums
    }


def _extract_contexts(mentions_df: DataFrame) -> DataFrame:
    """Materialize the distinct contexts of each value, with one row per pattern."""
    pattern = F.explode_outer("patterns").alias("pattern")
    return materialize(
        mentions_df.select("value", "is_code", "context", pattern).distinct(),
        "contexts",
    )


def _select_trusted_patterns(
    texts: DataFrame, contexts: DataFrame, values: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Score patterns against all their slot fillers; return the trusted ones and the fillers."""
    edges = contexts.select("pattern", "value").dropna().distinct()
    # Sum as decimals so the result does not depend on row order.
    evidence = (
        F.sum(F.col("confidence").cast("decimal(7, 6)"))
        .cast("double")
        .alias("evidence")
    )
    by_pattern = lookup_join(edges, values, ["value"]).groupBy("pattern")
    pattern_stats = by_pattern.agg(F.count("*").alias("support"), evidence)
    supported = materialize(
        pattern_stats.filter(F.col("support") >= bootstrap.min_support), "supported"
    )

    slot_fillers = _find_slot_fillers(texts, supported, bootstrap.min_confidence)
    all_edges = slot_fillers.select("pattern", "value").union(edges).distinct()
    filler_counts = all_edges.groupBy("pattern").agg(
        F.count("*").alias("fillers"), F.bool_or(F.isnull("value")).alias("is_refuted")
    )
    confidence = (F.col("evidence") / (F.col("fillers") + 1)).alias("confidence")
    candidates = supported.join(filler_counts.filter(~F.col("is_refuted")), "pattern")
    scored = candidates.select("pattern", "support", confidence)
    trusted = scored.filter(F.col("confidence") >= bootstrap.min_confidence)
    return materialize(trusted, "patterns"), slot_fillers


def _find_slot_fillers(
    texts: DataFrame, patterns: DataFrame, min_confidence: float
) -> DataFrame:
    """Materialize all slot fillers of ``patterns``. A null ``value`` marks a pruned pattern."""
    evidence = None
    if patterns.count() <= MAX_SHIPPED_KEYS:
        evidence = dict(patterns.select("pattern", "evidence").collect())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_texts = (text.as_py() for batch in batches for text in batch["text"])
        if evidence is None:
            rows = (row for text in partition_texts for row in set(fillers(text)))
        else:
            rows = _find_fillers_with_pruning(partition_texts, evidence, min_confidence)
        for batch in batched(rows, _BATCH_ROWS):
            pattern_strings = pa.array(
                [" ".join(pattern) for pattern, _ in batch], pa.string()
            )
            values = pa.array([value for _, value in batch], pa.string())
            yield pa.record_batch({"pattern": pattern_strings, "value": values})

    slot_fillers = texts.select("text").mapInArrow(
        scan_partition, "pattern string, value string"
    )
    if evidence is None:
        slot_fillers = lookup_join(
            slot_fillers, patterns.select("pattern"), ["pattern"], "left_semi"
        )
    return materialize_text_scan(slot_fillers.withColumns(_value_keys()), "fillers")


def _find_fillers_with_pruning(
    texts: Iterable[str], evidence: dict[str, float], min_confidence: float
) -> Iterator[tuple]:
    """Yield ``(pattern, filler)`` pairs, or ``(pattern, None)`` when a pattern is pruned.

    A pattern is pruned once it has too many fillers to reach ``min_confidence``. More fillers can
    only lower its confidence, so pruning on a subset of the texts is valid for the whole corpus.
    """
    active_evidence = {
        tuple(pattern.split(" ")): total for pattern, total in evidence.items()
    }
    patterns_by_word = defaultdict(set)
    for pattern in active_evidence:
        patterns_by_word[get_lookup_word(pattern)].add(pattern)
    buffer, buffer_size = defaultdict(set), 0
    for text in texts:
        for pattern, value in (
            fillers(text, patterns_by_word) if active_evidence else ()
        ):
            buffer_size += value not in buffer[pattern]
            buffer[pattern].add(value)
            if active_evidence[pattern] / (len(buffer[pattern]) + 1) < min_confidence:
                del active_evidence[pattern]
                patterns_by_word[get_lookup_word(pattern)].remove(pattern)
                buffer_size -= len(buffer.pop(pattern))
                yield pattern, None
        if buffer_size >= HELD_FILLERS:
            yield from (
                (pattern, value) for pattern in buffer for value in buffer[pattern]
            )
            buffer, buffer_size = defaultdict(set), 0
    yield from ((pattern, value) for pattern in buffer for value in buffer[pattern])


def _score_contexts(contexts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Materialize each (value, context) pair with its best trusted pattern's confidence, if any."""
    joined = lookup_join(contexts, patterns.drop("support"), ["pattern"], "left")
    scored = joined.groupBy("value", "is_code", "context").agg(
        F.max("confidence").alias("confidence")
    )
    return materialize(scored, "judged-contexts")


def _select_trusted_values(
    scored_contexts: DataFrame, seed_values: DataFrame
) -> DataFrame:
    max_confidence = F.max("confidence").alias("confidence")
    is_specific = F.bool_or("is_code") | (2 * F.count("confidence") >= F.count("*"))
    scored = scored_contexts.groupBy("value").agg(
        is_specific.alias("is_specific"), max_confidence
    )
    learned_values = scored.filter("is_specific").select("value", "confidence").dropna()
    return materialize(
        learned_values.union(seed_values).groupBy("value").agg(max_confidence), "values"
    )


def _with_confidence(
    mentions_df: DataFrame, scored_contexts: DataFrame, values: DataFrame
) -> DataFrame:
    """Score mentions by trusted value, falling back to trusted pattern; drop those with neither."""
    context_scores = scored_contexts.select(
        "value", "context", F.col("confidence").alias("in_context")
    )
    confidence = F.coalesce("confidence", "in_context").alias("confidence")
    scores = salted_join(context_scores, values, ["value"], "left")
    join_keys = ["value", "context"]
    return salted_join(
        mentions_df, scores.select(*join_keys, confidence).dropna(), join_keys
    )


def _collect_spans_per_text(confirmed_mentions: DataFrame) -> DataFrame:
    kind_order = F.array_position(F.lit([*BASE_KINDS, LEARNED_KIND]), F.col("kind"))
    span = F.struct("kind", "start", "end", "confidence").alias("span")
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", kind_order, span)))
    return confirmed_mentions.groupBy(*_TEXT_KEY).agg(
        sorted_spans["span"].alias("spans")
    )


def _text_key() -> list[Column]:
    """Return join key columns that distinguish texts even when ids are duplicated or null."""
    columns = F.coalesce("doc_id", F.lit(0)), F.xxhash64(text_or_empty())
    return [column.alias(name) for column, name in zip(columns, _TEXT_KEY, strict=True)]


def _value_keys() -> dict[str, Column]:
    """Return hashed lookup keys, so intermediate tables do not list the raw values."""
    return {
        "value": F.unhex(F.md5("value")),
        "last_token": F.crc32(F.substring_index("value", " ", -1)),
        "width": F.size(F.split("value", " ")),
    }


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
