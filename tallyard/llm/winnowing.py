"""Document fingerprinting by winnowing, using column expressions with no shuffle or Python UDFs.

Computes a rolling hash for each word k-gram and selects the minimum in each window of consecutive
hashes. Texts that share a passage spanning a full window therefore share a selected hash, whose
positions locate the match. See Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import let
from tallyard.llm.bits import BITS
from tallyard.llm.corpus import case_folded_words
from tallyard.operators.joins import lookup_join
from tallyard.workspace import materialize

_LOW_32_BITS_MASK = 2**32 - 1


@dataclass(frozen=True)
class Winnower:
    """Hashes k-grams of ``gram_words`` words and keeps the minimum in each sliding ``window``."""

    gram_words: int = 5
    window: int = 8

    def __post_init__(self):
        if self.gram_words < 1 or self.window < 1:
            raise ValueError(f"cannot winnow with {self}")

    @property
    def guaranteed_words(self) -> int:
        """Minimum number of consecutive shared words that guarantees a shared fingerprint hash."""
        return self.gram_words + self.window - 1

    def fingerprint(self, text: Column) -> Column:
        """Return an ordered array of zero-based word ``position`` and ``hash`` pairs for ``text``.

        Ignores case and punctuation. Ties within a window resolve to the rightmost hash. Text
        shorter than a k-gram or window is treated as a single k-gram or window. Null text or text
        with no words gives an empty array.
        """
        words = case_folded_words(F.coalesce(text, F.lit("")))
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return let(let(word_hashes, self._gram_hashes), self._marks)

    def with_fingerprints(self, documents_df: DataFrame) -> DataFrame:
        """Add the ``fingerprint`` of ``text`` to every row, regardless of its ID."""
        return documents_df.withColumn("fingerprint", self.fingerprint(F.col("text")))

    def locate(self, passages_df: DataFrame, documents_df: DataFrame) -> DataFrame:
        """Find where documents overlap passages, given as ``passage_id`` and ``text`` columns.

        For each ``doc_id`` and ``passage_id`` with fingerprint hashes in common, returns their
        count as ``shared_marks`` and the range ``[word_start, word_end)`` they span in the
        document. Rows with the same ID, including null, are treated as one text.
        """
        fingerprint_cols = F.inline(self.fingerprint(F.col("text")))
        hashes_df = passages_df.select("passage_id", fingerprint_cols).drop("position")
        lookup_df = materialize(hashes_df.distinct(), "passage-marks")
        matches_df = lookup_join(
            documents_df.select("doc_id", fingerprint_cols), lookup_df, ["hash"]
        )
        return matches_df.groupBy("doc_id", "passage_id").agg(
            F.count_distinct("hash").alias("shared_marks"),
            F.min("position").alias("word_start"),
            (F.max("position") + self.gram_words).alias("word_end"),
        )

    def _gram_hashes(self, word_hashes: Column) -> Column:
        """Compute the cyclic polynomial hash of every k-gram, adding one word to each per pass."""
        num_grams = F.greatest(F.size(word_hashes) - self.gram_words + 1, F.lit(1))
        hashes = F.slice(word_hashes, 1, num_grams)
        for position in range(2, self.gram_words + 1):
            hashes = F.zip_with(
                hashes, F.slice(word_hashes, position, num_grams), _update_rolling_hash
            )
        return hashes

    def _marks(self, hashes: Column) -> Column:
        """Compute all sliding-window minima together, doubling the window width on each pass.

        Each k-gram's sort key combines the upper 32 bits of its hash with its inverted position,
        so the minimum key breaks ties in favor of the rightmost hash and encodes its position.
        """
        minima = F.transform(
            hashes,
            lambda gram_hash, i: gram_hash.bitwiseOR(_LOW_32_BITS_MASK).bitwiseXOR(i),
        )
        width = 1
        while step := min(width, self.window - width):
            minima = _widen_window_minima(minima, step)
            width = width + step

        def decode_key(key: Column) -> Column:
            position = F.bitwise_not(key).bitwiseAND(_LOW_32_BITS_MASK).cast("int")
            return F.struct(
                position.alias("position"), F.get(hashes, position).alias("hash")
            )

        num_windows = F.greatest(F.size(hashes) - self.window + 1, F.lit(1))
        return F.transform(
            F.array_distinct(F.slice(minima, 1, num_windows)), decode_key
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    union_size = F.size(F.array_union(left["hash"], right["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs with hexadecimal hashes."""
    pairs = F.transform(
        fingerprint, lambda x: F.concat_ws(":", x["position"], F.hex(x["hash"]))
    )
    return F.array_join(pairs, ",")


def _update_rolling_hash(so_far: Column, word: Column) -> Column:
    rotated = F.shiftleft(so_far, 1).bitwiseOR(F.shiftrightunsigned(so_far, BITS - 1))
    return F.coalesce(rotated.bitwiseXOR(word), so_far)


def _widen_window_minima(minima: Column, step: int) -> Column:
    """Return the element-wise minimum of ``minima`` and itself shifted left by ``step``."""

    def merge_shifted(values: Column) -> Column:
        shifted = F.slice(values, step + 1, F.size(values))
        return F.zip_with(values, shifted, lambda left, right: F.least(left, right))

    return let(minima, merge_shifted)
