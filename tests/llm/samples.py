"""Small test corpora and sample data helpers. All texts defined here are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.operators.small import create_local_table

# Texts that tokenizers and case mappings tend to handle inconsistently.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "a",
    "Word, WORD. word's 'tis don't' it'S...!",
    "J\u030c \u01f0 e\u0301 \u00e9 \u0301alone Stra\u00dfe STRASSE "
    "\u00b5\u00aa\u00ff, \u00d7\u00f7",
    "\u039f\u0394\u039f\u03a3 \u0130stanbul \ufb01ne \u212b",
    "no\u00a0break\u2003wide\u0085next\x1cfile\u2028line\x00nul",
    "\u6f22\u5b57\u304b\u306a \U0001f600\U0001f600 \U00010348\U00010349x 12345 3.14",
    "a<|endoftext|>b <|startoftext|> Word<| <|ENDOFTEXT|>",
    "  two  spaces   and \u2581marks\u2581\u2581 and                      many ",
    "x" * 3_000,
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "fingerprint",
        "component",
        "component_id",
        "words",
        "position",
        "shingle",
        "spans",
        "row",
    ),
    *(
        "score",
        "label",
        "salt",
        "salts",
        "ids",
        "length",
        "start",
        "shard",
        "n_tokens",
        "hash",
    ),
    *(
        "host",
        "verdict",
        "payload",
        "date",
        "text_hash",
        "value",
        "item_id",
        "dotted.name",
    ),
)


def documents(spark: SparkSession, texts: Iterable[str | None], ids=None) -> DataFrame:
    """Create a DataFrame with one document per text. IDs are sequential from 0 by default."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    # Without coalesce, Spark would evaluate expressions on the local table before optimizing them.
    return create_local_table(spark, rows, "doc_id bigint, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column to ``df`` for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_random_text(num_words: int, seed: int) -> str:
    """Generate a text of random words. Texts with different seeds have little word overlap."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 8) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices("aeioubdfgklmnprst", k=length)) for length in lengths
    )


def load_sample_rows(sample_dir: str, table: str) -> list[dict]:
    """Load all rows of a sample table."""
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def load_sample_texts(sample_dir: str) -> dict[int, str]:
    """Load the sample document texts, keyed by document ID."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in load_sample_rows(sample_dir, "documents")
    }
