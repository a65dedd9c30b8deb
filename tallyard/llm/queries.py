"""Queries that apply the corpus operators to full tables with production settings."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.llm import warc
from tallyard.llm.corpus import read_corpus_table
from tallyard.llm.decontamination import find_leaks
from tallyard.llm.identifiers import BASE_KINDS
from tallyard.llm.near_duplicates import near_duplicate_groups
from tallyard.llm.packing import SequencePacker
from tallyard.llm.personal_data import find_personal_data
from tallyard.llm.quality import (
    MAX_EXAMPLES,
    fit_quality_model,
    is_held_out,
    with_quality_scores,
)
from tallyard.llm.token_counts import UnigramVocabulary, with_token_counts
from tallyard.llm.token_files import write_token_files
from tallyard.llm.tokenizing import DocumentEncoder, id_checksums, tokenizer_path
from tallyard.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_url_rules,
    build_site_rules,
)
from tallyard.workspace import new_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

SITE_VERDICTS = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
# Spam hosts and paths to executables, blocked when no site rule matches.
BLOCKED_GLOBS = ("*casino**", "*-pills.**", "*.adult-**", "**/*.exe", "**/*.apk")

# DuckDB SQL for ``url_verdicts``.
URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(site, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
)
SELECT page_id, host, path, site || prefix AS rule,
       coalesce(verdict, CASE WHEN regexp_matches('.' || host, 'casino|-pills\.|\.adult-')
                                OR regexp_matches(path, '\.(exe|apk)$')
                              THEN 'block' ELSE 'allow' END) AS verdict
FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""

# DuckDB SQL for ``archived_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           payload_bytes >= 100 AND page_id <> first_id AS repeats
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN repeats THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN repeats THEN first_id END AS refers_to
FROM payloads
"""


def load_training_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Load the encoder used for token files and packed sequences."""
    return DocumentEncoder.from_file(
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_ID
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, ``n_tokens``, under unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    with_counts = with_token_counts(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return with_counts.select("doc_id", "n_tokens")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide which pages to crawl by longest matching site ``rule``, falling back to spam globs."""
    rules = [
        *build_site_rules(SITE_VERDICTS),
        *(UrlRule(BLOCK, glob) for glob in BLOCKED_GLOBS),
    ]
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    output_path = output_dir or new_scratch_folder(spark, "token-files")
    stored_documents = write_token_files(
        documents, load_training_encoder(tokenizer_dir), output_path
    ).documents()

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        return id_checksums(ids)

    return stored_documents.select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return each document chunk's position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    packer = SequencePacker()
    return packer.place(packer.cut(documents, load_training_encoder(tokenizer_dir)))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Train on at most ``max_examples`` labels outside the holdout set and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored = with_quality_scores(
        documents, fit_quality_model(documents, labels, max_examples)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents that contain a benchmark item, with the item, its position and similarity."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all spans per document, with counts and a digest of those detected by format."""
    document_spans = find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).per_document()
    return document_spans.select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads and read back each record's metadata."""
    output_path = output_dir or new_scratch_folder(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_corpus_table(spark, data_dir, "pages")), output_path
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, output_path, payloads=False)
    )
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
