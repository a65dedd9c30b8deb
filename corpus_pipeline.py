"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the document schema. Null text is treated as empty, and empty input
produces empty output. The near-deduplication stage also drops rows with a null ``doc_id`` and keeps
only one row per ID.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard import files
from tallyard.errors import InputError
from tallyard.llm.corpus import read_corpus_table
from tallyard.llm.decontamination import drop_contaminated
from tallyard.llm.near_duplicates import drop_near_duplicates
from tallyard.llm.packing import SequencePacker
from tallyard.llm.personal_data import find_personal_data
from tallyard.llm.quality import drop_low_quality, fit_quality_model, is_held_out
from tallyard.llm.queries import load_training_encoder
from tallyard.session import session_builder
from tallyard.workspace import new_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-quality documents."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by SimHash (Hamming distance <= 4) and keep the lowest ID per cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` for non-null text."""
    redacted = find_personal_data(docs).redacted()
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into sequences of at most 4,096 tokens."""
    packer = SequencePacker(capacity=4096)
    return packer.place(packer.cut(docs, load_training_encoder()))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under the stage name.

    Results are written to ``output_dir``, which defaults to a scratch directory. Rerunning with
    the same directory resumes after the last completed stage.
    """
    base_dir = output_dir or new_scratch_folder(spark, "corpus")
    source_file = f"{base_dir}/source.txt"
    if not files.exists(spark, source_file):
        if existing := [
            name for name, _ in STAGES if files.exists(spark, f"{base_dir}/{name}")
        ]:
            raise InputError(
                f"{base_dir} already holds {existing[0]}, from an unknown source"
            )
        files.write_text_atomic(spark, source_file, sf_dir)
    if (source := files.read_text(spark, source_file)) != sf_dir:
        raise InputError(
            f"{base_dir} holds the stages of {source}, not those of {sf_dir}"
        )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{base_dir}/{name}"
        if not files.exists(spark, output_path):
            # Write to a temporary path and rename, so an interrupted stage never looks complete.
            temp_path = f"{output_path}-draft-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(temp_path)
            files.move(spark, temp_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="where to store the stages; a stopped run resumes there"
    )
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    run(spark, args.data_dir, args.output_dir)
    for name, _ in STAGES:
        row_count = spark.read.parquet(f"{args.output_dir}/{name}").count()
        print(f"{name}: {row_count} rows")


if __name__ == "__main__":
    main()
