"""Test the pipeline end to end on the sample documents, with synthetic cases injected."""

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tallyard.errors import InputError
from tallyard.llm.corpus import SCHEMAS, read_corpus_table
from tallyard.operators.small import create_local_table
from tallyard.workspace import materialize
from tests.llm.samples import (
    load_sample_rows,
    load_sample_texts,
    with_conflicting_columns,
)


def test_each_stage_affects_only_its_target_documents(spark, sample_dir, library_ids):
    texts = load_sample_texts(sample_dir)
    high_quality = [
        texts[row["doc_id"]]
        for row in load_sample_rows(sample_dir, "labels")
        if row["quality"]
    ]
    candidates = (
        text
        for text in high_quality
        if len(text) > 3_000 and not any(map(str.isdigit, text))
    )
    # Reversing the word order produces a distinct text that still scores as high quality.
    clean_text, leak_base, pii_base = (
        " ".join(next(candidates).split(" ")[::-1]) for _ in range(3)
    )
    injected_texts = {
        -6: clean_text,
        -5: "BUY!! NOW!! " * 200,
        -4: f"{clean_text} More.",
        -3: f"{leak_base} {load_sample_rows(sample_dir, 'benchmark')[0]['text']} End.",
        -2: f"{pii_base} Mail jo@example.com today.",
        None: clean_text,
    }
    rows = [
        (doc_id, text, None, None, len(text)) for doc_id, text in injected_texts.items()
    ]
    injected_df = create_local_table(
        spark, [*rows, rows[0], (-1, *[None] * 4)], SCHEMAS["documents"]
    )
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, sample_dir, "documents").union(injected_df)
    )

    retained_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(
            stage(spark, docs_df, sample_dir), name
        )
        assert docs_df.dtypes == previous_df.dtypes
        retained_ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.filter("doc_id < -1").collect())
        )
    assert retained_ids_by_stage == [
        [-6, -6, -4, -3, -2],
        [-6, -3, -2],
        [-6, -2],
        [-6, -2],
    ]

    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert (
        rows_by_id[-6].text == clean_text
        and rows_by_id[-2].text == f"{pii_base} Mail [EMAIL] today."
    )
    assert all(
        row.n_chars == (row.text and len(row.text)) for row in rows_by_id.values()
    )
    assert len(rows_by_id) > 0.7 * len(texts)
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, sample_dir)
    token_counts = dict(packed_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(library_ids(row.text)) for doc_id, row in rows_by_id.items()
    }


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        create_local_table(spark, [], schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_stage_output_directory_exists_only_after_success(
    spark, sample_dir, tmp_path, monkeypatch
):
    results = [
        spark.range(3),
        spark.range(3).filter("assert_true(id < 2, 'stopped') IS NULL"),
    ]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("numbers", lambda *_: results.pop())]
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert not (tmp_path / "numbers").exists()
    corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert sorted(spark.read.parquet(f"{tmp_path}/numbers").collect()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch, capsys
):
    calls = []

    def keep_three(spark, docs_df, data_dir):
        calls.append("first")
        return docs_df.orderBy("doc_id").limit(3)

    def fail_once(spark, docs_df, data_dir):
        calls.append("second")
        if calls.count("second") == 1:
            raise RuntimeError("stopped")
        return docs_df.orderBy("doc_id").limit(2)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", keep_three), ("second", fail_once)]
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", sample_dir, str(tmp_path)])
    corpus_pipeline.main()
    assert capsys.readouterr().out == "first: 3 rows\nsecond: 2 rows\n"
    result_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert result_df.dtypes == read_corpus_table(spark, sample_dir, "documents").dtypes
    assert calls == ["first", "second", "second"]
    with pytest.raises(InputError, match="holds the stages of"):
        corpus_pipeline.run(spark, f"{sample_dir}-other", str(tmp_path))
