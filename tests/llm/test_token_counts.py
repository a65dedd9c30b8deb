"""Test Viterbi token counts against the Hugging Face and SentencePiece unigram tokenizers."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from tallyard.llm import queries
from tallyard.llm.token_counts import (
    UnigramVocabulary,
    ViterbiCounter,
    with_token_counts,
)
from tallyard.llm.tokenizing import tokenizer_path
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    load_sample_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(tokenizer_path(queries.PIECE_MODEL))


def reference_token_counts(vocabulary: UnigramVocabulary, texts) -> list[int]:
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [*((name, 0.0) for name in reserved), *vocabulary.pieces]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    return [len(tokenizer.encode(text or "").ids) for text in texts]


def counts(vocabulary: UnigramVocabulary, texts) -> list[int]:
    return ViterbiCounter(vocabulary).count_texts(pa.array(texts, pa.string())).tolist()


def test_sample_counts_match_reference_tokenizer(spark, sample_dir, vocabulary):
    texts = load_sample_texts(sample_dir)
    expected = zip(
        texts, reference_token_counts(vocabulary, texts.values()), strict=True
    )
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == sorted(
        expected
    )


def test_breaks_score_ties_by_longest_last_piece():
    char_pieces = (("▁", -1.0), ("a", -1.0), ("b", -1.0), ("c", -1.0), ("d", -1.0))
    # ▁abc + d has fewer pieces than ▁ + a + b + cd, and the same score.
    vocabulary = UnigramVocabulary((*char_pieces, ("▁abc", -4.0), ("cd", -2.0)))
    assert (
        counts(vocabulary, ["abcd"])
        == reference_token_counts(vocabulary, ["abcd"])
        == [4]
    )


small_vocabularies = st.builds(
    lambda scores, fallback: UnigramVocabulary(
        tuple(({"▁": -2.0} | scores).items()), fallback
    ),
    st.dictionaries(
        st.from_regex(r"▁{0,2}[abé]{1,3}|▁▁", fullmatch=True),
        st.integers(-4, -1).map(float),
        max_size=14,
    ),
    st.booleans(),
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    small_vocabularies,
    st.lists(st.text("abé ▁\n\u6f22", max_size=16), min_size=1, max_size=6),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(vocabulary, texts):
    assert counts(vocabulary, texts) == reference_token_counts(vocabulary, texts)


def test_counts_from_unigram_model_file_match_sentencepiece(tmp_path, sample_dir):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    with open(tokenizer_path(queries.PIECE_MODEL), "rb") as file:
        model = model_pb2.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    # Use small synthetic integer scores, which tie often and sum exactly in single precision.
    for i, piece in enumerate(model.pieces):
        piece.score = -1 - i % 5
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    texts = [
        *list(load_sample_texts(sample_dir).values())[:100],
        *EDGE_CASE_TEXTS[1:],
        "<s> <0x41> <unk>",
    ]
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{tmp_path}/unigram.model"
    )
    loaded_vocabulary = UnigramVocabulary.from_sentencepiece(
        f"{tmp_path}/unigram.model"
    )
    assert counts(loaded_vocabulary, texts) == [
        len(ids) for ids in reference_tokenizer.encode(texts)
    ]


def test_preserves_edge_case_rows_without_shuffle(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_random_text(100_000, seed=1), "twice", "twice"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 3), None, 99, 99])
    )
    counts_df = with_token_counts(docs_df, vocabulary)
    assert [row.n_tokens for row in counts_df.collect()] == reference_token_counts(
        vocabulary, texts
    )
    assert counts_df.columns == docs_df.columns and "Exchange" not in get_physical_plan(
        counts_df
    )
    assert with_token_counts(documents(spark, []), vocabulary).collect() == []


def test_rejects_piece_spanning_multiple_words():
    with pytest.raises(ValueError, match="spans words"):
        UnigramVocabulary((("of▁the", -1.0),))
