"""Encode documents as token IDs using a tokenizer file from the ``tokenizers`` library."""

import functools
import itertools
import json
import os
import re
import string
import zlib
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyard.llm.word_cache import WordCache
from tallyard.workers import list_offsets

# Normalizer and pre-tokenizer settings of lowercasing word tokenizers, as stored in their files.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Letters that are unchanged by normalization and lowercase identically in every Unicode version.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = f"^[{_LATIN_LETTERS}]+[[:punct:]]*$"


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path under ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder of {file_name}"
        )
    return os.path.join(folder, file_name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes text without adding special tokens, then appends ``end_id``.

    Stores the contents of the tokenizer file, so executors do not need access to the file.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "DocumentEncoder":
        """Create an encoder from a local tokenizer file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token IDs for each text. ``texts`` must not contain nulls."""
        ids = _get_cached_tokenizer(self.definition).encode(texts)
        offsets = list_offsets(ids)
        ids_with_eos = np.insert(ids.flatten().to_numpy(), offsets[1:], self.end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets), dtype=np.int32), ids_with_eos
        )


def ids_to_bytes(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token IDs as consecutive little-endian unsigned 32-bit integers."""
    values = ids.flatten().to_numpy().astype("<u4")
    offsets = (list_offsets(ids) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def id_checksums(ids: pa.ListArray) -> pa.Int64Array:
    """Compute the CRC-32 of each list of token IDs, serialized as in ``ids_to_bytes``."""
    values = ids.flatten().to_numpy().astype("<i4", copy=False)
    bounds = itertools.pairwise(list_offsets(ids).tolist())
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
    )


class _CachingTokenizer:
    """Tokenizer wrapper that caches IDs per word when that is known to give identical output."""

    def __init__(self, definition: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = _encodes_words_independently(json.loads(definition))
        self._cache = WordCache(self._ask_library, pa.list_(pa.int32()))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        if not self._word_by_word:
            return pa.array(self._ask_library(texts.to_pylist()), pa.list_(pa.int32()))
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            list_offsets(ids)[list_offsets(words)], ids.flatten()
        )

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode via the cache, splitting ``Word,`` into ``word`` and ``,`` like the tokenizer."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        base_words = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LATIN_LETTERS), "")
        interleaved_indices = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        ids = self._cache.values_of(
            pa.concat_arrays([base_words, punctuation]).take(interleaved_indices)
        )
        return pa.ListArray.from_arrays(list_offsets(ids)[::2].copy(), ids.flatten())

    def _ask_library(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


@functools.lru_cache(maxsize=1)
def _get_cached_tokenizer(definition: str) -> _CachingTokenizer:
    """Return one shared tokenizer per worker, so its word cache is reused across tasks."""
    return _CachingTokenizer(definition)


def _encodes_words_independently(definition: dict) -> bool:
    return (
        (definition.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])[:1]
        == [_WORD_SPLIT]
        and not definition["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"]) and not token["normalized"]
            for token in definition.get("added_tokens", [])
        )
    )
