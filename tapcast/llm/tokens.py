"""Token counting and encoding with a public byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tapcast.llm.corpus import iter_text_slices

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN splits before every space, unless it is preceded by whitespace and not followed by a word.
_WHITESPACE_RUN_PATTERN = r"[\s\v\x{85}\pZ] (?:[\s\v\x{85}\pZ]|$)"
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64


class Tokenizer:
    """BPE tokenizer backed by a tiktoken rank file, by default the multilingual one in `TOKENIZER_DIR`.

    The file is read once on the driver and serialized with the tasks. Every encoded text, even a null or empty
    one, ends with `end_of_text`, which is the highest vocabulary id plus one.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Pass a vocabulary file, or set TOKENIZER_DIR to a folder with {DEFAULT_VOCABULARY}."
            )
        self._ranks = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()
        self.end_of_text = 1 + max(map(int, self._ranks.split()[1::2]))

    def count(self, text: Column) -> Column:
        """Return the length of `encode(text)`. Caching per-word token counts halves the runtime."""

        @arrow_udf("long")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self._encoding().encode_ordinary

            def count_with_prefix_space(word: str) -> int:
                return len(encode(" " + word))

            cached_count = lru_cache(_WORD_CACHE_SIZE)(count_with_prefix_space)
            for texts in iter_text_slices(batches, 4 << 20):
                words = pc.split_pattern(texts, " ")
                dict_encoded = words.flatten().dictionary_encode()
                distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
                token_counts = [
                    (
                        cached_count(word)
                        if len(word) <= _MAX_CACHED_WORD_LENGTH
                        else count_with_prefix_space(word)
                    )
                    for word in distinct_words
                ]
                word_ids, text_starts = (
                    dict_encoded.indices.to_numpy(),
                    words.offsets.to_numpy()[:-1],
                )
                tokens_per_word = np.array(token_counts, np.int64)[word_ids]
                tokens_per_word[text_starts] = [
                    len(encode(word)) for word in distinct_words[word_ids[text_starts]]
                ]
                tokens_per_text = np.add.reduceat(tokens_per_word, text_starts)
                for row in pc.indices_nonzero(
                    pc.match_substring_regex(texts, _WHITESPACE_RUN_PATTERN)
                ).to_pylist():
                    tokens_per_text[row] = len(encode(texts[row].as_py()))
                yield pa.array(tokens_per_text + 1)

        return count_tokens(_to_valid_utf8(text))

    def encode(self, text: Column) -> Column:
        """Encode each text as an array of token ids."""

        @arrow_udf("array<int>")
        def encode_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self._encoding().encode_ordinary
            for texts in iter_text_slices(batches):
                yield pa.array(
                    [[*encode(value), self.end_of_text] for value in texts.to_pylist()],
                    pa.list_(pa.int32()),
                )

        return encode_tokens(_to_valid_utf8(text))

    def _encoding(self) -> tiktoken.Encoding:
        fields = self._ranks.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        return tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


def _to_valid_utf8(text: Column) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))
