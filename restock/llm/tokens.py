"""Tokenize texts and split the token ids into pieces that fit a model's context window."""

import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from restock.llm.corpus import binary_array_from_offsets, map_texts

# Token ids are serialised as binary, four little-endian bytes each.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Letters that no Unicode normalisation combines with each other or with ASCII.
_LATIN_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_STEM_AND_REST_PATTERN = (
    rf"^(?P<stem>{_LATIN_LETTER_PATTERN}+)(?P<rest>(?:[[:punct:][:digit:]].*)?)$"
)
# Cache size and batch size determine a task's memory use. Scale them together, as each batch rehashes the cached words.
_REMEMBERED, _SLICE_BYTES = 100_000, 512 << 10
_WORDS_PER_CALL = 1000


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition file and its settings. The file only needs to exist on the driver."""

    path: str
    # End-of-document token id, appended to every document.
    end_id: int
    # Whether the tokenizer lowercases, drops whitespace and encodes each run of letters independently.
    # If so, each task caches the encoding of each word.
    word_by_word: bool = False


def load_word_vocabulary(directory: str | None = None) -> Vocabulary:
    """Return the 49,000-token word BPE vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        f"{directory or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
        end_id=1,
        word_by_word=True,
    )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, window: int
) -> DataFrame:
    """Tokenize each full text, append the end token, and split into pieces of at most ``window`` tokens.

    Returns ``doc_id, start, length, doc_tokens, ids``. A null or empty text produces only the end token. Every
    row is encoded, including duplicates and rows with a null id. Other columns are ignored.
    """
    encoder = _Encoder(
        Path(vocabulary.path).read_text(encoding="utf-8"), vocabulary.word_by_word
    )
    end_token = np.array([vocabulary.end_id], TOKEN_ID_DTYPE).tobytes()
    width = TOKEN_ID_DTYPE.itemsize

    def tokenize_batch(texts: list[bytes]) -> Iterator[tuple]:
        for index, encoded in enumerate(encoder.encode(texts)):
            ids = encoded + end_token
            n_tokens = len(ids) // width
            for start in range(0, n_tokens, window):
                yield index, start, min(window, n_tokens - start), n_tokens, ids[
                    start * width : (start + window) * width
                ]

    schema = "start long, length long, doc_tokens long, ids binary"
    return map_texts(
        docs.select("doc_id", "text"), tokenize_batch, schema, _SLICE_BYTES
    )


class _BoundedCache:
    """A bounded cache of the per-value results of a function over Arrow arrays."""

    def __init__(self) -> None:
        self._values = pa.array([], pa.large_string())
        self._results = pa.array([], pa.large_binary())

    def map(
        self, compute: Callable[[pa.Array], pa.Array], values: pa.Array
    ) -> pa.Array:
        # Values are stored in first-seen order, so keeping the earliest entries retains the frequent ones.
        n_cached = min(len(self._values), _REMEMBERED)
        encoded = pa.concat_arrays(
            [self._values[:n_cached], values]
        ).dictionary_encode()
        self._values = encoded.dictionary
        self._results = pa.concat_arrays(
            [self._results[:n_cached], compute(self._values[n_cached:])]
        )
        return self._results.take(encoded.indices[n_cached:])


class _Encoder:
    """A per-task tokenizer, loaded lazily on first use."""

    def __init__(self, definition: str, word_by_word: bool) -> None:
        self._definition = definition
        self._word_by_word = word_by_word
        self._tokenizer: Tokenizer | None = None
        self._words = _BoundedCache()
        self._stems = _BoundedCache()
        self._rests = _BoundedCache()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return (
            self._by_word(texts)
            if self._word_by_word
            else [self._whole(text) for text in texts]
        )

    def _whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()

    def _by_word(self, texts: list[bytes]) -> list[bytes]:
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.large_binary()).view(pa.large_string())
        )
        ids = pa.ListArray.from_arrays(
            words.offsets, self._words.map(self._word_ids, words.flatten())
        )
        return pc.binary_join(ids, pa.scalar(b"", pa.large_binary())).to_pylist()

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode each word's leading letters and suffix separately, so that "Word," reuses the cached "word"."""
        stems, suffixes = pc.extract_regex(words, _STEM_AND_REST_PATTERN).flatten()
        stem_ids = self._stems.map(self._stem_ids, pc.utf8_lower(stems.fill_null("")))
        suffix_ids = self._rests.map(self._rest_ids, pc.coalesce(suffixes, words))
        return pc.binary_join_element_wise(
            stem_ids, suffix_ids, pa.scalar(b"", pa.large_binary())
        )

    def _stem_ids(self, stems: pa.Array) -> pa.Array:
        """Encode stems directly with the model, using the pre-tokenizer's character mapping, for a 3x speedup."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        char_map = {
            code: pre_tokenize(chr(code))[0][0]
            for code in range(256)
            if re.match(_LATIN_LETTER_PATTERN, chr(code))
        }
        ids, offsets = array("I"), [0]
        for stem in stems.to_numpy(zero_copy_only=False):
            ids.extend(
                [
                    token.id
                    for token in tokenize(
                        stem if stem.isascii() else stem.translate(char_map)
                    )
                ]
            )
            offsets.append(len(ids))
        return binary_array_from_offsets(
            np.array(ids, TOKEN_ID_DTYPE), np.array(offsets)
        )

    def _rest_ids(self, suffixes: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.large_binary())]
        for batch in batched(
            suffixes.view(pa.large_binary()).to_pylist(), _WORDS_PER_CALL
        ):
            decoded = [suffix.decode(errors="replace") for suffix in batch]
            encoding = self._tokenizer.encode(
                decoded, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, range(len(batch) + 1))
            parts.append(
                binary_array_from_offsets(
                    np.array(encoding.ids, TOKEN_ID_DTYPE), offsets
                )
            )
        return pa.concat_arrays(parts)
