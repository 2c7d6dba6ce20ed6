"""Tokenization utilities for Spark tasks, built on a `tokenizers` JSON definition."""

import os
from collections.abc import Collection, Iterable, Iterator
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sigmaloom.llm.ragged import Ragged

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# The word cache is cleared once the cached words and their token ids exceed this size.
_MEMORY_BYTES = 48 * 2**20

# The letters of the Latin, Greek and Cyrillic scripts.
_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]

# Synthetic text used to check that a tokenizer encodes each word independently of its context.
_PROBE_TEXT = "It's 12.5 km, isn't it?\nNo:  two\n\n spaces \u00a0 \tand ÉTÉ e\u0301 (ΟΔΟΣ) 日本 語 x\r\n!\n- end. "


def read_tokenizer_json(name: str, folder: str | None = None) -> str:
    """Read a tokenizer JSON file from `folder` (default `$TOKENIZER_DIR`). Executors do not need the file."""
    return Path(folder or os.environ[TOKENIZER_DIR_VARIABLE], name).read_text(
        encoding="utf-8"
    )


def broadcast_tokenizer(spark: SparkSession, definition: str) -> Broadcast[Tokenizer]:
    """Broadcast the tokenizer with truncation and padding disabled. Its size scales with the vocabulary.

    Each worker loads it once per stage. Loading one instance per task would leak megabytes of cached words.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast(tokenizer)


def token_id_dtype(tokenizer: Tokenizer, end_id: int) -> np.dtype:
    """Return little-endian uint16 if every token id fits, otherwise uint32."""
    max_id = max(end_id, *tokenizer.get_vocab().values())
    return np.dtype("<u2" if max_id < 2**16 else "<u4")


class Encoder:
    """Encoder with a per-word cache, equivalent to `Tokenizer.encode` with `add_special_tokens=False`.

    Caching requires a tokenizer that starts a new token wherever whitespace or punctuation follows a word, as
    byte-level and word BPE do. If the tokenizer fails this check on a probe text, whole texts are encoded instead.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._ends_word = _build_byte_mask(
            set(punctuation).difference(*(token.content for token in added_tokens))
        )
        self._spelling = self._learn_spelling()
        self._forget()
        probe = _PROBE_TEXT + "".join(
            f"a {token.content} b{token.content.upper()}." for token in added_tokens
        )
        self.by_word = np.array_equal(
            self._encode_by_word(pa.array([probe])).values, self._ids_of(probe)
        )

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return the uint32 token ids of each text, appending `end_id` if given. Texts must not be null."""
        ids = (
            self._encode_by_word(texts)
            if self.by_word
            else _to_ragged(map(self._ids_of, texts.to_pylist()))
        )
        if end_id is None:
            return ids
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        if (
            self._words.nbytes + self._ids.values.nbytes + self._ids.offsets.nbytes
            > _MEMORY_BYTES
        ):
            self._forget()
        text_bytes = Ragged.of_binary(texts)
        boundaries = _find_word_boundaries(text_bytes, self._ends_word)
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, Ragged(text_bytes.values, boundaries).to_binary()]
        ).dictionary_encode()
        self._words = encoded.dictionary
        self._ids = Ragged.stack(
            [
                self._ids,
                _to_ragged(
                    self._encode_words(self._words[n_cached:].cast(pa.string()))
                ),
            ]
        )
        ids_by_word = self._ids.take(encoded.indices.to_numpy()[n_cached:])
        return Ragged(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(boundaries, text_bytes.offsets)],
        )

    def _encode_words(self, words: pa.Array) -> Iterator[list[int]]:
        """Yield each word's token ids. Alphabetic words go directly to the tokenizer's model, which is 3x faster."""
        letters = "".join(map(chr, self._spelling)).strip()
        alpha_mask = pc.match_substring_regex(
            words, f"^ ?[{letters}]+$" if letters else "^$"
        )
        tokenize = self._tokenizer.model.tokenize
        for word, is_alpha in zip(
            np.asarray(words), np.asarray(alpha_mask).tolist(), strict=True
        ):
            yield (
                [token.id for token in tokenize(word.translate(self._spelling))]
                if is_alpha
                else self._ids_of(word)
            )

    def _learn_spelling(self) -> dict[int, str]:
        """Map a leading space, and each letter that does not split a word, to its normalised, pre-tokenized form."""
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize_word(text: str) -> str | None:
            pieces = pre_tokenizer.pre_tokenize_str(
                normaliser.normalize_str(text) if normaliser else text
            )
            return pieces[0][0] if len(pieces) == 1 else None

        if not pre_tokenizer or not (space_prefixed := pre_tokenize_word(" a")):
            return {}
        probes = {ord(letter): pre_tokenize_word(f"a{letter}a") for letter in _LETTERS}
        return {ord(" "): space_prefixed[:-1]} | {
            codepoint: text[1:-1] for codepoint, text in probes.items() if text
        }

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = _to_ragged([])


def _to_ragged(rows: Iterable[list[int]]) -> Ragged:
    ids, offsets = [], [0]
    for row in rows:
        ids += row
        offsets.append(len(ids))
    return Ragged(np.array(ids, np.uint32), np.array(offsets))


def _build_byte_mask(characters: Collection[str]) -> np.ndarray:
    return np.array([chr(byte) in characters for byte in range(256)])


def _find_word_boundaries(texts: Ragged, delimiter_mask: np.ndarray) -> np.ndarray:
    """Return byte offsets of text boundaries and of unambiguous word ends before a space, line feed or punctuation."""
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    before_delimiters = np.flatnonzero(delimiter_mask.take(data[1:]))
    is_boundary[before_delimiters + 1] = _build_byte_mask(ascii_letters)[
        data[before_delimiters]
    ]
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
