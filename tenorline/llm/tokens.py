"""Batch tokenization with a per-worker cache that avoids re-tokenizing repeated words."""

import os
from collections.abc import Callable, Iterator
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tenorline.llm import ragged, words

MAX_CACHE_BYTES = 64 << 20
BATCH_BYTES = 5 << 20

# A rare single-token word, used as a delimiter when several words are tokenized in one call.
_SEPARATOR = " ~"
_CALL_BYTES = 2048
_PROBE_TEXT = "It's  a\n\n test,\tof 12 345 words. \r\nCafé. \n (Twice)\n"

# Letters allowed in plain words: Basic Latin to Latin Extended-A, and Cyrillic.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x180), *range(0x400, 0x460)])))

_IS_CLAUSE_END = np.isin(np.arange(256), list(b".,;:!?"))


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, special_as_text: bool = False
) -> Callable[[], "Encoder"]:
    """Broadcast the tokenizer and return a function that gets the worker's ``Encoder``.

    Executors do not need access to the file. Workers reuse broadcast values across tasks, so the
    encoder's word cache is reused too.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text("utf-8")}
    )

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["json"], special_as_text)
        return state["encoder"]

    return get_encoder


class _PlainWordFastPath:
    """Fast path for the common case of plain words: a space followed by letters.

    Normalization and pre-tokenization cost more than the tokenizer's model, but for plain words
    they reduce to a per-character mapping. That mapping is precomputed, and the translated words
    are passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        def pre_tokenize(text: str) -> list[str]:
            if tokenizer.normalizer is not None:
                text = tokenizer.normalizer.normalize_str(text)
            if tokenizer.pre_tokenizer is None:
                return [text]
            return [
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        prefix = "".join(pre_tokenize(" a"))
        pieces_by_letter = {letter: pre_tokenize(f" a{letter}a") for letter in _LETTERS}
        unsplit = {
            letter: pieces[0]
            for letter, pieces in pieces_by_letter.items()
            if len(pieces) == 1
        }
        char_map = {letter: word[len(prefix) : -1] for letter, word in unsplit.items()}
        self._model = tokenizer.model
        self._spelling = str.maketrans(char_map | {" ": prefix[:-1]})
        self._pattern = rf"\A [a{''.join(char_map)}]+\z"
        self.probe = "".join(
            f" {letter} {letter}{letter}a{letter}" for letter in char_map
        )

    def are_among(self, candidates: pa.Array) -> np.ndarray:
        matches = pc.match_substring_regex(candidates.view(pa.string()), self._pattern)
        return matches.to_numpy(zero_copy_only=False)

    def encode(
        self, plain_words: pa.Array, id_type: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the plain words and the token count per word."""
        strings = plain_words.view(pa.string()).to_numpy(zero_copy_only=False)
        token_lists = [
            self._model.tokenize(word.translate(self._spelling)) for word in strings
        ]
        ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(token_lists)), id_type
        )
        return ids, np.fromiter(map(len, token_lists), np.int64)


class Encoder:
    """Caching encoder that produces the same ids as ``tokenizers``, several times faster.

    No special tokens are added. As in the library, a special token's string in the input is encoded
    as that token's id, unless ``special_as_text`` is set to treat it as ordinary text.

    Texts are split where whitespace follows a non-whitespace character and before a word's trailing
    punctuation, matching GPT-2 style and word-based tokenizers. If this splitting or the plain-word
    fast path changes the ids of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(
        self,
        tokenizer_json: str,
        special_as_text: bool = False,
        max_remembered_bytes: int = MAX_CACHE_BYTES,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._id_type = np.min_scalar_type(self.vocabulary_size)
        self._max_remembered_bytes = max_remembered_bytes
        self._forget()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._plain_words = _PlainWordFastPath(self._tokenizer)
        probe = (
            "".join(f"a {token.content}  b{token.content}c " for token in added_tokens)
            + _PROBE_TEXT
        )
        probe += self._plain_words.probe
        self._by_word = (
            all(token.special for token in added_tokens)
            and len(self._plain(_SEPARATOR)) == 1
            and self._encode_by_word(pa.array([probe]))[0].tolist()
            == self._plain(probe)
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 32-bit token ids and per-text offsets, with ``end_id`` appended to each text."""
        if self._by_word:
            ids, offsets = self._encode_by_word(texts)
        else:
            ids, counts = self._each_alone(texts)
            offsets = ragged.lengths_to_offsets(counts)
        return np.insert(ids.astype("<u4"), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = ragged.from_binary(texts)
        split_points = _find_split_points(data, offsets)
        encoded = ragged.to_binary(data, split_points).dictionary_encode()
        cache_indices = self._learn(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        starts = self._offsets[cache_indices]
        counts = (self._offsets[cache_indices + 1] - starts)[codes]
        ids = self._ids[ragged.concat_ranges(starts[codes], counts)]
        return (
            ids,
            ragged.lengths_to_offsets(counts)[np.searchsorted(split_points, offsets)],
        )

    def _learn(self, unique_words: pa.Array) -> np.ndarray:
        """Tokenize and cache any uncached words, and return the cache index of every word."""
        cache_bytes = self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
        if cache_bytes > self._max_remembered_bytes:
            self._forget()
        positions = (
            pc.index_in(self._words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = self._plain_words.are_among(unique_words.take(misses))
        # Concatenation only preserves a word's ids if it has a split boundary on both sides.
        is_inner = (
            _has_both_boundaries(*ragged.from_binary(unique_words.take(misses)))
            & ~is_plain
        )
        groups = misses[is_plain], misses[is_inner], misses[~(is_plain | is_inner)]
        plain_words, inner_words, edge_words = map(unique_words.take, groups)
        ids, counts = zip(
            *(
                self._plain_words.encode(batch, self._id_type)
                for batch in _batch_words(plain_words)
            ),
            *map(self._together, _batch_words(inner_words)),
            self._each_alone(edge_words),
        )
        cache_indices[np.concatenate(groups)] = len(self._words) + np.arange(
            len(misses)
        )
        self._words = pa.concat_arrays(
            [self._words, plain_words, inner_words, edge_words]
        )
        self._offsets = np.append(
            self._offsets, len(self._ids) + np.cumsum(np.concatenate(counts))
        )
        self._ids = np.concatenate([self._ids, *ids])
        return cache_indices

    def _together(self, inner_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in one tokenizer call, with the same result as ``_each_alone``."""
        joined = _SEPARATOR.encode().join(
            [b"", *inner_words.to_numpy(zero_copy_only=False), b""]
        )
        ids = np.array(self._plain(joined.decode(errors="replace")), self._id_type)
        is_separator = ids == ids[0]
        separators = np.flatnonzero(is_separator)
        if len(separators) != len(inner_words) + 1:
            return self._each_alone(inner_words)
        return ids[~is_separator], np.diff(separators) - 1

    def _each_alone(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately and return the concatenated ids and per-text token counts."""
        raw_texts = texts.cast(pa.binary()).to_pylist()
        id_lists = [self._plain(text.decode(errors="replace")) for text in raw_texts]
        return np.fromiter(chain(*id_lists), self._id_type), np.fromiter(
            map(len, id_lists), np.int64
        )

    def _plain(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, self._id_type)
        self._offsets = np.zeros(1, np.int64)


def _batch_words(new_words: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.binary_length(new_words).to_numpy()
    return (
        new_words[batch_slice]
        for batch_slice in ragged.slices_by_size(sizes, _CALL_BYTES)
    )


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and each offset where ASCII whitespace follows non-whitespace.

    Punctuation between an ASCII letter and such a split point is also split off, so that a word is
    tokenized once regardless of its trailing punctuation.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = words.is_space(data[1:]) & _non_whitespace_end_mask(data)[:-1]
    is_split[offsets] = True
    last_bytes = np.flatnonzero(is_split[2:]) + 1
    punct_offsets = last_bytes[_IS_CLAUSE_END[data[last_bytes]]]
    is_split[
        punct_offsets[words.is_between(data[punct_offsets - 1] | 0x20, "a", "z")]
    ] = True
    return np.flatnonzero(is_split)


def _has_both_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (
        words.is_space(data[offsets[:-1]])
        & _non_whitespace_end_mask(data)[offsets[1:] - 1]
    )


def _non_whitespace_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are guaranteed not to end a whitespace character.

    In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three with E1, E2 or E3.
    """
    mask = ~words.is_space(data)
    mask[1:] &= data[:-1] != 0xC2
    mask[2:] &= ~words.is_between(data[:-2], "\xe1", "\xe3")
    return mask
