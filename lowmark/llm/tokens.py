"""Cached tokenization with ``tokenizers``, several times faster than encoding text by text.

A byte-level tokenizer never merges across word boundaries, and most words in a corpus are
repeated. Each worker therefore tokenizes a word once and caches its token ids.
"""

import os
import string
from array import array
from collections.abc import Iterator
from itertools import chain, islice, pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lowmark.llm.texts import iter_texts, limit_arrow_batch_size

ID_BYTES = 4

_BLOCK_BYTES = 6 << 20
_MEMORY_BYTES = 48 << 20
_TEXTS_PER_CALL = 256

_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Punctuation that does not occur in contractions or special tokens.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-.:;=?@'))
# UTF-8 lead bytes that never start whitespace. C2 and E1 to E3 are excluded because they can.
_IS_NON_WHITESPACE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

# Covers every kind of word and boundary where per-word and whole-text tokenization could differ.
_PROBE_TEXT = (
    "It's 12  to 3,  (or so) .\n\n Of the\u00a0 \t\r\n  e.g., \u00e9t\u00e9 \u0301a ΟΔΟΣ 's 語 "
    f"\u2003語 x...\nNext\nline co-op camelCase NO!! {_LETTERS} "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in a local ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes each text as its token ids followed by ``end_id``, in little-endian uint32.

    The tokenizer definition is read on the driver and broadcast, so executors do not need the
    file; the broadcast is about the size of the vocabulary. No special tokens are added. A special
    token that appears literally in a text is encoded as its own id, as in ``tokenizers``, unless
    ``special_as_text`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        file: Path | str,
        end_id: int,
        special_as_text: bool = False,
    ) -> None:
        limit_arrow_batch_size(spark)
        state = SimpleNamespace(definition=Path(file).read_text("utf-8"), encoder=None)
        self._shared = spark.sparkContext.broadcast(state)
        self._end = end_id.to_bytes(ID_BYTES, "little")
        self._special_as_text = special_as_text

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        state = self._shared.value
        if state.encoder is None:
            state.encoder = WordEncoder(state.definition, self._special_as_text)
        for ids in state.encoder.encode(texts):
            yield ids + self._end
        # Release unused Arrow memory, since this worker may sit idle while other stages need it.
        pa.default_memory_pool().release_unused()


class WordEncoder:
    """Encodes word by word with a cache when safe, falling back to whole-text tokenization."""

    def __init__(self, definition: str, special_as_text: bool = False) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_as_text
        self._words = self._ids = pa.chunked_array([], pa.large_binary())

        # Translation table from letters and space to their normalized, pre-tokenized form.
        self._spelling = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        self._spelling[ord(" ")] = self._prepared(" a").removesuffix(
            self._prepared("a")
        )

        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array(
            [" a ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])], pa.large_binary()
        )
        is_byte_level = "ByteLevel" in repr(tokenizer.pre_tokenizer)
        self.by_word = is_byte_level and list(self._by_word(probe)) == list(
            self._whole(probe)
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text. A null text yields empty bytes."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        block_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _BLOCK_BYTES
        for start, end in pairwise(
            [*np.unique(block_ids, return_index=True)[1], len(texts)]
        ):
            yield from (self._by_word if self.by_word else self._whole)(
                texts[start:end]
            )

    def _whole(self, texts: pa.Array) -> Iterator[bytes]:
        text_iter = iter_texts(texts)
        while batch := list(islice(text_iter, _TEXTS_PER_CALL)):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield array("I", encoding.ids).tobytes()

    def _by_word(self, texts: pa.Array) -> Iterator[bytes]:
        content, text_starts = _get_bytes_and_offsets(texts)
        word_starts = _find_word_starts(content, text_starts)
        buffers = [None, pa.py_buffer(word_starts), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            texts.type, len(word_starts) - 1, buffers
        ).dictionary_encode()
        ids, id_starts = _get_bytes_and_offsets(
            self._recall(words.dictionary).take(words.indices)
        )
        for start, end in pairwise(
            id_starts[np.searchsorted(word_starts, text_starts)].tolist()
        ):
            yield ids[start:end].tobytes()

    def _prepared(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _plain(self, words: pa.Array) -> Iterator[bytes]:
        """Encode letter-only words directly, skipping pre-tokenization (most of the cost)."""
        tokenize = self._tokenizer.model.tokenize
        for word in iter_texts(words):
            tokens = tokenize(word.translate(self._spelling))
            yield array("I", [token.id for token in tokens]).tobytes()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, tokenizing and caching any cache misses."""
        word_indices = pc.index_in(self._words, value_set=words)
        hits = word_indices.drop_null().to_numpy()
        cached_ids = self._ids.filter(word_indices.is_valid())

        misses = np.delete(np.arange(len(words)), hits)
        missed_words = words.take(misses).view(pa.large_string())
        is_alpha = np.array(
            pc.match_substring_regex(missed_words, f"^ ?[{_LETTERS}]+$"), bool
        )
        alpha_misses = misses[is_alpha]
        other_misses = misses[~is_alpha]
        encoded = chain(
            self._plain(words.take(alpha_misses)), self._whole(words.take(other_misses))
        )
        new_ids = pa.array(encoded, words.type, size=len(misses))
        if len(misses):
            self._remember(words.take(np.append(alpha_misses, other_misses)), new_ids)

        positions = np.empty(len(words), np.int64)
        positions[np.concatenate([hits, alpha_misses, other_misses])] = np.arange(
            len(words)
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(positions)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache words, evicting the newest entries when full since frequent words appear early."""
        self._words = pa.chunked_array([*self._words.chunks, words])
        self._ids = pa.chunked_array([*self._ids.chunks, ids])
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            n_retained = len(self._words) * 7 // 8
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]


def _get_bytes_and_offsets(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the data, and each value's start offset plus the end offset."""
    _, offsets, content = values.buffers()
    starts = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[starts[0] : starts[-1]],
        starts - starts[0],
    )


def _find_word_starts(content: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Split before a word's leading space, after a lone newline and before trailing punctuation."""
    is_start = np.zeros(len(content) + 1, bool)
    candidates = np.flatnonzero(content[1:-1] < ord("A"))
    before, current, after = (content[shift:].take(candidates) for shift in range(3))
    word_follows = _IS_NON_WHITESPACE.take(after)
    is_trailing_punct = _IS_PUNCTUATION.take(current) & _IS_LETTER.take(before)
    is_start[1:][candidates] = (current == ord(" ")) & word_follows | is_trailing_punct
    is_start[2:][
        candidates[
            (current == ord("\n")) & word_follows & _IS_NON_WHITESPACE.take(before)
        ]
    ] = True
    # Discard splits next to a text boundary, where the checks above read the adjacent text.
    is_start[np.clip([text_starts - 1, text_starts + 1], 0, len(content))] = False
    is_start[text_starts] = True
    return np.flatnonzero(is_start)
