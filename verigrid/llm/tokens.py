"""Tokenisation of full texts using a vocabulary file from the `tokenizers` library."""

import json
import os
import re
import string
import threading
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from verigrid.llm import arrays

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Default end-of-document token id.
END_ID = 2

# Per-worker cache size in bytes, counting words and their ids. Text is encoded in slices of 1/20 of this size.
WORD_MEMORY = 40 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_CACHE_SCHEMA = pa.schema({"piece": pa.binary(), "ids": _TOKEN_IDS_TYPE})

_BYTES_PER_CALL = 8 << 10

# Bit flags that classify a character by its first byte. `_NO_SPACE` excludes the four UTF-8
# lead bytes that can start a whitespace character.
_LETTER = 1
_NO_LETTER = 2
_BREAK = 4
_NO_SPACE = 8
_BYTE_CLASSES = bytes(
    _LETTER * (chr(byte) in string.ascii_letters)
    | _NO_LETTER * (byte < 0x80 and chr(byte) not in string.ascii_letters)
    | _BREAK * (byte in b" \n")
    | _NO_SPACE * (byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3")
    for byte in range(256)
)

# The byte-level pre-tokenizer treats Latin and Cyrillic letters with an optional leading space as one word.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]*$"

# A byte-level vocabulary maps printable bytes to themselves and the rest to consecutive code points from 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = np.array(
    [256 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n for n in range(256)], "<u2"
)


class TokenEncoder:
    """Encodes texts in Spark tasks, matching `Tokenizer.encode` without special tokens.

    Byte-level BPE never merges across word boundaries, and words repeat often. Texts are therefore
    split at guaranteed token boundaries, and each worker caches the results and calls the tokenizer
    only on cache misses. With any other vocabulary type, texts are passed to the tokenizer unsplit.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: str | None = None,
        word_memory: int | None = None,
    ):
        """Load and broadcast `vocabulary`, a file path on the driver that defaults to a file in `TOKENIZER_DIR`."""
        path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        definition = json.loads(path.read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        self.by_word = _uses_standard_pretokenizer(definition)
        self.word_memory = word_memory or WORD_MEMORY
        self.added_tokens = [
            token["content"].encode() for token in definition["added_tokens"]
        ]
        # Workers reuse broadcast values across tasks, so the state added by `_worker_state` persists too.
        self.shared = spark.sparkContext.broadcast(
            {"definition": json.dumps(definition)}
        )

    def encoded(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode the binary `text` column, yielding each batch slice with its token ids and row offsets."""
        for batch in arrays.slice_batches(batches, n_bytes=self.word_memory // 20 + 1):
            yield batch, *self._encode(*arrays.flat(batch["text"]))
            arrays.release_memory()

    def _encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        boundaries = self._cuts(data, offsets)
        pieces = arrays.to_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which texts can be split without changing their tokenisation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            raw = data.tobytes()
            byte_classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
            is_boundary[:-2] = (byte_classes[:-1] & _BREAK > 0) & (
                byte_classes[1:] & _NO_SPACE > 0
            )
            is_boundary[offsets[offsets > 0] - 1] = False
            is_boundary[1:-1] |= (byte_classes[:-1] & _LETTER > 0) & (
                byte_classes[1:] & _NO_LETTER > 0
            )
            for token in self.added_tokens:
                start = raw.find(token)
                while start >= 0:
                    is_boundary[max(start - 1, 0) : start + len(token)] = False
                    start = raw.find(token, start + 1)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct pieces, calling the tokenizer only on cache misses."""
        tokenizer, cache = self._worker_state()
        cached = pa.Table.from_batches(cache, _CACHE_SCHEMA)
        piece_indices = pc.index_in(cached["piece"], pieces)
        hits = piece_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        is_plain = _are_plain_words(pieces.take(misses)) & self.by_word
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        new_ids = [
            *_encode_plain_words(tokenizer, pieces.take(plain_misses)),
            *_encode_with_tokenizer(tokenizer, pieces.take(other_misses)),
        ]
        misses = np.concatenate([plain_misses, other_misses])
        ids = pa.concat_arrays(
            [
                *cached["ids"].filter(piece_indices.is_valid()).chunks,
                *new_ids,
                pa.array([], _TOKEN_IDS_TYPE),
            ]
        )
        if cached.nbytes > self.word_memory:
            # Frequent words tend to be cached first, so evict the newer half when the cache is full.
            del cache[len(cache) // 2 :]
        if new_ids:
            cache.append(
                pa.record_batch(
                    [pieces.take(misses), pa.concat_arrays(new_ids)], _CACHE_SCHEMA
                )
            )
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _worker_state(self) -> tuple[Tokenizer, list[pa.RecordBatch]]:
        state = self.shared.value
        thread_id = threading.get_ident()
        if thread_id not in state:
            state[thread_id] = Tokenizer.from_str(state["definition"]), []
        return state[thread_id]


def append_end_ids(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append `end_id` to each row's ids."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _are_plain_words(pieces: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(
        pieces.view(pa.string()), _PLAIN_WORD_PATTERN
    ).to_numpy(zero_copy_only=False)


def _encode_plain_words(
    tokenizer: Tokenizer, words: pa.Array
) -> Iterator[pa.ListArray]:
    """Encode plain words directly with the tokenizer's model, since they need no pre-tokenisation."""
    for start, end in arrays.split_by_weight(
        pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
    ):
        data, offsets = arrays.flat(words[start:end])
        symbols = (
            np.insert(_BYTE_SYMBOLS[data], offsets[1:-1], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        tokens = list(map(tokenizer.model.tokenize, symbols.split(" ")))
        ids = np.array(
            [token.id for word_tokens in tokens for token in word_tokens], np.int32
        )
        yield arrays.to_list_array(
            ids, arrays.lengths_to_offsets(list(map(len, tokens)))
        )


def _encode_with_tokenizer(
    tokenizer: Tokenizer, pieces: pa.Array
) -> Iterator[pa.ListArray]:
    for start, end in arrays.split_by_weight(
        pc.binary_length(pieces).to_numpy(), _BYTES_PER_CALL
    ):
        texts = [
            piece.decode(errors="replace")
            for piece in pieces[start:end].to_numpy(zero_copy_only=False)
        ]
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
        yield arrays.to_list_array(np.array(encoding.ids, np.int32), offsets)


def _uses_standard_pretokenizer(definition: dict) -> bool:
    """Return whether texts reach the model unmodified, split by the standard byte-level pattern."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    flags = ("lstrip", "rstrip", "single_word")
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag] for token in definition["added_tokens"] for flag in flags
        )
        and not any(
            re.match(_PLAIN_WORD_PATTERN, token["content"])
            for token in definition["added_tokens"]
        )
    )
