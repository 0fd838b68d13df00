"""Tokenize texts with a `tokenizers` file, caching fragments to avoid re-encoding words."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The dtype of token ids packed into binary columns.
ID_TYPE = np.dtype("<u4")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Per-worker cache limits on entry count and fragment size: about 30 MB, retained while idle.
_REMEMBERED_FRAGMENTS = 500_000
_MAX_CACHED_FRAGMENT_BYTES = 32
_FRAGMENTS_PER_CALL = 200

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in _BYTES])
_ENDS_LETTERS = (_BYTES < 0x80) & ~_IS_LETTER
_IS_SPACE_OR_NEWLINE = np.isin(_BYTES, list(b" \n"))
# Exclude the four UTF-8 lead bytes that can start a Unicode whitespace character.
_BEGINS_VISIBLE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast a tokenizer file's contents. Defaults to `DEFAULT_TOKENIZER` in $TOKENIZER_DIR."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def get_cached_encoder(definition: str) -> Encoder:
    """Return the encoder for a tokenizer definition, cached per process and reused across tasks."""
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster.

    Byte-level BPE never merges across the end of a run of letters, or across the start of the last
    whitespace character before a visible one. Texts are split into fragments at these boundaries,
    and only cache misses are sent to the tokenizer. Texts are encoded without splitting if they
    contain a special token or the tokenizer is of any other type.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._is_byte_level = (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config["model"].get("end_of_word_suffix")
            and not config["model"].get("continuing_subword_prefix")
        )
        self._special = [
            token["content"].encode() for token in config.get("added_tokens", [])
        ]
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._memory = _FragmentCache()

    def encode(self, texts: list[bytes], end_id: int) -> list[np.ndarray]:
        """Return each text's token ids followed by `end_id`. Invalid UTF-8 is replaced with U+FFFD."""
        texts = [text.decode(errors="replace").encode() for text in texts]
        splittable = [self._is_divisible(text) for text in texts]
        split_results = iter(
            self._encode_divided(
                [t for t, can_split in zip(texts, splittable) if can_split]
            )
        )
        end_token = np.array([end_id], ID_TYPE)
        return [
            np.concatenate(
                [
                    next(split_results) if can_split else self._encode_whole([text]),
                    end_token,
                ]
            )
            for text, can_split in zip(texts, splittable)
        ]

    def _is_divisible(self, text: bytes) -> bool:
        return (
            self._is_byte_level
            and bool(text)
            and not any(s in text for s in self._special)
        )

    def _encode_whole(self, texts: list[bytes]) -> np.ndarray:
        strings = [text.decode() for text in texts]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )

    def _encode_divided(self, texts: list[bytes]) -> list[np.ndarray]:
        if not texts:
            return []
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        split_points = _find_safe_split_points(
            np.frombuffer(joined, np.uint8), text_offsets
        )
        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(joined)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(split_points) - 1, buffers
        )
        dict_encoded = fragments.dictionary_encode()
        packed_ids = self._packed_ids(dict_encoded.dictionary)
        _, offsets_buffer, data_buffer = packed_ids.take(dict_encoded.indices).buffers()
        starts = (
            np.frombuffer(offsets_buffer, np.int64)[
                split_points.searchsorted(text_offsets)
            ]
            // ID_TYPE.itemsize
        )
        ids = np.frombuffer(data_buffer, ID_TYPE, starts[-1])
        return [ids[start:stop] for start, stop in pairwise(starts)]

    def _packed_ids(self, fragments: pa.Array) -> pa.Array:
        cached_ids = self._memory.recall(fragments)
        is_miss = cached_ids.is_null()
        uncached = fragments.filter(is_miss)
        encoded = pa.array(self._encode_each(uncached.to_pylist()), pa.large_binary())
        self._memory.learn(uncached, encoded)
        return pc.replace_with_mask(cached_ids, is_miss, encoded)

    def _encode_each(self, fragments: list[bytes]) -> list[bytes]:
        """Encode each fragment, concatenating those that cannot merge to reduce tokenizer calls."""
        if not fragments:
            return []
        joined = b"".join(fragments)
        data = np.frombuffer(joined + b" ", np.uint8)
        fragment_offsets = np.cumsum([0, *map(len, fragments)])
        starts = fragment_offsets[:-1]
        can_append = (
            _IS_SPACE_OR_NEWLINE[data[starts]] & _BEGINS_VISIBLE[data[starts + 1]]
        )
        can_append &= np.diff(fragment_offsets) > 1
        can_append[::_FRAGMENTS_PER_CALL] = False
        chunk_offsets = [*starts[~can_append].tolist(), len(joined)]
        ids = self._encode_whole(
            [joined[start:stop] for start, stop in pairwise(chunk_offsets)]
        )
        token_ends = np.cumsum(self._token_bytes[ids])
        split_points = (
            np.searchsorted(token_ends, fragment_offsets, side="right")
            * ID_TYPE.itemsize
        )
        packed_ids = ids.tobytes()
        return [
            packed_ids[start:stop] for start, stop in pairwise(split_points.tolist())
        ]


class _FragmentCache:
    """A non-evicting cache of packed token ids by fragment, using a third of a dict's memory."""

    def __init__(self) -> None:
        # The empty fragment never occurs in input. It is a sentinel that keeps searches in bounds.
        self._fragments = self._packed = pa.array([b""], pa.large_binary())
        self._sorted_hashes = np.array([np.iinfo(np.int64).max])
        self._places = np.zeros(1, np.int32)

    def recall(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's packed token ids, or null on a cache miss."""
        indices = self._places[
            self._sorted_hashes.searchsorted(_hash_fragments(fragments))
        ]
        is_miss = pc.not_equal(self._fragments.take(indices), fragments)
        return self._packed.take(
            pa.array(indices, mask=is_miss.to_numpy(zero_copy_only=False))
        )

    def learn(self, fragments: pa.Array, packed_ids: pa.Array) -> None:
        """Insert new fragments that are within the size limit, until the cache is full."""
        n_cached = len(self._fragments)
        eligible = np.flatnonzero(
            pc.binary_length(fragments).to_numpy() <= _MAX_CACHED_FRAGMENT_BYTES
        )
        if len(selected := eligible[: _REMEMBERED_FRAGMENTS - n_cached]):
            hashes = _hash_fragments(fragments.take(selected))
            order = hashes.argsort()
            insert_positions = self._sorted_hashes.searchsorted(hashes[order])
            self._sorted_hashes = np.insert(
                self._sorted_hashes, insert_positions, hashes[order]
            )
            self._places = np.insert(self._places, insert_positions, n_cached + order)
            self._fragments = pa.concat_arrays(
                [self._fragments, fragments.take(selected)]
            )
            self._packed = pa.concat_arrays([self._packed, packed_ids.take(selected)])


def _hash_fragments(fragments: pa.Array) -> np.ndarray:
    return np.fromiter(map(hash, fragments.to_numpy(zero_copy_only=False)), np.int64)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets in the concatenated texts that no token can span, including text boundaries."""
    candidates = np.flatnonzero(_ENDS_LETTERS[data[1:-1]]) + 1
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    # For trailing whitespace, the lookahead must not cross into the next text.
    before_visible = _BEGINS_VISIBLE[data[candidates + 1]] & ~is_split[candidates + 1]
    is_split[candidates] |= _IS_LETTER[data[candidates - 1]] | (
        _IS_SPACE_OR_NEWLINE[data[candidates]] & before_visible
    )
    return np.flatnonzero(is_split)
