"""SentencePiece encoding and decoding using an Aho-Corasick automaton and a single Viterbi pass.

The automaton scans each word once. At each character, its output links list every piece that ends
there, and each match relaxes the best score for that position. This is sufficient for a unigram
model. BPE scores are merge ranks, so a piece may only follow another if BPE merging would produce
that pair; the best path then matches the segmentation the model was trained with.

For both model types the ids match the SentencePiece library, except for a literal U+2581. The
library treats it as a space; here it uses byte fallback so that every text round-trips.
"""

from __future__ import annotations

import math
import os
import re
import struct
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from starloom.llm.arrays import (
    SPACE,
    sizes_to_offsets,
    flatten_list_array,
    build_list_array,
    iter_text_chunks,
    encode_utf8,
)
from starloom.llm.frames import limit_arrow_batch_size

DEFAULT_MODEL = "piece_bpe_32k.model"

# Piece type and model type enum values in the SentencePiece model file.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_SLICE_BYTES = 1 << 21
_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_WORD_LENGTH = 40


class Tokenizer:
    """Column functions for a SentencePiece model, by default `DEFAULT_MODEL` in `TOKENIZER_DIR`.

    The model must be lossless, with byte fallback and no normalisation. It is broadcast, so texts
    are not shuffled and may have any length. Nulls propagate, and an empty string has no token ids.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        path = (
            Path(model_path)
            if model_path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        self._shared = spark.sparkContext.broadcast(
            _PickleByValue(_Vocabulary(path.read_bytes()))
        )
        limit_arrow_batch_size(spark)

    def encode(self, text: Column | str) -> Column:
        """Encode `text` as token ids. Special tokens such as `<s>` are treated as ordinary text."""
        broadcast_vocab = self._shared

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_vocab.value.encode(chunk)
                    for chunk in iter_text_chunks(texts, _SLICE_BYTES)
                ]
            )

        # Mark as nondeterministic so the optimizer does not duplicate the call in every expression that uses the ids.
        return encode.asNondeterministic()(text)

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to `text`).

        Uses one Python worker per task, whereas `encode` followed by `decode` would use two.
        """
        broadcast_vocab = self._shared

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            round_trip = pc.equal(broadcast_vocab.value.decode(ids), texts).fill_null(
                True
            )
            return pa.StructArray.from_arrays(
                [ids, ids.value_lengths(), round_trip],
                ["token_ids", "n_tokens", "round_trip"],
            )

        @arrow_udf("token_ids array<int>, n_tokens int, round_trip boolean")
        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                list(map(encode_and_verify, iter_text_chunks(texts, _SLICE_BYTES)))
            )

        return encode.asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode `ids` to text. Control and null ids are skipped; invalid UTF-8 becomes U+FFFD."""
        broadcast_vocab = self._shared

        @arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return broadcast_vocab.value.decode(id_lists)

        return decode(ids)


class _AhoCorasickAutomaton:
    """A trie of pieces. `fail` links to the longest proper suffix, `output` to the longest that is a piece."""

    def __init__(self, pieces: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.piece = [""]
        for piece in pieces:
            state = 0
            for char in piece:
                if char not in self.children[state]:
                    self.children[state][char] = len(self.children)
                    self.children.append({})
                    self.piece.append("")
                state = self.children[state][char]
            self.piece[state] = piece
        self.fail, self.output = [0] * len(self.piece), [0] * len(self.piece)
        bfs_queue = list(self.children[0].values())
        for parent in bfs_queue:
            for char, state in self.children[parent].items():
                suffix = self.fail[state] = self.step(self.fail[parent], char)
                self.output[state] = (
                    suffix if self.piece[suffix] else self.output[suffix]
                )
                bfs_queue.append(state)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.children[state]:
            state = self.fail[state]
        return self.children[state].get(char, 0)


class _Vocabulary:
    """A model's vocabulary, with bounded caches that persist for the lifetime of the Python worker."""

    def __init__(self, model_file: bytes):
        model = _parse_protobuf_message(model_file)
        trainer, normalizer = (
            _parse_protobuf_message(b"".join(model[field])) for field in (2, 3)
        )
        self.ids = {}
        self.scores = {}
        self.byte_ids = {}
        surfaces = []
        for piece_id, entry in enumerate(map(_parse_protobuf_message, model[1])):
            piece, piece_type = (
                entry[1][0].decode().replace("▁", " "),
                (entry[3] or [_NORMAL])[0],
            )
            if piece_type == _NORMAL:
                self.ids[piece], self.scores[piece] = (
                    piece_id,
                    struct.unpack("<f", (entry[2] or [bytes(4)])[0])[0],
                )
                surfaces.append(piece.encode())
            elif piece_type == _BYTE:
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif piece_type in (_UNKNOWN, _CONTROL):
                surfaces.append(" ⁇ ".encode() if piece_type == _UNKNOWN else b"")
            else:
                raise ValueError(
                    f"User-defined and unused pieces are not supported: {piece!r}"
                )
        model_type = (trainer[3] or [_UNIGRAM])[-1]
        normalizes = any(normalizer[2]) or normalizer[4][-1:] != [0]
        if (
            model_type not in (_UNIGRAM, _BPE)
            or normalizes
            or len(self.byte_ids) != 256
        ):
            raise ValueError(
                "The model must be unigram or BPE, with byte fallback and no normalisation"
            )
        if any(re.search("[^ ] ", piece) for piece in self.ids):
            raise ValueError("The model's pieces must not reach across words")
        self.merges = model_type == _BPE
        self.prefix = b"" if normalizer[3][-1:] == [0] else b" "
        self.surfaces = pa.array(surfaces, pa.binary())
        self.automaton = _AhoCorasickAutomaton(list(self.ids))
        self._words: dict[str, bytes] = {}
        self._stay_apart = _BpePairCompatibility(self.scores)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts. Pieces never span words, so each distinct word is tokenized only once."""
        is_non_empty = np.asarray(pc.binary_length(texts).fill_null(0)) > 0
        data, text_offsets = encode_utf8(texts.filter(is_non_empty), before=self.prefix)
        is_word_start = (
            np.diff(
                (data == SPACE).view(np.int8), prepend=np.int8(0), append=np.int8(0)
            )
            > 0
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_pylist()
        packed_ids = list(map(self._words.get, distinct_words))
        newly_encoded = dict(
            self._viterbi(
                sorted(
                    word for word, ids in zip(distinct_words, packed_ids) if ids is None
                )
            )
        )
        packed_ids = [
            ids or newly_encoded[word] for word, ids in zip(distinct_words, packed_ids)
        ]
        if len(self._words) < _MAX_CACHE_ENTRIES:
            self._words.update(
                item
                for item in newly_encoded.items()
                if len(item[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        ids_by_word = build_list_array(
            np.frombuffer(b"".join(packed_ids), np.int32),
            sizes_to_offsets(list(map(len, packed_ids))) // 4,
        )
        ids, word_token_offsets = flatten_list_array(ids_by_word.take(words.indices))
        text_token_offsets = word_token_offsets[
            np.searchsorted(word_offsets, text_offsets)
        ][sizes_to_offsets(is_non_empty)]
        return pa.ListArray.from_arrays(
            pa.array(text_token_offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        surfaces = self.surfaces.take(pc.list_flatten(id_lists)).fill_null(b"")
        offsets = pa.array(
            sizes_to_offsets(np.asarray(pc.list_value_length(id_lists).fill_null(0))),
            pa.int32(),
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, surfaces), b"")
        texts = [
            text.removeprefix(self.prefix).decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    def _viterbi(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each of the sorted `words` with the packed ids of its best segmentation.

        A lattice entry depends only on the characters up to its position, so each word reuses the
        previous word's lattice for their common prefix.
        """
        step = self.automaton.step
        pieces = self.automaton.piece
        output = self.automaton.output
        scores = self.scores
        is_bpe = self.merges
        is_compatible = self._stay_apart
        lattice, prev_word = [(0, 0.0, "")], ""
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del lattice[prefix_length + 1 :]
            state, prev_word = lattice[-1][0], word
            for char in word[prefix_length:]:
                state = step(state, char)
                best_score = -math.inf
                best_piece = ""
                match = state if pieces[state] else output[state]
                while match:
                    piece = pieces[match]
                    _, score, prev_piece = lattice[-len(piece)]
                    if score + scores[piece] > best_score and (
                        not is_bpe or is_compatible[prev_piece, piece]
                    ):
                        best_score = score + scores[piece]
                        best_piece = piece
                    # BPE has only one valid segmentation, so stop at the first compatible piece.
                    match = 0 if is_bpe and best_piece else output[match]
                lattice.append(
                    (state, best_score if best_piece else lattice[-1][1], best_piece)
                )
            yield word, self._trace_back(word, lattice)

    def _trace_back(self, word: str, lattice: list[tuple[int, float, str]]) -> bytes:
        """Backtrack through the lattice to get packed ids, using byte fallback where no piece ends."""
        ids, end = array("i"), len(word)
        while end:
            if piece := lattice[end][2]:
                ids.append(self.ids[piece])
            else:
                ids.extend(
                    self.byte_ids[byte] for byte in reversed(word[end - 1].encode())
                )
            end -= len(piece) or 1
        ids.reverse()
        return ids.tobytes()


class _BpePairCompatibility(dict):
    """Memoizes whether BPE merging of two pieces' characters, highest score first, yields those two pieces."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores

    def __missing__(self, pair: tuple[str, str]) -> bool:
        symbols = list("".join(pair))
        while scores := [
            self._scores.get(left + right, -math.inf)
            for left, right in pairwise(symbols)
        ]:
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        is_compatible = symbols == [piece for piece in pair if piece]
        if len(self) < _MAX_CACHE_ENTRIES:
            self[pair] = is_compatible
        return is_compatible


class _PickleByValue:
    """Serializes an object with cloudpickle so that a broadcast includes its class definition."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def _parse_protobuf_message(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: integers for varints, otherwise raw bytes."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field].append(message[offset : offset + size])
            offset += size
    return fields
