"""Streaming byte-pair encoding (BPE) and decoding in constant memory for any text length.

Output matches the tokenizers library with ``add_special_tokens=False`` and
``skip_special_tokens=False``, without truncation or padding.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from quayside.llm.batches import (
    apply_batch_udf,
    slice_by_bytes,
    contiguous_bytes,
    to_valid_utf8,
)
from quayside.llm.memory import release_freed_memory
from quayside.llm.merge_list import MergeList
from quayside.llm.pretokens import CONTEXT_BYTES, FIRST_MARK, word_starts

END_OF_TEXT = b"\xff"
END_ID = -1
WINDOW_BYTES = 2 << 20

_REQUIRED_SETTINGS = {
    ("model", "type"): "BPE",
    ("pre_tokenizer", "type"): "ByteLevel",
    ("pre_tokenizer", "add_prefix_space"): False,
    ("pre_tokenizer", "use_regex"): True,
    ("decoder", "type"): "ByteLevel",
}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merges of a byte-level tokenizer.

    Attributes:
        spellings: Token bytes indexed by id, with a trailing empty entry for out-of-range ids.
        marks: Maps each special token to the sentinel byte that replaces it in a stream.
        mark_ids: Maps each sentinel byte to its token id.
    """

    merges: MergeList
    spellings: pa.BinaryArray
    marks: Mapping[bytes, bytes]
    mark_ids: Mapping[bytes, int]

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a JSON file in the tokenizers library format.

        Raises:
            ValueError: If the tokenizer is not a plain byte-level BPE.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_bpe(config)
        alphabet = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(alphabet).encode("latin-1")

        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        ids = {
            to_bytes(t): id_
            for t, id_ in model["vocab"].items()
            if t.encode() not in special_ids
        }
        id_to_token = {id_: token for token, id_ in (ids | special_ids).items()}
        sentinels = {
            text: bytes([FIRST_MARK + index]) for index, text in enumerate(special_ids)
        }
        return cls(
            MergeList(
                [(to_bytes(left), to_bytes(right)) for left, right in pairs], ids
            ),
            pa.array(
                [id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 2)]
            ),
            sentinels,
            {sentinels[text]: id_ for text, id_ in special_ids.items()}
            | {END_OF_TEXT: END_ID},
        )

    def spell(self, ids: np.ndarray) -> pa.BinaryArray:
        """Look up the bytes of each token id. Unknown ids map to empty bytes."""
        empty_idx = len(self.spellings) - 1
        return self.spellings.take(
            np.where(ids < 0, empty_idx, np.minimum(ids, empty_idx))
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode non-null texts with one :class:`Encoder` and split the ids at text boundaries."""
        encoder = Encoder(self)
        output = [np.empty(0, np.int32)]
        for chunk in slice_by_bytes(texts, WINDOW_BYTES):
            stream = END_OF_TEXT.join(
                [*texts[chunk].cast(pa.large_binary()).to_pylist(), b""]
            )
            for start in range(0, len(stream), WINDOW_BYTES):
                output.append(encoder.feed(stream[start : start + WINDOW_BYTES]))
        is_end = np.concatenate([ids == END_ID for ids in output])
        ends = np.flatnonzero(is_end) - np.arange(len(texts))
        for index, ids in enumerate(output):
            output[index] = ids[ids != END_ID]
        return pa.LargeListArray.from_arrays(np.append(0, ends), np.concatenate(output))

    def decode(self, ids: np.ndarray) -> str:
        """Decode the token ids of a single text with a :class:`Decoder`."""
        decoder, step = Decoder(self), WINDOW_BYTES // 8
        parts = [
            decoder.feed(ids[start : start + step])
            for start in range(0, len(ids), step)
        ]
        return "".join([*parts, decoder.finish()])


class Encoder:
    """Incrementally encode UTF-8 texts, emitting each id once no later byte can change it.

    Chunks may be split at any byte. Each text ends with :data:`END_OF_TEXT`, which is encoded as
    :data:`END_ID`. A token is stable once its word has ended or extends past the token by the
    merge list's lookahead, so the buffer never holds much more than that many bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._undecided = CONTEXT_BYTES + max(map(len, vocabulary.marks), default=0)
        self._context = END_OF_TEXT * CONTEXT_BYTES
        self.held_back = b""

    def feed(self, chunk: bytes) -> np.ndarray:
        """Consume a chunk of bytes and return the ids that have become stable."""
        pending = self.held_back + chunk
        for text, sentinel in self._vocabulary.marks.items():
            pending = pending.replace(text, sentinel)
        last_text_end = pending.rfind(END_OF_TEXT) + 1
        safe_end = max(last_text_end, len(pending) - self._undecided)
        is_start = word_starts(self._context + pending)[CONTEXT_BYTES:][:safe_end]
        is_start[:1] = True
        starts = np.flatnonzero(is_start)
        encoded_words = self._encode_words(pending, np.append(starts, safe_end))
        ids = encoded_words.flatten().to_numpy()
        consumed = safe_end
        if safe_end > last_text_end:
            partial_word_ids = encoded_words[-1].values.to_numpy()
            sizes = pc.binary_length(
                self._vocabulary.spell(partial_word_ids)
            ).to_numpy()
            ends = starts[-1] + np.cumsum(sizes)
            stable = ends[ends <= safe_end - self._vocabulary.merges.lookahead]
            ids = ids[: len(ids) - len(ends) + len(stable)]
            consumed = stable.max(initial=starts[-1])
        self._context = (self._context + pending[:consumed])[-CONTEXT_BYTES:]
        self.held_back = pending[consumed:]
        return ids

    def _encode_words(self, data: bytes, offsets: np.ndarray) -> pa.ListArray:
        """Encode the words delimited by ``offsets``, applying merges once per distinct word."""
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        sentinel_ids = self._vocabulary.mark_ids
        dict_array = pa.concat_arrays(
            [pa.array(list(sentinel_ids)), words]
        ).dictionary_encode()
        sentinel_tokens = pa.array(
            [[id_] for id_ in sentinel_ids.values()], pa.list_(pa.int32())
        )
        word_tokens = self._vocabulary.merges.apply(
            dict_array.dictionary[len(sentinel_ids) :]
        )
        return pa.concat_arrays([sentinel_tokens, word_tokens]).take(
            dict_array.indices[len(sentinel_ids) :]
        )


class Decoder:
    """Incrementally decode token ids, buffering up to three bytes of an incomplete character."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: np.ndarray) -> str:
        """Return the characters completed by these ids. Invalid UTF-8 becomes U+FFFD."""
        return self._characters.decode(
            bytes(contiguous_bytes(self._vocabulary.spell(ids)))
        )

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if the last character is incomplete."""
        return self._characters.decode(b"", final=True)


@dataclass(frozen=True)
class BytePairCodec:
    """Column functions that encode and decode with one vocabulary. They operate row by row,
    support streaming DataFrames and read only their input column."""

    vocabulary: Broadcast[Vocabulary]

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path) -> BytePairCodec:
        """Load and broadcast a local tokenizer file, which only needs to exist on the driver."""
        vocabulary = spark.sparkContext.broadcast(Vocabulary.from_file(path))
        release_freed_memory()
        return cls(vocabulary)

    def encode(self, text: Column | str = "text") -> Column:
        """Encode the full text as an array of token ids. Null text yields an empty array."""
        return apply_batch_udf(self.encode_batch, "array<int>", to_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an id array, skipping unknown and null ids. A null array yields empty text."""
        return apply_batch_udf(
            self.decode_batch, "string", col(ids) if isinstance(ids, str) else ids
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow batch inside a task. See :meth:`encode`."""
        return self.vocabulary.value.encode(texts).cast(pa.list_(pa.int32()))

    def decode_batch(self, id_arrays: pa.ListArray) -> pa.Array:
        """Decode an Arrow batch inside a task. See :meth:`decode`."""
        ids = id_arrays.flatten().fill_null(END_ID).to_numpy()
        ends = np.cumsum(id_arrays.value_lengths().fill_null(0))
        texts = map(self.vocabulary.value.decode, np.split(ids, ends)[:-1])
        return pa.array(list(texts), pa.string())


def _byte_alphabet() -> dict[int, int]:
    """Build the translation table from vocabulary characters to bytes. Printable bytes represent
    themselves, and the rest are represented by code points starting at U+0100."""
    unprintable = [
        value for value in range(256) if value == 0x20 or not chr(value).isprintable()
    ]
    return dict(enumerate(unprintable, 0x100))


def _require_plain_bpe(config: Mapping[str, Any]) -> None:
    added_tokens = config["added_tokens"]
    unsupported = [
        *(
            ".".join(key)
            for key, v in _REQUIRED_SETTINGS.items()
            if (config[key[0]] or {}).get(key[1]) != v
        ),
        *(
            f"model.{option}"
            for option in _UNSUPPORTED_OPTIONS
            if config["model"].get(option)
        ),
    ]
    if config["normalizer"]:
        unsupported.append("normalizer")
    if (
        len(added_tokens) > END_OF_TEXT[0] - FIRST_MARK
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(
            _can_overlap(a["content"], b["content"])
            for a, b in permutations(added_tokens, 2)
        )
    ):
        unsupported.append("added_tokens")
    if unsupported:
        raise ValueError(
            f"Not a plain byte-level BPE tokenizer; unsupported: {', '.join(unsupported)}"
        )


def _can_overlap(first: str, second: str) -> bool:
    return second in first or any(
        second.startswith(first[i:]) for i in range(len(first))
    )
