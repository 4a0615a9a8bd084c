"""Apply byte-pair encoding (BPE) merges and compute the lookahead they require."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import contiguous_bytes
from quayside.llm.words import sizes_to_offsets

_MAX_MATRIX_WIDTH = 48


class MergeList:
    """BPE merge rules in priority order. Within a word, the leftmost occurrence of the
    highest-priority pair is merged repeatedly until no rule applies.

    Attributes:
        lookahead: See :func:`sufficient_lookahead`.
    """

    def __init__(self, pairs: Sequence[tuple[bytes, bytes]], ids: Mapping[bytes, int]):
        self.lookahead = sufficient_lookahead(pairs)
        self._byte_ids = np.array(
            [ids[bytes([value])] for value in range(256)], np.int32
        )
        self._stride = np.int64(max(ids.values()) + 1)
        self._pairs = pd.Index(
            [ids[a] * self._stride + ids[b] for a, b in pairs], dtype=np.int64
        )
        self._merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        self._byte_ranks = self._ranks(self._byte_ids[:, None], self._byte_ids)

    def apply(self, words: pa.Array) -> pa.ListArray:
        """Encode each word, a non-empty byte string, as a list of token ids.

        Words with the same token count are batched into a matrix. Each step merges one pair per
        row, then combines those rows with the batch of words that are one token shorter.
        """
        data = np.frombuffer(contiguous_bytes(words), np.uint8)
        lengths = pc.binary_length(words).to_numpy()
        offsets = sizes_to_offsets(lengths)
        output = np.full(len(data), -1, np.int32)
        for word_idx in np.flatnonzero(lengths > _MAX_MATRIX_WIDTH):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            output[span] = self._merge_long(data[span])

        max_width = min(_MAX_MATRIX_WIDTH, lengths.max(initial=1))
        starts = np.empty(0, np.int64)
        tokens, ranks = np.empty((0, max_width), np.int32), np.empty(
            (0, max_width - 1), np.uint32
        )
        for width in range(max_width, 1, -1):
            new_starts = offsets[:-1][lengths == width]
            word_bytes = data[new_starts[:, None] + np.arange(width)]
            starts = np.concatenate([starts, new_starts])
            tokens = np.concatenate([tokens, self._byte_ids.take(word_bytes)])
            ranks = np.concatenate(
                [ranks, self._byte_ranks[word_bytes[:, :-1], word_bytes[:, 1:]]]
            )
            positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(positions)), positions] >= len(self._merged)
            output[starts[done, None] + np.arange(width)] = tokens[done]
            starts, *pending = (
                x.compress(~done, axis=0) for x in (starts, tokens, ranks, positions)
            )
            tokens, ranks = self._merge_at(*pending)
        output[starts] = tokens[:, 0]
        single_byte_starts = offsets[:-1][lengths == 1]
        output[single_byte_starts] = self._byte_ids[data[single_byte_starts]]
        used = output >= 0
        return pa.ListArray.from_arrays(
            sizes_to_offsets(used)[offsets].astype(np.int32), output[used]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if it has no merge rule."""
        keys = left * self._stride + right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at the given position in each row and rank the two new adjacent pairs."""
        rows = np.arange(len(positions))
        width = tokens.shape[1] - 1
        merged = self._merged[ranks[rows, positions]]
        tokens = np.delete(tokens, rows * (width + 1) + positions).reshape(
            len(rows), width
        )
        ranks = np.delete(ranks, rows * width + positions).reshape(len(rows), width - 1)
        tokens[rows, positions] = merged
        for shift, in_bounds in ((-1, positions > 0), (0, positions < width - 1)):
            valid_rows = rows[in_bounds]
            left = valid_rows * width + positions[in_bounds] + shift
            ranks.put(
                left - valid_rows, self._ranks(tokens.take(left), tokens.take(left + 1))
            )
        return tokens, ranks

    def _merge_long(self, word: np.ndarray) -> list[int]:
        """Encode one word using a priority queue.

        Each token id is stored at the offset of its first byte. All other positions hold -1.
        """
        tokens = self._byte_ids[word].tolist()
        size, stride = len(tokens), int(self._stride)
        lengths = [1] * size
        initial_ranks = self._byte_ranks[word[:-1], word[1:]].astype(np.int64)
        positions = np.flatnonzero(initial_ranks < len(self._merged))
        queue = np.sort(initial_ranks[positions] * size + positions).tolist()

        def rank_at(pos: int) -> int | None:
            if pos < 0 or tokens[pos] < 0 or pos + lengths[pos] == size:
                return None
            key = tokens[pos] * stride + tokens[pos + lengths[pos]]
            return self._pairs.get_loc(key) if key in self._pairs else None

        while queue:
            rank, pos = divmod(heapq.heappop(queue), size)
            if rank_at(pos) != rank:
                continue
            right = pos + lengths[pos]
            end = right + lengths[right]
            tokens[pos], tokens[right] = int(self._merged[rank]), -1
            # Store the token's length at both ends so the next token can find where it starts.
            lengths[pos] = lengths[end - 1] = end - pos
            for changed_pos in (pos - lengths[pos - 1], pos):
                if (new_rank := rank_at(changed_pos)) is not None:
                    heapq.heappush(queue, new_rank * size + changed_pos)
        return tokens


def sufficient_lookahead(pairs: Sequence[tuple[bytes, bytes]]) -> int:
    """Return a lookahead, in bytes, beyond which further input cannot change a token.

    Compare a text with any continuation of it, merge by merge. Their tokens agree up to a boundary,
    initially the end of the text. A merge moves the boundary left by at most one token, and only if
    its right part can be the token that starts at the boundary. It is therefore enough to track,
    for each token, the maximum distance from the end to a boundary where that token starts.
    Berglund and van der Merwe, "Formalizing BPE Tokenization" (NCMA 2023), prove that such a bound
    exists.

    Raises:
        ValueError: If a merge produces a token used by an earlier merge, invalidating the bound.
    """
    max_distance: dict[bytes, int] = defaultdict(int)
    used: set[bytes] = set()
    for left, right in pairs:
        if left + right in used:
            raise ValueError(
                f"The token {left + right!r} is used before a merge that makes it"
            )
        used.update((left, right))
        max_distance[left] = max(max_distance[left], max_distance[right] + len(left))
        max_distance[left + right] = max(max_distance[left + right], max_distance[left])
    return max(max_distance.values(), default=0)
