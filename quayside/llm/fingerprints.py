"""Fingerprint documents with closed syncmers and align fingerprints by position.

A ``k``-gram of words is a closed syncmer if its minimum-hash ``s``-gram is the first or last one
(Edgar, "Syncmers are more sensitive than minimizers", PeerJ 2021). Unlike minimizers, syncmers are
selected independently of their context, so a passage yields the same anchors at any position.
Consecutive anchors are at most ``k - s`` words apart.

All operations are row-level built-in column expressions that run in ``O(n log n)`` time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    concat,
    conv,
    get,
    greatest,
    lit,
    regexp_replace,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from quayside.llm.expressions import let

# Thai, Lao, kana and Han are written without spaces, so treat each character as a word.
_UNSPACED_SCRIPTS = r"[\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF]"

_END_SENTINEL = 2**63 - 1
_LOW_32_MASK = 2**32 - 1
_SECOND_TEXT = 2**31


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer extractor that selects ``k``-word anchors by their ``s``-gram hashes."""

    k: int = 10
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("Syncmers need 0 < s < k")

    def anchors(self, text: Column | str = "text") -> Column:
        """Return the closed syncmers in order, as structs of a 64-bit ``hash`` and a ``position``.

        The position is the word offset of the anchor's last ``s``-gram. The text is padded at both
        ends, so even a single word yields anchors. Null or blank text yields none.
        """
        spaced = regexp_replace(coalesce(text, lit("")), _UNSPACED_SCRIPTS, " $0 ")
        words = array_remove(split(spaced, r"\s"), "")
        padding = array_repeat(lit(_END_SENTINEL), self.k - self.s)
        return let(
            concat(padding, let(words, self._inner_hashes), padding), self._closed
        )

    def fingerprint(self, text: Column | str = "text") -> Column:
        """Serialize the first occurrence of each distinct anchor into a deterministic string.

        Each space-separated item packs a position and a 32-bit hash into one hexadecimal number,
        which is enough for pairwise comparison. To join many texts, explode :meth:`anchors`.
        """

        def deduplicate(by_hash: Column) -> Column:
            return F.filter(
                by_hash,
                lambda item, i: ~_high_bits(item).eqNullSafe(
                    _high_bits(get(by_hash, i - 1))
                ),
            )

        items = transform(
            self.anchors(text),
            lambda anchor: _pack_pair(anchor["hash"], anchor["position"]),
        )
        distinct = let(sort_array(items), deduplicate)
        return array_join(
            transform(distinct, lambda item: F.hex(_swap_halves(item))), " "
        )

    def _inner_hashes(self, words: Column) -> Column:
        hashes = transform(
            words,
            lambda _, i: xxhash64(
                *(get(words, i + offset) for offset in range(self.s))
            ),
        )
        return F.slice(hashes, 1, greatest(size(words) - self.s + 1, lit(1)))

    def _closed(self, hashes: Column) -> Column:
        max_offset = self.k - self.s

        def get_window(start: Column) -> list[Column]:
            return [hashes[start + offset] for offset in range(max_offset + 1)]

        def is_closed(first: Column, start: Column) -> Column:
            # Chained comparisons usually short-circuit after one or two terms.
            *others, last = get_window(start)[1:]
            first_is_min = reduce(
                and_, (first <= other for other in others), first != _END_SENTINEL
            )
            last_is_min = reduce(and_, (last <= other for other in others), lit(True))
            return first_is_min | (last_is_min & (last != _END_SENTINEL))

        def make_anchor(first: Column, start: Column) -> Column:
            anchor = struct(
                xxhash64(*get_window(start)).alias("hash"), start.alias("position")
            )
            return when(is_closed(first, start), anchor)

        return array_compact(
            transform(F.slice(hashes, 1, size(hashes) - max_offset), make_anchor)
        )


def aligned_anchors(first: Column, second: Column) -> Column:
    """Return two fingerprints' aligned anchors, as structs of ``first`` and ``second`` positions.

    A shared anchor is aligned if it has the same position in both, or the same offset as the
    previous or next shared anchor. This matches moved passages but not isolated common phrases.
    """

    def find_shared(merged: Column) -> Column:
        def match_previous(item: Column, i: Column) -> Column:
            previous = get(merged, i - 1)
            return when(
                _high_bits(item) == _high_bits(previous),
                _pack_pair(previous, item - _SECOND_TEXT),
            )

        return sort_array(array_compact(transform(merged, match_previous)))

    def filter_aligned(matches: Column) -> Column:
        def get_offset(match: Column) -> Column:
            return _high_bits(match) - _low_bits(match)

        def is_aligned(match: Column, i: Column) -> Column:
            return get_offset(match).isin(
                0, *(get_offset(get(matches, i + delta)) for delta in (-1, 1))
            )

        return F.filter(matches, is_aligned)

    tagged_second = transform(
        _parse_fingerprint(second), lambda item: item + _SECOND_TEXT
    )
    matches = let(
        let(sort_array(concat(_parse_fingerprint(first), tagged_second)), find_shared),
        filter_aligned,
    )
    return transform(
        matches,
        lambda match: struct(
            _high_bits(match).alias("first"), _low_bits(match).alias("second")
        ),
    )


def likeness(first: Column, second: Column) -> Column:
    """Return the similarity of two fingerprints as the fraction of aligned anchors, from 0 to 1.

    This approximates the fraction of text they share. Two empty fingerprints have similarity 1,
    and null is treated as empty.
    """
    n_anchors = size(_split_fingerprint(first)) + size(_split_fingerprint(second))
    return coalesce(
        try_divide(2 * size(aligned_anchors(first, second)), n_anchors), lit(1.0)
    )


def _split_fingerprint(fingerprint: Column) -> Column:
    return array_remove(split(coalesce(fingerprint, lit("")), " "), "")


def _parse_fingerprint(fingerprint: Column) -> Column:
    """Parse a fingerprint into longs with the hash in the high 32 bits and position in the low."""
    numbers = transform(
        _split_fingerprint(fingerprint), lambda item: conv(item, 16, -10).cast("long")
    )
    return transform(numbers, _swap_halves)


def _pack_pair(high: Column, low: Column) -> Column:
    return shiftleft(high, 32).bitwiseOR(_low_bits(low))


def _high_bits(pair: Column) -> Column:
    return shiftrightunsigned(pair, 32)


def _low_bits(pair: Column) -> Column:
    return pair.bitwiseAND(_LOW_32_MASK)


def _swap_halves(pair: Column) -> Column:
    return _pack_pair(pair, _high_bits(pair))
