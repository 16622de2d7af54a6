"""Counting quotient filters of word-id n-grams (Pandey, Bender, Johnson and Patro, 2017), built in bulk.

An n-gram's ids are packed into a key, which is reversibly permuted instead of hashed. Its leading bits select the
shard, the next bits are the quotient, and the rest are the remainder. Only the remainders are stored, in key order,
with two bit vectors marking the occupied quotients and the end of each run. The encoding is lossless, so counts are
exact and the n-grams can be decoded. Filters are sorted, so merging them is a merge of sorted lists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

FILTER_SCHEMA = "shard long, entries long, occupied binary, run_ends binary, remainders binary, counters binary"
MIN_HEAD_BITS = 32

_HASH_MULTIPLIERS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)
_LARGE_COUNT = 255


@dataclass(frozen=True)
class KeyCodec:
    """Converts between keys and n-grams of ``length`` ids, each ``word_bits`` wide.

    Keys are the columns of an array of 64-bit limbs. The first limb, the *head*, is mixed with all the others using
    invertible steps, so its leading bits are uniformly distributed even when the words are skewed.
    """

    word_bits: int
    length: int

    @property
    def limb_bits(self) -> list[int]:
        head_bits, *tail_bits = (
            self.word_bits * len(positions) for positions in self._places_by_limb
        )
        return [max(head_bits, MIN_HEAD_BITS), *tail_bits]

    @property
    def _places_by_limb(self) -> list[tuple[int, ...]]:
        return list(batched(range(self.length), 64 // self.word_bits))

    def pack(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Encode n-grams as keys, where ``ids[i]`` holds the i-th word id of every n-gram."""
        keys = np.zeros((len(self.limb_bits), len(ids[0])), np.uint64)
        for limb, positions in zip(keys, self._places_by_limb, strict=True):
            for pos in positions:
                limb <<= self.word_bits
                limb |= ids[pos]
        keys[0] = self._scramble(keys[0] ^ self._digest(keys[1:]), *_HASH_MULTIPLIERS)
        return keys

    def unpack(self, keys: np.ndarray) -> np.ndarray:
        """Decode each key into a row of word ids."""
        inverses = [
            pow(multiplier, -1, 1 << 64) for multiplier in reversed(_HASH_MULTIPLIERS)
        ]
        limbs = [self._scramble(keys[0], *inverses) ^ self._digest(keys[1:]), *keys[1:]]
        shifted = [
            limb >> self.word_bits * (positions[-1] - pos)
            for limb, positions in zip(limbs, self._places_by_limb, strict=True)
            for pos in positions
        ]
        return (np.column_stack(shifted) & _mask(self.word_bits)).astype(np.int64)

    def leading(self, keys: np.ndarray, bits: int) -> np.ndarray:
        return (keys[0] >> self.limb_bits[0] - bits).astype(np.int64)

    def _scramble(
        self, head: np.ndarray, first_multiplier: int, second_multiplier: int
    ) -> np.ndarray:
        bits = self.limb_bits[0]
        head = head * np.uint64(first_multiplier) & _mask(bits)
        return (head ^ head >> (bits + 1) // 2) * np.uint64(second_multiplier) & _mask(
            bits
        )

    def _digest(self, limbs: np.ndarray) -> np.ndarray | np.uint64:
        digest = np.uint64(0)
        for limb in limbs:
            digest = (digest ^ digest >> 32 ^ limb) * np.uint64(_HASH_MULTIPLIERS[0])
        return digest >> 64 - self.limb_bits[0]


class QuotientFilter(NamedTuple):
    """The serialized keys and counts of one shard, matching :data:`FILTER_SCHEMA`, with about one quotient per entry.

    ``counters`` uses a variable-length encoding: one bit per entry, an extra byte for counts above 1, and eight more
    bytes for large counts.
    """

    shard: int
    entries: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counters: bytes


@dataclass(frozen=True)
class KeyCounts:
    """Distinct ``keys`` in ascending order with their ``counts``, used to build and merge filters."""

    layout: KeyCodec
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, codec: KeyCodec, keys: np.ndarray) -> KeyCounts:
        return cls._added_up(
            codec, keys, np.ones(keys.shape[1], np.int64), np.argsort(keys[0])
        )

    @classmethod
    def merged(
        cls, codec: KeyCodec, filters: Iterable[QuotientFilter], shard_bits: int
    ) -> KeyCounts:
        """Merge ``filters``, summing counts by key. NumPy's stable sort detects and merges their presorted runs."""
        keys, counts = map(
            np.hstack,
            zip(*(_read(codec, qf, shard_bits) for qf in filters), strict=True),
        )
        return cls._added_up(codec, keys, counts, np.argsort(keys[0], kind="stable"))

    def filters(self, shard_bits: int) -> Iterator[QuotientFilter]:
        """Partition the keys by their leading ``shard_bits`` bits and yield one filter per non-empty shard."""
        shards = self.layout.leading(self.keys, shard_bits)
        for start, end in pairwise(
            np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        ):
            yield _write(
                self.layout,
                int(shards[start]),
                self.keys[:, start:end],
                self.counts[start:end],
                shard_bits,
            )

    @classmethod
    def _added_up(
        cls, codec: KeyCodec, keys: np.ndarray, counts: np.ndarray, order: np.ndarray
    ) -> KeyCounts:
        """Sum counts by key. ``order`` sorts by head only, so fall back to a full sort if distinct keys share one."""
        sorted_keys = keys.take(order, axis=1)
        differs = sorted_keys[:, 1:] != sorted_keys[:, :-1]
        if (differs[1:] & ~differs[0]).any():
            order = np.lexsort(keys[::-1])
            sorted_keys = keys.take(order, axis=1)
            differs = sorted_keys[:, 1:] != sorted_keys[:, :-1]
        group_starts = np.flatnonzero(np.r_[len(order) > 0, differs.any(axis=0)])
        return cls(
            codec,
            sorted_keys.take(group_starts, axis=1),
            np.add.reduceat(counts[order], group_starts),
        )


def _write(
    codec: KeyCodec, shard: int, keys: np.ndarray, counts: np.ndarray, shard_bits: int
) -> QuotientFilter:
    quotient_bits, remainder_bits = _compute_bit_widths(codec, len(counts), shard_bits)
    quotients = (keys[0] >> remainder_bits[0] & _mask(quotient_bits)).astype(np.int64)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    remainders = [
        (limb & _mask(bits))
        .astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : _bytes_for_bits(bits)]
        for limb, bits in zip(keys, remainder_bits, strict=True)
    ]
    small_counts = np.minimum(counts[counts > 1], _LARGE_COUNT)
    large_counts = counts[counts >= _LARGE_COUNT]
    counters = (
        _pack_bits(counts > 1)
        + small_counts.astype(np.uint8).tobytes()
        + large_counts.astype("<i8").tobytes()
    )
    run_ends = _pack_bits(np.append(quotients[1:] != quotients[:-1], True))
    return QuotientFilter(
        shard,
        len(counts),
        _pack_bits(occupied),
        run_ends,
        np.hstack(remainders).tobytes(),
        counters,
    )


def _read(
    codec: KeyCodec, qf: QuotientFilter, shard_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a filter into keys and counts. The n-th run belongs to the n-th occupied quotient."""
    quotient_bits, remainder_bits = _compute_bit_widths(codec, qf.entries, shard_bits)
    byte_offsets = np.cumsum([0, *map(_bytes_for_bits, remainder_bits)])
    remainders = np.frombuffer(qf.remainders, np.uint8).reshape(
        qf.entries, byte_offsets[-1]
    )
    limbs = np.zeros((len(remainder_bits), qf.entries, 8), np.uint8)
    for limb, (start, end) in zip(limbs, pairwise(byte_offsets), strict=True):
        limb[:, : end - start] = remainders[:, start:end]
    keys = limbs.view("<u8")[:, :, 0]
    run_ends = _unpack_bits(qf.run_ends, qf.entries)
    quotients = np.flatnonzero(_unpack_bits(qf.occupied, 1 << quotient_bits))[
        np.cumsum(run_ends) - run_ends
    ]
    keys[0] |= (qf.shard << quotient_bits | quotients).astype(
        np.uint64
    ) << remainder_bits[0]

    is_repeated = _unpack_bits(qf.counters, qf.entries)
    flag_bytes = _bytes_for_bits(qf.entries)
    small_counts = np.frombuffer(
        qf.counters, np.uint8, np.count_nonzero(is_repeated), flag_bytes
    )
    counts = np.ones(qf.entries, np.int64)
    counts[is_repeated] = small_counts
    counts[counts == _LARGE_COUNT] = np.frombuffer(
        qf.counters[flag_bytes + len(small_counts) :], "<i8"
    )
    return keys, counts


def _compute_bit_widths(
    codec: KeyCodec, num_entries: int, shard_bits: int
) -> tuple[int, list[int]]:
    """Return a filter's quotient width and the remainder width of each limb, in bits."""
    head_bits, *tail_bits = codec.limb_bits
    quotient_bits = min(num_entries.bit_length(), head_bits - shard_bits)
    return quotient_bits, [head_bits - shard_bits - quotient_bits, *tail_bits]


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _bytes_for_bits(bits: int) -> int:
    return (bits + 7) // 8


def _pack_bits(flags: np.ndarray) -> bytes:
    return np.packbits(flags).tobytes()


def _unpack_bits(data: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=count).view(bool)
