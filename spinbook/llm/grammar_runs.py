"""Find the periodic runs in a sequence using its Re-Pair grammar (Larsson and Moffat, 2000).

Every run crosses the boundary between the two children of the lowest derivation tree node that contains it. It is
therefore enough to find the boundary-crossing runs once per rule, regardless of how often the rule is used (Main and
Lorentz, 1984), and offset them to each occurrence of the rule. Lower nodes yield only fragments of a run, which are
merged into the full run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import batched, count
from typing import NamedTuple


class Run(NamedTuple):
    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunLimits:
    """Minimum size of a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 3:
            raise ValueError("A run must have at least three periods")


def find_runs(words: list[int], limits: RunLimits) -> list[Run]:
    """Return all maximal runs with their smallest periods, sorted by start and then period.

    ``words`` must be a non-empty list of non-negative ids.
    """
    rules = build_re_pair_grammar(words)
    sizes: dict[int, int] = {}
    for symbol, (left, right) in rules.items():
        sizes[symbol] = sizes.get(left, 1) + sizes.get(right, 1)

    fragments = set()
    positions_by_symbol = defaultdict(list, {-len(rules): [0]})
    for symbol, (left, right) in reversed(rules.items()):
        if sizes[symbol] < limits.min_words:
            continue
        positions = positions_by_symbol.pop(symbol)
        boundaries = [pos + sizes.get(left, 1) for pos in positions]
        left_words = words[positions[0] : boundaries[0]]
        right_words = words[boundaries[0] : positions[0] + sizes[symbol]]
        for (left_len, right_len), period in _crossing(
            left_words[::-1], right_words, limits
        ).items():
            fragments.update(
                (period, boundary - left_len, boundary + right_len)
                for boundary in boundaries
            )
        positions_by_symbol[left] += positions
        positions_by_symbol[right] += boundaries
    return sorted(_merged(fragments), key=lambda run: (run.start, run.period))


def build_re_pair_grammar(words: list[int]) -> dict[int, tuple[int, int]]:
    """Return rules numbered -1, -2, ..., each a pair of words or earlier rules. The last rule derives the full input.

    The most frequent pair is replaced until no pair occurs twice. Ties go to the oldest pair to keep the tree
    shallow, and the remaining symbols are combined into a balanced tree.
    """
    symbols: list[int | None] = [*words, None]
    following = list(range(1, len(symbols) + 1))
    previous = list(range(-1, len(words)))
    rules, queue, counter = {}, [], count()

    def enqueue(places: Iterable[int]) -> None:
        positions_by_pair = defaultdict(list)
        for pos in places:
            positions_by_pair[symbols[pos], symbols[following[pos]]].append(pos)
        for pair, occurrences in positions_by_pair.items():
            if len(occurrences) > 1:
                heappush(queue, (-len(occurrences), next(counter), pair, occurrences))

    def add_rule(pair: tuple[int, int]) -> int:
        rules[-len(rules) - 1] = pair
        return -len(rules)

    enqueue(range(len(words)))
    while queue:
        # Pair counts only decrease, so they can be updated lazily when popped from the heap.
        neg_count, insertion_order, (left, right), occurrences = heappop(queue)
        occurrences = [
            pos
            for pos in occurrences
            if symbols[pos] == left and symbols[following[pos]] == right
        ]
        positions = (
            _drop_overlapping_pairs(occurrences, following)
            if left == right
            else occurrences
        )
        if len(positions) == -neg_count:
            symbol = add_rule((left, right))
            for pos in positions:
                right_pos = following[pos]
                symbols[pos], symbols[right_pos] = symbol, None
                following[pos], previous[following[right_pos]] = (
                    following[right_pos],
                    pos,
                )
            enqueue(sorted({*positions, *(previous[pos] for pos in positions if pos)}))
        elif len(positions) > 1:
            heappush(
                queue, (-len(positions), insertion_order, (left, right), occurrences)
            )

    remaining = [symbol for symbol in symbols if symbol is not None]
    while len(remaining) > 1:
        remaining = [
            add_rule(pair) if len(pair) == 2 else pair[0]
            for pair in batched(remaining, 2)
        ]
    return rules


def _drop_overlapping_pairs(places: list[int], following: list[int]) -> list[int]:
    non_overlapping: list[int] = []
    for pos in places:
        if not non_overlapping or following[non_overlapping[-1]] != pos:
            non_overlapping.append(pos)
    return non_overlapping


def _crossing(
    backwards: list[int], forwards: list[int], limits: RunLimits
) -> dict[tuple[int, int], int]:
    """Return the smallest period of each boundary-crossing run, keyed by its (left, right) extent.

    Both inputs are ordered outward from the boundary.
    """
    runs = [
        (period, left_len, right_len)
        for period, right_len, left_len in _find_runs_on_side(
            forwards, backwards, limits
        )
    ]
    runs += _find_runs_on_side(backwards, forwards, limits)
    return {
        (left_len, right_len): period
        for period, left_len, right_len in sorted(runs, reverse=True)
    }


def _find_runs_on_side(
    side: list[int], other: list[int], limits: RunLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield the period and both extents of each run with at least half its words (hence a full period) on ``side``."""
    min_words = limits.min_words
    min_repeats = limits.min_repeats
    match_lengths = _prefix_match_lengths(
        side, side, min(len(side), (len(side) + len(other)) // min_repeats) + 1
    )
    extents = {
        q: q + length
        for q, length in enumerate(match_lengths)
        if q and min_words <= 2 * (q + length) >= min_repeats * q
    }
    if not extents:
        return
    max_period = max(extents)
    z_array = _prefix_match_lengths(other, other, min(max_period, len(other)))
    other_extents = _prefix_match_lengths(
        other, side[max_period - 1 :: -1] + other, max_period, z_array
    )
    for period, extent in extents.items():
        if other_extents[-period] and extent + other_extents[-period] >= max(
            min_words, min_repeats * period
        ):
            yield period, extent, other_extents[-period]


def _prefix_match_lengths(
    pattern: list[int], text: list[int], n_shifts: int, z_array: list[int] | None = None
) -> list[int]:
    """Return the prefix match length of ``pattern`` at each of the first ``n_shifts`` positions of ``text``.

    Uses the linear-time Z algorithm. ``z_array`` is this function's result for the pattern against itself. If it is
    omitted, ``text`` must equal ``pattern``.
    """
    lengths = [] if z_array else [len(pattern)]
    z_array, left, right = z_array or lengths, 0, 0
    for shift in range(len(lengths), n_shifts):
        if shift < right and z_array[shift - left] < right - shift:
            lengths.append(z_array[shift - left])
            continue
        left = shift
        right = max(right, shift)
        end = min(shift + len(pattern), len(text))
        while right < end and text[right] == pattern[right - shift]:
            right += 1
        lengths.append(right - shift)
    return lengths


def _merged(fragments: set[tuple[int, int, int]]) -> list[Run]:
    """Merge same-period fragments that overlap by at least one full period, which distinct runs never do."""
    merged: list[list[int]] = []
    for period, start, end in sorted(fragments):
        if merged and merged[-1][0] == period and start + period <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([period, start, end])
    return [Run(start, end - start, period) for period, start, end in merged]
