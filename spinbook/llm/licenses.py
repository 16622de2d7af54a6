"""License notice detection using MinHash LSH over sliding windows, verified by exact shingle containment.

A notice *matches* when a span of text, at most 25% longer than its template, contains the required fraction of the
template's shingles, including all mandatory shingles that identify the license and version. Each template is indexed
at one window width, large enough that any such span fits in a single window when windows overlap by 50%. This gives
a lower bound on the Jaccard similarity between the window and the template. The number of LSH bands is derived from
that bound and the allowed false negative rate.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinbook.llm.batches import (
    MEGABYTE,
    from_byte_buffer,
    map_texts,
    lengths_to_offsets,
    to_byte_buffer,
)
from spinbook.llm.columns import expand_struct
from spinbook.llm.license_notices import NOTICES, Notice
from spinbook.llm.shingles import shingle_hashes, word_hashes

SHINGLE_WORDS = 3
MAX_SPAN_RATIO = 1.25
ROWS_PER_BAND = 2

_WORD_PATTERN = re.compile(r"(?:[0-9A-Za-z]++|(?<=[0-9])\.(?=[0-9]))++")
_IS_DIGIT = np.isin(np.arange(256), list(string.digits.encode()))
_CASE_FOLD_TABLE = np.array(
    [
        (
            ord(chr(byte).lower())
            if chr(byte) in string.ascii_letters + string.digits
            else 0x20
        )
        for byte in range(256)
    ],
    np.uint8,
)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    containment: float = 0.8,
    false_negative_rate: float = 1e-8,
    text_column: str = "text",
) -> DataFrame:
    """Add each text's license notice ``matches`` and their sorted, distinct ``licenses``, without a shuffle.

    A notice consists of a license name, a template of at least three words, and any template phrases that must appear
    verbatim. Words are case-insensitive runs of ASCII letters and digits, and a number such as 2.1 is one word, so
    line breaks, punctuation and comment markers are ignored. Each match has a ``license``, the fraction of template
    shingles found (``containment``), and ``start`` and ``end`` character offsets. LSH misses a matching notice with
    probability at most ``false_negative_rate``; exact verification removes all false positive candidates.

    Overlapping matches are resolved by keeping the highest score (matched minus missing shingles), with ties going to
    the earlier template. Null and empty texts get empty arrays. Duplicate rows are scanned independently, and empty
    input returns an empty DataFrame. Each text is scanned in full by a single task, so task memory grows linearly
    with text length.
    """
    scanner = LicenseScanner(notices, containment, false_negative_rate)
    schema = "matches array<struct<license: string, containment: double, start: long, end: long>>"
    scanned_df = expand_struct(
        docs,
        map_texts(
            text_column, lambda texts: [scanner.scan(texts)], schema, 4 * MEGABYTE
        ),
    )
    return scanned_df.withColumn(
        "licenses", F.sort_array(F.array_distinct("matches.license"))
    )


def min_lsh_bands(jaccard: float, false_negative_rate: float) -> int:
    """Return the minimum number of LSH bands that meets ``false_negative_rate`` at the given Jaccard similarity."""
    return (
        math.ceil(math.log(false_negative_rate) / math.log1p(-(jaccard**ROWS_PER_BAND)))
        if jaccard < 1
        else 1
    )


@dataclass(frozen=True, eq=False)
class NoticeTemplate:
    number: int
    license: str
    shingles: np.ndarray
    required: int
    stretch: int
    mandatory: frozenset[int]

    @property
    def window(self) -> int:
        """The smallest power-of-two width at which any matching span fits in one window, given 50% overlap."""
        return 2 << max(self.stretch - 2, 0).bit_length()

    @property
    def least_similarity(self) -> float:
        """The lower bound on Jaccard similarity between this template and a window that contains a match."""
        return self.required / (self.window + len(self.shingles) - self.required)

    def stretches_in(self, window: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the matched shingle count and the first and last positions of each minimal matching span."""
        positions = np.flatnonzero(_isin_sorted(window, self.shingles)).tolist()
        shingles = window[positions].tolist()
        span_counts, left = Counter(), 0
        for right, shingle in enumerate(shingles):
            span_counts[shingle] += 1
            while (
                positions[right] - positions[left] >= self.stretch
                or span_counts[shingles[left]] > 1
            ):
                span_counts[shingles[left]] -= 1
                if not span_counts[shingles[left]]:
                    del span_counts[shingles[left]]
                left += 1
            if (
                len(span_counts) >= self.required
                and self.mandatory <= span_counts.keys()
            ):
                yield len(span_counts), positions[left], positions[right]


class BandIndex:
    """A MinHash LSH index of templates that share a window width."""

    def __init__(self, templates: Sequence[NoticeTemplate], false_negative_rate: float):
        self.width = templates[0].window
        self.fewest_required = min(template.required for template in templates)
        num_bands = min_lsh_bands(
            min(template.least_similarity for template in templates),
            false_negative_rate,
        )
        hash_params = np.random.default_rng(self.width).integers(
            0, 2**64, (2, num_bands * ROWS_PER_BAND), np.uint64
        )
        self._masks = hash_params[0]
        self._multipliers = hash_params[1] | np.uint64(1)
        self._buckets = defaultdict(list)
        for template in templates:
            for key in self._band_keys(template.shingles):
                self._buckets[key].append(template)

    def retrieve(self, window: np.ndarray) -> set[NoticeTemplate]:
        return {
            template
            for key in self._buckets.keys() & self._band_keys(window)
            for template in self._buckets[key]
        }

    def _band_keys(self, shingles: np.ndarray) -> list[int]:
        chunks = (
            shingles[start : start + 1024, None]
            for start in range(0, len(shingles), 1024)
        )
        signature = np.min(
            [
                ((chunk ^ self._masks) * self._multipliers).min(axis=0)
                for chunk in chunks
            ],
            axis=0,
        )
        return signature.reshape(-1, ROWS_PER_BAND).sum(axis=1).tolist()


class LicenseScanner:
    def __init__(
        self, notices: Sequence[Notice], containment: float, false_negative_rate: float
    ):
        if not notices or not 0 < containment <= 1 or not 0 < false_negative_rate < 1:
            raise ValueError(
                "Notices are needed, with a containment in (0, 1] and a chance of a miss in (0, 1)"
            )
        self.templates = []
        for name, text, *phrases in notices:
            words, *phrase_hashes = _hash_normalized_words(pa.array([text, *phrases]))
            if len(words) < SHINGLE_WORDS:
                raise ValueError(
                    f"The notice {text!r} has fewer than {SHINGLE_WORDS} words"
                )
            shingles = shingle_hashes(words, SHINGLE_WORDS)
            distinct = np.unique(shingles)
            min_count = math.ceil(round(containment * len(distinct), 9))
            mandatory = frozenset(
                h
                for phrase in phrase_hashes
                for h in shingle_hashes(phrase, SHINGLE_WORDS).tolist()
            )
            if not mandatory <= set(distinct.tolist()):
                raise ValueError(
                    f"Each of {phrases} must be at least {SHINGLE_WORDS} words of {text!r}"
                )
            max_span = int(MAX_SPAN_RATIO * len(shingles))
            self.templates.append(
                NoticeTemplate(
                    len(self.templates), name, distinct, min_count, max_span, mandatory
                )
            )
        self._known = np.unique(
            np.concatenate([template.shingles for template in self.templates])
        )
        self._indexes = [
            BandIndex(
                [template for template in self.templates if template.window == width],
                false_negative_rate,
            )
            for width in sorted({template.window for template in self.templates})
        ]

    def scan(self, texts: pa.StringArray) -> list[list[dict]]:
        """Return the matches for each text, sorted by start offset."""
        results = []
        for row, words in enumerate(_hash_normalized_words(texts)):
            shingles = shingle_hashes(words, SHINGLE_WORDS)
            hits = set(self.verified(shingles))
            results.append(
                _build_matches(hits, shingles, texts[row].as_py()) if hits else []
            )
        return results

    def verified(
        self, shingles: np.ndarray
    ) -> Iterator[tuple[NoticeTemplate, int, int, int]]:
        """Yield each verified candidate template with its matched shingle count and first and last positions.

        Most windows have too few template shingles to pass verification, so their signatures are never computed.
        """
        prefix_counts = lengths_to_offsets(_isin_sorted(shingles, self._known))
        for index in self._indexes:
            if prefix_counts[-1] < index.fewest_required:
                continue
            starts = np.arange(0, len(shingles), index.width // 2)
            window_counts = (
                prefix_counts[np.minimum(starts + index.width, len(shingles))]
                - prefix_counts[starts]
            )
            for start in starts[window_counts >= index.fewest_required].tolist():
                window = shingles[start : start + index.width]
                for template in index.retrieve(window):
                    for count, first, last in template.stretches_in(window):
                        yield template, count, start + first, start + last


def _build_matches(
    hits: set[tuple[NoticeTemplate, int, int, int]], shingles: np.ndarray, text: str
) -> list[dict]:
    def make_heap_entry(
        template: NoticeTemplate, count: int, first: int, last: int
    ) -> tuple:
        return (
            len(template.shingles) - 2 * count,
            template.number,
            last - first,
            first,
            last,
            count,
            template,
        )

    word_spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    is_matched = np.zeros(len(word_spans), bool)
    matches = []
    heap = sorted(make_heap_entry(*hit) for hit in hits)
    while heap:
        *_, first, last, count, template = heappop(heap)
        if len(overlap := np.flatnonzero(is_matched[first : last + 1])):
            # The preceding match may overlap this one's first words, but the rest can still meet the threshold.
            suffix_start = first + int(overlap[-1]) + 1
            for count, start, end in template.stretches_in(
                shingles[suffix_start : last + 1]
            ):
                heappush(
                    heap,
                    make_heap_entry(
                        template, count, suffix_start + start, suffix_start + end
                    ),
                )
        else:
            is_matched[first : last + 1] = True
            start = word_spans[first][0]
            end = word_spans[last + SHINGLE_WORDS - 1][1]
            containment = count / len(template.shingles)
            matches.append(
                {
                    "license": template.license,
                    "containment": containment,
                    "start": start,
                    "end": end,
                }
            )
    return sorted(matches, key=lambda match: match["start"])


def _hash_normalized_words(texts: pa.StringArray) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    normalized = _CASE_FOLD_TABLE[data]
    dot_positions = np.flatnonzero(data[1:-1] == ord(".")) + 1
    dot_positions = dot_positions[
        _IS_DIGIT[data[dot_positions - 1]] & _IS_DIGIT[data[dot_positions + 1]]
    ]
    normalized[
        dot_positions[
            ~np.isin(dot_positions, offsets) & ~np.isin(dot_positions + 1, offsets)
        ]
    ] = ord(".")
    return word_hashes(from_byte_buffer(normalized, offsets))


def _isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    return sorted_array.take(sorted_array.searchsorted(values), mode="clip") == values
