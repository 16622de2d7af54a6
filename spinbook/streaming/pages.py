"""A sorted map backed by Spark's keyed state, whose built-in map state is unordered."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from operator import itemgetter

from pyspark.sql.streaming.stateful_processor import MapState

PAGE_ENTRIES = 64

Page = list[tuple[float, int]]
_key = itemgetter(0)


def page_schema(key_type: str) -> str:
    return f"keys array<{key_type}>, numbers array<bigint>"


class PagedSortedMap:
    """A B+ tree style map from numeric keys to integers. A micro-batch reads and writes only the pages it accesses.

    Leaf pages hold adjacent entries; internal pages hold the minimum key and page number of each child. The root page
    (``top``) is stored in the ``owner``'s own state entry, so a small map needs no extra read. All other pages are
    stored in ``state``, keyed by the owner's key followed by the page number. Other sortable key types and other
    value types also work, provided ``state`` can store them.
    """

    def __init__(self, state: MapState, owner: tuple, top: tuple | None = None) -> None:
        keys, values, self._height, self._pages_made = top or ((), (), 0, 0)
        self._state = state
        self._owner = owner
        self._top = list(zip(keys, values))
        self._pages: dict[int, Page] = {}
        self._as_read: dict[int, Page] = {}

    def first(self, low: float = -math.inf) -> tuple[float, int] | None:
        """Return the entry with the smallest key >= ``low``, or None if there is none."""
        return self._first(self._top, self._height, low)

    def pop(self, key: float, default: int) -> int:
        page, index = self._find(key)
        return (
            page.pop(index)[1]
            if index < len(page) and page[index][0] == key
            else default
        )

    def insert(self, key: float, value: int) -> None:
        """Insert an entry. The key must not already exist."""
        page, index = self._find(key)
        page.insert(index, (key, value))

    def add(self, key: float, delta: int) -> None:
        """Add ``delta`` to a key's value. Missing keys count as 0, and entries that reach 0 are removed."""
        page, index = self._find(key)
        if index < len(page) and page[index][0] == key:
            delta += page.pop(index)[1]
        if delta:
            page.insert(index, (key, delta))

    def save(self) -> tuple:
        """Flush dirty pages, clear the page cache, and return the root for the owner to persist."""
        self._settle(self._top, self._height)
        while len(self._top) > PAGE_ENTRIES:
            self._top, self._height = self._write(self._top), self._height + 1
        if not self._top:
            self._height = 0
        return *_page_to_columns(self._top), self._height, self._pages_made

    def _find(self, key: float) -> tuple[Page, int]:
        page = self._top
        for _ in range(self._height):
            page = self._read(page[_find_floor_index(page, key)][1])
        return page, bisect_left(page, key, key=_key)

    def _first(self, page: Page, height: int, low: float) -> tuple[float, int] | None:
        if not height:
            index = bisect_left(page, low, key=_key)
            return page[index] if index < len(page) else None
        for index in range(_find_floor_index(page, low), len(page)):
            if entry := self._first(self._read(page[index][1]), height - 1, low):
                return entry
        return None

    def _read(self, number: int) -> Page:
        if number not in self._pages:
            self._as_read[number] = list(
                zip(*self._state.getValue((*self._owner, number)))
            )
            self._pages[number] = self._as_read[number].copy()
        return self._pages[number]

    def _settle(self, page: Page, height: int) -> None:
        """Flush the dirty descendants of ``page`` and update its child pointers."""
        if not height:
            return
        pointers = []
        for key, number in page:
            child = self._pages.pop(number, None)
            if child is not None:
                self._settle(child, height - 1)
            pointers += (
                [(key, number)]
                if child == self._as_read.pop(number, None)
                else self._write(child, number)
            )
        page[:] = pointers

    def _write(self, entries: Page, number: int | None = None) -> Page:
        """Write entries to as few pages as possible, replacing page ``number``, and return pointers to those pages."""
        if not entries:
            self._state.removeKey((*self._owner, number))
        num_pages = math.ceil(len(entries) / PAGE_ENTRIES)
        pointers = []
        for i in range(num_pages):
            if i or number is None:
                number = self._pages_made = self._pages_made + 1
            page = entries[
                len(entries) * i // num_pages : len(entries) * (i + 1) // num_pages
            ]
            self._state.updateValue((*self._owner, number), _page_to_columns(page))
            pointers.append((page[0][0], number))
        return pointers


def _find_floor_index(page: Page, key: float) -> int:
    return max(bisect_right(page, key, key=_key) - 1, 0)


def _page_to_columns(page: Page) -> tuple[list, list]:
    return [key for key, _ in page], [value for _, value in page]
