"""A player history store on Spark's keyed state that packs small history blocks into shared entries."""

from __future__ import annotations

import json

from pyspark.sql.streaming.stateful_processor import MapState

from spinbook.streaming.pages import PagedSortedMap

PAGE_KEY = "page bigint"
PAGE_SCHEMA = "entries string"
# Larger payloads get a dedicated overflow entry, so that a high-volume account does not bloat a shared page.
MAX_SHARED_CHARS = 2048
# Flush pages after this many writes to limit the number held in memory during a large batch.
SAVE_EVERY = 256

_ROOT_PAGE_KEY = (0,)


class PlayerHistoryStore:
    """Serialized history keyed by player and block. Use within one batch; exiting the ``with`` block flushes.

    A state store call takes longer than processing most blocks, so payloads are packed into pages in ``page_state``.
    Sorting by block and player colocates a batch's recent blocks regardless of history length, and access is expected
    in that order. A large payload is stored in ``overflow_state``, with an empty string as its placeholder in the page.

    A shard that starts with overflow entries but no pages keeps falling back to them for keys missing from its pages.
    """

    def __init__(self, page_state: MapState, overflow_state: MapState) -> None:
        self._state = _JsonPageState(page_state)
        self._apart = overflow_state
        self._puts = 0
        root, self._has_unlisted = self._state.getValue(_ROOT_PAGE_KEY) or (
            None,
            overflow_state.exists(),
        )
        self._pages = PagedSortedMap(self._state, (), root)

    def __enter__(self) -> PlayerHistoryStore:
        return self

    def __exit__(self, exc_type: type | None, *exc_details: object) -> None:
        if not exc_type:
            self._state.updateValue(
                _ROOT_PAGE_KEY, (self._pages.save(), self._has_unlisted)
            )

    def get(self, player_id: int, block_id: int) -> str:
        """Return the stored payload, or an empty string if there is none."""
        key, payload = self._pages.first([block_id, player_id]) or (None, "")
        if key == [block_id, player_id]:
            return payload or self._apart.getValue((player_id, block_id))[0]
        return (
            self._has_unlisted and self._apart.getValue((player_id, block_id)) or [""]
        )[0]

    def put(self, player_id: int, block_id: int, payload: str) -> None:
        """Upsert a payload, which must not be empty."""
        if len(payload) > MAX_SHARED_CHARS:
            self._apart.updateValue((player_id, block_id), (payload,))
            payload = ""
        self._pages.pop([block_id, player_id], default="")
        self._pages.insert([block_id, player_id], payload)
        self._puts += 1
        if self._puts % SAVE_EVERY == 0:
            self._pages.save()


class _JsonPageState:
    """Stores pages as JSON, since leaf pages hold strings while internal pages hold page numbers."""

    def __init__(self, state: MapState) -> None:
        self._state = state

    def getValue(self, key: tuple) -> list | None:
        stored = self._state.getValue(key)
        return json.loads(stored[0]) if stored else None

    def updateValue(self, key: tuple, page: tuple) -> None:
        self._state.updateValue(key, (json.dumps(page),))
