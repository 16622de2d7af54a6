"""Stateful steps that store the player history needed to process late spins and logins.

Their input is a streaming aggregation, which pre-aggregates the rows of hot accounts before the shuffle and emits
the updated total for every key that changed in a micro-batch.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

from pyspark.sql.streaming import StatefulProcessorHandle

from spinbook.streaming.histories import PAGE_KEY, PAGE_SCHEMA, PlayerHistoryStore
from spinbook.streaming.state import StatefulStep

SessionSummary = list[int | None]


class LatestValueStep(StatefulStep):
    """Stores the latest ``value`` for each position (``place``) in a ``block`` of a player's history.

    Small blocks share state store entries (see :mod:`spinbook.streaming.histories`).
    """

    key = ("id", "block")
    takes = {"block": "bigint", "id": "bigint", "place": "bigint", "value": "string"}

    @abstractmethod
    def revise(self, before: dict[int, str], after: dict[int, str]) -> Iterator[tuple]:
        """Return the output rows for an updated block, without the leading key columns."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._blocks = handle.getMapState(
            "blocks", "id bigint, block bigint", "places_and_values string"
        )
        self._pages = handle.getMapState("pages", PAGE_KEY, PAGE_SCHEMA)

    def fold(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        with PlayerHistoryStore(self._pages, self._blocks) as store:
            for key, updates in groupby(rows, itemgetter(1, 0)):
                before = dict(json.loads(store.get(*key) or "[]"))
                after = before | dict(map(itemgetter(2, 3), updates))
                store.put(*key, json.dumps(list(after.items())))
                yield from ((*key, *row) for row in self.revise(before, after))


class BlockChangeStep(LatestValueStep):
    """Emits ``before`` and ``after`` values for every position in an updated block. ``before`` is empty for inserts."""

    gives = {"id": "bigint", "block": "bigint", "before": "string", "after": "string"}

    def revise(self, before: dict[int, str], after: dict[int, str]) -> Iterator[tuple]:
        return ((before.get(position, ""), value) for position, value in after.items())


class SummaryMergeStep(LatestValueStep):
    """Merges a block's session summaries, in position order, into one summary. Summaries are JSON arrays.

    A summary lists session winnings for a range of spins: the amount added to the session already open at the start
    (null if there are no such spins); the best fully contained session, if any; and the last session opened, if any.
    """

    gives = {"id": "bigint", "block": "bigint", "value": "string"}

    def revise(self, before: dict[int, str], after: dict[int, str]) -> Iterator[tuple]:
        summaries = json.loads(
            f"[{','.join(after[position] for position in sorted(after))}]"
        )
        yield (json.dumps(reduce(join_outlines, summaries)),)


def join_outlines(first: SessionSummary, second: SessionSummary) -> SessionSummary:
    boundary_wins = [win for win in (first[-1], second[0]) if win is not None]
    sessions = [*first[:-1], sum(boundary_wins) if boundary_wins else None, *second[1:]]
    return (
        sessions
        if len(sessions) <= 3
        else [sessions[0], max(sessions[1:-1]), sessions[-1]]
    )
