"""Test stateful processors without Spark, using a fake state store that counts reads. All events are synthetic."""

from __future__ import annotations

import copy
import random
import subprocess
import sys
from collections import Counter
from functools import reduce
from itertools import batched, groupby

import pandas as pd
import pytest
from pyspark import cloudpickle

from spinbook.streaming import book_steps, pages, resequencer, state
from spinbook.streaming.book_steps import OrderStateProcessor, QuoteProcessor
from spinbook.streaming.landed import LandedSource
from spinbook.streaming.pages import PagedSortedMap
from spinbook.streaming.player_steps import (
    BlockChangeStep,
    SummaryMergeStep,
    join_outlines,
)
from spinbook.streaming.resequencer import Resequencer
from spinbook.streaming.trade_bars import TradeDeduplicator


class InMemoryState(dict):
    """In-memory fake for MapState or ValueState that counts reads."""

    reads = 0

    def getValue(self, key):
        self.reads += 1
        return copy.deepcopy(super().get(key))

    def updateValue(self, key, value):
        self[key] = copy.deepcopy(value)

    def removeKey(self, key):
        del self[key]

    def exists(self):
        return bool(self)

    def get(self):
        return self.getValue(())

    def update(self, value):
        self.updateValue((), value)


class StepHarness:
    """Run micro-batches through a single stateful processor."""

    def __init__(self, step):
        self.step, self.states = step, {}
        step.init(self)

    def getMapState(self, name, *schemas):
        return self.states.setdefault(name, InMemoryState())

    getValueState = getMapState

    def run(self, rows) -> tuple[list[tuple], list[dict]]:
        for store in self.states.values():
            store.reads = 0
        results = list(self.step.fold(iter(sorted(rows))))
        return [r for r in results if isinstance(r, tuple)], [
            r for r in results if isinstance(r, dict)
        ]

    @property
    def reads(self) -> int:
        return sum(store.reads for store in self.states.values())


@pytest.fixture
def tiny_pages(monkeypatch):
    monkeypatch.setattr(pages, "PAGE_ENTRIES", 3)
    monkeypatch.setattr(resequencer, "RUN_EVENTS", 4)
    monkeypatch.setattr(book_steps, "SAVE_EVERY", 7)


def make_arrival_rows(seq_nums, start_seq: int = 0) -> list[tuple]:
    return [
        (1, seq_num, arrival_no, start_seq, f"event {arrival_no}")
        for arrival_no, seq_num in enumerate(seq_nums)
    ]


@pytest.mark.parametrize("seed", range(5))
def test_paged_sorted_map_matches_dict_under_inserts_and_deletes(tiny_pages, seed):
    rng = random.Random(seed)
    store = InMemoryState()
    root = None
    expected = {}
    for insert_probability in [0.9] * 15 + [0.5] * 15 + [0.1] * 30:
        sorted_map = PagedSortedMap(store, ("owner",), root)
        for key in (rng.randint(-150, 150) for _ in range(rng.choice([1, 5, 60]))):
            assert sorted_map.pop(key, default=-1) == expected.pop(key, -1)
            if rng.random() < insert_probability:
                sorted_map.insert(key, expected.setdefault(key, rng.randrange(99)))
            low = rng.randint(-160, 160)
            assert sorted_map.first(low) == min(
                (entry for entry in expected.items() if entry[0] >= low), default=None
            )
        root = sorted_map.save()
        assert all(0 < len(keys) <= 3 for keys, _ in store.values())
    sorted_map = PagedSortedMap(store, ("owner",), root)
    assert {key: sorted_map.pop(key, default=-1) for key in expected} == expected
    assert sorted_map.save()[:3] == ([], [], 0) and not store


@pytest.mark.parametrize("batch_size", [1, 7, 100, 1000])
def test_resequencer_output_is_independent_of_batch_size(tiny_pages, batch_size):
    rng = random.Random(batch_size)
    seq_nums = [
        *range(-3, 300),
        *range(305, 330),
        *rng.choices(range(-3, 300), k=80),
        2**63 - 1,
        2**63 - 1,
    ]
    rows = make_arrival_rows(
        sorted(
            seq_nums, key=lambda seq_num: seq_num % 1000 + rng.choice([0, 2, 9, 120])
        )
    )
    first_arrivals = {row[1]: row for row in reversed(rows) if row[1] >= 0}

    harness = StepHarness(Resequencer())
    released, side_outputs = (
        sum(parts, []) for parts in zip(*map(harness.run, batched(rows, batch_size)))
    )
    released_by = [
        max(first_arrivals[prior_seq][2] for prior_seq in range(seq_num + 1))
        for seq_num in range(300)
    ]
    assert released == [
        (1, n, first_arrivals[n][2], released_by[n], first_arrivals[n][4])
        for n in range(300)
    ]
    reject_reasons = {
        record["arrival_no"]: record["reason"]
        for record in side_outputs
        if record["kind"] == "reject"
    }
    rejected_rows = set(rows) - set(first_arrivals.values())
    assert reject_reasons == {
        row[2]: "before_start" if row[1] < 0 else "repeat" for row in rejected_rows
    }
    assert (
        side_outputs[-1]["released"],
        side_outputs[-1]["waiting"],
        side_outputs[-1]["rejected"],
    ) == (300, 26, len(rejected_rows))
    assert sum(len(events) for _, events in harness.states["runs"].values()) == 26


@pytest.mark.parametrize("stride", [1, 2], ids=["one gap", "a gap after every event"])
def test_buffered_events_are_not_read_until_released(stride):
    harness = StepHarness(Resequencer())
    for start_seq in range(1, 50_000, 500):
        harness.run(make_arrival_rows(range(start_seq, start_seq + 500, stride)))
        assert harness.reads <= 3 and not harness.states["runs"].reads
    released, _ = harness.run(make_arrival_rows(range(0, 50_001, 2)))
    assert [row[1] for row in released] == list(range(50_001))
    assert not harness.states["runs"] and not harness.states["intervals"]


def compute_reference_quotes(events: list[tuple]) -> list[tuple]:
    orders, sizes, quotes = {}, Counter(), []
    for _, side, order_id, seq_num, time, _, op, price, qty in events:
        old_price, old_qty = orders.get((side, order_id), (0, 0))
        if op in ("DELETE", "TRADE") and (side, order_id) not in orders:
            continue
        orders[side, order_id] = (price, old_qty - qty if op == "TRADE" else qty)
        sizes[side, old_price] -= 0 if op == "TRADE" else old_qty
        sizes[side, price] += {"TRADE": -qty, "DELETE": 0}.get(op, qty)
        if op == "DELETE":
            del orders[side, order_id]
        bids, asks = (
            [p for (s, p), size in sizes.items() if size and s == book_side]
            for book_side in ("BUY", "SELL")
        )
        if bids and asks:
            quote = (
                max(bids),
                min(asks),
                sizes["BUY", max(bids)],
                sizes["SELL", min(asks)],
            )
            if not quotes or quotes[-1][3:] != quote:
                quotes.append((1, seq_num, time, *quote))
    return quotes


def compute_streaming_quotes(
    order_harness: StepHarness, quote_harness: StepHarness, events
) -> list[tuple]:
    change_rows, _ = order_harness.run(
        (event[0], event[2][:-2], *event[1:]) for event in events
    )
    changes = (dict(zip(OrderStateProcessor.gives, row)) for row in change_rows)
    return quote_harness.run(
        tuple(change[name] for name in QuoteProcessor.takes) for change in changes
    )[0]


@pytest.mark.parametrize("batch_size", [1, 13, 2000])
def test_streaming_quotes_match_reference_implementation(tiny_pages, batch_size):
    rng = random.Random(batch_size)
    ops = ["ADD", "UPDATE", "DELETE", "DELETE"] * 20 + ["TRADE"]
    events = [
        (
            1,
            rng.choice(["BUY", "SELL"]),
            str(9 * rng.randrange(40)),
            n,
            "t",
            n,
            rng.choice(ops),
            *price_and_qty,
        )
        for n in range(2000)
        for price_and_qty in [(rng.randint(-40, 40) / 4, rng.randrange(4))]
    ]
    order_harness = StepHarness(OrderStateProcessor())
    quote_harness = StepHarness(QuoteProcessor())
    quotes = [
        quote
        for batch in batched(events, batch_size)
        for quote in compute_streaming_quotes(order_harness, quote_harness, batch)
    ]
    assert quotes == compute_reference_quotes(events) and len(quotes) > 50


def test_state_reads_per_batch_do_not_grow_with_book_depth():
    order_harness = StepHarness(OrderStateProcessor())
    quote_harness = StepHarness(QuoteProcessor())
    read_counts = []
    for start_seq in range(0, 100_000, 10_000):
        adds = [
            (1, "SELL", str(n), n, "t", n, "ADD", float(n), 9)
            for n in range(start_seq, start_seq + 10_000)
        ]
        compute_streaming_quotes(order_harness, quote_harness, adds)
        trades = [
            (1, "SELL", str(n), n, "t", n, "TRADE", float(n), 1)
            for n in range(0, 5000, 500)
        ]
        compute_streaming_quotes(order_harness, quote_harness, trades)
        read_counts.append((order_harness.reads, quote_harness.reads))
    assert len(set(read_counts)) == 1 and sum(read_counts[0]) <= 25


def test_merged_summaries_yield_best_session_regardless_of_grouping():
    rng = random.Random(0)
    for _ in range(300):
        wins = [
            rng.choice([None, rng.randint(-9, 9), rng.randint(-9, 0)])
            for _ in range(rng.randint(1, 12))
        ]
        session_ids = [wins[: i + 1].count(None) for i in range(len(wins))]
        sessions = groupby(zip(session_ids, wins), key=lambda spin: spin[0])
        best_win = max(sum(win or 0 for _, win in spins) for _, spins in sessions)
        summaries = [[None, 0] if win is None else [win] for win in wins]
        merged = reduce(
            join_outlines,
            [
                reduce(join_outlines, batch)
                for batch in batched(summaries, rng.randint(1, 4))
            ],
        )
        assert (
            max(win for win in merged if win is not None) == best_win
            and len(merged) <= 3
        )


def test_oversized_group_uses_external_sort_and_preserves_side_outputs(
    monkeypatch, tmp_path
):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", str(tmp_path))
    monkeypatch.setattr(state.ExternalSorter, "_next_limit", lambda self: -1)
    start_seq = 2**62 + 1
    rows = [
        ("", *row)
        for row in make_arrival_rows(
            random.Random(0).sample(range(start_seq, start_seq + 1500), 1500), start_seq
        )
    ]
    rows[700:700] = [(f"note {n}", 0, 0, 0, 0, "") for n in range(3)]
    input_pdfs = (
        pd.DataFrame(list(batch), columns=["note", *Resequencer.takes])
        for batch in batched(rows, 400)
    )
    result_pdf = pd.concat(
        StepHarness(Resequencer()).step.handleInputRows((0,), input_pdfs, None)
    )
    assert result_pdf[result_pdf.note == ""].seq_num.tolist() == list(
        range(start_seq, start_seq + 1500)
    )
    assert result_pdf.note.tolist()[-3:] == ["note 0", "note 1", "note 2"] and any(
        tmp_path.iterdir()
    )


def test_processors_and_source_unpickle_without_package_installed():
    processors = [
        cls()
        for cls in (
            Resequencer,
            OrderStateProcessor,
            QuoteProcessor,
            TradeDeduplicator,
            SummaryMergeStep,
            BlockChangeStep,
        )
    ]
    script = "import pickle, sys; sys.modules['spinbook'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps([*processors, LandedSource]),
        check=True,
    )
