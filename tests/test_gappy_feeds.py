"""The memory of sequencing a book that has a gap after every event. All events are made up."""

from __future__ import annotations

import pickle
import tracemalloc

from spinbook.streaming import resequencer
from spinbook.streaming.resequencer import Resequencer


class PreallocatedMapState(dict):
    """Fake state store. Its buffers are preallocated so that only the processor's own memory is traced."""

    def __init__(self, seq_nums: range) -> None:
        super().__init__(
            {
                (1, seq): bytearray(200 if seq > len(seq_nums) // 8 else 1000)
                for seq in seq_nums
            }
        )
        self[0,] = bytearray(2000)

    def getValue(self, key):
        return pickle.loads(self[key]) if self[key][0] else None

    def updateValue(self, key, value):
        serialized = pickle.dumps(value)
        memoryview(self[key])[: len(serialized)] = serialized

    def removeKey(self, key):
        self[key][0] = 0


class FakeProcessorHandle:
    def __init__(self, seq_nums: range) -> None:
        self.numbers = seq_nums

    def getMapState(self, name, *schemas):
        return PreallocatedMapState(self.numbers)


def measure_buffer_and_release_peaks(num_events: int) -> list[int]:
    processor, peaks = Resequencer(), []
    processor.init(FakeProcessorHandle(range(num_events)))
    for seq_nums, expected_count in [
        (range(1, num_events, 2), 0),
        (range(0, num_events, 2), num_events),
    ]:
        tracemalloc.start()
        try:
            results = processor.fold(
                (1, seq, seq, 0, f"event {seq}") for seq in seq_nums
            )
            released = (row for row in results if isinstance(row, tuple))
            assert (
                sum(
                    (row[1], row[4]) == (i, f"event {i}")
                    for i, row in enumerate(released)
                )
                == expected_count
            )
            peaks.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    return peaks


def test_peak_memory_less_than_doubles_with_8x_gaps(monkeypatch):
    monkeypatch.setattr(resequencer, "SAVE_EVERY", 4096)
    for baseline_peak, scaled_peak in zip(
        measure_buffer_and_release_peaks(10_000),
        measure_buffer_and_release_peaks(80_000),
    ):
        assert scaled_peak < 2 * baseline_peak
