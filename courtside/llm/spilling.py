"""A priority queue of sums that spills to disk, for passing totals forward in a sorted scan."""

from __future__ import annotations

import heapq
import struct
import tempfile
from collections.abc import Iterator

RECORD = ">q16sqqq"
RECORD_BYTES = struct.calcsize(RECORD)


class TotalsQueue:
    """Totals on their way to keys (level, name), taken in the order of the keys.

    Entries over ``most`` go to a temporary file as one sorted run, where equal keys are already
    added up.  The files vanish with the task.
    """

    def __init__(self, most: int = 200_000) -> None:
        self.most = most
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []

    def push(self, level: int, name: bytes, totals: tuple[int, int, int]) -> None:
        heapq.heappush(self.heap, (level, name, *totals))
        if len(self.heap) > self.most:
            self.spill()

    def spill(self) -> None:
        file = tempfile.TemporaryFile()
        while self.heap:
            level, name = self.heap[0][:2]
            file.write(struct.pack(RECORD, level, name, *self.take_from(self.heap, level, name)))
        file.seek(0)
        self.advance(len(self.runs), iter(lambda: file.read(RECORD_BYTES), b""))

    def advance(self, number: int, records: Iterator[bytes]) -> None:
        """Put the next entry of a run in line."""
        record = next(records, None)
        if record:
            heapq.heappush(self.runs, (struct.unpack(RECORD, record), number, records))

    @staticmethod
    def take_from(heap: list[tuple], level: int, name: bytes) -> list[int]:
        totals = [0, 0, 0]
        while heap and heap[0][0] == level and heap[0][1] == name:
            for i, value in enumerate(heapq.heappop(heap)[2:]):
                totals[i] += value
        return totals

    def take(self, level: int, name: bytes) -> list[int]:
        """The sums of all entries for a key; keys must be asked for in order."""
        totals = self.take_from(self.heap, level, name)
        while self.runs and self.runs[0][0][:2] == (level, name):
            entry, number, records = heapq.heappop(self.runs)
            totals = [a + b for a, b in zip(totals, entry[2:])]
            self.advance(number, records)
        return totals
