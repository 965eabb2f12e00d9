"""Compute a proportionate-fair schedule (Baruah et al., 1996) for exact weights, in parallel.

Block j (zero-based) of a source with weight w is released at slot floor(j / w) and is due before slot ceil((j + 1) / w).
Each slot takes the released block with the earliest deadline. No deadline is missed, so after any number of slots a
source has either been allocated exactly the blocks that are due or is one block *ahead*.

The set of sources that are ahead is therefore the only state carried between frames of slots. The first pass finds,
independently for each frame, the candidate sources that could be ahead at its end. The driver then selects the
candidates with the earliest deadlines, in one step per frame. The second pass fills all frames in parallel, with the
same result as a sequential run.
"""

import heapq
import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

FRAME_SLOTS = 1 << 14

# Longer schedules use longer frames, which caps the collected and broadcast state at this many bits per source.
_MAX_FRAMES = 2048
_SCHEDULE_COLUMNS = ("number", "block", "slot", "release", "deadline")


class Schedule:
    """A Pfair schedule over positive `weights`. Sources are identified by index; the lower index wins deadline ties."""

    def __init__(self, weights: Sequence[float]):
        exact_weights = [Fraction(str(weight)) for weight in weights]
        scale = math.lcm(*(weight.denominator for weight in exact_weights))
        self._quotas = [int(weight * scale) for weight in exact_weights]
        self._total = sum(self._quotas)

    @property
    def shares(self) -> list[float]:
        return [quota / self._total for quota in self._quotas]

    def release(self, source: int, block: int) -> int:
        return block * self._total // self._quotas[source]

    def deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self._total // self._quotas[source])

    def due_by(self, slot: int) -> list[int]:
        return [slot * quota // self._total for quota in self._quotas]

    def released_before(self, slot: int) -> list[int]:
        return [-(-slot * quota // self._total) for quota in self._quotas]

    def room_to_be_ahead(self, frame: range) -> bytes:
        """Return a bitmask of sources that end the frame ahead, assuming all blocks released before it are allocated."""
        allocated = self.released_before(frame.start)
        deque(self._earliest_deadline_first(allocated, frame), maxlen=0)
        return self._who_is_ahead(allocated, frame.stop)

    def ahead_at_starts(
        self, frames: Sequence[range], candidate_masks: Iterable[bytes]
    ) -> Iterator[bytes]:
        """Yield a bitmask of the sources that start each frame ahead, given each frame's `room_to_be_ahead` mask."""
        allocated = self.due_by(0)
        for frame, candidate_mask in zip(frames, candidate_masks, strict=True):
            yield self._who_is_ahead(allocated, frame.start)
            due = self.due_by(frame.stop)
            allocated = list(map(max, allocated, due))
            candidates = (
                source
                for source in _set_bit_indices(candidate_mask)
                if allocated[source] == due[source]
            )
            by_deadline = sorted(
                (self.deadline(source, due[source]), source) for source in candidates
            )
            for _, source in by_deadline[: frame.stop - sum(allocated)]:
                allocated[source] += 1

    def fill(self, frame: range, ahead_mask: bytes) -> Iterator[tuple[int, ...]]:
        """Yield (source, block, slot, release, deadline) for every slot in the frame."""
        allocated = self.due_by(frame.start)
        for source in _set_bit_indices(ahead_mask):
            allocated[source] += 1
        for source, block, slot in self._earliest_deadline_first(allocated, frame):
            yield source, block, slot, self.release(source, block), self.deadline(
                source, block
            )

    def _earliest_deadline_first(
        self, allocated: list[int], slots: range
    ) -> Iterator[tuple[int, int, int]]:
        """Assign slots by earliest deadline, updating the per-source block counts in `allocated` in place."""
        waiting = sorted(
            (self.release(source, block), source)
            for source, block in enumerate(allocated)
        )
        ready = []
        for slot in slots:
            while waiting and waiting[0][0] <= slot:
                _, source = heapq.heappop(waiting)
                heapq.heappush(
                    ready, (self.deadline(source, allocated[source]), source)
                )
            if ready:
                _, source = heapq.heappop(ready)
                yield source, allocated[source], slot
                allocated[source] += 1
                heapq.heappush(
                    waiting, (self.release(source, allocated[source]), source)
                )

    def _who_is_ahead(self, allocated: list[int], slot: int) -> bytes:
        return np.packbits(np.greater(allocated, self.due_by(slot))).tobytes()


def build_schedule_table(
    spark: SparkSession,
    schedule: Schedule,
    n_slots: int,
    frame_slots: int = FRAME_SLOTS,
) -> DataFrame:
    """Return the source index (`number`), `block`, `slot`, `release` and `deadline` for the first `n_slots` slots."""
    frame_size = max(frame_slots, -(-n_slots // _MAX_FRAMES))
    frames = [
        range(start, min(start + frame_size, n_slots))
        for start in range(0, n_slots, frame_size)
    ]
    frame_ids = spark.range(len(frames), numPartitions=max(len(frames), 1))

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masks = [
                schedule.room_to_be_ahead(frames[frame_id])
                for frame_id in batch["id"].to_pylist()
            ]
            yield batch.append_column("room", pa.array(masks, pa.binary()))

    candidates = (
        frame_ids.mapInArrow(find_candidates, "id long, room binary")
        .toArrow()
        .sort_by("id")
    )
    ahead_masks = spark.sparkContext.broadcast(
        list(schedule.ahead_at_starts(frames, candidates["room"].to_pylist()))
    )

    def fill_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame_id in (
            frame_id for batch in batches for frame_id in batch["id"].to_pylist()
        ):
            assignments = schedule.fill(frames[frame_id], ahead_masks.value[frame_id])
            while rows := list(islice(assignments, FRAME_SLOTS)):
                yield pa.record_batch(list(np.array(rows).T), list(_SCHEDULE_COLUMNS))

    return frame_ids.mapInArrow(
        fill_frames, ", ".join(f"{name} long" for name in _SCHEDULE_COLUMNS)
    )


def _set_bit_indices(bitmask: bytes) -> list[int]:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmask, np.uint8))).tolist()
