"""Per-host rate limiting across all executors, without coordination between them.

Time is divided into slots of one request each. A host's requests are hashed into a few shards (lanes), each handled by
a single task, and slots are assigned to lanes round-robin. Clock skew between executors can bring requests from
different lanes closer together, but does not change the average rate.
"""

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower, pmod, try_parse_url, xxhash64


@dataclass(frozen=True)
class HostRateLimit:
    """Per-host limits on requests per second (including retries) and on the number of tasks sending them."""

    per_second: float
    lanes: int = 4

    def __post_init__(self) -> None:
        if self.per_second <= 0 or self.lanes < 1:
            raise ValueError("A budget needs a positive rate and at least one lane")

    def deal(self, requests: DataFrame, n_tasks: int) -> DataFrame:
        """Add `host` and `lane` columns and repartition by them, so that each lane is handled by a single task."""
        host = lower(try_parse_url("feed_url", lit("HOST")))
        sharded_df = requests.withColumns(
            {"host": host, "lane": pmod(xxhash64("area_id"), lit(self.lanes))}
        )
        return sharded_df.repartition(n_tasks, "host", "lane")


class RateLimiter:
    """Blocks a task's threads until their lane's next time slot. `clock` returns the time in seconds."""

    def __init__(
        self,
        budget: HostRateLimit,
        clock: Callable[[], float],
        sleep: Callable[[float], None],
    ):
        self._budget = budget
        self._clock = clock
        self._sleep = sleep
        self._next_slots: dict[tuple[str | None, int], int] = {}
        self._lock = threading.Lock()

    def wait_for_turn(self, host: str | None, lane: int) -> None:
        with self._lock:
            earliest_slot = self._free_slot(host, lane, self._clock())
            slot = earliest_slot + (lane - earliest_slot) % self._budget.lanes
            self._next_slots[host, lane] = slot + 1
        self._sleep(max(slot / self._budget.per_second - self._clock(), 0))

    def hold_back(self, host: str | None, lane: int, backoff_s: float) -> None:
        """Skip the lane's slots for the next `backoff_s` seconds after the host throttles a request."""
        with self._lock:
            self._next_slots[host, lane] = self._free_slot(
                host, lane, self._clock() + backoff_s
            )

    def _free_slot(self, host: str | None, lane: int, not_before: float) -> int:
        return max(
            math.ceil(not_before * self._budget.per_second),
            self._next_slots.get((host, lane), 0),
        )
