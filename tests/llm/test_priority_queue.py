import heapq
import random

import pytest

from liftledger.llm.priority_queue import earliest_deadline_first


def reference_schedule(jobs, period):
    queue, slots = [], {}
    for slot in range(period):
        for stream, turn, release, deadline in jobs:
            if release == slot:
                heapq.heappush(queue, (deadline, stream, turn))
        if queue:
            slots[heapq.heappop(queue)[1:]] = slot
    return slots


# Low-weight streams stay queued across many slices, and dropping jobs lets the queue drain completely.
@pytest.mark.parametrize(("slices", "kept"), [(7, 1), (150, 1), (40, 0.9)])
def test_sliced_schedule_matches_single_queue(spark, slices, kept):
    rng = random.Random(slices)
    weights = [
        rng.choice([1, 2, 3, rng.randint(4, 30), rng.randint(30, 200)])
        for _ in range(32)
    ]
    period = sum(weights)
    jobs = [
        (stream, turn, turn * period // weight, -(-(turn + 1) * period // weight))
        for stream, weight in enumerate(weights)
        for turn in range(weight)
        if rng.random() < kept
    ]
    jobs_df = spark.createDataFrame(
        jobs, "stream int, turn long, release long, deadline long"
    )
    scheduled_df = earliest_deadline_first(
        jobs_df, ["stream", "turn"], slices=slices, width=period // slices, overlap=32
    )
    assert sorted(
        ((row.stream, row.turn), row.slot) for row in scheduled_df.collect()
    ) == sorted(reference_schedule(jobs, period).items())
