"""Priority queue simulation in Spark SQL: each slot is assigned to the highest-priority job released so far."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    coalesce,
    col,
    count,
    desc,
    getbit,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from liftledger.plans.scratch import materialize


def _assign_slots(
    jobs: DataFrame, arrival: Column, priority_order: Sequence[Column], max_jobs: int
) -> DataFrame:
    """Assign each job a ``slot``, using one queue of at most ``max_jobs`` jobs per ``slice``.

    A queue's busy slots do not depend on priority, and the lower-priority half of the jobs gets the slots in which no
    higher-priority job is waiting. Repeated bisection pairs each job with one slot, at one local sort per iteration.
    """
    slice_window = Window.partitionBy("slice")
    job = col("job")
    arrival_window = slice_window.orderBy("time", "rank").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = jobs.select(
        "slice",
        struct("*").alias("job"),
        arrival.alias("time"),
        (row_number().over(slice_window.orderBy(*priority_order)) - 1).alias("rank"),
    ).withColumn("place", row_number().over(arrival_window))
    busy_slot = col("place") + F.max(col("time") - col("place")).over(arrival_window)
    slot_event = struct(
        lit(None).alias("job"), col("busy").alias("time"), lit(None).alias("rank")
    )
    events = ranked.withColumn("busy", busy_slot).select(
        "slice",
        lit(0).alias("part"),
        inline(array(struct("job", "time", "rank"), slot_event)),
    )
    events = events.withColumn("is_slot", job.isNull())

    window = Window.partitionBy("slice", "part")
    running, prior = (
        window.orderBy("time", "is_slot").rowsBetween(Window.unboundedPreceding, end)
        for end in (0, -1)
    )
    is_unused = col("balance") < least(F.min("balance").over(prior), lit(0))
    for bit in reversed(range(max(max_jobs - 1, 0).bit_length())):
        rank_bit = getbit("rank", lit(bit))
        events = events.withColumn(
            "balance", F.sum(coalesce(1 - rank_bit, lit(-1))).over(running)
        )
        events = events.withColumn(
            "part", 2 * col("part") + coalesce(rank_bit, is_unused.cast("int"))
        )
    return (
        events.withColumn("slot", F.max("time").over(window))
        .where(job.isNotNull())
        .select("job.*", "slot")
    )


def earliest_deadline_first(
    jobs: DataFrame, keys: Sequence[str], *, slices: int, width: int, overlap: int
) -> DataFrame:
    """Schedule jobs by earliest deadline and return their ``keys`` and ``slot``.

    ``keys`` identify a job and break deadline ties. Each job needs a non-negative ``release`` and a ``deadline``, and
    a feasible schedule must exist. Time is partitioned into ``slices`` of ``width`` slots, the last one open-ended. At
    most ``overlap`` jobs may be released before a slice boundary and due after it. The backlog at each boundary is
    computed first, so slices are scheduled in parallel with the same result as a single queue.
    """
    priority_cols = ["deadline", *keys]
    job_cols = [*keys, "release", "deadline"]

    def get_slice_id(slot: Column) -> Column:
        return least(call_function("div", slot, lit(width)), lit(slices - 1)).cast(
            "int"
        )

    # ``excess`` counts a job and all later jobs in its slice, minus the slots remaining in that slice.
    latest_first = Window.partitionBy("slice").orderBy(desc("release"), *keys)
    excess = row_number().over(latest_first) - (
        (col("slice").cast("long") + 1) * width - col("release")
    )
    later_excess = F.max("excess").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    released = materialize(
        jobs.select(*job_cols, get_slice_id(col("release")).alias("slice"))
        .withColumn("excess", excess)
        .withColumn("later_excess", greatest(later_excess, lit(0)))
    )
    stats = {
        index: aggs
        for index, *aggs in released.groupBy("slice")
        .agg(count("*"), F.max("excess"))
        .collect()
    }
    # Per boundary: the balance (jobs released minus slots elapsed), its minimum since the previous boundary, and the
    # backlog size.
    balances, minima, backlogs = [0], [0], [0]
    for index in range(slices - 1):
        job_count, max_excess = stats.get(index, (0, 0))
        balances.append(balances[-1] + job_count - width)
        minima.append(balances[-1] - max(max_excess, 0))
        backlogs.append(max(backlogs[-1] + job_count - width, max_excess, 0))
    balance, minimum, backlog = (
        lit(arr).cast("array<long>")[col("slice")]
        for arr in (balances, minima, backlogs)
    )

    # Later jobs account for the queue's growth since its minimum after a job's release, so the job can only take a
    # backlog position beyond that growth. Fill positions lowest priority first, since those jobs get carried over.
    last_slice = get_slice_id(col("deadline") - 1)
    boundaries = posexplode(sequence(col("slice") + 1, last_slice)).alias(
        "passed", "slice"
    )
    job_minimum = when(col("passed") == 0, balance - col("later_excess")).otherwise(
        minimum
    )
    queue_growth = balance - F.min(job_minimum).over(
        Window.partitionBy(*keys).orderBy("slice")
    )
    spanning = released.where(last_slice > col("slice")).select(
        *job_cols, "later_excess", boundaries
    )
    spanning = spanning.select(*job_cols, "slice", queue_growth.alias("grown"))
    pending = _assign_slots(
        spanning, col("grown"), list(map(desc, priority_cols)), overlap
    ).where(col("slot") < backlog)

    queued = released.select(*job_cols, "slice").union(
        materialize(pending.select(*job_cols, "slice"))
    )
    arrival = greatest("release", col("slice").cast("long") * width)
    max_jobs = overlap + max((job_count for job_count, _ in stats.values()), default=0)
    scheduled = _assign_slots(queued, arrival, list(map(asc, priority_cols)), max_jobs)
    return scheduled.where(get_slice_id(col("slot")) == col("slice")).select(
        *keys, "slot"
    )
