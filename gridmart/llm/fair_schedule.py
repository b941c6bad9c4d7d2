"""Earliest-deadline-first (EDF) scheduling for any period length, using Spark built-in functions.

Sources with equal shares have the same release times and deadlines, so they are scheduled as one
cohort whose members are served round-robin. Shares that sum to p have fewer than sqrt(2 * p)
distinct values, regardless of the number of sources.

The period is split into segments of sqrt(p) slots, which are scheduled in parallel. No slot is ever
idle, so the backlog of released blocks depends only on the release times. The backlog determines
which blocks are pending at the start of each segment, so the result matches a single sequential
pass over the whole period.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmart.llm.expressions import let, int_div

# The product of two counts can overflow a bigint.
_WIDE_DECIMAL = "decimal(38, 0)"

# Appending to an array copies it, so each segment is scheduled in batches of this many slots.
_RUN = 64


def release(block: Column, share: Column, period: int) -> Column:
    """Return the block's release time: the earliest slot it can be scheduled in."""
    return int_div(block.cast(_WIDE_DECIMAL) * period, share)


def deadline(block: Column, share: Column, period: int) -> Column:
    """Return the block's exclusive deadline: it must be scheduled before this slot."""
    return int_div((block.cast(_WIDE_DECIMAL) + 1) * period + share - 1, share)


def build_period_schedule(cohorts: DataFrame, period: int) -> DataFrame:
    """Assign each ``slot`` in a period to a ``cohort``, along with that cohort's ``turn`` index.

    Each ``cohort`` has a ``members`` count and a positive ``share`` per member. The shares of all
    members must sum to ``period``. Turn t maps to block t // members of member t % members.
    Deadline ties go to the lowest cohort id.
    """
    spark = cohorts.sparkSession
    segment_size = math.isqrt(period)
    segments = (
        spark.range(0, period, segment_size)
        .toDF("start")
        .crossJoin(F.broadcast(cohorts))
    )
    fields = F.struct("deadline", "cohort", "share", "members", "block", "room")
    # The rows are few but expensive to process, so AQE must not coalesce their partitions.
    segment_states = (
        _get_latest_blocks(segments, period, segment_size)
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "start")
        .groupBy("start")
        .agg(F.sort_array(F.collect_list(fields), asc=False).alias("latest"))
    )

    def build_queue_head(cohort: Column, turn: Column) -> Column:
        block = int_div(turn, cohort["members"])
        return F.struct(
            deadline(block, cohort["share"], period).alias("deadline"),
            *(cohort[name].alias(name) for name in ("cohort", "share", "members")),
            release(block, cohort["share"], period).alias("release"),
            turn.alias("turn"),
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        def assign_slot(selected: Column) -> Column:
            def advance_head(head: Column) -> Column:
                is_selected = head["cohort"] == selected["cohort"]
                return F.when(
                    is_selected, build_queue_head(head, head["turn"] + 1)
                ).otherwise(head)

            assignment = F.struct(
                selected["cohort"].alias("cohort"), selected["turn"].alias("turn")
            )
            served = F.array_append(state["served"], assignment)
            return build_state(F.transform(state["heads"], advance_head), served)

        return let(
            F.array_min(F.filter(state["heads"], lambda head: head["release"] <= slot)),
            assign_slot,
        )

    def build_state(heads: Column, served: Column) -> Column:
        return F.struct(heads.alias("heads"), served.alias("served"))

    start = F.col("start")
    latest_blocks = F.col("latest")
    last_slot = F.least(start + segment_size, F.lit(period)) - 1
    batch_type = "array<struct<cohort: bigint, turn: bigint>>"

    def schedule_batch(state: Column, first_slot: Column) -> Column:
        def append_batch(batch: Column) -> Column:
            return build_state(
                batch["heads"], F.array_append(state["served"], batch["served"])
            )

        slots = F.sequence(first_slot, F.least(first_slot + (_RUN - 1), last_slot))
        empty_batch = build_state(state["heads"], F.array().cast(batch_type))
        return F.aggregate(slots, empty_batch, schedule_slot, append_batch)

    heads = F.zip_with(
        latest_blocks, _count_turns_taken(latest_blocks), build_queue_head
    )
    initial_state = build_state(heads, F.array().cast(f"array<{batch_type}>"))
    batches = F.aggregate(
        F.sequence(start, last_slot, F.lit(_RUN)), initial_state, schedule_batch
    )["served"]
    assignments = F.posexplode(F.flatten(batches)).alias("step", "taken")
    return segment_states.select("start", assignments).select(
        "taken.*", (start + F.col("step")).alias("slot")
    )


def _count_released_before(slot: Column, period: int) -> Column:
    return int_div(slot.cast(_WIDE_DECIMAL) * F.col("share") + period - 1, period)


def _compute_min_backlogs(
    segments: DataFrame, period: int, segment_size: int
) -> DataFrame:
    """Compute ``room``, the minimum backlog from each ``slot`` to the end of its segment."""
    start = F.col("start")
    slot = F.col("slot")
    members = F.col("members")
    first_block = _count_released_before(start, period)
    last_block = (
        _count_released_before(F.least(start + segment_size, F.lit(period)), period) - 1
    )
    blocks = segments.filter(first_block <= last_block).withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )
    segment_arrivals = blocks.select(
        release(F.col("block"), F.col("share"), period), members
    )
    prior_arrivals = segments.select(start, first_block * members)
    all_slots = segments.sparkSession.range(period).select("id", F.lit(0))
    arrivals = segment_arrivals.union(prior_arrivals).union(all_slots).toDF("slot", "n")

    segment_window = Window.partitionBy("stretch")
    return (
        arrivals.withColumn("stretch", int_div(slot, segment_size))
        .withColumn("backlog", F.sum("n").over(segment_window.orderBy(slot)) - slot - 1)
        .withColumn("room", F.min("backlog").over(segment_window.orderBy(slot.desc())))
        .select("stretch", "slot", "room")
        .distinct()
        .drop("stretch")
    )


def _get_latest_blocks(
    segments: DataFrame, period: int, segment_size: int
) -> DataFrame:
    """Return each cohort's last ``block`` released before each segment.

    ``room`` holds the minimum backlog since that block's release.
    """
    start = F.col("start")
    block = F.col("block")
    share = F.col("share")
    latest_blocks = segments.withColumn(
        "block", _count_released_before(start, period) - 1
    )
    with_slot = latest_blocks.withColumn(
        "slot", F.greatest(release(block, share, period), start - segment_size)
    )
    with_backlog = with_slot.join(
        _compute_min_backlogs(segments, period, segment_size), "slot", "left"
    )
    min_backlog = F.min("room").over(
        Window.partitionBy("cohort", "block").orderBy("start")
    )
    return with_backlog.withColumns(
        {
            "room": F.coalesce(min_backlog, F.lit(0)),
            "deadline": deadline(block, share, period),
        }
    )


def _count_turns_taken(latest_blocks: Column) -> Column:
    """Count each cohort's completed turns, given the latest blocks in descending deadline order.

    A pending block has been in the backlog ever since its release, so at most n blocks with a
    minimum backlog (``room``) of n or less can be pending. Within that limit, the lowest-priority
    blocks are the ones left pending.
    """

    def allocate_pending(state: Column, cohort: Column) -> Column:
        def when_limit_applies(value: Column, min_backlog: Column) -> Column:
            return F.when(min_backlog >= cohort["room"], value)

        def update_state(n_pending: Column) -> Column:
            def reduce_capacity(capacity: Column, min_backlog: Column) -> Column:
                return when_limit_applies(capacity - n_pending, min_backlog).otherwise(
                    capacity
                )

            turns = F.array_append(
                state["turns"], (cohort["block"] + 1) * cohort["members"] - n_pending
            )
            return build_state(
                F.zip_with(state["free"], latest_blocks["room"], reduce_capacity), turns
            )

        max_pending = F.array_min(
            F.zip_with(state["free"], latest_blocks["room"], when_limit_applies)
        )
        return let(F.least(cohort["members"], max_pending), update_state)

    def build_state(capacities: Column, turns: Column) -> Column:
        return F.struct(capacities.alias("free"), turns.alias("turns"))

    initial_state = build_state(latest_blocks["room"], F.array().cast("array<bigint>"))
    return F.aggregate(latest_blocks, initial_state, allocate_pending)["turns"]
