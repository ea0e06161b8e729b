"""Account lockouts: two consecutive rapid login failures lock the account for 15 minutes.

A lock blocks all of the user's subsequent attempts until it expires, and blocked attempts never
trigger a lock, so each lock depends on the previous one. This is the only sequential step, and it
processes only candidate pairs, at most one per user per second. Finding candidates and counting
blocked attempts use the usual skew handling for hot users.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import MINUTE, floor_div
from shopsignal.operators.joins import skew_aware_lookup_join, union_by_name
from shopsignal.operators.sequences import match_strict_sequence
from shopsignal.plans.logins.attempts import (
    RAPID_FAILURE_SECONDS,
    is_failure,
    is_success,
)
from shopsignal.sources.feeds import LOGIN_EVENTS
from shopsignal.sources.sinks import append_batch, read_table
from shopsignal.storage import join_path
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.patterns import Pattern, WatermarkStep, add_pattern_query
from shopsignal.streaming.replay import ReplaySource, replay

LOCK_SECONDS = 15 * MINUTE

LOCK_SCHEMA = "lock_seq bigint, user_id bigint, lock_time bigint, unlock_time bigint"
_COUNTS_SCHEMA = (
    "blocked_rows bigint, blocked_failures bigint, blocked_successes bigint"
)
LOCKOUT_SCHEMA = f"{LOCK_SCHEMA}, {_COUNTS_SCHEMA}"

_LOCK_COLUMNS = ["lock_seq", "user_id", "lock_time", "unlock_time"]


def live_account_lockouts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    within_seconds: int = RAPID_FAILURE_SECONDS,
    lock_seconds: int = LOCK_SECONDS,
    delay_seconds: int = 0,
) -> LiveJob:
    """Stream new locks to ``locks``, and expired locks with blocked attempt counts to ``lockouts``.

    Attempts from any user advance the watermark, so locks on inactive users also expire.
    """
    if lock_seconds < within_seconds:
        raise ValueError(
            "a lock must last at least as long as two quick failures can be apart"
        )
    job = LiveJob(spark, checkpoint_path)
    logins = LOGIN_EVENTS.read_stream(spark, input_path).drop("ip")

    def process_step(step: WatermarkStep) -> tuple[DataFrame, DataFrame]:
        attempts = step.events.filter(all_not_null("seq")).select(logins.columns)
        existing_locks = step.carried.filter(all_not_null("lock_seq"))
        pairs = match_strict_sequence(
            attempts, ["user_id"], is_failure(), is_failure(), within_seconds
        )
        is_due = step.passes("event_time")
        new_locks = step.cached(
            _find_new_locks(pairs.filter(is_due), existing_locks, lock_seconds)
        )
        append_batch(new_locks, join_path(output_path, "locks"), step.batch_id)
        locks = step.cached(
            _add_blocked_counts(
                union_by_name(new_locks, existing_locks), attempts.filter(is_due)
            )
        )

        # Keep attempts and locks in state while they can still start or block an incomplete pair.
        recent_attempts = attempts.filter(
            ~step.has_passed(F.col("event_time") + within_seconds)
        )
        recent_locks = locks.filter(
            ~step.has_passed(F.col("unlock_time") + within_seconds)
        )
        expired_locks = locks.filter(step.passes(F.col("unlock_time") - 1))
        return expired_locks, union_by_name(recent_attempts, recent_locks)

    state_columns = (
        f"lock_seq bigint, lock_time bigint, unlock_time bigint, {_COUNTS_SCHEMA}"
    )
    pattern = Pattern(process_step, all_not_null("user_id"), state_columns)
    lockouts_path = join_path(output_path, "lockouts")
    add_pattern_query(
        job, [logins], pattern, lockouts_path, delay_seconds=delay_seconds
    )
    return job


def stream_account_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logins through the streaming job and return the lockouts with blocked attempt counts."""
    source = ReplaySource(LOGIN_EVENTS.load(spark, data_dir), "event_time")
    output_path = replay(live_account_lockouts, source)
    return read_table(spark, join_path(output_path, "lockouts"), LOCKOUT_SCHEMA)


def _find_new_locks(
    pairs: DataFrame, existing_locks: DataFrame, lock_seconds: int
) -> DataFrame:
    """Derive locks from each user's pairs in time order, skipping pairs whose first failure was blocked."""
    candidates = pairs.groupBy(
        "user_id", F.col("first.event_time").alias("first_time")
    ).agg(F.min(F.struct("event_time", "seq")).alias("second"))
    collected_pairs = F.collect_list(
        F.when(all_not_null("second"), F.struct("first_time", "second"))
    )
    pairs_by_user = (
        union_by_name(candidates, existing_locks.select("user_id", "unlock_time"))
        .groupBy("user_id")
        .agg(
            F.sort_array(collected_pairs).alias("pairs"),
            F.max("unlock_time").alias("free_at"),
        )
    )

    def append_unless_blocked(locks: Column, pair: Column) -> Column:
        last_lock_time = F.try_element_at(locks, F.lit(-1))["event_time"]
        is_blocked = pair["first_time"] < F.coalesce(
            last_lock_time + lock_seconds, "free_at"
        )
        return F.when(is_blocked, locks).otherwise(
            F.array_append(locks, pair["second"])
        )

    empty_locks = F.array().cast("array<struct<event_time: bigint, seq: bigint>>")
    locks = F.inline(F.aggregate("pairs", empty_locks, append_unless_blocked)).alias(
        "lock_time", "lock_seq"
    )
    new_locks = pairs_by_user.select("user_id", locks)
    return new_locks.withColumn(
        "unlock_time", F.col("lock_time") + lock_seconds
    ).select(_LOCK_COLUMNS)


def _add_blocked_counts(locks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add blocked attempts to each lock's counts, joining on user and time bucket to limit fan-out."""
    periods = F.sequence(
        *(floor_div(bound, LOCK_SECONDS) for bound in ("lock_time", "unlock_time"))
    )
    blocked = skew_aware_lookup_join(
        attempts.withColumn("period", floor_div("event_time", LOCK_SECONDS)),
        locks.select(*_LOCK_COLUMNS, F.explode(periods).alias("period")),
        ["user_id", "period"],
        "inner",
    ).filter(
        "array(event_time, seq) > array(lock_time, lock_seq) AND event_time < unlock_time"
    )

    conditions = {
        "blocked_rows": F.lit(True),
        "blocked_failures": is_failure(),
        "blocked_successes": is_success(),
    }
    counts = blocked.select(
        *_LOCK_COLUMNS,
        *(cond.cast("bigint").alias(name) for name, cond in conditions.items()),
    )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in conditions)
    return union_by_name(locks, counts).groupBy(_LOCK_COLUMNS).agg(*totals)
