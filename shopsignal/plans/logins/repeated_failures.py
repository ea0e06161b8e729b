"""Per-user detector for consecutive login failures less than two seconds apart.

Attempts are processed in arrival order, so there is no late data and warnings are emitted
immediately. Any non-failure attempt by the user resets the sequence. Pairs overlap: three rapid
failures produce two warnings. An out-of-order failure that arrives directly after a newer one always
triggers a warning, with its timestamps reversed.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopsignal.functions.conditions import all_not_null
from shopsignal.operators.joins import union_by_name
from shopsignal.operators.sequences import ARRIVAL_ORDER, match_strict_sequence
from shopsignal.operators.timeline import Timeline, following, previous
from shopsignal.plans.logins.attempts import (
    RAPID_FAILURE_SECONDS,
    is_failure,
    filter_valid_attempts,
)
from shopsignal.plans.logins.warnings import WARNING_SCHEMA, to_warnings
from shopsignal.sources.feeds import DETECTOR_SNAPSHOT, LOGIN_EVENTS
from shopsignal.sources.sinks import read_table, overwrite_table
from shopsignal.storage import join_path, create_scratch_dir
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.replay import ReplaySource, replay

# The published message and output label of this detector, and its name in a snapshot.
MESSAGE = "login fail"
LABEL = "loginFail"
DETECTOR = "login"

# Spark calls Python once per state key, so users are hashed into this many groups. Changing the
# value breaks existing checkpoints.
STATE_GROUPS = 4_096

_BOUNDARY_COLUMNS = ["user_id", "batch", "seq", "event_time", "failed", "is_first"]
_CONDENSED_SCHEMA = (
    "user_id bigint, batch bigint, seq bigint, event_time bigint, failed boolean, "
    "first_fail_time bigint, is_first boolean, is_last boolean"
)


def user_warnings(
    logins: DataFrame, within_seconds: int = RAPID_FAILURE_SECONDS
) -> DataFrame:
    """Return one warning per failure that arrives directly after a recent failure by the same user."""
    failed = F.col("failed")
    pairs = match_strict_sequence(
        _prepare_attempts(logins),
        ["user_id"],
        failed,
        failed,
        within_seconds,
        order=ARRIVAL_ORDER,
    )
    return to_warnings(pairs, "user_id", MESSAGE, LABEL)


def snapshot_pending_failures(logins: DataFrame) -> DataFrame:
    """Return snapshot rows for users whose last attempt failed, as their next may trigger a warning."""
    return (
        _get_latest_attempts(_prepare_attempts(logins))
        .where("failed")
        .select(
            F.lit(DETECTOR).alias("detector"),
            "seq",
            F.col("user_id").alias("entity_id"),
            "event_time",
        )
    )


def backfill_login_fail(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    within_seconds: int = RAPID_FAILURE_SECONDS,
) -> None:
    """Write the per-user warnings for stored logins to ``warnings``, overwriting existing output."""
    warnings = user_warnings(LOGIN_EVENTS.read(spark, input_path), within_seconds)
    overwrite_table(warnings, join_path(output_path, "warnings"))


def live_login_fail(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    within_seconds: int = RAPID_FAILURE_SECONDS,
    snapshot_path: str | None = None,
) -> LiveJob:
    """Build a streaming job that emits a warning as soon as a user's second rapid failure arrives.

    Files must arrive in ``seq`` order. If ``snapshot_path`` is set, the initial state is restored
    from a backfill's pending failures.

    Each micro-batch is first matched independently, with skew handling for hot users, and reduced to
    its failure pairs and each user's first and last attempt. Only these boundary attempts reach the
    stateful operator, which retains a user only while their last attempt is a failure. State is
    grouped by a hash of the user ID, and a batch accesses only the groups containing its users.
    """
    job = LiveJob(spark, checkpoint_path)

    def condense_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0 and snapshot_path is not None:
            snapshot = DETECTOR_SNAPSHOT.read(batch.sparkSession, snapshot_path)
            batch = union_by_name(batch, _restore_from_snapshot(snapshot))
        return _find_pairs_and_boundaries(batch, within_seconds).withColumn(
            "batch", F.expr(f"{batch_id}L")
        )

    attempts = _prepare_attempts(LOGIN_EVENTS.read_stream(spark, input_path))
    condensed = job.relay(
        "attempts", attempts, condense_batch, _CONDENSED_SCHEMA, cache_batch=True
    )
    pairs = union_by_name(
        condensed.where(all_not_null("first_fail_time")),
        _find_cross_batch_pairs(condensed),
    )

    def build_warnings(candidate_pairs: DataFrame) -> DataFrame:
        first_failure = F.struct(F.col("first_fail_time").alias("event_time"))
        rapid_pairs = candidate_pairs.where(
            _is_rapid_failure(within_seconds)
        ).withColumn("first", first_failure)
        return to_warnings(rapid_pairs, "user_id", MESSAGE, LABEL)

    job.append_batches(
        "warnings", pairs, build_warnings, join_path(output_path, "warnings")
    )
    return job


def login_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-user detector's backfill and return its warnings."""
    output_path = create_scratch_dir(spark, "login-fail")
    backfill_login_fail(spark, LOGIN_EVENTS.path(data_dir), output_path)
    return read_table(spark, join_path(output_path, "warnings"), WARNING_SCHEMA)


def stream_login_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logins through the streaming job in arrival order and return the per-user warnings."""
    output_path = replay(
        live_login_fail, ReplaySource(LOGIN_EVENTS.load(spark, data_dir), "seq")
    )
    return read_table(spark, join_path(output_path, "warnings"), WARNING_SCHEMA)


def _prepare_attempts(logins: DataFrame) -> DataFrame:
    failed = is_failure().alias("failed")
    return filter_valid_attempts(logins).select("user_id", "seq", "event_time", failed)


def _get_latest_attempts(attempts: DataFrame) -> DataFrame:
    latest_values = (
        F.max_by(name, "seq").alias(name) for name in ("seq", "event_time", "failed")
    )
    return attempts.groupBy("user_id").agg(*latest_values)


def _restore_from_snapshot(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("detector") == DETECTOR).select(
        F.col("entity_id").alias("user_id"),
        "seq",
        "event_time",
        F.lit(True).alias("failed"),
    )


def _is_rapid_failure(within_seconds: int) -> Column:
    return F.col("event_time") < F.col("first_fail_time") + within_seconds


def _find_pairs_and_boundaries(attempts: DataFrame, within_seconds: int) -> DataFrame:
    """Return the second failure of each rapid pair and each user's first and last attempt in a batch."""
    timeline = Timeline.of(attempts, ["user_id"], ARRIVAL_ORDER)
    scanned = timeline.scan(
        before=previous("failed", "event_time"), after=following("seq")
    ).rows
    flagged = scanned.selectExpr(
        *attempts.columns,
        "if(failed AND before.failed, before.event_time, NULL) AS first_fail_time",
        "before IS NULL AS is_first",
        "after IS NULL AS is_last",
    )
    return flagged.where(
        F.expr("is_first OR is_last") | _is_rapid_failure(within_seconds)
    )


def _find_cross_batch_pairs(condensed: DataFrame) -> DataFrame:
    """Find consecutive failures by the same user that span a micro-batch boundary."""
    pair_schema = condensed.select(
        "user_id", "seq", "event_time", "first_fail_time"
    ).schema

    def match_with_state(
        _key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        # Treat each failure in state as the last attempt of batch -1, so it sorts before new rows.
        state_rows = [
            (user, -1, 0, time, 1, 0) for user, time in zip(*state.getOption or ())
        ]
        input_arrays = [chunk[_BOUNDARY_COLUMNS].to_numpy(np.int64) for chunk in chunks]
        boundaries = np.vstack(
            [
                np.array(state_rows, np.int64).reshape(-1, len(_BOUNDARY_COLUMNS)),
                *input_arrays,
            ]
        )
        by_user_batch_and_seq = np.lexsort(boundaries.T[2::-1])
        user, _, seq, time, failed, is_first = boundaries[by_user_batch_and_seq].T

        same_user = user[1:] == user[:-1]
        second_idx = 1 + np.flatnonzero(
            same_user & is_first[1:] & failed[1:] & failed[:-1]
        )
        pending_idx = np.flatnonzero(np.append(~same_user, True) & failed)
        if len(pending_idx):
            state.update((user[pending_idx].tolist(), time[pending_idx].tolist()))
        elif state.exists:
            state.remove()
        if len(second_idx):
            pairs = np.column_stack(
                [
                    user[second_idx],
                    seq[second_idx],
                    time[second_idx],
                    time[second_idx - 1],
                ]
            )
            yield pd.DataFrame(pairs, columns=pair_schema.names)

    group_key = F.pmod(F.xxhash64("user_id"), F.lit(STATE_GROUPS)).alias("user_group")
    bigint_columns = (F.col(name).cast("bigint") for name in _BOUNDARY_COLUMNS)
    by_group = (
        condensed.where("is_first OR is_last")
        .select(group_key, *bigint_columns)
        .groupBy("user_group")
    )
    return by_group.applyInPandasWithState(
        match_with_state,
        outputStructType=pair_schema,
        stateStructType="user_ids array<bigint>, fail_times array<bigint>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
