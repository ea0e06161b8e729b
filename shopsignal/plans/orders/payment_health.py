"""Payment health metrics: latency, backlog, timeout rate and deadline sensitivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions.conditions import all_not_null
from shopsignal.functions.epoch import (
    HOUR,
    MINUTE,
    ceil_div,
    floor_div,
    floor_to_multiple,
    to_millis,
    to_seconds,
    utc_date,
)
from shopsignal.operators.joins import union_by_name
from shopsignal.operators.sequences import with_run_id
from shopsignal.operators.spans import LAST_TICK
from shopsignal.operators.windows import WINDOW_END, SlidingWindows, window_counts
from shopsignal.plans.orders.payments import (
    CREATE,
    DEADLINE_SECONDS,
    PAY,
    is_event_type,
    match_payments,
    resolve_creates,
)
from shopsignal.sources.feeds import ORDER_EVENTS
from shopsignal.sources.sinks import read_table
from shopsignal.storage import materialize
from shopsignal.streaming.job import LiveJob
from shopsignal.streaming.patterns import Pattern, WatermarkStep, add_pattern_query
from shopsignal.streaming.replay import ReplaySource, replay

CANDIDATE_DEADLINES = (60, 300, 600, 900, 1800, 3600)
TIMEOUT_RATE_SCHEMA = (
    "window_end_ms bigint, creates bigint, timeouts bigint, timeout_rate double"
)


def compute_latency_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact payment latency percentiles by creation hour, for creates paid in time.

    Percentiles come from a histogram with at most one row per second of the deadline for each hour.
    """
    latency = (F.col("pay_time") - F.col("create_time")).alias("latency")
    paid = match_payments(events).filter(all_not_null("pay_time"))
    histogram = paid.groupBy(
        floor_to_multiple("create_time", HOUR).alias("hour_start"), latency
    ).count()

    window = Window.partitionBy("hour_start")
    cumulative = histogram.withColumns(
        {
            "as_fast": F.sum("count").over(window.orderBy("latency")),
            "all": F.sum("count").over(window),
        }
    )
    percentile_values = (
        F.min(F.when(F.col("as_fast") * 100 >= F.col("all") * p, F.col("latency")))
        for p in percentiles
    )
    return cumulative.groupBy("hour_start").agg(
        F.sum("count").alias("paid_count"),
        (F.sum(F.col("latency") * F.col("count")) / F.sum("count")).alias(
            "mean_seconds"
        ),
        *(
            value.alias(f"p{p}_seconds")
            for p, value in zip(percentiles, percentile_values)
        ),
    )


def compute_backlog_snapshots(
    events: DataFrame, interval_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Summarize the creates that are neither paid nor timed out, every ``interval_seconds``."""
    close_time = F.coalesce("pay_time", F.col("create_time") + DEADLINE_SECONDS)
    first_snapshot = ceil_div("create_time", interval_seconds)
    last_snapshot = floor_div(close_time - 1, interval_seconds)
    return (
        match_payments(events)
        .filter(first_snapshot <= last_snapshot)
        .withColumn("mark", F.explode(F.sequence(first_snapshot, last_snapshot)))
        .withColumn("mark_time", F.col("mark") * interval_seconds)
        .groupBy("mark_time")
        .agg(
            F.count("*").alias("open_creates"),
            F.count_distinct("order_id").alias("open_orders"),
            (F.col("mark_time") - F.min("create_time")).alias("oldest_wait_seconds"),
        )
    )


def count_outcomes_by_deadline(
    events: DataFrame, deadlines: Sequence[int] = CANDIDATE_DEADLINES
) -> DataFrame:
    """Count paid and timed-out creates per date under each candidate deadline."""
    latency = F.col("pay_time") - F.col("create_time")
    outcomes = (
        F.struct(
            F.lit(deadline).cast("bigint").alias("deadline_seconds"),
            F.count_if(latency < deadline).alias("paid_count"),
            (F.count("*") - F.count_if(latency < deadline)).alias("timeouts"),
        )
        for deadline in deadlines
    )
    return (
        match_payments(events, deadline_seconds=None)
        .groupBy(utc_date("create_time").alias("event_date"))
        .agg(F.array(*outcomes).alias("outcomes"))
        .select("event_date", F.inline("outcomes"))
    )


def find_outages(
    events: DataFrame, period_seconds: int = 30 * MINUTE, min_rate: float = 0.6
) -> DataFrame:
    """Detect outages as runs of consecutive periods with a timeout rate of at least ``min_rate``.

    Orders are deduplicated per period, so a monitor that reuses one order ID cannot trigger an
    alert. To filter out noise in low-volume periods, timeouts must also be more than three standard
    deviations above the count expected at the overall rate.
    """
    periods = (
        match_payments(events)
        .groupBy(floor_div("create_time", period_seconds).alias("period"), "order_id")
        .agg(F.bool_and(F.isnull("pay_time")).alias("timed_out"))
        .groupBy("period")
        .agg(F.count("*").alias("orders"), F.count_if("timed_out").alias("timeouts"))
    )
    periods = materialize(periods, "order-periods")
    baseline_rate = periods.agg(F.sum("timeouts") / F.sum("orders")).first()[0] or 0.0
    expected = F.col("orders") * baseline_rate
    is_anomalous = F.col("timeouts") > expected + 3 * F.sqrt(
        expected * (1 - baseline_rate)
    )
    is_outage = is_anomalous & (F.col("timeouts") / F.col("orders") >= min_rate)
    return (
        with_run_id(periods.filter(is_outage), [], "period")
        .groupBy("run")
        .agg(
            (F.min("period") * period_seconds).alias("start_time"),
            ((F.max("period") + 1) * period_seconds).alias("end_time"),
            F.sum("orders").alias("orders"),
            F.sum("timeouts").alias("timeouts"),
        )
        .drop("run")
    )


def live_timeout_rate(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    *,
    window_seconds: int = HOUR,
    slide_seconds: int = 5 * MINUTE,
    deadline_seconds: int = DEADLINE_SECONDS,
    delay_seconds: int = 0,
) -> LiveJob:
    """Write each window's timeout rate once the watermark passes its last possible deadline."""
    job = LiveJob(spark, checkpoint_path)
    windows = SlidingWindows(window_seconds, slide_seconds)
    pattern = Pattern(
        advance=lambda step: _finalize_timeout_rates(step, windows, deadline_seconds),
        relevant=is_event_type(CREATE) | is_event_type(PAY),
        state_columns="create_time bigint, creates bigint, timeouts bigint",
    )
    events = ORDER_EVENTS.read_stream(spark, input_path)
    add_pattern_query(job, [events], pattern, output_path, delay_seconds=delay_seconds)
    return job


def payment_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, p50, p90 and p99 payment latency per hour."""
    return compute_latency_percentiles(ORDER_EVENTS.load(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of orders awaiting payment at five-minute intervals."""
    return compute_backlog_snapshots(ORDER_EVENTS.load(spark, data_dir))


def payment_deadline_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily paid and timeout counts for candidate deadlines from one minute to one hour."""
    return count_outcomes_by_deadline(ORDER_EVENTS.load(spark, data_dir))


def payment_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which most orders timed out, with order and timeout counts."""
    return find_outages(ORDER_EVENTS.load(spark, data_dir))


def stream_order_timeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's rolling one-hour timeout rate, which spikes when payments fail."""
    source = ReplaySource(ORDER_EVENTS.load(spark, data_dir), "event_time")
    return read_table(spark, replay(live_timeout_rate, source), TIMEOUT_RATE_SCHEMA)


def _finalize_timeout_rates(
    step: WatermarkStep, windows: SlidingWindows, deadline_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the timeout rates of the windows finalized in this step, and the next state.

    Resolved creates are aggregated into one row per slide, which stays in state until all of its
    windows are finalized.
    """

    def last_deadline(window_end_ms: Column | str) -> Column:
        return to_seconds(window_end_ms) - 1 + (deadline_seconds - 1)

    resolved, next_state = resolve_creates(step, deadline_seconds)
    outcomes = resolved.selectExpr(
        "create_time", "1L AS creates", "bigint(pay_time IS NULL) AS timeouts"
    )
    sums = {name: F.sum(name) for name in ("creates", "timeouts")}
    time_ms = to_millis("create_time")
    slide_totals = step.cached(
        union_by_name(outcomes, step.carried.filter(all_not_null("creates")))
        .groupBy(*windows.holding(time_ms))
        .agg(
            F.min("create_time").alias("create_time"),
            *(s.alias(n) for n, s in sums.items()),
        )
    )

    window_totals = window_counts(slide_totals, [], time_ms, windows, sums)
    rates = window_totals.withColumn(
        "timeout_rate", F.col("timeouts") / F.col("creates")
    )
    active_slides = slide_totals.filter(
        ~step.has_passed(last_deadline(windows.end_ms(LAST_TICK)))
    )
    next_state = union_by_name(next_state, active_slides.select(outcomes.columns))
    return rates.filter(step.passes(last_deadline(WINDOW_END))), next_state
