"""Latest values, running aggregates and as-of joins that avoid sorting a whole key in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacekeeper.cluster.joins import join_dimension, split_by_key_frequency
from pacekeeper.cluster.scratch import materialized
from pacekeeper.functions.dates import HOUR, epoch_micros


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the greatest ``order_by``, using map-side partial aggregation."""
    value_cols = [column for column in rows.columns if column not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_fn: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    position: Column,
    inclusive: bool = True,
    stretch: int = HOUR,
) -> DataFrame:
    """Add column ``name`` with the running ``agg_fn`` (sum, min or max) of ``value`` per key.

    Equivalent to a window partitioned by ``keys`` and ordered by the integer ``position``; rows at
    the same position are included if ``inclusive``. Positions are split into buckets of width
    ``stretch`` that are sorted independently. Only one subtotal per bucket is combined across
    buckets, and the aggregate of all preceding buckets seeds each one as a carry-in row.
    """
    bucketed = rows.withColumns({"_position": position, "_value": value}).withColumn(
        "_stretch", F.col("_position") - F.pmod("_position", F.lit(stretch))
    )
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in = (
        bucketed.groupBy(*keys, "_stretch")
        .agg(agg_fn("_value").alias("_value"))
        .withColumn("_value", agg_fn("_value").over(preceding_buckets))
        .filter(F.col("_value").isNotNull())
        .withColumns({"_position": F.col("_stretch") - 1, "_is_balance": F.lit(True)})
    )
    running_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy("_position")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    )
    return (
        bucketed.unionByName(carry_in, allowMissingColumns=True)
        .withColumn(name, agg_fn("_value").over(running_window))
        .filter(F.col("_is_balance").isNull())
        .select(*rows.columns, name)
    )


def with_previous_value(
    rows: DataFrame, column: str, *, keys: Sequence[str], time: str
) -> DataFrame:
    """Add ``previous``, a struct of ``time`` and ``column`` from the key's preceding row.

    It is null for each key's first row. Timestamps must be unique within a key.
    """
    return with_running_aggregate(
        rows,
        "previous",
        F.max,
        F.struct(time, column),
        keys=keys,
        position=epoch_micros(time),
        inclusive=False,
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    column: str,
    *,
    key: str,
    time: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the ``column`` of its key's latest state at or before the event time.

    Both tables must have ``key`` and ``time``, and states must be unique on that pair. Events whose
    state is missing or null are dropped. Keys with few states use a range join. For hot keys with
    many states, events and states are unioned and forward-filled, and identical events are merged:
    ``copies`` is the number of events a row represents. See ``join_dimension`` for ``key_counts``.
    """
    cold_states, hot_states = split_by_key_frequency(
        materialized(states.select(key, time, column)), key
    )
    if hot_states is not None:
        events = materialized(events)
    valid_to = F.lead(time).over(Window.partitionBy(key).orderBy(time))
    periods = cold_states.select(
        key, column, F.col(time).alias("_from"), valid_to.alias("_until")
    )
    is_before_end = F.col("_until").isNull() | (F.col(time) < F.col("_until"))
    joined = (
        join_dimension(
            events,
            periods.filter(F.col(column).isNotNull()),
            key,
            key_counts=key_counts,
        )
        .filter((F.col(time) >= F.col("_from")) & is_before_end)
        .select(*events.columns, column, F.lit(1).alias("copies"))
    )
    if hot_states is None:
        return joined
    hot_keys = materialized(hot_states.select(key).distinct())
    hot_events = join_dimension(
        events, hot_keys, key, "left_semi", key_counts=key_counts
    )
    event_counts = hot_events.groupBy(*events.columns).agg(F.count("*").alias("copies"))
    timeline = event_counts.unionByName(
        hot_states.select(key, time, F.struct(time, column).alias("_state")),
        allowMissingColumns=True,
    )
    forward_filled = with_running_aggregate(
        timeline,
        "_latest",
        F.max,
        F.col("_state"),
        keys=[key],
        position=epoch_micros(time),
    ).withColumn(column, F.col("_latest")[column])
    is_matched_event = F.col("_state").isNull() & F.col(column).isNotNull()
    return joined.union(forward_filled.filter(is_matched_event).select(*joined.columns))
