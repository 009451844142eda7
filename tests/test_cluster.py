"""Tests for the skew-resistant utilities against their plain Spark or Python equivalents."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pacekeeper.cluster import joins, scratch, timeline
from pacekeeper.cluster.components import find_connected_components
from pacekeeper.sources.growth import fingerprint
from tests.support import (
    assert_same_rows,
    max_partition_share,
    make_df,
    collect_sorted_tuples,
)

NUM_TASKS = 32


@pytest.fixture
def large(spark, monkeypatch):
    """Return a session that simulates large tables by disabling broadcasts and AQE coalescing."""
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", NUM_TASKS)
    return session


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_dimension_join_matches_plain_join_and_spreads_hot_keys(large, how):
    key_expr = "case id % 3 when 0 then 0 when 1 then null else id % 999 end as key"
    fact_df = large.range(30_000, numPartitions=NUM_TASKS).selectExpr(key_expr)
    dim_df = large.range(1000).selectExpr("id div 2 as key", "id as value")
    joined_df = joins.join_dimension(fact_df, dim_df, "key", how)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", how))
    assert (
        max_partition_share(joined_df)
        < 0.15
        < max_partition_share(fact_df.join(dim_df, "key", how))
    )


def test_dimension_join_checks_broadcast_size_and_rejects_full_join(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**9))
    with pytest.raises(ValueError, match="full"):
        joins.join_dimension(spark.range(1), spark.range(1), "id", "full")


def test_many_to_many_join_matches_plain_join_without_skew(large):
    df = large.range(600).selectExpr("if(id % 3 = 0, 0, id) as key", "id")
    left_df, right_df = (
        joins.add_column_suffix(df, suffix, keep="key") for suffix in "ab"
    )
    joined_df = joins.join_many_to_many(left_df, right_df, "key")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("partners", [0, 1, 2, 300])
def test_many_to_many_left_join_keeps_unmatched_rows_once_without_skew(large, partners):
    left_df = large.range(3000).selectExpr(
        "if(id > 1000, 0, if(id < 9, 1, null)) as key", "id"
    )
    keys = [0] * partners + [1] * 5000 + [None] * 900 + [2]
    right_df = make_df(
        large, "key int, other int", [(key, n) for n, key in enumerate(keys)]
    )
    joined_df = joins.join_many_to_many(
        left_df, right_df, "key", "left", left_df.groupBy("key").count()
    )
    assert fingerprint(joined_df) == fingerprint(left_df.join(right_df, "key", "left"))
    assert max_partition_share(joined_df) < 0.25


def test_repartition_evenly_spreads_identical_rows_from_different_partitions(spark):
    assert (
        max_partition_share(
            joins.repartition_evenly(spark.range(0, 800, 1, 8).select(F.lit(1)))
        )
        < 0.25
    )


def test_repartition_evenly_spreads_rows_after_distinct(spark):
    assert (
        max_partition_share(
            joins.repartition_evenly(
                spark.range(1000).selectExpr("id % 900 x").distinct()
            )
        )
        < 0.25
    )


def test_replicate_rows_distributes_copies_across_tasks(large):
    df = make_df(
        large,
        "name string, copies bigint",
        [("flood", 10_050), ("one", 1), ("none", 0)],
    )
    replicated_df = joins.replicate_rows(df, "copies")
    assert collect_sorted_tuples(replicated_df) == [
        *(("flood", i) for i in range(10_050)),
        ("one", 0),
    ]
    assert max_partition_share(replicated_df) < 0.15


@pytest.mark.parametrize(
    "aggregate, inclusive", [(F.sum, True), (F.sum, False), (F.max, False)]
)
def test_running_aggregate_matches_window_function(spark, aggregate, inclusive):
    df = spark.range(2000).selectExpr(
        "nullif(id % 3, 0) as key",
        "cast(hash(id) % 300 as bigint) as at",
        "hash(-id) % 50 as x",
    )
    window = Window.partitionBy("key").orderBy("at")
    window = window.rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    options = {
        "keys": ["key"],
        "position": F.col("at"),
        "inclusive": inclusive,
        "stretch": 7,
    }
    actual_df = timeline.with_running_aggregate(
        df, "total", aggregate, F.col("x"), **options
    )
    assert_same_rows(actual_df, df.withColumn("total", aggregate("x").over(window)))


def test_as_of_join_finds_effective_state_for_sparse_and_hot_keys(spark):
    def to_timestamp(step):
        return datetime(2024, 2, 1) + timedelta(minutes=10 * step)

    states = [
        ("busy", to_timestamp(step), step % 7 or None) for step in range(5, 200, 3)
    ]
    states += [
        ("quiet", to_timestamp(20), 1),
        ("quiet", to_timestamp(50), None),
        ("quiet", to_timestamp(90), 2),
    ]
    events = [
        (key, to_timestamp(step))
        for key in ("busy", "quiet", "stateless")
        for step in range(220)
    ]
    joined_df = timeline.as_of_join(
        make_df(spark, "key string, at timestamp_ntz", events * 3),
        make_df(spark, "key string, at timestamp_ntz, state int", states),
        "state",
        key="key",
        time="at",
    )
    expected = []
    for key, event_time in events:
        history = [
            state
            for state_key, valid_from, state in states
            if state_key == key and valid_from <= event_time
        ]
        if history and history[-1] is not None:
            expected.append((key, event_time, history[-1], 3))
    assert (
        collect_sorted_tuples(joined_df.groupBy("key", "at", "state").sum("copies"))
        == expected
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    nodes = random.Random(3).sample(range(1000), 400)
    chains = [nodes[:250], nodes[250:252]]
    star = nodes[252:]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:], strict=False)]
    edges += [(max(star), node) for node in star]
    components_df = find_connected_components(
        make_df(spark, "a int, b int", edges), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in [*chains, star]
        for node in sorted(component)[1:]
    ]
    assert collect_sorted_tuples(components_df) == sorted(expected)


def test_materialized_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).path.removeprefix("file:")
    files = scratch.materialized(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer(spark)
    first_df = checkpointer.save(spark.range(3))
    (first_file, *_), second_df = first_df.inputFiles(), checkpointer.save(
        first_df.filter("id > 0")
    )
    assert not Path(first_file.removeprefix("file:")).exists()
    assert collect_sorted_tuples(second_df) == [(1,), (2,)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_checkpoint_dir_is_required_on_a_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_publish_is_atomic_idempotent_and_preserves_sibling_paths(folder):
    def interrupted_write(staging_dir):
        staging_dir.write_note("half", "done")
        raise KeyboardInterrupt

    folder.create()
    folder.write_note("neighbour", "stays")
    with pytest.raises(KeyboardInterrupt):
        folder.publish("run", interrupted_write)
    for text in ("first", "second"):
        published = folder.publish(
            "run", lambda staging_dir, text=text: staging_dir.write_note("note", text)
        )
    assert published.names() == ["note"] and published.read_note("note") == "first"
    assert folder.names() == ["neighbour", "run"]
    assert not list(Path(folder.path).glob(".draft*"))
