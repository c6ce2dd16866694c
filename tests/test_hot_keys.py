"""Test that skew-handling operators match brute-force results and distribute work across tasks."""

import json
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.building import make_df, collect_rows, collect_column
from typetrail.operators.confusion import connected_components
from typetrail.operators.quantiles import percentile_rank, values_at_ranks
from typetrail.operators.running import (
    Cuts,
    max_before,
    sum_after,
    sum_before,
    with_totals,
)
from typetrail.operators.skew import (
    fits_broadcast,
    null_safe_join,
    skew_join,
    repeat_rows,
)
from typetrail.operators.skill import skill_adjusted_difficulty
from typetrail.session import overridden
from typetrail.sources.exports import read_table


def largest_task_share(df):
    partition_sizes = collect_column(
        df.groupBy(F.spark_partition_id()).count(), "count"
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("cut_count", [0, 1, 7, 150])
def test_running_totals_are_independent_of_split_points(spark, cut_count):
    rng = Random(cut_count)
    data = [
        (rng.choice("aaab"), rng.randrange(5), n, rng.choice(["x", "y", None]), n % 7)
        for n in range(200)
    ]
    df = make_df(
        spark,
        {
            "key": "string",
            "time": "bigint",
            "n": "bigint",
            "part": "string",
            "value": "bigint",
        },
        data,
    )
    split_points = (
        json.dumps(dict(zip(("key", "time", "n"), row)))
        for row in sorted(rng.sample(data, cut_count))
    )
    boundaries = Cuts(df.select("key", "time", "n").schema, tuple(split_points))
    value = F.col("value")
    totals = with_totals(
        df,
        boundaries,
        ["part"],
        before=sum_before(value),
        after=sum_after(value),
        most=max_before(value),
    )

    def compute_expected_totals(row):
        group = [other for other in data if (other[0], other[3]) == (row[0], row[3])]
        preceding = [other[4] for other in group if other[1:3] < row[1:3]]
        following = [other[4] for other in group if other[1:3] > row[1:3]]
        return row[2], sum(preceding), sum(following), max(preceding, default=None)

    assert sorted(collect_rows(totals, "n", "before", "after", "most")) == [
        compute_expected_totals(row) for row in data
    ]


def test_hot_key_is_split_even_with_identical_timestamps(spark, small_tasks):
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 999).cast("string")
    )
    df = spark.range(90_000).select(key.alias("key"), F.lit(0).alias("time"), "id")
    boundaries = Cuts.sample(df, "key", ["time", "id"])
    assert {json.loads(point)["key"] for point in boundaries.points} == {"hot"}
    assert (
        max(collect_column(df.groupBy("key", boundaries.chunk()).count(), "count"))
        < 90_000 / 8
    )
    assert boundaries.between(df.filter("id % 30 = 0")).points == ()
    assert boundaries.between(df.filter("id = 0")) == boundaries


def test_keys_that_fit_in_one_task_are_not_split(spark):
    assert (
        Cuts.sample(
            spark.range(1000).withColumn("key", F.lit("all")), "key", ["id"]
        ).points
        == ()
    )


@pytest.mark.parametrize("lot_size", [1, 4, 1000])
def test_skew_join_matches_inner_join(spark, lot_size):
    rng = Random(lot_size)
    values = [1, 1, 1, 2, 3, None]
    left, right = (
        [(rng.choice(keys), rng.choice(values)) for _ in range(40)]
        for keys in ("aaabc", "aaabd")
    )
    input_dfs = (
        make_df(spark, {"key": "string", name: "int"}, data)
        for name, data in (("l", left), ("r", right))
    )
    expected = Counter(
        (left_key, x, y)
        for left_key, x in left
        for right_key, y in right
        if left_key == right_key
    )
    assert (
        Counter(collect_rows(skew_join(*input_dfs, ["key"], lot_size), "key", "l", "r"))
        == expected
    )


def test_skew_join_distributes_hot_key_even_with_identical_rows(spark):
    left, right = (
        make_df(spark, {"key": "string", name: "int"}, [("hot", 1)] * 400)
        for name in "lr"
    )
    joined_df = skew_join(left, right, ["key"], lot_size=20)
    assert joined_df.count() == 160_000
    assert largest_task_share(joined_df) < 0.25


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    repeated_df = repeat_rows(
        make_df(
            spark, {"key": "string", "n": "bigint"}, [("hot", 10_001), ("cold", 1)]
        ),
        "n",
        lot_size=50,
    )
    assert Counter(collect_column(repeated_df, "key")) == {"hot": 10_001, "cold": 1}
    assert largest_task_share(repeated_df) < 0.25


def test_null_safe_join_with_aggregated_side_allows_aqe_skew_split(spark):
    df = spark.range(0, 200_000, 1, 8).select(
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("key"), "id"
    )
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with overridden(spark, spark_conf):
        joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"], "left")
        assert joined_df.toArrow()["count"].null_count == 0
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_fits_broadcast_checks_size_against_limit(spark):
    assert fits_broadcast(spark.range(10), max_bytes=100)
    assert not fits_broadcast(spark.range(20), max_bytes=100)


def test_skill_adjusted_difficulty_matches_with_and_without_broadcast(
    spark, awkward_dir
):
    attempts = read_table(spark, awkward_dir, "word_attempts")
    broadcast_df, shuffle_df = (
        skill_adjusted_difficulty(attempts, *limit_args) for limit_args in ((), (0,))
    )
    columns = ("word", "adjusted_error_rate")
    assert dict(collect_rows(shuffle_df, *columns)) == pytest.approx(
        dict(collect_rows(broadcast_df, *columns))
    )


def test_exact_percentiles(spark):
    rng = Random(3)
    spans = {"one": 1, "narrow": 5, "buckets": 300_000, None: 2**63 - 1}
    values = {
        key: sorted(rng.randrange(-span, span) for _ in range(min(span, 300)))
        for key, span in spans.items()
    }
    df = make_df(
        spark,
        {"key": "string", "value": "bigint"},
        [(key, value) for key in values for value in values[key]],
    )
    percentiles = (1, 7, 50, 99, 100)
    result = values_at_ranks(
        df.groupBy("key", "value").count(),
        ["key"],
        **{f"p{p}": percentile_rank(p) for p in percentiles},
    )
    assert set(collect_rows(result)) == {
        (key, *(v[(p * len(v) - 1) // 100] for p in percentiles))
        for key, v in values.items()
    }


def test_connected_components_on_long_chains_and_star_graph(spark):
    shuffled_nodes = Random(4).sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(201)),
        *pairwise(shuffled_nodes),
        *((2500, leaf) for leaf in range(2000, 2100)),
    ]
    oriented_edges = [(max(edge), min(edge)) for edge in edges]
    components = connected_components(
        make_df(spark, {"high": "int", "low": "int"}, oriented_edges)
    )
    nodes = {node for edge in edges for node in edge}
    assert sorted(collect_rows(components)) == sorted(
        (node, node // 1000 * 1000) for node in nodes if node % 1000
    )
