"""Find groups of catalog words that players type in place of one another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typetrail.operators.skew import null_safe_join
from typetrail.session import checkpoint


def find_confusion_groups(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each confused word with its connected component's minimum word and size, and its degree (``partners``)."""
    attempted = F.col("attempted_word")
    intended = F.col("intended_word")
    pairs = attempts.filter(~F.col("was_correct") & (attempted != intended))
    for word_col in (attempted, intended):
        pairs = pairs.join(catalog, word_col == F.col("word"), "semi")
    undirected = pairs.select(
        F.greatest(attempted, intended).alias("high"),
        F.least(attempted, intended).alias("low"),
    )
    edges = checkpoint(undirected.distinct())

    endpoints = edges.select(F.explode(F.array("high", "low")).alias("word"))
    degrees = endpoints.groupBy("word").agg(F.count("*").alias("partners"))
    components = connected_components(edges).toDF("word", "group_word")
    members = degrees.join(components, "word", "left").withColumn(
        "group_word", F.coalesce("group_word", "word")
    )
    group_sizes = components.groupBy("group_word").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return null_safe_join(members, group_sizes, ["group_word"]).select(
        "word", "group_word", "group_size", "partners"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce distinct ``(high, low)`` edges to a star forest that links each node to its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a path graph converges in O(log n) iterations.
    """
    while not _is_star_forest(edges):
        # Large-star: reconnect each node's larger neighbours to the minimum of the node and its neighbours.
        min_neighbours = (
            edges.groupBy("high")
            .agg(F.min("low").alias("least"))
            .withColumnRenamed("high", "low")
        )
        edges = null_safe_join(edges, min_neighbours, ["low"], "left").select(
            "high", F.coalesce("least", "low").alias("low")
        )
        # Small-star: connect each node and its smaller neighbours to the minimum of those neighbours.
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
        new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = null_safe_join(edges, min_neighbours, ["high"]).select(
            new_high.alias("high"), F.col("least").alias("low")
        )
        edges = checkpoint(edges.distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.some(F.col("side") == 0).alias("has_lesser"), F.count("*").alias("links")
    )
    return nodes.filter("has_lesser AND links > 1").isEmpty()
