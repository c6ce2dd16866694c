"""Source mixing to target weights, using capped water-filling and seeded resampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from typetrail.llm.corpus import WORD_PATTERN, text_or_empty
from typetrail.llm.workspace import stored, workspace
from typetrail.operators.running import Cuts, sum_before, with_totals
from typetrail.operators.skew import null_safe_join

# Each source is split into 2**SAMPLE_BUCKET_BITS buckets by sampling hash, so only one bucket needs to be sorted.
SAMPLE_BUCKET_BITS = 10


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` to each distinct ``source`` round-robin, in code point order with nulls last."""
    sources = stored(docs.select("source").distinct()).withColumns(
        {"all": F.lit(0), "is_null": F.isnull("source")}
    )
    ranked_sources = with_totals(
        sources,
        Cuts.sample(sources, "all", ["is_null", "source"]),
        place=sum_before(F.lit(1)),
    )
    weight = F.get(F.lit(list(cycle)), (F.col("place") % len(cycle)).cast("int"))
    return ranked_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``repeats`` for each row.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources by ``weight``, capping
    each at ``max_epochs`` times its own size. Every document is included once per full epoch of its source. The final
    partial epoch samples whole documents in a seeded order, so a source misses its target by at most half a document.

    A null source is its own group, and sources without a positive weight get no allocation. A null text has size 0 and
    is repeated like any other, unless its entire source has no words. Rows with a null id are processed normally.
    Duplicate rows all count and are selected or dropped together. Empty input gives an empty result, and other columns
    are ignored.
    """
    doc_sizes = stored(_compute_doc_sizes(docs, seed))
    docs_with_plan = null_safe_join(
        doc_sizes, _plan_sources(doc_sizes, weights, budget, max_epochs), ["source"]
    )
    return docs_with_plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        _repeat_count().alias("repeats"),
    )


def mix(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``plan_mix`` repeat count, preserving all columns.

    The texts are only joined to a plan with one row per source, so they are not shuffled if Spark can broadcast it.
    """
    with workspace(docs.sparkSession) as store:
        plan = _plan_sources(
            store(_compute_doc_sizes(docs, seed)), weights, budget, max_epochs
        )
    docs_with_plan = null_safe_join(
        docs.select("source", _sampling_hash(seed), F.struct("*").alias("row")),
        plan,
        ["source"],
    )
    return docs_with_plan.select(
        "row", F.explode(F.array_repeat(F.lit(0), _repeat_count().cast("int")))
    ).select("row.*")


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column, allocated by capped water-filling from ``source_size`` and ``weight``.

    Each iteration clamps the sources that have reached their cap and splits the remaining budget among the others by
    weight. The water level never decreases, so the loop ends once no additional source is capped.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = weight * level < cap
        total_size, capped_size, uncapped_weight, n_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_uncapped, 0).otherwise(F.col("source_size"))),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight or n_uncapped == prev_n_uncapped:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(
            level, (budget * total_size - max_epochs * capped_size) / uncapped_weight
        )
        prev_n_uncapped = n_uncapped


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return docs.select(
        "doc_id", "source", _sampling_hash(seed), word_count.alias("size")
    )


def _repeat_count() -> Column:
    return F.col("epochs") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)


def _plan_sources(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Return each source's ``target``, full ``epochs`` and ``last_draw``, the hash cutoff for its partial epoch."""
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    source_weights = weights.groupBy("source").agg(F.max(weight).alias("weight"))
    doc_sizes = doc_sizes.withColumn(
        "lot", F.shiftright("draw", 64 - SAMPLE_BUCKET_BITS)
    )
    with workspace(doc_sizes.sparkSession) as store:
        bucket_sizes = store(
            doc_sizes.groupBy("source", "lot").agg(F.sum("size").alias("size"))
        )
        source_sizes = bucket_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources = store(
            null_safe_join(source_sizes, source_weights, ["source"], "left").fillna(
                {"weight": 0.0}
            )
        )
        epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        targets = water_fill(sources, budget, max_epochs).withColumn("epochs", epochs)

        # Find the bucket where each source's partial epoch ends, then the cutoff document within that bucket.
        remaining_size = (
            F.col("target") - F.col("epochs") * F.col("source_size") - F.col("before")
        )
        cutoff_buckets = null_safe_join(
            _with_preceding_size(bucket_sizes, "lot"), targets, ["source"]
        ).withColumn("missing", remaining_size)
        cutoff_buckets = cutoff_buckets.filter(
            "missing > 0 AND missing <= size"
        ).select("source", "lot", "missing")
        candidates = null_safe_join(
            doc_sizes, cutoff_buckets, ["source", "lot"]
        ).groupBy("source", "missing", "draw")
        candidates = _with_preceding_size(
            candidates.agg(F.sum("size").alias("size")), "draw"
        )
        max_selected_hash = F.max(
            F.when(
                F.col("before") + F.col("size") / 2 < F.col("missing"), F.col("draw")
            )
        )
        fallback_cutoff = F.try_subtract(F.min("draw"), F.lit(1))
        cutoffs = candidates.groupBy("source").agg(
            F.coalesce(max_selected_hash, fallback_cutoff).alias("last_draw")
        )
        return stored(null_safe_join(targets, cutoffs, ["source"], "left"))


def _with_preceding_size(df: DataFrame, order_col: str) -> DataFrame:
    return df.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy("source").orderBy(order_col))
        - F.col("size"),
    )
