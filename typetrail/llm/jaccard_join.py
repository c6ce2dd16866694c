"""An exact similarity self-join on word shingles, with prefix filtering under multiple global orderings.

Two sets with a Jaccard similarity of at least t share one of the first ``size - ceil(t * size) + 1`` tokens of each,
under any token ordering. The first ordering is by ascending corpus frequency and generates the candidate pairs. The
others are independent permutations. A pair is verified only if it shares a prefix token under every ordering.
See Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013).

Pairs are never materialized as rows. Equal-sized sets that differ only in shingles unique to one document form an
*equivalence class*, which covers exact copies and filled-in templates. Classes are grouped, hashed into buckets (the
``side`` column) and compared in *tiles*: bucket pairs of bounded size that emit only a spanning forest and link counts.
In a large group, comparisons within a *cluster* (the ``circle`` column) are skipped: its sets are already known to form
a clique or, when only components are needed, to be connected.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from typetrail.llm.arrays import (
    lengths_to_offsets,
    hash_ngrams,
    offsets_to_parent_indices,
    find_run_offsets,
    permute_hashes,
    segment_sums,
)
from typetrail.llm.components import find_connected_components, find_local_components
from typetrail.llm.word_blocks import (
    BLOCK_BYTES,
    WordBlock,
    count_across_blocks,
    map_with_counts,
    build_word_blocks,
)
from typetrail.llm.workspace import Store, stored, choose_group_size, workspace
from typetrail.operators.skew import null_safe_join
from typetrail.session import shuffle_parallelism

# Approximate maximum number of sets per bucket. A bucket holds fewer if they are larger than _SHINGLES_PER_SET.
TILE_SETS = 256
_SHINGLES_PER_SET = 2048
# A group with more buckets than this is large enough to justify a clustering pre-pass.
_FEW_SIDES = 8
_WORDS_AT_ONCE = 2**20
_PROFILE = """
    doc_id bigint, n_shingles bigint, digest binary, links_in_class boolean, prefix array<bigint>, shared array<bigint>
"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose ``shingle_words``-gram sets have a Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self):
        if self.shingle_words < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A similarity needs a word per shingle, an order and a threshold above 0 and up to 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def least_overlap(self, union_size: np.ndarray) -> np.ndarray:
        """Return ``ceil(threshold * union_size)``, using integers so that pairs exactly at the threshold match."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return -(-union_size * numerator // denominator)

    def shared_prefix(self, size: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return the number of shared shingles in a set's prefix. Shingles unique to one document always sort first."""
        return n_shared - self.least_overlap(size) + 1


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_sets: int = TILE_SETS,
    block_bytes: int = BLOCK_BYTES,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``n_links`` for each row.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are identified by 64-bit hashes. A text with
    too few words is a single shingle. A null or blank text has no shingles and no links. Rows with the same id each
    count as a link and share a component. A row with a null id has no links and a null component. Empty input gives
    empty output, and other columns are ignored.

    A large cluster of nearly identical documents takes linear work. With ``count_links=False``, ``n_links`` is omitted
    and the work is also linear for any densely linked cluster. The connected components are the same either way.
    """
    with workspace(docs.sparkSession) as store:
        blocks = store(
            build_word_blocks(
                docs.select(F.col("doc_id").cast("long"), "text"), block_bytes
            )
        )
        frequencies = store(
            count_across_blocks(blocks, partial(_count_shingles, similarity))
        )
        profiles = store(
            map_with_counts(
                blocks,
                [frequencies],
                partial(_build_prefix_profiles, similarity),
                _PROFILE,
            )
        )

        candidates = profiles.filter("digest IS NOT NULL")
        classes = store(
            candidates.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        representatives = candidates.join(classes, ["doc_id", "digest"])
        class_links = _link_representatives(
            representatives, similarity, tile_sets, count_links, store
        )

        degrees = class_links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
        class_stats = classes.withColumnRenamed("doc_id", "low").join(
            degrees, "digest", "left"
        )
        n_links = F.zeroifnull("n_links") + F.when(
            F.col("links_in_class"), F.col("copies") - 1
        ).otherwise(0)
        members = null_safe_join(candidates, class_stats, ["digest"]).withColumn(
            "n_links", n_links
        )
        singletons = profiles.filter("digest IS NULL").select(
            "doc_id", "n_shingles", F.lit(0), "doc_id"
        )
        rows = store(
            members.select("doc_id", "n_shingles", "n_links", "low").union(singletons)
        )

        # A class is connected if its members link to each other, or all link to some other document.
        links = class_links.select("high", "low").union(
            rows.filter("n_links > 0").select("doc_id", "low")
        )
        roots = find_connected_components(
            store(links.filter("high != low")), store
        ).toDF("doc_id", "root")
        joined = null_safe_join(rows, roots, ["doc_id"], "left").withColumn(
            "component_id", F.coalesce("root", "doc_id")
        )
        result = joined.select("doc_id", "n_shingles", "component_id", "n_links")
        return stored(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum id per ``near_duplicates`` component, plus all null-id rows, unchanged."""
    components = near_duplicates(docs, similarity, count_links=False)
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    rows = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    )
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "anti")
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _build_shingle_sets(
    similarity: SimilarityConfig, block: WordBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles, each document's set as indices into them, and the offsets of the sets."""
    *_, hashes = hash_ngrams(block.words, block.bounds, similarity.shingle_words)
    doc_indices = offsets_to_parent_indices(block.bounds)
    first_shingle_ends = (
        np.minimum(block.bounds[:-1] + similarity.shingle_words, block.bounds[1:]) - 1
    )
    is_complete = np.arange(len(hashes)) >= first_shingle_ends[doc_indices]
    vocabulary, shingle_indices = np.unique(hashes[is_complete], return_inverse=True)
    pairs = np.sort(doc_indices[is_complete] << 32 | shingle_indices)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return (
        vocabulary,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(block.bounds)) << 32),
    )


def _count_shingles(
    similarity: SimilarityConfig, block: WordBlock
) -> tuple[np.ndarray, np.ndarray]:
    vocabulary, shingle_indices, _ = _build_shingle_sets(similarity, block)
    return vocabulary, np.bincount(shingle_indices)


def _build_prefix_profiles(
    similarity: SimilarityConfig, block: WordBlock, counts: list[np.ndarray]
) -> pa.Table:
    """Return each document's shingle count, plus the fields the join needs if its prefix contains a shared shingle."""
    vocabulary, shingle_indices, offsets = _build_shingle_sets(similarity, block)
    frequency = counts[0][shingle_indices]
    sizes = np.diff(offsets)
    doc_ids = block.rows.field("doc_id")
    n_shared = segment_sums(frequency > 1, offsets, np.int64)
    prefix_len = similarity.shared_prefix(sizes, n_shared)
    digests, prefixes, shared = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero(
        (prefix_len > 0) & (sizes > 0) & np.asarray(doc_ids.is_valid())
    ):
        doc_slice = slice(offsets[row], offsets[row + 1])
        shingles = vocabulary[shingle_indices[doc_slice]].view(np.int64)
        rarest_first = np.argsort(frequency[doc_slice], kind="stable")
        shared[row] = shingles[rarest_first[frequency[doc_slice][rarest_first] > 1]]
        digests[row], prefixes[row] = (
            xxh3_128_digest(shared[row], seed=len(shingles)),
            shared[row][: prefix_len[row]],
        )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "links_in_class": n_shared
            >= similarity.least_overlap(2 * sizes - n_shared),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _link_representatives(
    representatives: DataFrame,
    similarity: SimilarityConfig,
    tile_sets: int,
    count_links: bool,
    store: Store,
) -> DataFrame:
    """Link class representatives with ``_link_tile``, covering all links or enough to determine the components."""
    members = _members(representatives, store)
    capacity = (
        choose_group_size(members.sparkSession, members.count(), tile_sets)
        * _SHINGLES_PER_SET
    )
    bucketed = _assign_buckets(
        members.withColumns(
            {"circle": F.lit(None).cast("long"), "settled": F.lit(False)}
        ),
        capacity,
    )
    skewed = bucketed.filter(F.col("last") >= _FEW_SIDES)
    if skewed.isEmpty():
        return store(_link_bucket_pairs(representatives, bucketed, similarity))

    find_clusters = _find_cliques if count_links else _cluster_adjacent_buckets
    clusters = store(find_clusters(representatives, store(skewed), similarity, store))
    bucketed = _assign_buckets(store(_with_clusters(members, clusters)), capacity)
    return clusters.drop("circle").unionByName(
        store(_link_bucket_pairs(representatives, bucketed, similarity))
    )


def _members(representatives: DataFrame, store: Store) -> DataFrame:
    """Return one row per set and group. Sets that share a prefix token under the first ordering share a group.

    Near duplicates share most of their prefix, so one group per token would replicate each set many times. Tokens are
    instead grouped by ``leader``, the minimum id of the documents whose prefix contains them.
    """
    postings = representatives.select(
        "doc_id", "digest", "n_shingles", F.explode("prefix").alias("token")
    )
    leaders = postings.groupBy("token").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("sets")
    )
    memberships = store(
        null_safe_join(postings, leaders.filter("sets > 1"), ["token"])
        .groupBy("doc_id", "digest", "n_shingles")
        .agg(F.collect_set("leader").alias("leaders"))
    )
    weight = F.greatest("n_shingles", F.lit(_SHINGLES_PER_SET))
    return memberships.select(
        "doc_id", "digest", weight.alias("room"), F.explode("leaders").alias("leader")
    )


def _find_cliques(
    representatives: DataFrame,
    crowded: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Find clusters in which every pair of sets is linked, and count those links.

    Jaccard distance is a metric, so all sets within half the maximum distance of a centroid form a clique. Each set is
    tested against the centroid of its largest group: the shingles found in a majority of the sets in that group's first
    bucket. The choice of centroid does not affect correctness.
    """
    sample = representatives.join(
        crowded.filter("side = 0").select("digest", "leader"), "digest"
    )
    token_counts = (
        sample.select("leader", F.explode("shared").alias("token"))
        .groupBy("leader", "token")
        .count()
    )
    sample_sizes = sample.groupBy("leader").agg(F.count("*").alias("voters"))
    majority_tokens = null_safe_join(token_counts, sample_sizes, ["leader"]).filter(
        2 * F.col("count") > F.col("voters")
    )
    centroids = store(
        majority_tokens.groupBy("leader")
        .agg(F.collect_list("token"))
        .toDF("circle", "centre")
    )

    largest_groups = crowded.groupBy("digest").agg(
        F.max(F.struct("last", "leader"))["leader"].alias("circle")
    )
    overlap = F.size(F.array_intersect("shared", "centre")).cast("long")
    threshold = (1 + similarity.ratio) / 2
    size_sum = F.col("n_shingles") + F.size("centre")
    within_radius = (
        overlap * (threshold.numerator + threshold.denominator)
        >= size_sum * threshold.numerator
    )
    members = null_safe_join(
        representatives.join(largest_groups, "digest"), centroids, ["circle"]
    ).filter(within_radius)
    members = store(
        members.select(
            "digest", F.col("doc_id").alias("high"), "copies", "circle"
        ).distinct()
    )
    totals = members.groupBy("circle").agg(
        F.min("high").alias("low"), F.sum("copies").alias("rows")
    )
    n_links = (F.col("rows") - F.col("copies")).alias("n_links")
    return null_safe_join(members, totals, ["circle"]).select(
        "digest", "high", "low", n_links, "circle"
    )


def _cluster_adjacent_buckets(
    representatives: DataFrame,
    crowded: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Link sets in the same or adjacent buckets, and use the resulting connected components as clusters."""
    adjacent_range = {
        "first": F.greatest("first", F.col("side") - 1),
        "last": F.least("last", F.col("side") + 1),
    }
    links = store(
        _link_bucket_pairs(
            representatives, crowded.withColumns(adjacent_range), similarity
        )
    )
    roots = find_connected_components(links.filter("high != low"), store).toDF(
        "high", "circle"
    )
    return null_safe_join(links, roots, ["high"], "left").withColumn(
        "circle", F.coalesce("circle", "high")
    )


def _with_clusters(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add ``circle`` (the member's cluster id, if any) and ``settled`` (whether that is its group's largest cluster)."""
    labelled = members.join(
        clusters.select("digest", "circle").distinct(), "digest", "left"
    )
    cluster_sizes = (
        labelled.filter("circle IS NOT NULL").groupBy("leader", "circle").count()
    )
    largest = cluster_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "circle"))["circle"].alias("largest")
    )
    in_largest = F.coalesce(F.col("circle") == F.col("largest"), F.lit(False))
    return (
        null_safe_join(labelled, largest, ["leader"], "left")
        .withColumn("settled", in_largest)
        .drop("largest")
    )


def _assign_buckets(members: DataFrame, bucket_capacity: int) -> DataFrame:
    """Hash each member to a bucket in its group (``side``) and add the bucket range to compare (``first``, ``last``).

    Members of the group's main (largest) cluster, flagged ``settled``, need not be compared with each other, so they
    get separate buckets, numbered after the rest.
    """

    def n_buckets(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("room")).otherwise(0)) / bucket_capacity
        )

    in_main = F.col("settled")
    n_rest = F.col("n_open")
    n_main = F.col("n_settled")
    row_hash = F.xxhash64("digest")
    groups = members.groupBy("leader").agg(
        n_buckets(~in_main).alias("n_open"), n_buckets(in_main).alias("n_settled")
    )
    return null_safe_join(members, groups.filter(n_rest > 0), ["leader"]).withColumns(
        {
            "side": F.when(in_main, n_rest + F.pmod(row_hash, n_main)).otherwise(
                F.pmod(row_hash, n_rest)
            ),
            "first": F.lit(0),
            "last": F.when(in_main, n_rest).otherwise(n_rest + n_main) - 1,
        }
    )


def _link_bucket_pairs(
    representatives: DataFrame, bucketed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each set to one tile per bucket it is compared with, then find the links in each tile."""
    assignment = F.struct("leader", "side", "first", "last")
    assignments = bucketed.groupBy("doc_id", "digest", "circle").agg(
        F.collect_list(assignment).alias("seats")
    )
    sets = representatives.select("doc_id", "digest", "n_shingles", "copies", "shared")
    sets = sets.join(assignments, ["doc_id", "digest"]).dropDuplicates(
        ["doc_id", "digest"]
    )
    replicated = (
        sets.select("*", F.col("seats.leader").alias("leaders"), F.inline("seats"))
        .withColumn("other", F.explode(F.sequence("first", "last")))
        .withColumns(
            {
                "low_side": F.least("side", "other"),
                "high_side": F.greatest("side", "other"),
            }
        )
        .drop("seats", "first", "last", "other")
    )
    # Use a fixed partition count, because a tile's size in bytes is a poor estimate of its compute cost.
    tile_keys = "leader", "low_side", "high_side"
    tiles = replicated.repartition(
        shuffle_parallelism(replicated.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    schema = "digest binary, high bigint, low bigint, n_links bigint"
    return tiles.applyInArrow(
        lambda key, table: _link_tile(similarity, key, table), schema
    )


def _link_tile(
    similarity: SimilarityConfig, key: tuple[pa.Scalar, ...], sets: pa.Table
) -> pa.Table:
    """Return each linked set with its component's minimum document id and its link count, both local to the tile."""
    leader, low_bucket, high_bucket = (part.as_py() for part in key)
    sets = sets.sort_by("doc_id")
    doc_ids, sizes, copies, buckets = (
        sets[name].to_numpy() for name in ("doc_id", "n_shingles", "copies", "side")
    )
    shingles, offsets = _flatten_with_offsets(sets["shared"])
    set_ids = offsets_to_parent_indices(offsets)
    n_shared = np.diff(offsets)

    pair_mask = (
        ~np.tri(len(sets), dtype=bool)
        if low_bucket == high_bucket
        else buckets[:, None] < buckets
    )
    cluster_ids = (
        sets["circle"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    pair_mask &= (cluster_ids[:, None] != cluster_ids) | (cluster_ids < 0)
    size_mask = n_shared[:, None] >= similarity.least_overlap(sizes)
    pairs = np.array(np.nonzero(pair_mask & size_mask & size_mask.T))

    # Two sets may share several leaders. Count their link only under the smallest to avoid double counting.
    leaders, leader_offsets = _flatten_with_offsets(sets["leaders"])
    is_lower = leaders < leader
    pairs = pairs[
        :,
        _count_shared_tokens(
            offsets_to_parent_indices(leader_offsets)[is_lower],
            leaders[is_lower],
            pairs,
        )
        == 0,
    ]

    in_prefix = (
        np.arange(len(shingles))
        < (offsets[:-1] + similarity.shared_prefix(sizes, n_shared))[set_ids]
    )
    for order in range(similarity.orders):
        if pairs.size:
            sorted_shingles = (
                shingles[np.lexsort([_rank_shingles(shingles, order), set_ids])]
                if order
                else shingles
            )
            pairs = pairs[
                :,
                _count_shared_tokens(
                    set_ids[in_prefix], sorted_shingles[in_prefix], pairs
                )
                > 0,
            ]

    overlap = _count_shared_tokens(set_ids, shingles, pairs)
    left, right = pairs[
        :, overlap >= similarity.least_overlap(sizes[pairs].sum(axis=0) - overlap)
    ]
    n_links = np.zeros(len(sets), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    roots = doc_ids[find_local_components(len(sets), left, right)]
    return pa.table(
        {"digest": sets["digest"], "high": doc_ids, "low": roots, "n_links": n_links}
    ).filter(n_links > 0)


def _rank_shingles(shingles: np.ndarray, order: int) -> np.ndarray:
    return permute_hashes(permute_hashes(shingles.view(np.uint64), order), order)


def _flatten_with_offsets(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _count_shared_tokens(
    set_ids: np.ndarray, tokens: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of token sets using bitsets."""
    counts = np.zeros(pairs.shape[1], np.int64)
    in_pairs = np.isin(set_ids, pairs)
    if not in_pairs.any():
        return counts
    _, token_indices, token_counts = np.unique(
        tokens[in_pairs], return_inverse=True, return_counts=True
    )
    is_shared = token_counts[token_indices] > 1
    set_ids = set_ids[in_pairs][is_shared]
    columns = (np.cumsum(token_counts > 1) - 1)[token_indices[is_shared]]
    bits = np.zeros((pairs.max() + 1, columns.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bits.ravel(),
        set_ids * bits.shape[1] + columns // 64,
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )
    batch_size = _WORDS_AT_ONCE // bits.shape[1] + 1
    for start in range(0, len(counts), batch_size):
        left, right = pairs[:, start : start + batch_size]
        counts[start : start + batch_size] = np.bitwise_count(
            bits[left] & bits[right]
        ).sum(axis=1)
    return counts
