from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.building import make_df, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_lowercase_words,
)
from typetrail.llm import jaccard_join, queries
from typetrail.llm.components import find_connected_components
from typetrail.llm.corpus import read_corpus
from typetrail.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from typetrail.llm.workspace import stored


def brute_force_near_duplicates(rows, similarity):
    def get_shingles(words):
        width = min(similarity.shingle_words, len(words))
        return {
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
            if words
        }

    shingle_sets = [get_shingles(split_lowercase_words(text)) for _, text in rows]
    threshold = Fraction(str(similarity.threshold))
    link_counts = Counter()
    components = defaultdict(set)
    for a, b in combinations(
        (i for i, (doc_id, _) in enumerate(rows) if doc_id is not None), 2
    ):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update([a, b])
            merged = (
                {rows[a][0], rows[b][0]}
                | components[rows[a][0]]
                | components[rows[b][0]]
            )
            components.update(dict.fromkeys(merged, merged))
    return Counter(
        (
            doc_id,
            len(shingle_sets[i]),
            min(components[doc_id], default=doc_id),
            link_counts[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    )


def generate_near_duplicate_clusters(seed):
    """Generate edited copies of a few texts, all with a common prefix. One cluster holds a third of the rows."""
    rng = Random(seed)
    originals = [generate_text(rng, rng.randrange(1, 70)).split() for _ in range(25)]
    base_texts = rng.choices(originals, k=160) + [generate_text(rng, 80).split()] * 80
    texts = [
        " ".join(apply_random_edits(rng, words, rng.randrange(4), ["x", "X", "y"]))
        for words in base_texts
    ]
    return list(
        zip(
            rng.sample(range(1000), len(texts)),
            (f"all rights are reserved {text}" for text in texts),
        )
    )


@pytest.mark.parametrize(
    ("similarity", "tile_sets"),
    [
        (SimilarityConfig(), 256),
        (SimilarityConfig(4, 0.85), 9),
        (SimilarityConfig(1, 0.6, orders=5), 20),
    ],
)
def test_components_and_links_match_brute_force(spark, similarity, tile_sets):
    rows = [
        *generate_near_duplicate_clusters(11),
        *EDGE_CASE_ROWS,
        (-8, "ONE\nid"),
        (-9, "a row without an id"),
    ]
    result = near_duplicates(
        with_conflicting_columns(documents(spark, rows)),
        similarity,
        tile_sets,
        block_bytes=9000,
    )
    assert Counter(collect_rows(result)) == brute_force_near_duplicates(
        rows, similarity
    )


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(1, 0.6)])
def test_disabling_link_counts_preserves_components(spark, similarity):
    rows = generate_near_duplicate_clusters(15)
    rows += [
        *((doc_id, text) for (doc_id, _), (_, text) in zip(rows[-9:], rows[:9])),
        *EDGE_CASE_ROWS,
    ]
    result = near_duplicates(
        documents(spark, rows), similarity, tile_sets=4, count_links=False
    )
    assert Counter(collect_rows(result)) == Counter(
        row[:3] for row in brute_force_near_duplicates(rows, similarity).elements()
    )


def test_counts_links_once_within_between_and_outside_cliques(spark):
    rng = Random(26)
    original = generate_text(rng, 120).split()
    variants = [original, apply_random_edits(rng, original, 4, "xy")]
    texts = [
        " ".join(apply_random_edits(rng, rng.choice(variants), rng.randrange(4), "xy"))
        for _ in range(240)
    ]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1])]
    assert Counter(
        collect_rows(near_duplicates(documents(spark, rows), tile_sets=6))
    ) == brute_force_near_duplicates(rows, SimilarityConfig())


@pytest.mark.parametrize(
    ("count_links", "expected"), [(True, (148, 0, 899)), (False, (148, 0))]
)
def test_large_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, count_links, expected
):
    original_link_tile = jaccard_join._link_tile
    sets_processed = spark.sparkContext.accumulator(0)

    def link_tile_spy(similarity, key, sets):
        sets_processed.add(len(sets))
        return original_link_tile(similarity, key, sets)

    monkeypatch.setattr(jaccard_join, "_link_tile", link_tile_spy)
    body = generate_text(Random(16), 150)
    texts = [f"first{i % 30} {body} last{i // 30}" for i in range(900)]
    result = near_duplicates(
        documents(spark, texts), tile_sets=10, count_links=count_links
    )
    assert sorted(collect_rows(result)) == [
        (doc_id, *expected) for doc_id in range(len(texts))
    ]
    assert sets_processed.value <= 10 * len(texts)


def test_templated_documents_link_directly_or_via_blank_template(spark):
    rng, texts = Random(22), []
    for num_extra_words, include_blank in ((2, False), (20, False), (20, True)):
        template = generate_text(rng, 104)
        texts += [
            f"{template} own{len(texts) + i} {generate_text(rng, num_extra_words - 1)}"
            for i in range(30)
        ]
        texts += [template] * include_blank
    expected = brute_force_near_duplicates(list(enumerate(texts)), SimilarityConfig())
    assert Counter(collect_rows(near_duplicates(documents(spark, texts)))) == expected
    assert Counter(n_links for *_, n_links in expected) == {29: 30, 0: 30, 1: 30, 30: 1}


def test_query_matches_brute_force(spark, sample_dir):
    rows = collect_rows(read_corpus(spark, sample_dir), "doc_id", "text")
    assert Counter(
        collect_rows(queries.near_copies(spark, sample_dir))
    ) == brute_force_near_duplicates(rows, SimilarityConfig(4, 0.85))


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{i}" for i in range(size))
        for letter, size in zip("aabb", (100, 85, 100, 84))
    ]
    result = near_duplicates(documents(spark, texts), SimilarityConfig(1, 0.85))
    assert sorted(collect_rows(result, "doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    long_text = generate_text(Random(12), 150_000)
    other_text = generate_text(Random(13), 150_000)
    rows = [
        (3, long_text),
        (2, f"{long_text} more"),
        (4, f"{long_text[:100_000]} {other_text}"),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert (
        deduplicated_df.dtypes == docs.dtypes
        and deduplicated_df.exceptAll(docs).isEmpty()
    )
    assert Counter(
        doc_id for (doc_id,) in collect_rows(deduplicated_df, "doc_id")
    ) == Counter([2, 4, *range(-7, 0), None, None])


def test_merges_components_across_tasks(spark):
    nodes = Random(14).sample(range(100), 60)
    chains = nodes[:40], nodes[40:]
    links_df = make_df(
        spark,
        {"high": "bigint", "low": "bigint"},
        [link for chain in chains for link in zip(chain, chain[1:])],
    )
    components_df = find_connected_components(
        stored(links_df.repartition(6)), stored, links_per_task=8
    )
    assert sorted(collect_rows(components_df)) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_input_and_blank_documents(spark, rows):
    assert sorted(collect_rows(near_duplicates(documents(spark, rows)))) == [
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    ]
