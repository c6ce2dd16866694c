import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.building import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.test_plans import get_executed_plan
from typetrail.llm import queries
from typetrail.llm.exact_dedup import find_exact_duplicates, flag_duplicate_candidates


def brute_force_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        ].append((doc_id, text or ""))
    for digest, members in groups.items():
        keep_id, _ = min(
            members,
            key=lambda member: (-len(member[1]), member[0] is None, member[0] or 0),
        )
        yield from (
            (doc_id, keep_id, len(members), doc_id == keep_id, digest)
            for doc_id, _ in members
        )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert sorted(collect_rows(queries.exact_copies(spark, sample_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize("max_filter_words", [1, 2**22])
def test_handles_edge_cases_and_varied_group_sizes(spark, max_filter_words):
    rng = Random(1)
    texts = [
        rng.choice([" ", "\n", "\t\t", ""]).join(["text", str(int(1.02 ** (i % 400)))])
        for i in range(700)
    ]
    rows = [
        *enumerate([*texts, "ab " * 10**6, "a b" * 10**6, "Text1", "text 1"]),
        *EDGE_CASE_ROWS,
    ]
    result = find_exact_duplicates(
        with_conflicting_columns(documents(spark, rows)), max_filter_words
    )
    assert Counter(collect_rows(result)) == Counter(brute_force_exact_duplicates(rows))


def test_candidate_filter_flags_all_duplicates_with_few_false_positives(spark):
    digests_df = spark.range(6000).select(
        "id", F.unhex(F.md5((F.col("id") % 5700).cast("string"))).alias("digest")
    )
    candidate_ids = {
        row_id
        for (row_id,) in collect_rows(
            flag_duplicate_candidates(digests_df, 2**22).where("suspect"), "id"
        )
    }
    assert candidate_ids >= {*range(300), *range(5700, 6000)}
    assert len(candidate_ids) < 600 + 0.15 * 5400


def test_plan_has_no_python_operators(spark):
    assert not re.search(
        "Python|Pandas|Arrow|RDD",
        get_executed_plan(find_exact_duplicates(documents(spark, ["a", "a", "b"]))),
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
