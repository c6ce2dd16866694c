"""Test every corpus query against edge-case and empty input tables."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.building import make_arrow_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    generate_text,
)
from typetrail.llm import queries

QUERIES = [
    queries.token_records,
    queries.benchmark_contamination,
    queries.document_languages,
    queries.language_model_scores,
    queries.source_mix,
    queries.exact_copies,
    queries.quality_scores,
    queries.near_copies,
    queries.repeated_passages,
    queries.toxicity_scores,
]
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA
    | dict.fromkeys(
        ["lang", "source", "held_out", "predicted", *CONFLICTING_COLUMNS], "string"
    ),
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int", "text": "string"},
    "benchmark": {"item_id": "bigint", "text": "string", "doc_id": "bigint"},
}
EDGE_CASE_TABLES = {
    "documents": [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": ["en", None][index % 2],
            "source": ["a", "", None][index % 3],
        }
        for index, (doc_id, text) in enumerate(
            [
                *EDGE_CASE_ROWS,
                (2**63 - 1, "x" * 10**5),
                (0, generate_text(Random(24), 999)),
            ]
        )
    ],
    "labels": [
        (-1, 1, 0, None),
        (-6, 0, 1, "x"),
        (-6, 0, 1, "x"),
        (0, None, None, None),
        (None, 1, 1, None),
    ],
    "benchmark": [(None, None, None), (1, "", 1), (1, "x" * 99, 1)],
}


@pytest.mark.parametrize(
    "tables", [EDGE_CASE_TABLES, dict.fromkeys(SCHEMAS, [])], ids=["odd", "empty"]
)
@pytest.mark.parametrize("query", QUERIES)
def test_returns_one_row_per_input_document(spark, tmp_path, query, tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables[name]), tmp_path / f"{name}.parquet"
        )
    result = query(spark, str(tmp_path)).toArrow()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        row["doc_id"] for row in tables["documents"]
    )
    columns_with_nulls = {
        name for name in result.column_names if result[name].null_count
    }
    assert columns_with_nulls <= {
        "doc_id",
        "source",
        "keep_id",
        "component_id",
        "fewest_edits",
    }
