"""Convert raw documents to token records: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels and the benchmark.
Every stage except the last returns rows of ``docs`` with their columns unchanged. Edge cases are handled as documented
by the operators in ``typetrail.llm``, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from typetrail.llm.corpus import read_corpus
from typetrail.llm.decontamination import decontaminate
from typetrail.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from typetrail.llm.mixing import assign_cyclic_weights, mix
from typetrail.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    TOXIC,
    encode_and_verify,
    train_toxicity_model,
)
from typetrail.llm.toxicity import drop_toxic
from typetrail.llm.workspace import stored, workspace
from typetrail.operators.skew import ensure_min_partitions
from typetrail.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are kept."""
    return drop_toxic(
        ensure_min_partitions(docs), train_toxicity_model(spark, sf_dir), TOXIC
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity on 5-word shingles, keeping the lowest ID in each cluster.

    Rows with no words or a null ID are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontaminate(
        ensure_min_partitions(docs), read_corpus(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, with one row per sampled copy. Null is treated as its own source."""
    return mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write one token record per row, then read the records back and list them.

    A null text is encoded as just the end-of-text token ID.
    """
    return encode_and_verify(docs, output)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_records", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing results as Parquet between stages.

    Token records are written to the new directory ``output``, or to the shared directory by default.
    """
    docs = read_corpus(spark, sf_dir)
    with workspace(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        _, final_stage = STAGES[-1]
        return stored(final_stage(spark, docs, sf_dir, output))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the token records")
    args = parser.parse_args()
    records_df = run(build_session(), args.corpus, args.output)
    records_df.selectExpr("count(*) AS records", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
