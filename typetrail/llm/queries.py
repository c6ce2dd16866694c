"""Named queries that each run one operator, with production parameters, on the full corpus in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typetrail.llm.corpus import assign_fold, read_corpus, text_or_empty
from typetrail.llm.decontamination import find_contamination
from typetrail.llm.exact_dedup import find_exact_duplicates
from typetrail.llm.jaccard_join import SimilarityConfig, near_duplicates
from typetrail.llm.language_id import fit_language_profiles, identify_languages
from typetrail.llm.language_model import score_texts
from typetrail.llm.mixing import assign_cyclic_weights, plan_mix
from typetrail.llm.quality import fit_quality_model, score_quality
from typetrail.llm.suffix_dedup import remove_duplicate_substrings
from typetrail.llm.token_records import read_token_records, write_token_records
from typetrail.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from typetrail.operators.skew import ensure_min_partitions
from typetrail.session import new_scratch_path

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
GOOD_QUALITY, TOXIC = 0.7, 0.3
CLASSIFIER_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
HELD_OUT_FOLD = 2


def held_out(folds: int = CLASSIFIER_FOLDS) -> Column:
    """Return a boolean column marking the documents held out from training for model evaluation."""
    return (assign_fold(folds) == HELD_OUT_FOLD).alias("held_out")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the labels table, excluding held-out documents."""
    return (
        read_corpus(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, excluding held-out documents."""
    return fit_toxicity_model(
        read_corpus(spark, data_dir), read_training_labels(spark, data_dir, "toxic")
    )


def encode_and_verify(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token records (to the shared scratch directory by default), then read back and summarize each record."""
    spark = docs.sparkSession
    path = path or new_scratch_path(spark)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_records(docs, path, tokenizer_path, END_ID, wordwise=True)
    records = read_token_records(spark, path, packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token records and return each document's offset, token count and checksum."""
    return encode_and_verify(read_corpus(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark passage, with the number of matched items and minimum edit distance."""
    docs = ensure_min_partitions(read_corpus(spark, data_dir))
    return find_contamination(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").alias("n_items"),
        F.array_min("matches.edits").alias("fewest_edits"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and the proportion of each detected language."""
    docs = ensure_min_partitions(read_corpus(spark, data_dir))
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id",
        held_out(),
        "lang_pred",
        "score",
        F.to_json("proportions").alias("proportions"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an interpolated trigram model and an add-one unigram baseline."""
    scores = score_texts(
        ensure_min_partitions(read_corpus(spark, data_dir)),
        ~held_out(LANGUAGE_MODEL_FOLDS),
    )
    columns = "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"
    return scores.select("doc_id", (~F.col("trained")).alias("held_out"), *columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    docs = read_corpus(spark, data_dir)
    plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )
    sampled_words = (F.col("size") * F.col("repeats")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "repeats"
    )


EXACT_COPIES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_characters,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_characters DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = read_corpus(spark, data_dir)
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(
        score_quality(ensure_min_partitions(docs), model), GOOD_QUALITY
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, linking 4-word shingle sets with Jaccard >= 0.85."""
    return near_duplicates(
        ensure_min_partitions(read_corpus(spark, data_dir)),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and return per-document removal counts and a digest of the rest."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(
        ensure_min_partitions(read_corpus(spark, data_dir)), min_length=200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = ensure_min_partitions(read_corpus(spark, data_dir))
    return _select_predictions(
        score_toxicity(docs, train_toxicity_model(spark, data_dir)), TOXIC
    )


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    return scored_docs.select(
        "doc_id",
        held_out(),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
