"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes a session, the output of the previous stage, and the corpus directory, which also
contains ``labels`` and ``benchmark``. All stages but the last return the ``documents`` schema.
Extra input columns are dropped, null text is treated as empty, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from cubeloom.llm import bpe
from cubeloom.llm.decontamination import find_leaks
from cubeloom.llm.jaccard_join import jaccard_components
from cubeloom.llm.paragraph_dedup import remove_repeated_paragraphs
from cubeloom.llm.quality import fit_quality_model, score_quality
from cubeloom.llm.queries import read_table, trusted_documents
from cubeloom.llm.shuffles import checkpoint_and_release_shuffles
from cubeloom.sources.scratch import run_with_scratch_cleanup

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if no document is trusted."""
    model = fit_quality_model(docs, trusted_documents(spark, sf_dir))
    return score_quality(docs, model).filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster and drop duplicate rows.

    Documents with no words or a null id are not clustered and are kept.
    """
    duplicates = jaccard_components(docs).filter("component_id <> doc_id")
    return (
        docs.join(duplicates, "doc_id", "left_anti")
        .select(*DOCUMENT_COLUMNS)
        .distinct()
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents this leaves blank."""
    return (
        remove_repeated_paragraphs(docs.select(*DOCUMENT_COLUMNS))
        .filter((col("n_removed_words") == 0) | col("text").rlike(r"\S"))
        .withColumn("n_chars", expr("if(n_removed_words = 0, n_chars, length(text))"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs_with_leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs_with_leaks.filter("size(leaks) = 0").select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``token_ids`` and ``n_tokens``."""
    encoded = bpe.encode(docs.select(*DOCUMENT_COLUMNS))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing to Parquet after each stage."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES:
            docs = checkpoint_and_release_shuffles(stage(spark, docs, sf_dir))
        return docs

    return run_with_scratch_cleanup(run_stages)
