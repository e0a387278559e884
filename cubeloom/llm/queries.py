"""Queries that run the corpus operators on a directory of Parquet tables with default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, size

from cubeloom.llm import bpe
from cubeloom.llm.decontamination import find_leaks
from cubeloom.llm.jaccard_join import jaccard_components
from cubeloom.llm.language_model import score_documents
from cubeloom.llm.paragraph_dedup import remove_repeated_paragraphs
from cubeloom.llm.quality import fit_quality_model, score_quality
from cubeloom.llm.suffix_dedup import remove_repeated_bytes
from cubeloom.llm.url_filter import apply_url_rules
from cubeloom.sources.scratch import create_local_dataframe

# URL rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Hold out the labels of 20% of the documents to evaluate the classifier.
_IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def trusted_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality, excluding the holdout set."""
    labels = read_table(spark, corpus_dir, "labels")
    return labels.filter(f"quality = 1 AND NOT ({_IS_HELD_OUT})").select("doc_id")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the quality classifier with trusted documents as positives and score all documents."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, trusted_documents(spark, sf_dir))
    )
    return scored.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return jaccard_components(read_table(spark, sf_dir, "documents"))


def deduplicated_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and report what was removed."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_paragraphs(docs)


def repeated_byte_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings across documents; return removal counts and checksums."""
    docs = read_table(spark, sf_dir, "documents").selectExpr(
        "doc_id", "nvl(text, '') AS text"
    )
    return remove_repeated_bytes(docs).selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "bigint(octet_length(text) - length(kept)) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the leaked items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_leaks", "leaks"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_documents(read_table(spark, sf_dir, "documents"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and checksums of its token ids and decoded text."""
    return bpe.decode(bpe.encode(read_table(spark, sf_dir, "documents"))).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        expr(
            "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL. Pages that match no rule are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""
