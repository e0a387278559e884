"""Tests that the corpus pipeline applies every stage and leaves clean documents unchanged."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from cubeloom.llm import bpe
from tests.llm.corpus import edited, generate_prose
from tests.support import collect_sorted_rows


def write_corpus(
    folder, texts: list[str | None], positive_ids: range, benchmark_items: list[str]
) -> str:
    n_docs = len(texts)
    tables = {
        "documents": {
            "doc_id": pa.array(range(n_docs), pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.nulls(n_docs, pa.string()),
            "source": pa.repeat("web", n_docs),
            "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
            "score": pa.repeat("extra", n_docs),
        },
        "labels": {
            "doc_id": pa.array(positive_ids, pa.int64()),
            "quality": pa.repeat(1, len(positive_ids)),
        },
        "benchmark": {
            "item_id": pa.repeat(1, len(benchmark_items)),
            "text": pa.array(benchmark_items, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, rng, tmp_path):
    clean_texts = [generate_prose(rng, rng.randint(100, 300)) for _ in range(200)]
    passage = generate_prose(rng, 60)
    benchmark_item = generate_prose(rng, 25)
    prefix = generate_prose(rng, 60)
    suffix = generate_prose(rng, 60)
    source_doc = f"{generate_prose(rng, 90)} {passage}"
    # Synthetic low-quality texts, duplicates and a benchmark leak, all of which must be dropped.
    dropped_texts = [
        generate_prose(rng, 80).upper().replace(" ", "!! ") for _ in range(50)
    ]
    dropped_texts += [
        clean_texts[0],
        edited(rng, clean_texts[1], 1),
        f"{generate_prose(rng, 150)} {edited(rng, benchmark_item, 2)}",
    ]
    texts = [*clean_texts, source_doc, f"{prefix} {passage} {suffix}", *dropped_texts]
    folder = write_corpus(tmp_path, [*texts, None], range(0, 200, 2), [benchmark_item])

    result_df = bpe.decode(corpus_pipeline.run(spark, folder)).filter(
        "text IS NOT NULL"
    )
    retained_docs = enumerate([*clean_texts, source_doc, f"{prefix} {suffix}"])
    expected = [(doc_id, text, len(text), text) for doc_id, text in retained_docs]
    assert (
        collect_sorted_rows(result_df, "doc_id", "text", "n_chars", "decoded")
        == expected
    )
    assert result_df.columns == [
        *corpus_pipeline.DOCUMENT_COLUMNS,
        "token_ids",
        "n_tokens",
        "decoded",
    ]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, [], range(0), [])
    ).isEmpty()
