"""Test the trie-based BPE encoder and the decoder against the tokenizers library."""

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cubeloom.llm import bpe
from cubeloom.llm.queries import token_digests
from cubeloom.sources.scratch import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, load_generated_texts
from tests.support import get_physical_plan, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"'stdm \n\t\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}aé1٣!=😀中",
    "re",
    "ll",
    "<|endoftext|>",
    "<|",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def assert_same_ids(library):
    encoder = bpe.Encoder(bpe.load_vocabulary())

    def compare(texts: list[str]) -> None:
        actual = [
            ids
            for batch in encoder.encode(pa.array(texts))
            for ids in batch.to_pylist()
        ]
        assert actual == [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]

    return compare


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encode_matches_reference_for_arbitrary_text(assert_same_ids, texts):
    assert_same_ids(texts)


def test_pretokenization_matches_reference_across_unicode(assert_same_ids):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x33500, 7)]
    assert_same_ids(
        [f"{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points]
    )


def test_trie_stores_shared_prefix_once():
    labels, depths, terminal_nodes = bpe.build_trie(
        pa.array([b"them", b"a", b"the", b"then"])
    )
    assert labels.tobytes() == b"athemn"
    assert depths.tolist() == [1, 1, 2, 3, 4, 4]
    assert terminal_nodes.tolist() == [4, 0, 3, 5]


def test_edge_case_texts_round_trip(spark, library):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, "before<|endoftext|> after", "word " * 300_000])
    )
    docs_df = documents(spark, texts, "token_ids", "decoded")
    result_df = bpe.decode(bpe.encode(docs_df))
    assert collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded") == [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in texts.items()
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    assert bpe.decode(bpe.encode(docs_df.limit(0))).isEmpty()


def test_decode_matches_reference_for_invalid_ids(spark, library):
    partial_char_ids = library.encode("😀").ids[:1]
    id_lists = [None, [], [64, None, -1, 10**6, 65], [*partial_char_ids, 50256]]
    df = create_local_dataframe(
        spark, list(enumerate(id_lists)), "no int, token_ids array<int>"
    )
    expected_text = library.decode(id_lists[-1], skip_special_tokens=False)
    assert collect_sorted_rows(bpe.decode(df), "no", "decoded") == list(
        enumerate(["", "", "ab", expected_text])
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(get_tokenizer_path("word_bpe_49k.json"))


def test_token_digests_match_reference_on_generated_documents(
    spark, test_data, library
):
    def compute_digests(text: str) -> tuple:
        ids = library.encode(text, add_special_tokens=False).ids
        parts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in load_generated_texts(test_data).items()
    ]
    assert collect_sorted_rows(
        token_digests(spark, str(test_data / "sf0.001"))
    ) == sorted(expected)
