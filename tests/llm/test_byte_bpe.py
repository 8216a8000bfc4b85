from __future__ import annotations

import base64
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import byte_bpe, queries
from riskframe.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, serialise_model
from riskframe.llm.id_memo import TokenIdCache
from riskframe.llm.texts import TextBatch
from tests.helpers import assert_rows_equal, get_data_folder
from tests.llm.corpus import EDGE_CASE_DOCS, load_sample_documents, get_tokenizer_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_rank_file(get_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="module")
def by_tiktoken():
    lines = map(bytes.split, get_tokenizer_path(RANK_FILE).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(awkward, bpe, by_tiktoken):
    result_df = bpe.decode(bpe.encode(awkward)).select(
        "doc_id", "ids", "decoded", "computed"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, by_tiktoken(text or ""), (text or "").encode(), "mine")
            for doc_id, text in EDGE_CASE_DOCS
        ],
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.characters(max_codepoint=0x7FF)
            | st.sampled_from(" \n\x1f\u3000'stlaa中😀")
        ),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(bpe, by_tiktoken, texts):
    assert byte_bpe._get_codec(bpe).encode(pa.array(texts)).to_pylist() == list(
        map(by_tiktoken, texts)
    )


def test_lower_ranks_merge_first_and_in_vocabulary_pre_tokens_are_not_split(docs):
    bpe = ByteBpe(serialise_model([*SINGLE_BYTES, b"bc", b"ab", b"aa", b"xyz"]))
    result_df = bpe.encode(docs(enumerate(["abc", "aaa", "xyz", "xyzz"]))).select(
        "text", "ids"
    )
    assert_rows_equal(
        result_df,
        [
            ("abc", [97, 256]),
            ("aaa", [258, 97]),
            ("xyz", [259]),
            ("xyzz", [120, 121, 122, 122]),
        ],
    )


def test_invalid_ids_decode_to_null_and_partial_utf8_to_raw_bytes(table, docs):
    bpe = ByteBpe(serialise_model(SINGLE_BYTES))
    cases = [
        (None, None),
        ([], b""),
        ([97, None], None),
        ([256], None),
        ([-1], None),
        ([0xC3], b"\xc3"),
    ]
    assert_rows_equal(
        bpe.decode(table("ids array<int>", [case[:1] for case in cases])), cases
    )
    assert bpe.round_trip(docs([])).collect() == []


def test_cache_encodes_each_word_once_until_full():
    def count_cache_misses(max_bytes):
        misses = []
        cache = TokenIdCache(
            lambda words: misses.extend(words) or list(map(list, words)), max_bytes
        )
        batch = TextBatch([b"ab c ab", b"", b"c"])
        for _ in range(2):
            ids, offsets = cache.encode(batch, batch.words())
            assert (bytes(ids.tolist()), offsets.tolist()) == (b"abcabc", [0, 5, 5, 6])
        return len(misses)

    assert (count_cache_misses(1000), count_cache_misses(20)) == (2, 4)


def test_query_digests_match_tiktoken(spark, by_tiktoken):
    expected = []
    for doc_id, text in load_sample_documents():
        ids = by_tiktoken(text)
        digests = [
            sha256(payload.encode()).hexdigest()
            for payload in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(
        queries.run_bpe_round_trip(spark, get_data_folder("sf0.01")), expected
    )
