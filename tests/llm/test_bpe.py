"""Tests that BPE encoding matches tiktoken and that decoding restores the original text."""

import base64
import hashlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from staycast.llm import bpe, jobs
from staycast.llm.splitting import SPLIT_PATTERN
from staycast.llm.words import split_words, encode_word_lists
from tests.llm.corpus import EDGE_CASE_ROWS, load_texts


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def rank_file(request, tokenizer_dir):
    return f"{tokenizer_dir}/{request.param}"


@pytest.fixture(scope="module")
def vocabulary(rank_file):
    return bpe.Vocabulary.load(rank_file)


@pytest.fixture(scope="module")
def expected(rank_file):
    return make_reference_encoder(rank_file)


def make_reference_encoder(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(rank_file).read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text("aaelst'' \n\t\r\x0b\x1c\x85\xa0 \u3000.!01é漢🙂\0", max_size=60),
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected, texts):
    ids = encode_word_lists(
        split_words(pa.array(texts, pa.string())), vocabulary.encode_words
    )
    assert ids.to_pylist() == [expected(text) for text in texts]
    assert vocabulary.decode_ids(ids).to_pylist() == [text.encode() for text in texts]


def test_long_runs_merge_left_to_right(vocabulary, expected):
    texts = [
        unit * n
        for unit in ("a", "ab", "=", " ", "\n", "0", "é")
        for n in (2, 3, 5, 64, 3001)
    ]
    assert encode_word_lists(
        split_words(pa.array(texts)), vocabulary.encode_words
    ).to_pylist() == [expected(text) for text in texts]


def test_splitting_matches_tiktoken_across_unicode_versions(vocabulary, expected):
    # A contraction is one token after a letter or number, but is split after punctuation or a symbol.
    texts = [
        f"{chr(code_point)}'s"
        for code_point in range(0, 0x40000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert encode_word_lists(
        split_words(pa.array(texts)), vocabulary.encode_words
    ).to_pylist() == [expected(text) for text in texts]


@pytest.mark.parametrize("lexicon_words", [0, 10])
def test_edge_case_rows_round_trip_regardless_of_lexicon_size(
    odd_documents, vocabulary, expected, lexicon_words
):
    encoded = bpe.encode(odd_documents, vocabulary, lexicon_words)
    rows = encoded.withColumn("decoded", bpe.decode("token_ids", vocabulary)).collect()
    expected_rows = Counter(
        (doc_id, tuple(expected(text or "")), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        Counter((row.doc_id, tuple(row.token_ids), bytes(row.decoded)) for row in rows)
        == expected_rows
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    id_lists = spark.createDataFrame(
        [(None,), ([1, None],), ([-1],), ([10**6],), ([],)], "ids array<int>"
    ).coalesce(1)
    assert [
        row[0] for row in id_lists.select(bpe.decode("ids", vocabulary)).collect()
    ] == [None, None, None, None, b""]


def test_empty_input(no_documents, vocabulary):
    assert bpe.encode(no_documents, vocabulary).collect() == []


def test_job_reports_digests_for_every_document(spark, small_dir, tokenizer_dir):
    encode = make_reference_encoder(f"{tokenizer_dir}/{jobs.RANK_FILE}")
    expected_rows = []
    for doc_id, text in load_texts(small_dir).items():
        ids = encode(text)
        digests = (
            hashlib.sha256(payload.encode()).hexdigest()
            for payload in (" ".join(map(str, ids)), text)
        )
        expected_rows.append((doc_id, len(ids), *digests))
    assert sorted(
        map(tuple, jobs.encode_and_decode(spark, small_dir).collect())
    ) == sorted(expected_rows)
