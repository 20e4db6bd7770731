"""Tests that sequence packing preserves every token, respects the length limit and needs little padding."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staycast.llm import jobs
from staycast.llm.packing import assign_groups, first_fit, pack_documents
from staycast.llm.tokenizer_files import text_encoder
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, load_texts


def make_reference_encoder(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@given(st.lists(st.integers(1, 10), max_size=40))
def test_first_fit_tournament_tree_matches_linear_scan(lengths):
    remaining_capacity = [10] * len(lengths)
    expected = []
    for length in lengths:
        expected.append(
            next(
                bin_index
                for bin_index, capacity in enumerate(remaining_capacity)
                if capacity >= length
            )
        )
        remaining_capacity[expected[-1]] -= length
    assert first_fit(lengths, 10) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_across_groups(odd_documents, tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    sequences = pack_documents(
        odd_documents, path, end_id=1, sequence_length=512, group_bytes=1000
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    actual = Counter()
    for row in sequences:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == sum(piece.length for piece in row.pieces) <= 512
        actual.update(
            (p.doc_id, p.doc_tokens, p.start, *ids[p.offset : p.offset + p.length])
            for p in row.pieces
        )
    encode = make_reference_encoder(path)
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = encode(text)
        expected.update(
            (doc_id, len(ids), start, *ids[start : start + 512])
            for start in range(0, len(ids), 512)
        )
    assert actual == expected


def test_skewed_duplicates_are_spread_across_groups_and_all_packed(
    spark, tokenizer_dir
):
    path = f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}"
    rows = [(doc_id, f"Text number {doc_id}.") for doc_id in range(2000)] + [
        (None, "Again and again.")
    ] * 1001
    documents = make_documents(spark, rows)
    assigned, n_groups = assign_groups(documents, group_bytes=16_000, seed=0)
    sizes = [size for _, size in assigned.groupBy("group").sum("copies").collect()]
    assert sum(sizes) == len(rows) and max(sizes) < 1.5 * len(rows) / n_groups

    encode = make_reference_encoder(path)
    sequences = pack_documents(documents, path, end_id=1, group_bytes=16_000).collect()
    actual = Counter(
        (piece.doc_id, piece.length) for row in sequences for piece in row.pieces
    )
    assert actual == Counter((doc_id, len(encode(text))) for doc_id, text in rows)


def test_encoding_matches_reference_tokenizer_across_character_classes(tokenizer_dir):
    path = f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}"
    chars = map(chr, [*range(0x3100), *range(0x1F600, 0x1F650)])
    texts = [f"a{char}'s {char}.  {char}\n\n{char} 1 " for char in chars] + [
        "a" + "\n" * 1_100_000 + "b"
    ]
    actual = text_encoder(path)(pa.array(texts)).to_pylist()
    assert [[*ids, 1] for ids in actual] == list(
        map(make_reference_encoder(path), texts)
    )


def test_empty_input(no_documents):
    assert jobs.packed_pieces(no_documents).collect() == []


def test_job_packs_every_token_once_with_little_padding(
    spark, medium_dir, tokenizer_dir
):
    pieces = jobs.pack_sequences(spark, medium_dir).collect()
    encode = make_reference_encoder(f"{tokenizer_dir}/{jobs.TOKENIZER_FILE}")
    ids = {
        doc_id: np.array(encode(text), "<u4")
        for doc_id, text in load_texts(medium_dir).items()
    }
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert max(tokens_per_sequence.values()) == 2048
    assert sum(tokens_per_sequence.values()) > 0.99 * 2048 * len(tokens_per_sequence)
