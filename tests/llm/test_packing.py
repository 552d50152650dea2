import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from centinela.llm.packing import (SPLIT_PATTERN, complete_bins, cut, load_encoding,
                                   pack_documents, token_ids, tokenize_pieces)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

# Made-up texts that split differently under careless patterns.
ODD_TEXTS = ["", "  a   b ", "\n\n x", "don't I'LL", "日本語 テスト", "😀😀 é é", "a\tb\r\nc  \n d",
             "\x1c\x1d a\x85b", "<|endoftext|> x", "a <|endoftext|><|endoftext|>b <|endoftext| >", "१२३ ²½", "x" * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_vocabulary(tokenizer):
    encoding = load_encoding(RANKS)
    assert SPLIT_PATTERN
    for text in ODD_TEXTS:
        assert (token_ids(encoding, text)
                == tokenizer.encode(text, add_special_tokens=False).ids), text


def test_only_the_first_piece_is_shorter():
    assert list(cut(1, 8)) == [(0, 1)]
    assert list(cut(8, 8)) == [(0, 8)]
    assert list(cut(16, 8)) == [(0, 8), (8, 8)]
    assert list(cut(19, 8)) == [(0, 3), (3, 8), (11, 8)]


def fewest_bins(sizes, capacity):
    """Brute force: places each piece in every open bin or a new one."""
    best = len(sizes)

    def place(rest, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if not rest:
            best = len(bins)
            return
        for i in {b: i for i, b in enumerate(bins)}.values():
            if bins[i] + rest[0] <= capacity:
                place(rest[1:], [*bins[:i], bins[i] + rest[0], *bins[i + 1:]])
        place(rest[1:], [*bins, rest[0]])

    place(sorted(sizes, reverse=True), [])
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_bins_hold_every_piece_and_are_few(sizes):
    histogram = {size: sizes.count(size) for size in sizes}
    fillings = complete_bins(histogram, 20)
    used = {}
    for filling in fillings:
        assert sum(length * n for length, n in filling.uses.items()) <= 20
        for length, n in filling.uses.items():
            used[length] = used.get(length, 0) + n * filling.copies
    assert used == histogram
    assert sum(f.copies for f in fillings) <= fewest_bins(sizes, 20) + 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_few_pieces_need_the_fewest_bins(sizes):
    fillings = complete_bins({size: sizes.count(size) for size in sizes}, 20)
    assert sum(f.copies for f in fillings) == fewest_bins(sizes, 20)


def test_large_groups_of_copies_fill_their_bins():
    histogram = dict.fromkeys((27, 26, 23, 22, 19, 9, 2), 1000)
    fillings = complete_bins(histogram, 64)
    assert sum(f.copies for f in fillings) == 2000
    assert all(sum(f.copies * f.uses.get(length, 0) for f in fillings) == n
               for length, n in histogram.items())


def test_documents_are_packed_without_gaps(spark, tokenizer):
    texts = [None, "", "one two three", "word " * 900, "a b c", "word " * 900, *ODD_TEXTS]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, piece string, length int")
    rows = pack_documents(docs.repartition(4), RANKS, capacity=64).collect()
    found = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        found.setdefault(row["doc_id"], []).append(row)
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for piece, row in enumerate(found[doc_id]):
            own = np.array(ids[at:at + row["length"]], dtype="<u4")
            assert (row["piece"], row["start"]) == (piece, at)
            assert row["ids_crc32"] == zlib.crc32(own.tobytes())
            at += row["length"]
        assert at == len(ids)
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(row["length"] for row in rows)
    assert len(sequences) <= -(-total // 64) + 1


def test_ids_can_be_kept_and_no_documents_give_no_pieces(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    row = tokenize_pieces(docs, RANKS, with_ids=True).first()
    assert row["token_ids"] == [*load_encoding(RANKS).encode_ordinary("one two"), 0]
    assert pack_documents(docs.where("doc_id = 2"), RANKS).collect() == []
