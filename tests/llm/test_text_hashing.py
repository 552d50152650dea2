import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from centinela.llm.text_hashing import (ALPHANUMERIC, BLANK_SEPARATED, hash_words, shingle_hashes,
                                        text_slices, word_hashes)

BLANK_WORDS = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def expected(texts, pattern):
    return [pattern.findall((text or "").translate(LOWER)) for text in texts]


# The first call builds tables, which takes longer than the usual deadline.
@settings(deadline=None)
@given(st.lists(st.none() | st.text(alphabet="aAbB1é中 \t\n.\x1f", max_size=12), max_size=8))
def test_words_equal_exactly_where_hashes_do(texts):
    for is_word, pattern in ((BLANK_SEPARATED, BLANK_WORDS), (ALPHANUMERIC, ALPHANUMERIC_WORDS)):
        hashes, ends = word_hashes(pa.array(texts, type=pa.string()), is_word)
        words = expected(texts, pattern)
        assert np.diff(ends).tolist() == [len(w) for w in words]
        flat = [w for own in words for w in own]
        assert len(set(flat)) == len({(w, h) for w, h in zip(flat, hashes.tolist())})
        assert len(set(flat)) == len(set(hashes.tolist()))


def test_sliced_arrays_and_long_texts():
    long = "word " * 300_000 + "x" * 2_000_000 + " end"
    texts = pa.array(["skipped", None, "a b", long, ""], type=pa.string())[1:]
    hashes, ends = word_hashes(texts)
    assert np.diff(ends).tolist() == [0, 2, 300_002, 0]
    assert hashes[2] == hashes[3] == hash_words(["word"])[0]
    assert hashes[-1] == hash_words(["end"])[0]
    assert [row for a, b in text_slices(texts) for row in range(a, b)] == [0, 1, 2, 3]


def test_stems_join_inflections():
    hashes, _ = word_hashes(pa.array(["Walking walkin walk a walkingstick"]), stem_letters=6)
    assert hashes[0] == hashes[1] == hashes[4] != hashes[2]


def test_shingles_of_short_texts():
    words = hash_words(["a", "b", "c", "a", "b", "c"])
    assert len(np.unique(shingle_hashes(words, 3))) == 3
    assert len(shingle_hashes(words[:2], 3)) == 1
    assert len(shingle_hashes(words[:0], 3)) == 0


def test_stems_count_characters_not_bytes():
    texts = ["привет приветы при", "漢字かな交じり 漢字かな交じの 漢字", "ñandúes ñandúe x"]
    for text in texts:
        hashes, _ = word_hashes(pa.array([text]), stem_letters=6)
        assert hashes[0] == hashes[1] != hashes[2], text
    different, _ = word_hashes(pa.array(["приветы приход 漢字か 漢字が"]), stem_letters=6)
    assert len(set(different.tolist())) == 4
