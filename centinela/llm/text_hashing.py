"""Word and shingle hashes of whole texts, computed on Arrow buffers inside tasks.

Words are read straight from the UTF-8 bytes of an Arrow batch: every word gets a
64-bit hash from a polynomial over its bytes, for all texts of a slice at once.
No Python object is made per word, so a task handles hundreds of megabytes of text
in seconds and holds only one slice of it in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20
_SLICE_TEXTS = 1024
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _word_bytes(separators: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[separators] = False
    return table


# Words between blanks: everything but space and \t \n \v \f \r.
BLANK_SEPARATED = _word_bytes([0x20, *range(0x09, 0x0E)])
# Words of ASCII letters, ASCII digits and any character beyond ASCII.
ALPHANUMERIC = _word_bytes([b for b in range(128) if not chr(b).isalnum()])


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, _SLICE_BYTES + (1 << 16))
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges [first, last) that cover all texts, each of bounded size or one long text."""
    lengths = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    first, held = 0, 0
    for row, length in enumerate(lengths):
        if row > first and held + length > _SLICE_BYTES or row - first == _SLICE_TEXTS:
            yield first, row
            first, held = row, 0
        held += int(length)
    if first < len(lengths):
        yield first, len(lengths)


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _next_cut(data: np.ndarray, at: int, is_word: np.ndarray) -> int:
    """The first place from ``at`` on that lies outside a word."""
    while at < len(data):
        outside = np.flatnonzero(~is_word[data[at:at + _SLICE_BYTES]])
        if len(outside):
            return at + int(outside[0])
        at += _SLICE_BYTES
    return len(data)


def word_hashes(texts: pa.Array, is_word: np.ndarray = BLANK_SEPARATED,
                stem_letters: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and each text's range in them.

    Text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``. Null and empty texts own none.
    With ``stem_letters`` only that many first characters of a word count, which joins its inflections.
    """
    data, offsets = bytes_and_offsets(texts)
    hashes, starts_seen = [], []
    begin = 0
    while begin < len(data):
        end = _next_cut(data, min(begin + _SLICE_BYTES, len(data)), is_word)
        part = data[begin:end]
        inside = is_word[part]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        text_starts = offsets[(offsets >= begin) & (offsets < end)] - begin
        opens[text_starts] = inside[text_starts]
        starts = np.flatnonzero(opens)
        if len(starts):
            up, down = _power_tables(len(part))
            values = _VALUES[part]
            if stem_letters:
                # Characters up to each byte, and up to the start of its word.
                letters = np.cumsum((part & 0xC0) != 0x80, dtype=np.int32)
                before = np.maximum.accumulate(np.where(opens, letters, 0))
                inside = inside & (letters - before < stem_letters)
            values[~inside] = 0
            values *= up[:len(part)]
            hashes.append(mix(np.add.reduceat(values, starts) * down[starts]))
            starts_seen.append(starts + begin)
        begin = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_seen), offsets)


def hash_words(words: list[str], is_word: np.ndarray = BLANK_SEPARATED) -> np.ndarray:
    """The hashes that word_hashes gives to single words."""
    return word_hashes(pa.array([" ".join(words)], type=pa.string()), is_word)[0]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words of one text, repeats included.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for place in range(size):
        runs *= np.uint64(_BASE)
        runs += words[place:place + len(runs)]
    return mix(runs + np.uint64(size))
