"""Fingerprints and their groups against a plain comparison of all pairs."""

import re

import xxhash

from centinela.llm import fingerprints


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [words[i:i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest id reached by each, over pairs of (id, fingerprint) at most two bits apart."""
    least = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2 and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_documents_match_plain_comparison(spark):
    # Made-up texts: copies, near copies, odd blanks, letters beyond ASCII, and empty ones.
    base = [f"word{i % 37} Thing{i % 11} ñandú{i % 5}" for i in range(400)]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:399]), " ".join(base[1:]),
             " ".join(base[:200] + ["other"] + base[200:]), "", None, " \t\n", "one", "One\vtwo",
             "one two three", "one two three one two three", "\x85a b c d", "x" * 5000,
             *(f"quite different text number {i} with its own words" for i in range(20))]
    rows = list(enumerate(texts, start=3))
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows],
                                 "doc_id long, text string, component_id string")
    expected = {i: plain_fingerprint(t) for i, t in rows}
    least = plain_groups(list(expected.items()))
    found = {r.doc_id: (r.fingerprint, r.component_id)
             for r in fingerprints.fingerprint_groups(docs).collect()}
    assert found == {i: (f"{p:016x}", least[i]) for i, p in expected.items()}


def test_links_connect_the_same_fingerprints_as_all_pairs(spark):
    import random
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(12):  # families around random centres, with up to four changed bits
        centre = rng.getrandbits(64)
        for _ in range(25):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    prints = list(enumerate(sorted(values, key=lambda v: v * 2654435761 % (1 << 61)), start=1))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in prints]
    links = fingerprints.fingerprint_links(
        spark.createDataFrame(signed, "id long, fingerprint long")).collect()
    value = dict(prints)
    least, reached = plain_groups(prints), {i: i for i in value}
    for _ in range(len(value)):
        before = dict(reached)
        for a, b in links:
            reached[a] = reached[b] = min(reached[a], reached[b])
        if reached == before:
            break
    assert reached == least


def test_repeated_rows_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (9, None),
                                  (None, None)], "doc_id long, text string")
    rows = sorted(((r.doc_id, r.component_id) for r in
                   fingerprints.fingerprint_groups(docs).collect()), key=str)
    assert rows == [(7, 7), (7, 7), (9, 9), (None, None), (None, None)]
    assert fingerprints.fingerprint_groups(docs.limit(0)).count() == 0


def test_long_text_is_read_in_slices(monkeypatch):
    text = " ".join(f"w{i % 91}" for i in range(3000))
    whole = fingerprints.fingerprint(text.encode())
    monkeypatch.setattr(fingerprints, "_SLICE_BYTES", 7)
    assert fingerprints.fingerprint(text.encode()) == whole
    assert int.from_bytes(whole, "big") == plain_fingerprint(text)
