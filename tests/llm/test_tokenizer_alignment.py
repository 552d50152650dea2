"""Alignment of two tokenizers against a plain walk through every text."""

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from centinela.llm import tokenizer_alignment as alignment
from centinela.llm.jobs import tokenizer_file

# Made-up texts: special tokens as text, blanks, breaks, scripts, joined junk and the block sign.
TEXTS = ["Hello world, hello again!", "  two  blanks\n\nand breaks \n ", "<s> [INST] <|endoftext|> </s>",
         "", None, " ", "\n", "ñandú café naïve", "漢字かな交じり文", "an ▁ sign", "a\u0000b\tc\r\n",
         "zxqj" * 400, "Hello world, hello again!", "é ﬁ ½ 🙂🙂", "the the the the the", "   x"]


def plain_alignment(texts):
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in letters} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}
    aligned = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, len(bytes(letters[c] for c in first.id_to_token(i))))
             for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i)
                      else piece.replace("▁", " ").encode()))
        if not text or b"".join(x for _, x in b) != whole:
            aligned.append([])
            continue
        groups, own, at = [], ([], []), [0, 0]
        sides = [a[::-1], [(i, len(x)) for i, x in b][::-1]]
        while sides[0] or sides[1]:
            side = 0 if at[0] <= at[1] and sides[0] else 1
            token, size = sides[side].pop()
            own[side].append(token)
            at[side] += size
            if at[0] == at[1]:
                groups.append(own)
                own = ([], [])
        aligned.append(groups)
    held = Counter()
    for groups in aligned:
        held.update({(x, y) for a, b in groups for x in a for y in b})
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    rows = []
    for groups in aligned:
        links = [(x, y) for a, b in groups for x in a for y in b]
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups),
                     len(links), sum(held[p] == highest[p[0]] for p in links),
                     sum(held[p] for p in links),
                     hashlib.sha256(shown.encode()).hexdigest() if groups else ""))
    return rows


def found_alignment(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a int")
    rows = alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.tiktoken"),
                                      tokenizer_file("piece_bpe_32k.model")).collect()
    return [tuple(r)[1:] for r in sorted(rows, key=lambda r: r.doc_id)]


def test_odd_texts_match_plain_walk(spark):
    assert found_alignment(spark, TEXTS) == plain_alignment(TEXTS)


def test_rare_pairs_and_links_in_parts(spark, monkeypatch, sf_small):
    texts = TEXTS + [r.text for r in spark.read.parquet(
        os.path.join(sf_small, "documents.parquet")).collect()]
    monkeypatch.setattr(alignment, "_MOST_FREQUENT", 50)
    assert found_alignment(spark, texts) == plain_alignment(texts)


def test_links_of_a_slice_in_parts_are_the_same(monkeypatch):
    import numpy as np
    rng = np.random.default_rng(3)
    owners = np.array([0, 0, 1, 1, 2])
    groups = [np.sort(np.concatenate([np.arange(5), rng.integers(0, 5, 60)])) for _ in "ab"]
    ids = [rng.integers(0, 9, 65) for _ in "ab"]
    whole = [np.concatenate(c).tolist() for c in zip(*alignment._links(groups, ids, owners))]
    monkeypatch.setattr(alignment, "_MOST_LINKS", 7)
    parts = list(alignment._links(groups, ids, owners))
    assert len(parts) > 5
    assert [np.concatenate(c).tolist() for c in zip(*parts)] == whole


def test_missing_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    files = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    rows = alignment.align_tokenizers(docs, *files).collect()
    assert sorted((str(r.doc_id), r.n_links, r.count_sum) for r in rows) == [
        ("1", 2, 6), ("1", 2, 6), ("None", 2, 6)]
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0
