import os

import pytest
import sentencepiece
from tokenizers import Tokenizer, models, pre_tokenizers

from centinela.llm.token_counts import UnigramCounter, count_tokens, load_counter

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

TEXTS = ["", " ", "Hello world", " leading", "two  blanks", "日本語 テスト", "😀 é é\n\tx",
         "word " * 5000, "aaaaaaaaaaaaaaaa", "don't (stop), now."]


def unigram(vocabulary, byte_fallback):
    """The library's own tokenizer over the same vocabulary."""
    found = Tokenizer(models.Unigram(vocabulary, 0, byte_fallback))
    found.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always",
                                                   split=True)
    return found


def test_counts_equal_the_tokenizer(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    ids = range(model.get_piece_size())
    tokenizer = unigram([(model.id_to_piece(i), model.get_score(i)) for i in ids], True)
    rows = [(i, t, -1) for i, t in enumerate([None, *TEXTS, TEXTS[2]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, MODEL).collect()}
    for doc_id, text, _ in rows:
        assert found[doc_id] == len(tokenizer.encode(text or "").ids), text
    assert count_tokens(docs.where("doc_id < 0"), MODEL).collect() == []


@pytest.mark.parametrize("vocabulary", [
    # Every split of "aaaa" scores the same: only the order of starts decides.
    {"▁": -1.0, "a": -1.0, "aa": -2.0, "aaa": -3.0, "▁a": -2.0, "b": -1.0},
    {"▁": -1.0, "ab": -1.5, "a": -0.5, "b": -1.0, "bc": -0.5, "abc": -2.0},
])
def test_ties_and_unknown_runs_follow_the_tokenizer(vocabulary):
    entries = [("<unk>", min(vocabulary.values())), *vocabulary.items()]
    tokenizer, counter = unigram(entries, False), UnigramCounter(vocabulary, False)
    for text in ("aaaa", "aaaaa ab", "abcabc", "axxb", "xx", "x a xx", "abxcba"):
        assert counter.count(text)[1] == len(tokenizer.encode(text).ids), text


def test_a_cached_part_counts_like_a_fresh_one():
    counter = load_counter(MODEL)
    assert counter.count("again, again") == counter.count("again, again")
