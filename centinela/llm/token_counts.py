"""Counts the tokens a unigram tokenizer would give, without building the tokens.

The tokenizer replaces blanks by a mark, starts a new word at every mark and takes the split of
each word with the highest total score. Words are independent, and so are the two sides of any
character pair that no vocabulary entry contains; each part is therefore scored once per Python
worker and then found in a bounded cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
UNKNOWN_PENALTY = 10.0  # an unknown character scores this much below the worst entry
CACHE_ENTRIES = 400_000


class UnigramCounter:
    """Best score and token count of words, for a vocabulary of (entry, score) pairs.

    ``byte_fallback`` splits a character outside the vocabulary into its UTF-8 bytes; without it,
    a run of such characters is one unknown token.
    """

    def __init__(self, vocabulary: dict[str, float], byte_fallback: bool):
        self._matches = ahocorasick.Automaton()
        for entry, score in vocabulary.items():
            self._matches.add_word(entry, (len(entry), score))
        self._matches.make_automaton()
        self._pairs = {entry[i:i + 2] for entry in vocabulary for i in range(len(entry) - 1)}
        self._single = {entry for entry in vocabulary if len(entry) == 1}
        self._unknown = min(vocabulary.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._cache: dict[str, tuple[float, int]] = {}

    def viterbi(self, part: str) -> tuple[float, int]:
        """(best score, tokens) of one part, by one pass over all vocabulary matches in it.

        Of equally good splits the one whose last token starts first wins at every place, which
        is the tokenizer's rule: it meets starts from left to right and replaces only a lower score.
        """
        score = [0.0] + [float("-inf")] * len(part)
        tokens = [0] * (len(part) + 1)
        unknown = [False] * (len(part) + 1)
        matches = self._matches.iter(part)
        last, found = next(matches, (len(part), None))
        for end, character in enumerate(part, 1):
            while last == end - 1:  # longest match first, so starts rise
                length, own = found
                total = score[end - length] + own
                if total > score[end]:
                    score[end], tokens[end] = total, tokens[end - length] + 1
                last, found = next(matches, (len(part), None))
            if character not in self._single:
                total = score[end - 1] + self._unknown
                if total > score[end]:
                    new = (len(character.encode()) if self._byte_fallback
                           else int(not unknown[end - 1]))
                    score[end], tokens[end] = total, tokens[end - 1] + new
                    unknown[end] = True
        return score[-1], tokens[-1]

    def _word(self, word: str) -> tuple[float, int]:
        """The totals over the parts of a word, cut where no entry can reach across."""
        score, tokens, start = 0.0, 0, 0
        for at in range(1, len(word) + 1):
            if at < len(word) and (word[at - 1:at + 1] in self._pairs or not self._byte_fallback):
                continue
            part = word[start:at]
            own = self._cache.get(part)
            if own is None:
                own = self.viterbi(part)
                if len(self._cache) < CACHE_ENTRIES:
                    self._cache[part] = own
            score, tokens, start = score + own[0], tokens + own[1], at
        return score, tokens

    def count(self, text: str) -> tuple[float, int]:
        """(score, tokens) of a whole text; an empty one has none."""
        if not text:
            return 0.0, 0
        words = text.split(" ")
        if not words[0]:
            del words[0]  # a leading blank is the first word's own mark
        score, tokens = 0.0, 0
        for word in words:
            own = self._cache.get(BLANK + word)
            if own is None:
                own = self._word(BLANK + word)
                if len(self._cache) < CACHE_ENTRIES:
                    self._cache[BLANK + word] = own
            score += own[0]
            tokens += own[1]
        return score, tokens


@lru_cache(maxsize=2)
def load_counter(model_path: str) -> UnigramCounter:
    """The counter for the ordinary entries of a sentencepiece model file and their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    ordinary = {model.id_to_piece(i): model.get_score(i) for i in ids
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return UnigramCounter(ordinary, any(model.is_byte(i) for i in ids))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_tokens and the best split's score for every whole text of ``docs``.

    Null and empty texts have no tokens and score 0. One row per input row, repeats included.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(model_path)
        for batch in batches:
            found = [counter.count(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for _, n in found], type=pa.int64()),
                 pa.array([s for s, _ in found], type=pa.float64())],
                names=["doc_id", "n_tokens", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, score double")
