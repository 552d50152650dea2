"""Customers who are probably one person registered under several ids.

Pairs worth a look share a street with its house number and a word of the name, or the whole name and
the age. Each such pair is compared by name, address and age, and the comparison becomes a probability
by weights that need no known matches: how often unrelated customers agree is counted on random pairs,
and how often entries of one person do is learned from the pairs themselves by expectation
maximisation. Only the counts of the few possible comparison results reach the driver.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centinela.session import written

# Results of a comparison: unlike, alike, equal; MISSING says nothing either way.
LEVELS = {"name": 3, "address": 3, "age": 2}
MISSING = -1
_CLOSE_NAME, _CLOSE_ADDRESS = 2, 3  # changed letters
_SHORTEST_PART = 8  # letters of an address that count as a part of another one
_STEPS = 2000
# How often entries of one person are unlike, alike and equal, before anything is learned.
_SAME_PERSON = [np.array([0.02, 0.28, 0.7]), np.array([0.02, 0.28, 0.7]), np.array([0.05, 0.95])]


def folded(text: str) -> Column:
    """A text without accents, letter case, punctuation and repeated spaces; null if nothing is left."""
    plain = F.translate(F.lower(text), "áàâäéèêëíìîïóòôöúùûüñç", "aaaaeeeeiiiioooouuuunc")
    words = F.regexp_replace(F.regexp_replace(plain, r"\p{M}+", ""), r"[^\p{L}\p{N}]+", " ")
    return F.nullif(F.trim(words), F.lit(""))


def _compared(a: str, b: str) -> list[Column]:
    """The comparison result of each attribute of the structs ``a`` and ``b``."""
    def text(name: str, alike: Column) -> Column:
        left, right = F.col(f"{a}.{name}"), F.col(f"{b}.{name}")
        return (F.when(left.isNull() | right.isNull(), MISSING).when(left == right, 2)
                .when(alike, 1).otherwise(0).alias(name))

    def close(name: str, most: int) -> Column:
        return F.levenshtein(F.col(f"{a}.{name}"), F.col(f"{b}.{name}"), most) >= 0

    left, right = F.col(f"{a}.address"), F.col(f"{b}.address")
    part = (F.least(F.length(left), F.length(right)) >= _SHORTEST_PART) & (
        left.contains(right) | right.contains(left))
    same_age = F.col(f"{a}.age") == F.col(f"{b}.age")
    return [text("name", close("name", _CLOSE_NAME)),
            text("address", part | close("address", _CLOSE_ADDRESS)),
            F.coalesce(same_age.cast("int"), F.lit(MISSING)).alias("age")]


def _counted(pairs: DataFrame) -> dict[tuple[int, ...], int]:
    return {tuple(r[name] for name in LEVELS): r["n"] for r in
            pairs.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("n")).collect()}


def _shares(counts: dict[tuple[int, ...], float], start: list[np.ndarray], weight: float
            ) -> list[np.ndarray]:
    """How often each attribute has each result, with ``start`` counting as ``weight`` pairs."""
    found = [own * weight for own in start]
    for pattern, n in counts.items():
        for own, level in zip(found, pattern):
            if level != MISSING:
                own[level] += n
    return [own / own.sum() for own in found]


def match_chances(candidates: dict[tuple[int, ...], int], unrelated: dict[tuple[int, ...], int]
                  ) -> dict[tuple[int, ...], float]:
    """The probability that a pair with a comparison result is one person, for every result.

    Both arguments count pairs by result: those worth a look, and random ones. What the first ones
    teach about people who are the same, and about people who only live or are called alike, starts
    from ``_SAME_PERSON`` and from the random pairs. These count as a tenth of what is learned, which
    holds the two kinds apart where one of them hardly occurs.
    """
    level = [np.full(n, 1 / n) for n in LEVELS.values()]
    strangers = _shares(unrelated, level, 1.0)
    weight = 0.1 * sum(candidates.values()) + 1
    same, apart, prior = _SAME_PERSON, strangers, 0.5
    patterns = list(product(*(range(MISSING, n) for n in LEVELS.values())))

    def likelihood(shares: list[np.ndarray], pattern: tuple[int, ...]) -> float:
        return float(np.prod([own[level] for own, level in zip(shares, pattern)
                              if level != MISSING]))

    chances: dict[tuple[int, ...], float] = {}
    for _ in range(_STEPS):
        before = chances
        chances = {}
        for pattern in patterns:
            match = prior * likelihood(same, pattern)
            chances[pattern] = match / (match + (1 - prior) * likelihood(apart, pattern))
        if before and max(abs(chances[p] - before[p]) for p in patterns) < 1e-9:
            break
        matched = {p: n * chances[p] for p, n in candidates.items()}
        same = _shares(matched, _SAME_PERSON, weight)
        apart = _shares({p: n - matched[p] for p, n in candidates.items()}, strangers, weight)
        prior = (sum(matched.values()) + 0.5) / (sum(candidates.values()) + 1)
    return chances


def _candidates(people: DataFrame) -> DataFrame:
    """Distinct pairs (id_a < id_b) of people that share a key."""
    places = F.regexp_extract_all("address", F.lit(r"\S+ \S*[0-9]\S*"), F.lit(0))
    at_home = people.select("id", F.explode(F.array_distinct(places)).alias("place"), "name").select(
        "id", "place", F.explode(F.array_distinct(F.split("name", " "))).alias("word"))
    keys = at_home.select("id", F.xxhash64("place", "word").alias("key")).union(
        people.where("name IS NOT NULL AND age IS NOT NULL")
        .select("id", F.xxhash64("name", "age").alias("key")))
    keys = written(keys, "match-keys")
    return (keys.withColumnRenamed("id", "id_a").join(keys.withColumnRenamed("id", "id_b"), "key")
            .where("id_a < id_b").select("id_a", "id_b").distinct())


def _random_pairs(people: DataFrame) -> DataFrame:
    """About one pair a person, of people whom only a hash of their data brings together."""
    draw = F.xxhash64("name", "address", "age")
    buckets = max(people.count() // 2, 1)
    drawn = people.select(F.struct(*LEVELS).alias("a"), draw.alias("draw"),
                          F.pmod(draw, F.lit(buckets)).alias("bucket"))
    other = drawn.select(F.col("a").alias("b"), F.col("draw").alias("other"), "bucket")
    return drawn.join(other, "bucket").where("draw < other")


def matching_customers(customers: DataFrame, least: float = 0.5) -> DataFrame:
    """customer_id, otro_id and probabilidad: pairs of entries that are one person.

    ``customers`` has customerid, name, age and address; ids never decide. customer_id is the smaller
    id, and pairs below the probability ``least`` are left out. Entries with equal data (but for case,
    accents, punctuation and spaces) form one group first: its smallest id is paired with each other
    one and stands for the group in further pairs, so a large group of copies stays a short list.
    Entries without name and address match nothing. Rerunning gives the same pairs.
    """
    entries = written(customers.where("customerid IS NOT NULL").select(
        F.col("customerid").alias("id"), folded("name").alias("name"),
        folded("address").alias("address"), F.col("age").cast("int").alias("age")
    ).where("name IS NOT NULL OR address IS NOT NULL"), "entries")
    people = written(entries.groupBy(*LEVELS).agg(F.min("id").alias("id")), "people")
    sides = [people.select(F.col("id").alias(f"id_{s}"), F.struct(*LEVELS).alias(s)) for s in "ab"]
    compared = written(_candidates(people).join(sides[0], "id_a").join(sides[1], "id_b").select(
        "id_a", "id_b", *_compared("a", "b")), "compared")
    chances = match_chances(_counted(compared),
                            _counted(_random_pairs(people).select(*_compared("a", "b"))))
    copies = entries.join(people.withColumnRenamed("id", "first_id"), (
        entries["name"].eqNullSafe(people["name"]) & entries["address"].eqNullSafe(people["address"])
        & entries["age"].eqNullSafe(people["age"]))).where("id > first_id").select(
        F.col("first_id").alias("id_a"), F.col("id").alias("id_b"),
        *[F.when(entries[c].isNull(), MISSING).otherwise(n - 1).alias(c) for c, n in LEVELS.items()])
    table = customers.sparkSession.createDataFrame(
        [(*pattern, chance) for pattern, chance in chances.items()],
        ", ".join(f"{name} int" for name in LEVELS) + ", probabilidad double")
    return compared.union(copies).join(F.broadcast(table), list(LEVELS)).where(
        F.col("probabilidad") >= least).select(
        F.col("id_a").alias("customer_id"), F.col("id_b").alias("otro_id"), "probabilidad")
