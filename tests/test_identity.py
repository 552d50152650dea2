"""Matching customers: comparison, learned weights and pairs on made-up people."""

from __future__ import annotations

import random

from centinela.operators import identity

STREETS = ["Calle Mayor", "Avenida del Sol", "Paseo Nuevo", "Camino Real", "Plaza Ancha"]
SYLLABLES = ["gar", "cía", "ru", "iz", "so", "ler", "pe", "ña", "vi", "dal", "cam", "pos", "mo", "re"]


def made_up_people(n, seed):
    rng = random.Random(seed)

    def name():
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))).capitalize()

    return [(i, f"{name()} {name()}", rng.randint(18, 90),
             f"{rng.choice(STREETS)} {rng.randint(1, 900)}, Piso {rng.randint(1, 9)}")
            for i in range(1, n + 1)]


def test_second_entries_are_found_and_others_left_alone(spark):
    people = made_up_people(600, seed=1)
    expected, second = set(), []
    for i, name, age, address in people[::12]:
        changed = [(name[:-1], None, address.split(",")[0]), (name[:2] + name[3:], age, address[5:]),
                   (f"  {name.upper()} ", age, address.lower())][i // 12 % 3]
        second.append((i + 10_000, *changed))
        expected.add((i, i + 10_000))
    odd = [(20_001, None, None, None), (20_002, None, None, None), (20_003, "", 40, " ,"),
           (None, *people[0][1:]), (20_004, "X", None, None), (20_005, None, 5, "Calle")]
    customers = spark.createDataFrame([(*r, "extra") for r in people + second + odd],
                                      "customerid long, name string, age int, address string, id string")
    rows = identity.matching_customers(customers).collect()
    found = {(r.customer_id, r.otro_id) for r in rows}
    assert len(found) == len(rows)
    assert all(0.5 <= r.probabilidad <= 1 for r in rows)
    assert len(found & expected) >= 0.9 * len(expected)
    assert len(found & expected) >= 0.9 * len(found)
    assert sorted(identity.matching_customers(customers.repartition(5)).collect()) == sorted(rows)


def test_copies_are_paired_with_the_smallest_id_only(spark):
    rows = made_up_people(80, seed=2)
    copies = [(1000 + i, rows[4][1].upper(), rows[4][2], rows[4][3]) for i in range(50)]
    found = identity.matching_customers(spark.createDataFrame(
        rows + copies, "customerid long, name string, age int, address string")).collect()
    assert {(r.customer_id, r.otro_id) for r in found} == {(5, 1000 + i) for i in range(50)}


def test_weights_follow_the_evidence():
    unrelated = {(0, 0, 0): 9800, (0, 0, 1): 150, (1, 0, 0): 30, (0, 1, 0): 20}
    candidates = {(2, 2, 1): 60, (1, 1, 1): 25, (1, 2, -1): 15, (0, 1, 0): 40, (0, 0, 1): 30}
    chances = identity.match_chances(candidates, unrelated)
    assert chances[2, 2, 1] > 0.99 and chances[1, 1, 1] > 0.95 and chances[1, 2, -1] > 0.95
    assert chances[0, 0, 1] < 0.05 and chances[0, 0, 0] < 0.01
    assert chances[2, 2, 1] >= chances[2, 1, 1] >= chances[2, 0, 1]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "customerid long, name string, age int, address string")
    assert identity.matching_customers(empty).count() == 0
