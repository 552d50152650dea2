"""Dense fraud groups against taking members away one by one."""

from __future__ import annotations

import random
from collections import defaultdict

from centinela.operators.dense_groups import fraud_dense_groups


def plain_groups(frauds):
    links = defaultdict(list)
    for customer, merchant in frauds:
        links["cliente", customer].append(("comercio", merchant))
        links["comercio", merchant].append(("cliente", customer))
    level, left, n = {}, set(links), 0
    while left:
        weak = [m for m in left if sum(p in left for p in links[m]) <= n]
        if weak:
            level.update(dict.fromkeys(weak, n))
            left -= set(weak)
        else:
            n += 1
    rows = []
    for member in links:
        seen, todo = {member}, [member]
        while todo:
            for partner in links[todo.pop()]:
                if partner not in seen and level[partner] >= level[member]:
                    seen.add(partner)
                    todo.append(partner)
        rows.append((*member, len(links[member]), level[member],
                     min(i for kind, i in seen if kind == "cliente")))
    return sorted(rows)


def found_groups(spark, frauds, others=()):
    rows = [(c, m, 1) for c, m in frauds] + list(others)
    return sorted(map(tuple, fraud_dense_groups(spark.createDataFrame(
        rows, "customer_id long, merchant_id long, es_fraude int")).collect()))


def test_groups_match_plain_peeling(spark):
    rng = random.Random(9)
    frauds = [(rng.randint(1, 60), rng.randint(1, 40)) for _ in range(110)]
    frauds += [(c, m) for c in range(50, 56) for m in range(1, 6)] * 2  # a dense group
    frauds += [(200 + c, 900) for c in range(40)] + [(7, 901)] * 30  # a hot merchant, a hot pair
    frauds += [(300 + i, 300 + i) for i in range(9)] + [(301 + i, 300 + i) for i in range(9)]
    frauds += [(-2 ** 63, 2 ** 63 - 1), (2 ** 63 - 1, 2 ** 63 - 1)]
    others = [(1, 1, 0), (None, 5, 1), (5, None, 1), (6, 6, None)]
    assert found_groups(spark, frauds, others) == plain_groups(frauds)


def test_without_frauds_there_are_no_groups(spark):
    assert found_groups(spark, [], [(1, 1, 0)]) == []
