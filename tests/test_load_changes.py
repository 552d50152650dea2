"""Changes between two tables, by key and column."""

from __future__ import annotations

import random
from centinela.plans.warehouse import multiset_comparison


def test_loads_are_compared_with_repeats_and_nulls_without_moving_rows(spark):
    rows = [(1, "a", None), (1, "a", None), (2, None, "b"), (3, None, None)]

    def compared(other):
        return multiset_comparison(*(spark.createDataFrame(side, "id int, x string, y string")
                                     for side in (rows, other)))

    assert tuple(compared(rows[::-1]).first()) == (4, True)
    for other in (rows[1:], rows + rows[:1], [*rows[1:], rows[2]], [*rows[:2], (2, "b", None), rows[3]], []):
        assert tuple(compared(other).first()) == (4, False)
    assert "hashpartitioning" not in compared(rows)._jdf.queryExecution().executedPlan().toString()
