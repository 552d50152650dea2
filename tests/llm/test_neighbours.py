import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from centinela.llm import neighbours
from centinela.llm.neighbours import AXES, hilbert_keys, nearest_neighbours


def expected(rows, k, every):
    """query -> [(vec_id, distance)] by measuring all pairs."""
    usable = {i: np.array(v, dtype=float) for i, v in rows
              if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    found = {}
    for query, own in usable.items():
        if query % every == 0:
            near = sorted((float(np.sqrt(((v - own) ** 2).sum())), i)
                          for i, v in usable.items() if i != query and len(v) == len(own))
            if near:
                found[query] = [(i, d) for d, i in near[:k]]
    return found


def answers(frame):
    found = {}
    for row in sorted(frame.collect(), key=lambda r: (r["query_id"], r["rank"])):
        own = found.setdefault(row["query_id"], [])
        own.append((row["vec_id"], row["score"]))
        assert row["rank"] == len(own)
    return found


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters, many equal ones, and some that can't be compared."""
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((5, 3)) * 5
    found = [(centres[i % 5] + rng.standard_normal(3)).tolist() for i in range(1500)]
    found += [[1.0, 2.0, 3.0]] * 700
    found += [None, [], [0.0, 0.0, 0.0], [1.0, None, 2.0], [float("nan"), 1.0, 1.0],
              [float("inf"), 1.0, 1.0], [1.0, 2.0]] * 7
    return list(enumerate(found))


def frame(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in rows],
                                 "vec_id long, embedding array<double>, key int, asks string")


@pytest.mark.parametrize("at_once", [4096, 20])
def test_neighbours_match_all_distances(spark, rows, monkeypatch, at_once):
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", at_once)
    found = answers(nearest_neighbours(frame(spark, rows).repartition(5), F.col("vec_id") % 50 == 0))
    want = expected(rows, 10, 50)
    assert found.keys() == want.keys()
    for query, own in want.items():
        assert [i for i, _ in found[query]] == [i for i, _ in own]
        assert np.allclose([d for _, d in found[query]], [d for _, d in own], rtol=0, atol=1e-12)


def test_few_or_no_vectors(spark, rows):
    few = rows[:4]
    assert ({q: [i for i, _ in own] for q, own in answers(
        nearest_neighbours(frame(spark, few), F.col("vec_id") % 2 == 0)).items()}
        == {q: [i for i, _ in own] for q, own in expected(few, 10, 2).items()})
    for none in (rows[:0], rows[:1], rows[-7:]):  # the last has one vector, of two components
        assert answers(nearest_neighbours(frame(spark, none), F.col("vec_id") % 1 == 0)) == {}


def test_windows_alone_find_nine_tenths_of_the_neighbours(spark):
    """Made-up vectors: 200,000 in 2,000 groups, far more than the windows of a query hold."""
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((2000, 32))
    vectors = centres[rng.integers(0, 2000, 200_000)] + 0.2 * rng.standard_normal((200_000, 32))
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.FixedSizeListArray.from_arrays(
        vectors.ravel(), 32).cast(pa.list_(pa.float64()))})
    found = answers(nearest_neighbours(
        spark.createDataFrame(table), F.col("vec_id") % 1000 == 0, exact=False))
    hits = 0
    for query in range(0, len(vectors), 1000):
        distance = ((vectors - vectors[query]) ** 2).sum(axis=1)
        distance[query] = np.inf
        hits += len({i for i, _ in found[query]} & set(np.argpartition(distance, 10)[:10].tolist()))
    recall = hits / 2000
    print(f"recall {recall:.3f}")
    assert recall >= 0.9


def test_the_curve_visits_every_cell_once_and_next_to_the_last():
    side = np.arange(4)
    cells = np.stack(np.meshgrid(side, side, side, indexing="ij"), axis=-1).reshape(-1, 3)
    order = np.argsort(hilbert_keys(cells, bits=2))
    assert len(np.unique(hilbert_keys(cells, bits=2))) == len(cells)
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()
    assert AXES * neighbours.BITS <= 63
