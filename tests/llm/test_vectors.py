"""Vector operators on small random vectors, against all pairs in numpy."""

from __future__ import annotations

import numpy as np

from gyrescope.llm import hilbert, stable
from gyrescope.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def vectors(spark, n=400, odd=True):
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, 16))
    rows = centres[random.integers(0, 40, n)] + random.normal(size=(n, 16)) * random.choice([0.02, 0.15, 0.5], (n, 1))
    rows[7] = rows[3]
    labels = random.integers(0, 2, n).tolist()
    labels[9], labels[7] = None, labels[3]
    lists = [[float(np.float32(v)) for v in row] for row in rows]
    if odd:
        lists += [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, []]
        labels += [0] * 6
    return spark.createDataFrame([(k, v, label, 1) for k, (v, label) in enumerate(zip(lists, labels))], SCHEMA), np.array(lists[:n]), labels


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(stable, "BLOCK_ROWS", 8)
    rows, x, labels = vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    for k, label in enumerate(labels[: len(x)]):
        near[k] &= [label is not None and label == other for other in labels[: len(x)]]
        near[k, k] = True
    group = np.arange(len(x))
    while True:
        least = np.where(near, group, len(x)).min(axis=1)
        if (least == group).all():
            break
        group = least
    found = stable.near_vectors(rows).orderBy("vec_id").collect()
    assert [r["n_links"] for r in found] == [*(near.sum(axis=1) - 1), *[0] * 6]
    assert [r["component_id"] for r in found] == [*group, *range(len(x), len(x) + 6)]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)
    assert stable.near_vectors(rows.limit(0)).count() == 0


def test_neighbours_reach_the_recall(spark):
    rows, x, _ = vectors(spark, 3000)
    usable = usable_vectors(rows)
    found = hilbert.nearest_neighbours(usable, usable.where("vec_id % 20 = 0"), segment_rows=200, query_rows=50).collect()
    score = x[::20] @ x.T
    score[np.arange(len(score)), np.arange(0, len(x), 20)] = -np.inf
    best = np.argsort(-score, axis=1, kind="stable")[:, :20]
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert abs(r["score"] - x[r["query_id"]] @ x[r["vec_id"]]) < 1e-9
    assert all(len(v) == 20 for v in got.values()) and len(got) == len(best)
    assert np.mean([len(set(got[20 * k]) & set(b)) / 20 for k, b in enumerate(best.tolist())]) >= 0.9


def test_finds_grow_with_the_queries_alone(spark):
    rows, _, _ = vectors(spark, 3000, odd=False)
    queries = rows.where("vec_id % 100 = 0")
    counts = [hilbert.segment_neighbours(usable_vectors(part), usable_vectors(queries), k=5, segment_rows=50).count() for part in (rows.where("vec_id % 5 = 0"), rows)]
    assert 30 * 5 * 4 <= counts[1] <= 1.2 * counts[0]


def test_vectors_of_other_lengths_stay_among_themselves(spark):
    rows, _, _ = vectors(spark, 60, odd=False)
    others = spark.createDataFrame([(100, [9.0] * 17, 0, 1), (101, [9.0] * 17, 0, 1), (102, [1.0], 0, 1), (103, [2.0], 0, 1), (104, [1.0] * 3, 0, 1)], SCHEMA)
    both = rows.unionByName(others)
    links = lambda table: {r["vec_id"]: (r["n_links"], r["component_id"]) for r in stable.near_vectors(table).collect()}
    alone, found = links(rows), links(both)
    assert any(n for n, _ in alone.values()) and {k: found[k] for k in alone} == alone
    assert [found[k] for k in range(100, 105)] == [(1, 100), (1, 100), (1, 102), (1, 102), (0, 104)]

    def neighbours(table):
        usable = usable_vectors(table)
        return {(r["query_id"], r["rank"]): r["vec_id"] for r in hilbert.nearest_neighbours(usable, usable, k=5).collect()}

    alone, found = neighbours(rows), neighbours(both)
    assert len(alone) == 300 and {k: v for k, v in found.items() if k[0] < 100} == alone
    assert {k: v for k, v in found.items() if k[0] >= 100} == {(100, 1): 101, (101, 1): 100, (102, 1): 103, (103, 1): 102}


def test_few_vectors(spark):
    rows, _, _ = vectors(spark, 12)
    usable = usable_vectors(rows)
    found = hilbert.nearest_neighbours(usable, usable.where("vec_id = 0")).orderBy("rank").collect()
    assert {r["vec_id"] for r in found} == set(range(1, 12)) and [r["rank"] for r in found] == list(range(1, 12))
    assert hilbert.nearest_neighbours(usable.limit(0), usable.limit(0)).count() == 0
