"""Graph measures of the risk network against brute-force computations on small graphs.

The points are generated here: two runs of scattered cells on both sides of
the equator and the date line's neighbourhood, plus far-away cells that form
their own components, and a run with a single cell.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from gyrescope.operators import graph
from gyrescope.operators.graph import path_costs
from gyrescope.plans.network import RiskNetwork

POINT_SCHEMA = "run_id long, point_id long, lat double, lon double, concentration double, hotspot int, cluster int"


def _points(spark):
    rng = np.random.default_rng(7)
    rows = []
    pid = 0
    for run, count in [(1, 160), (2, 90)]:
        for _ in range(count):
            lat = float(rng.uniform(-40, 40))
            lon = float(rng.uniform(-60, 60))
            conc = float(rng.gamma(2.0, 10.0))
            rows.append((run, pid, lat, lon, conc, int(conc > 25), int(rng.integers(0, 5))))
            pid += 1
    # far cells: an isolated pair and a lone cell in run 1
    rows += [(1, 10_001, 80.0, 170.0, 5.0, 0, 1), (1, 10_002, 82.0, 176.0, 50.0, 1, 1), (1, 10_003, -85.0, -175.0, 9.0, 0, 2)]
    # a run with one cell, and repeated points in one cell
    rows += [(3, 20_001, 1.0, 1.0, 3.0, 0, 0), (3, 20_002, 1.0, 1.0, 3.0, 0, 0)]
    return spark.createDataFrame(rows, POINT_SCHEMA)


@pytest.fixture(scope="module")
def net(spark):
    return RiskNetwork(_points(spark), communities="louvain")


@pytest.fixture(scope="module")
def graphs(net):
    """Per run: vertex keys, concentration by key and undirected weighted edges."""
    out = {}
    for r in net.vertices.select("run_id", "vkey", "avg_concentration").collect():
        g = out.setdefault(r["run_id"], {"keys": [], "conc": {}, "edges": {}})
        g["keys"].append(r["vkey"])
        g["conc"][r["vkey"]] = r["avg_concentration"]
    for r in net.edges.select("run_id", "src_key", "dst_key", "weight").collect():
        out[r["run_id"]]["edges"][(r["src_key"], r["dst_key"])] = r["weight"]
    for g in out.values():
        g["keys"].sort()
    return out


def _by_key(df, value):
    return {(r["run_id"], r["vkey"]): r[value] for r in df.select("run_id", "vkey", value).collect()}


def _adjacency(g):
    adj = {v: {} for v in g["keys"]}
    for (a, b), w in g["edges"].items():
        adj[a][b] = w
        adj[b][a] = w
    return adj


def _components(g):
    parent = {v: v for v in g["keys"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in g["edges"]:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in g["keys"]}


def test_edges_are_undirected_and_ordered(graphs):
    for g in graphs.values():
        for a, b in g["edges"]:
            assert a < b


def test_degree_centrality(net, graphs):
    got = _by_key(net.degree, "degree_centrality")
    for run, g in graphs.items():
        n = len(g["keys"])
        adj = _adjacency(g)
        for v in g["keys"]:
            want = 1.0 if n == 1 else len(adj[v]) / (n - 1)
            assert got[(run, v)] == pytest.approx(want)


def test_pagerank_matches_power_iteration(net, graphs):
    got = _by_key(net.pagerank, "pagerank")
    alpha = 0.85
    for run, g in graphs.items():
        keys = g["keys"]
        n = len(keys)
        idx = {v: i for i, v in enumerate(keys)}
        w = np.zeros((n, n))
        for (a, b), x in g["edges"].items():
            w[idx[a], idx[b]] = x
            w[idx[b], idx[a]] = x
        out = w.sum(axis=1)
        p = np.full(n, 1.0 / n)
        for _ in range(10_000):
            share = np.divide(p, out, out=np.zeros(n), where=out > 0)
            dangling = p[out == 0].sum()
            nxt = alpha * (w.T @ share + dangling / n) + (1 - alpha) / n
            if np.abs(nxt - p).max() < 1e-15:
                p = nxt
                break
            p = nxt
        for v in keys:
            assert got[(run, v)] == pytest.approx(p[idx[v]], rel=1e-6, abs=1e-12)


def test_betweenness_matches_all_pairs(spark, net, graphs):
    got = _by_key(net.betweenness, "betweenness")
    cost = {
        (r["run_id"], r["src_key"], r["dst_key"]): r["cost"]
        for r in path_costs(net.vertices, net.edges).collect()
    }
    for run, g in graphs.items():
        keys = g["keys"]
        n = len(keys)
        idx = {v: i for i, v in enumerate(keys)}
        inf = float("inf")
        d = np.full((n, n), inf)
        sigma = np.zeros((n, n))
        np.fill_diagonal(d, 0)
        np.fill_diagonal(sigma, 1)
        for (a, b) in g["edges"]:
            c = cost[(run, a, b)]
            d[idx[a], idx[b]] = d[idx[b], idx[a]] = c
            sigma[idx[a], idx[b]] = sigma[idx[b], idx[a]] = 1
        # Floyd-Warshall on exact integer costs, counting cheapest paths
        for k in range(n):
            for i in range(n):
                for j in range(n):
                    if i == j or i == k or j == k:
                        continue
                    via = d[i, k] + d[k, j]
                    if via < d[i, j]:
                        d[i, j] = via
                        sigma[i, j] = sigma[i, k] * sigma[k, j]
                    elif via == d[i, j] and via < inf:
                        sigma[i, j] += sigma[i, k] * sigma[k, j]
        for v in keys:
            x = idx[v]
            total = 0.0
            for s, t in itertools.permutations(range(n), 2):
                if x in (s, t) or d[s, t] == inf:
                    continue
                if d[s, x] + d[x, t] == d[s, t]:
                    total += sigma[s, x] * sigma[x, t] / sigma[s, t]
            want = 0.0 if n <= 2 else total / ((n - 1) * (n - 2))
            assert got[(run, v)] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_connected_components_and_largest(net, graphs):
    comp = {(r["run_id"], r["vkey"]): (r["component_key"], r["component_size"]) for r in net.components.collect()}
    largest = {r["run_id"]: r for r in net.largest.collect()}
    for run, g in graphs.items():
        want = _components(g)
        sizes = {}
        for v, c in want.items():
            sizes[c] = sizes.get(c, 0) + 1
        for v in g["keys"]:
            assert comp[(run, v)] == (want[v], sizes[want[v]])
        best = max(sizes.items(), key=lambda kv: (kv[1], -kv[0]))
        assert largest[run]["component_key"] == best[0]
        assert largest[run]["vertex_count"] == best[1]
        assert largest[run]["component_count"] == len(sizes)


def test_average_path_length_in_hops(net, graphs):
    got = {r["run_id"]: r["avg_path_length"] for r in net.path_length.collect()}
    for run, g in graphs.items():
        comps = _components(g)
        counts = {}
        for c in comps.values():
            counts[c] = counts.get(c, 0) + 1
        best = max(counts.items(), key=lambda kv: (kv[1], -kv[0]))[0]
        members = [v for v in g["keys"] if comps[v] == best]
        adj = _adjacency(g)
        hops, pairs = 0, 0
        for s in members:
            dist = {s: 0}
            frontier = [s]
            while frontier:
                nxt = []
                for u in frontier:
                    for v in adj[u]:
                        if v not in dist:
                            dist[v] = dist[u] + 1
                            nxt.append(v)
                frontier = nxt
            hops += sum(dist.values())
            pairs += len(dist) - 1
        want = hops / pairs if pairs else 0.0
        assert got[run] == pytest.approx(want)


def test_clustering_coefficient(net, graphs):
    got = _by_key(net.clustering, "clustering")
    for run, g in graphs.items():
        adj = _adjacency(g)
        wmax = max(g["edges"].values(), default=0.0)
        for v in g["keys"]:
            nb = sorted(adj[v])
            k = len(nb)
            if k < 2 or wmax == 0:
                assert got[(run, v)] == 0.0
                continue
            t = 0.0
            for a, b in itertools.combinations(nb, 2):
                if b in adj[a]:
                    t += (adj[v][a] * adj[v][b] * adj[a][b]) ** (1 / 3) / wmax
            assert got[(run, v)] == pytest.approx(2 * t / (k * (k - 1)), rel=1e-9, abs=1e-12)


def _modularity(g, comm):
    adj = _adjacency(g)
    m = sum(g["edges"].values())
    if m == 0:
        return 0.0
    strength = {v: sum(adj[v].values()) for v in g["keys"]}
    inside = sum(w for (a, b), w in g["edges"].items() if comm[a] == comm[b])
    tot = {}
    for v, c in comm.items():
        tot[c] = tot.get(c, 0.0) + strength[v]
    return inside / m - sum((x / (2 * m)) ** 2 for x in tot.values())


def test_louvain_improves_modularity_within_components(net, graphs):
    got = {(r["run_id"], r["vkey"]): r["community"] for r in net.community.collect()}
    for run, g in graphs.items():
        comm = {v: got[(run, v)] for v in g["keys"]}
        comps = _components(g)
        for v in g["keys"]:
            assert comps[comm[v]] == comps[v], "a community spans two components"
            assert comm[v] == min(u for u in g["keys"] if comm[u] == comm[v])
        singletons = {v: v for v in g["keys"]}
        if g["edges"]:
            assert _modularity(g, comm) > _modularity(g, singletons)
            assert _modularity(g, comm) >= _modularity(g, comps) - 1e-9 or len(set(comps.values())) == 1


def test_risk_tiers_follow_rank(net):
    nodes = net.nodes.select("run_id", "risk_rank", "risk_tier", "spread_risk_score").collect()
    by_run = {}
    for r in nodes:
        by_run.setdefault(r["run_id"], []).append(r)
    order = ["Critical", "High", "Moderate", "Low"]
    for rows in by_run.values():
        rows.sort(key=lambda r: r["risk_rank"])
        assert [r["risk_rank"] for r in rows] == list(range(1, len(rows) + 1))
        tiers = [order.index(r["risk_tier"]) for r in rows]
        assert tiers == sorted(tiers)
        scores = [r["spread_risk_score"] for r in rows]
        assert all(a >= b for a, b in zip(scores, scores[1:]))
        assert all(not math.isnan(s) for s in scores)


def test_one_search_serves_all_sources_also_where_longer_paths_cost_the_same():
    # From 0 to 3 lead 0-3, 0-1-3 and 0-1-2-3, all at a cost of 6; 4 hangs on 3.
    edges = [(0, 3, 6), (0, 1, 2), (1, 3, 4), (1, 2, 2), (2, 3, 2), (3, 4, 1)]
    ways = sorted([(a, b, c) for a, b, c in edges] + [(b, a, c) for a, b, c in edges])
    begins, ends, costs = (np.array(column) for column in zip(*ways))
    starts = np.searchsorted(begins, np.arange(6))
    found = graph._dependencies(np.array([0, 4]), starts, ends, costs)
    assert found == pytest.approx([0, 3, 1.5, 4, 0])
