"""Every query of the risk network on two small invented runs, against plain Python: ties, an isolated cell, a single cell."""

from __future__ import annotations

import json
import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, permutations

import numpy as np
import pytest
from helpers import assert_same_rows

from gyrescope.queries import exchange, network
from gyrescope.sources.tables import SCORED_POINTS

CELLS = [(0.0, 0.0, 10.0), (0.0, 5.0, 40.0), (0.0, 10.0, 25.0), (5.0, 0.0, 70.0), (5.0, 5.0, 5.0), (5.0, 10.0, 55.0), (10.0, 5.0, 30.0), (10.0, 10.0, 90.0), (60.0, 60.0, 45.0)]
TIERS = {"Critical": ("#ef4444", 16), "High": ("#f97316", 11), "Moderate": ("#eab308", 7), "Low": ("#22c55e", 4)}


def points():
    rows = []
    for lat, lon, value in CELLS:
        for shift, cluster in ((-1.0, 2), (1.0, 1), (0.0, 2)):
            rows.append((1, lat + shift, lon + shift, value + shift, cluster, int(value + shift > 30)))
    rows += [(2, 20.0, -20.0, 12.5, 3, 1), (2, 21.0, -21.0, 12.5, 0, 0)]
    return [(k, run, lat, lon, 0.0, 0.0, 0.0, 0.0, value, cluster, 0.0, hot) for k, (run, lat, lon, value, cluster, hot) in enumerate(rows)]


def rounded(value, places):
    return float(Decimal(repr(float(value))).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def expected(run):
    """Nodes (in risk order) and edges of a run, worked out cell by cell."""
    cells = {}
    for _, own, lat, lon, *_, value, cluster, _, hot in points():
        if own == run:
            cells.setdefault((round(lat / 5) * 5.0, round(lon / 5) * 5.0), []).append((value, cluster, hot))
    keys = sorted(cells)
    n, at = len(keys), {k: i for i, k in enumerate(keys)}
    mean = [np.mean([v for v, *_ in cells[k]]) for k in keys]
    weight = np.zeros((n, n))
    for a, b in combinations(keys, 2):
        if math.dist(a, b) <= 8:
            weight[at[a], at[b]] = weight[at[b], at[a]] = (mean[at[a]] + mean[at[b]]) / 2
    out, rank = weight.sum(axis=1), np.full(n, 1 / n)
    for _ in range(500):
        rank = 0.15 / n + 0.85 * ((rank / np.where(out, out, 1)) @ weight + rank[out == 0].sum() / n)

    cost = [max(1, round(m * 1e6)) for m in mean]
    far = [[0 if i == j else cost[i] + cost[j] if weight[i, j] else math.inf for j in range(n)] for i in range(n)]
    for k in range(n):
        far = [[min(far[i][j], far[i][k] + far[k][j]) for j in range(n)] for i in range(n)]
    ways = np.eye(n)
    for i in range(n):
        for j in sorted(range(n), key=lambda j: far[i][j]):
            if i != j and far[i][j] < math.inf:
                ways[i, j] = sum(ways[i, k] for k in range(n) if weight[k, j] and far[i][k] + cost[k] + cost[j] == far[i][j])
    between = np.zeros(n)
    for s, t, v in permutations(range(n), 3):
        if far[s][t] < math.inf and far[s][v] + far[v][t] == far[s][t]:
            between[v] += ways[s, v] * ways[v, t] / ways[s, t]
    between /= max((n - 1) * (n - 2), 1)

    degree, top = (weight > 0).sum(axis=1), weight.max(initial=0)
    cluster = [0.0] * n
    for v in range(n):
        triangles = sum(np.cbrt(weight[v, a] * weight[v, b] * weight[a, b]) for a, b in combinations(range(n), 2))
        cluster[v] = 2 * triangles / (top * degree[v] * (degree[v] - 1)) if degree[v] > 1 else 0.0
    central = degree / (n - 1) if n > 1 else np.ones(1)
    nodes = []
    for i, (lat, lon) in enumerate(keys):
        own = cells[lat, lon]
        score = 0.4 * mean[i] / 100 + 3 * rank[i] + 0.2 * between[i] + 0.1 * central[i]
        node = {"node_id": f"{lat:.1f}_{lon:.1f}", "lat": lat, "lon": lon, "avg_concentration": rounded(mean[i], 3)}
        node |= {"hotspot_ratio": rounded(np.mean([h for *_, h in own]), 3), "point_count": len(own)}
        node |= {"cluster": min(Counter(c for _, c, _ in own).items(), key=lambda x: (-x[1], x[0]))[0], "pagerank": rounded(rank[i], 6)}
        node |= {"betweenness": rounded(between[i], 6), "degree_centrality": rounded(central[i], 4), "clustering_coeff": rounded(cluster[i], 4)}
        nodes.append(node | {"spread_risk_score": rounded(score, 6)})
    nodes.sort(key=lambda v: (-v["spread_risk_score"], v["lat"], v["lon"]))
    for k, node in enumerate(nodes):
        share = k / max(n - 1, 1)
        node |= {"risk_rank": k + 1, "risk_tier": "Critical" if share < 0.15 else "High" if share < 0.35 else "Moderate" if share < 0.6 else "Low"}
    by_place = {(v["lat"], v["lon"]): v for v in nodes}
    edges = []
    for a, b in combinations(keys, 2):
        if weight[at[a], at[b]]:
            s, t = by_place[a], by_place[b]
            edges.append((run, s["node_id"], t["node_id"], rounded(weight[at[a], at[b]], 3), rounded(math.dist(a, b), 2), *a, *b, s["risk_tier"], t["risk_tier"]))
    return nodes, edges


@pytest.fixture(scope="module")
def runs():
    return {run: expected(run) for run in (1, 2)}


@pytest.fixture(scope="module")
def net(spark):
    return network.RiskNetwork(spark.createDataFrame(points(), SCORED_POINTS), communities="louvain")


@pytest.fixture(autouse=True)
def shared_network(monkeypatch, net):
    """All queries report on one network, which is measured once."""
    monkeypatch.setattr(network, "_net", lambda *_, **__: net)


def rows(runs, *columns, keep=lambda v: True, order=None, most=None):
    """(run_id, values of the columns) of the expected nodes."""
    out = []
    for run, (nodes, _) in runs.items():
        own = [v for v in (sorted(nodes, key=order) if order else nodes) if keep(v)][:most]
        out += [(run, *(k + 1 if c == "rank" else v[c] for c in columns)) for k, v in enumerate(own)]
    return out


def severe(node):
    return node["risk_tier"] in ("Critical", "High")


NODE = ["node_id", "lat", "lon", "avg_concentration", "hotspot_ratio", "point_count", "cluster", "pagerank", "betweenness", "degree_centrality", "clustering_coeff"]


def test_node_tables(spark, runs, net):
    assert_same_rows(network.node_metrics(spark, "").drop("community").collect(), rows(runs, *NODE, "spread_risk_score"))
    job = network.risk_network_job(spark, "")
    assert_same_rows(job.drop("community").collect(), rows(runs, *NODE, "spread_risk_score", "risk_rank", "risk_tier"))
    profile = ["node_id", "avg_concentration", "pagerank", "spread_risk_score", "risk_tier", "betweenness", "hotspot_ratio"]
    assert_same_rows(network.influence_profile(spark, "").drop("community").collect(), rows(runs, *profile))
    community = {(r["run_id"], r["node_id"]): r["community"] for r in job.collect()}
    assert list(community.values()).count(community[1, "60.0_60.0"]) == 1  # an isolated cell is alone


def test_community_profile(spark, runs):
    found = network.community_profile(spark, "").collect()
    members = {run: sorted(cell for r in found if r["run_id"] == run for cell in r["members"]) for run in runs}
    assert members == {run: sorted(v["node_id"] for v in nodes) for run, (nodes, _) in runs.items()}
    cell_points = {}
    for _, run, lat, lon, *_, value, _, _, hot in points():
        cell_points.setdefault((run, f"{round(lat / 5) * 5.0:.1f}_{round(lon / 5) * 5.0:.1f}"), []).append((value, hot))
    for row in found:
        own = [v for v in runs[row["run_id"]][0] if v["node_id"] in row["members"]]
        values, hot = zip(*(p for v in own for p in cell_points[row["run_id"], v["node_id"]]))
        assert row["members"] == [v["node_id"] for v in sorted(own, key=lambda v: (v["lat"], v["lon"]))]
        assert (row["cells"], row["points"], row["riskiest_cell"]) == (len(own), len(values), own[0]["node_id"])
        assert (row["avg_concentration"], row["hotspot_share"]) == (pytest.approx(np.mean(values)), pytest.approx(np.mean(hot)))


def test_edges(spark, runs):
    edges = [edge for _, own in runs.values() for edge in own]
    assert len(edges) > 10
    assert_same_rows(network.enriched_edges(spark, "").collect(), edges)
    assert_same_rows(network.high_risk_edges(spark, "").collect(), [e for e in edges if {e[-1], e[-2]} <= {"Critical", "High"}])
    density = [(run, len(nodes), len(own), 2 * len(own) / max(len(nodes) * (len(nodes) - 1), 1)) for run, (nodes, own) in runs.items()]
    assert_same_rows(network.graph_density(spark, "").collect(), density)


def test_map_and_top_lists(spark, runs):
    found = network.nodes_by_tier(spark, "").collect()
    assert_same_rows([r[:-1] for r in found], [(*r, *TIERS[r[-1]]) for r in rows(runs, "node_id", "lat", "lon", "risk_tier")])
    single = next(r["description"] for r in found if r["run_id"] == 2)
    assert single.startswith("<b>20.0_-20.0</b><br>Risk Tier: Critical<br>Avg Concentration: 12.5 µg/L<br>PageRank Influence: 1.00000<br>Betweenness: 0.0000<br>Hotspot Ratio: 50.0%<br>")
    for metric, query in (("pagerank", network.top_pagerank_cells), ("betweenness", network.top_betweenness_cells)):
        want = rows(runs, "rank", "node_id", metric, "risk_tier", order=lambda v, m=metric: (-v[m], v["risk_rank"]), most=20)
        assert_same_rows(query(spark, "").collect(), want)


def test_alerts_and_tiers(spark, runs):
    alerts = rows(runs, "rank", "node_id", "lat", "lon", "risk_tier", "avg_concentration", "hotspot_ratio", "pagerank", "betweenness", "spread_risk_score", keep=severe)
    want = [(*r[:7], f"{rounded(r[7] * 100, 1):.1f}%", r[8], rounded(r[9], 4), rounded(r[10], 4)) for r in alerts]
    assert_same_rows(network.alert_table(spark, "").drop("community").collect(), want)
    tiers = []
    for run, (nodes, _) in runs.items():
        counts = Counter(v["risk_tier"] for v in nodes)
        tiers += [(run, name, k + 1, counts[name], counts[name] / len(nodes)) for k, name in enumerate(TIERS) if counts[name]]
    assert_same_rows(network.tier_breakdown(spark, "").collect(), tiers)


def test_summaries(spark, runs):
    summary = {r["run_id"]: r for r in network.graph_summary(spark, "").collect()}
    insights = {r["run_id"]: r for r in network.network_insights(spark, "").collect()}
    tops = {r["run_id"]: tuple(r)[1:] for r in network.top_nodes(spark, "").collect()}
    zones = {r["run_id"]: tuple(r)[1:3] for r in network.zone_counts(spark, "").collect()}
    for run, (nodes, edges) in runs.items():
        influence, bridge = (min(nodes, key=lambda v: (-v[m], v["risk_rank"])) for m in ("pagerank", "betweenness"))
        assert tops[run] == (influence["node_id"], bridge["node_id"], nodes[0]["node_id"])
        assert zones[run] == tuple(sum(v["risk_tier"] == t for v in nodes) for t in ("Critical", "High"))
        high, middle = np.percentile([v["betweenness"] for v in nodes], 80), np.median([v["avg_concentration"] for v in nodes])
        bridges = [v["node_id"] for v in nodes if v["betweenness"] > high and v["avg_concentration"] > middle]
        row, seen = summary[run], insights[run]
        assert (row["total_nodes"], row["total_edges"], row["bridge_count"], row["bridge_nodes"]) == (len(nodes), len(edges), len(bridges), bridges[:5])
        assert (seen["risk_node"], seen["bridge_node"], seen["bridge_betweenness"]) == (nodes[0]["node_id"], bridge["node_id"], bridge["betweenness"])
        assert (seen["avg_path_length"], seen["bridge_count"]) == (row["avg_path_length"], len(bridges))
    assert summary[2]["avg_path_length"] == 0.0 and summary[2]["graph_density"] == 0.0


def test_graph_documents(spark, runs, net, monkeypatch):
    monkeypatch.setattr(exchange, "RiskNetwork", lambda *_, **__: net)
    monkeypatch.setattr(exchange, "scored_points", lambda *_: None)
    for row in exchange.graph_document(spark, "").collect():
        nodes, edges = runs[row["run_id"]]
        document = json.loads(row["document"])
        assert (row["node_count"], row["edge_count"]) == (len(nodes), len(edges)) == (len(document["nodes"]), len(document["edges"]))
        assert {v["node_id"]: v["risk_rank"] for v in document["nodes"]} == {v["node_id"]: v["risk_rank"] for v in nodes}
        assert document["summary"]["total_nodes"] == len(nodes)
    back = exchange.graph_document_read(spark, "").collect()
    assert_same_rows(back, rows(runs, "node_id", "lat", "lon", "avg_concentration", "hotspot_ratio", "point_count", "risk_tier"))
