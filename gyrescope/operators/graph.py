"""Graph measures over (vertices, edges) DataFrames, many graphs at once.

Vertices carry ``group`` and ``vkey`` (a long whose order is the cell order);
edges carry ``group``, ``src_key`` < ``dst_key`` and ``weight``. Every measure
returns one row per vertex (or per group) and never mixes groups.

Iterative measures (components, PageRank) run a driver loop of DataFrame
joins and aggregations; the driver only sees convergence scalars, and each
round's state is checkpointed to the shared checkpoint folder to cut lineage.
Shortest-path measures (betweenness, hop counts) replicate each graph's edge
list to batches of source vertices and search from all sources of a batch
inside ``cogroup().applyInPandas``; partial sums are added up by Spark.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gyrescope.functions import vertex_key
from gyrescope.session import checkpoint_root

SEARCH_CELLS = 1 << 18  # sources times edges that a search holds at once


def _both_directions(edges: DataFrame, group: str, *extra: str) -> DataFrame:
    fwd = edges.select(group, F.col("src_key").alias("u"), F.col("dst_key").alias("v"), *extra)
    back = edges.select(group, F.col("dst_key").alias("u"), F.col("src_key").alias("v"), *extra)
    return fwd.unionByName(back)


def group_sizes(vertices: DataFrame, group: str = "run_id") -> DataFrame:
    """(group, n): vertex count of every graph."""
    return vertices.groupBy(group).agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- degree, density


def degree_centrality(vertices: DataFrame, edges: DataFrame, *, group: str = "run_id") -> DataFrame:
    """(group, vkey, degree, degree_centrality); isolated vertices have degree 0."""
    deg = _both_directions(edges, group).groupBy(group, F.col("u").alias("vkey")).agg(
        F.count(F.lit(1)).alias("degree")
    )
    sizes = group_sizes(vertices, group)
    out = (
        vertices.select(group, "vkey")
        .join(deg, on=[group, "vkey"], how="left")
        .join(sizes, on=group)
        .select(
            group,
            "vkey",
            F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree"),
            "n",
        )
    )
    return out.select(
        group,
        "vkey",
        "degree",
        F.when(F.col("n") <= 1, F.lit(1.0))
        .otherwise(F.col("degree") / (F.col("n") - 1))
        .alias("degree_centrality"),
    )


def graph_density(vertices: DataFrame, edges: DataFrame, *, group: str = "run_id") -> DataFrame:
    """(group, nodes, edges, density) with density 2m / (n (n - 1)), 0 when n <= 1."""
    m = edges.groupBy(group).agg(F.count(F.lit(1)).alias("edges"))
    out = group_sizes(vertices, group).join(m, on=group, how="left").select(
        group,
        F.col("n").cast("long").alias("nodes"),
        F.coalesce(F.col("edges"), F.lit(0)).cast("long").alias("edges"),
    )
    return out.withColumn(
        "density",
        F.when(F.col("nodes") <= 1, F.lit(0.0)).otherwise(
            F.lit(2.0) * F.col("edges") / (F.col("nodes") * (F.col("nodes") - 1))
        ),
    )


# ---------------------------------------------------------------- clustering


def clustering_coefficient(vertices: DataFrame, edges: DataFrame, *, group: str = "run_id") -> DataFrame:
    """Weighted local clustering (geometric mean of triangle weights over the graph's max weight).

    Triangles are enumerated once each, from ordered edges a < b < c, by two
    equi-joins; the wedges per vertex are bounded by its degree.
    """
    e = edges.select(group, F.col("src_key").alias("a"), F.col("dst_key").alias("b"), F.col("weight").alias("w_ab"))
    e2 = edges.select(group, F.col("src_key").alias("a"), F.col("dst_key").alias("c"), F.col("weight").alias("w_ac"))
    e3 = edges.select(group, F.col("src_key").alias("b"), F.col("dst_key").alias("c"), F.col("weight").alias("w_bc"))
    tri = (
        e.join(e2, on=[group, "a"])
        .where(F.col("b") < F.col("c"))
        .join(e3, on=[group, "b", "c"])
        .select(group, "a", "b", "c", F.cbrt(F.col("w_ab") * F.col("w_ac") * F.col("w_bc")).alias("t"))
    )
    per_vertex = (
        tri.select(group, F.explode(F.array("a", "b", "c")).alias("vkey"), "t")
        .groupBy(group, "vkey")
        .agg(F.sum("t").alias("tsum"))
    )
    wmax = edges.groupBy(group).agg(F.max("weight").alias("wmax"))
    deg = degree_centrality(vertices, edges, group=group).select(group, "vkey", "degree")
    out = (
        deg.join(per_vertex, on=[group, "vkey"], how="left")
        .join(wmax, on=group, how="left")
        .select(
            group,
            "vkey",
            F.when(
                (F.col("degree") < 2) | F.col("wmax").isNull() | (F.col("wmax") == 0),
                F.lit(0.0),
            )
            .otherwise(
                F.lit(2.0)
                * F.coalesce(F.col("tsum"), F.lit(0.0))
                / (F.col("wmax") * F.col("degree") * (F.col("degree") - 1))
            )
            .alias("clustering"),
        )
    )
    return out


# ---------------------------------------------------------------- components


def _fingerprint(pairs: DataFrame, group: str) -> tuple:
    row = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.xxhash64(group, "a", "b") % F.lit(1 << 40)), F.lit(0)).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"])


def connected_components(
    vertices: DataFrame, edges: DataFrame, *, group: str = "run_id", max_rounds: int = 200
) -> DataFrame:
    """(group, vkey, component_key, component_size): component labelled by its smallest vkey.

    Alternating large-star / small-star rounds (Kiveris et al., 2014) contract
    every component to a star around its smallest vertex in a logarithmic
    number of rounds; each round is a few joins and grouped minimums.
    """
    checkpoint_root(vertices.sparkSession)
    pairs = edges.select(
        group,
        F.greatest("src_key", "dst_key").alias("a"),
        F.least("src_key", "dst_key").alias("b"),
    ).where(F.col("a") != F.col("b")).distinct().checkpoint()
    prev = _fingerprint(pairs, group)
    for _ in range(max_rounds):
        pairs = _small_star(_large_star(pairs, group), group).checkpoint()
        cur = _fingerprint(pairs, group)
        if cur == prev:
            break
        prev = cur
    else:
        raise RuntimeError("connected components did not converge")
    both = pairs.select(group, F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(group, F.col("b").alias("u"), F.col("a").alias("v"))
    )
    lab = both.groupBy(group, F.col("u").alias("vkey")).agg(F.min("v").alias("_m"))
    labelled = vertices.select(group, "vkey").join(lab, on=[group, "vkey"], how="left").select(
        group, "vkey", F.least(F.coalesce("_m", "vkey"), F.col("vkey")).alias("component_key")
    )
    sizes = labelled.groupBy(group, "component_key").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, on=[group, "component_key"])


def _large_star(pairs: DataFrame, group: str) -> DataFrame:
    both = pairs.select(group, F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(group, F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = both.groupBy(group, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.join(m, on=[group, "u"])
        .where(F.col("v") > F.col("u"))
        .select(group, F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(pairs: DataFrame, group: str) -> DataFrame:
    # pairs hold a > b: for vertex a, b is a smaller neighbour
    m = pairs.groupBy(group, "a").agg(F.min("b").alias("m"))
    moved = pairs.join(m, on=[group, "a"]).select(group, F.col("b").alias("x"), F.col("m").alias("y"))
    spokes = moved.where(F.col("x") != F.col("y")).select(
        group, F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")
    )
    centre = m.select(group, F.col("a"), F.col("m").alias("b"))
    return spokes.unionByName(centre).distinct()


def largest_component(components: DataFrame, *, group: str = "run_id") -> DataFrame:
    """(group, component_key, vertex_count, component_count): most vertices, smallest key on ties."""
    comp = components.groupBy(group, "component_key").agg(F.first("component_size").alias("size"))
    return comp.groupBy(group).agg(
        F.max_by(F.col("component_key"), F.struct(F.col("size"), -F.col("component_key"))).alias("component_key"),
        F.max("size").cast("long").alias("vertex_count"),
        F.count(F.lit(1)).cast("long").alias("component_count"),
    )


# ---------------------------------------------------------------- PageRank


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    group: str = "run_id",
    alpha: float = 0.85,
    tol: float = 1e-9,
    max_rounds: int = 100,
    tile: int = 80,
    steps: int = 32,
) -> DataFrame:
    """(group, vkey, pagerank): weighted PageRank over both edge directions, summing to 1 per graph.

    p(v) = (1 - alpha)/n + alpha * (sum_u p(u) w(u,v)/s(u) + Z/n), where Z is
    the rank held by vertices without positive edge weight. Those vertices
    receive nothing, so Z has the closed form D (1 - alpha) / (n - alpha D)
    for D such vertices, and the rest is a power iteration with a constant
    term per graph.

    Rounds are communication-avoiding: vertices are split into spatial tiles
    of ``tile x tile`` grid cells, and each tile receives its own vertices plus
    a halo of every vertex within ``steps`` hops (in grid cells). A tile then
    runs ``steps`` power-iteration steps locally in ``applyInPandas``; its own
    vertices end exactly where ``steps`` global steps would take them, because
    rank travels one hop per step. Each round therefore advances ``steps``
    iterations with one replication join and one grouped exchange, and no task
    holds more than ``(tile + 2 * steps * reach)**2`` cells. Stops when the
    largest relative change over a round is below ``tol``.
    """
    spark = vertices.sparkSession
    checkpoint_root(spark)
    directed = _both_directions(edges, group, "weight")
    strength = directed.groupBy(group, "u").agg(F.sum("weight").alias("s"))
    cells = vertices.select(group, "vkey", "cell_i", "cell_j")
    reach_row = (
        edges.join(cells.select(group, F.col("vkey").alias("src_key"), F.col("cell_i").alias("ai"), F.col("cell_j").alias("aj")), on=[group, "src_key"])
        .join(cells.select(group, F.col("vkey").alias("dst_key"), F.col("cell_i").alias("bi"), F.col("cell_j").alias("bj")), on=[group, "dst_key"])
        .agg(F.max(F.greatest(F.abs(F.col("ai") - F.col("bi")), F.abs(F.col("aj") - F.col("bj")))).alias("r"))
        .first()
    )
    halo = int(reach_row["r"] or 0) * steps
    sizes = group_sizes(vertices, group)
    has_out = cells.join(strength.select(group, F.col("u").alias("vkey"), "s"), on=[group, "vkey"], how="left").select(
        group, "vkey", "cell_i", "cell_j", F.coalesce(F.col("s") > 0, F.lit(False)).alias("has_out")
    )
    const = has_out.groupBy(group).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(F.when(~F.col("has_out"), 1.0).otherwise(0.0)).alias("d"),
    ).select(
        group,
        "n",
        (
            (F.lit(1.0 - alpha) + F.lit(alpha) * F.col("d") * F.lit(1.0 - alpha) / (F.col("n") - F.lit(alpha) * F.col("d")))
            / F.col("n")
        ).alias("c"),
    )

    def tile_of(cell: Column) -> Column:
        return F.floor((cell + tile // 2) / tile)  # one tile lies around cell 0, and a coarse grid fits into it

    home = F.struct(tile_of(F.col("cell_i")).alias("ti"), tile_of(F.col("cell_j")).alias("tj"))
    homes = cells.select(group, home.alias("home")).select(group, vertex_key("home.ti", "home.tj").alias("tile")).distinct()
    member = (
        cells.select(
            group,
            "vkey",
            home.alias("home"),
            F.explode(F.sequence(tile_of(F.col("cell_i") - halo), tile_of(F.col("cell_i") + halo))).alias("ti"),
            "cell_j",
        )
        .select(
            group,
            "vkey",
            "home",
            "ti",
            F.explode(F.sequence(tile_of(F.col("cell_j") - halo), tile_of(F.col("cell_j") + halo))).alias("tj"),
        )
        .select(group, "vkey", vertex_key("ti", "tj").alias("tile"), ((F.col("home.ti") == F.col("ti")) & (F.col("home.tj") == F.col("tj"))).alias("own"))
        .join(homes, on=[group, "tile"], how="left_semi")
        .join(const.select(group, "c"), on=group)
        .checkpoint()
    )
    trans = (
        directed.join(strength, on=[group, "u"])
        .where(F.col("s") > 0)
        .select(group, "u", "v", (F.lit(alpha) * F.col("weight") / F.col("s")).alias("t"))
    )
    local_trans = (
        trans.join(member.select(group, F.col("vkey").alias("v"), "tile"), on=[group, "v"])
        .join(member.select(group, F.col("vkey").alias("u"), "tile"), on=[group, "u", "tile"], how="left_semi")
        .select(F.col(group).alias("g"), "tile", "u", "v", "t")
        .checkpoint()
    )
    ranks = cells.join(sizes, on=group).select(group, "vkey", (F.lit(1.0) / F.col("n")).alias("p")).checkpoint()
    for _ in range(max_rounds):
        rows = member.join(ranks, on=[group, "vkey"]).select(F.col(group).alias("g"), "tile", "vkey", "own", "c", "p")
        solved = (
            local_trans.groupBy("g", "tile")
            .cogroup(rows.groupBy("g", "tile"))
            .applyInPandas(lambda t, r: _power_steps(t, r, steps), schema="g long, vkey long, p double, old double")
            .checkpoint()
        )
        delta = solved.agg(
            F.max(F.abs(F.col("p") - F.col("old")) / F.greatest(F.abs("p"), F.lit(1e-300))).alias("d")
        ).first()["d"]
        ranks = solved.select(F.col("g").alias(group), "vkey", "p")
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError("PageRank did not converge")
    norm = ranks.groupBy(group).agg(F.sum("p").alias("_tot"))
    return ranks.join(norm, on=group).select(group, "vkey", (F.col("p") / F.col("_tot")).alias("pagerank"))


def _power_steps(trans: pd.DataFrame, rows: pd.DataFrame, steps: int) -> pd.DataFrame:
    """Run ``steps`` local power steps on one tile and its halo; return the tile's own vertices."""
    keys = rows["vkey"].to_numpy()
    index = pd.Index(keys)
    p = rows["p"].to_numpy().astype(float)
    old = p.copy()
    c = rows["c"].to_numpy().astype(float)
    if not trans.empty:
        src = index.get_indexer(trans["u"].to_numpy())
        dst = index.get_indexer(trans["v"].to_numpy())
        t = trans["t"].to_numpy()
    else:
        src = dst = np.zeros(0, dtype=np.int64)
        t = np.zeros(0)
    for _ in range(steps):
        p = c + np.bincount(dst, weights=p[src] * t, minlength=len(keys))
    own = rows["own"].to_numpy()
    return pd.DataFrame({"g": rows["g"].to_numpy()[own], "vkey": keys[own], "p": p[own], "old": old[own]})


# ---------------------------------------------------------------- shortest paths


def _adjacency(edges: pd.DataFrame, weighted: bool):
    keys = np.unique(np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]))
    index = {int(k): i for i, k in enumerate(keys)}
    adj: list[list[tuple[int, int]]] = [[] for _ in keys]
    costs = edges["cost"].to_numpy() if weighted else np.ones(len(edges), dtype=np.int64)
    for a, b, c in zip(edges["a"].to_numpy(), edges["b"].to_numpy(), costs):
        ia, ib = index[int(a)], index[int(b)]
        adj[ia].append((ib, int(c)))
        adj[ib].append((ia, int(c)))
    return keys, index, adj


def _shortest_paths(sources: np.ndarray, starts: np.ndarray, ends: np.ndarray, costs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(cost, round) of the cheapest path from each source to each of ``n`` vertices, flat; cost -1 if there is none.

    ``ends`` and ``costs`` list the edges of vertex v from ``starts[v]`` to ``starts[v + 1]``. All sources advance
    together: each round follows the edges of the vertices that the last one made cheaper to reach.
    """
    far = np.iinfo(np.int64).max
    cost, found_in = np.full(len(sources) * n, far), np.zeros(len(sources) * n, np.int64)
    reached = np.arange(len(sources)) * n + sources
    cost[reached], changed = 0, np.zeros(len(cost), bool)
    step = 0
    while len(reached):
        step += 1
        v = reached % n
        degree = starts[v + 1] - starts[v]
        edge = np.repeat(starts[v] - np.cumsum(degree) + degree, degree) + np.arange(degree.sum())
        to, total = np.repeat(reached - v, degree) + ends[edge], np.repeat(cost[reached], degree) + costs[edge]
        better = total < cost[to]
        to = to[better]
        np.minimum.at(cost, to, total[better])
        found_in[to], changed[to] = step, True
        reached = np.flatnonzero(changed)
        changed[reached] = False
    cost[cost == far] = -1
    return cost, found_in


def _dependencies(sources: np.ndarray, starts: np.ndarray, ends: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """How much the cheapest paths from ``sources`` depend on each vertex, added up (Brandes, 2001)."""
    n = len(starts) - 1
    cost, level = _shortest_paths(sources, starts, ends, costs, n)
    by_source, begins = cost.reshape(-1, n), np.repeat(np.arange(n), np.diff(starts))
    row, edge = np.nonzero((by_source[:, begins] + costs == by_source[:, ends]) & (by_source[:, begins] >= 0))
    before, after = row * n + begins[edge], row * n + ends[edge]
    # A vertex comes after all that precede it on cheapest paths, also where paths of different lengths cost the same.
    while len(early := np.flatnonzero(level[before] >= level[after])):
        np.maximum.at(level, after[early], level[before[early]] + 1)
    order = np.argsort(level[after], kind="stable")
    before, after = before[order], after[order]
    cuts = [0, *(np.flatnonzero(np.diff(level[after])) + 1).tolist(), len(after)]
    layers = [(before[a:b], after[a:b]) for a, b in zip(cuts, cuts[1:])]
    paths, share = np.zeros(len(cost)), np.zeros(len(cost))
    paths[np.arange(len(sources)) * n + sources] = 1
    for u, v in layers:
        np.add.at(paths, v, paths[u])
    for u, v in reversed(layers):
        np.add.at(share, u, paths[u] * (1 + share[v]) / paths[v])
    share[np.arange(len(sources)) * n + sources] = 0
    return share.reshape(-1, n).sum(axis=0)


def _betweenness_batch(edges: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    if edges.empty or sources.empty:
        return pd.DataFrame({"g": pd.Series(dtype="int64"), "vkey": pd.Series(dtype="int64"), "value": pd.Series(dtype="float64")})
    a, b, cost = (edges[c].to_numpy() for c in ("a", "b", "cost"))
    keys, ends = np.unique(np.r_[a, b, b, a], return_inverse=True)
    begins, ends = ends[: 2 * len(a)], ends[2 * len(a) :]
    order = np.argsort(begins, kind="stable")
    starts = np.searchsorted(begins[order], np.arange(len(keys) + 1))
    own = pd.Index(keys).get_indexer(sources["vkey"].to_numpy())
    own = own[own >= 0]
    acc, most = np.zeros(len(keys)), max(1, SEARCH_CELLS // len(order))
    for at in range(0, len(own), most):
        acc += _dependencies(own[at : at + most], starts, ends[order], np.r_[cost, cost][order])
    nz = acc != 0
    g = int(sources["g"].iloc[0])
    return pd.DataFrame({"g": np.full(int(nz.sum()), g, dtype="int64"), "vkey": keys[nz].astype("int64"), "value": acc[nz]})


def _hops_batch(edges: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    g = int(sources["g"].iloc[0]) if not sources.empty else 0
    if edges.empty or sources.empty:
        return pd.DataFrame({"g": [g], "hop_sum": [0.0], "pairs": [0]}).iloc[0:0]
    keys, index, adj = _adjacency(edges, weighted=False)
    total = 0
    pairs = 0
    n = len(keys)
    for s in sources["vkey"].to_numpy():
        i = index.get(int(s))
        if i is None:
            continue
        dist = [-1] * n
        dist[i] = 0
        q = deque([i])
        while q:
            v = q.popleft()
            dv = dist[v] + 1
            for w, _ in adj[v]:
                if dist[w] < 0:
                    dist[w] = dv
                    total += dv
                    pairs += 1
                    q.append(w)
    return pd.DataFrame({"g": [g], "hop_sum": [float(total)], "pairs": [pairs]})


def _source_batches(sources: DataFrame, group: str, batch_size: int) -> DataFrame:
    """Assign sources to batches of about ``batch_size`` per graph, by a hash of the vertex."""
    sizes = sources.groupBy(group).agg(F.count(F.lit(1)).alias("_ns"))
    return sources.join(sizes, on=group).select(
        F.col(group).alias("g"),
        "vkey",
        F.pmod(
            F.xxhash64("vkey"), F.greatest(F.lit(1), F.ceil(F.col("_ns") / F.lit(batch_size)))
        ).alias("batch"),
    )


def _replicate_edges(edges: DataFrame, batches: DataFrame) -> DataFrame:
    keys = batches.select(F.col("g").alias("_kg"), F.col("batch").alias("_kb")).distinct()
    joined = edges.join(keys, F.col("g") == F.col("_kg"))
    return joined.select(*[F.col(c) for c in edges.columns], F.col("_kb").alias("batch"))


def path_costs(vertices: DataFrame, edges: DataFrame, *, group: str = "run_id", scale: float = 1e6) -> DataFrame:
    """Edges with an integer path cost q(a) + q(b), q = max(1, round(avg_concentration * scale))."""
    q = vertices.select(
        group,
        "vkey",
        F.greatest(F.lit(1), F.round(F.col("avg_concentration") * F.lit(scale))).cast("long").alias("q"),
    )
    qa = q.select(group, F.col("vkey").alias("src_key"), F.col("q").alias("qa"))
    qb = q.select(group, F.col("vkey").alias("dst_key"), F.col("q").alias("qb"))
    return edges.join(qa, on=[group, "src_key"]).join(qb, on=[group, "dst_key"]).select(
        group, "src_key", "dst_key", (F.col("qa") + F.col("qb")).alias("cost")
    )


def betweenness(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    group: str = "run_id",
    sources: DataFrame | None = None,
    batch_size: int = 128,
) -> DataFrame:
    """(group, vkey, betweenness): normalised betweenness with integer edge costs.

    Path costs come from :func:`path_costs`, so cheapest paths avoid polluted
    cells and ties are exact. ``sources`` (group, vkey, scale) restricts the
    sum to sampled sources, each contribution multiplied by ``scale``; by
    default every vertex is a source with scale 1.
    """
    costed = path_costs(vertices, edges, group=group).select(
        F.col(group).alias("g"), F.col("src_key").alias("a"), F.col("dst_key").alias("b"), "cost"
    )
    if sources is None:
        src = vertices.select(group, "vkey")
        scale = vertices.select(group, F.lit(1.0).alias("scale")).distinct()
    else:
        src = sources.select(group, "vkey")
        scale = sources.select(group, "scale").distinct()
    batches = _source_batches(src, group, batch_size)
    rep = _replicate_edges(costed, batches)
    partial = (
        rep.groupBy("g", "batch")
        .cogroup(batches.groupBy("g", "batch"))
        .applyInPandas(
            lambda e, s: _betweenness_batch(e, s),
            schema="g long, vkey long, value double",
        )
    )
    summed = partial.groupBy(F.col("g").alias(group), "vkey").agg(F.sum("value").alias("raw"))
    sizes = group_sizes(vertices, group)
    return (
        vertices.select(group, "vkey")
        .join(summed, on=[group, "vkey"], how="left")
        .join(sizes, on=group)
        .join(scale, on=group, how="left")
        .select(
            group,
            "vkey",
            F.when(F.col("n") <= 2, F.lit(0.0))
            .otherwise(
                F.coalesce(F.col("raw"), F.lit(0.0))
                * F.coalesce(F.col("scale"), F.lit(1.0))
                / ((F.col("n") - 1) * (F.col("n") - 2))
            )
            .alias("betweenness"),
        )
    )


def sample_sources(vertices: DataFrame, *, group: str = "run_id", max_sources: int = 256, seed: int = 42) -> DataFrame:
    """(group, vkey, scale): up to ``max_sources`` vertices per graph, uniformly by a seeded hash.

    ``scale`` is n / sources. A per-graph top-k window, limited before the
    shuffle, keeps the work bounded.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed), "vkey"), "vkey")
    sizes = group_sizes(vertices, group)
    picked = vertices.select(group, "vkey").withColumn("_r", F.row_number().over(w)).where(
        F.col("_r") <= max_sources
    )
    return picked.join(sizes, on=group).select(
        group, "vkey", (F.col("n") / F.least(F.col("n"), F.lit(max_sources))).cast("double").alias("scale")
    )


def average_path_length(
    vertices: DataFrame,
    edges: DataFrame,
    components: DataFrame,
    largest: DataFrame,
    *,
    group: str = "run_id",
    batch_size: int = 64,
) -> DataFrame:
    """(group, avg_path_length, pairs): mean hop count over ordered pairs of the largest component."""
    members = components.join(largest.select(group, "component_key"), on=[group, "component_key"], how="left_semi")
    member_keys = members.select(group, "vkey")
    sub = (
        edges.join(member_keys.withColumnRenamed("vkey", "src_key"), on=[group, "src_key"], how="left_semi")
        .select(F.col(group).alias("g"), F.col("src_key").alias("a"), F.col("dst_key").alias("b"))
    )
    batches = _source_batches(member_keys, group, batch_size)
    rep = _replicate_edges(sub, batches)
    hops = (
        rep.groupBy("g", "batch")
        .cogroup(batches.groupBy("g", "batch"))
        .applyInPandas(lambda e, s: _hops_batch(e, s), schema="g long, hop_sum double, pairs long")
        .groupBy(F.col("g").alias(group))
        .agg(F.sum("hop_sum").alias("hop_sum"), F.sum("pairs").alias("pairs"))
    )
    return (
        largest.select(group, "vertex_count")
        .join(hops, on=group, how="left")
        .select(
            group,
            F.when(F.coalesce(F.col("pairs"), F.lit(0)) == 0, F.lit(0.0))
            .otherwise(F.col("hop_sum") / F.col("pairs"))
            .alias("avg_path_length"),
            (F.col("vertex_count") * (F.col("vertex_count") - 1)).cast("long").alias("pairs"),
        )
    )
