"""Connected components of a graph by distributed union-find.

Every node points at the smallest node it knows of. A round hooks each tree onto the
smallest neighbouring root and then halves the paths by following the pointer of the
pointer, so chains shorten exponentially. Rounds read and write tables; only the count
of edges that still join two trees reaches the Spark driver.

Edges between similar things are sought among the ``members`` (``bucket``, ``node``, ``root``)
of buckets, which hold what may be similar; ``root`` names the component found so far.
What the nodes stand for are sets; ``n``, the size of a set, and ``sketch``, its parity in each of
many cells, tell most unlike sets apart without reading them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``edges`` (``a``, ``b``).

    Self-loops, repeated edges and either direction are allowed; edges with a null end are
    ignored. Nodes without an edge have no row. An empty input gives an empty result.

    Each round keeps one edge per pair of trees (the ends replaced by their roots), so the
    edge list shrinks while the trees merge; the loop ends when no edge is left.
    """
    links = stored(
        edges.where("a IS NOT NULL AND b IS NOT NULL")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    parents = None
    while True:
        open_links = links.where("a != b")
        both = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select(
            "node", F.least("node", "least").alias("up")
        )
        hooks = stored(hooks)
        if hooks.isEmpty():
            break
        hooks = _flatten(hooks)
        if parents is None:
            loops = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("up"))
            parents = stored(hooks.unionByName(loops.join(hooks, "node", "left_anti")))
        else:
            parents = stored(_follow(parents, hooks))
        links = stored(
            _replace(_replace(open_links, hooks, "a"), hooks, "b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .where("a != b")
            .distinct()
        )
    if parents is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("root"))
    return parents.select("node", F.col("up").alias("root"))


def mixed_buckets(members: DataFrame) -> DataFrame:
    """The ``members`` of buckets whose nodes belong to several components."""
    within = Window.partitionBy("bucket")
    ends = members.select("bucket", "node", "root", F.min("root").over(within).alias("_r"), F.max("root").over(within).alias("_s"))
    return ends.where("_r != _s").select("bucket", "node", "root")


def closest_pivots(members: DataFrame, turn: int) -> DataFrame:
    """Pairs (``a``, ``b``) of each node and the pivot of another component that shares most buckets with it.

    Each bucket has two pivots, others every turn. A node is in one pair for itself, however large
    its buckets are and however many it is in, so the pairs never outnumber the nodes.
    """
    place, within = F.struct(F.xxhash64(F.lit(turn), "node"), "node", "root"), Window.partitionBy("bucket")
    ends = members.select("node", "root", F.array(F.min(place).over(within), F.max(place).over(within)).alias("ends"))
    met = ends.withColumn("pivot", F.explode("ends")).where("root != pivot.root").select("node", F.col("pivot.node").alias("pivot"))
    shared = met.groupBy("node", "pivot").agg(F.count("*").alias("shared"))
    best = shared.groupBy("node").agg(F.max_by("pivot", F.struct("shared", "pivot")).alias("pivot"))
    return best.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()


def may_link(percent: int, cells: int) -> Column:
    """False only where sizes and sketches rule out a link: |A xor B| <= (1-t)/(1+t) * (|A|+|B|)."""
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    differing = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(cells // 64)), F.lit(0))
    return (100 * small >= percent * large) & (differing * (100 + percent) <= (100 - percent) * (small + large))


def nearest_pivots(members: DataFrame, sets: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of each node and the most similar pivot of another component, if they may be linked.

    Every bucket has two pivots of its own, so a node sees two for each of its buckets and finds a
    large group of near copies that it belongs to. Their ``sets`` (``node``, ``n``, ``sketch``) are
    compared in place; at most one pair for each node comes out.
    """
    rows, within = members.join(sets, "node"), Window.partitionBy("bucket")
    place = F.struct(F.xxhash64(F.lit(turn), "bucket", "node"), "node", "root", "n", "sketch")
    ends = rows.select(
        "node", "root", "n", "sketch", F.array(F.min(place).over(within), F.max(place).over(within)).alias("ends")
    )
    met = ends.withColumn("pivot", F.explode("ends")).where("root != pivot.root")
    differing = F.aggregate(F.zip_with("sketch", "pivot.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    apart = met.select("node", F.col("pivot.node").alias("pivot"), (differing / (F.col("n") + F.col("pivot.n"))).alias("apart"))
    best = apart.groupBy("node").agg(F.min(F.struct("apart", "pivot")).alias("best")).where(F.col("best.apart") * (100 + percent) <= 100 - percent)
    best = best.select("node", F.col("best.pivot").alias("pivot"))
    return best.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()


def open_pairs(members: DataFrame, sets: DataFrame, percent: int, cells: int) -> DataFrame:
    """All pairs (``a``, ``b``) of nodes in different components that share a bucket and may be linked."""
    rows = stored(members.join(sets, "node"))
    a, b = (rows.select("bucket", *[F.col(c).alias(f"{c}_{end}") for c in ("node", "root", "n", "sketch")]) for end in "ab")
    met = a.join(b, "bucket").where((F.col("node_a") < F.col("node_b")) & (F.col("root_a") != F.col("root_b")) & may_link(percent, cells))
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def merged(members: DataFrame, links: DataFrame) -> DataFrame:
    """The ``members`` that are still in mixed buckets once ``links`` join their components."""
    roots = connected_components(links)
    return stored(mixed_buckets(members.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))))


def _follow(parents: DataFrame, hooks: DataFrame) -> DataFrame:
    """Replace each pointer by what ``hooks`` says about the node it points at."""
    ups = hooks.select(F.col("node").alias("_n"), F.col("up").alias("_u"))
    return parents.join(ups, parents["up"] == ups["_n"], "left").select("node", F.coalesce("_u", "up").alias("up"))


def _flatten(hooks: DataFrame) -> DataFrame:
    """Follow pointers until each leads to a root; pointers only go down, so there are no cycles."""
    while True:
        ups = hooks.select(F.col("node").alias("_n"), F.col("up").alias("_u"))
        moved = hooks.join(ups, hooks["up"] == ups["_n"], "left").select(
            "node", F.coalesce("_u", "up").alias("up"), (F.coalesce("_u", "up") != F.col("up")).alias("moved")
        )
        moved = stored(moved)
        hooks = moved.select("node", "up")
        if moved.where("moved").isEmpty():
            return hooks


def _replace(links: DataFrame, hooks: DataFrame, end: str) -> DataFrame:
    ups = hooks.select(F.col("node").alias("_n"), F.col("up").alias("_u"))
    return links.join(ups, links[end] == ups["_n"], "left").withColumn(end, F.coalesce("_u", end)).drop("_n", "_u")
