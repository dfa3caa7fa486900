"""Connected clusters of devices linked through shared places.

The graph has one node per device and per place and an edge for every device seen at a
place. Components are found with the alternating large-star / small-star contraction
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014): each round
is two aggregations and two joins over the edge list and reconnects every node towards
the smallest node it can see, until the graph is a forest of stars whose centres are the
component minima. Rounds grow with the logarithm of the component size, not its diameter.

Device ids are prefixed ``0`` and places ``1``, so the smallest node of a component is its
smallest device id. Aggregations combine map-side, so a place shared by a third of all
devices is reduced before its shuffle; edges are checkpointed to the shared folder every
round, which cuts the lineage and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitwatch.session import shared_work_dir

# A node with more than this share of all edges is hot. At most twice the inverse can be.
HOT_SHARE = 0.002
# A graph up to this size fits in one task, which then needs no shuffles.
ONE_TASK_EDGES = 200_000


def _with_minimum(edges: DataFrame, node: str, smallest: DataFrame, hot_degree: float) -> DataFrame:
    """Add to every edge the minimum ``m`` of its ``node``.

    All edges of a node would meet in one task of a plain join. The minima of hot nodes, whose
    number is bounded by ``HOT_SHARE``, are broadcast instead, so those edges stay where they are.
    ``hot_degree`` is 0 for a graph that one task handles.
    """
    if not hot_degree:
        return edges.join(smallest.drop("degree"), node)
    hot = F.broadcast(smallest.where(F.col("degree") > hot_degree).drop("degree"))
    rest = smallest.where(F.col("degree") <= hot_degree).drop("degree")
    return edges.join(hot, node).unionByName(
        edges.join(hot, node, "left_anti").join(rest, node))


def _large_star(edges: DataFrame, hot_degree: float) -> DataFrame:
    """Connect every node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    if not hot_degree:
        both = both.coalesce(1)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"),
                                     F.count("*").alias("degree"))
    # Repeated edges are left for the small-star step, which removes them in its own shuffle.
    return (_with_minimum(both, "u", smallest, hot_degree).where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame, hot_degree: float) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of those neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("degree"))
    moved = (_with_minimum(edges, "a", smallest, hot_degree).where(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    stars = moved.unionByName(smallest.select("a", F.col("m").alias("b")))
    return (stars if hot_degree else stars.coalesce(1)).distinct()


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and a hash of the set, equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first())


def star_forest(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected components of the pairs ``(a, b)``: one row per node that is not the smallest
    of its component, with that smallest node in ``b``.

    Pairs may repeat and stand in either order; NULLs and loops are ignored. Raises if the
    contraction has not settled after ``max_rounds`` rounds rather than return partial results.
    """
    shared_work_dir(edges.sparkSession)
    graph = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    size, content = _fingerprint(graph)
    for _ in range(max_rounds):
        if not size:
            return graph
        hot_degree = HOT_SHARE * size if size > ONE_TASK_EDGES else 0
        if not hot_degree:
            graph = graph.coalesce(1)
        graph = _small_star(_large_star(graph, hot_degree), hot_degree).checkpoint()
        before, (size, content) = (size, content), _fingerprint(graph)
        if before == (size, content):
            return graph
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def connected_device_clusters(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """One row per device: ``cluster`` (smallest device id of its component in binary
    order) and the numbers of devices and places in that component.

    ``edges`` holds ``(uid, poi_hash)`` pairs without NULLs.
    """
    graph = star_forest(edges.select(F.concat(F.lit("1"), "poi_hash").alias("a"),
                                     F.concat(F.lit("0"), "uid").alias("b")), max_rounds)
    # A star forest: every node but a centre has one edge, to its component's centre.
    centres = graph.select(F.col("b").alias("a")).distinct().withColumn("b", F.col("a"))
    members = graph.unionByName(centres).distinct()
    sizes = members.groupBy("b").agg(
        F.count_if(F.col("a").startswith("0")).alias("cluster_devices"),
        F.count_if(F.col("a").startswith("1")).alias("cluster_places"))
    return (members.where(F.col("a").startswith("0")).join(sizes, "b")
            .select(F.substring("a", 2, 1 << 30).alias("uid"),
                    F.substring("b", 2, 1 << 30).alias("cluster"),
                    "cluster_devices", "cluster_places"))
