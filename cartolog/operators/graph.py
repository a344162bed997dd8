"""Connected components with the alternating large-star / small-star rounds
of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).

Each round is a few grouped minimums and joins over the edge list, so no
vertex's neighbourhood is ever gathered in one place; the number of rounds
grows with the logarithm of the graph size, not with its diameter.  The edge
list is stored after every round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartolog.operators.joins import skew_split_join
from cartolog.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of u's neighbourhood."""
    sym = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    bigger = sym.where(F.col("dst") > F.col("src"))
    return skew_split_join(bigger, m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).where(F.col("u") != F.col("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    j = oriented.join(m, "u")
    out = j.select(F.col("v").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    )
    return out.where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every vertex with an edge points to exactly one smaller centre
    and no centre points anywhere: then each star is one component."""
    per_leaf = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.max("dst").alias("hi"))
    centres = edges.select(F.col("dst").alias("src")).distinct()
    bad = per_leaf.where((F.col("n") > 1) | (F.col("hi") > F.col("src"))).select("src").unionByName(
        per_leaf.select("src").join(centres, "src", "left_semi")
    )
    return bad.isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex that has an edge; the component is
    the smallest vertex id in it.  ``edges`` has columns src and dst."""
    e = stored(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "edges")
    while not _is_star_forest(e):
        e = stored(_small_star(_large_star(e)), "edges")
    leaves = e.select(F.col("src").alias("vertex"), F.col("dst").alias("component"))
    roots = e.select(F.col("dst").alias("vertex"), F.col("dst").alias("component")).distinct()
    return leaves.unionByName(roots)


def road_network_components(ways: DataFrame) -> DataFrame:
    """Components of highway ways linked through shared nodes.

    Each node links its ways to the smallest way id using it (a star per
    node, never all pairs); a way sharing no node is its own component.
    """
    roads = ways.where(F.map_contains_key("tags", F.lit("highway")))
    uses = roads.select(F.col("id").alias("way"), F.explode("refs").alias("node")).distinct()
    hub = uses.groupBy("node").agg(F.min("way").alias("hub"))
    edges = skew_split_join(uses, hub, "node").select(F.col("way").alias("src"), F.col("hub").alias("dst")).where(F.col("src") != F.col("dst"))
    comp = connected_components(edges)
    all_ways = roads.select(F.col("id").alias("way_id"))
    labelled = all_ways.join(comp.withColumnRenamed("vertex", "way_id"), "way_id", "left").select(
        "way_id", F.coalesce("component", "way_id").alias("component_id")
    )
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_ways"))
    return skew_split_join(labelled, sizes, "component_id").select("way_id", "component_id", "component_ways")
