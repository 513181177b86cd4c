"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.sources.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (two long columns), component = its smallest node.

    Alternates two steps until the links no longer change.  In the first,
    every node links its larger neighbours to its smallest neighbour; in the
    second, its smaller ones.  Both keep the graph connected and shrink its
    diameter, so the number of passes grows with the logarithm of the longest
    chain, and no step holds a node's neighbours in memory: each is a minimum
    per node (combined before the shuffle) and a join that adaptive execution
    splits where a node has very many links.  Self-links and repeats are
    allowed; a null on either side drops the link.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    edges, before = staged(edges, "links"), None
    while (now := _signature(edges)) != before:
        before = now
        edges = staged(_link_smaller(_link_larger(edges)), "links")
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    smallest = edges.select(F.explode(F.array(
        F.struct(F.col("hi").alias("node"), F.col("lo").alias("least")),
        F.struct(F.col("lo").alias("node"), F.col("lo").alias("least")))).alias("x")).groupBy(
        F.col("x.node").alias("node")).agg(F.min("x.least").alias("least"))
    return edges.join(smallest, edges["lo"] == smallest["node"]).select("hi", F.col("least").alias("lo")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = edges.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
    moved = edges.join(smallest, edges["hi"] == smallest["node"]).where("lo != least").select(
        F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.unionByName(smallest.select(F.col("node").alias("hi"), F.col("least").alias("lo"))).distinct()
