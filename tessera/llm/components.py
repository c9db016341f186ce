"""Connected components of a graph that is a table of links, without bringing any of it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of the links ``u, v`` (integers), each component named by its least node.

    Alternates two steps until every component is a star around its least node: every node links its larger
    neighbours to the least node it knows, then links itself and its smaller neighbours to that. The least
    nodes are written down before each join, so that a node with very many links can be split over tasks.
    No link, no row.
    """
    edges = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = cut_lineage(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        # In a star, the centre has larger neighbours only, and any other node has the centre only.
        settled = (F.min("v") > F.first("u")) | (F.min("v") == F.max("v"))
        least = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"), settled.alias("settled")))
        if least.where("NOT settled").isEmpty():
            return least.select(F.col("u").alias("node"), F.col("least").alias("component"))
        large = cut_lineage(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")))
        least = cut_lineage(large.groupBy("u").agg(F.min("v").alias("least")))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v")
        edges = cut_lineage(small.union(least).distinct())
