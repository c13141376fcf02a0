"""Connected components of a graph that is only ever held in pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import work_root


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge to another one, where the
    component is its smallest node.  ``edges`` has two columns of one type;
    direction, repeats, loops and null ends do not matter.

    Each round links every node's larger neighbours to its smallest one, then
    every node's smaller neighbours likewise, until only stars remain.  The
    number of rounds grows with the logarithm of the graph's size."""
    a, b = edges.columns
    work_root(edges.sparkSession)
    stars = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .distinct().checkpoint())
    seen = None
    while (now := stars.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)")))
           .first()) != seen and now[0]:
        seen = now
        both = stars.union(stars.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least"))
        up = (both.join(least, "node").where(F.col("component") > F.col("node"))
              .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
              .distinct())
        least = up.groupBy("node").agg(F.min("component").alias("least"))
        links = up.join(least, "node")
        stars = (links.select(F.explode(F.array(
            F.struct("node", F.col("least").alias("component")),
            F.struct(F.col("component").alias("node"), F.col("least").alias("component")))).alias("link"))
            .select("link.*").where(F.col("node") != F.col("component")).distinct().checkpoint())
    return stars
