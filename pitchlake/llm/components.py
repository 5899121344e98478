"""Connected components of a graph stored as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.relational import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from every linked node: (node, component).

    Alternates two star contractions: each node's larger neighbours are hung
    below its smallest neighbour, then its smaller ones are. Both keep the
    components as they are and need a number of steps that grows with the
    logarithm of the longest chain. Links with a NULL end or equal ends are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    edges, before = materialize(edges.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if tuple(state) == before or state[0] == 0:
            break
        before = tuple(state)
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        roots = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(roots, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionByName(roots.select("u", F.col("m").alias("v"))).distinct())
    return edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("component")),
                                          F.struct(F.col("v").alias("node"), F.col("v").alias("component")))).alias("x")
                        ).select("x.*").distinct()
