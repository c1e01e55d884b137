"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import keep


def _rank(turn: int, node: str) -> Column:
    """A random order of the nodes, another one each turn."""
    return F.struct(F.xxhash64(F.lit(turn), node), F.col(node).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``id``, ``component`` (the smallest id reachable) for every id in links ``a``, ``b``.

    Each turn moves every node to the first in a random order among itself and its
    neighbours; links within a node go, and those between the same two nodes become one.
    So the links shrink by a steady factor, long chains included, until none is left.
    Neighbours are folded by partial aggregation, so a node with very many links is no hot
    task.
    """
    edges = keep(links.where("a <> b").select("a", "b").distinct(), "links")
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    names = keep(ends.select("id", F.col("id").alias("name")), "names")
    turn = 0
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        moves = keep(
            both.groupBy("a").agg(F.min(_rank(turn, "b")).alias("first"))
            .select("a", F.least("first", _rank(turn, "a"))["node"].alias("to")),
            "moves",
        )
        from_a = moves.select("a", F.col("to").alias("to_a"))
        from_b = moves.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = keep(
            edges.join(from_a, "a").join(from_b, "b").where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(),
            "links",
        )
        names = keep(
            names.join(moves, names["name"] == moves["a"], "left").select("id", F.coalesce("to", "name").alias("name")), "names"
        )
        turn += 1
    smallest = keep(names.groupBy("name").agg(F.min("id").alias("component")), "smallest")
    return names.join(smallest, "name").select("id", "component")
