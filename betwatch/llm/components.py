"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from betwatch.llm.text import pinned


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id (``component``) of every id in ``links`` (a, b).

    In each pass every id moves to its smallest neighbour and links between
    ids that met disappear, until no link is left; the number of passes grows
    with the logarithm of the longest chain.
    """
    links = pinned(links.select("a", "b").where("a != b").distinct())
    members = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = pinned(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        if members is None:
            members = moves.select(F.col("a").alias("id"), F.col("to").alias("component"))
        else:
            members = pinned(
                members.join(moves, members["component"] == moves["a"], "left")
                .select("id", F.coalesce("to", "component").alias("component"))
            )
        ends = moves.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = pinned(
            links.join(moves, "a").join(ends, "b")
            .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b"))
            .where("a != b").distinct()
        )
    return members if members is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))
