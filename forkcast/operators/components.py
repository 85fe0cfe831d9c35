"""Connected components of a link table that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.session import Scratch, checkpointed


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def _pull_up(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_lowest(both), "a")
            .where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")))


def _pull_down(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    lowest = _lowest(links)
    return (links.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(lowest.select("a", F.col("m").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` holds two columns of one orderable type; a row links its two
    values.  Returns ``node``, ``component``: one row per value that is linked
    to another one, with the smallest value it reaches (itself included).

    Links are rewritten to stars around ever smaller nodes until nothing
    changes, which takes a number of rounds that grows with the logarithm of
    the nodes.  Every round only joins each node's links to one minimum per
    node, so a node with very many links never has to be gathered in one task.
    Repeated links, links of a value to itself and nulls are ignored; an empty
    table gives an empty result.
    """
    a, b = links.columns
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull().alias("x"), F.col(b).isNotNull().alias("y"))
             .where("x and y and a <> b").select("a", "b").distinct())
    with Scratch(links.sparkSession, "components") as scratch:
        links, seen = scratch.keep(links), None
        while True:
            now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
            if now == seen or now[0] == 0:
                break
            seen = now
            links = scratch.keep(_pull_down(_pull_up(links).distinct()).distinct())
        stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        return checkpointed(stars.union(stars.select("component", "component").distinct()))
