"""Connected components of a graph whose links do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aisle.llm.tables import saved


def _smaller(links: DataFrame) -> DataFrame:
    """The smallest smaller neighbour of every node that has one."""
    return saved(links.groupBy("high").agg(F.min("low").alias("least")), "components-least")


def _oriented(links: DataFrame, one: str, other: str) -> DataFrame:
    """Distinct links between different nodes, the larger node first."""
    return (
        links.select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
        .filter("high > low")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(high, low)`` but the smallest of each component.

    The component is its smallest node.  Each round hangs the neighbours of a
    node under the smallest of them, first those above it, then those below,
    until every component is a star.  A node with very many links is never
    grouped: only minima are, and the joins read saved tables, whose hot keys
    Spark may split.
    """
    links = saved(_oriented(links, "high", "low"), "components-links")
    while True:
        # Neighbours above a node move under its smallest neighbour below.
        least = _smaller(links).select(F.col("high").alias("low"), "least")
        raised = links.join(least, "low", "left").select(
            "high", F.coalesce("least", "low").alias("low"), F.col("least").isNotNull().alias("moved")
        )
        raised = saved(raised, "components-raised")
        if not raised.filter("moved").head(1):
            # No node is both above one and below another: count each once.
            least = links.groupBy("high").agg(F.min("low").alias("low"), F.count("*").alias("n"))
            if not least.filter("n > 1").head(1):
                return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        # Neighbours below a node move under the smallest of them, and so does the node.
        joined = raised.select("high", "low").join(_smaller(raised), "high")
        links = saved(
            _oriented(joined.select("low", "least"), "low", "least").union(
                _oriented(joined.select("high", "least"), "high", "least")
            ).distinct(),
            "components-links",
        )
