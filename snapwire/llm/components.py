"""Connected components of a link table, by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwire.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links(a long, b long)``: rows ``(id, component)``.

    ``component`` is the smallest id of the component.  In each round every node joins the
    neighbour (or itself) that comes first in an order of that round, random in every second one, and links between
    joined nodes fall away; the number of nodes shrinks by a constant factor each round, so
    that rounds grow with the logarithm of the component size whatever its shape.  Links to
    one node are summed up before they are shuffled.  An empty table gives no rows; links
    with a null end count as none, links from a node to itself only name the node.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    rounds: list[DataFrame] = []
    while True:
        # by turns, the smallest id comes first: stars around it end in one round
        first = F.xxhash64("b", F.lit(len(rounds))) if len(rounds) % 2 else F.col("b")
        order = F.struct(first.alias("h"), F.col("b").alias("id"))
        ends = links.select(F.explode(F.expr("array(struct(a, b), struct(b as a, a as b), struct(a, a as b), struct(b as a, b))")).alias("e")).select("e.*")
        joined = materialize(ends.groupBy(F.col("a").alias("id")).agg(F.min(order)["id"].alias("to")), "joined")
        rounds.append(joined)
        links = materialize(
            links.join(joined.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(joined.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if links.isEmpty():
            break
    labels = rounds.pop()
    while rounds:
        labels = rounds.pop().join(labels.select(F.col("id").alias("to"), F.col("to").alias("root")), "to", "left").select(
            "id", F.coalesce("root", "to").alias("to"))
    labels = materialize(labels, "labels")
    smallest = labels.groupBy("to").agg(F.min("id").alias("component"))
    return materialize(labels.join(smallest, "to").select("id", "component"), "components")
