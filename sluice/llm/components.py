"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import save


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: join the neighbours of each node to their smallest node.

    With ``larger`` every node passes its smallest neighbour on to the
    neighbours above it; otherwise to those below it and to itself.
    """
    if larger:
        around = links.union(links.select("low", "high"))
    else:
        around = links
    around = around.toDF("node", "near")
    least = save(around.groupBy("node").agg(F.min("near").alias("least")), "components")
    least = least.select("node", F.least("node", "least").alias("least"))
    pairs = around.join(least, "node")
    if larger:
        found = pairs.filter("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        found = pairs.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
            least.select("node", "least"))
    return save(found.filter("high <> low").distinct(), "components")


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two integer columns, one link a row, in any order and
    direction.  The result has ``node`` and ``component``, without nodes that
    no link names (a link from a node to itself names none).

    Large-star and small-star steps alternate (Kiveris et al., 2014) until the
    links no longer change; each is one grouped minimum and one join, and the
    number of rounds grows with the logarithm of the number of nodes.  A node
    with very many neighbours is one hot key of a join against a table with a
    row per node, which adaptive execution splits.
    """
    a, b = (F.col(c) for c in links.columns)
    links = save(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                 .filter("high <> low").distinct(), "components")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = _star(_star(links, larger=True), larger=False)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
