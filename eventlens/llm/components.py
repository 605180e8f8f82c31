"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from eventlens.llm.lookup import Lookup, build_lookup_entries
from eventlens.llm.tables import materialize_compacted

CHECKPOINT_INTERVAL = 4


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of numeric node ids. The edge count never grows, and the number
    of steps is logarithmic in component size. Most steps materialize only the unconverged nodes.
    """
    pairs = input_edges.toDF("a", "b").filter(col("a") != col("b"))
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    node = col("node")
    root = col("root")
    min_neighbor = col("around.lowest")
    for step in count():
        if step % CHECKPOINT_INTERVAL == 0:
            edges = materialize_compacted(edges.distinct() if step else edges)
        arcs = edges.union(edges.select("root", "node"))
        # The graph has converged to a star forest once no node has a smaller neighbor plus any other.
        bounds = build_lookup_entries(
            arcs, "node", F.min("root").alias("lowest"), F.max("root").alias("top")
        )
        unconverged = Lookup(
            bounds.filter("lowest < key and lowest < top").drop("top"), demand=bounds
        )
        if not unconverged.count:
            return materialize_compacted(edges.distinct())
        if step % 2:
            edges = unconverged.attach(edges, root, "around")
            new_node = node
        else:
            edges = unconverged.attach(edges, node, "around")
            new_node = when(root != min_neighbor, root).otherwise(node)
        edges = edges.select(
            new_node.alias("node"), coalesce(min_neighbor, root).alias("root")
        )
