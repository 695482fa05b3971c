"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in component size, the edge count never grows, and no task holds a whole component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from dockledger.operators.relational import join_lookup
from dockledger.runtime.workspace import Materializer, materialize


def find_connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    `edges` has the same two columns and is treated as undirected. A component's smallest node has
    no output row. `materializer` persists the edges between steps.
    """
    edges = materializer(
        edges.filter(col("node") != col("parent"))
        .select(greatest("node", "parent"), least("node", "parent"))
        .toDF("node", "parent")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materializer(_large_star(materializer(_small_star(edges))))
    return edges


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    return (
        join_lookup(edges, _get_min_parents(edges), "node")
        .select(
            when(col("parent") == col("lowest"), col("node"))
            .otherwise(col("parent"))
            .alias("node"),
            col("lowest").alias("parent"),
        )
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return (
        join_lookup(edges, grandparents, "parent", "left")
        .select("node", coalesce("lowest", "parent").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("links"), F.min("end").alias("first_end")
    )
    return degrees.filter((col("first_end") == 0) & (col("links") > 1)).isEmpty()
