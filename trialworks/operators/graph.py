"""Connected components of an undirected graph held as DataFrames.

Every task first joins the edges it reads into stars: each node is tied to the smallest node
that these edges reach from it. A node has at most one tie per task then, however many edges
it had, so hub nodes are no hot keys. Ties of a node from several tasks are brought together
at the smallest one, and every node moves on to what its own tie is tied to, which halves the
way along a chain. The rounds end when each node is tied to one that has no tie itself: the
smallest of its component. Small graphs are done after few short jobs. The ties of each round
are stored in the session's checkpoint folder, so a lost executor repeats one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialworks.session import scratch_path

# Nodes whose ties a task holds at a time.
NODES_HELD = 500_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (any direction).
    Edges whose ends are not both nodes are ignored.
    """
    node_ids = nodes.select("node").distinct()
    valid = (
        edges.select("src", "dst")
        .join(node_ids.withColumnRenamed("node", "src"), "src", "left_semi")
        .join(node_ids.withColumnRenamed("node", "dst"), "dst", "left_semi")
    )
    labels = node_ids.join(linked_components(valid), "node", "left")
    return _stored(labels.select("node", F.coalesce("component", "node").alias("component")))


def linked_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges`` that are not the smallest of their component."""
    links = edges.select("src", "dst")
    while True:
        ties = _stored(
            _stars(links.where("src != dst")).groupBy("node").agg(F.collect_set("component").alias("met"))
            .select("node", F.array_min("met").alias("component"), "met")
        )
        above = ties.select(F.col("node").alias("component"), F.col("component").alias("higher"))
        moved = _stored(
            ties.join(above, "component", "left").select(
                "node",
                F.coalesce("higher", "component").alias("component"),
                F.array_remove("met", F.col("component")).alias("others"),
                F.col("higher").isNotNull().alias("moved"),
            )
        )
        if moved.where("moved or size(others) > 0").isEmpty():
            return moved.select("node", "component")
        ends = F.explode(F.concat(F.array("node"), "others"))
        links = moved.select(ends.alias("src"), F.col("component").alias("dst"))


def _stars(edges: DataFrame) -> DataFrame:
    """``(node, component)``: each node with the smallest one that edges of the same task reach."""

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict = {}

        def top(node):
            while (higher := above.get(node, node)) != node:
                above[node] = above.get(higher, higher)
                node = higher
            return node

        def ties(kind: pa.DataType) -> pa.RecordBatch:
            found = [pa.array(list(above), kind), pa.array([top(node) for node in list(above)], kind)]
            above.clear()
            return pa.RecordBatch.from_arrays(found, ["node", "component"])

        kind = None
        for batch in batches:
            kind = batch.column("src").type
            for a, b in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist()):
                a, b = top(a), top(b)
                if a != b:
                    above[max(a, b)] = min(a, b)
            if len(above) > NODES_HELD:
                yield ties(kind)
        if above:
            yield ties(kind)

    kind = edges.schema["src"].dataType.simpleString()
    return edges.mapInArrow(tie, f"node {kind}, component {kind}")


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
