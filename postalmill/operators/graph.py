"""Chain resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to the cluster's shared storage. This truncates the query plan and
limits recomputation after an executor failure to part of one iteration.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from postalmill.operators.joins import salted_join, union_all
from postalmill.sources.batches import materialize


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow links (`node`, `target`), one per node, to each chain's terminal node.

    Returns `node`, `end` and `n_steps`. The last two are null for nodes that are on a cycle or lead
    into one. Uses pointer jumping: each iteration doubles the distance and skips resolved nodes.
    """
    pending = links.select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("n_steps"),
        F.lit(False).alias("at_end"),
    )
    resolved: list[DataFrame] = []
    while True:
        next_hops = union_all([pending, *resolved]).select(
            F.col("node").alias("target"),
            F.struct("target", "n_steps", "at_end").alias("onward"),
        )
        advanced = salted_join(pending, next_hops, ["target"]).select(
            "node",
            F.coalesce("onward.target", "target").alias("target"),
            (F.col("n_steps") + F.coalesce("onward.n_steps", F.lit(0))).alias(
                "n_steps"
            ),
            F.coalesce("onward.at_end", F.lit(True)).alias("at_end"),
        )
        progress = Observation()
        checkpoint = materialize(
            advanced.observe(progress, F.count_if("at_end").alias("n_at_end"))
        )
        df = checkpoint.read()
        resolved.append(df.where("at_end"))
        pending = df.where(~F.col("at_end"))
        # If no node was resolved, only cycles remain: any longer chain would have a suffix
        # short enough to resolve in this iteration.
        if not checkpoint.n_rows or progress.get["n_at_end"] in (0, checkpoint.n_rows):
            break
    return union_all([pending, *resolved]).select(
        "node",
        F.when(F.col("at_end"), F.col("target")).alias("end"),
        F.when(F.col("at_end"), F.col("n_steps")).alias("n_steps"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (`a`, `b`) with its component's representative.

    Returns `node` and `component`. Uses randomized contraction: each iteration ranks nodes by a
    newly seeded hash, relabels each with the lowest-ranked node it is known to reach, and drops
    self-loops. Even if only direct neighbours are known, this shrinks a long path by a constant
    factor (Bögeholz, Brand and Todor, 2020). When connected nodes sort close together, a single
    iteration resolves nearly all of them.
    """
    mappings: list[DataFrame] = []
    remaining = materialize(edges.select("a", "b"))
    for seed in count():
        mapping = materialize(_label_batch_components(remaining.read(), seed)).read()
        mappings.append(mapping)
        remaining = materialize(_relabel_edges(remaining.read(), mapping))
        if not remaining.n_rows:
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = salted_join(mapping, final_labels, ["component"]).select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _label_batch_components(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-ranked node reachable within any single Arrow batch."""

    def find_component_roots(node_ids: list[str], ranks: list[int]) -> list[int]:
        """Run union-find over the endpoints of n edges, where i and n + i form an edge."""
        first_seen: dict[str, int] = {}
        parent = [
            first_seen.setdefault(node_id, i) for i, node_id in enumerate(node_ids)
        ]

        def find(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        n_edges = len(node_ids) // 2
        for edge in range(n_edges):
            low, high = sorted(
                (find(edge), find(n_edges + edge)), key=ranks.__getitem__
            )
            parent[high] = low
        return [find(i) for i in range(len(node_ids))]

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = pa.concat_arrays(batch.columns)
            node_ids = nodes.field("name").to_pylist()
            ranks = nodes.field("place").to_pylist()
            roots = nodes.take(
                pa.array(find_component_roots(node_ids, ranks), pa.int64())
            )
            yield pa.record_batch([nodes.field("node"), roots], ["node", "offer"])

    ranked = edges.orderBy("a", "b").select(
        [
            F.struct(
                F.xxhash64(endpoint, F.lit(seed)).alias("place"),
                F.to_json(F.array(endpoint)).alias("name"),
                F.col(endpoint).alias("node"),
            ).alias(endpoint)
            for endpoint in ("a", "b")
        ]
    )
    schema = ranked.select("a.node", F.col("a").alias("offer")).schema
    candidate_labels = ranked.mapInArrow(label_batches, schema)
    return candidate_labels.groupBy("node").agg(
        F.min("offer")["node"].alias("component")
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = edges
    for endpoint in ("a", "b"):
        joined = salted_join(
            joined,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            keys_like=edges,
        )
    cross_component_edges = joined.where(F.col("new_a") != F.col("new_b"))
    return cross_component_edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()
