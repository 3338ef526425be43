"""Connected components by randomized contraction, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.operators.joins import salted_join
from postalmill.sources.batches import materialize

# The graph shrinks on each iteration, so scale the number of tasks and files with the edge count.
_EDGES_PER_TASK = 100_000


def label_components(edges: DataFrame) -> DataFrame:
    """Label each endpoint of the undirected edges (`a`, `b`) with its component's representative.

    Returns `node` and `component`. Self-loops and edges with a null endpoint are ignored. Each
    iteration rehashes the nodes, relabels each with the lowest-hashing node among itself and its
    neighbours, and drops the resulting self-loops. The expected number of iterations is logarithmic
    (Bögeholz, Brand and Todor, 2020). Each iteration is materialized to the shared folder, and
    adjacency lists are never collected.
    """
    remaining = materialize(_normalize_edges(edges, "a", "b"))
    labels = remaining.read().toDF("node", "component").limit(0)
    iterations = []
    while remaining.n_rows:
        graph = remaining.read()
        n_tasks = 1 + remaining.n_rows // _EDGES_PER_TASK
        mapping = materialize(
            _find_min_neighbours(graph, len(iterations)).coalesce(n_tasks)
        ).read()
        iterations.append((mapping, n_tasks))
        relabelled = graph
        for endpoint in ("a", "b"):
            relabelled = salted_join(
                relabelled,
                mapping.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                keys_like=graph,
            )
        remaining = materialize(
            _normalize_edges(relabelled, "new_a", "new_b").coalesce(n_tasks)
        )
    if iterations:
        labels, _ = iterations.pop()
    for mapping, n_tasks in reversed(iterations):
        resolved = salted_join(
            mapping, labels.toDF("component", "final"), ["component"]
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
        labels = materialize(labels.coalesce(n_tasks)).read()
    return labels


def _normalize_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    valid_edges = edges.where(F.col(a) != F.col(b))
    return valid_edges.select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("offer"),
        F.least(hash_a, hash_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(F.min_by("offer", "draw").alias("component"))
