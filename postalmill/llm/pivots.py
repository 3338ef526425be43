"""Exact Hamming distance search over 64-bit fingerprints, using pivot distance tables.

A fingerprint's coordinates are its Hamming distances to fixed reference fingerprints, the pivots.
By the triangle inequality, fingerprints within d bits differ by at most d in every coordinate. Pairs
are pruned by their largest coordinate difference, and only the remaining candidates are compared.

Coordinates also serve as blocking keys. The bits are split into d + 2 bands, and the differences of
a close pair fall within at most d of them. For pivots that are zero in those d bands, the distance
to the pivot minus the distance to zero is equal for both fingerprints. Each choice of bands thus
partitions the fingerprints into cells of equal coordinates, and every close pair shares a cell.
Oversized cells are split recursively on their free bands, so no cell is truncated or pair missed.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postalmill.llm.blocks import lengths_to_segment_ids
from postalmill.operators.joins import salted_join, union_all
from postalmill.sources.batches import materialize

N_PIVOTS = 24
MAX_CELL_SIZE = 512

PIVOTS = np.random.default_rng(0).integers(-(2**63), 2**63, N_PIVOTS)
_CELLS_PER_BATCH = 1024


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) that span each component of close, distinct `fingerprint` values.

    Each cell emits at most one edge per member, regardless of how many close pairs it contains.
    """
    n_bands = max_distance + 2
    pending = fingerprints.select(
        "fingerprint", F.lit(0).alias("cell"), F.lit(-1).cast("bigint").alias("free")
    )
    finalized, stride = [], 1
    while stride < 64:
        members = _split_cells(pending, max_distance, stride)
        sizes = members.groupBy("cell").count()
        oversized = materialize(
            sizes.where(F.col("count") > max_cell_size).select("cell")
        )
        stride *= n_bands
        # After the final split, the few remaining free bits bound the cell size.
        if not oversized.n_rows or stride >= 64:
            finalized.append(members)
            break
        finalized.append(salted_join(members, oversized.read(), ["cell"], "anti"))
        pending = materialize(
            salted_join(members, oversized.read(), ["cell"], "semi")
        ).read()

    def build_cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CELLS_PER_BATCH):
                chunk = batch.column(0)[start : start + _CELLS_PER_BATCH]
                values = chunk.flatten().to_numpy()
                cell_ids = lengths_to_segment_ids(chunk.value_lengths())
                a, b = _spanning_forest(
                    values, find_close_pairs(values, cell_ids, max_distance)
                )
                yield pa.record_batch({"a": a, "b": b})

    cells = (
        union_all(finalized)
        .groupBy("cell")
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    candidate_cells = cells.where(F.size("members") > 1).select("members")
    return candidate_cells.mapInArrow(build_cell_edges, "a bigint, b bigint")


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return a Hamming distance matrix with one row per fingerprint and one column per pivot."""
    return np.bitwise_count((fingerprints[:, None] ^ PIVOTS).view(np.uint64)).view(
        np.int8
    )


def find_close_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of same-cell pairs within `max_distance`, in batches of bounded size.

    Each cell is sorted by its first coordinate and scanned while the difference is within range.
    """
    distances = compute_pivot_distances(fingerprints)
    sort_keys = cell_ids.astype(np.int64) * 256 + distances[:, 0]
    order = np.argsort(sort_keys, kind="stable")
    distances = distances[order]
    sort_keys = sort_keys[order]
    bits = fingerprints[order].view(np.uint64)
    scan_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    left, gap = np.arange(len(order)), 1
    while len(left := left[left + gap < scan_ends[left]]):
        candidates = left[
            np.abs(distances[left] - distances[left + gap]).max(axis=1) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + gap]) <= max_distance
        ]
        yield order[matches], order[matches + gap]
        gap += 1


def _split_cells(members: DataFrame, max_distance: int, stride: int) -> DataFrame:
    """Replicate each cell member into one subcell per combination of free bands."""
    n_bands = max_distance + 2
    band_ids = np.arange(64) // stride % n_bands
    bits = np.int64(1) << np.arange(64)
    band_combos = combinations(range(n_bands), max_distance)
    masks = sorted(
        {
            int(np.bitwise_or.reduce(bits[np.isin(band_ids, bands)]))
            for bands in band_combos
        }
    )
    free_masks = F.array(*(F.col("free").bitwiseAND(mask) for mask in masks))
    exploded = members.withColumn("free", F.explode(F.array_distinct(free_masks)))
    fingerprint = F.col("fingerprint")
    fixed_mask = F.bitwise_not("free")
    coordinates = (
        F.bit_count(fingerprint.bitwiseXOR(fixed_mask.bitwiseAND(pivot)))
        - F.bit_count(fingerprint)
        for pivot in PIVOTS.tolist()
    )
    return exploded.withColumn("cell", F.xxhash64("cell", "free", *coordinates))


def _spanning_forest(
    values: np.ndarray, pairs: Iterator[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Link each value to the minimum of its component, using union-find over the index pairs."""
    distinct, node_ids = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    for left, right in pairs:
        endpoints = node_ids[np.stack([left, right])]
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    has_parent = roots != np.arange(len(distinct))
    return distinct[roots[has_parent]], distinct[has_parent]
