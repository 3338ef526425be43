import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from postalmill.llm import queries
from postalmill.llm.components import label_components
from postalmill.llm.pivots import (
    find_close_pairs,
    compute_pivot_distances,
    find_spanning_edges,
)
from postalmill.llm.simhash import drop_near_duplicates, group_fingerprints, simhash
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    prose,
    reference_connected_components,
    read_table_rows,
    split_words,
)


def plain_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def make_clustered_fingerprints(seed, n):
    """Generate clusters of fingerprints by flipping up to four bits of earlier ones."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    while len(fingerprints) < n:
        bits_to_flip = rng.sample(range(64), rng.randint(0, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return fingerprints


def to_signed_int64(fingerprints):
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_simhash_matches_reference_on_edge_case_texts(spark):
    rows = collect_sorted_by_id(
        make_documents(spark, EDGE_CASE_TEXTS).withColumn("print", simhash("text"))
    )
    assert [row.print % 2**64 for row in rows] == list(
        map(plain_simhash, EDGE_CASE_TEXTS)
    )


def test_pivots_prune_distant_pairs_without_false_negatives():
    fingerprints = make_clustered_fingerprints(0, 300)
    pair_batches = find_close_pairs(
        to_signed_int64(fingerprints), np.zeros(300, int), 2
    )
    assert {frozenset(pair) for batch in pair_batches for pair in zip(*batch)} == {
        frozenset((a, b))
        for a, b in combinations(range(300), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    }
    distances = compute_pivot_distances(
        np.random.default_rng(1).integers(-(2**63), 2**63, 5_000)
    )
    assert np.abs(distances[1:] - distances[:-1]).max(axis=1).min() > 2


@pytest.mark.parametrize(
    ("max_distance", "max_cell_size"), [(0, 512), (2, 512), (2, 3), (3, 20)]
)
def test_groups_match_brute_force(spark, max_distance, max_cell_size):
    fingerprints = make_clustered_fingerprints(max_cell_size, 400)
    df = make_df(
        spark,
        enumerate(to_signed_int64(fingerprints).tolist()),
        "key bigint, fingerprint bigint",
    )
    result_df = group_fingerprints(df, max_distance, max_cell_size).select(
        "key", "component_id"
    )
    assert_same_rows(
        result_df,
        brute_force_groups(dict(enumerate(fingerprints)), max_distance).items(),
    )


def test_dense_cluster_yields_few_edges_per_node(spark):
    cluster_df = spark.range(2**12).toDF("fingerprint")
    n_close_pairs = 2**12 * (12 + 66) // 2
    assert 2**12 - 1 <= find_spanning_edges(cluster_df, 2).count() < n_close_pairs / 5


def test_labels_connected_components_of_path_and_star_graphs(spark):
    path_edges = [(f"p{i}", f"p{i + 1}") for i in range(60)]
    star_edges = [("hub", f"s{i}") for i in range(300)]
    edges = [
        *path_edges,
        *star_edges,
        *star_edges,
        ("loop", "loop"),
        ("p0", None),
        (None, "hub"),
    ]
    labels = dict(
        label_components(make_df(spark, edges, "a string, b string")).collect()
    )
    assert len(labels) == 61 + 301 and len(set(labels.values())) == 2
    assert all(labels[a] == labels[b] for a, b in path_edges + star_edges)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = prose(1, 3_000)
    expected = [
        (1, text, "a"),
        (4, prose(4), "b"),
        (5, None, "c"),
        (7, prose(7), "d"),
        (7, prose(8), "e"),
        (None, prose(9), "f"),
    ]
    duplicates = [
        (2, text.upper(), ""),
        (3, text + " tail", ""),
        expected[1],
        (6, " ", ""),
        (None, text, ""),
    ]
    docs_df = make_df(
        spark,
        [*duplicates, (4, text, ""), *expected],
        "doc_id int, text string, fingerprint string",
    )
    assert_same_rows(drop_near_duplicates(docs_df), expected)
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_near_duplicates_match_brute_force_on_sample_data(spark, sample_dir):
    fingerprints = {
        d["doc_id"]: plain_simhash(d["text"])
        for d in read_table_rows(sample_dir, "documents")
    }
    groups = brute_force_groups(fingerprints, 2)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
