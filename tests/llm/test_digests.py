from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postalmill.llm import digests
from postalmill.llm.digests import (
    WINDOW_SIZE,
    compare,
    digest,
    digest_texts,
    fit_rarity,
    digest_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    prose,
)


def compute_entropy_levels(text):
    return digests.entropy_levels(np.frombuffer(text.encode(), np.uint8))


@pytest.fixture(scope="module")
def rarity(spark):
    return fit_rarity(make_documents(spark, [prose(seed) for seed in range(50)]))


def alike(rarity, left_text, right_text):
    return compare(
        *digest_texts([left_text.encode(), right_text.encode()], rarity).to_pylist()
    )


def test_rolling_entropy_matches_per_window_entropy():
    text = prose(1, 40) + "a" * 40 + "".join(map(chr, range(48, 100)))
    distributions = (
        np.array([*Counter(text[i : i + WINDOW_SIZE]).values()]) / WINDOW_SIZE
        for i in range(len(text) - WINDOW_SIZE + 1)
    )
    expected = [
        -(p * np.log2(p)).sum() / np.log2(WINDOW_SIZE) * 999 for p in distributions
    ]
    assert compute_entropy_levels(text) == pytest.approx(expected, abs=1.1)


def test_rarer_entropy_levels_rank_first(rarity):
    level_counts = Counter(
        level
        for seed in range(50)
        for level in compute_entropy_levels(prose(seed)).tolist()
    )
    ranked_counts = [
        level_counts[level] for level in sorted(level_counts, key=rarity.__getitem__)
    ]
    assert ranked_counts == sorted(ranked_counts)
    assert rarity[0] > max(rarity[level] for level in level_counts)


def test_digest_contains_features_that_reach_min_points(rarity):
    text = prose(3, 300)
    ranks = rarity[compute_entropy_levels(text)].tolist()
    rank_windows = (
        range(max(end - WINDOW_SIZE, 0), min(end, len(ranks)))
        for end in range(1, len(text) + 1)
    )
    points = Counter(min(window, key=ranks.__getitem__) for window in rank_windows)
    features = [
        text[i : i + WINDOW_SIZE].encode()
        for i, n in points.items()
        if n >= digests.MIN_POINTS
    ]
    text_digest, *feature_digests = (
        np.frombuffer(bloom, np.uint8)
        for bloom in digest_texts([text.encode(), *features], rarity).to_pylist()
    )
    assert list(text_digest) == list(np.bitwise_or.reduce(feature_digests))


def test_digest_is_independent_of_batching_and_block_size(rarity, monkeypatch):
    texts = [prose(1, 2_000).encode(), b"", b"short", prose(2).encode()]
    unbatched_digests = [digest_texts([text], rarity)[0].as_py() for text in texts]
    monkeypatch.setattr(digests, "BLOCK_BYTES", 101)
    assert digest_texts(texts, rarity).to_pylist() == unbatched_digests
    assert (
        len(unbatched_digests[0])
        > len(unbatched_digests[3])
        == digests.FILTER_BITS // 8
    )


@pytest.mark.parametrize("n_words", [100, 1_000, 10_000])
def test_similarity_approximates_text_overlap(rarity, n_words):
    text = prose(1, n_words)
    other_text = prose(2, n_words)
    assert alike(rarity, text, text) == 1
    assert alike(rarity, text, other_text) < 0.08
    for overlap in (0.25, 0.5, 0.75):
        split_index = int(overlap * len(text))
        edited = text[:split_index] + other_text[split_index:]
        assert alike(rarity, text, edited) == pytest.approx(overlap, abs=0.15)
        assert alike(rarity, edited, text) == pytest.approx(alike(rarity, text, edited))
    assert alike(rarity, text, "A new first line.\n" + text) > 0.85


def test_digest_handles_edge_case_texts(spark, rarity):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS).withColumn(
        "digest", digest("text", rarity)
    )
    null_digest = F.lit(None).cast("binary")
    similarities = {
        "same": digest_similarity("digest", "digest"),
        "none": digest_similarity("digest", null_digest),
    }
    rows = collect_sorted_by_id(docs_df.withColumns(similarities))
    assert {(row.same, row.none) for row in rows} == {(1, 0)}
    assert rows[0].digest == rows[1].digest
    assert len({bytes(row.digest) for row in rows}) == len(EDGE_CASE_TEXTS) - 1


def test_empty_corpus_ranks_by_descending_entropy(spark):
    docs_df = make_documents(spark, [])
    rarity = fit_rarity(docs_df)
    assert list(rarity) == list(range(999, -1, -1))
    assert docs_df.select(digest("text", rarity)).collect() == []
