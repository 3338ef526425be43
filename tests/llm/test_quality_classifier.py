import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from postalmill.llm import queries
from postalmill.llm.quality_classifier import LineModel, fit_quality, score_quality
from postalmill.llm.training import Examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    prose,
    read_table_rows,
    split_words,
)


def junk(seed):
    """Generate synthetic low-quality text by inserting symbols between words."""
    return prose(seed).replace(" ", "$$$ ")


@pytest.fixture(scope="module")
def model():
    labels = np.random.default_rng(0).integers(0, 2, 120)
    texts = [(prose if label else junk)(i).encode() for i, label in enumerate(labels)]
    return fit_quality(Examples(texts, labels))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(1)
    chain_lengths = np.array([1, 0, 7, 2, 5])
    crf = LineModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(chain_lengths.sum(), 3))
    expected_unary = []
    expected_pairwise = np.zeros((2, 2))
    for emissions in np.split(features @ crf.weights, np.cumsum(chain_lengths)[:-1]):
        label_sequences = np.array(list(product((0, 1), repeat=len(emissions))), int)
        transition_indices = label_sequences[:, :-1], label_sequences[:, 1:]
        weights = np.exp(
            label_sequences @ emissions
            + crf.transitions[transition_indices].sum(axis=1)
        )
        expected_unary += list(weights @ label_sequences / weights.sum())
        np.add.at(
            expected_pairwise, transition_indices, (weights / weights.sum())[:, None]
        )
    actual_unary, actual_pairwise = crf.marginals(features, chain_lengths)
    assert actual_unary == pytest.approx(expected_unary)
    assert actual_pairwise == pytest.approx(expected_pairwise)


def test_mixed_document_score_matches_fraction_of_good_text(model):
    good_text, bad_text = prose(500, 240), junk(501)
    [result] = model.score([f"{good_text}\n\n{bad_text}".encode()]).to_pylist()
    assert [round(score) for score in result["line_scores"]] == [1] * 8 + [0] * 4
    char_counts = [len("".join(split_words(part))) for part in (good_text, bad_text)]
    assert result["score"] == pytest.approx(char_counts[0] / sum(char_counts), abs=0.06)


def test_ambiguous_line_score_depends_on_adjacent_lines(model):
    texts = [
        f"{make_text(1)}\nfigu ba$ co de hajo.\n{make_text(2)}".encode()
        for make_text in (prose, junk)
    ]
    good_context_score, bad_context_score = (
        row["line_scores"][4] for row in model.score(texts).to_pylist()
    )
    assert bad_context_score < 0.5 < good_context_score


def test_score_is_independent_of_batching(model):
    texts = [junk(1).encode(), b"", prose(2).encode(), b"one line"]
    assert model.score(texts).to_pylist() == [
        model.score([text])[0].as_py() for text in texts
    ]


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS).withColumn(
        "predicted", F.lit("old")
    )
    rows = collect_sorted_by_id(score_quality(docs_df, model))
    assert [(row.score, row.predicted, row.line_scores) for row in rows[:3]] == [
        (0, 0, [])
    ] * 3
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[-1].predicted == 1 and len(rows[-2].line_scores) == 20_000
    assert score_quality(docs_df.union(docs_df), model).count() == 2 * len(rows)
    assert score_quality(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "is_good"), [([], True), ([1, 1], True), ([0], False)]
)
def test_training_handles_empty_or_single_class_data(labels, is_good):
    model = fit_quality(Examples([b"some text"] * len(labels), np.array(labels, int)))
    assert (model.score([b"other\ntext"])[0].as_py()["score"] > 0.5) == is_good


def test_accuracy_on_held_out_documents(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert len(rows_by_id) == len(read_table_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 3 == 1)
        for i, row in rows_by_id.items()
    )
    labels = [
        label
        for label in read_table_rows(sample_dir, "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    for true_class in (0, 1):
        predictions = [
            rows_by_id[label["doc_id"]].predicted
            for label in labels
            if label["quality"] == true_class
        ]
        assert predictions.count(true_class) >= 0.95 * len(predictions)
