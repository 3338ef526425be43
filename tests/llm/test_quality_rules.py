from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postalmill.llm import queries
from postalmill.llm.lines import compute_line_metrics
from postalmill.llm.quality_rules import (
    RULES,
    Rule,
    drop_low_quality,
    fit_label_model,
    apply_label_model,
    with_text_metrics,
)
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    prose,
    read_table_rows,
    split_words,
)

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted_plainly(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference_on_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a b", "c a b", "c", "a b c", "a b c", "x x x x"]
    docs_df = (
        make_documents(spark, texts).withColumn("n_words", F.lit("old")).coalesce(1)
    )
    actual = [
        row[1:]
        for row in collect_sorted_by_id(
            with_text_metrics(docs_df).select("doc_id", *BASE_COUNTS)
        )
    ]
    assert actual == list(map(counted_plainly, texts))


@pytest.mark.parametrize("texts", [[], [b""], [b" \n", b""]])
def test_line_metrics_are_empty_for_blank_input(texts):
    doc_indices, counts = compute_line_metrics(texts)
    assert not len(doc_indices) and not any(map(len, counts.values()))


def test_computes_metrics_per_line():
    doc_indices, counts = compute_line_metrics([b"Go go go 42!\n\n| end.", b"| end."])
    assert list(doc_indices) == [0, 0, 1]
    assert {
        name: list(values) for name, values in counts.items() if name not in BASE_COUNTS
    } == {
        "n_lines": [1, 1, 1],
        "n_closed_lines": [1, 1, 1],
        "n_short_words": [4, 1, 1],
        "n_letterless_words": [1, 1, 1],
        "n_stutters": [1, 0, 0],
        "n_echoes": [1, 0, 0],
        "n_letters": [6, 3, 3],
        "n_capitals": [1, 0, 0],
        "n_digits": [2, 0, 0],
        "n_exclamations": [1, 0, 0],
    }


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    votes_df = make_df(
        spark, votes.tolist(), ", ".join(f"{name} int" for name in "abcde")
    )
    model = fit_label_model(
        votes_df, [Rule(name, f"{name} < 0", f"{name} > 0") for name in "abcde"]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)

    # A negative vote from the least accurate rule is outweighed; one from the most accurate is not.
    cases_df = make_df(
        spark, [(0, 0, 0, 0, -1), (-1, 0, 0, 0, 1), (-1, 1, 1, 1, 0)], votes_df.schema
    )
    assert cases_df.select(model.posterior() > 0.5).collect() == [
        (True,),
        (False,),
        (True,),
    ]


def test_label_model_rejects_low_quality_text_that_passes_base_filter(spark):
    # Synthetic low-quality text: navigation menus, all-caps exclamations and symbols.
    corruptions = [
        lambda words: " | ".join(words),
        lambda words: "!! ".join(words).upper(),
        lambda words: "### ".join(words),
    ]
    texts = [prose(i) for i in range(60)] + [
        corruptions[i % 3](split_words(prose(i))) for i in range(9)
    ]
    metrics_df = with_text_metrics(make_documents(spark, texts))
    rows = collect_sorted_by_id(
        apply_label_model(metrics_df, fit_label_model(metrics_df))
    )
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * 60 + [False] * 9
    assert rows[60].objections == ["symbols", "non_words", "word_length"]


def test_drop_low_quality_preserves_all_clean_rows(spark):
    clean_rows = [(i % 40, prose(i % 40), "old") for i in range(50)] + [
        (None, prose(99), None)
    ]
    rows = [*clean_rows, (60, None, ""), (61, "too short", ""), (62, "a b c " * 40, "")]
    docs_df = make_df(spark, rows, "doc_id bigint, text string, kept string")
    assert_same_rows(drop_low_quality(docs_df), clean_rows)
    assert drop_low_quality(docs_df.limit(0)).collect() == []


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="at most"):
        fit_label_model(spark.range(1), RULES * 2)


def test_quality_verdicts_match_reference_on_sample_data(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc in read_table_rows(sample_dir, "documents"):
        row, counts = rows_by_id[doc["doc_id"]], counted_plainly(doc["text"])
        assert row[1:6] == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
    for label in read_table_rows(sample_dir, "labels"):
        row = rows_by_id[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
