from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from postalmill.llm import queries
from postalmill.llm.mixing import (
    apply_mix,
    plan_mix,
    compute_source_targets,
    word_count,
)
from postalmill.llm.totals import with_exclusive_prefix_sum
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_by_id,
    read_table_rows,
    split_words,
)

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_word_count_handles_edge_case_texts(spark):
    rows = collect_sorted_by_id(
        make_documents(spark, EDGE_CASE_TEXTS).withColumn("size", word_count("text"))
    )
    assert [row.size for row in rows] == [
        len(split_words(text)) for text in EDGE_CASE_TEXTS
    ]


def test_prefix_sum_splits_skewed_group_across_partitions(spark, settings):
    settings(NO_COALESCE_SETTINGS)
    df = spark.range(4_000).withColumn("kind", F.when(F.col("id") % 10 == 0, "rare"))
    prefix_sum_df = with_exclusive_prefix_sum(
        df, "before", F.col("id"), ["id"], group=["kind"]
    )
    rows = sorted(prefix_sum_df.withColumn("task", F.spark_partition_id()).collect())
    assert max(Counter(row.task for row in rows).values()) < 1_000
    for kind in ("rare", None):
        group_rows = [row for row in rows if row.kind == kind]
        assert [row.before + row.id for row in group_rows] == list(
            accumulate(row.id for row in group_rows)
        )


def test_mix_prefixes_match_source_weights(spark, settings):
    settings(NO_COALESCE_SETTINGS)
    sizes_df = make_df(
        spark,
        [(i, ["a", "b", None, "unlisted"][i % 4], 10) for i in range(800)],
        SIZES_SCHEMA,
    )
    weights_df = make_df(
        spark,
        [("a", 1.0), ("a", 2.0), ("b", 1.0), (None, 2.0), ("x", 9.0)],
        WEIGHTS_SCHEMA,
    )
    plan = sorted(
        plan_mix(sizes_df, weights_df, 6_000, max_epochs=2).collect(),
        key=lambda row: row[-1],
    )
    assert [row.mix_offset for row in plan] == list(range(0, 6_000, 10))
    for n in (60, 300, 600):
        assert Counter(row.source for row in plan[:n]) == {
            "a": n / 2,
            "b": n / 6,
            None: n / 3,
        }

    source_rows = [row for row in plan if row.source == "a"]
    assert [row.epoch for row in source_rows] == [0] * 200 + [1] * 100
    assert len({row.doc_id for row in source_rows[:200]}) == 200
    assert [row.doc_id for row in source_rows[:100]] != [
        row.doc_id for row in source_rows[200:]
    ]
    assert_same_rows(
        plan_mix(sizes_df.repartition(5), weights_df, 6_000, max_epochs=2), plan
    )


def test_redistributes_budget_from_exhausted_sources(spark):
    totals = {"tiny": 10, "small": 70, "large": 1_000, "other": 1_000, "muted": 50}
    sizes_df = make_df(
        spark, [(0, source, size) for source, size in totals.items()], SIZES_SCHEMA
    )
    weights_df = make_df(spark, zip(totals, [1.0, 1.0, 2.0, 1.0, 0.0]), WEIGHTS_SCHEMA)
    for budget, targets in (
        (670, [20, 140, 340, 170, 0]),
        (10**6, [20, 140, 2_000, 2_000, 0]),
    ):
        result_df = compute_source_targets(sizes_df, weights_df, budget, max_epochs=2)
        assert_same_rows(result_df, zip(totals, totals.values(), targets))


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, None, None),
        (3, "unlisted", 5),
    ]
    sizes_df = make_df(spark, rows, SIZES_SCHEMA).withColumn("epoch", F.lit("old"))
    weights_df = make_df(
        spark, [("a", 1.0), (None, 1.0), ("unlisted", None)], WEIGHTS_SCHEMA
    )
    mixed_df = apply_mix(
        sizes_df, plan_mix(sizes_df, weights_df, 30, max_epochs=2)
    ).drop("mix_offset")
    assert_same_rows(mixed_df, [(*row, epoch) for row in rows[:4] for epoch in (0, 1)])


def test_empty_corpus_yields_empty_plan_and_targets(spark):
    inputs = queries.build_mix_inputs(make_documents(spark, []))
    assert (
        plan_mix(*inputs).collect() == compute_source_targets(*inputs).collect() == []
    )


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "a10", "a2", "\N{FULLWIDTH TILDE}", "😀", None]
    docs_df = make_df(
        spark,
        [(0, "", source) for source in sources],
        "doc_id int, text string, source string",
    )
    assert_same_rows(
        queries.build_mix_inputs(docs_df)[1], zip(sources, cycle([3, 1, 2]))
    )


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    sizes = [
        (d["doc_id"], len(split_words(d["text"])))
        for d in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows([row[:2] for row in rows], sizes)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)

    budget = 1.5 * sum(row.size for row in rows)
    max_doc_size = max(row.size for row in rows)
    assert abs(sum(row.taken for row in rows) - budget) <= max_doc_size / 2
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(budget)
    weights = dict(zip(sorted(targets), cycle([3, 1, 2])))
    target_per_weight = max(targets[source] / weights[source] for source in targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert target == pytest.approx(
            min(2 * source_rows[0].source_size, target_per_weight * weights[source])
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
