import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postalmill.llm import queries, sharding
from postalmill.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, to_multiset, measure_shuffle_bytes, make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    read_table_rows,
)

SOURCES = ["hot", "hot", "hot", "hot", "mid", "mid", None]


def assert_well_sharded(rows, n_shards):
    sizes = [sum(row.shard == shard for row in rows) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    for shard, size in enumerate(sizes):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(size))
        for source, total in Counter(row.source for row in rows).items():
            assert (
                abs(sum(row.source == source for row in shard_rows) - total / n_shards)
                <= 2
            )


def test_shards_are_stratified_by_source(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = make_df(
        spark, [(i, "", SOURCES[i // 143]) for i in range(1_001)], DOCUMENTS_SCHEMA
    )
    rows = assign_shards(docs_df, 16).collect()
    assert_well_sharded(rows, 16)
    assert_same_rows(assign_shards(docs_df.repartition(3), 16), rows)
    assert to_multiset(assign_shards(docs_df, 16, seed=1)) != to_multiset(rows)


def test_large_source_stays_balanced_among_many_small_sources(spark):
    docs_df = spark.range(8_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, -1, id) AS source"
    )
    shard_counts = (
        assign_shards(docs_df, 8)
        .where("source = -1")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert [row["count"] for row in shard_counts] == pytest.approx([500] * 8, abs=40)


def test_handles_duplicates_nulls_and_column_name_collisions(spark):
    input_rows = (
        [(1, "copy", "a")] * 40
        + [(None, None, None)] * 3
        + [(2, EDGE_CASE_TEXTS[-1], "a")]
    )
    colliding_columns = {
        "shard": F.lit("old"),
        "rank": F.lit(7),
        "row": F.create_map(F.lit(1), F.lit(2)),
    }
    rows = assign_shards(
        make_df(spark, input_rows, DOCUMENTS_SCHEMA).withColumns(colliding_columns), 5
    ).collect()
    assert_well_sharded(rows, 5)
    assert_same_rows([row[:4] for row in rows], [(*row, 7) for row in input_rows])


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    rows = assign_shards(make_documents(spark, ["x"] * n_rows), 16).collect()
    assert len(rows) == n_rows
    assert_well_sharded(rows, 16)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    docs_df = make_df(
        spark, [(i, f"text {i}", SOURCES[i % 7]) for i in range(100)], DOCUMENTS_SCHEMA
    )
    write_shards(docs_df, str(tmp_path / "shards"), 4)
    for shard in range(4):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(25))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(docs_df.columns), docs_df
    )


def test_texts_are_shuffled_once(spark, tmp_path):
    rng = random.Random(0)
    input_rows = [(i, rng.randbytes(2_500).hex(), SOURCES[i % 7]) for i in range(500)]
    docs_df = make_df(spark, input_rows, DOCUMENTS_SCHEMA)
    path = str(tmp_path / "shards")
    assert measure_shuffle_bytes(
        spark, lambda: write_shards(docs_df, path, 4)
    ) < 1.5 * 5_000 * len(input_rows)
    assert_same_rows(spark.read.parquet(path).select(docs_df.columns), input_rows)


def test_shard_layout_is_independent_of_max_stretches(spark, tmp_path, monkeypatch):
    input_rows = [
        (i if i % 3 else 0, f"text {i % 5}", SOURCES[i % 7]) for i in range(300)
    ]
    docs_df = make_df(spark, input_rows, DOCUMENTS_SCHEMA)
    layouts = []
    for limit in (sharding.MAX_STRETCHES, 5, 0):
        monkeypatch.setattr(sharding, "MAX_STRETCHES", limit)
        write_shards(docs_df, str(tmp_path / str(limit)), 3)
        layouts.append(spark.read.parquet(str(tmp_path / str(limit))).collect())
        assert_well_sharded(layouts[-1], 3)
        assert_same_rows([row[:3] for row in layouts[-1]], input_rows)
        assert_same_rows(layouts[-1], layouts[0])


@pytest.mark.parametrize("n_repeats", [0, 20])
def test_shard_layout_matches_written_shards(spark, settings, tmp_path, n_repeats):
    input_rows = [
        (1, "copy", "a"),
        (1, "same id", "a"),
        (None, "no id", None),
    ] * n_repeats
    make_df(spark, input_rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    settings({"postalmill.scratch.jobDir": str(tmp_path)})
    rows = queries.shard_layout(spark, str(tmp_path)).collect()
    assert_well_sharded(rows, 16)
    [shards_dir] = tmp_path.glob("shards-*")
    written_docs = pq.read_table(shards_dir).to_pylist()
    assert_same_rows(
        [(doc["doc_id"], doc["text"], doc["source"]) for doc in written_docs],
        input_rows,
    )
    assert_same_rows(
        [(row.shard, row.slot, row.text_crc32) for row in rows],
        [
            (doc["shard"], doc["slot"], zlib.crc32(doc["text"].encode()))
            for doc in written_docs
        ],
    )


def test_shard_layout_on_sample_data(spark, sample_dir):
    rows = queries.shard_layout(spark, sample_dir).collect()
    assert_well_sharded(rows, 16)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "rows") for i, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
