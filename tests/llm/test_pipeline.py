from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from postalmill.llm.queries import read_corpus
from postalmill.sources.folders import Folder
from tests.helpers import make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    read_table_rows,
    split_words,
)


def staged(spark, docs_df, data_dir, output_dir):
    """Run the pipeline stages and return each stage's rows after a Parquet round trip."""
    results, columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(str(output_dir / name))
        docs_df = spark.read.parquet(str(output_dir / name))
        results[name] = docs_df.collect()
    return results.values()


def test_each_stage_produces_expected_output(spark, sample_dir, tmp_path):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(sample_dir, "documents")
    }
    labels = read_table_rows(sample_dir, "labels")
    toxic_ids = {label["doc_id"] for label in labels if label["toxic"]}
    low_quality_ids = {label["doc_id"] for label in labels if not label["quality"]}
    clean_ids = (
        {r["doc_id"] for r in labels if len(split_words(texts[r["doc_id"]])) >= 50}
        - toxic_ids
        - low_quality_ids
    )

    sample_df = read_corpus(spark, sample_dir)
    combined_text = "\n".join(texts[doc_id] for doc_id in sorted(clean_ids)[:60])
    extra_texts = [*EDGE_CASE_TEXTS, combined_text, f"{combined_text} tail"]
    # Add synthetic prose so the mix budget runs out among normal-sized documents, not within a huge one.
    filler_rows = [(-i, prose(i, 1_000), "prose") for i in range(1, 121)]
    extra_df = make_df(
        spark,
        [(None, text, None) for text in extra_texts] + filler_rows,
        DOCUMENTS_SCHEMA,
    )
    docs_df = sample_df.union(sample_df.where("doc_id < 20")).unionByName(
        extra_df, allowMissingColumns=True
    )
    colliding_columns = (
        "score",
        "kept",
        "fingerprint",
        "key",
        "row",
        "size",
        "epoch",
        "weight",
        "n_tokens",
    )
    docs_df = docs_df.withColumns({name: F.lit("old") for name in colliding_columns})
    non_toxic, high_quality, deduplicated, mixed, encoded = staged(
        spark, docs_df, sample_dir, tmp_path
    )

    assert len(toxic_ids & {row.doc_id for row in non_toxic}) < 0.1 * len(toxic_ids)
    assert EDGE_CASE_TEXTS[-1] in {row.text for row in non_toxic}
    assert not low_quality_ids & {row.doc_id for row in high_quality}
    assert len(clean_ids - {row.doc_id for row in high_quality}) < 0.02 * len(clean_ids)

    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        < len({row.text for row in high_quality})
    )
    assert set(mixed) < set(deduplicated) and set(Counter(mixed).values()) == {1, 2}
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(row.n_tokens == len(row.token_ids) >= 50 for row in encoded)


def test_pipeline_cleans_up_intermediate_results(spark, data_root):
    rows = corpus_pipeline.run_pipeline(spark, str(data_root / "sf0.001")).collect()
    assert rows and all(row.n_tokens == len(row.token_ids) for row in rows)
    assert Folder(spark, spark.conf.get("spark.checkpoint.dir")).names("stages-*") == []


def test_pipeline_handles_empty_input(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert "token_ids" in result_df.columns and result_df.collect() == []
