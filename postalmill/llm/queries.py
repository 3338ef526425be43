"""Queries that run the corpus operators on an input directory with production settings.

The directory contains the Parquet tables `documents` (doc_id, text, source), `labels` (doc_id,
quality, toxic) and `pages` (page_id, url, html).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postalmill.llm import bpe, mixing, quality_rules, sharding, simhash, urls
from postalmill.llm.blocks import to_utf8
from postalmill.llm.quality_classifier import fit_quality, score_quality
from postalmill.llm.totals import with_exclusive_prefix_sum
from postalmill.llm.toxicity import SubwordModel, fit_toxicity, score_toxicity
from postalmill.llm.training import Examples, sample_examples
from postalmill.llm.vocabulary import load_vocabulary
from postalmill.operators.joins import salted_join
from postalmill.sources.batches import materialize
from postalmill.sources.folders import scratch_folder
from postalmill.sources.inputs import create_literal_df, table_path

# Maps each label to (number of folds, fold held out from training).
HELD_OUT_FOLDS = {"toxic": (5, 0), "quality": (3, 1)}

TOKENIZER_FILE = "word_bpe_49k.json"

# Weights are assigned round-robin to sources sorted by name. The budget is 1.5x the corpus size.
SOURCE_WEIGHTS = [3, 1, 2]
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

URL_RULES = [
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
]

N_SHARDS = 16


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.select("doc_id", _is_held_out("toxic"), "score", "predicted")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    scored = score_quality(
        docs, fit_quality(_load_examples(spark, data_dir, "quality"))
    )
    return scored.select("doc_id", _is_held_out("quality"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules and return each document's main metrics and filter decision."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    metrics = materialize(quality_rules.with_text_metrics(docs).drop("text")).read()
    scored = quality_rules.apply_label_model(
        metrics, quality_rules.fit_label_model(metrics)
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "quality")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group ID."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, data_dir)).drop(
        "component"
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token IDs and decoded text."""
    return tokenize_documents(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).drop("token_ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources and return the number of words sampled from each document."""
    sizes, weights, budget = build_mix_inputs(read_corpus(spark, data_dir))
    plan = mixing.plan_mix(sizes, weights, budget, max_epochs=MAX_EPOCHS)
    targets = mixing.compute_source_targets(
        sizes, weights, budget, max_epochs=MAX_EPOCHS
    )
    joined = salted_join(sizes, targets, ["source"], nulls_equal=True)
    counts = plan.groupBy(*mixing.KEY_COLUMNS).count()
    joined = salted_join(
        joined, counts, mixing.KEY_COLUMNS, nulls_equal=True, keys_like=sizes
    )
    n_words = F.col("size") * F.coalesce("count", F.lit(0))
    return joined.select(
        "doc_id", "size", "source_size", "target", n_words.alias("taken"), "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the URL rules and the other URLs that resolve to it."""
    pages = read_corpus(spark, data_dir, "pages")
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    links = urls.extract_page_links(pages).union(urls.build_normalization_links(pages))
    return urls.apply_url_rules(pages.select("page_id", "url"), rules, links).drop(
        "url"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and return each one's stored position, size and checksum.

    `law` names the balancing criterion, which is row count. Changing the number of shards
    redistributes all rows, so `grown_shard`, the shard a row would move to, is always null.
    """
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "source")
    path = scratch_folder(spark, "shards").path
    sharding.write_shards(docs, path, N_SHARDS)
    stored = spark.read.schema(
        f"{docs.schema.toDDL()}, slot bigint, shard int"
    ).parquet(path)
    return stored.select(
        "doc_id",
        (F.length(to_utf8("text")).cast("bigint") + 1).alias("size"),
        F.crc32(to_utf8("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the input directory."""
    return spark.read.parquet(table_path(data_dir, table))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    """Train the toxicity model on the labels in the input directory."""
    return fit_toxicity(_load_examples(spark, data_dir, "toxic"))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Replace `text` with `token_ids`, a token count and checksums of the IDs and decoded text."""
    vocabulary = load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    ids = F.col("token_ids")
    tokenized = bpe.encode(docs, vocabulary, with_decoded=True).withColumns(
        {
            "n_tokens": F.size(ids).cast("bigint"),
            "ids_sha256": F.sha2(F.array_join(ids.cast("array<string>"), " "), 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )
    return tokenized.drop("text", "decoded")


def build_mix_inputs(docs: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Return the document word counts, source weights and total word budget."""
    sizes = materialize(
        docs.select(*mixing.KEY_COLUMNS, mixing.word_count("text").alias("size"))
    ).read()
    sources = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("size"))
    ).read()
    indexed = with_exclusive_prefix_sum(
        sources, "number", F.lit(1), [F.asc_nulls_last("source")]
    )
    weight = F.lit(SOURCE_WEIGHTS)[F.col("number") % len(SOURCE_WEIGHTS)]
    weights = materialize(indexed.select("source", weight.alias("weight"))).read()
    return sizes, weights, BUDGET_RATIO * (sources.agg(F.sum("size")).first()[0] or 0)


def _load_examples(spark: SparkSession, data_dir: str, label: str) -> Examples:
    labels = read_corpus(spark, data_dir, "labels").where(~_is_held_out(label))
    return sample_examples(read_corpus(spark, data_dir), labels, label)


def _is_held_out(label: str) -> Column:
    n_folds, fold = HELD_OUT_FOLDS[label]
    return (F.crc32(to_utf8("doc_id")) % n_folds == fold).alias("held_out")
