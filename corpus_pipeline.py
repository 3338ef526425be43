"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes the session, the previous stage's output, and the input directory.
All but the last preserve the input schema. An empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from postalmill.llm import mixing, quality_rules, queries, simhash, toxicity
from postalmill.sources.batches import materialize, write_batch
from postalmill.sources.folders import temporary_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents, using a model trained on the labelled documents in `data_dir`."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, data_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality-rule vote or are null, short or highly repetitive."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    plan = mixing.plan_mix(
        *queries.build_mix_inputs(docs), max_epochs=queries.MAX_EPOCHS
    )
    return mixing.apply_mix(docs, plan.select(*mixing.KEY_COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, plus checksums of the ids and decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", encode),
]


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, writing each result to the shared folder.

    Each result is about as large as the corpus, so only the final one is kept after the run.
    """
    docs = queries.read_corpus(spark, data_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "stages") as temp_dir:
        for name, stage in intermediate_stages:
            docs = write_batch(stage(spark, docs, data_dir), temp_dir / name).read()
        return materialize(final_stage(spark, docs, data_dir)).read()
