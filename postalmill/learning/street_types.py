"""Naive Bayes classifier that predicts a street's type from its full name.

Features are the name's words and character 4-grams. Training counts the street types seen with
each feature. The model is a table of those counts, so neither the vocabulary nor the labels need
to fit on one machine. Training and evaluation use counts aggregated by distinct name.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postalmill.functions.text import null_to_empty, search_form
from postalmill.learning.holdout import is_held_out, share
from postalmill.operators.joins import (
    get_shuffle_partitions,
    splittable_join,
    salted_join,
)
from postalmill.sources.batches import materialize

MIN_SUPPORT = 10
NGRAM_LENGTH = 4
# Pseudo-count added to every feature, distributed across types according to the class prior.
SMOOTHING = 20

_PRIOR_FEATURE = ""


def build_examples(streets: DataFrame) -> DataFrame:
    """Return each street row with its `known_type` label, `held_out` flag and normalized `name`."""
    return streets.select(
        "log_nu",
        "log_no",
        search_form("tlo_tx").alias("known_type"),
        is_held_out("log_nu").alias("held_out"),
        F.regexp_replace(F.lower(F.trim(null_to_empty("log_no"))), "[0-9]+", "9").alias(
            "name"
        ),
    )


def count_examples(examples: DataFrame) -> DataFrame:
    """Count the rows from `build_examples` by name, label and holdout flag."""
    return materialize(
        examples.groupBy("name", "known_type", "held_out").count()
    ).read()


def train(example_counts: DataFrame) -> DataFrame:
    """Fit a `share` and `weight` per feature (`clue`) and type from `count_examples` output.

    Features below `MIN_SUPPORT` are dropped. The weight is the feature's log-likelihood ratio
    between this type and a type never seen with the feature.
    """
    train_df = example_counts.where(
        F.col("known_type").isNotNull() & ~F.col("held_out")
    )
    features = _explode_features(_repartition_names(train_df))
    counts = features.groupBy("clue", "known_type").agg(F.sum("count").alias("n_rows"))
    counts = counts.withColumn(
        "support", F.sum("n_rows").over(Window.partitionBy("clue"))
    )
    supported = counts.where(
        (F.col("support") >= MIN_SUPPORT) | (F.col("clue") == _PRIOR_FEATURE)
    )
    class_probs = materialize(
        supported.withColumn("share", F.col("n_rows") / F.col("support"))
    ).read()
    priors = class_probs.where(F.col("clue") == _PRIOR_FEATURE).select(
        "known_type", "share"
    )
    with_priors = splittable_join(
        class_probs, priors.withColumnRenamed("share", "usual"), ["known_type"]
    )
    weight = F.log1p(F.col("n_rows") / (SMOOTHING * F.col("usual")))
    return with_priors.select("clue", "known_type", "share", weight.alias("weight"))


def classify_names(example_counts: DataFrame, model: DataFrame) -> DataFrame:
    """Return the `predicted_type` and `confidence` for each name in `count_examples` output."""
    class_stats = (
        salted_join(
            _explode_features(
                _repartition_names(example_counts.select("name")).distinct()
            ),
            model,
            ["clue"],
        )
        .groupBy("name", F.col("known_type").alias("predicted_type"))
        .agg(
            F.sum("weight").alias("weight"),
            F.sum("share").alias("share"),
            F.max(F.when(F.col("clue") == _PRIOR_FEATURE, F.col("share"))).alias(
                "usual"
            ),
        )
    )
    # Each feature's shares sum to one, so their total is the feature count n.
    # Overlapping features are correlated, so divide the summed weight by sqrt(n).
    name_window = Window.partitionBy("name")
    score = F.log("usual") + F.col("weight") / F.sqrt(F.sum("share").over(name_window))
    scored = class_stats.withColumn("score", F.round(score, 9))
    predictions = (
        scored.withColumn(
            "odds", F.exp(F.col("score") - F.max("score").over(name_window))
        )
        .groupBy("name")
        .agg(
            F.max(F.struct("score", "predicted_type"))["predicted_type"].alias(
                "predicted_type"
            ),
            F.round(1 / F.sum("odds"), 6).alias("confidence"),
        )
    )
    return materialize(predictions).read()


def attach_predictions(examples: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join examples to their `classify_names` predictions and drop the normalized name."""
    return (
        salted_join(examples, predictions, ["name"])
        .drop("name")
        .fillna(0.0, "confidence")
    )


def evaluate(
    example_counts: DataFrame, predictions: DataFrame, model: DataFrame
) -> DataFrame:
    """Return one row comparing holdout accuracy with the majority-class baseline."""
    majority_row = (
        model.where(F.col("clue") == _PRIOR_FEATURE)
        .sort(F.desc("share"), "known_type")
        .first()
    )
    majority_class = F.lit(majority_row.known_type if majority_row else None).cast(
        "string"
    )
    label = F.col("known_type")
    n_rows = F.col("count")
    return attach_predictions(
        example_counts.where(F.col("held_out") & label.isNotNull()), predictions
    ).agg(
        F.coalesce(F.sum(n_rows), F.lit(0)).alias("n_held_out"),
        share(label == F.col("predicted_type"), n_rows).alias("accuracy"),
        majority_class.alias("commonest_type"),
        share(label == majority_class, n_rows).alias("commonest_type_accuracy"),
    )


def _repartition_names(names: DataFrame) -> DataFrame:
    """Repartition for full parallelism, since names are small but expensive to process."""
    return names.repartition(get_shuffle_partitions(names), "name")


def _explode_features(names: DataFrame) -> DataFrame:
    """Return one row per feature (`clue`). Boundary markers distinguish first and last words."""
    padded_name = F.format_string("^%s$", "name")
    words = F.regexp_extract_all(padded_name, F.lit("(?s)(?=((?:^.| )[^ ]*+ ?))."), 1)
    ngrams = F.regexp_extract_all(
        padded_name, F.lit(f"(?s)(?=(.{{{NGRAM_LENGTH}}}))."), 1
    )
    features = F.array_distinct(F.concat(words, ngrams, F.array(F.lit(_PRIOR_FEATURE))))
    return names.withColumn("clue", F.explode_outer(features))
