"""Detect anomalous street rows for manual review before publication.

Features cover a row's postal code sector, state, name formatting, and consistency with the
locality and district tables. Training counts value frequencies, per locality or globally.
A value's surprisal is how much rarer it is than the most frequent value, in bits.
Each word of a name is also scored by its least likely letter, once given the two preceding letters
and once given the two following letters. A typo has high surprisal in both directions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.functions.codes import code_class, digits, is_valid_code, sector
from postalmill.functions.text import is_blank, trigrams
from postalmill.operators.joins import (
    HotKeys,
    flag_matches,
    splittable_join,
    salted_join,
)
from postalmill.sources.batches import materialize, materialize_all

# Surprisal below this threshold is normal variation and does not count towards a score.
MIN_SURPRISAL_BITS = 2.0
MIN_SCORE = 5.0
# Letters vary more than other features, so this baseline is subtracted from their surprisal.
BASELINE_BITS_PER_LETTER = 10.0

LOCAL_FEATURES = ("code_sector", "state", "name_style")
GLOBAL_FEATURES = (
    "code_format",
    "name_missing",
    "locality_mismatch",
    "district_mismatch",
)
SPELLING_FEATURE = "name_spelling"

_ROW_COLUMNS = ("log_nu", "ufe_sg", "loc_nu", "bai_nu_ini", "cep", "tlo_tx", "log_no")
_FEATURES = (*LOCAL_FEATURES, *GLOBAL_FEATURES)
# Rows with the same feature profile score the same except for spelling, and most share a profile.
_PROFILE_COLUMNS = ("loc_nu", *_FEATURES)
_OBSERVATION_COLUMNS = ("trait", "context", "value")


def extract_features(
    streets: DataFrame, localities: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return distinct street rows with a string column per feature, null where not applicable."""
    district_lookup = districts.withColumnRenamed("bai_nu", "bai_nu_ini")
    locality_keys = ["loc_nu", "ufe_sg"]
    district_keys = ["bai_nu_ini", "loc_nu"]
    hot_keys = HotKeys(streets, locality_keys, district_keys)
    df = flag_matches(
        streets.select(*_ROW_COLUMNS),
        localities,
        locality_keys,
        "in_locality",
        keys_like=hot_keys,
    )
    df = flag_matches(
        df, district_lookup, district_keys, "in_district", keys_like=hot_keys
    )
    feature_exprs = {
        "code_sector": F.when(is_valid_code(digits("cep")), sector(digits("cep"))),
        "state": F.col("ufe_sg"),
        "name_style": _classify_name_style(F.col("log_no")),
        "code_format": code_class("cep"),
        "name_missing": is_blank("log_no"),
        "locality_mismatch": ~F.col("in_locality"),
        "district_mismatch": F.when(
            F.col("bai_nu_ini").isNotNull(), ~F.col("in_district")
        ),
    }
    feature_columns = (
        expr.cast("string").alias(name) for name, expr in feature_exprs.items()
    )
    return materialize(df.distinct().select(*_ROW_COLUMNS, *feature_columns)).read()


def train(features_df: DataFrame) -> DataFrame:
    """Compute surprisal (`bits`) for rare feature values and words in `extract_features` output."""
    profile_counts = features_df.groupBy(*_PROFILE_COLUMNS).count()
    feature_counts, word_counts = materialize_all(
        _unpivot_features(profile_counts, "count")
        .groupBy(*_OBSERVATION_COLUMNS)
        .agg(F.sum("count").alias("count")),
        _explode_words(features_df).groupBy(*_OBSERVATION_COLUMNS).count(),
    )
    surprisals = _with_surprisal(feature_counts, "bits", ["trait", "context"]).drop(
        "count"
    )
    return surprisals.unionByName(_compute_spelling_surprisal(word_counts)).where(
        F.col("bits") >= MIN_SURPRISAL_BITS
    )


def rank_anomalies(
    features_df: DataFrame, model: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return anomalous rows with their `score` and `reasons`, highest score first."""
    surprisal_aggs = (
        F.max(F.when(F.col("trait") == name, F.col("bits"))).alias(name)
        for name in _FEATURES
    )
    features_df = features_df.select(
        *_ROW_COLUMNS, F.struct(*_PROFILE_COLUMNS).alias("kind")
    )
    feature_values = _unpivot_features(
        features_df.select("kind").distinct().select("kind", "kind.*"), "kind"
    )
    words = _explode_words(features_df.select("log_no").distinct(), "log_no")
    profile_scores = (
        splittable_join(feature_values, model, _OBSERVATION_COLUMNS, "inner")
        .groupBy("kind")
        .agg(*surprisal_aggs)
    )
    word_scores = splittable_join(words, model, _OBSERVATION_COLUMNS, "inner")
    name_scores = word_scores.groupBy("log_no").agg(
        F.max("bits").alias(SPELLING_FEATURE)
    )
    hot_keys = HotKeys(features_df, ["kind"], ["log_no"])
    scored = salted_join(features_df, profile_scores, ["kind"], keys_like=hot_keys)
    scored = salted_join(scored, name_scores, ["log_no"], keys_like=hot_keys)
    score_columns = (*_FEATURES, SPELLING_FEATURE)
    score = sum(F.coalesce(name, F.lit(0.0)) for name in score_columns)
    reasons = F.concat_ws(
        ",", *(F.when(F.col(name).isNotNull(), name) for name in score_columns)
    )
    flagged = scored.select(
        *_ROW_COLUMNS, F.round(score, 2).alias("score"), reasons.alias("reasons")
    )
    return flagged.where(F.col("score") >= min_score).orderBy(
        F.desc("score"), *_ROW_COLUMNS
    )


def _with_surprisal(
    counts: DataFrame, output_column: str, group_keys: list[str]
) -> DataFrame:
    """Add each value's surprisal in bits, relative to the most frequent value in its group."""
    max_counts = counts.groupBy(*group_keys).agg(F.max("count").alias(output_column))
    joined = splittable_join(counts, max_counts, group_keys, "inner")
    return joined.withColumn(
        output_column, F.log2(F.col(output_column) / F.col("count"))
    )


def _compute_spelling_surprisal(word_counts: DataFrame) -> DataFrame:
    word_trigrams = word_counts.withColumn(
        "run", F.explode_outer(trigrams(F.format_string(" %s ", "value")))
    )
    counts = materialize(
        word_trigrams.groupBy("run").agg(F.sum("count").alias("count"))
    ).read()
    for direction, start in (("forward", 1), ("backward", 2)):
        with_context = counts.withColumn("neighbours", F.substring("run", start, 2))
        counts = _with_surprisal(with_context, direction, ["neighbours"])
    surprisal = F.max("forward") + F.max("backward") - BASELINE_BITS_PER_LETTER
    scored = splittable_join(word_trigrams, counts.drop("count"), ["run"], "inner")
    return scored.groupBy(*_OBSERVATION_COLUMNS).agg(surprisal.alias("bits"))


def _unpivot_features(df: DataFrame, *keep_columns: str) -> DataFrame:
    unpivoted = df.withColumn("place", F.col("loc_nu").cast("string")).unpivot(
        [*keep_columns, "place"], list(_FEATURES), "trait", "value"
    )
    context = F.when(F.col("trait").isin(*LOCAL_FEATURES), F.col("place")).otherwise("")
    return unpivoted.select(
        *keep_columns, "trait", context.alias("context"), "value"
    ).dropna(subset=_OBSERVATION_COLUMNS)


def _explode_words(df: DataFrame, *keep_columns: str) -> DataFrame:
    words = F.regexp_extract_all(F.lower("log_no"), F.lit(r"[\p{L}\p{M}]{2,}"), 0)
    return df.select(
        *keep_columns,
        F.lit(SPELLING_FEATURE).alias("trait"),
        F.lit("").alias("context"),
        F.explode(words).alias("value"),
    )


def _classify_name_style(name: Column) -> Column:
    return F.when(
        ~is_blank(name),
        F.when(~name.rlike(r"\A[\p{L}\p{N}'. -]*+\z"), "other characters")
        .when((name != F.trim(name)) | name.contains("  "), "stray spaces")
        .when(name.rlike(r"\p{Lu}{4}"), "capitals")
        .otherwise("plain"),
    )
