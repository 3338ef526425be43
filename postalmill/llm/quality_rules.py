"""Quality rules combined by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule is a labeling function that votes good, votes bad or abstains. No ground truth is needed:
expectation-maximization estimates rule accuracies from their agreement across the corpus. Documents
are filtered on their posterior probability of being good, so one unreliable rule cannot veto them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.llm.blocks import map_texts, with_struct_fields
from postalmill.llm.lines import LINE_METRICS, compute_line_metrics
from postalmill.llm.training import sigmoid

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fitting collects one count per vote pattern to the driver, up to 3 ** len(rules) rows.
MAX_RULES = 12

# Pseudo-counts of (correct, incorrect) votes that smooth estimates on a small or uniform corpus.
# A rule rarely rejects a good document, but detects only one kind of bad document.
_PRIOR_ON_GOOD = (19.0, 1.0)
_PRIOR_ON_BAD = (2.0, 3.0)
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Rule:
    """SQL predicates on the `with_text_metrics` columns. The rule abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good and 0 to abstain."""
        return (
            F.when(F.expr(self.bad_if), -1).when(F.expr(self.good_if), 1).otherwise(0)
        )


RULES = (
    Rule("symbols", "n_symbols > 0.2 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.7 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.2 * n_letters"),
    Rule(
        "shouting", "n_exclamations > 0.3 * n_words", "n_exclamations < 0.05 * n_words"
    ),
    Rule(
        "non_words",
        "n_letterless_words > 0.25 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    Rule("stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.05 * n_words"),
    Rule(
        "repeats", "n_repeat_words > 0.45 * n_words", "n_repeat_words < 0.2 * n_words"
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.5 * n_lines",
        "n_lines > 2 AND n_dup_lines = 0",
    ),
    Rule(
        "sentences",
        "n_closed_lines < 0.2 * (n_lines - 2)",
        "n_closed_lines > 0.8 * n_lines",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 7 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy on good and bad documents."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and log-likelihood ratios of good and bad votes.

        Rules that are no better than chance get zero weight.
        """
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior = float(np.log(self.good_share / (1 - self.good_share)))
        return prior, np.maximum(good_weights, 0), np.minimum(bad_weights, 0)

    def posterior(self) -> Column:
        """Return the probability that a document is good, given its text metrics."""
        log_odds, good_weights, bad_weights = self.evidence()
        for rule, good, bad in zip(
            self.rules, good_weights.tolist(), bad_weights.tolist()
        ):
            log_odds += F.lit([bad, 0.0, good])[rule.vote() + 1]
        return 1 / (1 + F.exp(-F.lit(log_odds)))


def with_text_metrics(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add the `lines.LINE_METRICS` columns, summed per text. All are zero if it has no words."""
    fields = ", ".join(f"{name}: bigint" for name in LINE_METRICS)
    return with_struct_fields(
        docs, map_texts(text, _compute_text_metrics, f"struct<{fields}>")
    )


def fit_label_model(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows. Empty input yields the priors."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    patterns = metrics.groupBy([rule.vote() for rule in rules]).count().collect()
    table = np.array(patterns, float).reshape(-1, len(rules) + 1)
    good_votes = table[:, :-1] > 0
    bad_votes = table[:, :-1] < 0
    counts = table[:, -1]

    def smoothed_rate(
        hits: np.ndarray, misses: np.ndarray, prior: tuple[float, float]
    ) -> np.ndarray:
        return (hits + prior[0]) / (hits + misses + sum(prior))

    # Initialize EM so that one bad vote gives P(good) = 1/2 and two give 1/16.
    p_good = 0.5 ** (bad_votes.sum(axis=1) ** 2)
    for _ in range(_MAX_ITERATIONS):
        n_good = counts * p_good
        n_bad = counts * (1 - p_good)
        model = LabelModel(
            rules,
            smoothed_rate(n_good.sum(), n_bad.sum(), (1.0, 1.0)),
            smoothed_rate(n_good @ good_votes, n_good @ bad_votes, _PRIOR_ON_GOOD),
            smoothed_rate(n_bad @ bad_votes, n_bad @ good_votes, _PRIOR_ON_BAD),
        )
        prior, good_weights, bad_weights = model.evidence()
        p_prev = p_good
        p_good = sigmoid(prior + good_votes @ good_weights + bad_votes @ bad_weights)
        if np.allclose(p_prev, p_good, rtol=0, atol=1e-9):
            break
    return model


def apply_label_model(
    metrics: DataFrame, model: LabelModel, *, threshold: float = 0.5
) -> DataFrame:
    """Add the columns `quality` (the posterior), `objections`, `base_failed` and `kept`.

    `objections` lists the rules that voted bad. A text that is too short (including empty or null)
    or mostly repetitive fails the base check and is rejected regardless of the votes.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    failed_rules = (F.when(rule.vote() < 0, rule.name) for rule in model.rules)
    scored = metrics.withColumns(
        {
            "quality": model.posterior(),
            "objections": F.array_compact(F.array(*failed_rules)),
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
        }
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that pass `apply_label_model`, preserving duplicates and input columns.

    Metrics are computed twice, to fit and to filter, to avoid materializing or shuffling the texts.
    """
    metrics = with_text_metrics(
        docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    )
    scored = apply_label_model(
        metrics, fit_label_model(metrics, rules), threshold=threshold
    )
    return scored.where("kept").select("row.*")


def _compute_text_metrics(texts: list[bytes]) -> pa.StructArray:
    text_ids, counts = compute_line_metrics(texts)
    totals = [
        np.bincount(text_ids, counts[name], len(texts)).astype(np.int64)
        for name in LINE_METRICS
    ]
    return pa.StructArray.from_arrays(totals, list(LINE_METRICS))
