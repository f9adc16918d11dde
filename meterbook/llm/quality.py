"""Quality filtering by weak supervision, with no labelled documents.

Each rule checks one signal and votes for a document, votes against it, or abstains. Expectation-maximisation uses the
agreement between rules to estimate each rule's accuracy on good and on bad documents (Dawid and Skene, 1979). The
weighted votes are combined into a probability, so a single unreliable negative vote does not drop a document.

Texts are read once to compute their signals. Fitting only needs the document count for each vote pattern.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, exp, expr, when

from meterbook.llm.frames import (
    document_key,
    materialize,
    text_column,
    exclude_documents,
)
from meterbook.llm.quality_signals import with_signals

FOR, ABSTAIN, AGAINST = 1, 0, -1
# Fitting holds one count per vote pattern in memory, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 13
# Documents that are too short or too repetitive to train on, regardless of the votes.
BASE_FAILURE_EXPR = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Prior pseudo-counts for votes (correct, incorrect) and documents (good, bad). They determine which latent class is
# the good one, and dominate when a corpus is too small or too uniform to be informative.
_ON_GOOD = (49, 1)
_ON_BAD = (2, 2)
_DOCUMENTS = (9, 1)
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A pair of SQL predicates on the ``SIGNALS``. The rule abstains when both are false or null."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return ``AGAINST`` if the bad predicate holds, else ``FOR`` if the good one does, else ``ABSTAIN``."""
        return (
            when(expr(self.bad), AGAINST).when(expr(self.good), FOR).otherwise(ABSTAIN)
        )


def ratio_rule(
    name: str, numerator: str, denominator: str, good: str, bad: str, min_whole: int = 1
) -> QualityRule:
    """Build a rule on the ratio of two signals. It abstains when the denominator is below ``min_whole``."""
    ratio = f"if({denominator} >= {min_whole}, try_divide({numerator}, {denominator}), NULL)"
    return QualityRule(name, f"{ratio} {good}", f"{ratio} {bad}")


RULES = (
    QualityRule("length", good="n_words >= 100", bad="n_words < 25"),
    ratio_rule("symbols", "n_symbols", "n_words", good="<= 0.02", bad="> 0.1"),
    ratio_rule("letters", "n_letters", "word_chars", good=">= 0.9", bad="< 0.8"),
    ratio_rule("plain_words", "n_plain_words", "n_words", good=">= 0.85", bad="< 0.6"),
    ratio_rule(
        "word_length",
        "word_chars",
        "n_words",
        good="BETWEEN 3 AND 8",
        bad="NOT BETWEEN 2.5 AND 10",
    ),
    ratio_rule(
        "stop_words",
        "n_stop_words",
        "n_words",
        good=">= 0.1",
        bad="< 0.02",
        min_whole=20,
    ),
    ratio_rule("capitals", "n_upper_words", "n_words", good="<= 0.1", bad="> 0.5"),
    ratio_rule(
        "sentences",
        "n_sentences",
        "n_words",
        "BETWEEN 0.02 AND 0.25",
        "NOT BETWEEN 0.005 AND 0.5",
        20,
    ),
    ratio_rule(
        "vocabulary",
        "top_word_uses",
        "n_words",
        good="<= 0.15",
        bad="> 0.3",
        min_whole=20,
    ),
    ratio_rule(
        "repeated_phrases", "n_repeat_words", "n_words", good="<= 0.2", bad="> 0.5"
    ),
    ratio_rule(
        "repeated_lines",
        "n_dup_lines",
        "n_lines",
        good="<= 0.1",
        bad="> 0.3",
        min_whole=3,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good (``on_good``) and bad (``on_bad``) documents."""

    rules: Sequence[QualityRule]
    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good, and the weights of each rule's positive and negative votes.

        A rule that is no better than chance gets zero weight, so a vote is never inverted.
        """
        positive_weights = np.maximum(np.log(self.on_good / (1 - self.on_bad)), 0)
        negative_weights = np.minimum(np.log((1 - self.on_good) / self.on_bad), 0)
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            positive_weights,
            negative_weights,
        )

    def chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of being good for each row of votes."""
        prior_log_odds, positive_weights, negative_weights = self.weights()
        return 1 / (
            1
            + np.exp(
                -(
                    prior_log_odds
                    + (votes == FOR) @ positive_weights
                    + (votes == AGAINST) @ negative_weights
                )
            )
        )

    def quality(self) -> Column:
        """Return the posterior probability of being good as a column expression on the ``SIGNALS``."""
        log_odds, positive_weights, negative_weights = self.weights()
        for rule, positive_weight, negative_weight in zip(
            self.rules, positive_weights.tolist(), negative_weights.tolist()
        ):
            log_odds = log_odds + when(rule.vote() == AGAINST, negative_weight).when(
                rule.vote() == FOR, positive_weight
            ).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    rules: Sequence[QualityRule], votes: np.ndarray, doc_counts: np.ndarray
) -> LabelModel:
    """Fit a label model by expectation-maximisation, given vote patterns (one per row) and their ``doc_counts``."""

    def smoothed_rate(
        successes: np.ndarray, failures: np.ndarray, pseudo_counts: tuple[int, int]
    ) -> np.ndarray:
        return (successes + pseudo_counts[0]) / (
            successes + failures + sum(pseudo_counts)
        )

    is_positive = votes == FOR
    is_negative = votes == AGAINST
    posteriors = 0.5 ** is_negative.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        good_counts = doc_counts * posteriors
        bad_counts = doc_counts * (1 - posteriors)
        model = LabelModel(
            rules,
            good_share=float(
                smoothed_rate(good_counts.sum(), bad_counts.sum(), _DOCUMENTS)
            ),
            on_good=smoothed_rate(
                good_counts @ is_positive, good_counts @ is_negative, _ON_GOOD
            ),
            on_bad=smoothed_rate(
                bad_counts @ is_negative, bad_counts @ is_positive, _ON_BAD
            ),
        )
        previous_posteriors = posteriors
        posteriors = model.chances(votes)
        if (
            np.abs(posteriors - previous_posteriors).max(initial=0)
            < _CONVERGENCE_TOLERANCE
        ):
            break
    return model


def fit_rules(signals: DataFrame, rules: Sequence[QualityRule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on the output of ``with_signals``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"There must be between 1 and {MAX_RULES} rules")
    vote_columns = [f"vote_{i}" for i in range(len(rules))]
    pattern_counts = signals.groupBy(
        [
            rule.vote().cast("byte").alias(name)
            for rule, name in zip(rules, vote_columns)
        ]
    ).count()
    # Sort so that floating-point rounding does not depend on task completion order.
    patterns = pattern_counts.toArrow().sort_by(
        [(name, "ascending") for name in vote_columns]
    )
    return fit_label_model(
        rules,
        np.column_stack([patterns[name] for name in vote_columns]),
        patterns["count"].to_numpy(),
    )


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_quality: float = 0.5,
    model: LabelModel | None = None,
) -> DataFrame:
    """Return each row's ``doc`` key, ``SIGNALS``, ``quality`` and ``objections`` (the rules that voted against it).

    ``kept`` is true if quality is at least ``min_quality`` and ``base_failed`` is false. The rules are fitted on
    ``docs`` unless a fitted ``model`` is given, in which case its rules are used. Texts are never truncated. A null
    text is treated as empty and fails the length check. Duplicate rows each count in the fit and get the same result.
    Empty input gives empty output.
    """
    signals = materialize(
        with_signals(docs.select(document_key().alias("doc"), text_column())).drop(
            "text"
        )
    )
    model = model or fit_rules(signals, rules)
    failed_rules = array_compact(
        array(*[when(rule.vote() == AGAINST, rule.name) for rule in model.rules])
    )
    score_columns = {
        "quality": model.quality(),
        "objections": failed_rules,
        "base_failed": expr(BASE_FAILURE_EXPR),
    }
    return signals.withColumns(score_columns).withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_quality`` keeps, preserving all columns."""
    return exclude_documents(
        docs, score_quality(docs, rules, min_quality).where("NOT kept")
    )
