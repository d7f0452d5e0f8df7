"""A weak supervision label model that estimates the accuracy of noisy rules from their votes alone.

Each rule labels a document as good (1) or bad (-1), or abstains (0). Votes are assumed conditionally independent given
the true class, and each rule has separate accuracies on good and bad documents (Dawid and Skene, 1979).
Expectation-maximisation needs only the count of each vote pattern, which Spark aggregates over all documents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

MAX_PATTERNS = 3**12
"""The limit on distinct vote patterns. Twelve rules fit for any corpus size; more are rejected if they exceed it."""

_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents, and each rule's per-class accuracy when it does not abstain."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, the log-likelihood ratio (good versus bad) of each possible vote."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(
                self.accuracy_on_good, self.accuracy_on_bad
            )
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_ratios = (
            F.when(votes[rule] == GOOD, weights[GOOD])
            .when(votes[rule] == BAD, weights[BAD])
            .otherwise(0.0)
            for rule, weights in enumerate(self.evidence())
        )
        return 1 / (1 + F.exp(-sum(log_ratios, F.lit(self.prior_log_odds()))))


def fit_label_model(
    df: DataFrame, votes: Column, rule_count: int, prior_share: float = 0.01
) -> LabelModel:
    """Fit a maximum a posteriori label model to the votes in ``df`` by expectation-maximisation.

    The fit is initialised from, and regularised towards, a prior in which most documents are good and rules rarely flag
    good documents but catch only some bad ones. The prior's pseudo-count is 20 documents plus ``prior_share`` of the
    corpus. It prevents label switching, and keeps a corpus without bad documents from being split into two classes.
    """
    count_rows = df.groupBy(votes).count().take(MAX_PATTERNS + 1)
    if len(count_rows) > MAX_PATTERNS:
        raise ValueError(f"the rules vote in more than {MAX_PATTERNS} different ways")
    pattern_counts = dict(
        sorted((tuple(pattern), count) for pattern, count in count_rows)
    )
    prior = model = LabelModel(0.8, (0.98,) * rule_count, (0.3,) * rule_count)
    prior_weight = 20 + prior_share * sum(pattern_counts.values())
    while True:
        prev_model = model
        model = _m_step(
            pattern_counts, _e_step(pattern_counts, model), prior, prior_weight
        )
        if (
            math.dist(_flatten_parameters(prev_model), _flatten_parameters(model))
            < _TOLERANCE
        ):
            return model


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad


def _e_step(pattern_counts: Mapping[tuple, int], model: LabelModel) -> list[float]:
    """Return the expected number of good documents for each vote pattern."""
    evidence = model.evidence()
    prior_log_odds = model.prior_log_odds()
    return [
        count
        / (
            1
            + math.exp(
                -prior_log_odds
                - sum(weights[vote] for weights, vote in zip(evidence, pattern))
            )
        )
        for pattern, count in pattern_counts.items()
    ]


def _m_step(
    pattern_counts: Mapping[tuple, int],
    good_counts: Sequence[float],
    prior: LabelModel,
    prior_weight: float,
) -> LabelModel:
    def estimate_accuracies(
        counts: Sequence[float], label: int, prior_means: Sequence[float]
    ) -> tuple[float, ...]:
        correct_votes = [prior_weight * mean for mean in prior_means]
        total_votes = [prior_weight] * len(prior_means)
        for pattern, count in zip(pattern_counts, counts):
            for rule, vote in enumerate(pattern):
                correct_votes[rule] += count * (vote == label)
                total_votes[rule] += count * (vote != ABSTAIN)
        return tuple(
            correct / total for correct, total in zip(correct_votes, total_votes)
        )

    bad_counts = [
        count - good_count
        for count, good_count in zip(pattern_counts.values(), good_counts)
    ]
    return LabelModel(
        (sum(good_counts) + prior_weight * prior.good_share)
        / (sum(pattern_counts.values()) + prior_weight),
        estimate_accuracies(good_counts, GOOD, prior.accuracy_on_good),
        estimate_accuracies(bad_counts, BAD, prior.accuracy_on_bad),
    )
