"""Decision lists learned by sequential covering, after Cohen's "Fast Effective Rule Induction"."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# An unlucky split can get a rule rejected, so covering stops only after this many failures.
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature."""

    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of threshold conditions."""

    conditions: tuple[Condition, ...]

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE WHEN`` that returns the first matching rule's text, or null if none match."""
    case = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case = case.when(rule.holds(features), str(rule))
    return case


def learn_rules(
    examples: pd.DataFrame,
    is_target: np.ndarray,
    min_precision: float = 0.75,
    min_support: float = 0.001,
    seed: int = 0,
) -> list[Rule]:
    """Learn an ordered list of rules that match the target examples.

    Each rule is grown on two thirds of the uncovered examples and pruned on the remaining third.
    It is accepted if it reaches ``min_precision`` on both splits and covers at least a fraction
    ``min_support`` of all examples. Returns no rules if all examples belong to one class.
    """
    rng = np.random.default_rng(seed)
    min_covered = max(1.0, min_support * len(examples))
    rules: list[Rule] = []
    failures = 0
    while failures < _MAX_ATTEMPTS and min_covered <= is_target.sum() < len(is_target):
        holdout = _stratified_holdout(is_target, rng)
        conditions = _grow_rule(examples[~holdout], is_target[~holdout])
        if not conditions:
            break
        rule = _prune_rule(conditions, examples[holdout], is_target[holdout])
        covered = rule.holds(examples).to_numpy()
        is_precise = all(
            is_target[mask].sum() >= min_precision * mask.sum()
            for mask in (covered & holdout, covered & ~holdout)
        )
        if is_precise and is_target[covered].sum() >= min_covered:
            rules.append(rule)
            examples, is_target = examples[~covered], is_target[~covered]
        else:
            failures += 1
    return rules


def _stratified_holdout(is_target: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    holdout = np.zeros(len(is_target), bool)
    for class_indices in (np.flatnonzero(is_target), np.flatnonzero(~is_target)):
        holdout[rng.permutation(class_indices)[: len(class_indices) // 3]] = True
    return holdout


def _grow_rule(examples: pd.DataFrame, is_target: np.ndarray) -> list[Condition]:
    """Greedily add the condition with the highest information gain until only targets match."""
    conditions = []
    while not is_target.all():
        splits = [_find_best_split(examples[name], is_target) for name in examples]
        (gain, _), condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(examples).to_numpy()
        examples, is_target = examples[covered], is_target[covered]
    return conditions


def _find_best_split(
    feature: pd.Series, is_target: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return the best threshold on one feature, scored by FOIL gain with margin as tiebreaker."""
    levels, codes = np.unique(feature.to_numpy(float), return_inverse=True)
    if len(levels) < 2:
        return (0.0, 0.0), None
    total_below = np.cumsum(np.bincount(codes))[:-1]
    targets_below = np.cumsum(np.bincount(codes, is_target))[:-1]
    coverage = np.stack([total_below, len(codes) - total_below])
    targets = np.stack([targets_below, is_target.sum() - targets_below])
    gains = targets * np.log2(np.maximum(targets, 1) / coverage / is_target.mean())
    above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    low, high = levels[split_idx : split_idx + 2]
    threshold = min((low + high) / 2, np.nextafter(high, low))
    score = round(gains[above, split_idx], 9), (high - low) / feature.std()
    return score, Condition(str(feature.name), bool(above), float(threshold))


def _prune_rule(
    conditions: list[Condition], examples: pd.DataFrame, is_target: np.ndarray
) -> Rule:
    """Return the shortest prefix of the conditions that minimizes the holdout error."""
    prefixes = [Rule(tuple(conditions[: i + 1])) for i in range(len(conditions))]
    signed_labels = np.where(is_target, 1, -1)
    return max(
        prefixes, key=lambda rule: signed_labels[rule.holds(examples).to_numpy()].sum()
    )
