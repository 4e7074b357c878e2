"""Select hyperparameters on a validation split, evaluating all candidates in a single pass."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from statistics import NormalDist
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Candidate = TypeVar("Candidate")

# Family-wise error rate: the chance of replacing the baseline when no candidate is better.
_SIGNIFICANCE_LEVEL = 0.05


def select_best_candidate(
    validation: DataFrame,
    candidates: Sequence[Candidate],
    is_correct: Callable[[pa.RecordBatch, Candidate], np.ndarray],
) -> Candidate:
    """Return the candidate with the highest validation accuracy, weighted by ``trips``.

    The first candidate is the simplest and serves as the baseline. To avoid overfitting a small
    split, another is selected only if its gain on the rows where the two disagree is
    statistically significant (one-sided McNemar test with Bonferroni correction).
    """

    def compare_to_baseline(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gains, disagreements = np.zeros((2, len(candidates)), np.int64)
        for batch in batches:
            correct = np.array(
                [is_correct(batch, candidate) for candidate in candidates], np.int64
            )
            gains += (correct - correct[0]) @ batch["trips"].to_numpy()
            disagreements += (correct != correct[0]) @ batch["trips"].to_numpy()
        yield pa.record_batch(
            {"no": range(len(gains)), "lead": gains, "differences": disagreements}
        )

    partition_totals = validation.mapInArrow(
        compare_to_baseline, "no bigint, lead bigint, differences bigint"
    )
    totals = sorted(partition_totals.groupBy("no").sum("lead", "differences").collect())
    z_critical = NormalDist().inv_cdf(1 - _SIGNIFICANCE_LEVEL / len(candidates))
    significant_gains = {
        index: gain
        for index, gain, disagreements in totals
        if gain > z_critical * math.sqrt(disagreements)
    }
    return candidates[max(significant_gains, key=significant_gains.get, default=0)]
