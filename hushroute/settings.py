"""Validated settings for the location noise mechanism and the EM stopping criteria."""

from __future__ import annotations

import math
from dataclasses import dataclass

Q_RULES = ("inverse_exp", "exact")
STOP_CONDITIONS = ("converged", "first_large_step")


@dataclass(frozen=True)
class Mechanism:
    """Randomized response on a one-hot encoded zone.

    The true zone's bit is reported as 1 with probability ``p`` and every other bit with
    probability ``q``. ``q_rule`` controls how ``q`` is derived from the nominal privacy budget:

    * ``inverse_exp``: ``q = exp(-epsilon)``. The actual privacy cost then differs from
      ``epsilon``; see ``effective_epsilon``.
    * ``exact``: ``q`` is calibrated so that each endpoint costs exactly ``epsilon``.
    """

    epsilon: float = 1.0
    p: float = 0.5
    q_rule: str = "inverse_exp"

    def __post_init__(self) -> None:
        if self.q_rule not in Q_RULES:
            raise ValueError(f"q_rule must be one of {Q_RULES}, not {self.q_rule!r}")
        if not (self.epsilon > 0 and 0 < self.p < 1 and 0 < self.q < 1):
            raise ValueError(
                "both bit probabilities must lie strictly between 0 and 1, "
                f"which epsilon={self.epsilon} and p={self.p} do not give"
            )

    @property
    def q(self) -> float:
        """The probability that a bit other than the true zone's is reported as 1."""
        exp_neg_epsilon = math.exp(-self.epsilon)
        if self.q_rule == "inverse_exp":
            return exp_neg_epsilon
        return self.p * exp_neg_epsilon / (self.p * exp_neg_epsilon + 1 - self.p)

    @property
    def rates(self) -> dict[str, float]:
        """The bit probabilities ``p`` and ``q``, the only parameters needed to decode reports."""
        return {"p": self.p, "q": self.q}

    @property
    def odds_ratio(self) -> float:
        """The factor by which a set bit raises the odds that its zone is the true one."""
        return self.p * (1 - self.q) / (self.q * (1 - self.p))

    @property
    def effective_epsilon(self) -> float:
        """The actual privacy cost of one reported endpoint."""
        return abs(math.log(self.odds_ratio))

    def require_signal(self) -> None:
        """Raise if ``p`` equals ``q``, as reports then carry no information about the true zone."""
        if math.isclose(self.p, self.q, rel_tol=1e-12):
            raise ValueError(
                f"nothing can be recovered when both bit probabilities are {self.p}"
            )


@dataclass(frozen=True)
class StopRule:
    """Stopping criteria for expectation-maximisation. The final step's update is always kept.

    * ``converged``: stop after the first step that changes every weight by less than
      ``threshold`` divided by the number of candidate routes. Weights shrink as the route count
      grows, so an unscaled threshold would stop a fit with many routes immediately.
    * ``first_large_step``: stop after the first step that changes any weight by at least
      ``threshold``. This usually stops at step 1 and exists only to reproduce earlier studies.

    In both modes, the fit runs for at most ``max_steps`` steps.
    """

    max_steps: int = 100
    threshold: float = 0.001
    until: str = "converged"

    def __post_init__(self) -> None:
        if self.until not in STOP_CONDITIONS:
            raise ValueError(
                f"until must be one of {STOP_CONDITIONS}, not {self.until!r}"
            )
        if self.max_steps < 1:
            raise ValueError(f"max_steps must be at least 1, not {self.max_steps}")
        if not self.threshold >= 0:
            raise ValueError(f"threshold must be zero or more, not {self.threshold}")

    @classmethod
    def exactly(cls, num_steps: int) -> StopRule:
        """Create a rule that runs exactly ``num_steps`` steps, without early stopping."""
        return cls(max_steps=num_steps, threshold=0.0)

    def converged(self, change: float, routes: int) -> bool:
        """Return whether a step's largest weight change is below ``threshold / routes``."""
        return change < self.threshold / routes

    def stops(self, step: int, change: float, routes: int) -> bool:
        """Return whether the fit should stop after ``step`` (1-based)."""
        if step >= self.max_steps:
            return True
        if self.until == "first_large_step":
            return change >= self.threshold
        return self.converged(change, routes)
