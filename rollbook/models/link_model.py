"""Unsupervised Fellegi-Sunter (1969) record linkage model.

Record pairs are modelled as a mixture of matches and non-matches, each with its own per-field
agreement rates. Fitting only requires the number of pairs with each agreement pattern.
"""

from dataclasses import dataclass

import numpy as np

# Bit i of a pattern is set if field i agrees. Bit len(FIELDS) + i is set if field i is missing
# from either record, which counts as evidence neither for nor against a match.
FIELDS = ("last_name", "birth_year", "phone", "address", "first_name")
NUM_PATTERNS = 1 << 2 * len(FIELDS)

# Boolean masks indexed by (pattern, field): whether the field agrees, and whether it is missing.
AGREES, MISSING = np.hsplit(
    np.arange(NUM_PATTERNS)[:, None] >> np.arange(2 * len(FIELDS)) & 1 == 1, 2
)


@dataclass(frozen=True)
class LinkModel:
    """The match prior and the per-field agreement rates for matches (m) and non-matches (u)."""

    match_share: float
    match_rates: list[float]
    chance_rates: list[float]

    @classmethod
    def fit(cls, pair_counts: np.ndarray, iterations: int = 500) -> "LinkModel":
        """Fit the model by expectation maximisation, given the number of pairs per pattern."""
        model = cls(
            1 / (pair_counts.sum() + 2),
            [0.9] * len(FIELDS),
            _agreement_rates(pair_counts).tolist(),
        )
        for _ in range(iterations):
            odds = model.odds()
            expected_matches = pair_counts * odds / (1 + odds)
            match_prior = (expected_matches.sum() + 0.5) / (pair_counts.sum() + 1)
            u_probs = _agreement_rates(pair_counts - expected_matches)
            # Enforce m >= u so that agreement is never evidence against a match.
            m_probs = np.maximum(_agreement_rates(expected_matches), u_probs)
            model = cls(match_prior, m_probs.tolist(), u_probs.tolist())
        return model

    def odds(self) -> np.ndarray:
        """Return the posterior odds of a match for each agreement pattern."""
        m_probs = np.array(self.match_rates)
        u_probs = np.array(self.chance_rates)
        field_ratios = np.where(
            AGREES, m_probs / u_probs, (1 - m_probs) / (1 - u_probs)
        )
        likelihood_ratios = np.where(MISSING, 1, field_ratios).prod(axis=1)
        return likelihood_ratios * self.match_share / (1 - self.match_share)


def _agreement_rates(pair_counts: np.ndarray) -> np.ndarray:
    """Return each field's agreement rate where both records have it, smoothed to avoid 0 and 1."""
    return (pair_counts @ AGREES + 0.5) / (pair_counts @ ~MISSING + 1)
