"""Estimating the truth behind rules that vote or abstain.

Expectation-maximisation over vote patterns: items with the same votes count as
one row with a weight, so the work depends on the number of rules, not of items.
"""

from __future__ import annotations

import numpy as np

NO, YES, ABSTAIN = 0, 1, 2
ROUNDS = 100
#: Where the search starts: an item without a no is likely a yes, and each no makes that less likely.
FIRST_YES, EACH_NO = 0.95, 0.4


def fit(votes: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Log odds of yes without any vote, and what each rule's vote adds to them:
    an array (rule, vote). ``votes`` has a row per pattern and a column per rule."""
    weights = np.asarray(weights, float)
    if not len(votes):
        return 0.0, np.zeros((votes.shape[1], 3))
    truth = FIRST_YES * EACH_NO ** (votes == NO).sum(1)
    for _ in range(ROUNDS):
        prior = np.clip((truth @ weights + 1) / (weights.sum() + 2), 0.01, 0.99)
        adds = np.zeros((votes.shape[1], 3))
        for rule, column in enumerate(votes.T):
            # Among items of each kind on which the rule votes: how often it is right, starting from 4 of 5.
            right = [((own * weights)[column == vote].sum() + 4) / ((own * weights)[column != ABSTAIN].sum() + 5) for own, vote in ((1 - truth, NO), (truth, YES))]
            of_no, of_yes = np.clip(right, 0.001, 0.999)
            # A no never speaks for yes, nor the other way round: this keeps "yes" meaning yes.
            adds[rule, :2] = min(0, np.log((1 - of_yes) / of_no)), max(0, np.log(of_yes / (1 - of_no)))
        start = float(np.log(prior / (1 - prior)))
        new = posterior(votes, start, adds)
        if np.abs(new - truth).max() < 1e-6:
            break
        truth = new
    return start, adds


def posterior(votes: np.ndarray, start: float, adds: np.ndarray) -> np.ndarray:
    """Probability of yes for each row of votes."""
    return 1 / (1 + np.exp(-(start + adds[np.arange(votes.shape[1]), votes].sum(1))))
