"""A generative model of noisy binary voters: how often each is right, and which err together."""

from __future__ import annotations

import numpy as np

ROUNDS = 100
#: Voters whose errors correlate at least so much are modelled together.
DEPENDENT = 0.1


class LabelModel:
    """Two hidden classes; within each, voters vote independently but for the pairs found to err together.

    Fitted by expectation maximisation on how often each combination of votes occurs,
    so its input has at most 2 ** voters rows, whatever the number of documents.
    ``known`` holds, per combination, how many more documents are known to be of
    the first and of the second class; they keep the classes from drifting.
    """

    def __init__(self, votes: np.ndarray, counts: np.ndarray, known: np.ndarray, start: np.ndarray):
        self.known = known
        self.groups = [(j,) for j in range(votes.shape[1])]
        posterior = self._fit(votes, counts, start)
        self.correlations = self._error_correlations(
            votes, np.stack([counts * (1 - posterior), counts * posterior]) + known
        )
        strength, free, groups = np.abs(np.triu(self.correlations, 1)), set(range(votes.shape[1])), []
        for at in np.argsort(-strength, axis=None):
            j, k = divmod(int(at), votes.shape[1])
            if strength[j, k] >= DEPENDENT and {j, k} <= free:
                groups.append((j, k))
                free -= {j, k}
        self.groups = groups + [(j,) for j in sorted(free)]
        self._fit(votes, counts, posterior)

    def _cells(self, votes: np.ndarray) -> list[np.ndarray]:
        """Per group of voters, the number that its members' votes spell."""
        return [sum(votes[:, j].astype(int) << i for i, j in enumerate(g)) for g in self.groups]

    def _fit(self, votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray) -> np.ndarray:
        cells = self._cells(votes)
        for _ in range(ROUNDS):
            weight = np.stack([counts * (1 - posterior), counts * posterior]) + self.known
            self.prior = (weight.sum(axis=1) + 1) / (weight.sum() + 2)
            self.tables = []
            for g, cell in zip(self.groups, cells):
                table = np.stack([np.bincount(cell, w, minlength=2 ** len(g)) for w in weight]) + 0.1
                self.tables.append(table / table.sum(axis=1, keepdims=True))
            posterior = self.posterior(votes)
        return posterior

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of the second class for rows of votes; a voter that keeps silent says nothing."""
        odds = np.full(len(votes), np.log(self.prior[1] / self.prior[0]))
        for table, cell in zip(self.tables, self._cells(votes)):
            odds += np.log(table[1, cell] / table[0, cell]) * (cell > 0)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))

    @staticmethod
    def _error_correlations(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        total = np.zeros((votes.shape[1],) * 2)
        for weight in weights:
            off = votes - np.average(votes, axis=0, weights=weight + 1e-9)
            total += (off * weight[:, None]).T @ off
        spread = np.sqrt(np.diag(total)) + 1e-9
        return total / np.outer(spread, spread)

    def accuracies(self) -> dict[tuple[int, ...], np.ndarray]:
        """Per group of voters, the probability of each combination of votes in either class."""
        return dict(zip(self.groups, self.tables))
