"""NumPy reference implementations of the library's design matrices and logistic regression."""

import numpy as np

from callrank import schema
from tests import by_hand
from tests.support import read_rows


def read_valid_train(data_dir: str) -> list[dict]:
    rows = filter(by_hand.is_valid, read_rows(data_dir, "train_contacts"))
    labelled = [{**row, "label": int(row["y"] == "yes")} for row in rows]
    return sorted(labelled, key=lambda row: row["lead_id"])


class Design:
    """Design matrix builder using caps, medians, scales and levels fitted on training rows."""

    def __init__(self, rows: list[dict], holdout: list[dict] = ()):
        self.rows, self.holdout = rows, holdout
        self.labels = np.array([row["label"] for row in rows])
        self.caps = [
            np.quantile([row[f] for row in rows], 0.99)
            for f in ("campaign", "previous")
        ]
        self.slots = [
            (name, level)
            for name in schema.CATEGORICAL_FEATURES
            for level in sorted({row[name] for row in self.features(rows)})
        ]

    @classmethod
    def of_clean_rows(cls, data_dir: str) -> "Design":
        holdout = by_hand.read_valid_holdout(data_dir)
        excluded = {tuple(row[field] for field in schema.FIELDS) for row in holdout}
        rows = read_valid_train(data_dir)
        return cls(
            [r for r in rows if tuple(r[f] for f in schema.FIELDS) not in excluded],
            holdout,
        )

    def features(self, rows: list[dict]) -> list[dict]:
        return [by_hand.features(row, *self.caps) for row in rows]

    def _numbers(self, rows: list[dict]) -> np.ndarray:
        derived = self.features(rows)
        return np.array(
            [[row[name] for name in schema.NUMERIC_FEATURES] for row in derived], float
        )

    def _one_hot(self, rows: list[dict]) -> np.ndarray:
        derived = self.features(rows)
        return np.array(
            [[row[name] == level for name, level in self.slots] for row in derived]
        )

    def unscaled(self, rows: list[dict]) -> np.ndarray:
        return np.hstack(
            [np.nan_to_num(self._numbers(rows), nan=-1), self._one_hot(rows)]
        )

    def standardised(self, rows: list[dict]) -> np.ndarray:
        raw = self._numbers(self.rows), self._numbers(rows)
        medians = np.nan_to_num(np.nanmedian(raw[0], axis=0))
        x_train, x = (np.where(np.isnan(matrix), medians, matrix) for matrix in raw)
        scales = np.where(x_train.std(axis=0) > 0, x_train.std(axis=0), 1)
        return np.hstack([(x - x_train.mean(axis=0)) / scales, self._one_hot(rows)])

    def logistic(self) -> np.ndarray:
        """Fit class-balanced coefficients with Newton's method; the intercept comes last."""
        x = np.column_stack([self.standardised(self.rows), np.ones(len(self.rows))])
        weights = len(x) / (2 * np.bincount(self.labels)[self.labels])
        penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
        beta = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ beta))
            gradient = x.T @ (weights * (p - self.labels)) + penalty @ beta
            beta -= np.linalg.solve(
                (x.T * weights * p * (1 - p)) @ x + penalty, gradient
            )
        return beta

    def logistic_scores(self, rows: list[dict]) -> np.ndarray:
        *coefficients, intercept = self.logistic()
        return 1 / (1 + np.exp(-self.standardised(rows) @ coefficients - intercept))
