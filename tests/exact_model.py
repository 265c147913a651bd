"""Reference classifier implemented without Spark, using dense matrices and Newton's method."""

import re
from collections import Counter

import numpy as np

from intentloop.model.recipes import TrainingConfig


def words(text: str | None) -> list[str]:
    return re.findall(r"\w\w+", (text or "").lower())


class ReferenceModel:
    def __init__(self, rows: list[dict], recipe: TrainingConfig):
        rows = [row for row in rows if row["category"] is not None]
        documents = [words(row["text"]) for row in rows]
        term_counts = Counter(word for document in documents for word in document)
        doc_freqs = Counter(word for document in documents for word in set(document))
        self.terms = sorted(term_counts, key=lambda word: (-term_counts[word], word))[
            : recipe.max_features
        ]
        self.idf = np.array(
            [np.log((1 + len(rows)) / (1 + doc_freqs[word])) + 1 for word in self.terms]
        )

        class_counts = Counter(row["category"] for row in rows)
        self.labels = sorted(class_counts)
        self.x = self.features([row["text"] for row in rows])
        self.y = np.array(
            [[row["category"] == label for label in self.labels] for row in rows]
        )
        self.weights = np.array(
            [[recipe.c * row.get("sample_weight", 1)] for row in rows]
        )
        if recipe.balanced:
            self.weights *= [
                [len(rows) / len(class_counts) / class_counts[row["category"]]]
                for row in rows
            ]
        self.penalised = np.append(np.ones(len(self.terms)), 0)[:, None]
        self.parameters = self._solve()

    def features(self, texts: list[str | None]) -> np.ndarray:
        term_index = {term: i for i, term in enumerate(self.terms)}
        x = np.zeros((len(texts), len(term_index)))
        for row, text in zip(x, texts):
            np.add.at(
                row, [term_index[word] for word in words(text) if word in term_index], 1
            )
        x *= self.idf
        x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
        return np.column_stack([x, np.ones(len(texts))])

    def predict(self, texts: list[str | None]) -> list[str]:
        return [
            self.labels[i] for i in (self.features(texts) @ self.parameters).argmax(1)
        ]

    def objective(self, parameters: np.ndarray) -> float:
        true_class_probs = self._probabilities(parameters)[self.y]
        return np.sum(self.penalised * parameters**2) / 2 - self.weights[
            :, 0
        ] @ np.log(true_class_probs)

    def _probabilities(self, parameters: np.ndarray) -> np.ndarray:
        logits = self.x @ parameters
        exp_logits = np.exp(logits - logits.max(1, keepdims=True)) + 1e-300
        return exp_logits / exp_logits.sum(1, keepdims=True)

    def _solve(self) -> np.ndarray:
        parameters = np.zeros((self.x.shape[1], len(self.labels)))
        for _ in range(60):
            probs = self._probabilities(parameters)
            gradient = (
                self.x.T @ (self.weights * (probs - self.y))
                + self.penalised * parameters
            )
            if np.abs(gradient).max() < 1e-4:
                return parameters
            step = self._newton_step(probs, gradient)
            while self.objective(parameters - step) > self.objective(parameters):
                step /= 2
            parameters -= step
        raise AssertionError("Newton's method did not converge")

    def _newton_step(self, probs: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Solve `Hessian @ step = gradient` with the conjugate gradient method."""
        step = np.zeros_like(gradient)
        residual = gradient
        direction = gradient
        while np.linalg.norm(residual) > 0.05 * np.linalg.norm(gradient):
            softmax_jvp = probs * (self.x @ direction)
            softmax_jvp -= probs * softmax_jvp.sum(1, keepdims=True)
            hessian_product = (
                self.x.T @ (self.weights * softmax_jvp)
                + (self.penalised + 1e-6) * direction
            )
            residual_sq_norm = np.sum(residual**2)
            alpha = residual_sq_norm / np.sum(direction * hessian_product)
            step = step + alpha * direction
            residual = residual - alpha * hessian_product
            direction = residual + np.sum(residual**2) / residual_sq_norm * direction
        return step


def compute_metrics(y_true: list[str], y_pred: list[str]) -> dict[str, float]:
    """Return accuracy, macro F1 and weighted F1."""
    support = Counter(y_true)
    predicted_counts = Counter(y_pred)
    true_positives = Counter(
        label for label, pred in zip(y_true, y_pred) if label == pred
    )
    f1 = {
        label: 2 * true_positives[label] / n
        for label, n in (support + predicted_counts).items()
    }
    return {
        "accuracy": true_positives.total() / len(y_true),
        "f1_macro": sum(f1.values()) / len(f1),
        "f1_weighted": sum(f1[label] * n for label, n in support.items()) / len(y_true),
    }
