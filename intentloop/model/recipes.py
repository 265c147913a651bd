"""Model training configurations."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `balanced` weights rows so that all classes contribute equally.

    Training stops once the relative optimality gap implied by the gradient is within `tolerance`.
    """

    name: str
    max_features: int
    c: float
    max_iterations: int
    balanced: bool = False
    tolerance: float = 1e-4

    def params(self) -> dict[str, object]:
        """Return the configuration as training run parameters."""
        return {
            "recipe": self.name,
            "max_features": self.max_features,
            "C": self.c,
            "max_iter": self.max_iterations,
            "class_weight": "balanced" if self.balanced else "none",
        }


BASELINE = TrainingConfig("baseline", max_features=1000, c=1.0, max_iterations=1000)
BALANCED = TrainingConfig(
    "balanced", max_features=1000, c=1.0, max_iterations=1000, balanced=True
)
WIDE = TrainingConfig("wide", max_features=50_000, c=2.0, max_iterations=200)
