"""Training hyperparameters."""

from dataclasses import dataclass


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters for gradient-boosted trees.

    Attributes:
        trees: Number of trees in a model.
        depth: Number of splits between a tree's root and a leaf.
        learning_rate: Shrinkage factor applied to each leaf's Newton step.
        row_sample: Fraction of rows sampled per tree, in steps of 0.05.
        feature_sample: Fraction of features sampled per tree.
        seed: Random seed for row and feature sampling.
        l2: L2 regularization strength; shrinks the values of leaves with few rows.
        min_child_weight: Minimum hessian sum of a leaf.
        bins: Number of quantile bins per feature; splits fall on bin boundaries.
        max_rows: Approximate limit on labelled rows per model. Larger datasets are sampled by a hash of the row
            keys. None trains on all rows, at the cost of one distributed pass per level of every tree.
    """

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = 42
    l2: float = 1.0
    min_child_weight: float = 1.0
    bins: int = 32
    max_rows: int | None = 1_000_000

    def __post_init__(self) -> None:
        checks = {
            "trees must be at least 1": self.trees >= 1,
            "max_rows must be at least 1, or None": self.max_rows is None
            or self.max_rows >= 1,
            "depth must be from 1 to 8": 1 <= self.depth <= 8,
            "bins must be from 2 to 255": 2 <= self.bins <= 255,
            "row_sample must be from 0.05 to 1": 0.05 <= self.row_sample <= 1,
            "feature_sample must be above 0 and at most 1": 0
            < self.feature_sample
            <= 1,
            "l2 and min_child_weight must be above 0": min(
                self.l2, self.min_child_weight
            )
            > 0,
        }
        if errors := [message for message, is_valid in checks.items() if not is_valid]:
            raise ValueError("; ".join(errors))


# Storm labels are noisy. Among powers of ten, this L2 penalty gave the best ranking on a validation split of the latest
# 20% of training days, after fitting on the earlier days. The test set was not used for tuning.
DEFAULT_SETTINGS = BoostSettings(l2=1000.0)
