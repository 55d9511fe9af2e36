"""User settings for train/test splitting, template mining and model training."""

from dataclasses import dataclass
from fractions import Fraction

# Pairs of (Java regular expression, literal replacement).
Masks = tuple[tuple[str, str], ...]

DIGIT_MASKS: Masks = (("[0-9]+", "<NUM>"),)


@dataclass(frozen=True)
class Settings:
    """Settings for splitting, mining and training jobs. They apply regardless of data size."""

    # Fraction of episodes held out for testing, and the seed for the split and the random forest.
    test_share: float | Fraction = 0.2
    seed: int = 42

    # Fraction of positions at which a template's messages must match, how many of the largest
    # templates to keep, and the masks applied to messages before mining or matching.
    similarity: float = 0.4
    max_templates: int = 1024
    masks: Masks = ()

    # Random forest trees grow until their leaves are pure or they reach Spark's maximum depth.
    trees: int = 300
    forest_depth: int = 30

    boosting_rounds: int = 300
    boosting_depth: int = 4
    learning_rate: float = 0.1

    # Number of quantile bins per feature used to find tree splits.
    bins: int = 64

    # Optional cap on training rows per label, since forest size grows with the training set.
    rows_per_label: int | None = None

    # Every tree node stores a count per label, so higher-cardinality label columns are rejected.
    max_labels: int = 10_000

    def __post_init__(self) -> None:
        if not 0 <= self.test_share <= 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "The test share must be from 0, and the similarity above 0, to 1"
            )


DEFAULTS = Settings()
