"""Document quality scoring with Bradley-Terry pairwise ranking and a quantile threshold.

Each text has a strength, a weighted sum of its features. The probability that one text is preferred
to another is the logistic function of the difference in strength, and the weights minimise the
logistic loss of the observed preferences. Only training uses a sample; strengths and their
quantiles are computed over all documents.
"""

from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, xxhash64

from faultsift.llm.arrays import list_array, struct_array
from faultsift.llm.frames import (
    make_temp_column_name,
    sanitize_text,
    with_text_results,
    with_text_struct,
)
from faultsift.llm.text_signals import SIGNALS, compute_text_signals
from faultsift.session import materialize

# Maximum number of labelled documents or preference pairs sampled for training.
MAX_EXAMPLES = 20_000

# Documents at the threshold get this score.
PASS_SCORE = 0.3

# Each signal is modelled as a piecewise linear function with knots at these quantiles.
_KNOTS = (0, 0.01, 0.03, 0.1, 0.3, 0.7, 0.9, 0.95, 0.98, 1)

_PAIRS_PER_DOCUMENT = 3
_PENALTY = 1e-5
_PAIR_BATCH_SIZE = 4096

# Strengths are clipped to +/-_LIMIT and quantised to _STEP, so their histogram is exact and small.
_STEP, _LIMIT = 2.0**-10, 64.0


@dataclass(frozen=True)
class Ranker:
    """A fitted linear model over ramp features of ``signals``, rising from ``lows`` to ``highs``."""

    signals: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    weights: np.ndarray
    # The strength that best separates the classes. Only set for models fitted on labels.
    boundary: float | None = None

    def features(self, signals: np.ndarray) -> np.ndarray:
        """Compute the ramp features, from 0 to 1, for each row of text signals."""
        return np.clip(
            (signals[:, self.signals] - self.lows) / (self.highs - self.lows), 0, 1
        )

    def strengths(self, signals: np.ndarray) -> np.ndarray:
        """Compute the quantised strength for each row of text signals."""
        clipped = np.clip(self.features(signals) @ self.weights, -_LIMIT, _LIMIT)
        return np.round(clipped / _STEP) * _STEP


def fit_on_preferences(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_EXAMPLES
) -> Ranker:
    """Fit a ranker on (``winner``, ``loser``) pairs that reference ``doc_id`` in ``docs``.

    Samples the ``max_pairs`` pairs with the lowest hash. Duplicates are kept, and pairs with a null
    or unknown id are dropped. If no pairs remain, all texts get the same strength.
    """
    pairs = preferences.select("winner", "loser").dropna()
    pairs = pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs).toArrow()
    pair_ids = np.stack([column.to_numpy() for column in pairs.columns])
    ids, signals = _collect_signals(docs, np.unique(pair_ids))
    return _fit(
        signals, *np.searchsorted(ids, pair_ids[:, np.isin(pair_ids, ids).all(axis=0)])
    )


def fit_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled: int = MAX_EXAMPLES,
) -> Ranker:
    """Fit a ranker on binary labels, preferring documents with ``label_col`` 1 to those with 0.

    Samples the ``max_labelled`` ids with the lowest hash and uses each in a few pairs, drawn with a
    fixed seed. Null ids, other label values and ids with conflicting labels are ignored. If either
    class is missing, all texts get the same strength and are accepted.
    """
    valid = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    valid = (
        valid.groupBy("doc_id")
        .agg(avg(label_col).alias("good"))
        .filter("good IN (0, 1)")
    )
    sample = valid.orderBy(xxhash64("doc_id")).limit(max_labelled).toArrow()
    sample_ids = sample["doc_id"].to_numpy()
    ids, signals = _collect_signals(docs, sample_ids)
    is_positive = np.isin(ids, sample_ids[sample["good"].to_numpy() == 1])
    if is_positive.all() or not is_positive.any():
        return replace(_init_ranker(signals), boundary=0.0)

    rng = np.random.default_rng(0)
    num_pairs = _PAIRS_PER_DOCUMENT * len(ids)
    pair_indices = (
        rng.permutation(np.resize(np.flatnonzero(mask), num_pairs))
        for mask in (is_positive, ~is_positive)
    )
    ranker = _fit(signals, *pair_indices)
    return replace(
        ranker, boundary=_find_decision_boundary(ranker.strengths(signals), is_positive)
    )


def with_strength(docs: DataFrame, ranker: Ranker, name: str = "strength") -> DataFrame:
    """Add a strength column computed only from each row's full ``text``, treating null as empty."""

    def compute_strengths(texts: pa.Array) -> pa.StructArray:
        return struct_array(strength=ranker.strengths(compute_text_signals(texts)))

    scored = with_text_struct(
        docs, name, compute_strengths, "strength double", sanitize_text("text")
    )
    return scored.withColumn(name, col(name)["strength"])


def score_documents(
    docs: DataFrame, ranker: Ranker, drop_fraction: float | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` (0 to 1) and ``accepted`` flag.

    The threshold is the ``drop_fraction`` quantile of all strengths. ``drop_fraction`` defaults to
    the fraction of rows below the decision boundary learned from the ranker's labels. The score is
    the probability of being preferred to a fixed reference, calibrated so that the threshold scores
    ``PASS_SCORE``. Rows scoring at least that are accepted.

    Ties at the threshold are all accepted. Null and empty texts get the same score. Every row is
    scored and counted, including duplicates and rows with a null id. Other columns are ignored.
    """
    scored = materialize(
        with_strength(docs.select("doc_id", "text"), ranker).drop("text")
    )
    margin = col("strength") - _compute_threshold(
        scored.select("strength"), ranker, drop_fraction
    )
    score = 1 / (1 + exp(-margin - log(PASS_SCORE / (1 - PASS_SCORE))))
    return scored.withColumns({"score": score, "accepted": score >= PASS_SCORE})


def drop_low_quality(
    docs: DataFrame, ranker: Ranker, drop_fraction: float | None = None
) -> DataFrame:
    """Return the rows that ``score_documents`` accepts, with all columns unchanged.

    Texts are scored once for the quantile and once for the filter, and never stored or shuffled.
    """
    temp_col = make_temp_column_name(docs, "_strength")
    scored = with_strength(docs, ranker, temp_col)
    strengths = with_strength(docs.select("text"), ranker).select("strength")
    return scored.filter(
        col(temp_col) > _compute_threshold(strengths, ranker, drop_fraction)
    ).drop(temp_col)


def _compute_threshold(
    strengths: DataFrame, ranker: Ranker, drop_fraction: float | None
) -> float:
    """Return a threshold half a step below the lowest accepted strength, so no row equals it."""
    if drop_fraction is None and ranker.boundary is None:
        raise ValueError("A ranker that was not fitted on labels needs a share to drop")
    if drop_fraction is not None and not 0 <= drop_fraction <= 1:
        raise ValueError("The share to drop must be from 0 to 1")
    histogram = strengths.groupBy("strength").count().toArrow().sort_by("strength")
    values, counts = (column.to_numpy() for column in histogram.columns)
    if not len(values):
        return 0.0
    if drop_fraction is None:
        drop_fraction = counts[values < ranker.boundary].sum() / counts.sum()
    cutoff_index = np.searchsorted(
        np.cumsum(counts) / counts.sum(), drop_fraction, "right"
    )
    return float(np.append(values, values[-1] + _STEP)[cutoff_index] - _STEP / 2)


def _collect_signals(docs: DataFrame, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sampled ``ids`` found in ``docs``, sorted, with one row of signals per id."""

    def compute_signals(texts: pa.Array) -> pa.StructArray:
        sizes = np.full(len(texts), len(SIGNALS))
        return struct_array(
            signals=list_array(compute_text_signals(texts).ravel(), sizes)
        )

    sample_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64())})
    )
    sample = docs.select("doc_id", "text").join(broadcast(sample_ids), "doc_id", "semi")
    doc_signals = with_text_results(
        sample, compute_signals, "signals array<double>", sanitize_text("text")
    )
    table = (
        doc_signals.groupBy("doc_id").agg(F.min("signals")).toArrow().sort_by("doc_id")
    )
    signals = table[1].combine_chunks().flatten().to_numpy()
    return table["doc_id"].to_numpy(), signals.reshape(-1, len(SIGNALS))


def _init_ranker(signals: np.ndarray) -> Ranker:
    """Create a zero-weight ranker with a ramp between adjacent distinct knots of each signal."""
    knots = np.quantile(signals, _KNOTS, axis=0) if len(signals) else signals
    rows, columns = np.nonzero(np.diff(knots, axis=0) > 0)
    return Ranker(
        columns, knots[rows, columns], knots[rows + 1, columns], np.zeros(len(columns))
    )


def _fit(signals: np.ndarray, winners: np.ndarray, losers: np.ndarray) -> Ranker:
    """Minimise L2-regularised logistic loss on pairwise feature differences by Newton's method."""
    ranker = _init_ranker(signals)
    features = ranker.features(signals)
    weights = ranker.weights
    for _ in range(50):
        gradient = _PENALTY * weights
        hessian = _PENALTY * np.eye(len(weights))
        for start in range(0, len(winners), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            differences = features[winners[batch]] - features[losers[batch]]
            error_probs = (1 - np.tanh(differences @ weights / 2)) / 2
            gradient -= error_probs @ differences / len(winners)
            differences *= np.sqrt(error_probs * (1 - error_probs) / len(winners))[
                :, None
            ]
            hessian += differences.T @ differences
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step
        if step @ gradient < 1e-10:
            break
    return replace(ranker, weights=weights)


def _find_decision_boundary(strengths: np.ndarray, is_positive: np.ndarray) -> float:
    """Return the midpoint between adjacent strengths that minimises misclassifications."""
    values, groups = np.unique(strengths, return_inverse=True)
    errors = np.append(0, np.cumsum(np.bincount(groups, np.where(is_positive, 1, -1))))
    thresholds = np.concatenate(
        ([-_LIMIT], (values[:-1] + values[1:]) / 2, [_LIMIT + _STEP])
    )
    return float(thresholds[errors.argmin()])
