"""A quality classifier: kernel ridge regression on document statistics, with calibrated probabilities.

Based on Rahimi and Recht, "Random features for large-scale kernel machines" (2007). Inner products of random Fourier
features approximate a Gaussian kernel, so a linear fit on them acts as a kernel fit. The normal equations have a fixed
size and can be summed across partitions, so training uses every labelled row. Isotonic regression converts scores to
probabilities.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, stddev_pop

from reviewmill.session import checkpoint

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "repeated_line_share",
    "finished_line_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
)

_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_PROSE_PUNCTUATION = ".,;:!?'\"()-"
_CHARACTER_CLASSES = tuple(
    sorted(map(ord, characters))
    for characters in (
        string.ascii_uppercase,
        string.digits,
        _PROSE_PUNCTUATION,
        set(string.punctuation) - set(_PROSE_PUNCTUATION),
    )
)
_SHORT_WORD_BYTES = 3
_ROWS_PER_BATCH = 2048
# Ridge scores are binned at this step for calibration, which bounds the number of rows collected to the driver.
_SCORE_STEP = 0.005
_LOWEST_SCORE = -1.0
_HIGHEST_SCORE = 2.0


def compute_text_statistics(content: bytes) -> list[float]:
    """Compute `STATISTICS` for UTF-8 text, all 0 if it has no words. Ratios are square-rooted to spread low values."""
    words = content.split()
    if not words:
        return [0.0] * len(STATISTICS)
    lines = [line for line in map(bytes.strip, content.splitlines()) if line]
    word_counts = Counter(words)
    length_counts = Counter(map(len, words))
    word_bytes = sum(length * count for length, count in length_counts.items())
    byte_counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    ratios = (
        sum(length_counts[length + 1] for length in range(_SHORT_WORD_BYTES))
        / len(words),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
        *(
            byte_counts[char_class].sum() / word_bytes
            for char_class in _CHARACTER_CLASSES
        ),
    )
    return [
        *map(math.log, (len(words), word_bytes / len(words), len(words) / len(lines))),
        *map(math.sqrt, ratios),
    ]


def text_statistics(text: Column | str) -> Column:
    """Return an array column of `STATISTICS` computed over the full text. Null is treated as empty."""

    @arrow_udf("array<double>")
    def compute_batch_statistics(contents: pa.Array) -> pa.Array:
        return pa.array(
            [compute_text_statistics(content.as_py() or b"") for content in contents],
            pa.list_(pa.float64()),
        )

    return compute_batch_statistics(
        (col(text) if isinstance(text, str) else text).cast("binary")
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, scales: np.ndarray, feature_count: int, bandwidth: float, seed: int
    ) -> "FourierFeatures":
        """Sample features for the kernel exp(-d^2 / (2 * bandwidth^2)), with distance d in units of `scales`."""
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(scales), feature_count)) / (
            bandwidth * scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of `statistics` into Fourier features."""
        return np.cos(statistics @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )

    def in_slices(self, statistics: pa.ListArray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, features) for a batch, at most `_ROWS_PER_BATCH` rows at a time."""
        matrix = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        for start in range(0, len(matrix), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            yield rows, self.of(matrix[rows])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model, `baseline + features @ weights`, with a calibration curve mapping `scores` to `chances`."""

    features: FourierFeatures
    weights: np.ndarray
    baseline: float
    scores: np.ndarray
    chances: np.ndarray

    def score_statistics(self, statistics: Column | str) -> Column:
        """Return the probability that a text with these `STATISTICS` is of good quality."""

        @arrow_udf("double")
        def predict_probability(batch: pa.Array) -> pa.Array:
            ridge_scores = np.full(len(batch), self.baseline)
            for rows, features in self.features.in_slices(batch):
                ridge_scores[rows] += features @ self.weights
            return pa.array(np.interp(ridge_scores, self.scores, self.chances))

        return predict_probability(statistics)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is of good quality. Null is treated as empty."""
        return self.score_statistics(text_statistics(text))


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, baseline: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'(y - baseline) as partial sums per partition, then reduce them in parallel by matrix row."""
    feature_count = len(feature_map.phases)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((feature_count, feature_count + 1))
        for batch in batches:
            residuals = batch["label"].to_numpy() - baseline
            for rows, features in feature_map.in_slices(batch["statistics"]):
                sums += features.T @ np.column_stack([features, residuals[rows]])
        if sums.any():
            yield pa.record_batch({"row": np.arange(feature_count), "sums": list(sums)})

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        sums = (
            group["sums"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, feature_count + 1)
            .sum(axis=0)
        )
        return pa.table({"row": group["row"][:1], "sums": [sums]})

    # Each partition emits a full matrix, however few rows it has, so cap the partition count at the number of cores.
    schema = "row long, sums array<double>"
    cores = examples.sparkSession.sparkContext.defaultParallelism
    partial_sums = examples.coalesce(cores).mapInArrow(compute_partial_sums, schema)
    total = np.zeros((feature_count, feature_count + 1))
    for row, sums in (
        partial_sums.groupBy("row").applyInArrow(merge_partial_sums, schema).collect()
    ):
        total[row] = sums
    return total[:, :-1], total[:, -1]


def fit_isotonic_curve(
    bins: Sequence[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to (score, label sum, count) bins, sorted by score, by pooling adjacent violators."""
    pools: list[np.ndarray] = []
    for _, positives, count in bins:
        pool = np.array([positives, count, 1.0])
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    positives, counts, widths = np.array(pools).T
    return np.array([score for score, _, _ in bins]), np.repeat(
        positives / counts, widths.astype(int)
    )


def fit_quality(
    examples: DataFrame,
    statistics: Column | str,
    label_col: str = "quality",
    feature_count: int = 512,
    bandwidth: float = 3.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all `examples`, given their `text_statistics` and a `label_col` that is 1 for good quality.

    Calibration uses each row's exact leave-one-out score, so it needs no holdout set and avoids in-sample bias. Rows
    with a null label and any other columns are ignored; duplicate rows each count. If all labels are equal, every text
    gets that label as its score. If there are no examples, every text scores 0.5.
    """
    binary_label = (col(label_col).cast("int") == 1).cast("double")
    examples = checkpoint(
        examples.filter(binary_label.isNotNull())
        .select(statistics, binary_label)
        .toDF("statistics", "label")
    )
    stddev_aggs = (stddev_pop(col("statistics")[i]) for i in range(len(STATISTICS)))
    baseline, *scales = examples.agg(avg("label"), *stddev_aggs).first()
    scales = np.array([scale if scale and scale > 1e-9 else 1.0 for scale in scales])
    feature_map = FourierFeatures.draw(scales, feature_count, bandwidth, seed)
    if baseline is None:
        return QualityModel(
            feature_map, np.zeros(feature_count), 0.5, np.array([0.5]), np.array([0.5])
        )

    gram, moments = _build_normal_equations(examples, feature_map, baseline)
    # Avoid LU decomposition: OpenBLAS's threaded LU can deadlock after a fork, and starting Spark forks the process.
    inverse = np.linalg.pinv(gram + ridge * np.eye(feature_count), hermitian=True)
    weights = inverse @ moments

    @arrow_udf("double")
    def score_leave_one_out(batch: pa.Array, labels: pa.Array) -> pa.Array:
        scores = np.full(len(batch), baseline)
        residuals = labels.to_numpy() - baseline
        for rows, features in feature_map.in_slices(batch):
            leverage = ((features @ inverse) * features).sum(axis=1)
            scores[rows] += (features @ weights - leverage * residuals[rows]) / (
                1 - leverage
            )
        return pa.array(scores.clip(_LOWEST_SCORE, _HIGHEST_SCORE))

    binned = examples.select(
        F.round(score_leave_one_out("statistics", "label") / _SCORE_STEP).alias("step"),
        "label",
    )
    bins = (
        binned.groupBy(col("step") * _SCORE_STEP)
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    return QualityModel(
        feature_map, weights, baseline, *fit_isotonic_curve(sorted(bins))
    )
