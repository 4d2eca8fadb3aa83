"""Mixing sources to target weights by entropy balancing.

Based on Hainmueller, "Entropy balancing for causal effects" (2012). Among all sampling rates that meet each source's
token target, the one closest in relative entropy to sampling every document once is

    rate = min(max_copies, exp(tilt * size))

with one exponential tilt parameter per source. The tilts minimise a convex dual whose gradient and Hessian are sums
over documents, so each Newton step is one aggregation. Everything runs as DataFrame operations, and no per-source table
is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    struct,
    try_divide,
    when,
)

from reviewmill.llm.expressions import count_words, deterministic_uniform
from reviewmill.operators.joins import Lookup, join_lookup
from reviewmill.operators.ranking import with_rank
from reviewmill.session import checkpoint, materialize_to_parquet

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-6
# Rates are rounded up in order of priority bucket. Buckets are grouped into bands to compute running token totals.
_PRIORITIES, _PRIORITIES_PER_BAND = 4096, 64


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weights` is a DataFrame (source, weight), or a sequence assigned round-robin to the sorted sources, nulls last. The
    total token budget is `volume` times the corpus's token count. No document is sampled more than `max_copies` times.
    """

    weights: DataFrame | Sequence[float] = (1,)
    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.volume < 0 or self.max_copies < 1:
            raise ValueError(
                "the volume must not be negative, and max_copies must be at least 1"
            )


def _exact_sum(value: Column) -> Column:
    """Sum as decimals, so the result is independent of row order and bit-identical across reruns."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")


def _source_key(source: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return struct(col(source).alias("name"))


def _assign_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        lookup = weights.groupBy(_source_key("source").alias("source")).agg(
            _exact_sum(col("weight")).alias("weight")
        )
        weighted = sources.join(lookup, "source", "left")
    else:
        round_robin = array(*(lit(float(weight)) for weight in weights))[
            (col("turn") - 1) % len(weights)
        ]
        weighted = with_rank(
            sources, [asc_nulls_last("source.name")], "turn"
        ).withColumn("weight", round_robin)
    return weighted.select(
        "source", "source_size", greatest("weight", lit(0.0)).alias("weight")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the token budget by weight, redistributing any excess until no source exceeds its capacity."""
    capacity = col("source_size") * config.max_copies
    weight = col("weight")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = capacity < weight * scale
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            _exact_sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", least(capacity, weight * scale).alias("target")
            )
        scale = max(
            scale, (config.volume * total_size - (capped_size or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    """Return a document's expected number of copies.

    Targets of zero or full capacity are special-cased because their tilt would be infinite.
    """
    return (
        when((col("size") == 0) | (col("target") == 0), 0.0)
        .when(col("target") >= col("source_size") * max_copies, float(max_copies))
        .otherwise(least(exp(col("tilt") * col("size")), lit(float(max_copies))))
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Add each source's tilt to `targets`, using Newton's method on `histogram` (source, size, documents).

    Each document has one source, so the Hessian is diagonal. Each source keeps an interval that brackets its solution,
    and falls back to bisection when a Newton step would leave it.
    """
    tilt, low, high, gradient = map(col, ("tilt", "low", "high", "gradient"))
    rate = _sampling_rate(max_copies)
    tokens = col("documents") * col("size")
    # Nonzero sizes are at least 1, so the lower bound samples at most the target and the upper bound the full capacity.
    min_tilt = least(log(try_divide("target", "source_size")), lit(0.0)) - 1
    state = targets.withColumns(
        {"tilt": lit(0.0), "low": min_tilt, "high": log(lit(max_copies)) + 1}
    )
    converged = F.abs(gradient) <= greatest(col("target") * _TOLERANCE, lit(0.01))
    newton = tilt - try_divide(gradient, "hessian")
    next_tilt = (
        when(converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )

    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = (
            join_lookup(histogram, state, "source", stored=True)
            .groupBy(*state.columns)
            .agg(
                (_exact_sum(tokens * rate) - col("target")).alias("gradient"),
                _exact_sum(
                    when((rate < max_copies) | (tilt == 0), rate * tokens * col("size"))
                ).alias("hessian"),
            )
        )
        narrowed = derivatives.withColumns(
            {
                "low": when(gradient < 0, tilt).otherwise(low),
                "high": when(gradient > 0, tilt).otherwise(high),
            }
        )
        updated = materialize_to_parquet(narrowed.withColumn("tilt", next_tilt))
        state = updated.select(*state.columns)
        if updated.filter(~converged).isEmpty():
            return state.drop("low", "high")
    raise ArithmeticError(f"the tilts did not converge in {_MAX_NEWTON_STEPS} steps")


def _pareto_priority(rate: Column) -> Column:
    """Return a document's priority for rounding up, as in Rosén's Pareto sampling, or null for an integer rate.

    The lower half of the priority range holds exactly the documents whose draw is below their rate's fractional part.
    """
    draw = col("draw")
    fraction = rate - floor(rate)
    odds_against = draw * (1 - fraction)
    return when(
        fraction > 0,
        floor(_PRIORITIES * odds_against / (odds_against + fraction * (1 - draw))),
    )


def _with_running_total(buckets: DataFrame) -> DataFrame:
    """Add `total`, the source's token count if all buckets up to and including this one are rounded up.

    Buckets with a null priority are dropped. To avoid a window over all of a source's buckets, one window runs over its
    bands and another over the buckets within each band.
    """
    banded = buckets.withColumn("band", floor(col("priority") / _PRIORITIES_PER_BAND))
    bands = banded.groupBy("source", "band").agg(
        F.sum("certain").alias("certain"),
        F.sum(when(col("band").isNotNull(), col("tokens"))).alias("tokens"),
    )
    by_source = Window.partitionBy("source")
    by_band = Window.partitionBy("source", "band")
    offset = (
        F.sum("certain").over(by_source)
        + F.sum("tokens").over(by_source.orderBy("band"))
        - col("tokens")
    )
    with_offsets = banded.join(
        bands.select("source", "band", offset.alias("ahead")), ["source", "band"]
    )
    return with_offsets.withColumn(
        "total", col("ahead") + F.sum("tokens").over(by_band.orderBy("priority"))
    )


def _with_cutoffs(doc_sizes: DataFrame, tilts: DataFrame, max_copies: int) -> DataFrame:
    """Add `cutoff` to `tilts`: the last priority to round up, chosen to bring the source closest to its target."""
    rate = _sampling_rate(max_copies)
    buckets = materialize_to_parquet(
        join_lookup(doc_sizes, tilts, "source", stored=True)
        .groupBy("source", "target", _pareto_priority(rate).alias("priority"))
        .agg(
            F.sum(floor(rate) * col("size")).alias("certain"),
            F.sum("size").alias("tokens"),
        )
    )
    rounded_up = _with_running_total(buckets).filter(
        col("total") - col("tokens") / 2 <= col("target")
    )
    return tilts.join(
        rounded_up.groupBy("source").agg(F.max("priority").alias("cutoff")),
        "source",
        "left",
    )


class Mix:
    """A sampling plan that resamples `docs` to match the source weights in `config`.

    A document's size is its word count unless `size` is given. Null or negative sizes count as 0, and documents of size
    0 are never sampled. A null source is treated like any other. Sources without a positive weight are not sampled. If
    the budget exceeds the capacity of the weighted sources, they are all repeated `max_copies` times.

    Rates are rounded up or down using a hash of id and text, so results are deterministic and duplicate rows are
    treated alike. A source misses its target by at most half the tokens in one of its 4,096 priority buckets. For a
    small source that is half a document, since texts are never truncated. Other columns pass through unchanged, and
    empty input gives empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: MixConfig,
        id: str = "doc_id",
        text: str = "text",
        source: str = "source",
        size: Column | None = None,
    ):
        self._docs = docs
        self._max_copies = config.max_copies
        self._measures = (
            _source_key(source).alias("source"),
            greatest(
                count_words(text) if size is None else size.cast("long"), lit(0)
            ).alias("size"),
            deterministic_uniform(id, text, seed=config.seed).alias("draw"),
        )
        self._sized = checkpoint(docs.select(col(id).alias("doc_id"), *self._measures))

        # Documents with the same source and size have the same rate, so the solver only needs this histogram.
        histogram = materialize_to_parquet(
            self._sized.groupBy("source", "size").agg(count("*").alias("documents"))
        )
        sources = histogram.groupBy("source").agg(
            F.sum(col("documents") * col("size")).alias("source_size")
        )
        targets = _with_targets(
            materialize_to_parquet(_assign_weights(sources, config.weights)), config
        )
        tilts = _solve_tilts(histogram, targets, config.max_copies)
        self._sources = Lookup.saved(
            _with_cutoffs(self._sized, tilts, config.max_copies)
        )

    def _with_copies(self, doc_sizes: DataFrame) -> DataFrame:
        rate = _sampling_rate(self._max_copies)
        copies = floor(rate) + when(
            _pareto_priority(rate) <= col("cutoff"), 1
        ).otherwise(0)
        joined = join_lookup(doc_sizes, self._sources, "source", stored=True)
        return joined.withColumns({"rate": rate, "copies": copies.cast("int")})

    def sources(self) -> DataFrame:
        """Return one row per source: (source, source_size, target, tilt)."""
        return self._sources.table.select(
            col("source.name").alias("source"), "source_size", "target", "tilt"
        )

    def shares(self) -> DataFrame:
        """Return one row per input row: (doc_id, size, source_size, target, taken, source, rate, copies)."""
        sampled_tokens = (col("copies") * col("size")).alias("taken")
        source = col("source.name").alias("source")
        return self._with_copies(self._sized).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_tokens,
            source,
            "rate",
            "copies",
        )

    def documents(self, copy: str = "copy") -> DataFrame:
        """Return the mixed corpus, with each row repeated as many times as it is sampled.

        Copies are numbered from 1 in the `copy` column, which replaces any existing column of that name.
        """
        rows = self._docs.select(
            struct("*").dropFields(copy).alias("row"), *self._measures
        )
        sampled = self._with_copies(rows).select(
            "row", posexplode(array_repeat(lit(0), col("copies")))
        )
        return sampled.select("row.*", (col("pos") + 1).alias(copy))
