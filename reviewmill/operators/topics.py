"""Topic models: latent Dirichlet allocation on raw term counts, fitted by MLlib if the vocabulary is bounded."""

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    bround,
    col,
    collect_list,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    unwrap_udt,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reviewmill.operators import terms
from reviewmill.operators.joins import join_lookup
from reviewmill.operators.ranking import get_top_n_per_group
from reviewmill.operators.topic_counts import fit_topic_counts
from reviewmill.session import (
    checkpoint,
    checkpoint_with_metrics,
    create_small_dataframe,
)

_VOCABULARY_SCHEMA = "term_index int, term string, occurrences bigint"
# Capped because the topic matrix is held on the driver and broadcast to every executor.
_MAX_VOCABULARY_SIZE = 200_000
# The partition count depends only on the corpus, so that it is the same on any cluster.
_FEW_TERMS_PER_TASK = 25_000
_MANY_TERMS_PER_TASK = 2_000_000
_FEW_TASKS = 8
_DUPLICATES_PER_CHUNK = 1000


@dataclass(frozen=True)
class TopicSettings:
    """LDA hyperparameters. Fitting uses the `vocabulary_size` most frequent terms and `iterations` corpus passes."""

    topics: int = 5
    vocabulary_size: int = 1000
    seed: int = 42
    iterations: int = 10

    def __post_init__(self):
        if self.vocabulary_size > _MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"a model has at most {_MAX_VOCABULARY_SIZE} terms; see `keywords_from_all_terms`"
            )


DEFAULT_TOPIC_SETTINGS = TopicSettings()


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model and its vocabulary (term to occurrence count). `lda` is None if the vocabulary is empty."""

    spark: SparkSession
    vocabulary: dict[str, int]
    lda: LocalLDAModel | None

    def _vocabulary_rows(self) -> list[dict]:
        indexed_terms = enumerate(self.vocabulary.items())
        return [
            {"term_index": index, "term": term, "occurrences": count}
            for index, (term, count) in indexed_terms
        ]

    def term_weights(self) -> DataFrame:
        """Return the topic-term matrix: topic, term, occurrences, unnormalised `weight` and per-topic `probability`."""
        matrix = self.lda.topicsMatrix().toArray().tolist() if self.lda else []
        rows = [
            {**term, "weights": weights}
            for term, weights in zip(self._vocabulary_rows(), matrix)
        ]
        wide_df = create_small_dataframe(
            self.spark,
            rows,
            StructType.fromDDL(f"{_VOCABULARY_SCHEMA}, weights array<double>"),
        )
        long_df = wide_df.selectExpr(
            "posexplode(weights) AS (topic, weight)", "term", "occurrences"
        )
        return long_df.withColumn(
            "probability",
            col("weight") / F.sum("weight").over(Window.partitionBy("topic")),
        )

    def with_topic_shares(self, documents: DataFrame) -> DataFrame:
        """Add `token_count` (in-vocabulary tokens) and `topic_shares` (topic distribution, null if that count is 0)."""
        if self.lda is None:
            return documents.withColumns(
                {"token_count": lit(0), "topic_shares": lit(None).cast("array<double>")}
            )
        inferred_df = self.lda.transform(
            terms.with_term_counts(documents, self.vocabulary)
        )
        counts = unwrap_udt("term_counts").getField("values")
        token_count = aggregate(counts, lit(0.0), lambda acc, count: acc + count).cast(
            "int"
        )
        shares = when(
            size(counts) > 0, vector_to_array(col(self.lda.getTopicDistributionCol()))
        )
        result = struct(token_count.alias("token_count"), shares.alias("topic_shares"))
        # A generator is evaluated once per row, so downstream filters on the result cannot re-run inference.
        return inferred_df.select(*documents.columns, inline(array(result)))

    def with_main_topic(self, documents: DataFrame) -> DataFrame:
        """Add `token_count` and the dominant `topic` with its `topic_share`, both null if `token_count` is 0."""
        max_share = array_max("topic_shares")
        topic_columns = {
            "topic": array_position("topic_shares", max_share).cast("int") - 1,
            "topic_share": max_share,
        }
        return (
            self.with_topic_shares(documents)
            .withColumns(topic_columns)
            .drop("topic_shares")
        )

    def save(self, path: str) -> None:
        """Save the vocabulary and the model under `path`."""
        vocabulary_df = create_small_dataframe(
            self.spark, self._vocabulary_rows(), StructType.fromDDL(_VOCABULARY_SCHEMA)
        )
        vocabulary_df.coalesce(1).write.mode("overwrite").parquet(f"{path}/vocabulary")
        if self.lda:
            self.lda.write().overwrite().save(f"{path}/lda")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        """Load the model that `save` wrote under `path`."""
        rows = sorted(
            spark.read.schema(_VOCABULARY_SCHEMA)
            .parquet(f"{path}/vocabulary")
            .collect()
        )
        vocabulary = {row.term: row.occurrences for row in rows}
        return cls(
            spark, vocabulary, LocalLDAModel.load(f"{path}/lda") if vocabulary else None
        )


def _partition_by_content(documents: DataFrame) -> DataFrame:
    """Partition and sort documents by their `terms`, so that a seed gives the same topics for any input layout.

    Duplicate documents are shuffled in chunks, so that a heavily duplicated document does not skew one partition.
    """
    distinct_df, metrics = checkpoint_with_metrics(
        documents.groupBy("terms").count(),
        terms=zeroifnull(F.sum(size("terms") * col("count"))),
    )
    num_partitions = max(
        min(_FEW_TASKS, metrics["terms"] // _FEW_TERMS_PER_TASK + 1),
        metrics["terms"] // _MANY_TERMS_PER_TASK,
    )
    chunks_df = distinct_df.filter("size(terms) > 0").selectExpr(
        "terms",
        "count",
        f"explode(sequence(0, count - 1, {_DUPLICATES_PER_CHUNK})) AS first",
    )
    partitioned_df = chunks_df.repartition(
        num_partitions, "terms", "first"
    ).sortWithinPartitions("terms", "first")
    explode_expr = (
        f"explode(sequence(1, least(count - first, {_DUPLICATES_PER_CHUNK})))"
    )
    return partitioned_df.selectExpr("terms", explode_expr).select("terms")


def fit_topics(
    documents: DataFrame, settings: TopicSettings = DEFAULT_TOPIC_SETTINGS
) -> TopicModel:
    """Build a vocabulary from the `terms` of `documents` and fit an LDA model by online variational Bayes."""
    documents = _partition_by_content(documents)
    vocabulary = terms.collect_top_vocabulary(documents, settings.vocabulary_size)
    lda = LDA(
        featuresCol="term_counts",
        k=settings.topics,
        seed=settings.seed,
        maxIter=settings.iterations,
        subsamplingRate=1.0,
        # MLlib's default learning rate suits thousands of mini-batches. A few full batches need a higher one.
        learningOffset=0.01,
        learningDecay=0.2,
        # A flat prior stops documents converging on a topic too early, which makes poor local optima rare.
        docConcentration=[1.0],
        optimizeDocConcentration=False,
    )
    lda_model = (
        lda.fit(terms.with_term_counts(documents, vocabulary)) if vocabulary else None
    )
    return TopicModel(documents.sparkSession, vocabulary, lda_model)


def get_top_topic_terms(weights_df: DataFrame, n: int) -> DataFrame:
    """Return each topic's top `n` (topic, term, weight) rows by weight, with a 1-based `term_rank`."""
    return get_top_n_per_group(
        weights_df, n, ["topic"], (desc("weight"), "term"), "term_rank"
    )


def top_topic_terms(
    documents: DataFrame, settings: TopicSettings = DEFAULT_TOPIC_SETTINGS, n: int = 10
) -> DataFrame:
    """Fit topics and return the top `n` terms of each: topic, 1-based term_rank, term and weight.

    Weights are unnormalised, and rounded to two decimals after ranking.
    """
    ranked_df = get_top_topic_terms(fit_topics(documents, settings).term_weights(), n)
    return ranked_df.select(
        "topic", "term_rank", "term", bround("weight", 2).alias("weight")
    )


def aggregate_keywords(topic_terms_df: DataFrame) -> DataFrame:
    """Aggregate ranked terms into one `keywords` array per topic, in rank order."""
    sorted_terms = sort_array(collect_list(struct("term_rank", "term")))
    return topic_terms_df.groupBy("topic").agg(
        sorted_terms.getField("term").alias("keywords")
    )


def fit_full_vocabulary_keywords(
    documents: DataFrame,
    topics: int = 5,
    n: int = 10,
    seed: int = 42,
    iterations: int = 30,
) -> DataFrame:
    """Fit topics on the full vocabulary, including rare terms, and return each topic's top `n` terms as `keywords`.

    The vocabulary is unbounded, so this uses expectation maximisation (EM), which keeps it and the topic matrix
    distributed. EM needs more iterations than online LDA: each updates a document's mixture once, not to convergence.
    """
    indexed_df = checkpoint(
        _partition_by_content(documents).withColumn(
            "document", monotonically_increasing_id()
        )
    )
    vocabulary_df, metrics = checkpoint_with_metrics(
        terms.index_terms(terms.count_term_occurrences(indexed_df), None).select(
            "term", "term_index"
        ),
        size=F.count("*"),
    )
    if not metrics["size"]:
        return create_small_dataframe(
            documents.sparkSession,
            [],
            StructType.fromDDL("topic int, keywords array<string>"),
        )
    occurrences_df = join_lookup(
        indexed_df.selectExpr("document", "explode(terms) AS term"),
        vocabulary_df,
        "term",
    )
    partitioned_df = occurrences_df.select("document", "term_index").repartition(
        indexed_df.rdd.getNumPartitions(), "document"
    )
    weights_df = fit_topic_counts(
        partitioned_df, metrics["size"], topics, seed, iterations
    ).join(vocabulary_df, "term_index")
    return aggregate_keywords(
        get_top_topic_terms(
            weights_df.selectExpr("posexplode(weights) AS (topic, weight)", "term"), n
        )
    )
