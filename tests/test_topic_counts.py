"""The full-vocabulary LDA fit matches MLlib's EM optimizer without shuffling documents on each iteration."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from reviewmill.operators.topic_counts import fit_topic_counts
from reviewmill.operators.topics import fit_full_vocabulary_keywords
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize(("count", "partitions", "seed"), [(2000, 2, 42), (3, 7, -5)])
def test_topic_matrix_matches_mllib(spark, count, partitions, seed):
    rng, vocab_size = random.Random(0), 40
    docs = [
        list(range(vocab_size)),
        *(rng.choices(range(vocab_size), k=rng.randint(1, 30)) for _ in range(count)),
    ]
    vectors = [
        (doc_id, Vectors.sparse(vocab_size, dict(Counter(doc))))
        for doc_id, doc in enumerate(docs)
    ]
    features_df = spark.createDataFrame(vectors, ["document", "features"]).repartition(
        partitions, "document"
    )
    lda = LDA(k=4, seed=seed, maxIter=7, optimizer="em", docConcentration=[1.25])
    expected = (
        lda.fit(features_df.sortWithinPartitions("document")).topicsMatrix().toArray()
    )

    tokens_df = make_df(
        spark,
        "document bigint, term_index int",
        [(i, term) for i, doc in enumerate(docs) for term in doc],
    )
    result = sorted(
        fit_topic_counts(
            tokens_df.repartition(partitions, "document"), vocab_size, 4, seed, 7
        ).collect()
    )
    assert [row.term_index for row in result] == list(range(vocab_size))
    np.testing.assert_allclose([row.weights for row in result], expected, rtol=1e-9)


def shuffle_write_bytes(spark) -> int:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_iteration_shuffles_less_than_one_byte_per_document(spark):
    terms_expr = (
        "transform(sequence(0, 5), n -> string(pmod(hash(id, n), 20))) AS terms"
    )
    documents_df = spark.range(50_000).selectExpr(terms_expr)
    shuffle_bytes = []
    for iterations in (2, 12):
        bytes_before = shuffle_write_bytes(spark)
        assert (
            len(
                fit_full_vocabulary_keywords(
                    documents_df, iterations=iterations
                ).collect()
            )
            == 5
        )
        shuffle_bytes.append(shuffle_write_bytes(spark) - bytes_before)
    assert 0 < (shuffle_bytes[1] - shuffle_bytes[0]) / 10 < 50_000


def test_keywords_include_all_terms_when_vocabulary_has_fewer_than_ten(spark):
    documents_df = make_df(
        spark,
        "terms array<string>",
        [(["often"] * 50,), (["often", "once"],), ([],), (None,)],
    )
    result = fit_full_vocabulary_keywords(documents_df, iterations=2).selectExpr(
        "topic", "concat_ws(' ', sort_array(keywords))"
    )
    assert_same_rows(result, [(topic, "often once") for topic in range(5)])
