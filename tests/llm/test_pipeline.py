"""Test the pipeline end to end on a synthetic corpus with rows for each stage to remove."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, raise_error

import corpus_pipeline
from tests.llm.corpora import (
    assert_rows_kept,
    documents,
    replace_random_words,
    random_text,
)
from tests.support import make_df

COLUMNS = "doc_id long, text string, source string"
QUESTION = random_text(5000, 15)


@pytest.fixture(autouse=True)
def default_batches(spark):
    """Unset the pipeline's Arrow batch size so it does not leak into other tests."""
    yield
    spark.conf.unset(corpus_pipeline.BATCH_BYTES)


def write_corpus(
    spark,
    corpus_dir,
    docs: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    documents(spark, docs, COLUMNS).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean = [(n, random_text(n, 60 + n % 20), "abc"[n % 3]) for n in range(100, 400)]
    clean += [
        (400, None, None),
        (401, " ", "a"),
        (None, random_text(402, 50), None),
        (403, random_text(403, 30_000), "b"),
    ]
    removed_by_stage = {
        "toxicity": [
            (
                n,
                f"{random_text(n, 30)} {'idiot' if n < 40 else '1d10t'} {random_text(-n, 9)}",
                "a",
            )
            for n in range(45)
        ],
        "exact_dedup": [(50, clean[0][1], "c"), (51, "", "a"), clean[1]],
        "near_dedup": [
            (500 + n, replace_random_words(clean[2][1], n, 1), "b") for n in range(5)
        ],
        "decontamination": [(600, f"{random_text(600, 40)} {QUESTION}", "c")],
    }
    rows = clean + [
        row for stage_rows in removed_by_stage.values() for row in stage_rows
    ]
    labels = [(n, 1) for n in range(40)] + [(n, 0) for n in range(100, 300)]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels, [(1, QUESTION)])

    mixed_rows = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out").collect()
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for stage in list(removed_by_stage):
        del removed_by_stage[stage]
        remaining = clean + [
            row for stage_rows in removed_by_stage.values() for row in stage_rows
        ]
        assert_rows_kept(spark.read.parquet(f"{tmp_path}/out/{stage}"), docs, remaining)
    assert {row[:3] for row in mixed_rows} <= set(clean) and {
        row["copy"] for row in mixed_rows
    } == {1, 2}
    word_count = sum(len((text or "").split()) for _, text, _ in clean)
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * word_count, abs=15_100
    )


def test_rerun_resumes_from_failed_stage_and_preserves_existing_copy_column(
    spark, tmp_path, monkeypatch
):
    def add_copy_column(spark, docs, corpus_dir):
        return docs.withColumn("Copy", lit("right"))

    def fail(spark, docs, corpus_dir):
        return docs.filter(raise_error("stage is down").isNull())

    corpus_dir = write_corpus(
        spark, tmp_path, [(n, random_text(n, 10), "a") for n in range(10)], [], []
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", add_copy_column), ("mixing", fail)]
    )
    with pytest.raises(Exception, match="stage is down"):
        corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out")
    for last_stage in (corpus_pipeline.mix_sources, fail):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("first", fail), ("mixing", last_stage)]
        )
        mixed_df = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out")
        assert set(mixed_df.select("Copy", "copy_").collect()) == {
            ("right", 1),
            ("right", 2),
        }


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()


@pytest.mark.parametrize(("own_setting", "megabytes"), [(None, 4), ("9m", 9)])
def test_arrow_batch_size_uses_small_default_unless_set_in_session(
    spark, configure, own_setting, megabytes
):
    if own_setting:
        configure(corpus_pipeline.BATCH_BYTES, own_setting)
    corpus_pipeline.configure_arrow_batch_size(spark)
    texts = spark.range(200, numPartitions=1).selectExpr("repeat('x', 100000) AS text")
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    assert max(size for size, in sizes.collect()) == pytest.approx(
        megabytes * 2**20, abs=200_000
    )
