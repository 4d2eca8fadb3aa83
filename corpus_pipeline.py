"""Build a training mix from raw documents: toxicity filtering, exact and near deduplication, decontamination, mixing.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing the labels and the
benchmark. Its output is checkpointed as Parquet, so losing an executor never forces an earlier stage to be recomputed.

All stages process texts of any length without truncation, pass every column through unchanged regardless of its name,
and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reviewmill.llm import corpus
from reviewmill.llm.decontamination import drop_contaminated
from reviewmill.llm.exact_dedup import drop_exact_duplicates
from reviewmill.llm.mixing import Mix
from reviewmill.llm.near_dedup import drop_near_duplicates
from reviewmill.llm.toxicity import drop_toxic, fit_toxicity
from reviewmill.session import build_session, resolve_output_dir, repartition_if_small
from reviewmill.sources import paths

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB for the rest of the session, unless already configured. Does not affect results.

    A task holds several copies of a batch outside the JVM heap, and Spark's default allows each to reach 64 MiB.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic.

    Null and empty texts are scored as having no offensive terms. Duplicate rows are treated identically.
    """
    configure_arrow_batch_size(spark)
    docs = repartition_if_small(docs)
    return drop_toxic(
        docs,
        fit_toxicity(docs, corpus.training_labels(spark, sf_dir)),
        corpus.TOXICITY_THRESHOLD,
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id (one row on ties). Null is treated as empty text."""
    configure_arrow_batch_size(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates (one row on ties).

    Rows whose text is null or has no words are always kept, even if duplicated.
    """
    return drop_near_duplicates(repartition_if_small(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Duplicate rows are treated identically.
    """
    return drop_contaminated(
        repartition_if_small(docs), corpus.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights.

    Duplicate rows are treated identically, and texts without words are dropped. Each document's copies are numbered in
    a new `copy` column, with underscores appended to the name until it no longer collides with an existing column.
    """
    copy_col = "copy"
    while copy_col in map(str.lower, docs.columns):
        copy_col += "_"
    return Mix(repartition_if_small(docs), corpus.DEFAULT_MIX_CONFIG).documents(
        copy_col
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def _attempts(spark: SparkSession, folder: str) -> list[str]:
    """List a stage's existing attempt directories (`folder`, `folder-2`, ...), followed by the next unused path."""
    attempt_dirs = [folder]
    while paths.exists(spark, attempt_dirs[-1]):
        attempt_dirs.append(f"{folder}-{len(attempt_dirs) + 1}")
    return attempt_dirs


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Apply `STAGES` to the documents in `sf_dir`, writing each output to a subdirectory of `out` named for its stage.

    A rerun with the same `out` resumes from the first incomplete stage. Nothing is deleted: if a stage's directory
    already exists, the next attempt writes to a new sibling directory.
    """
    out = resolve_output_dir(spark, out, "corpus")
    is_finished = True
    docs = corpus.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        *previous_dirs, next_dir = _attempts(spark, f"{out}/{name}")
        is_finished = (
            is_finished
            and bool(previous_dirs)
            and paths.exists(spark, f"{previous_dirs[-1]}/_SUCCESS")
        )
        if not is_finished:
            stage(spark, docs, sf_dir).write.parquet(next_dir)
        docs = spark.read.parquet(previous_dirs[-1] if is_finished else next_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "out",
        help="the folder for each stage's result; the mix is its last subfolder `mixing*`",
    )
    options = parser.parse_args()
    run(build_session(), options.corpus, options.out)
