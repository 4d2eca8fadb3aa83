"""Jobs that store the raw dumps as Parquet. Each job overwrites its output under `out` and returns a report on it."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from reviewmill.functions.fields import state_from_folder
from reviewmill.functions.rows import row_bytes
from reviewmill.operators.columns import union_by_name, union_with_label
from reviewmill.operators.profiling import profile_content
from reviewmill.session import (
    run_concurrently,
    resolve_output_dir,
    get_output_path,
    repartition_if_small,
)
from reviewmill.sources import layout
from reviewmill.sources.inputs import (
    InputsLike,
    Location,
    MissingInputError,
    as_inputs,
    checked,
    read,
    read_location,
    validate_target_path,
)
from reviewmill.sources.writers import write_parquet

__all__ = [
    "convert_dumps_to_parquet",
    "compact_reviews_by_state",
    "repair_float_user_ids",
    "split_large_files",
    "split_to_share_of_largest",
    "write_users_size_capped",
]

# Per dataset, the number of extra parts to split a large file into, beyond what its size requires.
EXTRA_PIECES = {"g_reviews": 1, "y_reviews": 2, "y_businesses": 2}


def _run_per_dataset(
    spark: SparkSession, step: Callable[[str], DataFrame], datasets: Sequence[str]
) -> DataFrame:
    reports = run_concurrently(spark, *(partial(step, dataset) for dataset in datasets))
    return union_with_label(dict(zip(datasets, reports)), "dataset")


def convert_dumps_to_parquet(
    spark: SparkSession,
    data: InputsLike,
    datasets: Sequence[str] = ("y_reviews", "y_businesses", "y_users", "g_businesses"),
    out: str | None = None,
) -> DataFrame:
    """Write each dump to `out/<dataset>.parquet` with its values unchanged, and profile the written columns.

    A malformed record fails the job. `out` can then be passed as `data` to the other jobs.
    """
    out = resolve_output_dir(spark, out, "dumps")

    def convert_dataset(dataset: str) -> DataFrame:
        target_path = validate_target_path(
            spark, data, dataset, f"{out}/{dataset}.parquet"
        )
        return profile_content(
            write_parquet(read(spark, checked(data), dataset), target_path)
        )

    return _run_per_dataset(spark, convert_dataset, datasets)


def compact_reviews_by_state(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Compact G's review shards into a few large files in `out/g_reviews_by_state`, and return per-state statistics."""
    reviews_df = read(spark, checked(data), "g_reviews").withColumn(
        "state", state_from_folder("folder")
    )
    target_path = validate_target_path(
        spark, data, "g_reviews", get_output_path(spark, out, "g_reviews_by_state")
    )
    written_df = write_parquet(reviews_df, target_path, partition_by=["state"])
    return written_df.groupBy("state").agg(
        expr("count(*) AS reviews"),
        expr("count(DISTINCT gmap_id) AS stores"),
        expr("count(DISTINCT user_id) AS reviewers"),
        expr("coalesce(sum(length(text)), 0) AS text_chars"),
        expr("min(time) AS first_time"),
        expr("max(time) AS last_time"),
    )


def repair_float_user_ids(
    spark: SparkSession, data: InputsLike, out: str | None = None
) -> DataFrame:
    """Write a JSON dump of G's reviews to `out/g_reviews.parquet` with string ids, and count repaired rows per id.

    Tools that parse an id as a number write it back as a float. Such an id is stored as the float's exact value in
    plain digits, and its row is flagged as `repaired`, because the precision loss may have merged several users' ids.
    """
    source = as_inputs(data).source("g_reviews")
    if not isinstance(source, Location) or source.format not in (
        "json-lines",
        "state-folders",
    ):
        raise MissingInputError(
            "g_reviews must be given as json-lines or state-folders"
        )
    target_path = validate_target_path(
        spark, data, "g_reviews", get_output_path(spark, out, "g_reviews.parquet")
    )
    written_df = write_parquet(read_location(spark, source, "g_reviews"), target_path)
    return written_df.groupBy("user_id").agg(
        count("*").alias("reviews"), count_if("repaired").alias("repaired")
    )


def split_large_files(
    spark: SparkSession,
    data: InputsLike,
    limit_bytes: float = 100_000 * 1024,
    out: str | None = None,
) -> DataFrame:
    """Copy the review and listing files to `out/pieces`, evenly splitting any over the limit. Return a per-file report.

    The report uses paths relative to the dataset directory, so same-named files in different directories don't collide.
    """
    output_dir = get_output_path(spark, out, "pieces")

    def split_dataset(dataset: str) -> DataFrame:
        source_path = as_inputs(data).parquet_path(dataset)
        target_path = validate_target_path(
            spark, data, dataset, f"{output_dir}/{dataset}"
        )
        report_df = layout.split_files(
            spark, source_path, target_path, limit_bytes, EXTRA_PIECES[dataset]
        )
        return report_df.withColumnRenamed("source_file", "file_name")

    return _run_per_dataset(spark, split_dataset, list(EXTRA_PIECES))


def split_to_share_of_largest(
    spark: SparkSession, data: InputsLike, share: float = 0.25, out: str | None = None
) -> DataFrame:
    """Reduce file size skew by running `split_large_files` with the limit at `share` of the largest input file."""
    file_sizes_df = union_by_name(
        layout.get_file_sizes(spark, as_inputs(data).parquet_path(dataset))
        for dataset in EXTRA_PIECES
    )
    return split_large_files(
        spark, data, share * file_sizes_df.agg(F.max("size_bytes")).first()[0], out
    )


def write_users_size_capped(
    spark: SparkSession,
    data: InputsLike,
    cap_bytes: int = 100 * 1024 * 1024,
    min_pieces: int = 30,
    out: str | None = None,
) -> DataFrame:
    """Write Y's users, whose rows vary in size, to `out/y_users_in_pieces` in files that fit a memory cap.

    The cap is lowered if needed to produce about `min_pieces` files. Returns each written row's size and `piece`.
    """
    users_df = read(spark, checked(data), "y_users")
    row_size = row_bytes(users_df.schema)
    cap_bytes = min(
        cap_bytes,
        math.ceil((users_df.agg(F.sum(row_size)).first()[0] or 1) / min_pieces),
    )
    target_path = validate_target_path(
        spark, data, "y_users", get_output_path(spark, out, "y_users_in_pieces")
    )
    written_df = layout.write_size_capped(
        repartition_if_small(users_df), target_path, cap_bytes
    )
    return written_df.select("user_id", row_size.alias("row_bytes"), "piece")
