"""Jobs that build and incrementally update the scored reviews table, skipping reviews that are already scored.

Jobs that score entire review tables track progress per load and do not reread completed loads.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewmill import schemas
from reviewmill.jobs.backlog import (
    Backlog,
    ChunkPlan,
    chunk_plans,
    read_reviews_with_text,
)
from reviewmill.jobs.run import (
    COMPLETE,
    NOTHING_TO_UPDATE,
    PENDING,
    PENDING_ROWS_LOADED,
    AuditEntry,
    Run,
    open_warehouse,
)
from reviewmill.operators.incremental import Batch, get_lookback_months
from reviewmill.operators.reviews import union_providers
from reviewmill.operators.sentiment import SentimentModel, score
from reviewmill.plans.brand import BrandTables, load_default_model
from reviewmill.session import run_concurrently, get_output_path, repartition_if_small
from reviewmill.settings import DEFAULT_STUDY, Study
from reviewmill.sources.inputs import InputsLike, checked
from reviewmill.sources.readers import read_csv
from reviewmill.sources.side_tables import stored_fingerprints, update_id_table
from reviewmill.sources.warehouse import (
    G_REVIEWS,
    SCORED_REVIEWS,
    TOPIC_INPUT,
    Y_REVIEWS,
    Warehouse,
)
from reviewmill.sources.writers import write_csv

__all__ = [
    "score_stored_reviews",
    "score_all_reviews",
    "score_recent_reviews",
    "score_in_chunks",
    "score_csv_exports",
    "enrich_scored_reviews",
]


def score_stored_reviews(
    spark: SparkSession,
    warehouse: str,
    model: SentimentModel,
    now: datetime | None = None,
) -> Run:
    """Score all unscored reviews from both review tables in a single load."""
    run = Run(Warehouse(spark, warehouse), now)
    Backlog(run.warehouse, SCORED_REVIEWS).load(
        run, lambda reviews: score(repartition_if_small(reviews), model)
    )
    return run


def score_all_reviews(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str | None = None,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Load the brand's reviews from both dumps into the review tables, score them, and return the scored table."""
    run = Run(open_warehouse(spark, warehouse))
    brand = BrandTables(spark, checked(data), study)
    model, *_ = run_concurrently(
        spark,
        lambda: model or load_default_model(spark, data),
        lambda: run.load(G_REVIEWS, brand.g_reviews()),
        lambda: run.load(Y_REVIEWS, brand.y_reviews()),
    )
    score_stored_reviews(spark, run.warehouse.root, model)
    return run.warehouse.read(SCORED_REVIEWS)


def score_recent_reviews(
    spark: SparkSession,
    warehouse: str,
    model: SentimentModel,
    as_of: date,
    look_back_days: int = 8,
    source: str | None = None,
    now: datetime | None = None,
) -> Run:
    """Score unscored reviews in the months that overlap the lookback window, and verify the result.

    Intended to run weekly. Only those months' partitions are listed in the review and scored tables. `source` limits
    the job to one provider.
    """
    run = Run(Warehouse(spark, warehouse), now)
    partition_cols = SCORED_REVIEWS.partition_by
    recent_df = read_reviews_with_text(
        run.warehouse, months=get_lookback_months(as_of, look_back_days)
    )
    batch = Batch.of(
        recent_df.filter(col("source") == source) if source else recent_df,
        partition_cols,
    )
    if run.load(SCORED_REVIEWS, batch, finish=partial(score, model=model)).rows_loaded:
        run.verify(SCORED_REVIEWS, batch)
    else:
        run.record(AuditEntry(SCORED_REVIEWS.name, NOTHING_TO_UPDATE, missing_rows=0))
    return run


def _score_chunks(
    warehouse: Warehouse, plan: ChunkPlan, chunks: list[int], model: SentimentModel
) -> int:
    """Score and commit each given chunk as a separate load, and return the total number of rows appended."""
    with stored_fingerprints(warehouse, SCORED_REVIEWS) as scored_fingerprints:

        def score_chunk(chunk: int) -> int:
            unscored_df = repartition_if_small(
                plan.lacking([chunk], scored_fingerprints)
            )
            return warehouse.append(
                SCORED_REVIEWS, score(unscored_df, model), plan.load_id(chunk)
            )

        return sum(
            run_concurrently(
                warehouse.spark, *(partial(score_chunk, chunk) for chunk in chunks)
            )
        )


def score_in_chunks(
    spark: SparkSession,
    warehouse: str,
    model: SentimentModel,
    chunks: int = 20,
    stop_after: int | None = None,
    now: datetime | None = None,
) -> Run:
    """Score both review tables in separately committed chunks, limiting the work lost if a long run is interrupted.

    Unscored loads are split into `chunks` chunks. A rerun resumes the unfinished chunks, reading only their months, and
    then processes any newer loads. `stop_after` limits the number of chunks processed in this run. A run that finishes
    reconciles its chunks against a fresh read of the table, and logs `complete` only if no rows are missing.
    """
    run = Run(Warehouse(spark, warehouse), now)
    rows_loaded = 0
    missing_rows = 0
    pending_chunk_count = 0
    for plan in chunk_plans(run.warehouse, SCORED_REVIEWS, chunks):
        remaining_chunks = plan.remaining()
        selected_chunks = remaining_chunks[:stop_after]
        rows_loaded += _score_chunks(run.warehouse, plan, selected_chunks, model)
        if pending_chunk_count := len(remaining_chunks) - len(selected_chunks):
            break
        with stored_fingerprints(run.warehouse, SCORED_REVIEWS) as scored_fingerprints:
            if missing_rows := plan.lacking(
                selected_chunks, scored_fingerprints
            ).count():
                break
        plan.mark_done()
        stop_after = None if stop_after is None else stop_after - len(selected_chunks)

    update_id_table(run.warehouse, SCORED_REVIEWS)
    if pending_chunk_count:
        run.record(
            AuditEntry(
                SCORED_REVIEWS.name,
                PENDING_ROWS_LOADED,
                rows_loaded,
                message=f"{pending_chunk_count} chunks are left",
            )
        )
    else:
        run.record(
            AuditEntry(
                SCORED_REVIEWS.name,
                PENDING if missing_rows else COMPLETE,
                rows_loaded,
                missing_rows=missing_rows,
            )
        )
    return run


def score_csv_exports(
    spark: SparkSession, g_csv: str, y_csv: str, out: str, model: SentimentModel
) -> DataFrame:
    """Score CSV exports of both review tables, write the result as CSV to `out/scored_reviews`, and return it."""
    reviews = union_providers(
        read_csv(spark, g_csv, schemas.REVIEW), read_csv(spark, y_csv, schemas.Y_REVIEW)
    )
    path = get_output_path(spark, out, "scored_reviews")
    write_csv(score(repartition_if_small(reviews), model), path)
    return read_csv(spark, path, schemas.SCORED_REVIEW)


def enrich_scored_reviews(
    spark: SparkSession,
    data: InputsLike,
    warehouse: str | None = None,
    study: Study = DEFAULT_STUDY,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Rebuild the topic explorer's input table from both dumps' scored reviews, enriched with store city and state."""
    enriched_df = BrandTables(spark, checked(data), study).enriched(model)
    return open_warehouse(spark, warehouse).replace(TOPIC_INPUT, enriched_df)
