"""Incrementally load the review tables from the dumps and feeds, stored either as raw files or in the warehouse.

Reviews are a join of raw rows with the brand's stores. The delta of that join is the new raw rows joined to previously
known stores, plus all raw rows joined to new stores. If there are no new rows or stores, no reviews are read.
"""

from collections.abc import Callable
from dataclasses import dataclass

from reviewmill.jobs.run import EMPTY, AuditEntry, Run
from reviewmill.operators import feeds, reviews
from reviewmill.operators.incremental import Batch
from reviewmill.operators.joins import Lookup
from reviewmill.operators.listings import drop_permanently_closed
from reviewmill.plans.brand import BrandTables
from reviewmill.sources.changes import (
    Changes,
    FileChanges,
    JoinChanges,
    get_progress_dir,
)
from reviewmill.sources.warehouse import G_REVIEWS, Table


@dataclass(frozen=True)
class ReviewUpdates:
    """Incrementally loads G's or Y's review table, and logs the outcome even if there are no new rows.

    `follow` takes a raw dataset's name and its progress directory, and returns the dataset's change tracker.
    """

    run: Run
    brand: BrandTables
    follow: Callable[[str, str], Changes | FileChanges]

    def load_dump(self, table: Table, job_name: str) -> None:
        """Load the dump's reviews that `job_name` has not processed. Changing the study years reprocesses them all."""
        if table == G_REVIEWS:
            join_key, listings_df, conform = (
                "gmap_id",
                drop_permanently_closed(self.brand.g_listings),
                reviews.conform_g_dump,
            )
        else:
            join_key, listings_df, conform = (
                "business_id",
                self.brand.y_listings,
                reviews.conform_y_dump,
            )
        first_year = self.brand.study.first_year
        last_year = self.brand.study.last_year
        progress_dir = get_progress_dir(
            self.run.warehouse, table, f"{job_name}-{first_year}-{last_year}"
        )
        stores = Lookup.saved(listings_df.select(join_key).dropna().distinct())
        changes = JoinChanges(
            self.follow(table.name, progress_dir), stores, progress_dir
        )

        new_reviews_df = changes.new_rows(
            lambda dump_df, store_subset: conform(
                reviews.filter_by_stores(dump_df, store_subset, join_key),
                first_year,
                last_year,
            )
        )
        if new_reviews_df is None:
            self._skip(table, table.name)
        else:
            self.run.load(table, new_reviews_df)
        changes.mark_done()

    def load_feed(self, table: Table, job_name: str) -> None:
        """Load and verify the feed's reviews that `job_name` has not processed. They stay pending unless all load."""
        feed = "g_feed" if table == G_REVIEWS else "y_feed"
        progress_dir = get_progress_dir(self.run.warehouse, table, job_name)
        changes = self.follow(feed, progress_dir)
        if table == G_REVIEWS:
            changes = JoinChanges(
                changes, self.brand.feed_stores, progress_dir, "place_id"
            )
            new_reviews_df = changes.new_rows(
                lambda feed_df, stores: feeds.conform_g_entries(
                    feeds.g_entries(feed_df), stores
                )
            )
        else:
            new_reviews_df = (
                feeds.conform_y_entries(feeds.y_entries(changes.new_rows()))
                if changes.pending
                else None
            )

        if new_reviews_df is None:
            self._skip(table, feed)
        else:
            batch = Batch.of(new_reviews_df, table.partition_by)
            self.run.load(table, batch, dataset=feed)
            if batch.size and self.run.verify(table, batch, feed).is_failure:
                return
        changes.mark_done()

    def _skip(self, table: Table, dataset: str) -> None:
        if self.run.warehouse.count(table):
            self.run.skip(table, dataset)
        else:
            self.run.record(AuditEntry(dataset, EMPTY, table_rows=0))
