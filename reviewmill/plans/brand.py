"""Query plans that derive the target brand's tables from the raw data. Reports query them and jobs write them."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from reviewmill import schemas
from reviewmill.operators import feeds, listings, places, reviews
from reviewmill.operators.columns import union_with_label
from reviewmill.operators.facets import FacetSelection, filter_by_facets
from reviewmill.operators.incremental import Batch
from reviewmill.operators.joins import Lookup
from reviewmill.operators.reviews import DedupeMode, Stores
from reviewmill.operators.sentiment import LexiconModel, SentimentModel, score
from reviewmill.operators.terms import get_stop_words
from reviewmill.session import run_concurrently
from reviewmill.settings import DEFAULT_STUDY, Study
from reviewmill.sources.inputs import (
    ConflictingInputError,
    InputsLike,
    as_inputs,
    read,
    scan,
)

_RECORD_COLUMNS = (
    "business_id",
    "user_id",
    "stars",
    "text",
    "posted",
    "year(posted) AS year",
)
_SCORED_DATASETS = "scored_reviews", "topic_input"


def load_default_model(spark: SparkSession, data: InputsLike) -> SentimentModel:
    """Load the default sentiment model from the weights in the `lexicon` dataset."""
    return LexiconModel(read(spark, data, "lexicon"))


def resolve_stop_words(
    spark: SparkSession, data: InputsLike, stop_words: Collection[str] | None = None
) -> Collection[str]:
    """Return `stop_words`, even if empty. If it is None, fall back to the stop words of the `lexicon` dataset."""
    return (
        get_stop_words(read(spark, data, "lexicon"))
        if stop_words is None
        else stop_words
    )


def union_dump_records(g_dump_df: DataFrame, y_dump_df: DataFrame) -> DataFrame:
    """Union both dumps, uncleaned, as source, business_id, user_id, stars, text, posted and year."""
    records_by_source = {
        "G": reviews.g_dump_records(g_dump_df),
        "Y": reviews.y_dump_records(y_dump_df),
    }
    return union_with_label(
        {
            source: df.selectExpr(*_RECORD_COLUMNS)
            for source, df in records_by_source.items()
        },
        "source",
    )


@dataclass(frozen=True)
class BrandTables:
    """Derives the brand's tables from the raw datasets. Precomputed tables in `data` are used as is."""

    spark: SparkSession
    data: InputsLike
    study: Study = DEFAULT_STUDY

    def raw(self, dataset: str) -> DataFrame:
        """Scan a raw dataset without filtering by brand."""
        return scan(self.spark, self.data, dataset)

    def _prepared(self, *datasets: str) -> DataFrame | None:
        """Read the first of these precomputed datasets that is among the inputs, or return None."""
        available = [name for name in datasets if name in as_inputs(self.data).datasets]
        return read(self.spark, self.data, available[0]) if available else None

    @cached_property
    def g_listings(self) -> DataFrame:
        """The brand's raw G listings, including closed stores."""
        return listings.filter_by_brand(self.raw("g_businesses"), self.study.brand)

    @cached_property
    def y_listings(self) -> DataFrame:
        """The brand's raw Y listings."""
        return listings.filter_by_brand(self.raw("y_businesses"), self.study.brand)

    @cached_property
    def y_dump(self) -> DataFrame:
        """The brand's raw Y reviews for all years."""
        return reviews.filter_by_stores(
            self.raw("y_reviews"), self.y_listings, "business_id"
        )

    def records(self) -> DataFrame:
        """Return the brand's raw G and Y reviews for all years and stores, in the `union_dump_records` schema."""
        return union_dump_records(
            reviews.filter_by_stores(self.raw("g_reviews"), self.g_listings, "gmap_id"),
            self.y_dump,
        )

    def g_businesses(self) -> DataFrame:
        """Return the conformed G listings of the brand's open stores."""
        return listings.conform_g_listings(
            listings.drop_permanently_closed(self.g_listings), self.study.g_states
        )

    def y_businesses(self) -> DataFrame:
        """Return the conformed Y listings, including closed stores."""
        gazetteer_df = self.raw("gazetteer")
        return listings.conform_y_listings(
            self.y_listings, self.study.y_states, gazetteer_df, self.study.geocode_km
        )

    def g_reviews(
        self, dedupe: DedupeMode = DedupeMode.RAW_TEXT, stores: Stores | None = None
    ) -> DataFrame:
        """Return the conformed G reviews of `stores`, which defaults to the brand's open stores."""
        stores = (
            listings.drop_permanently_closed(self.g_listings)
            if stores is None
            else stores
        )
        dump_df = reviews.filter_by_stores(self.raw("g_reviews"), stores, "gmap_id")
        return reviews.conform_g_dump(
            dump_df, self.study.first_year, self.study.last_year, dedupe
        )

    def y_reviews(self, dedupe: DedupeMode = DedupeMode.NEVER) -> DataFrame:
        """Return the conformed Y reviews."""
        return reviews.conform_y_dump(
            self.y_dump, self.study.first_year, self.study.last_year, dedupe
        )

    def all_reviews(self) -> DataFrame:
        """Return the conformed reviews from both dumps."""
        return reviews.union_providers(self.g_reviews(), self.y_reviews())

    def crosswalk(self) -> DataFrame:
        """Return the business_id, address and place_id of each of the brand's G listings."""
        addresses_df = self.g_listings.selectExpr("gmap_id AS business_id", "address")
        return places.with_place_ids(addresses_df, self.raw("place_directory"))

    @cached_property
    def feed_stores(self) -> Lookup:
        """The crosswalk as a store lookup for joining with the G feed."""
        precomputed_df = self._prepared("crosswalk")
        return feeds.build_store_lookup(
            self.crosswalk() if precomputed_df is None else precomputed_df
        )

    def g_feed(self, item_filter: Column | str = "true") -> DataFrame:
        """Return the conformed reviews from the G feed items that match `item_filter`."""
        return feeds.conform_g_entries(
            feeds.g_entries(self.raw("g_feed").filter(item_filter)), self.feed_stores
        )

    def y_feed(self, item_filter: Column | str = "true") -> DataFrame:
        """Return the conformed reviews from the Y feed items that match `item_filter`."""
        return feeds.conform_y_entries(
            feeds.y_entries(self.raw("y_feed").filter(item_filter))
        )

    def merged_reviews(self) -> DataFrame:
        """Return the conformed reviews from both dumps, plus the feed reviews not already in them."""

        def append_new_reviews(history_df: DataFrame, feed_df: DataFrame) -> DataFrame:
            return history_df.unionByName(
                Batch.of(feed_df, ("year", "month")).unseen_in(history_df)
            )

        g_reviews_df, y_reviews_df = run_concurrently(
            self.spark,
            lambda: append_new_reviews(self.g_reviews(), self.g_feed()),
            lambda: append_new_reviews(self.y_reviews(), self.y_feed()),
        )
        return reviews.union_providers(g_reviews_df, y_reviews_df)

    def _stored(
        self,
        *datasets: str,
        model: SentimentModel | None = None,
        with_feeds: bool = False,
    ) -> DataFrame | None:
        """Read precomputed scored reviews, if any. They are used as is, so options that would change them raise."""
        precomputed_df = self._prepared(*datasets)
        overrides = {
            "a model": model is not None,
            "a study": self.study != DEFAULT_STUDY,
            "with_feeds": with_feeds,
        }
        if precomputed_df is not None and any(overrides.values()):
            conflicts = " and ".join(
                name for name, is_set in overrides.items() if is_set
            )
            raise ConflictingInputError(
                f"a stored table of scored reviews is read as it is, so {conflicts} cannot apply"
            )
        return precomputed_df

    def scorable(self) -> DataFrame:
        """Return the rows of `scored` without sentiment, for counting or filtering before inference."""
        precomputed_df = self._stored(*_SCORED_DATASETS)
        return (
            reviews.drop_null_text(self.all_reviews())
            if precomputed_df is None
            else precomputed_df.select(*schemas.REVIEW.names)
        )

    def scored(
        self,
        model: SentimentModel | None = None,
        with_feeds: bool = False,
        only: FacetSelection | None = None,
    ) -> DataFrame:
        """Score the sentiment of conformed reviews with non-null text, from both dumps and optionally the feeds.

        `only` filters on the reviews' own columns before inference, so excluded reviews are never scored.
        """
        if (
            precomputed_df := self._stored(
                *_SCORED_DATASETS, model=model, with_feeds=with_feeds
            )
        ) is not None:
            return filter_by_facets(precomputed_df.drop("city", "state"), only or {})
        conformed_df = filter_by_facets(
            self.merged_reviews() if with_feeds else self.all_reviews(), only or {}
        )
        return score(conformed_df, model or load_default_model(self.spark, self.data))

    def selected(
        self,
        selection: FacetSelection,
        model: SentimentModel | None = None,
        labelled: bool = True,
    ) -> DataFrame:
        """Return the rows of `enriched` that match `selection`, applying non-sentiment filters before inference.

        Inference is skipped unless `labelled` is true or the selection filters on `sentiment_label`.
        """
        if (precomputed_df := self._stored("topic_input", model=model)) is not None:
            return filter_by_facets(precomputed_df, selection)

        def exclude_facets(*facets: str) -> FacetSelection:
            return {
                facet: values
                for facet, values in selection.items()
                if facet not in facets
            }

        precomputed_df = self._stored("scored_reviews", model=model)
        reviews_df = filter_by_facets(
            self.scorable() if precomputed_df is None else precomputed_df,
            exclude_facets("city", "state", "sentiment_label"),
        )
        g_businesses_df, y_businesses_df = run_concurrently(
            self.spark, self.g_businesses, self.y_businesses
        )
        reviews_df = reviews.with_store_location(
            reviews_df, g_businesses_df.unionByName(y_businesses_df)
        )
        if precomputed_df is None and (labelled or selection.get("sentiment_label")):
            reviews_df = score(
                filter_by_facets(reviews_df, exclude_facets("sentiment_label")),
                model or load_default_model(self.spark, self.data),
            )
            reviews_df = reviews_df.select(*schemas.ENRICHED_REVIEW.names)
        return filter_by_facets(reviews_df, selection)

    def enriched(self, model: SentimentModel | None = None) -> DataFrame:
        """Return the scored reviews with the city and state of their stores."""
        return self.selected({}, model)
