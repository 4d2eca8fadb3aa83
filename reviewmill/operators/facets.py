"""Faceted filtering of enriched reviews for the topic explorer."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, inline, lit, struct
from pyspark.sql.types import NumericType

from reviewmill.operators.ranking import with_rank

FACETS = (
    "business_id",
    "source",
    "stars",
    "city",
    "state",
    "year",
    "month",
    "sentiment_label",
)

# Maps each facet to its selected values.
FacetSelection = Mapping[str, Collection[str | float]]


def filter_by_facets(reviews: DataFrame, selection: FacetSelection) -> DataFrame:
    """Return reviews that match a selected value in every facet. A facet with no selected values is not filtered."""
    unknown_facets = [facet for facet in selection if facet not in FACETS]
    if unknown_facets:
        raise KeyError(f"no such facet: {', '.join(unknown_facets)}")
    for facet, selected_values in selection.items():
        if selected_values:
            reviews = reviews.filter(col(facet).isin(list(selected_values)))
    return reviews


def build_store_rating_selection(
    business_ids: Collection[str], stars: float | None
) -> FacetSelection:
    """Build a selection by store and rating. Empty `business_ids` matches all stores, and `stars=None` all ratings."""
    return {"business_id": business_ids, "stars": () if stars is None else [stars]}


def facet_values(reviews: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """List each facet's distinct values as strings in one scan. `value_rank` sorts numbers numerically, nulls last."""

    def build_facet_struct(facet: str) -> Column:
        is_numeric = isinstance(reviews.schema[facet].dataType, NumericType)
        # Adding zero turns -0.0 into 0.0.
        value = col(facet) + 0 if is_numeric else col(facet)
        numeric_value = value if is_numeric else lit(None)
        return struct(lit(facet), numeric_value.cast("double"), value.cast("string"))

    values = reviews.select(
        inline(array(*map(build_facet_struct, facets))).alias(
            "facet", "number", "facet_value"
        )
    )
    order = asc_nulls_last("number"), asc_nulls_last("facet_value")
    return with_rank(values.distinct(), order, "value_rank", by=["facet"]).select(
        "facet", "value_rank", "facet_value"
    )
