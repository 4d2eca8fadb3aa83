"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from reviewmill.operators.joins import Lookup, join_lookup
from reviewmill.session import materialize_to_parquet


def _find_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Return each node's representative: the minimum of itself and its neighbours under this step's ordering.

    The first step orders by id, which contracts any star centred on its lowest node. Later steps order by a new hash,
    which shrinks any graph, even a sorted path, by a constant factor.
    """
    neighbourhoods = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
    endpoints = (
        f"struct(if({step} = 0, 0, xxhash64({column}, {step})) AS priority, {column} AS id)"
        for column in "ab"
    )
    return neighbourhoods.groupBy("node").agg(
        expr(f"min(least({', '.join(endpoints)})).id AS leader")
    )


def _replace_with_representative(
    df: DataFrame, column: str, representatives: Lookup
) -> DataFrame:
    """Replace the node in `column` with its representative, if it has one."""
    lookup = Lookup(representatives.table.toDF(column, "_next"), representatives.small)
    remapped_df = join_lookup(df, lookup, column, "left").withColumn(
        column, coalesce("_next", column)
    )
    return remapped_df.select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row (node, component) for each node linked to another node by the undirected `edges` (a, b).

    `component` is an arbitrary node of that component. Each step contracts nodes into their representatives and
    continues on the smaller graph, so the number of steps is logarithmic in the size of the largest component.
    """
    contractions: list[Lookup] = []
    for step in count():
        edges = materialize_to_parquet(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break
        contractions.append(Lookup.saved(_find_representatives(edges, step)))
        edges = _replace_with_representative(
            _replace_with_representative(edges, "a", contractions[-1]),
            "b",
            contractions[-1],
        )

    if not contractions:
        return edges.toDF("node", "component")
    labels = contractions.pop()
    for contraction in reversed(contractions):
        labels = Lookup(
            _replace_with_representative(contraction.table, "leader", labels),
            contraction.small,
        )
    return labels.table.toDF("node", "component")
