"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barloom.functions import to_agg_columns
from barloom.scaling.joins import fits_broadcast, lookup_join
from barloom.scaling.scratch import checkpoint, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours, and merges
    nodes with the same target. Rehashing each time shrinks even a path graph by a constant factor, so the iteration
    count grows with the logarithm of a component's size, not with its diameter. This is local contraction; see
    Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions" (2018).
    """
    edges = edges.filter("a <> b").select("a", "b")
    labels = edges.selectExpr("a AS node", "a AS component").limit(0)
    iterations: list[tuple[DataFrame, bool]] = []
    can_broadcast = False
    while not edges.isEmpty():
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
        )
        target_expr = f"min_by(choice, xxhash64({len(iterations)}, choice))"
        mapping = checkpoint(
            candidates.groupBy("node").agg(*to_agg_columns(target=target_expr))
        )
        # The node count only shrinks, so once a mapping can be broadcast, so can all later mappings and their labels.
        can_broadcast = can_broadcast or fits_broadcast(mapping)
        iterations.append((mapping, can_broadcast))
        for end in ("a", "b"):
            edges = lookup_join(
                edges,
                mapping.selectExpr(f"node AS {end}", f"target AS new_{end}"),
                [end],
                small=can_broadcast,
            )
        contracted = edges.filter("new_a <> new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = stage(contracted.distinct())
    for mapping, can_broadcast in reversed(iterations):
        joined_df = lookup_join(
            mapping,
            labels.withColumnRenamed("node", "target"),
            ["target"],
            small=can_broadcast,
        )
        labels = joined_df.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return labels
