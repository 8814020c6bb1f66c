"""Algorithms for trees and graphs of any depth, using a number of passes logarithmic in the graph size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unbasket.operators.lookups import (
    Lookup,
    join_lookup,
    local_frame,
    materialise_lookup,
    to_local_relation,
)


def find_ancestors(
    edges: DataFrame, helper_session: SparkSession | None = None
) -> DataFrame:
    """Return distinct ``node`` and ``ancestor`` pairs, including self-pairs, from ``node`` and ``parent`` edges.

    Intended for metadata hierarchies, such as categories and code lists. Each pass doubles the path length covered.
    Only shortest distances are kept, so it also terminates on cycles. Passes run in ``helper_session`` if given.
    """
    initial_paths = edges.selectExpr(
        "node", "stack(2, node, 0, nullif(parent, node), 1) AS (ancestor, steps)"
    )
    closure = to_local_relation(
        initial_paths.where("ancestor IS NOT NULL"), helper_session
    )
    depth = 1
    while not (frontier := closure.where(f"steps = {depth}")).isEmpty():
        extended_paths = frontier.selectExpr("node", "ancestor AS via").join(
            closure.selectExpr("node AS via", "ancestor", f"steps + {depth} AS steps"),
            "via",
        )
        paths = closure.unionByName(extended_paths.drop("via"))
        closure = to_local_relation(
            paths.groupBy("node", "ancestor").agg(F.expr("min(steps) AS steps")),
            helper_session,
        )
        depth *= 2
    return closure.drop("steps")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` id, given edges between numeric node ids ``a`` and ``b``.

    Each pass relabels a node with whichever of itself and its neighbours has the lowest hash, then merges nodes with
    the same label (Bögeholz, Brand and Todor: In-database connected component analysis, ICDE 2020).
    This contracts both chains and stars by a constant fraction, until no edges remain. The component id is one of
    its nodes. Nodes with no edge to another node are omitted.
    """
    remaining_edges = materialise_lookup(_normalize_edges(edges))
    label_history = []
    while remaining_edges.n_rows:
        labels = materialise_lookup(
            remaining_edges.rows.selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
            )
            .groupBy("node")
            .agg(
                F.expr(
                    f"min_by(neighbour, xxhash64({len(label_history)}, neighbour)) AS leader"
                )
            )
        )
        remaining_edges = materialise_lookup(
            _normalize_edges(
                _relabel_and_reverse_edges(
                    _relabel_and_reverse_edges(remaining_edges.rows, labels), labels
                )
            )
        )
        label_history.append(labels)
    if not label_history:
        return local_frame(edges.sparkSession, [], "node bigint, component bigint")

    components = label_history.pop()
    for labels in reversed(label_history):
        component_lookup = components.renamed("leader", "component")
        joined_df = join_lookup(
            labels.rows, component_lookup, ["leader"], "left", spread_by="node"
        )
        components = materialise_lookup(
            joined_df.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return components.rows.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_and_reverse_edges(edges: DataFrame, labels: Lookup) -> DataFrame:
    """Replace each edge's first endpoint with its label, and swap the endpoints."""
    labelled_df = join_lookup(
        edges.toDF("node", "other"), labels, ["node"], spread_by="other"
    )
    return labelled_df.selectExpr("other AS a", "leader AS b")
