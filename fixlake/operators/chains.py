"""Resolve parent chains of any length to their root nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fixlake.runtime.scratch import Scratch, keep

_UNFINISHED = "status IS NULL"


def trace_roots(edges: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` links within the same scope.

    Returns the last node reached as ``root``, the number of hops as ``depth``, and a ``status``:
    COMPLETE if the root has no parent, BROKEN if its parent is missing, or LOOP (with null root
    and depth) if the traversal enters a cycle. ``edges`` must have one row per node.

    Uses pointer jumping: each iteration extends a traversal by that of its current root, doubling
    the distance covered, so a chain of a billion links takes 30 iterations. Only unfinished
    traversals are rewritten. If an iteration finishes none, all remaining ones lead to cycles.
    """
    with Scratch(edges.sparkSession) as scratch:
        nodes = scratch.stage(edges).rows
        unfinished_metric = f"count_if({_UNFINISHED}) AS unfinished"
        traversals = scratch.stage(
            _init_traversals(nodes, scope_cols), unfinished_metric
        )
        finished, previous_count = traversals.rows.filter(f"NOT {_UNFINISHED}"), None
        while traversals.facts["unfinished"] not in (0, previous_count):
            active, previous_count = (
                traversals.rows.filter(_UNFINISHED),
                traversals.facts["unfinished"],
            )
            traversals = scratch.stage(
                _advance_traversals(active, active.unionByName(finished), scope_cols),
                unfinished_metric,
            )
            finished = finished.unionByName(
                traversals.rows.filter(f"NOT {_UNFINISHED}")
            )
        cycles = traversals.rows.filter(_UNFINISHED).selectExpr(
            *scope_cols, "node", "'LOOP' AS status"
        )
        return keep(finished.unionByName(cycles, allowMissingColumns=True), "chains")


def _init_traversals(nodes: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    parent_lookup = nodes.selectExpr(*scope_cols, "node AS parent", "TRUE AS known")
    children = (
        nodes.filter("parent IS NOT NULL")
        .join(parent_lookup, [*scope_cols, "parent"], "left")
        .selectExpr(
            *scope_cols,
            "node",
            "IF(known, parent, node) AS root",
            "IF(known, 1L, 0L) AS depth",
            "IF(known, NULL, 'BROKEN') AS status",
        )
    )
    roots = nodes.filter("parent IS NULL")
    return children.union(
        roots.selectExpr(*scope_cols, "node", "node", "0L", "'COMPLETE'")
    )


def _advance_traversals(
    active: DataFrame, all_traversals: DataFrame, scope_cols: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping step. AQE handles join skew when many traversals reach one node."""
    frontier = active.selectExpr(
        *scope_cols, "node AS start", "root AS node", "depth AS so_far"
    )
    return frontier.join(all_traversals, [*scope_cols, "node"]).selectExpr(
        *scope_cols, "start AS node", "root", "so_far + depth AS depth", "status"
    )
