"""Operators for hierarchies of any depth, stored as an adjacency list.

Traversal uses pointer jumping: every node holds a pointer to an ancestor, and each pass replaces
it with that ancestor's pointer. The distance covered doubles, so a chain of a million nodes takes
twenty joins. Each pass is materialized to shared storage, which truncates the query plan and makes
recovery from executor loss cheap.

Ids must be unique and non-null. A root is a node whose parent is null.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup, semi_join
from tallyhouse.workspace import materialize

# Enough passes to resolve a hierarchy that is under 32 levels deep.
_SHALLOW_PASSES = 6


@dataclass(frozen=True)
class _PathAggregates:
    """Values to aggregate during traversal, in addition to the depth.

    Attributes:
        merged: Maps a column name to the SQL expression that merges a node's value with that of
            its ancestor, ``up``.
        before_pass: Optional transformation applied to all nodes at the start of each pass.
    """

    merged: dict[str, str] = field(default_factory=dict)
    before_pass: Callable[[DataFrame], DataFrame] | None = None


def compute_root_paths(
    rows: DataFrame, key: str, parent: str, label: str, separator: str = " > "
) -> DataFrame:
    """Return ``key``, ``label``, ``depth`` and ``path`` for each node reachable from a root.

    The path concatenates the labels from the root to the node. It is null for a node with a null
    label and for all of its descendants.
    """
    # Prefix each non-root label with the separator, so path segments can simply be concatenated.
    prefix = F.when(F.isnull(parent), "").otherwise(separator)
    nodes = rows.select(key, parent, label, F.concat(prefix, label))
    nodes = nodes.toDF("id", "parent", "label", "path")
    aggregates = _PathAggregates({"path": "concat(up.path, path)"})
    for num_passes, state in enumerate(
        _iter_pointer_jumping_passes(_init_traversal_state(nodes), aggregates)
    ):
        if num_passes > _SHALLOW_PASSES:
            # Filter out unreachable nodes first, as long chains of them would build huge paths.
            rooted = _resolve_ancestors(state.drop("label", "path")).where(
                "state = 'rooted'"
            )
            pending = state.where("state = 'climbing'").join(rooted, "id", "left_semi")
            state = _resolve_ancestors(
                state.where("state = 'rooted'").union(materialize(pending)), aggregates
            )
            break
    reachable = state.where("state = 'rooted'").selectExpr(
        "id", "label", "int(depth)", "path"
    )
    return reachable.toDF(key, label, "depth", "path")


def compute_subtree_sizes(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """Return ``key``, ``children`` and ``descendants`` for each node reachable from a root."""
    nodes = rows.select(key, parent).toDF("id", "parent")
    initial_state = _init_traversal_state(
        nodes.selectExpr("*", "1L AS size", "bigint(NULL) AS children")
    )
    resolved = _resolve_ancestors(
        initial_state, _PathAggregates(before_pass=_propagate_subtree_sizes)
    )
    reachable = resolved.where("state = 'rooted'")
    sizes = reachable.selectExpr("id", "coalesce(children, 0)", "size - 1")
    return sizes.toDF(key, "children", "descendants")


def find_unreachable_nodes(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """Return ``key``, ``parent`` and ``cause`` for each node not reachable from any root.

    The cause is 'missing_parent' if the ancestor chain ends at an unknown id, 'in_cycle' if it
    returns to the node itself, and 'below_cycle' if it leads into a cycle of other nodes.
    """
    resolved = _resolve_ancestors(
        _init_traversal_state(rows.select(key, parent).toDF("id", "parent"))
    )
    cycle_members = _find_cycle_members(
        resolved.where("state IN ('climbing', 'looping')")
    )
    return (
        resolved.where("state != 'rooted'")
        .join(cycle_members.selectExpr("id", "true AS on_cycle"), "id", "left")
        .selectExpr(
            "id",
            "parent",
            """CASE WHEN state = 'lost' THEN 'missing_parent'
                    WHEN on_cycle THEN 'in_cycle'
                    ELSE 'below_cycle' END""",
        )
        .toDF(key, parent, "cause")
    )


def _init_traversal_state(nodes: DataFrame) -> DataFrame:
    return materialize(
        nodes.selectExpr(
            "*",
            "parent AS above",
            "if(parent IS NULL, 'rooted', 'climbing') AS state",
            "if(parent IS NULL, 0L, 1L) AS depth",
            "id AS lowest",
        ),
        by="state",
    )


def _resolve_ancestors(
    state: DataFrame, aggregates: _PathAggregates = _PathAggregates()
) -> DataFrame:
    *_, final_state = _iter_pointer_jumping_passes(state, aggregates)
    return final_state


def _iter_pointer_jumping_passes(
    state: DataFrame, aggregates: _PathAggregates
) -> Iterator[DataFrame]:
    """Yield the traversal state initially and after each pass, until every node is resolved.

    Each node covers the segment of its ancestor chain from itself up to, but excluding, ``above``.
    It is 'rooted' once the segment contains a root, 'lost' if the segment ends at an unknown id,
    and 'looping' if the next segment has the same ``lowest`` id, which implies a cycle. If no node
    becomes 'rooted' or 'lost' in a pass, those still 'climbing' also lead into a cycle.
    """
    yield state
    while True:
        ancestors = state.selectExpr("id AS above", "struct(*) AS up")
        if aggregates.before_pass:
            state = materialize(aggregates.before_pass(state), by="state")
        # Write only the updated nodes. Resolved nodes are read from the output of earlier passes.
        updated = materialize(
            _jump_pointers(state.where("state = 'climbing'"), ancestors, aggregates),
            "state",
        )
        state = state.where("state != 'climbing'").unionByName(updated)
        yield state
        active_count, terminated_count = updated.selectExpr(
            "count_if(state = 'climbing')", "count_if(state IN ('rooted', 'lost'))"
        ).first()
        if not (active_count and terminated_count):
            return


def _jump_pointers(
    active_nodes: DataFrame, ancestors: DataFrame, aggregates: _PathAggregates
) -> DataFrame:
    merge_exprs = {
        "above": "up.above",
        "state": """CASE WHEN up.state IS NULL THEN 'lost'
                         WHEN up.lowest = lowest THEN 'looping'
                         ELSE up.state END""",
        "depth": "depth + up.depth",
        "lowest": "least(lowest, up.lowest)",
        **aggregates.merged,
    }
    return lookup(active_nodes, ancestors, "above").selectExpr(
        *(f"{merge_exprs.get(name, name)} AS {name}" for name in active_nodes.columns)
    )


def _propagate_subtree_sizes(state: DataFrame) -> DataFrame:
    """Double the number of subtree levels counted in ``size``.

    ``size`` counts the subtree's nodes that are closer than the current jump distance. Adding the
    sizes of all nodes that point to this one covers the same number of levels again.
    """
    incoming_sizes = (
        state.where("state = 'climbing'")
        .groupBy(F.col("above").alias("id"))
        .agg(F.expr("sum(size) AS arriving"))
    )
    size_updates = {
        "size": F.expr("size + coalesce(arriving, 0)"),
        "children": F.expr("coalesce(children, arriving, 0)"),
    }
    return (
        state.join(incoming_sizes, "id", "left")
        .withColumns(size_updates)
        .drop("arriving")
    )


def _find_cycle_members(candidates: DataFrame) -> DataFrame:
    """Return the nodes that lie on a cycle, among those whose ancestor chain never terminates.

    Each iteration drops the nodes with no incoming pointer and doubles the jump distance. This
    prunes the chains leading into a cycle at a doubling rate, while nodes on a cycle always keep
    an incoming pointer. Once the count converges, only cycle members remain.
    """
    pointers = candidates.selectExpr("id", "parent AS above")
    previous_count = None
    while True:
        referenced = semi_join(pointers, pointers.selectExpr("above AS id"), "id")
        jumped = lookup(referenced, pointers.toDF("above", "further"), "above", "inner")
        pointers = materialize(jumped.selectExpr("id", "further AS above"))
        node_count = pointers.count()
        if node_count in (0, previous_count):
            return pointers
        previous_count = node_count
