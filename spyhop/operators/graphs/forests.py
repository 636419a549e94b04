"""Resolve parent-child hierarchies by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spyhop.operators.joins import join_lookup
from spyhop.operators.lineage import materialize

_AMOUNT_TYPE = "decimal(37,6)"


def resolve_forest(nodes: DataFrame) -> DataFrame:
    """Compute `root`, `depth`, `descendants`, `tree_amount` and `in_cycle` for (`node`, `parent`, `amount`) rows.

    A node whose parent is null or unknown is a root. A node that never reaches a root is flagged `in_cycle` and
    has nulls in the other columns. `tree_amount` is the sum over the node's subtree, treating null amounts as 0.

    Each node tracks its ancestor `stride` levels up (or the root, if closer) and the totals of the nodes fewer
    than `stride` levels below it. Each iteration doubles the stride, and no ancestor list is ever built.
    """
    parent_lookup = nodes.selectExpr("node AS parent", "true AS has_parent")
    state = join_lookup(nodes, parent_lookup, "parent", "left").selectExpr(
        "node",
        "IF(has_parent, parent, node) AS top",
        "IF(has_parent, 1L, 0L) AS steps",
        "1L AS members",
        f"cast(coalesce(amount, 0) AS {_AMOUNT_TYPE}) AS amount",
    )

    stride, prev_unresolved_count = 1, None
    while True:
        state = materialize(state)
        unresolved_count = state.filter(F.col("steps") == stride).count()
        # Depths are contiguous, so if an iteration resolves no nodes, no later one will and the rest are in cycles.
        if unresolved_count in (0, prev_unresolved_count):
            break
        state, stride, prev_unresolved_count = (
            _pointer_jump(state, stride),
            stride * 2,
            unresolved_count,
        )

    output_exprs = {
        "root": "top",
        "depth": "int(steps)",
        "descendants": "members - 1",
        "tree_amount": "amount",
    }
    return state.selectExpr(
        "node",
        *(
            f"IF(steps < {stride}, {expr}, NULL) AS {name}"
            for name, expr in output_exprs.items()
        ),
        f"steps = {stride} AS in_cycle",
    )


def _pointer_jump(state: DataFrame, stride: int) -> DataFrame:
    descendant_totals = (
        state.filter(F.col("steps") == stride)
        .groupBy(F.col("top").alias("node"))
        .agg(
            F.sum("members").alias("lower_members"),
            F.sum("amount").cast(_AMOUNT_TYPE).alias("lower_amount"),
        )
    )
    ancestors = state.selectExpr(
        "node AS top", "top AS next_top", "steps AS next_steps"
    )
    return join_lookup(
        state.join(descendant_totals, "node", "left"), ancestors, "top"
    ).selectExpr(
        "node",
        "next_top AS top",
        "steps + next_steps AS steps",
        "members + coalesce(lower_members, 0) AS members",
        f"cast(amount + coalesce(lower_amount, 0) AS {_AMOUNT_TYPE}) AS amount",
    )
