"""Traversal of hierarchies and linked lists of any depth, allowing for dangling links and cycles.

Long chains are traversed by pointer jumping: each pass replaces a row's link with its target's link,
so a chain of n rows takes about log2(n) passes. There is always one row per node, never one per
node-ancestor pair, and every pass is materialized to shared storage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    least,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    struct,
    when,
)

from tillhouse.functions import is_true
from tillhouse.functions.numbers import null_to_zero
from tillhouse.operators.joins import join_dimension
from tillhouse.storage import materialize

# Lists with at most this many nodes are traversed in memory; longer ones use pointer jumping.
MAX_SHORT_LIST_NODES = 256


def _with_jump_target(state_df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``target`` struct with the given columns of the row that ``jump`` points to, or null if there is none."""
    targets_df = state_df.select(
        col("node").alias("jump"), struct(*columns).alias("target")
    )
    linked_df = state_df.filter(col("jump").isNotNull()).join(
        targets_df, "jump", "left"
    )
    return linked_df.unionByName(
        state_df.filter(col("jump").isNull()), allowMissingColumns=True
    )


def resolve_hierarchy(df: DataFrame, *, node: str, parent: str) -> DataFrame:
    """Follow the ``parent`` links of each unique ``node`` to the end of its chain.

    Returns ``node`` and:

    * ``chain_status``: 'top' if the last node has no parent, 'broken' if its parent doesn't exist,
      and 'loop' if the chain enters a cycle;
    * ``last_node`` and ``depth``, the number of hops to it, both null for cycles;
    * ``descendants``: the number of other nodes whose chains pass through this one.
    """
    # After k passes a row describes the first 2**k nodes of its chain, and ``jump`` points to the next node.
    # ``below`` counts the nodes that reach the row's node in fewer than 2**k hops, including itself.
    state_df = df.select(
        col(node).alias("node"),
        col(parent).alias("jump"),
        col(node).alias("last_node"),
        col(node).alias("lowest"),
        lit(0).cast("bigint").alias("depth"),
        lit(1).cast("bigint").alias("below"),
        lit(False).alias("broken"),
    )
    # The set of jump targets shrinks until only nodes on cycles remain. Once none of these finds a
    # lower node either, ``lowest`` has converged around each cycle and can serve as the cycle id.
    prev_target_count = None
    while True:
        state_df = materialize(_apply_pointer_jump(state_df))
        unresolved_count, target_count, changed_count = state_df.agg(
            count("jump"),
            count_if("is_target"),
            count_if(col("is_target") & col("met_lower")),
        ).first()
        if not unresolved_count or (
            target_count == prev_target_count and not changed_count
        ):
            return _summarise_chains(state_df).withColumnRenamed("node", node)
        prev_target_count = target_count


def _apply_pointer_jump(state_df: DataFrame) -> DataFrame:
    incoming_df = state_df.groupBy(col("jump").alias("node")).agg(
        F.sum("below").alias("arriving")
    )
    target = col("target")
    return (
        _with_jump_target(state_df, "jump", "last_node", "lowest", "depth", "broken")
        .join(incoming_df, "node", "left")
        .select(
            "node",
            target["jump"].alias("jump"),
            coalesce(target["last_node"], "last_node").alias("last_node"),
            least(target["lowest"], "lowest").alias("lowest"),
            (col("depth") + null_to_zero(target["depth"] + 1)).alias("depth"),
            (col("below") + null_to_zero("arriving")).alias("below"),
            coalesce(target["broken"], col("broken") | col("jump").isNotNull()).alias(
                "broken"
            ),
            col("arriving").isNotNull().alias("is_target"),
            is_true(target["lowest"] < col("lowest")).alias("met_lower"),
            when(target["jump"].isNotNull(), target["lowest"]).alias("loop"),
        )
    )


def _summarise_chains(state_df: DataFrame) -> DataFrame:
    is_acyclic = col("loop").isNull()
    is_on_cycle = ~is_acyclic & col("is_target")
    # Every node that leads into a cycle reaches all nodes on that cycle.
    cycle_counts_df = (
        state_df.filter(~is_acyclic).groupBy("loop").agg(count("*").alias("below"))
    )
    nodes_df = state_df.filter(~is_on_cycle).unionByName(
        join_dimension(
            state_df.filter(is_on_cycle).drop("below"), cycle_counts_df, "loop"
        )
    )
    return nodes_df.select(
        "node",
        when(~is_acyclic, "loop")
        .when(col("broken"), "broken")
        .otherwise("top")
        .alias("chain_status"),
        when(is_acyclic, col("last_node")).alias("last_node"),
        when(is_acyclic, col("depth")).alias("depth"),
        (col("below") - 1).alias("descendants"),
    )


def traverse_linked_lists(
    df: DataFrame,
    *,
    by: str,
    node: str,
    link: str,
    start: str,
    short_nodes: int = MAX_SHORT_LIST_NODES
) -> DataFrame:
    """Traverse each group's linked list from the node ``start``, stopping at a dangling link or a cycle.

    ``node`` must be unique within its group, and neither may be null. Returns ``by``, ``node`` and a
    1-based ``step`` for each visited node. ``df`` is read several times and should be materialized.
    """
    edges_df = df.select(
        col(by).alias("list"), col(node).alias("name"), col(link).alias("link")
    )
    long_lists_df = (
        edges_df.groupBy("list")
        .count()
        .filter(col("count") > short_nodes)
        .select("list")
    )
    if long_lists_df.isEmpty():
        steps_df = _traverse_in_memory(edges_df, start)
    else:
        short_steps_df = _traverse_in_memory(
            join_dimension(edges_df, long_lists_df, "list", "left_anti"), start
        )
        steps_df = short_steps_df.unionByName(
            _traverse_by_pointer_jumping(
                join_dimension(edges_df, long_lists_df, "list", "left_semi"), start
            )
        )
    return steps_df.select(col("list").alias(by), col("name").alias(node), "step")


def _traverse_in_memory(edges_df: DataFrame, start: str) -> DataFrame:
    def extend_path(path: Column, _: Column) -> Column:
        next_node = when(size(path) == 0, start).otherwise(
            col("links")[element_at(path, -1)]
        )
        is_unvisited = map_contains_key("links", next_node) & ~array_contains(
            path, next_node
        )
        return when(is_unvisited, array_append(path, next_node)).otherwise(path)

    path = aggregate(map_keys("links"), array().cast("array<string>"), extend_path)
    return (
        edges_df.groupBy("list")
        .agg(map_from_entries(collect_list(struct("name", "link"))).alias("links"))
        .select("list", posexplode(path).alias("index", "name"))
        .select("list", "name", (col("index") + 1).cast("bigint").alias("step"))
    )


def _traverse_by_pointer_jumping(edges_df: DataFrame, start: str) -> DataFrame:
    # Invariant: the first ``stride`` nodes of each list have a step, and ``jump`` points ``stride`` nodes ahead.
    state_df = edges_df.select(
        struct("list", "name").alias("node"),
        when(col("link").isNotNull(), struct("list", col("link").alias("name"))).alias(
            "jump"
        ),
        when(col("name") == start, lit(1).cast("bigint")).alias("step"),
    )
    is_visited = col("step").isNotNull()
    stride, prev_visited_count = 1, None
    while True:
        incoming_df = (
            state_df.filter(is_visited)
            .groupBy(col("jump").alias("node"))
            .agg((F.min("step") + stride).alias("arriving"))
        )
        state_df = materialize(
            _with_jump_target(state_df, "jump")
            .join(incoming_df, "node", "left")
            .select("node", "target.jump", coalesce("step", "arriving").alias("step"))
        )
        visited_count = state_df.filter(is_visited).count()
        if visited_count == prev_visited_count:
            return state_df.filter(is_visited).select("node.*", "step")
        stride = stride * 2
        prev_visited_count = visited_count
