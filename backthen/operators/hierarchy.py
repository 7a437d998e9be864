"""Temporal hierarchies, represented as a history whose value is the entity's parent.

No particular structure is assumed: arbitrary depth, multiple parents, unknown parents and cycles
are all supported.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    expr,
    isnull,
    lead,
    lit,
    nullif,
    unix_date,
    when,
)

from backthen.functions.columns import union_all
from backthen.functions.time import TimeValue
from backthen.history import get_attribute_name, select_versions
from backthen.operators.calendar import Calendar
from backthen.operators.intervals import merge_overlapping, periods
from backthen.operators.lookup import asof
from backthen.operators.skew import Crowds, salted_join
from backthen.operators.versions import entity_window, stack_version_dates, fetch
from backthen.stores.scratch import materialize

# Sentinel epoch days that sort before and after every date.
_DAWN, _NEVER = -(2**31), 2**31 - 1


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every reachable `(id, ancestor)` pair, with the shortest path length in `n_links`.

    Paths have at least one edge. Each iteration extends the frontier (the longest shortest paths)
    by all known paths, which doubles the depth covered, so a depth of n takes about log2(n)
    iterations. Each iteration's new paths are materialized to the shared scratch directory.
    """
    path_batches = [
        materialize(edges.distinct().withColumn("n_links", lit(1)), "paths")
    ]
    depth = 1
    while not (frontier := path_batches[-1].filter(col("n_links") == depth)).isEmpty():
        known_paths = union_all(path_batches)
        new_paths = (
            frontier.select("id", col("ancestor").alias("via"))
            .join(known_paths.withColumnRenamed("id", "via"), "via")
            .groupBy("id", "ancestor")
            .agg((F.min("n_links") + depth).alias("n_links"))
            .join(known_paths, ["id", "ancestor"], "left_anti")
        )
        path_batches.append(materialize(new_paths, "paths"))
        depth *= 2
    return union_all(path_batches)


def temporal_closure(edges: DataFrame) -> DataFrame:
    """Return the transitive closure of `(id, ancestor, start, end)` edges.

    A path is valid while all its edges are, so a subtree's closure is computed once for as long as
    it stays unchanged. Each iteration doubles the depth, as in `transitive_closure`. The
    `[start, end)` intervals of one pair may overlap.
    """
    path_batches = [
        materialize(edges.select("id", "ancestor", "start", "end").distinct(), "paths")
    ]
    while not path_batches[-1].isEmpty():
        known_paths = union_all(path_batches)
        candidates = extend_paths(path_batches[-1], known_paths).distinct().alias("new")
        is_covered = expr(
            "new.id = old.id AND new.ancestor = old.ancestor"
            " AND new.start >= old.start AND new.end <= old.end"
        )
        path_batches.append(
            materialize(
                candidates.join(known_paths.alias("old"), is_covered, "left_anti"),
                "paths",
            )
        )
    return union_all(path_batches)


def extend_paths(paths: DataFrame, extensions: DataFrame) -> DataFrame:
    """Join `(id, ancestor, start, end)` paths end to end, intersecting their validity intervals."""
    joined = paths.toDF("id", "via", "a", "b").join(
        extensions.toDF("via", "ancestor", "c", "d"), "via"
    )
    intersected = joined.selectExpr(
        "id", "ancestor", "greatest(a, c) AS start", "least(b, d) AS end"
    )
    return intersected.filter("start < end")


def ancestors(parents: DataFrame, d: TimeValue) -> DataFrame:
    """Return `(id, ancestor, n_links, is_root)` for the hierarchy as of `d`.

    An entity in a cycle is its own ancestor. A root is an ancestor with no parent.
    """
    edges = asof(parents, d).toDF("id", "ancestor").filter("ancestor IS NOT NULL")
    paths = transitive_closure(edges)
    non_roots = (
        paths.filter("n_links = 1").select(col("id").alias("ancestor")).distinct()
    )
    flagged = salted_join(
        paths, non_roots.withColumn("inner", lit(True)), "ancestor", "id", "left"
    )
    return flagged.select("id", "ancestor", "n_links", isnull("inner").alias("is_root"))


def root_periods(members: DataFrame, parents: DataFrame) -> DataFrame:
    """Return `(id, root, valid_from, valid_to)` for each continuous period under a root.

    `members` is a history whose value is a node. A node is a root while it has no parent, even if
    it is missing from `parents`. Ties can yield multiple roots at once, and a cycle with no
    outgoing edge yields none.
    """
    memberships = materialize(_edge_intervals(members), "held")
    edges = materialize(_edge_intervals(parents), "links")
    nodes = memberships.union(edges).select(
        col("ancestor").alias("id"), lit(_DAWN).alias("start")
    )
    versions = select_versions(parents).select(
        "id", unix_date("t").alias("start"), "value"
    )
    boundaries = union_all([nodes, versions])
    parent_counts = boundaries.groupBy("id", "start").agg(
        count("value").alias("n_links")
    )
    intervals = parent_counts.withColumn(
        "end", lead("start", default=_NEVER).over(entity_window("start"))
    )
    roots = intervals.filter("n_links = 0").select(
        "id", col("id").alias("ancestor"), "start", "end"
    )
    node_roots = roots.union(extend_paths(temporal_closure(edges), roots))
    member_roots = extend_paths(
        memberships, merge_overlapping(node_roots, "id", "ancestor")
    )
    return merge_overlapping(member_roots, "id", "ancestor").select(
        "id",
        col("ancestor").alias("root"),
        date_from_unix_date("start").alias("valid_from"),
        date_from_unix_date(nullif("end", lit(_NEVER))).alias("valid_to"),
    )


def subtree_headcounts(
    members: DataFrame, parents: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count distinct members per node and subtree as `(as_of, attribute, n_direct, n_entities)`.

    `members` is a history whose value is a node. Each day uses the hierarchy as of that day.
    """
    edges = calendar.visible(parents.toDF("id", "t", "ancestor"))
    edge_runs = fetch(calendar.runs(stack_version_dates([edges])), [edges]).filter(
        "ancestor IS NOT NULL"
    )
    paths = temporal_closure(
        edge_runs.withColumnsRenamed({"_slot": "start", "_end": "end"})
    )
    daily_ancestors = calendar.expand(
        paths.toDF("id", "ancestor", "_slot", "_end").filter("id != ancestor")
    )
    direct = materialize(_count_direct_members(members, calendar), "members")
    inherited = direct.join(
        daily_ancestors.distinct().withColumnRenamed("id", "node"), ["as_of", "node"]
    )
    all_counts = union_all(
        [
            direct.withColumn("n_direct", col("n")),
            inherited.select("as_of", col("ancestor").alias("node"), "tied_id", "n"),
        ]
    )
    distinct_count = when(col("tied_id").isNull(), F.sum("n")).otherwise(1)
    return (
        all_counts.groupBy("as_of", "node", "tied_id")
        .agg(F.sum("n_direct").alias("n_direct"), distinct_count.alias("n"))
        .groupBy("as_of", col("node").alias(get_attribute_name(members)))
        .agg(
            coalesce(F.sum("n_direct"), lit(0)).alias("n_direct"),
            F.sum("n").alias("n_entities"),
        )
    )


def _edge_intervals(history: DataFrame) -> DataFrame:
    """Return a history's continuous periods as `(id, ancestor, start, end)`, in epoch days."""
    start = unix_date("valid_from")
    end = coalesce(unix_date("valid_to"), lit(_NEVER))
    intervals = periods(history.toDF("id", "t", "ancestor"))
    return intervals.select("id", "ancestor", start.alias("start"), end.alias("end"))


def _count_direct_members(members: DataFrame, calendar: Calendar) -> DataFrame:
    """Pre-aggregate members into `(as_of, node, tied_id, n)` before the hierarchy rollup.

    Only a member of multiple nodes at once could be double-counted in an ancestor, so only those
    members keep their id, in `tied_id`.
    """
    versions = calendar.visible(select_versions(members)).withColumnRenamed(
        "value", "node"
    )
    tie_date = when(F.min("node") != F.max("node"), col("t"))
    version_dates = versions.groupBy("id", "t").agg(
        col("t").alias("node_t"), tie_date.alias("tied_t")
    )
    tied_id = when(col("tied_t") == col("node_t"), col("id")).alias("tied_id")
    run_counts = (
        fetch(
            calendar.runs(version_dates),
            [versions.filter("node IS NOT NULL").distinct()],
            Crowds(),
        )
        .groupBy("node", tied_id, "_slot", "_end")
        .count()
    )
    daily_groups = calendar.expand(run_counts).groupBy("as_of", "node", "tied_id")
    return daily_groups.agg(F.sum("count").alias("n"))
