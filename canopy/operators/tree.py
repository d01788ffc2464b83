"""Multiway ID3 classification trees grown level by level on Spark.

Training follows these ID3 rules:

* a node is a leaf when it has fewer than ``threshold`` rows, no attribute
  left on its path, or at most one label; it predicts its majority label
  (ties go to the smaller label) or ``'unknown'`` when no row reaches it;
* otherwise it splits on the unused attribute with the highest gain (rounded to
  12 decimals, the earlier attribute winning ties, even at zero or negative
  gain), and every declared value of that attribute gets a child.

Instead of one Spark job per node and candidate, all nodes of a level are
grown together (as in PLANET, Panda et al. 2009): the input is reduced once to
a count table ``(keys, attributes, target, n)``; each level unpivots the unused
attributes of the open nodes, sums the counts by (node, attribute, value,
label), scores every candidate from these sums, picks the best split per node
and moves the count rows to their children with a join. The loop runs at most
``len(attributes) + 1`` times and never touches raw rows after the first scan.

The model is a node table, one row per node:

    node_id          'r' at the root; a child appends '.' + its zero-padded
                     ordinal in the split attribute's domain
    parent_id        null at the root
    depth            0 at the root
    edge_attribute   test on the edge into the node (null at the root)
    edge_value
    split_attribute  null on leaves
    gain             gain of that split, null on leaves
    prediction       null on inner nodes
    n_rows           training rows reaching the node

``keys`` columns, when given, train one independent tree per key (for example
one per product category) in the same passes.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from canopy.functions.columns import UNKNOWN
from canopy.operators.frames import materialize
from canopy.operators.stats import GAIN_DECIMALS, gain_column

NODE_COLUMNS = [
    "node_id",
    "parent_id",
    "depth",
    "edge_attribute",
    "edge_value",
    "split_attribute",
    "gain",
    "prediction",
    "n_rows",
]

ROOT = "r"
STORED_LEVELS = 5


def _case_value(attr_col: Column, attributes: list[str], source: str | None = None) -> Column:
    """The value (as text) of the attribute named by ``attr_col``."""
    expr = None
    for a in attributes:
        c = F.col(a) if source is None else F.col(f"{source}.{a}")
        branch = c.cast("string")
        expr = F.when(attr_col == a, branch) if expr is None else expr.when(attr_col == a, branch)
    return expr


def _case_position(attr_col: Column, attributes: list[str]) -> Column:
    expr = None
    for i, a in enumerate(attributes):
        expr = F.when(attr_col == a, F.lit(i)) if expr is None else expr.when(attr_col == a, F.lit(i))
    return expr


def domain_widths(domains: DataFrame) -> DataFrame:
    """Domains with the zero-pad width of their ordinals (at least 2 digits)."""
    biggest = F.max("ordinal").over(Window.partitionBy("attribute"))
    width = F.greatest(F.lit(2), F.length(biggest.cast("string")))
    return domains.select(
        F.col("attribute").cast("string").alias("attribute"),
        F.col("value").cast("string").alias("value"),
        F.col("ordinal").cast("int").alias("ordinal"),
        width.alias("_width"),
    )


def observed_domains(df: DataFrame, attributes: list[str]) -> DataFrame:
    """Domains inferred from data: observed values in ascending binary order."""
    vals = df.select(*[F.col(a).cast("string").alias(a) for a in attributes])
    distinct = vals.unpivot([], list(attributes), "attribute", "value").filter(
        F.col("value").isNotNull()
    ).distinct()
    w = Window.partitionBy("attribute").orderBy("value")
    return distinct.withColumn("ordinal", (F.row_number().over(w) - 1).cast("int"))


def _child_id(parent: Column, ordinal: Column, width: Column) -> Column:
    return F.concat(parent, F.lit("."), F.lpad(ordinal.cast("string"), width, "0"))


def node_decisions(
    level_rows: DataFrame,
    frontier: DataFrame,
    attributes: list[str],
    target: str,
    threshold: int | str,
    criterion: str,
    keys: list[str],
) -> DataFrame:
    """Decide leaf or split for every node of one level.

    ``level_rows``: (keys, attributes, target, n, _node, _used) count rows;
    ``frontier``: (keys, node_id, parent_id, depth, edge_attribute, edge_value,
    _used) nodes of the level, including nodes without rows.

    Each count row is exploded into one cell per unused attribute plus one
    label cell (position -1). Cells are summed by (node, attribute, value, label),
    then by (node, attribute, value), then by node. Both gains follow from sums of
    n * log2(n), so every step is an aggregation with map-side combining, and no
    task has to hold all values of an attribute or all cells of a node.
    """
    node_key = keys + ["_node"]
    limit = F.col(threshold) if isinstance(threshold, str) else F.lit(int(threshold))
    entries = [F.struct(F.lit(-1).alias("p"), F.lit("").alias("v"))] + [
        F.struct(F.lit(i).alias("p"), F.col(a).cast("string").alias("v"))
        for i, a in enumerate(attributes)
    ]
    exploded = level_rows.select(
        *node_key, "_used", target, "n", F.explode(F.array(*entries)).alias("_c")
    ).select(*node_key, target, "n", F.col("_c.p").alias("position"), F.col("_c.v").alias("value"), "_used")
    unused = (F.col("position") < 0) | ~F.array_contains("_used", F.col("position"))
    cells = exploded.filter(unused).groupBy(*node_key, "position", "value", target).agg(F.sum("n").alias("n"))
    per_value = cells.groupBy(*node_key, "position", "value").agg(
        F.sum("n").alias("n_a"),
        F.sum(F.col("n") * F.log2("n")).alias("_l"),
        F.count("*").alias("_labels"),
        F.min_by(F.col(target), F.struct(-F.col("n"), F.col(target))).alias("_major"),
    )
    of_labels = lambda c: F.max(F.when(F.col("position") < 0, F.col(c)))
    n_a = F.col("n_a").cast("double")
    if criterion == "joint":
        terms = {"_squares": n_a * n_a, "_inner": n_a * F.col("_l")}
    else:
        terms = {"_inner": n_a * F.log2(n_a) - F.col("_l")}
    sums = [
        F.sum(F.when(F.col("position") == i, term)).alias(f"{name}{i}")
        for i in range(len(attributes))
        for name, term in terms.items()
    ]
    results = per_value.groupBy(*node_key).agg(
        of_labels("n_a").alias("n_total"),
        of_labels("_labels").alias("n_labels"),
        of_labels("_major").alias("majority"),
        of_labels("_l").alias("_l"),
        *sums,
    )
    total = F.col("n_total").cast("double")
    entropy = F.log2(total) - F.col("_l") / total

    def gain(i: int) -> Column:
        if criterion == "joint":
            return entropy - (F.log2(total) * F.col(f"_squares{i}") - F.col(f"_inner{i}")) / (total * total)
        return entropy - F.col(f"_inner{i}") / total

    candidates = F.array(
        *[
            F.struct(F.round(gain(i), GAIN_DECIMALS).alias("rank"), F.lit(-i).alias("order"), (gain(i) + 0.0).alias("gain"))
            for i in range(len(attributes))
        ]
    )
    results = results.select(
        *node_key,
        "n_total",
        "n_labels",
        "majority",
        F.array_max(F.filter(candidates, lambda c: c["gain"].isNotNull())).alias("_b"),
    )
    f = frontier.withColumnRenamed("node_id", "_node").join(results, node_key, "left")
    position = -F.col("_b.order")
    split = F.coalesce(
        (F.col("n_total") >= limit) & (F.col("n_labels") > 1) & F.col("_b").isNotNull(), F.lit(False)
    )
    names = F.array(*[F.lit(a) for a in attributes])
    return f.select(
        *keys,
        F.col("_node").alias("node_id"),
        "parent_id",
        F.col("depth").cast("int").alias("depth"),
        "edge_attribute",
        "edge_value",
        F.when(split, F.element_at(names, position + 1)).alias("split_attribute"),
        F.when(split, F.col("_b.gain")).cast("double").alias("gain"),
        F.when(~split, F.coalesce(F.col("majority"), F.lit(UNKNOWN))).alias("prediction"),
        F.coalesce(F.col("n_total"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.col("majority"), F.lit(UNKNOWN)).alias("majority"),
        F.when(split, position).alias("_pos"),
        "_used",
    )


def fit_tree(
    rows: DataFrame,
    attributes: list[str],
    target: str,
    domains: DataFrame,
    threshold: int | str,
    criterion: str = "joint",
    keys: list[str] | tuple = (),
    weight: str | None = None,
    majority: bool = False,
) -> tuple[DataFrame, int]:
    """Train ID3 trees and return ``(node_table, number_of_levels)``.

    ``rows`` are training rows (or pre-aggregated counts when ``weight`` names
    a count column). ``domains`` is (attribute, value, ordinal); every declared
    value of a split attribute gets a child, seen or not. Rows with a null
    target are left out; values outside the domain reach no child.
    ``threshold`` is the minimum node size to split, or the name of a key
    column holding one per tree. With ``majority`` the table also has each node's
    most common label, inner nodes included, as pruning needs it.

    Each level's decisions are stored in the session's shared folder. Count rows
    find their node again by joins with these small tables, and are stored
    themselves every ``STORED_LEVELS`` levels, which bounds the plan of deep trees.
    """
    keys = list(keys)
    attrs = list(attributes)
    if not attrs:
        raise ValueError("at least one attribute is needed")
    gain_column(criterion)
    spark = rows.sparkSession
    dom = materialize(domain_widths(domains.filter(F.col("attribute").isin(attrs))))
    dvals = dom.select(
        F.col("attribute").alias("split_attribute"), F.col("value").alias("_v"), "ordinal", "_width"
    )

    w = F.count("*") if weight is None else F.sum(F.col(weight).cast("long"))
    counts = (
        rows.filter(F.col(target).isNotNull())
        .groupBy(
            *[F.col(k) for k in keys],
            *[F.col(a).cast("string").alias(a) for a in attrs],
            F.col(target).cast("string").alias(target),
        )
        .agg(w.alias("n"))
    )
    unused = F.array().cast("array<int>")
    level_rows = materialize(counts.withColumn("_node", F.lit(ROOT)).withColumn("_used", unused))
    roots = level_rows.select(*keys).distinct() if keys else spark.range(1).select()
    frontier = roots.select(
        *keys,
        F.lit(ROOT).alias("node_id"),
        F.lit(None).cast("string").alias("parent_id"),
        F.lit(0).alias("depth"),
        F.lit(None).cast("string").alias("edge_attribute"),
        F.lit(None).cast("string").alias("edge_value"),
        unused.alias("_used"),
    )
    levels: list[DataFrame] = []
    for level in range(1, len(attrs) + 2):
        counter = Observation(f"splits-{uuid.uuid4().hex}")
        decided = materialize(
            node_decisions(level_rows, frontier, attrs, target, threshold, criterion, keys).observe(
                counter, F.count_if(F.col("split_attribute").isNotNull()).alias("n")
            )
        )
        levels.append(decided.drop("_pos", "_used"))
        splits = decided.filter(F.col("split_attribute").isNotNull())
        if not counter.get["n"]:
            break
        used = F.array_append("_used", F.col("_pos")).alias("_used")
        frontier = splits.join(dvals, "split_attribute").select(
            *keys,
            _child_id(F.col("node_id"), F.col("ordinal"), F.col("_width")).alias("node_id"),
            F.col("node_id").alias("parent_id"),
            (F.col("depth") + 1).alias("depth"),
            F.col("split_attribute").alias("edge_attribute"),
            F.col("_v").alias("edge_value"),
            used,
        )
        moves = splits.select(*keys, F.col("node_id").alias("_node"), "split_attribute", used)
        level_rows = (
            level_rows.drop("_used").join(moves, keys + ["_node"])
            .withColumn("_v", _case_value(F.col("split_attribute"), attrs))
            .join(dvals, ["split_attribute", "_v"])
            .select(
                *keys,
                *attrs,
                target,
                "n",
                _child_id(F.col("_node"), F.col("ordinal"), F.col("_width")).alias("_node"),
                "_used",
            )
        )
        if level % STORED_LEVELS == 0:
            level_rows = materialize(level_rows)
    columns = NODE_COLUMNS + ["majority"] * majority
    nodes = reduce(DataFrame.unionByName, levels).select(*keys, *columns)
    return nodes, len(levels)


def tree_depth(nodes: DataFrame) -> int:
    """Largest depth in a node table (0 when it is empty)."""
    d = nodes.agg(F.max("depth")).first()[0]
    return int(d or 0)


def route(
    rows: DataFrame,
    nodes: DataFrame,
    attributes: list[str],
    keys: list[str] | tuple = (),
    max_depth: int | None = None,
) -> DataFrame:
    """Route each row from the root to a leaf; adds ``leaf_id`` and ``prediction``.

    At each node the row moves to the child whose ``edge_value`` equals the
    row's value (as text) of the node's ``split_attribute``. When no child
    matches, routing stops there and the prediction is ``'unknown'``; a node
    with a prediction always ends the route. ``keys``
    select the tree of each row (model or category). One join per level with
    the stored edge table, which Spark broadcasts when it is small.
    """
    keys = list(keys)
    if max_depth is None:
        max_depth = tree_depth(nodes)
    inner = nodes.filter(
        F.col("split_attribute").isNotNull() & F.col("prediction").isNull()
    ).select(
        *keys, F.col("node_id").alias("_parent"), F.col("split_attribute").alias("_attr")
    )
    kids = nodes.filter(F.col("parent_id").isNotNull()).select(
        *keys,
        F.col("parent_id").alias("_parent"),
        F.col("edge_value").alias("_edge"),
        F.col("node_id").alias("_child"),
    )
    edges = (
        kids.join(inner, keys + ["_parent"])
        .groupBy(*keys, "_parent", "_attr", "_edge")
        .agg(F.min("_child").alias("_child"))
    )
    edges = materialize(edges)
    leaves = nodes.select(
        *keys, F.col("node_id").alias("leaf_id"), F.col("prediction").alias("_pred")
    )
    cols = rows.columns
    cur = rows.withColumn("_at", F.lit(ROOT))
    for _ in range(max_depth):
        r = cur.alias("r")
        e = edges.alias("e")
        cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys]
        cond += [
            F.col("r._at") == F.col("e._parent"),
            F.col("e._edge") == _case_value(F.col("e._attr"), attributes, source="r"),
        ]
        cur = r.join(e, reduce(lambda a, b: a & b, cond), "left").select(
            *[F.col(f"r.{c}") for c in cols],
            F.coalesce(F.col("e._child"), F.col("r._at")).alias("_at"),
        )
    out = cur.withColumnRenamed("_at", "leaf_id").join(
        leaves, keys + ["leaf_id"], "left"
    )
    return out.select(
        *cols, "leaf_id", F.coalesce(F.col("_pred"), F.lit(UNKNOWN)).alias("prediction")
    )


def tree_size(nodes: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Per tree: n_nodes, n_leaves, n_unknown_leaves and the root's split."""
    keys = list(keys)
    return nodes.groupBy(*keys).agg(
        F.count("*").alias("n_nodes"),
        F.count_if(F.col("prediction").isNotNull()).alias("n_leaves"),
        F.count_if(F.col("prediction") == UNKNOWN).alias("n_unknown_leaves"),
        F.max(F.when(F.col("node_id") == ROOT, F.col("split_attribute"))).alias("root_attribute"),
    )


def level_summary(nodes: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Per depth: nodes, leaves, 'unknown' leaves, splits and rows."""
    keys = list(keys)
    return nodes.groupBy(*keys, "depth").agg(
        F.count("*").alias("n_nodes"),
        F.count_if(F.col("prediction").isNotNull()).alias("n_leaves"),
        F.count_if(F.col("prediction") == UNKNOWN).alias("n_unknown"),
        F.count_if(F.col("split_attribute").isNotNull()).alias("n_splits"),
        F.sum("n_rows").cast("long").alias("n_rows"),
    )
