"""The tree of shared beginnings of conversations, with totals over every subtree.

Conversations that start with the same turns share the nodes of those turns, so a tree shows how much text a cache of
beginnings saves.  A node is named by its smallest conversation and its depth.

The totals come from a centroid decomposition of the forest below the root.  A component is split at its centroid,
the deepest node that still holds half of the component's weight.  What lies below the centroid is added to the nodes on
the way up from it to the component's top, and the parts that are left are split again, so the work grows with the
logarithm of a component's weight, however long its chains are.  The weight of a node is the number of turns that its
conversations have from there on, which a plain grouping yields without walking the tree.  Components beyond
``TASK_WEIGHT`` are split by joins over the whole cluster, the others inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import with_totals_within
from shelfwise.session import pin

TASK_WEIGHT = 200_000
_PIECES = ["__a", "__b", "__c", "__d"]
_KEY = ["depth", *_PIECES]
_SUMS = ["n_leaves", "saved_bytes"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Rows (conv_id, position, digest, n_bytes) of a table (conv_id, turn, role, text).

    Positions count from 1 in the order of ``turn``, null first; turns of the same number, repeated rows included, follow
    each other by role and then text.  A null role or text counts as empty.  The digest stands for role and text; the
    texts themselves are sorted once and not stored.  A conversation may be of any length.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.md5(content)).alias("digest"), F.octet_length(text).cast("long").alias("n_bytes"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    cut = [F.col("turn").asc_nulls_first(), F.col("role"), F.left("text", F.lit(24))]
    placed = with_totals_within(turns, ["conv_id"], order, {}, "position", cut, unused=["turn", "role", "text"])
    return placed.select("conv_id", "position", "digest", "n_bytes")


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every turn with the key of all turns up to it, and its conversation's length and first turn.

    The key adds up four 32-bit numbers drawn from each turn and its position, so it too is a running total.
    """
    first, second = F.xxhash64("position", "digest"), F.xxhash64("digest", F.lit("second"), "position")
    low, high = (lambda h: h.bitwiseAND(F.lit(0xFFFFFFFF))), (lambda h: F.shiftrightunsigned(h, 32))
    own = dict(zip([f"{p}_own" for p in _PIECES], [low(first), high(first), low(second), high(second)], strict=True))
    keyed = with_totals_within(turns.withColumns(own), ["conv_id"], [F.col("position").asc()], {f"{p}_own": p for p in _PIECES})
    whole = turns.groupBy("conv_id").agg(F.count("*").alias("length"), F.hex(F.min_by("digest", "position")).alias("part"))
    return pin(keyed.withColumnRenamed("position", "depth").drop("digest").join(whole, "conv_id"))


def _nodes(rows: DataFrame) -> DataFrame:
    """One row per beginning below the root, with its parent, its children and its weight."""
    above = [F.min(F.col(p) - F.col(f"{p}_own")).alias(f"{p}_up") for p in _PIECES]
    found = pin(
        rows.groupBy(*_KEY).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.min("n_bytes").alias("n_bytes"),
            F.min("part").alias("part"),
            F.sum(F.col("length") - F.col("depth") + 1).alias("weight"),
            *above,
        )
    )
    children = found.filter("depth > 1").groupBy((F.col("depth") - 1).alias("depth"), *[F.col(f"{p}_up").alias(p) for p in _PIECES]).agg(F.count("*").alias("n_children"))
    parents = found.join(children, _KEY).select((F.col("depth") + 1).alias("depth"), *[F.col(p).alias(f"{p}_up") for p in _PIECES], F.col("conv_id").alias("parent_conv_id"))
    linked = found.join(parents, ["depth", *[f"{p}_up" for p in _PIECES]], "left").join(children, _KEY, "left")
    return linked.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "part", "weight",
        F.col("n_children").isNull().cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes"), *_PIECES,
    )


def subtree_sums(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the subtree of every node of a forest, by centroid decomposition.

    ``parent`` holds the index of each node's parent, or -1; ``weight`` is the total weight of each node's subtree.
    All components are split at once; each round at least halves the weight of every component.
    """
    total, weight = np.zeros_like(values), weight.copy()
    alive, split = np.arange(len(parent)), np.zeros(len(parent), bool)

    def tops() -> np.ndarray:
        """The top of each living node's component: links to a parent that was cut out end there, others are followed in doubling steps."""
        top, up = np.arange(len(parent)), parent[alive]
        top[alive] = np.where((up < 0) | split[up] | split[alive], alive, up)
        while (top[top[alive]] != top[alive]).any():
            top[alive] = top[top[alive]]
        return top

    top = tops()
    while len(alive):
        # The nodes that hold half of their component form the path from its top to its centroid.
        path = alive[2 * weight[alive] >= weight[top[alive]]]
        path = path[np.lexsort([depth[path], top[path]])]
        last = np.append(top[path][1:] != top[path][:-1], True)
        cut, path = path[last], path[~last]
        centroid = np.full(len(parent), -1)
        centroid[top[cut]] = cut
        split[cut] = True
        before, top = top, tops()
        over = parent[top[alive]]
        below = (over >= 0) & (over == centroid[before[alive]]) & ~split[alive]
        lower = np.zeros_like(values)
        lower[cut] = values[cut]
        np.add.at(lower, over[below], values[alive[below]])
        total[cut] += lower[cut]
        total[path] += lower[centroid[before[path]]]
        weight[path] -= weight[centroid[before[path]]]
        alive = alive[~split[alive]]
    return total


def _sum_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree sums of whole components, which arrive one after another; holds about one component and one batch."""

    def summed(rows: pa.Table) -> pa.RecordBatch:
        column = lambda name: rows[name].to_numpy()
        conv, depth = column("conv_id"), column("depth")
        order = np.lexsort([conv, depth])
        names = np.stack([depth[order], conv[order]], 1).astype(">i8")
        names[:, 1] ^= np.int64(-(2**63))  # byte order is then number order
        wanted = np.stack([depth - 1, rows["parent_conv_id"].fill_null(0).to_numpy()], 1).astype(">i8")
        wanted[:, 1] ^= np.int64(-(2**63))
        names, wanted = (np.ascontiguousarray(x).view("S16").ravel() for x in (names, wanted))
        at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
        here = (names[at] == wanted) & rows["parent_conv_id"].is_valid().to_numpy() & (column("part") == column("part")[order[at]])
        parent = np.where(here, order[at], -1)
        sums = subtree_sums(parent, depth, column("weight"), np.stack([column(c) for c in _SUMS], 1))
        return pa.RecordBatch.from_arrays([pa.array(conv), pa.array(depth), *(pa.array(s) for s in sums.T)], ["conv_id", "depth", *_SUMS])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch.column("part").to_numpy(zero_copy_only=False)
        going_on = int(np.argmax(part == part[-1]))
        if going_on or (waiting and waiting[-1].column("part")[0].as_py() != part[0]):
            if going_on:
                waiting.append(batch.slice(0, going_on))
            yield summed(pa.Table.from_batches(waiting))
            waiting = []
        waiting.append(batch.slice(going_on))
    if waiting:
        yield summed(pa.Table.from_batches(waiting))


def _split_large(nodes: DataFrame, rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Split components until none weighs more than ``limit``.

    Returns the nodes of the components left, and additions (conv_id, depth, sums) for nodes of the components split.
    """
    def beyond(rows: DataFrame) -> DataFrame:
        return pin(rows.groupBy("part").agg(F.max("weight").alias("whole")).filter(F.col("whole") > limit))

    whole = beyond(nodes)
    if whole.isEmpty():
        return nodes, None
    # The node and its parent where a conversation stands at every depth; a node's way up is that of its smallest conversation.
    standing = nodes.select(*_KEY, F.col("conv_id").alias("child"), F.col("parent_conv_id").alias("over"))
    places = pin(rows.select("conv_id", *_KEY).join(standing, _KEY).select("conv_id", (F.col("depth") - 1).alias("cut"), "child", "over"))
    small, added, rest = [], [], nodes
    while not whole.isEmpty():
        small.append(rest.join(whole, "part", "left_anti"))
        large = pin(rest.join(whole, "part"))
        heavy = 2 * F.col("weight") >= F.col("whole")
        deepest = F.max(F.struct(F.col("depth").alias("cut"), F.col("conv_id").alias("centroid"), F.col("weight").alias("gone")))
        centroids = large.filter(heavy).groupBy("part").agg(deepest.alias("at")).select("part", "at.*")
        # Whether a node lies below the centroid, and under which of its children.
        found = large.join(centroids, "part").join(places, ["conv_id", "cut"], "left")
        below = (F.col("depth") > F.col("cut")) & F.col("over").eqNullSafe(F.col("centroid"))
        is_centroid = (F.col("depth") == F.col("cut")) & (F.col("conv_id") == F.col("centroid"))
        found = pin(found.withColumns({"below": below, "is_centroid": is_centroid}))
        lower = found.filter("below or is_centroid").groupBy("part").agg(*[F.sum(c).alias(f"{c}_lower") for c in _SUMS])
        added.append(found.filter(heavy).join(lower, "part").select("conv_id", "depth", *[F.col(f"{c}_lower").alias(c) for c in _SUMS]))
        rest = pin(
            found.filter("not is_centroid").select(
                *[c for c in nodes.columns if c not in ("part", "weight")],
                F.md5(F.when(F.col("below"), F.concat_ws("/", "part", "child")).otherwise(F.concat("part", F.lit("/")))).alias("part"),
                (F.col("weight") - F.when(heavy & ~F.col("below"), F.col("gone")).otherwise(0)).alias("weight"),
            )
        )
        whole = beyond(rest)
    return reduce(DataFrame.unionByName, [*small, rest]), pin(reduce(DataFrame.unionByName, added))


def prefix_tree(turns: DataFrame, members: DataFrame, task_weight: int = TASK_WEIGHT) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of the conversations ``members`` (conv_id), and where each of them ends.

    ``turns`` come from :func:`numbered_turns`, or have its columns with positions from 1 without gaps.  The first
    table has one row per node: conv_id (its smallest conversation), depth, parent_conv_id (null for the root, depth
    0), n_convs, n_children, n_leaves and saved_bytes (over its subtree, the bytes of each node's last text times its
    further conversations).  The second has rows (conv_id, depth, member) that say at which node each conversation
    ends.  Conversations without turns end at the root.  Without conversations both tables are empty.
    """
    members = members.select("conv_id").distinct()
    rows = _beginnings(turns)
    nodes = pin(_nodes(rows))
    parts, added = _split_large(nodes, rows, task_weight)
    whole = parts.select("conv_id", "depth", "parent_conv_id", "part", "weight", *_SUMS).repartition("part").sortWithinPartitions("part")
    sums = whole.mapInArrow(_sum_components, "conv_id long, depth long, n_leaves long, saved_bytes long")
    if added is not None:
        sums = sums.unionByName(added).groupBy("conv_id", "depth").agg(*[F.sum(c).alias(c) for c in _SUMS])
    below = nodes.drop(*_SUMS).join(sums, ["conv_id", "depth"])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *_SUMS]
    all_nodes = nodes.agg(
        F.struct(F.count_if(F.col("depth") == 1).alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_bytes"), F.lit(0)).alias("saved_bytes"))
    ).scalar()
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = root.withColumns({"depth": F.lit(0).cast("long"), "parent_conv_id": F.lit(None).cast("long"), **{c: all_nodes[c] for c in ("n_children", *_SUMS)}})
    tree = below.withColumn("parent_conv_id", F.when(F.col("depth") == 1, root.select("conv_id").scalar()).otherwise(F.col("parent_conv_id"))).select(*columns)
    last = rows.filter("depth = length").select(F.col("conv_id").alias("member"), *_KEY)
    ends = last.join(nodes.select("conv_id", *_KEY), _KEY).select("conv_id", "depth", "member")
    turnless = members.withColumnRenamed("conv_id", "member").join(last.select("member"), "member", "left_anti")
    top = turnless.select(members.agg(F.min("conv_id")).scalar().alias("conv_id"), F.lit(0).cast("long").alias("depth"), "member")
    return root.select(*columns).unionByName(tree), ends.unionByName(top)
