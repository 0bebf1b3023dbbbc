"""The prefix tree of conversations that begin with another conversation's turns.

A rebuilt conversation is the head of a base conversation followed by the rest of its
own turns. Its text is never put together. A sequence of turns ``t1 … tn`` has the
product ``t1 * X + … + tn * X ** n`` modulo a prime, in four lanes with different ``X``, and the
product of two sequences in a row follows from theirs and the first one's length. So
each prefix of a rebuilt conversation costs one multiplication and one addition with two
numbers that belong to the conversation.

Conversations whose first ``d`` turns have one product form a node of the tree. Each
member refers to its last turn, by the digest of that turn's content, and to the
product one turn before. A node whose members don't agree in both shows a
collision, and the work starts again with other numbers.

Every conversation is in charge of the nodes of which it is the smallest member. These
are the last ones on its path, so sums over a subtree are sums over the members of
a node: no walk through the levels is needed, however deep the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftledger.operators.skew import join_weighted
from giftledger.sources.tables import read_table, stage

PRIME = 2**31 - 1
#: X of the four lanes; one row for each attempt.
MULTIPLIERS = ((1103515245, 742938285, 950706376, 1226874159), (62089911, 1343714438, 1583458089, 784213563))
LANES = ("h0", "h1", "h2", "h3")

# Longer conversations are numbered and summed in blocks of about so many turns.
BLOCK_TURNS = 4096

_NODE = ["depth", "a", "b"]


# --- products of sequences ------------------------------------------------------------

def _power(x: int, exponent: Column) -> Column:
    """``x ** exponent`` modulo the prime, for exponents below 2 ** 36, from three small tables."""
    result = None
    for digit in range(3):
        step, values = pow(x, 4096**digit, PRIME), [1]
        for _ in range(4095):
            values.append(values[-1] * step % PRIME)
        table = F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
        index = F.shiftright(exponent.cast("bigint"), 12 * digit).bitwiseAND(F.lit(4095)).cast("int")
        factor = F.get(table, index)
        result = factor if result is None else result * factor % PRIME
    return result


def _turn(lane: int) -> Column:
    """A turn's own number in a lane: 30 bits of its digest."""
    half = F.col("cd"[lane // 2])
    return F.shiftright(half, 30) if lane % 2 else half.bitwiseAND(F.lit(2**30 - 1))


def _packed(lanes: Sequence[Column]) -> list[Column]:
    """Four lanes of 31 bits in the two columns ``a`` and ``b``."""
    return [F.shiftleft(lanes[i].cast("bigint"), 31).bitwiseOR(lanes[i + 1].cast("bigint")).alias(name)
            for i, name in ((0, "a"), (2, "b"))]


def _digests(turns: DataFrame) -> DataFrame:
    """Turns without their texts: 120 bits of a digest of role and text, and the text's length."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.length(role).cast("string"), role, text), 256)
    half = [F.conv(F.substring(digest, i, 15), 16, 10).cast("bigint") for i in (1, 16)]
    block = F.expr(f"cast(turn AS bigint) div {BLOCK_TURNS}")
    return turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", block.alias("block"), role.alias("role"),
        F.substring(text, 1, 64).alias("start"), half[0].alias("c"), half[1].alias("d"), F.length(text).alias("chars"))


def _numbered(turns: DataFrame, xs: Sequence[int]) -> DataFrame:
    """``place`` (from 1) of each turn in its conversation, and the product of all turns up to it."""
    def over(frame: str) -> Column:
        return F.expr(f"{frame} OVER (PARTITION BY conv_id, block ORDER BY turn, role, start, c, d "
                      "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")

    rows = _digests(turns).withColumn("place", over("row_number()").cast("bigint"))
    rows = rows.withColumns({h: _turn(i) * _power(x, F.col("place")) % PRIME for i, (h, x) in enumerate(zip(LANES, xs))})
    rows = rows.withColumns({h: over(f"sum({h})") % PRIME for h in LANES})
    rows, _ = stage(rows.select("conv_id", "block", "place", "c", "d", "chars", *LANES), "turns")

    # blocks that others of their conversation come before; there are none in most tables
    blocks = rows.groupBy("conv_id", "block").agg(F.max("place").alias("turns"), *[F.max_by(h, "place").alias(h) for h in LANES])
    before = "OVER (PARTITION BY conv_id ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    blocks = blocks.withColumn("_before", F.expr(f"coalesce(sum(turns) {before}, 0)"))
    blocks = blocks.withColumns({h: F.col(h) * _power(x, F.col("_before")) % PRIME for h, x in zip(LANES, xs)})
    blocks = blocks.withColumns({f"_{h}": F.expr(f"sum({h}) {before}") % PRIME for h in LANES})
    later, _ = stage(blocks.where("_before > 0").select(
        "conv_id", F.col("block").alias("_block"), "turns", "_before", *[f"_{h}" for h in LANES]), "blocks")
    if later.isEmpty():
        return rows.drop("block")
    known = F.coalesce("block", F.lit(-(2**62)))
    joined = join_weighted(rows.withColumn("_block", known), later, ["conv_id", "_block"], "turns", "left")
    shift = F.coalesce("_before", F.lit(0))
    products = {h: (F.coalesce(F.col(f"_{h}"), F.lit(0)) + F.col(h) * _power(x, shift)) % PRIME for h, x in zip(LANES, xs)}
    return joined.withColumns({"place": F.col("place") + shift, **products}).select("conv_id", "place", "c", "d", "chars", *LANES)


# --- members and nodes ------------------------------------------------------------------

def _members(turns: DataFrame, base: Column, head: Column, xs: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """Every prefix of every rebuilt conversation but the empty one, and where each conversation ends.

    Both hold ``conv_id``, ``depth`` and the product as ``a`` and ``b``.
    """
    own = _numbered(turns, xs)
    conversations, _ = stage(
        own.groupBy("conv_id").agg(F.max("place").alias("turns"), *[F.max_by(h, "place").alias(f"all_{h}") for h in LANES])
        .withColumns({"base_id": base.cast("bigint"), "head": head.cast("bigint")}), "conversations")

    # turns taken from the bases
    wanted = (conversations.where("head > 0")
              .select("conv_id", "base_id", F.explode(F.sequence(F.lit(1), "head")).alias("place")))
    lent = (wanted.groupBy("base_id", "place").agg(F.count(F.lit(1)).alias("borrowers"))
            .join(own.withColumnRenamed("conv_id", "base_id"), ["base_id", "place"]))
    heads, _ = stage(join_weighted(wanted, stage(lent, "heads")[0], ["base_id", "place"], "borrowers").drop("base_id"), "heads")

    # own product = cut + factor * product so far, with the two numbers of the conversation
    at_head = (own.withColumn("head", head.cast("bigint")).where("place = head")
               .select("conv_id", *[F.col(h).alias(f"cut_{h}") for h in LANES]))
    borrowed = heads.groupBy("conv_id").agg(F.max("place").alias("taken"), *[F.max_by(h, "place").alias(f"base_{h}") for h in LANES])
    taken = F.coalesce("taken", F.lit(0))
    numbers, rebuilt = {}, {}
    for h, x in zip(LANES, xs):
        start, cut, factor = (F.coalesce(F.col(f"{c}_{h}"), F.lit(0)) for c in ("base", "cut", "factor"))
        numbers[f"factor_{h}"] = _power(x, (PRIME - 1 - F.col("less")) % (PRIME - 1))
        numbers[f"add_{h}"] = (start + PRIME - factor * cut % PRIME) % PRIME
        rebuilt[h] = (F.col(f"add_{h}") + factor * F.col(h)) % PRIME
    constants = conversations.join(at_head, "conv_id", "left").join(borrowed, "conv_id", "left").withColumn("less", F.col("head") - taken)
    constants = constants.withColumns({k: v for k, v in numbers.items() if k.startswith("factor")})
    constants, _ = stage(constants.withColumns({k: v for k, v in numbers.items() if k.startswith("add")}), "conversations")

    goes_on = F.col("turns") > F.col("head")
    last = [F.when(goes_on, (F.col(f"add_{h}") + F.col(f"factor_{h}") * F.col(f"all_{h}")) % PRIME)
            .otherwise(F.coalesce(F.col(f"base_{h}"), F.lit(0))) for h in LANES]
    ends = constants.select("conv_id", F.when(goes_on, F.col("turns") - F.col("less")).otherwise(taken).alias("depth"), *_packed(last))

    lookup = constants.where(goes_on).select("conv_id", "turns", "less", "head", *[f"{c}_{h}" for h in LANES for c in ("add", "factor")])
    rest = join_weighted(own, lookup, ["conv_id"], "turns").where("place > head").withColumns(rebuilt)
    rest = rest.withColumn("place", F.col("place") - F.col("less"))
    columns = ["conv_id", "place", "c", "d", "chars", *LANES]
    rows = heads.select(columns).unionByName(rest.select(columns)).withColumnRenamed("place", "depth")
    above = [(F.col(h) + PRIME - _turn(i) * _power(x, F.col("depth")) % PRIME) % PRIME for i, (h, x) in enumerate(zip(LANES, xs))]
    up = [p.alias(f"up_{n}") for p, n in zip(_packed(above), "ab")]
    members, _ = stage(rows.select("conv_id", "depth", *_packed([F.col(h) for h in LANES]), *up, "c", "d", "chars"), "members")
    return members, stage(ends, "ends")[0]


def _nodes(members: DataFrame) -> tuple[DataFrame, bool]:
    """One row per node but the root, and whether the members of every node agree."""
    same = ["up_a", "up_b", "c", "d"]
    nodes, _ = stage(members.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").cast("bigint").alias("chars"),
        *[f(c).alias(f"{f.__name__}_{c}") for c in same for f in (F.min, F.max)]), "nodes")
    differ = F.lit(False)
    for c in same:
        differ = differ | (F.col(f"min_{c}") != F.col(f"max_{c}"))
    agree = nodes.where(differ).isEmpty()
    return nodes.select(*_NODE, "conv_id", "n_convs", "chars", F.col("min_up_a").alias("up_a"), F.col("min_up_b").alias("up_b")), agree


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ``conv_id`` that end at each node.

    The ids are hashed as they pass, so that a node may hold any number of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, digest = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            node = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in _NODE])
            begins = np.append(0, np.flatnonzero(np.any(node[:, 1:] != node[:, :-1], axis=0)) + 1)
            ids, done = batch.column("conv_id").to_pylist(), []
            for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(ids)]):
                key, text = tuple(node[:, begin].tolist()), ",".join(map(str, ids[begin:end])).encode()
                if key == open_node:
                    digest.update(b"," + text)
                    continue
                if open_node:
                    done.append((*open_node, digest.hexdigest()))
                open_node, digest = key, hashlib.sha256(text)
            yield result(done)
        if open_node:
            yield result([(*open_node, digest.hexdigest())])

    names = [*_NODE, "ends_sha256"]
    kinds = [pa.int64()] * 3 + [pa.string()]

    def result(rows: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    sorted_ends = ends.select(*_NODE, "conv_id").repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
    return sorted_ends.mapInArrow(run, "depth bigint, a bigint, b bigint, ends_sha256 string")


def prefix_tree(turns: DataFrame, base: Column, head: Column,
                multipliers: Sequence[Sequence[int]] = MULTIPLIERS) -> DataFrame:
    """Nodes of the prefix tree of all rebuilt conversations.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. ``base`` and ``head`` are
    expressions of ``conv_id``: a conversation takes the first ``head`` turns of conversation
    ``base`` (fewer if it has fewer, none if there is no such conversation) in place of its own.

    Returns one row per node: ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id``, NULL for the root; ``n_convs``, the members; ``n_children``;
    ``n_leaves`` and ``saved_chars`` over its subtree, itself included; and ``ends_sha256`` over
    the members that end there. ``saved_chars`` is what is stored once instead of for every
    member.

    Turns are sorted by ``turn``, NULL first; of equal ones the smaller role, then the text
    that begins smaller comes first. NULL roles and texts count as empty, repeated turns stay,
    and rows without ``conv_id`` are left out. An empty table has no nodes. Other columns are ignored.
    """
    for xs in multipliers:
        members, ends = _members(turns, base, head, xs)
        nodes, agree = _nodes(members)
        if agree:
            break
    else:
        raise RuntimeError("fingerprints collide with every set of multipliers")

    # number of children of each node
    children = (nodes.select((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b"))
                .groupBy(*_NODE).agg(F.count(F.lit(1)).alias("n_children")))
    nodes, _ = stage(nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")
    n_convs, smallest = ends.agg(F.count(F.lit(1)), F.min("conv_id")).first()

    # the conversation in charge of each parent; that of the first turns is the root's
    parents, _ = stage(nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
        F.col("conv_id").alias("parent_conv_id"), "n_children"), "parents")
    deeper = nodes.where("depth > 1").withColumnRenamed("n_children", "own_children")
    deeper = (join_weighted(deeper, parents, ["depth", "up_a", "up_b"], "n_children")
              .withColumnRenamed("own_children", "n_children"))
    first = nodes.where("depth = 1").withColumn("parent_conv_id", F.lit(smallest).cast("bigint"))
    nodes, _ = stage(first.unionByName(deeper).drop("up_a", "up_b").withColumn(
        "cost", (F.col("n_convs") - 1) * F.col("chars")), "nodes")

    # what each conversation adds to the nodes that it is a member of
    totals = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("from_depth"), F.sum("cost").alias("saved"),
        F.max(F.when(F.col("n_convs") > 1, F.col("depth"))).alias("shared_until"),
        F.sum((F.col("n_children") == 0).cast("bigint")).alias("leaves"))
    totals = totals.withColumn("shared_until", F.coalesce("shared_until", F.col("from_depth") - 1))
    totals, _ = stage(totals.join(ends.select("conv_id", F.col("depth").alias("length")), "conv_id"), "totals")
    below = (join_weighted(members.select("conv_id", *_NODE), totals, ["conv_id"], "length").where("depth <= shared_until")
             .groupBy(*_NODE).agg(F.sum(F.when(F.col("depth") < F.col("from_depth"), F.col("saved")).otherwise(0)).alias("saved"),
                                  F.sum("leaves").alias("n_leaves")))
    shared = (_with_cost_from_here(nodes.where("n_convs > 1")).join(below, _NODE)
              .withColumn("saved_chars", F.col("saved") + F.col("own_cost")).drop("saved", "own_cost"))
    alone = nodes.where("n_convs = 1").withColumns({"n_leaves": F.lit(1).cast("bigint"), "saved_chars": F.lit(0).cast("bigint")})

    saved, leaves = totals.agg(F.sum("saved"), F.sum("leaves")).first()
    numbers = {"conv_id": smallest, "depth": 0, "a": 0, "b": 0, "parent_conv_id": None, "n_convs": n_convs,
               "n_children": nodes.where("depth = 1").count(), "n_leaves": leaves or 1, "saved_chars": saved or 0}
    root = turns.sparkSession.range(min(n_convs, 1)).select(*[F.lit(v).cast("bigint").alias(k) for k, v in numbers.items()])
    tree = root.unionByName(shared.select(root.columns)).unionByName(alone.select(root.columns))
    none = F.lit(hashlib.sha256().hexdigest())
    return (tree.join(_end_digests(ends), _NODE, "left").drop("a", "b")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", none)))


def _with_cost_from_here(nodes: DataFrame) -> DataFrame:
    """``own_cost``: the cost of each node and of the deeper ones with the same ``conv_id``."""
    block = F.expr(f"depth div {BLOCK_TURNS}")
    within = "OVER (PARTITION BY conv_id, block ORDER BY depth DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    rows = nodes.withColumn("block", block).withColumn("own_cost", F.expr(f"sum(cost) {within}"))
    if nodes.where(F.col("depth") >= BLOCK_TURNS).isEmpty():
        return rows.drop("block", "cost")
    after = "OVER (PARTITION BY conv_id ORDER BY block DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    blocks = nodes.groupBy("conv_id", block.alias("block")).agg(F.sum("cost").alias("cost"), F.count(F.lit(1)).alias("nodes"))
    deeper, _ = stage(blocks.withColumn("deeper", F.expr(f"coalesce(sum(cost) {after}, 0)")).drop("cost"), "blocks")
    return (join_weighted(rows, deeper, ["conv_id", "block"], "nodes")
            .withColumn("own_cost", F.col("own_cost") + F.col("deeper")).drop("block", "cost", "deeper"))


def conversation_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix tree of all conversations, each begun with up to five turns of the first of its hundred."""
    conv = F.col("conv_id")
    tree = prefix_tree(read_table(spark, sf_dir, "conversations"), conv - conv % 100, F.crc32(conv.cast("string")) % 6)
    return tree.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                       F.col("saved_chars").alias("saved_tokens"), "ends_sha256")
