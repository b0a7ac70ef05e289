"""Prefix trie of conversations: which openings they share, with totals over each opening's subtree.

A node is a sequence of first turns (role and text) that one or more conversations start with; the
root has none. It is named by its smallest member and its depth. Prefixes are compared by two
running sums of 64-bit hashes.

Totals over subtrees come from a centroid decomposition of the trie. Each component has a node
that holds at least half of it below itself, while none of its children does. The values below
this centroid are added up and given to every node from it up to the component's top; then the
centroid goes, which leaves components of at most half the size. So a trie of any depth and shape
is done after about log2(n) rounds. Sizes count conversations, which are known from the start.

Turns are ordered by number, null first, ties by role and text; null roles and texts count as
empty. Repeated rows are turns of their own. Turns without a conversation id are left out.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import saved

NODE = ["conv", "depth"]
# Conversation ids whose texts are joined at once for a digest.
IDS_TOGETHER = 100_000


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv, depth, top, length, chars, n_convs, weight, parent, under) for every prefix of every conversation.

    ``top`` is the smallest member of the prefix's node, ``parent`` that of the next shorter prefix
    and ``under`` that of the next longer one; ``n_convs`` counts its members and
    ``weight`` those of all nodes below it, itself included.
    """
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.withColumn("depth", F.row_number().over(order))
    hashes = [F.xxhash64("depth", "role", "text"), F.xxhash64("text", "depth", "role")]
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    steps = saved(placed.select(
        "conv", "depth", F.length("text").alias("chars"),
        F.count("*").over(Window.partitionBy("conv")).cast("int").alias("length"),
        *[F.sum(h.cast("decimal(20,0)")).over(so_far).alias(n) for h, n in zip(hashes, ("h1", "h2"))]), "prefix-steps")
    below = (F.col("length") - F.col("depth") + 1).cast("long")
    nodes = saved(steps.groupBy("depth", "h1", "h2").agg(
        F.min("conv").alias("top"), F.count("*").alias("n_convs"), F.sum(below).alias("weight")), "prefix-nodes")
    deeper = steps.join(nodes, ["depth", "h1", "h2"]).select(
        "conv", "depth", "top", "length", "chars", "n_convs", "weight")
    lengths = steps.where("depth = 1").select("conv", "length")
    starts = conversations.join(lengths, "conv", "left").fillna(0, "length")
    first, members, weight = starts.agg(F.min("conv"), F.count("*"), F.sum(F.col("length") + 1)).first()
    root = starts.select("conv", F.lit(0).alias("depth"), F.lit(first).cast(starts.schema["conv"].dataType).alias("top"),
                         "length", F.lit(0).alias("chars"), F.lit(members).cast("long").alias("n_convs"),
                         F.lit(weight).cast("long").alias("weight"))
    along = Window.partitionBy("conv").orderBy("depth")
    return saved(root.union(deeper).withColumns({"parent": F.lag("top").over(along), "under": F.lead("top").over(along)}),
                 "prefix-paths")


def subtree_sums(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """(conv, depth, *values): the sums of ``values`` over the subtree of every node of one trie.

    ``nodes`` has conv, depth, weight and the values; ``paths`` leads from each node to the root.
    """
    sums = [F.sum(v).alias(v) for v in values]
    part = ["head", "at"]  # the top node of each component
    root = nodes.where("depth = 0").select("conv").first()
    head = F.lit(root and root[0]).cast(nodes.schema["conv"].dataType)
    live, done = nodes.select(*NODE, "weight", *values, head.alias("head"), F.lit(0).alias("at")), []
    while not live.isEmpty():
        whole = live.where("conv = head and depth = at").select(*part, F.col("weight").alias("whole"))
        centres = saved(live.join(whole, part).where("2 * weight >= whole").groupBy(*part).agg(
            F.min(F.struct("weight", "conv", "depth")).alias("c")).select(
            *part, F.col("c.conv").alias("centre"), F.col("c.depth").alias("centre_depth"), F.col("c.weight").alias("gone")),
            "trie-centres")
        passed = paths.select("conv", F.col("depth").alias("centre_depth"), "top", "under")
        below = (F.col("depth") >= F.col("centre_depth")) & F.col("top").eqNullSafe(F.col("centre"))
        placed = saved(live.join(centres, part).join(passed, ["conv", "centre_depth"], "left").withColumn("below", below),
                       "trie-placed")
        totals = placed.where("below").groupBy(*part, "centre", "centre_depth", "gone").agg(*sums)
        lifted = saved(totals.join(paths.select(F.col("conv").alias("centre"), "depth", F.col("top").alias("conv")), "centre")
                       .where("depth between at and centre_depth").select(*NODE, "gone", *values), "trie-lifted")
        done.append(lifted.select(*NODE, *values))
        above = placed.where("not below").drop("gone").join(lifted.select(*NODE, "gone"), NODE, "left").select(
            *NODE, (F.col("weight") - F.coalesce("gone", F.lit(0))).alias("weight"), *values, *part)
        under = placed.where("below and depth > centre_depth").select(
            *NODE, "weight", *values, F.col("under").alias("head"), (F.col("centre_depth") + 1).alias("at"))
        live = saved(above.union(under), "trie-parts")
    return functools.reduce(DataFrame.union, done, nodes.select(*NODE, *values).limit(0)).groupBy(*NODE).agg(*sums)


def id_digests(ends: DataFrame) -> DataFrame:
    """(conv, depth, ends_sha256): digest of the ids that end at each node, ascending, joined by commas.

    ``ends`` has conv, depth and member. Ids are joined in shares, which one task then reads in order
    without holding more than one.
    """
    share = F.floor(F.col("member") / IDS_TOGETHER)
    texts = ends.groupBy(*NODE, share.alias("share")).agg(
        F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("ids"))
    kind = ends.schema["conv"].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in rows:
            out = []
            for *key, ids in zip(*[batch.column(i).to_pylist() for i in (0, 1, 3)]):
                if key == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        out.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield made(out, batch)
        if node is not None:
            yield made([(*node, digest.hexdigest())], batch)

    def made(out: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
        kinds = [like.schema.field(0).type, like.schema.field(1).type, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], k) for i, k in enumerate(kinds)],
                                          [*NODE, "ends_sha256"])

    return (texts.repartition(*NODE).sortWithinPartitions(*NODE, "share")
            .mapInArrow(batches, f"conv {kind}, depth int, ends_sha256 string"))


def trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
         role: str = "role", text: str = "text") -> DataFrame:
    """One row per node: conv, depth, parent, n_convs, n_children, n_leaves, saved_tokens and ends_sha256.

    ``conversations`` may name further conversations, in a column named like that of ``turns``;
    those without turns belong to the root alone.
    ``n_leaves`` and ``saved_tokens`` cover the node's subtree; the latter adds up the characters
    of each node's last text once for every member but the first.
    """
    blank = lambda c: F.coalesce(c, F.lit(""))
    turns = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).alias("conv"), F.col(turn).alias("turn"), blank(role).alias("role"), blank(text).alias("text"))
    every = turns.select("conv")
    if conversations is not None:
        every = every.union(conversations.select(F.col(conv).alias("conv")).where("conv is not null"))
    steps = paths(turns, every.distinct())
    own = steps.where("conv = top")
    children = own.where("depth > 0").groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = saved(own.select(*NODE, "parent", "n_convs", "weight", "chars").join(children, NODE, "left").fillna(0, "n_children")
                  .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                  .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")), "trie-nodes")
    sums = subtree_sums(nodes, steps, ["n_leaves", "saved_tokens"])
    ends = id_digests(steps.where("depth = length").select(F.col("top").alias("conv"), "depth", F.col("conv").alias("member")))
    return (nodes.drop("n_leaves", "saved_tokens", "weight", "chars").join(sums, NODE).join(ends, NODE, "left")
            .fillna(hashlib.sha256().hexdigest(), "ends_sha256"))
