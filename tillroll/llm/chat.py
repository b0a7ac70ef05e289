"""Chat formatting: the best branches of reply trees, each as one conversation with a loss mask.

Messages name their parent. Joins of the table with itself double the distance each message can
see upwards, so that a path of n messages takes log2(n) joins; on the way they add up scores.
Leaves are ranked by their path's mean score, and only the chosen paths are listed in full.

A turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and texts ``<|`` becomes
``<||``, so no text can forge a marker, and reading back restores it exactly; a line feed in a
role becomes ``<|/``. The loss mask is a list of (skip, take) characters that takes the texts of
the assistant. Null roles, texts and scores count as empty and 0. Messages whose parent is
missing start a tree of their own; messages that are their own ancestors belong to no path.
Messages with a null tree form one tree, and turns with a null conversation id one conversation.
A message that was delivered more than once, equal in every column, counts once; equal turns all stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import saved

START, END = "<|im_start|>", "<|im_end|>"
LEARNED = "assistant"


def _escaped(text: Column) -> Column:
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<||"))


def unescaped(text: str) -> str:
    return text.replace("<|/", "\n").replace("<||", "<|")


def from_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages of plain conversations: each answers the one before it. Ties go by role and text."""
    order = Window.partitionBy("tree").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return (turns.select(F.col(conv).alias("tree"), F.col(turn).alias("turn"), "role", "text")
            .withColumn("id", F.row_number().over(order))
            .select("tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"),
                    "role", "text", F.lit(0.0).alias("score")))


def _join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` within each tree, the null tree included."""
    right = right.withColumnsRenamed({"tree": "right_tree", key: "right_key"})
    same = F.col("tree").eqNullSafe(F.col("right_tree")) & (F.col(key) == F.col("right_key"))
    return left.join(right, same, how).drop("right_tree", "right_key")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, rank, up, role, text) of the best root-to-leaf paths; ``up`` counts from the leaf.

    ``messages`` has tree, id, parent, role, text and score; different messages of a tree have different ids.
    """
    messages = saved(messages.select("tree", "id", "parent", "role", "text", "score").distinct(), "chat-messages")
    known = messages.select("tree", F.col("id").alias("parent"), F.lit(True).alias("there"))
    step = saved(_join(messages.select("tree", "id", "parent", "score"), known, "parent", "left").select(
        "tree", "id", F.when(F.col("there"), F.col("parent")).alias("above"),
        F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).alias("n")), "chat-steps")
    most = messages.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    steps = [step]
    while (1 << len(steps)) < 2 * most and not step.where("above is not null").isEmpty():
        further = step.select("tree", F.col("id").alias("above"), F.col("above").alias("next"),
                              F.col("total").alias("more"), F.col("n").alias("m"))
        # Messages whose path has reached the root need no more joins.
        step = saved(step.where("above is null").unionByName(_join(step.where("above is not null"), further, "above").select(
            "tree", "id", F.col("next").alias("above"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("n") + F.col("m")).alias("n"))), "chat-steps")
        steps.append(step)
    parents = steps[0].where("above is not null").select("tree", F.col("above").alias("id"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("n")), "id"))
    paths = (_join(step.where("above is null"), parents, "id", "left_anti").withColumn("rank", rank)
             .where(F.col("rank") <= branches)
             .select("tree", F.col("id").alias("leaf"), "rank", "id", F.lit(0).alias("up")))
    for k in range(len(steps) - 1, -1, -1):
        above = steps[k].where("above is not null").select("tree", "id", "above")
        paths = saved(paths.union(_join(paths, above, "id").select(
            "tree", "leaf", "rank", "above", F.col("up") + (1 << k))), "chat-paths")
    return _join(paths, messages.select("tree", "id", "role", "text"), "id").drop("id")


def formatted(paths: DataFrame) -> DataFrame:
    """(tree, leaf, rank, formatted, loss) with one row for each path."""
    role = F.replace(_escaped(F.col("role")), F.lit("\n"), F.lit("<|/"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    text = _escaped(F.col("text"))
    own = F.when(F.col("role") == LEARNED, F.length(text)).otherwise(0)
    turn = F.struct((-F.col("up")).alias("at"), F.concat(head, text, F.lit(END + "\n")).alias("turn"),
                    F.length(head).alias("head"), own.alias("take"))
    turns = F.col("turns")
    return (paths.groupBy("tree", "leaf", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("tree", "leaf", "rank", F.array_join(turns["turn"], "").alias("formatted"),
                    F.transform(turns, lambda t: F.struct(
                        t["head"].alias("skip"), t["take"].alias("take"),
                        (F.length(t["turn"]) - t["head"] - t["take"]).alias("rest"))).alias("loss")))


def read_back(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    turns = [t.removeprefix(START).split("\n", 1) for t in text.split(END + "\n")[:-1]]
    return [(unescaped(role), said.replace("<||", "<|")) for role, said in turns]


def learned(text: str, loss: list[dict]) -> str:
    """The text under the loss mask, as it was before escaping."""
    out, at = [], 0
    for run in loss:
        at += run["skip"]
        out.append(text[at:at + run["take"]].replace("<||", "<|"))
        at += run["take"] + run["rest"]
    return "".join(out)


def digests(conversations: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what each formatted conversation reads back as."""
    kind = conversations.schema["tree"].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, loss in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns, own = read_back(text), learned(text, loss)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                out.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(own),
                            hashlib.sha256(own.encode()).hexdigest(), len(text)))
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)]],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.select("tree", "formatted", "loss").mapInArrow(
        batches, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")
