"""Conversations for chat training from trees of replies.

Messages name the message they answer, so a conversation with alternative answers is a
tree. Every path from its root to a leaf is a conversation of its own. Iterated
self-joins double the distance each message can look up the tree: after k joins it
knows its 2^k-th ancestor and the score summed on the way, so a chain of n messages needs
about log2(n) joins. Leaves are ranked by the mean score of their path, and the chosen
paths are spelled out with the same jumps.

Template: ``<|role|>``, newline, text, ``<|end|>``, newline for each message. In roles and
texts a backslash becomes two, and ``<|`` becomes ``<\\|``, so a text can never form a
marker and reading back restores it exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.ordering import sort_with_position
from starlens.operators.topk import top_k_per_group
from starlens.session import checkpoint_root

TRAINED_ROLE = "assistant"
END = "<|end|>\n"


def reply_chains(turns: DataFrame) -> DataFrame:
    """Turn-numbered rows as reply trees without branches: each row answers the one before it.

    Takes ``conv_id, turn, role, text`` and returns ``conv_id, message_id, parent_id, role, text,
    score``. Rows with the same turn follow each other by role and text, nulls first; repeated rows
    are messages of their own. Message ids are places in the order of all rows, so a long
    conversation is not sorted in one task.
    """
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    placed = sort_with_position(turns.select("conv_id", "turn", "role", "text"), order, "message_id").checkpoint()
    first = placed.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("message_id").alias("_first"))
    return (placed.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .select("conv_id", "message_id",
                    F.when(F.col("message_id") > F.col("_first"), F.col("message_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def ranked_paths(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``conv_id, branch, distance, message_id``: the root-to-leaf paths, best first.

    ``messages`` has ``conv_id, message_id`` (unique), ``parent_id`` and ``score``. ``branch`` ranks
    the leaves of a conversation from 1 by the mean score of their path (null scores count 0), ties
    to the smaller message id; only the first ``branches`` are kept if given. ``distance`` is 0 at
    the leaf. A parent that is not there makes its child a root. Messages in a ring of replies, or
    answering one, have no root and are on no path.
    """
    checkpoint_root(messages.sparkSession)
    nodes = messages.select("conv_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select(F.col("message_id").alias("_known"))
    step = (nodes.join(known, F.col("parent_id") == F.col("_known"), "left")
            .select("conv_id", "message_id", F.col("_known").alias("up"), "score", F.lit(1).cast("long").alias("length"))
            .checkpoint())
    parents = step.where("up is not null").select(F.col("up").alias("message_id")).distinct()
    total, jumps, ended = step.count(), [], [step.where("up is null")]
    while (1 << len(jumps)) <= total and not step.where("up is not null").isEmpty():
        climbing = step.where("up is not null")
        jumps.append(climbing.select(F.col("message_id").alias("_from"), F.col("up").alias("_to")))
        above = reduce(DataFrame.unionByName, [*ended, climbing]).select(
            F.col("message_id").alias("_at"), F.col("up").alias("_up"), F.col("score").alias("_score"),
            F.col("length").alias("_length"))
        step = (climbing.join(above, F.col("up") == F.col("_at"))
                .select("conv_id", "message_id", F.col("_up").alias("up"), (F.col("score") + F.col("_score")).alias("score"),
                        (F.col("length") + F.col("_length")).alias("length")).checkpoint())
        ended.append(step.where("up is null"))
    leaves = (reduce(DataFrame.unionByName, ended).join(parents, "message_id", "left_anti")
              .select(F.struct("conv_id").alias("_tree"), "message_id", (F.col("score") / F.col("length")).alias("mean")))
    best = top_k_per_group(leaves, ["_tree"], [F.desc("mean"), F.asc("message_id")], branches or (1 << 31) - 1,
                           salt_col="message_id", rank_col="branch")
    path = best.select("_tree.conv_id", "branch", F.lit(0).cast("long").alias("distance"), "message_id")
    for k in reversed(range(len(jumps))):
        path = path.unionByName(path.join(jumps[k], F.col("message_id") == F.col("_from")).select(
            "conv_id", "branch", (F.col("distance") + (1 << k)).alias("distance"), F.col("_to").alias("message_id")))
        path = path.checkpoint()
    return path


def escaped(text: Column) -> Column:
    """Text in which no template marker can occur; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"(\\|(?<=<)\|)", r"\\$1")


def formatted_conversations(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``conv_id, branch, distance, formatted, trained``: the chosen paths in the chat template.

    One row per message; the rows of a ``(conv_id, branch)`` by falling ``distance``, put together,
    are the formatted conversation, so no conversation has to fit in one row. ``trained`` marks
    messages whose text (not its markers) counts for the loss: those of the assistant.
    """
    texts = messages.select("message_id", "role", "text")
    return ranked_paths(messages, branches).join(texts, "message_id").select(
        "conv_id", "branch", "distance",
        F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>\n"), escaped(F.col("text")), F.lit(END)).alias("formatted"),
        F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False)).alias("trained"))


DIGEST_SCHEMA = ("conv_id long, branch long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of the conversations of a sorted partition, read from their formatted text message by message."""
    message = re.compile(r"<\|(.*?)\|>\n(.*)<\|end\|>\n", re.DOTALL)
    escape = re.compile(r"\\(.)", re.DOTALL)
    names = [f.split()[0] for f in DIGEST_SCHEMA.split(", ")]
    types = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]

    def row(key, turns, trained, counts):
        return [*key, counts[0], turns.hexdigest(), counts[1], trained.hexdigest(), counts[2]]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    key, state, done = None, None, []
    for part in batches:
        columns = [part.column(n).to_pylist() for n in ("conv_id", "branch", "formatted", "trained")]
        for conv, branch, formatted, trained in zip(*columns):
            if state is None or key != (conv, branch):
                if state is not None:
                    done.append(row(key, *state))
                key, state = (conv, branch), (hashlib.sha256(), hashlib.sha256(), [0, 0, 0])
            role, text = (escape.sub(r"\1", x) for x in message.fullmatch(formatted).groups())
            turns, loss, counts = state
            turns.update(f"{role}\n{text}\n".encode())
            counts[0] += 1
            counts[2] += len(formatted)
            if trained:
                loss.update(text.encode())
                counts[1] += len(text)
        if len(done) > 10_000:
            yield batch(done)
            done = []
    if state is not None:
        done.append(row(key, *state))
    if done:
        yield batch(done)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what formatted conversations hold, read back from them.

    ``turns_sha256`` is over role, newline, text, newline of every turn; ``loss_chars`` and
    ``loss_sha256`` are over the unescaped texts that count for the loss, joined without anything between.
    """
    parts = int(formatted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (formatted.withColumn("branch", F.col("branch").cast("long")).repartition(parts, "conv_id", "branch")
               .sortWithinPartitions("conv_id", "branch", F.desc("distance")))
    return ordered.mapInArrow(_read_back, DIGEST_SCHEMA)
