"""Conversations packed into prefix trees for training.

Conversations that begin with the same turns share them: each distinct run of first turns is a
node, emitted once, and the nodes of a tree follow each other depth-first in one stream of tokens.
A node carries the position id of its first token, counted along its own conversation, and the
stretches of the stream that its tokens may attend to, which are those of its ancestors.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Marks around a turn's text by role; any other role is written out in a note
MARKS = {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
NOTE, NOTE_END = "[NOTE]", "[/NOTE]"
FOLLOWED = pa.schema([("node", pa.string()), ("start", pa.int64()), ("position", pa.int64()),
                      ("ancestors", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
CONTROL = r"/?(?:s>|INST\]|NOTE\])"
TO_ESCAPE = re.compile(r"([<\[]\\*)(?=" + CONTROL + ")")
ESCAPED = re.compile(r"([<\[]\\*)\\(?=" + CONTROL + ")")
TURN = re.compile(r"\[INST\](.*?)\[/INST\]|<s>(.*?)</s>|\[NOTE\](.*?)\[NOTE\](.*?)\[/NOTE\]", re.S)


def escape(text: str) -> str:
    """Text in which no control string is left: each gets one more backslash after its bracket."""
    return TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def turn_pieces(role: str, text: str) -> tuple[str, str, str]:
    """Opening mark, escaped text and closing mark of a turn."""
    start, end = MARKS.get(role, (NOTE + escape(role) + NOTE, NOTE_END))
    return start, escape(text), end


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    out = []
    for user, assistant, role, text in (m.groups() for m in TURN.finditer(formatted)):
        out.append(("user", unescape(user)) if user is not None else ("assistant", unescape(assistant))
                   if assistant is not None else (unescape(role), unescape(text)))
    return out


def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    out = Tokenizer.from_str(definition)
    out.encode_special_tokens = True
    return out


def _keyed(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns, keys): keys[k] names the first k turns by a digest of all of them."""
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    return turns.withColumn("keys", F.expr(
        "aggregate(turns, array(''), (a, t) -> concat(a, array(md5(concat(element_at(a, -1), ' ', length(t.role), ' ', t.role, t.text)))))"))


def pack_conversations(conversations: DataFrame, definition: str) -> tuple[DataFrame, DataFrame]:
    """The packed trees, and where each conversation ends in them.

    Nodes: tree, node, start (of its tokens in the tree's stream), position (id of its first token),
    tokens (little-endian unsigned 32-bit integers), loss_from and loss_to (its tokens under the loss
    mask, which covers the text of assistant turns) and ancestors (start and stop of the stretches it
    attends to besides itself; ancestors next to each other make one). Leaves: conv_id, tree and starts, the
    places in the stream where its turns begin.

    Rows are turns, ordered by `turn` (null first), then role and text. Null roles and texts are empty.
    Turns with a null conv_id make one conversation.
    A repeated row is a turn of its own. Equal conversations end in one node. Other columns are ignored.
    """
    session = conversations.sparkSession
    keyed = _keyed(conversations)
    # siblings are ordered by digest, so a node's path of shortened digests sorts depth-first
    nodes = keyed.select("conv_id", "keys", F.posexplode("turns").alias("at", "turn")).select(
        F.expr("keys[at + 1]").alias("node"), F.expr("keys[1]").alias("tree"), F.col("conv_id").alias("owner"),
        F.expr("array_join(transform(slice(keys, 2, at + 1), k -> left(k, 16)), '')").alias("path"), "turn.role", "turn.text")
    nodes = nodes.groupBy("node").agg(F.min("owner").alias("owner"), *[F.first(c).alias(c) for c in ("tree", "path", "role", "text")])
    shared = session.sparkContext.broadcast(definition)

    def encode(batches):
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            pieces = [turn_pieces(r, t) for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
            ids = [[e.ids for e in tokenizer.encode_batch_fast(list(p), add_special_tokens=False)] for p in pieces]
            own = [r == "assistant" for r in batch.column("role").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in ("node", "tree", "owner", "path")},
                "tokens": pa.array([np.array(a + b + c, "<u4").tobytes() for a, b, c in ids], pa.binary()),
                "n": pa.array([len(a) + len(b) + len(c) for a, b, c in ids], pa.int64()),
                "loss_from": pa.array([len(a) for a, _, _ in ids], pa.int64()),
                "loss_to": pa.array([len(a) + len(b) * o for (a, b, _), o in zip(ids, own)], pa.int64())})

    kind = conversations.schema["conv_id"].dataType.simpleString()
    coded = nodes.mapInArrow(encode, f"node string, tree string, owner {kind}, path string, tokens binary, n bigint, "
                                     "loss_from bigint, loss_to bigint").checkpoint()
    # a running sum over each tree in blocks of its depth-first order, so that a tree may outgrow a task
    parts = int(session.conf.get("spark.sql.shuffle.partitions"))
    blocks = coded.select("node", "tree", "owner", "path", "n").repartitionByRange(parts, "path").withColumn(
        "block", F.spark_partition_id()).checkpoint()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    base = blocks.groupBy("tree", "block").agg(F.sum("n").alias("n")).select(
        "tree", "block", F.coalesce(F.sum("n").over(before.partitionBy("tree").orderBy("block")), F.lit(0)).alias("base"))
    inside = F.coalesce(F.sum("n").over(before.partitionBy("tree", "block").orderBy("path")), F.lit(0))
    placed = blocks.withColumn("inside", inside).join(base, ["tree", "block"]).select(
        "node", "tree", "owner", "n", (F.col("base") + F.col("inside")).alias("start"))
    turns = keyed.select("conv_id", F.posexplode(F.expr("slice(keys, 2, size(keys))")).alias("at", "node"))
    walks = turns.join(placed, "node").groupBy("conv_id").agg(F.first("tree").alias("tree"), F.array_sort(F.collect_list(F.struct(
        "at", "node", "start", "n", F.col("owner").eqNullSafe(F.col("conv_id")).alias("own")))).alias("walk")).checkpoint()

    def follow(batches):
        """Position and earlier stretches of each node, told by one of the conversations through it."""
        for batch in batches:
            for walk in batch.column("walk").to_pylist():
                rows, position, stretches = [], 0, []
                for turn in walk:
                    start, stop = turn["start"], turn["start"] + turn["n"]
                    if turn["own"]:
                        rows.append({"node": turn["node"], "start": start, "position": position, "ancestors": list(stretches)})
                    if stretches and stretches[-1]["stop"] == start:
                        stretches[-1] = {"start": stretches[-1]["start"], "stop": stop}
                    else:
                        stretches.append({"start": start, "stop": stop})
                    position += turn["n"]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=FOLLOWED)

    followed = walks.select("walk").mapInArrow(
        follow, "node string, start bigint, position bigint, ancestors array<struct<start:bigint,stop:bigint>>")
    out = coded.select("tree", "node", "tokens", "loss_from", "loss_to").join(followed, "node")
    return out.select("tree", "node", "start", "position", "tokens", "loss_from", "loss_to", "ancestors"), walks.select(
        "conv_id", "tree", F.col("walk.start").alias("starts"))


def read_conversations(nodes: DataFrame, leaves: DataFrame, definition: str) -> DataFrame:
    """(conv_id, formatted, roles, texts, loss_text) of each conversation, from the packed trees:
    its turns' tokens decoded, and the text under the loss mask."""
    shared = nodes.sparkSession.sparkContext.broadcast(definition)
    seen = leaves.select("conv_id", "tree", F.explode("starts").alias("start"))
    pieces = seen.join(nodes.select("tree", "start", "tokens", "loss_from", "loss_to"), ["tree", "start"])
    rows = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "tokens", "loss_from", "loss_to"))).alias("pieces"))
    kind = leaves.schema["conv_id"].dataType.simpleString()

    def decode(batches):
        tokenizer = _tokenizer(shared.value)
        text = lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        for batch in batches:
            out = {"formatted": [], "roles": [], "texts": [], "loss_text": []}
            for row in batch.column("pieces").to_pylist():
                ids = [np.frombuffer(p["tokens"], "<u4") for p in row]
                out["formatted"].append(text(np.concatenate(ids)))
                turns = read_turns(out["formatted"][-1])
                out["roles"].append([r for r, _ in turns])
                out["texts"].append([t for _, t in turns])
                out["loss_text"].append("".join(unescape(text(i[p["loss_from"]:p["loss_to"]])) for i, p in zip(ids, row)))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *[
                pa.array(v, pa.list_(pa.string()) if k in ("roles", "texts") else pa.string()) for k, v in out.items()]],
                ["conv_id", *out])

    return rows.mapInArrow(decode, f"conv_id {kind}, formatted string, roles array<string>, texts array<string>, loss_text string")


def formatted_conversations(conversations: DataFrame, definition: str) -> DataFrame:
    """Digests of all conversations and their loss text, read back from the packed trees."""
    nodes, leaves = pack_conversations(conversations, definition)
    back = read_conversations(nodes.checkpoint(), leaves, definition)
    whole = F.array_join(F.zip_with("roles", "texts", lambda r, t: F.concat(r, F.lit("\n"), t, F.lit("\n"))), "")
    return back.select("conv_id", F.size("roles").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
