"""Prefix trie of conversations: which openings they share, and how many tokens sharing them saves.

Conversations are sorted by their turns and dealt over partitions in that order, so that a common opening
lies in neighbouring partitions. The openings on which two partitions meet form the skeleton of the trie. It
is small and is sent to all tasks. Each task finishes every other node by itself and adds up its
part of the skeleton's nodes; these parts are then combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.tables import checkpointed, record_batch, stored

#: Bytes of the digest that stands for a turn in a conversation's path.
TURN_BYTES = 16
#: Bytes of paths that partitions may report together; bounds the skeleton.
SKELETON_BYTES = 64 << 20
#: Conversation ids written into one piece of a skeleton node's list.
PIECE_IDS = 4096
ROWS_AT_ONCE = 4096
WORD = r"[^\x20\x09-\x0D]+"

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: `place` is set in parts of a skeleton node, `parent_place` in nodes right below one.
FOUND = pa.schema(
    [(name, pa.int64()) for name in ("place", "parent_place", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words")]
    + [("ends", pa.string())]
)

#: Places of the skeleton's nodes by their parent's place and their turn's digest. The root has place 0.
Skeleton = dict[tuple[int, bytes], int]


@dataclass
class Node:
    """An open node: one that the conversation being read starts with."""

    conv_id: int
    words: int
    place: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: Any = None
    #: Finished children that still lack this node's smallest member.
    waiting: list[tuple] = field(default_factory=list)


class ShardTrie:
    """Reads the conversations of one partition in the order of their paths and gives its nodes. Only the
    nodes on the current path are open; a node is finished when a conversation leaves it."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton = skeleton
        self.open: list[Node] = []
        self.path = b""
        self.rows: list[tuple] = []

    def add(self, conv_id: int, path: bytes, words: list[int]) -> None:
        turns = [path[i : i + TURN_BYTES] for i in range(0, len(path), TURN_BYTES)]
        shared = shared_turns(path, self.path) if self.open else -1
        self.close(shared + 1)
        for depth in range(len(self.open), len(turns) + 1):
            place = 0
            if depth:
                above = self.open[-1].place
                place = None if above is None else self.skeleton.get((above, turns[depth - 1]))
                self.open[-1].n_children += place is None
            self.open.append(Node(conv_id, words[depth - 1] if depth else 0, place))
        for node in self.open:
            node.n_convs += 1
            node.conv_id = min(node.conv_id, conv_id)
        self.path = path
        self.end(self.open[-1], conv_id)

    def end(self, node: Node, conv_id: int) -> None:
        """Note that a conversation ends at this node. Ids come in ascending order."""
        if node.place is None:
            if node.ends is None:
                node.ends = sha256(str(conv_id).encode())
            else:
                node.ends.update(f",{conv_id}".encode())
            return
        if node.ends is None:
            node.ends = []
        node.ends.append(conv_id)
        if len(node.ends) == PIECE_IDS:
            self.write_piece(node)

    def write_piece(self, node: Node) -> None:
        if node.ends:
            self.rows.append((node.place, None, node.ends[0], *[None] * 7, ",".join(map(str, node.ends))))
        node.ends = None

    def close(self, size: int = 0) -> None:
        """Finish open nodes until `size` of them are left."""
        while len(self.open) > size:
            node, depth = self.open.pop(), len(self.open)
            if node.place is not None:
                self.write_piece(node)
                self.rows.append((node.place, None, node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved_tokens, node.words, None))
            else:
                leaves = node.n_leaves or 1
                saved = node.saved_tokens + (node.n_convs - 1) * node.words
                ends = (node.ends or sha256()).hexdigest()
                above = self.open[-1]
                above.n_leaves += leaves
                above.saved_tokens += saved
                own = (node.n_convs, node.n_children, leaves, saved, None, ends)
                if above.place is None:
                    above.waiting.append((node.conv_id, depth, own))
                else:
                    self.rows.append((None, above.place, node.conv_id, depth, None, *own))
            self.rows += [(None, None, child, level, node.conv_id, *own) for child, level, own in node.waiting]


def shared_turns(one: bytes, other: bytes) -> int:
    """Number of turns with which both paths begin."""
    end = min(len(one), len(other))
    if one[:end] == other[:end]:
        return end // TURN_BYTES
    turn = 0
    while one[turn : turn + TURN_BYTES] == other[turn : turn + TURN_BYTES]:
        turn += TURN_BYTES
    return turn // TURN_BYTES


def conversation_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: `conv_id`, `path` (a digest of role and text for each turn, in order) and
    `words` (their numbers of words). Texts are replaced by digests before they are grouped."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn"), digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("entry"))
    every = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    grouped = every.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    return grouped.select("conv_id", F.unhex(F.array_join("entries.digest", "")).alias("path"), F.col("entries.words").alias("words"))


def find_skeleton(paths: DataFrame) -> Skeleton:
    """The nodes that two partitions of the sorted paths share: what the last path before each border and the
    first one after it have in common. The root always belongs to them."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for column in (batch["path"] for batch in batches if len(batch)):
            first, last = column[0] if first is None else first, column[-1]
        if last is not None:
            yield pa.record_batch([[TaskContext.get().partitionId()], [first.as_py()], [last.as_py()]], ["part", "first", "last"])

    borders = sorted(paths.select("path").mapInArrow(ends, "part long, first binary, last binary").collect())
    skeleton: Skeleton = {}
    for before, after in zip(borders, borders[1:]):
        left, place = bytes(before["last"]), 0
        for turn in range(shared_turns(left, bytes(after["first"]))):
            step = place, left[turn * TURN_BYTES : (turn + 1) * TURN_BYTES]
            place = skeleton.setdefault(step, len(skeleton) + 1)
    return skeleton


def finish_skeleton(skeleton: Skeleton, parts: dict[int, Any], ends: dict[int, str]) -> list[tuple]:
    """Rows of the skeleton's nodes, with their places in front, from the summed parts of the partitions.
    Places grow with depth along each path, so going through them backwards meets children first."""
    above = {place: parent for (parent, _), place in skeleton.items()}
    totals = {place: [part.n_children, part.n_leaves, part.saved_tokens] for place, part in parts.items()}
    for place in sorted(totals, reverse=True):
        own, part = totals[place], parts[place]
        own[1] = own[1] or 1
        own[2] += (part.n_convs - 1) * part.words
        if place:
            parent = totals[above[place]]
            parent[0] += 1
            parent[1] += own[1]
            parent[2] += own[2]
    nothing = sha256().hexdigest()
    return [
        (place, part.conv_id, part.depth, parts[above[place]].conv_id if place else None, part.n_convs, *totals[place], ends.get(place, nothing))
        for place, part in parts.items()
    ]


def joined_digests(pieces: DataFrame) -> dict[int, str]:
    """Digest of the id list of each skeleton node, read piece by piece in the order of the ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = state = None
        done = []
        for batch in batches:
            for number, piece in zip(batch["place"].to_pylist(), batch["ends"].to_pylist()):
                if number == place:
                    state.update(b",")
                else:
                    done += [(place, state.hexdigest())] if state else []
                    place, state = number, sha256()
                state.update(piece.encode())
        done += [(place, state.hexdigest())] if state else []
        yield record_batch(done, pa.schema([("place", pa.int64()), ("ends", pa.string())]))

    ordered = pieces.repartition("place").sortWithinPartitions("place", "conv_id").select("place", "ends")
    return {row.place: row.ends for row in ordered.mapInArrow(digest, "place long, ends string").collect()}


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The distinct openings of conversations, one row per node of their trie.

    `turns` has the columns `conv_id`, `turn` (order within the conversation, null first), `role` and `text`,
    of which a null counts as empty; other columns are ignored. Turns of equal order are sorted by a digest of their
    content, and a repeated row is one more turn. `conversations` may name, in `conv_id`, conversations that have no
    turn: they end at the root. Rows without a conversation id are left out; without any conversation the trie is empty.

    A node stands for the first `depth` turns of its members and is named by its smallest member, `conv_id`:
    `parent_conv_id` (null for the root), `n_convs` (members), `n_children`, `n_leaves` (childless nodes in its
    subtree, itself included), `saved_tokens` (words that need not be processed again when each turn in its
    subtree is processed once) and `ends_sha256` (of the ids of the members without further turns, in order).
    """
    paths = stored(conversation_paths(turns, turns.select("conv_id").limit(0) if conversations is None else conversations))
    spark = paths.sparkSession
    longest = paths.agg(F.max(F.length("path"))).first()[0] or 0
    most = max(1, SKELETON_BYTES // (2 * longest + 1))
    number = [most] if most < int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    dealt = checkpointed(paths.repartitionByRange(*number, "path", "conv_id").sortWithinPartitions("path", "conv_id"))
    skeleton = find_skeleton(dealt)
    shared = spark.sparkContext.broadcast(skeleton)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = ShardTrie(shared.value)
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "path", "words"))):
                trie.add(*row)
                if len(trie.rows) >= ROWS_AT_ONCE:
                    yield record_batch(trie.rows, FOUND)
                    trie.rows = []
        trie.close()
        yield record_batch(trie.rows, FOUND)

    columns = ", ".join(f"{column.name} {'string' if column.name == 'ends' else 'long'}" for column in FOUND)
    found = stored(dealt.mapInArrow(read, columns))
    inner = found.where("place is not null")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    combined = inner.where("depth is not null").groupBy("place").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"), *sums)
    nodes = finish_skeleton(skeleton, {row.place: row for row in combined.collect()}, joined_digests(inner.where("ends is not null")))
    top = spark.createDataFrame(nodes, f"place long, {NODE}")
    names = [column.split()[0] for column in NODE.split(", ")]
    parents = F.broadcast(top.select(F.col("place").alias("parent_place"), F.col("conv_id").alias("above")))
    below = found.where("place is null").withColumnRenamed("ends", "ends_sha256").join(parents, "parent_place", "left")
    return below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*names).union(top.select(*names))
