"""The prefix tree of conversations: which of them begin alike, and what storing openings once would save.

Conversations are sorted by their turns, so that those with a common opening are neighbours.
The number of turns that two neighbours share is the depth at which they part. Each block of
neighbours becomes a forest: union-find joins them in descending depth, and every join makes a
branching node, with the turns between it and the node above as a chain. Nodes whose
members may go on in another block are open: they carry sums that add up, and are merged
across blocks by a digest of their turns. All other nodes are final as they are.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.workspace import use_checkpoints

KEY_BYTES = 16
IDS_PER_PIECE = 500
NODES = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, first_end long, ends binary"
)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NODE_SCHEMA = pa.schema(
    [("key", pa.binary()), ("parent_key", pa.binary())]
    + [(c, pa.int64()) for c in COLUMNS[:-1]]
    + [("ends_sha256", pa.string()), ("first_end", pa.int64()), ("ends", pa.binary())]
)


def conversation_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and `turns`, an array of (key, n_bytes) in the order of `turn`.

    `turns` holds rows (conv_id, turn, role, text). The key is a digest of role and text, where
    null counts as empty, and n_bytes is the text's size in UTF-8. A null turn comes first; equal
    turn numbers are ordered by role and key. Rows without conv_id belong to no conversation.
    Only digests are gathered: 60 bytes a turn, of which one conversation must fit in a task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat_ws("\n", F.char_length(role).cast("string"), role, text))
    turn = F.struct("turn", role.alias("role"), key.alias("key"), F.octet_length(text).cast("long").alias("n_bytes"))
    found = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return found.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["n_bytes"].alias("n_bytes"))).alias("turns"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths (keys in a row) have in common from their beginning."""
    low, high = 0, min(len(a), len(b)) // KEY_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * KEY_BYTES] == b[: middle * KEY_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def _opening_keys(path: bytes, depth: int) -> list[bytes]:
    """Digests of the first 0, 1, ... `depth` turns."""
    digest, out = hashlib.md5(), []
    for d in range(depth + 1):
        out.append(digest.digest())
        digest.update(path[d * KEY_BYTES : (d + 1) * KEY_BYTES])
    return out


def _sha256(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


class _Forest:
    """The nodes of one block of sorted conversations.

    `links[j]` is the number of turns that conversation j shares with the one before it;
    the first and last value regard the neighbours outside the block, -1 where there is none.
    A component is a run of conversations, kept at its first one; `top` is the depth of its
    topmost node so far.
    """

    def __init__(self, ids: list[int], paths: list[bytes], sizes: list[list[int]], links: list[int]):
        self.ids, self.sizes, self.links, n = ids, sizes, links, len(ids)
        self.left, self.right = _opening_keys(paths[0], links[0]), _opening_keys(paths[-1], links[n])
        self.root = list(range(n))
        self.last = list(range(n))
        self.top = [len(s) for s in sizes]
        self.count, self.low, self.ends = [1] * n, list(ids), [1] * n
        self.children, self.saved = [0] * n, [0] * n
        self.leaves = [int(links[j + 1] < self.top[j]) for j in range(n)]
        self.orphans: list[list[dict]] = [[] for _ in range(n)]
        self.nodes: list[dict] = []

    def find(self, j: int) -> int:
        while self.root[j] != j:
            self.root[j] = self.root[self.root[j]]
            j = self.root[j]
        return j

    def key(self, c: int, depth: int) -> bytes | None:
        """The digest of an open node, None if no conversation outside the block can belong to it."""
        if c == 0 and depth <= self.links[0]:
            return self.left[depth]
        if self.last[c] == len(self.ids) - 1 and depth <= self.links[-1]:
            return self.right[depth]
        return None

    def lift(self, c: int, depth: int) -> None:
        """Finish the nodes of component c that are deeper than `depth`, and let it end there."""
        for d in range(self.top[c], depth, -1):
            first_seen = not (c == 0 and d <= self.links[0])
            self.saved[c] += (self.count[c] - first_seen) * (self.sizes[c][d - 1] if d else 0)
            key, ends = self.key(c, d), self.ids[c : c + self.ends[c]]
            node = dict(
                key=key, depth=d, conv_id=self.low[c], n_convs=self.count[c], n_children=self.children[c],
                n_leaves=self.leaves[c], saved_tokens=self.saved[c],
            )
            self.nodes.append(node)
            if key is None:
                node["ends_sha256"] = _sha256(ends)
            else:
                for at in range(0, len(ends), IDS_PER_PIECE):
                    piece = ends[at : at + IDS_PER_PIECE]
                    self.nodes.append(dict(key=key, depth=d, first_end=piece[0], ends=",".join(map(str, piece)).encode()))
            for child in self.orphans[c]:
                child["parent_conv_id" if key is None else "parent_key"] = self.low[c] if key is None else key
            self.orphans[c], self.children[c], self.ends[c] = [node], int(first_seen), 0
        self.top[c] = depth

    def join(self, j: int) -> None:
        """Join conversation j's component with the one before it where they part."""
        a, b, depth = self.find(j - 1), self.find(j), self.links[j]
        self.lift(a, depth)
        self.lift(b, depth)
        for values in (self.count, self.ends, self.children, self.saved, self.leaves):
            values[a] += values[b]
        self.low[a] = min(self.low[a], self.low[b])
        more, less = sorted((self.orphans[a], self.orphans[b]), key=len, reverse=True)
        more.extend(less)
        self.orphans[a], self.orphans[b] = more, []
        self.root[b], self.last[a] = a, self.last[b]

    def grow(self) -> list[dict]:
        for j in sorted(range(1, len(self.ids)), key=lambda j: -self.links[j]):
            self.join(j)
        self.lift(0, -1)
        return self.nodes


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last path of this partition."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = batch.column(0)[0].as_py() if first is None else first
            last = batch.column(0)[-1].as_py()
    if first is not None:
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "first": [first], "last": [last]})


def _ends_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's pieces, which arrive in order, joined by commas; one piece at a time is in use."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for k, piece in zip(batch.column(0), batch.column(1)):
            if k.as_py() != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = k.as_py(), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.as_buffer())
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in done], pa.binary()), "sha": pa.array([s for _, s in done], pa.string())})
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "sha": [digest.hexdigest()]})


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of `conversations` (conv_id, turns as `conversation_turns` gives them).

    Returns conv_id (the smallest that begins so), depth (turns), parent_conv_id (that of the
    opening with one turn less), n_convs, n_children, n_leaves (openings below that nothing
    continues), saved_tokens (bytes of text saved if this opening and those below were stored
    once) and ends_sha256 (digest of the ids of conversations that end here, ascending).
    Conversations without turns belong to the root alone. No conversations give no rows.
    """
    use_checkpoints(conversations.sparkSession)
    keys = F.coalesce(F.col("turns")["key"], F.array().cast("array<string>"))
    paths = conversations.select("conv_id", F.unhex(F.array_join(keys, "")).alias("path"), F.col("turns")["n_bytes"].alias("sizes"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()

    # Two paths for each partition, however many conversations it holds.
    edges = sorted(ordered.select("path").mapInArrow(_edges, "part long, first binary, last binary").collect())
    before = {b["part"]: shared_turns(a["last"], b["first"]) for a, b in zip(edges, edges[1:])}
    after = {a["part"]: before[b["part"]] for a, b in zip(edges, edges[1:])}

    def forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        link, block = before.get(part, -1), None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, paths, sizes = (batch.column(i).to_pylist() for i in range(3))
            if block:
                beyond = shared_turns(block[1][-1], paths[0])
                yield grown(*block, link, beyond)
                link = beyond
            block = ids, paths, [s or [] for s in sizes]
        if block:
            yield grown(*block, link, after.get(part, -1))

    def grown(ids: list[int], paths: list[bytes], sizes: list[list[int]], link: int, beyond: int) -> pa.RecordBatch:
        links = [link, *(shared_turns(a, b) for a, b in zip(paths, paths[1:])), beyond]
        return pa.RecordBatch.from_pylist(_Forest(ids, paths, sizes, links).grow(), NODE_SCHEMA)

    nodes = ordered.mapInArrow(forests, NODES).checkpoint()
    pieces = nodes.where("ends is not null").select("key", "first_end", "ends")
    pieces = pieces.repartition("key").sortWithinPartitions("key", "first_end").select("key", "ends")
    digests = pieces.mapInArrow(_ends_digests, "key binary, sha string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("key is not null").groupBy("key", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"), *sums)
    merged = merged.join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("sha", F.lit(_sha256([])))).checkpoint()

    closed = nodes.where("key is null")
    below_open = closed.where("parent_key is not null").drop("parent_conv_id").select("parent_key", *[c for c in COLUMNS if c != "parent_conv_id"])
    below_open = below_open.unionByName(merged.select(below_open.columns))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return closed.where("parent_key is null").select(COLUMNS).unionByName(below_open.join(parents, "parent_key", "left").select(COLUMNS))
