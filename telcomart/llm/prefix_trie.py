"""What conversations have in common from their beginning.

Conversations are sequences of turns. Every distinct beginning is a node of a
trie; the nodes say how many conversations share a beginning and how many words
are stored again because of it, which is what a prompt cache would save.

Turns travel as hashes. Conversations are range-partitioned in the order of
their turns, so those that share a beginning lie side by side, also when one
beginning is shared by very many: these are spread over several tasks. A task
inserts them, a batch at a time, into a z-fast trie and writes out the nodes
of every batch. All values but one are sums or minima over batches, so
one aggregation joins the parts of nodes that batches share. For that, a batch
needs to know the conversations just before and after it: nodes on the path of
the one before were counted there already, and a node on the path of the one
after is no leaf yet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcomart.llm.dart_minhash import mix

_WORDS = r"[^\x20\x09-\x0D]+"
_TURNS = "array<struct<h1:bigint,h2:bigint,words:int>>"
_PARTS = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary())]
    + [(c, pa.int64()) for c in ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
)


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of
    two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class ZFastTrie:
    """A compacted trie over sequences given as lists of prefix digests.

    ``path[d]`` is the digest of the first d elements. Node x stands for the
    beginnings longer than ``low[x]`` and up to ``high[x]`` of ``paths[x]``. A
    hash table finds it by the digest at its handle, the fattest of these
    lengths, so the way down takes a binary search over the length.
    """

    def __init__(self, root: bytes):
        self.paths, self.low, self.high, self.parent = [[root]], [0], [0], [-1]
        self.by_handle: dict[bytes, int] = {}
        self.by_start: dict[bytes, int] = {}

    def deepest_whole(self, path: list[bytes]) -> int:
        """The deepest node that ``path`` runs through to its end."""
        node, low, high = 0, 0, len(path) - 1
        while low < high:
            at = fattest(low, high)
            found = self.by_handle.get(path[at])
            if found is None:
                high = at - 1
                continue
            end = self.high[found]
            if end >= len(path) or self.paths[found][end] != path[end]:
                return self.parent[found]  # the path leaves, or ends, inside this node
            node, low = found, end
        return node

    def _add(self, path: list[bytes], low: int, high: int, parent: int) -> int:
        node = len(self.paths)
        for values, value in zip((self.paths, self.low, self.high, self.parent), (path, low, high, parent)):
            values.append(value)
        self.by_handle[path[fattest(low, high)]] = node
        self.by_start[path[low + 1]] = node
        return node

    def insert(self, path: list[bytes]) -> int:
        """Add a path and return the node at whose end it ends."""
        above, length = self.deepest_whole(path), len(path) - 1
        low = self.high[above]
        if low == length:
            return above
        below = self.by_start.get(path[low + 1])
        if below is None:
            return self._add(path, low, length, above)
        other = self.paths[below]
        common, most = low + 1, min(length, self.high[below])
        while common < most:  # up to where do the two agree?
            middle = (common + most + 1) // 2
            common, most = (middle, most) if other[middle] == path[middle] else (common, middle - 1)
        # Part the node in two where the new path leaves it.
        del self.by_handle[other[fattest(low, self.high[below])]]
        fork = self._add(other, low, common, above)
        self.low[below], self.parent[below] = common, fork
        self.by_handle[other[fattest(common, self.high[below])]] = below
        self.by_start[other[common + 1]] = below
        return fork if common == length else self._add(path, common, length, fork)


def _paths(turns: pa.ListArray) -> tuple[list[list[bytes]], list[list[int]]]:
    """Per conversation, the digest of every beginning and its words."""
    counts = turns.value_lengths().to_numpy(zero_copy_only=False)
    flat = turns.flatten()
    begins = np.cumsum(counts) - counts
    place = (np.arange(len(flat)) - np.repeat(begins, counts)).astype(np.uint64)
    digests = np.zeros((len(flat) + 1, 2), np.uint64)
    for k, name in enumerate(("h1", "h2")):
        turn = flat.field(name).to_numpy().view(np.uint64)
        digests[1:, k] = np.bitwise_xor.accumulate(mix(turn ^ mix(place + np.uint64(k + 1))))
    words = np.concatenate([[0], np.cumsum(flat.field("words").to_numpy(), dtype=np.int64)])
    paths, totals = [], []
    for begin, n in zip(begins, counts):
        own = (digests[begin : begin + n + 1] ^ digests[begin]).tobytes()
        paths.append([own[i : i + 16] for i in range(0, len(own), 16)])
        totals.append((words[begin : begin + n + 1] - words[begin]).tolist())
    return paths, totals


def batch_nodes(turns: pa.ListArray, ids: list[int], before: set[bytes], after: set[bytes]) -> pa.RecordBatch:
    """The part that a batch of conversations has in every node it touches.

    ``before`` and ``after`` are the digests of the conversations next to the
    batch in the order of turns."""
    paths, totals = _paths(turns)
    trie = ZFastTrie(bytes(16))
    ends = [trie.insert(path) for path in paths]
    words_of = {id(path): total for path, total in zip(paths, totals)} | {id(trie.paths[0]): [0]}
    size = len(trie.paths)
    members, least, words = [0] * size, [None] * size, [0] * size
    for conv, end, total in zip(ids, ends, totals):
        members[end] += 1
        words[end] += total[-1]
        least[end] = conv if least[end] is None else min(conv, least[end])
    branches, children, leaves, fresh = [0] * size, [0] * size, [0] * size, [0] * size
    rows = []
    for x in sorted(range(size), key=trie.high.__getitem__, reverse=True):  # from the leaves up
        path = trie.paths[x]
        total = words_of[id(path)]
        if not branches[x] and path[trie.high[x]] not in after:
            leaves[x] = 1
        new_below, unseen = children[x], fresh[x]
        for d in range(trie.high[x], trie.low[x] - (x == 0), -1):
            new = path[d] not in before
            own = total[d] - total[d - 1] if d else 0
            unseen += own * new
            said = words[x] - members[x] * (total[d - 1] if d else 0)
            rows.append(
                (path[d], path[d - 1] if d else None, d, least[x], members[x], new_below, leaves[x], said - unseen)
            )
            new_below = int(new)
        up = trie.parent[x]
        if up >= 0:
            branches[up] += 1
            children[up] += new_below
            leaves[up] += leaves[x]
            fresh[up] += unseen
            members[up] += members[x]
            words[up] += words[x]
            least[up] = least[x] if least[up] is None else min(least[x], least[up])
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PARTS)], schema=_PARTS)


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` as hashes with
    word counts, 20 bytes each, in order of ``turn`` (null first), then role
    and text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = F.struct(
        F.col("turn"), role.alias("role"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"),
        F.regexp_count(text, F.lit(_WORDS)).alias("words"),
    )
    rows = turns.select("conv_id", hashed.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = F.sort_array(F.collect_list("turn"))
    bare = F.transform(ordered, lambda t: F.struct(t.h1.alias("h1"), t.h2.alias("h2"), t.words.alias("words")))
    return rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(bare.cast(_TURNS).alias("turns"))


def _node_parts(ranged: DataFrame) -> DataFrame:
    """Nodes of every batch; ``ranged`` is sorted within its partitions."""
    sides = ranged.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    sides = sides.orderBy("part").toArrow()  # a row for each partition

    def digests(column: str) -> list[set[bytes]]:
        return [set(p) for p in _paths(sides[column].combine_chunks())[0]] if len(sides) else []

    first, last = digests("first"), digests("last")
    place = {part: i for i, part in enumerate(sides["part"].to_pylist())}
    neighbours = {p: (last[i - 1] if i else set(), first[i + 1] if i + 1 < len(first) else set()) for p, i in place.items()}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, set()
        for batch in batches:
            if not len(batch):
                continue
            if held is None:
                before = neighbours[batch["part"][0].as_py()][0]
            else:
                after = set(_paths(batch["turns"][:1])[0][0])
                yield batch_nodes(held["turns"], held["conv_id"].to_pylist(), before, after)
                before = set(_paths(held["turns"][-1:])[0][0])
            held = batch
        if held is not None:
            after = neighbours[held["part"][0].as_py()][1]
            yield batch_nodes(held["turns"], held["conv_id"].to_pylist(), before, after)

    layout = "node binary, parent binary, " + ", ".join(f"{f.name} bigint" for f in list(_PARTS)[2:])
    return ranged.select("conv_id", "turns", "part").mapInArrow(nodes, layout)


def _ends(ranged: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids,
    ascending and parted by commas. Ids stream by in order, however many."""

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nodes = pa.array([p[-1] for p in _paths(batch["turns"])[0]], pa.binary())
                yield pa.RecordBatch.from_arrays([nodes, batch["conv_id"]], ["node", "conv_id"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            names, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
            done = []
            for name, conv in zip(names, ids):
                if name != node:
                    if node is not None:
                        done.append((node, running.hexdigest()))
                    node, running = name, hashlib.sha256(b"%d" % conv)
                else:
                    running.update(b",%d" % conv)
            yield rows(done)
        if node is not None:
            yield rows([(node, running.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        columns = [pa.array([r[0] for r in done], pa.binary()), pa.array([r[1] for r in done], pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["node", "ends_sha256"])

    ended = ranged.select("conv_id", "turns").mapInArrow(last, "node binary, conv_id bigint")
    return ended.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations``, with conv_id,
    adds conversations that may have no turns. Turns are in order of ``turn``
    (null first), then role and text; null roles and texts are empty; a turn
    that is there twice counts twice. Rows without a conv_id are left out, other columns
    are ignored. Without conversations there are no nodes.

    Per node: ``conv_id``, the smallest that begins so; ``depth`` in turns;
    ``parent_conv_id``, that of the node a turn shorter; numbers of conversations, of
    children and of childless nodes below; ``saved_tokens``, the words that
    sharing this beginning and those below saves; and ``ends_sha256`` of the
    ids of conversations that end here.
    """
    ranged = (
        turn_sequences(turns, conversations)
        .repartitionByRange("turns", "conv_id")
        .sortWithinPartitions("turns", "conv_id")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()  # bounds are sampled: read one outcome of them only
    )
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = (
        _node_parts(ranged)
        .groupBy("node")
        .agg(
            F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
            *[F.sum(c).alias(c) for c in sums],
        )
        .checkpoint()
    )
    # Nodes with very many children are few: at most one for each share.
    shares = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    many = F.col("n_children") > max(1000, nodes.count() // shares)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = F.broadcast(parents.where(many).select("parent", F.col("parent_conv_id").alias("large_id")))
    marked = nodes.join(large, "parent", "left")
    small = parents.where(~many).drop("n_children")
    # Children of large nodes know their parent already and match nothing.
    key = F.when(F.col("large_id").isNull(), F.col("parent"))
    found = marked.withColumn("small_parent", key).join(small.withColumnRenamed("parent", "small_parent"), "small_parent", "left")
    empty = hashlib.sha256(b"").hexdigest()
    return found.join(_ends(ranged), "node", "left").select(
        "conv_id", "depth", F.coalesce("large_id", "parent_conv_id").alias("parent_conv_id"), *sums,
        F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"),
    )
