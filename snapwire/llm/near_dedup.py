"""Near-duplicate documents by a chosen-path similarity join over minwise tokens.

Every document becomes the set of its word shingles.  Independent trees send each document
down the branch named by a minwise token of its set; two sets share the token with a
probability equal to their Jaccard similarity, so similar documents meet in small nodes of
some tree.  There the minwise tokens of all members are compared first, and the full sets of
those that can be similar after that, so that few texts move.  Nodes that stay large and
unconnected branch again on further minwise tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwire.llm.components import connected_components
from snapwire.llm.storage import materialize, read_table
from snapwire.llm.words import mix, shingles, slices, word_hashes

SLOTS = 48
TREES = 16
FIRST_TREES = 2
# members of a node that are compared exhaustively
NODE = 4000
# bytes of texts that are compared at once
TEXT_BYTES = 32_000_000
DEPTH = 10
DRAWS = 2
# two sets of similarity s share s * SLOTS tokens on average; this many deviations fewer still count
DEVIATIONS = 5
_seeds = mix(np.arange(1, SLOTS + 1, dtype=np.uint64))


def _minwise(tokens: np.ndarray) -> np.ndarray:
    """The smallest value of ``tokens`` under each of ``SLOTS`` random orders."""
    least = np.full(SLOTS, 2**64 - 1, np.uint64)
    for k in range(0, len(tokens), 50_000):
        part = tokens[k:k + 50_000]
        least = np.minimum(least, ((part[None, :] ^ _seeds[:, None]) * (_seeds[:, None] | np.uint64(1))).min(axis=1))
    return mix(least).astype(np.uint32).view(np.int32)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """One row per document: ``doc_id``, the set's size, its digest and minwise tokens, and the bytes of the text."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, first = word_hashes(part.column("text"))
                sizes, digests, tokens = [], [], []
                for a, b in zip(first[:-1], first[1:]):
                    own = shingles(hashes[a:b], words)
                    sizes.append(len(own))
                    digests.append(np.array([own.sum(), np.bitwise_xor.reduce(mix(own))]).tobytes() if len(own) else None)
                    tokens.append(_minwise(own) if len(own) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(tokens, pa.list_(pa.int32())), pc.cast(pc.fill_null(pc.binary_length(part.column("text")), 0), pa.int64())],
                    ["doc_id", "n_shingles", "digest", "tokens", "bytes"])

    return docs.select("doc_id", "text").mapInArrow(
        sets, "doc_id long, n_shingles long, digest binary, tokens array<int>, bytes long")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each group of a sorted table, by its first column."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if held and begin < end and held[-1].column(0)[0].as_py() != keys[begin]:
                yield pa.concat_batches(held) if len(held) > 1 else held[0]
                held = []
            if begin < end:
                held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.concat_batches(held) if len(held) > 1 else held[0]


def _connect(group: np.ndarray, one: int, others: np.ndarray) -> None:
    """Join the groups of ``others`` to that of ``one``, in place."""
    apart = np.unique(group[others])
    if (apart != group[one]).any():
        group[np.isin(group, apart)] = group[one]


def _clusters(tokens: np.ndarray, group: np.ndarray, least: float) -> np.ndarray:
    """For each member of a node the number of its cluster, or -1 where no other component comes near.

    Members are near if they share ``least`` minwise tokens; clusters are connected by that.
    """
    n = len(tokens)
    if n <= 64:
        same = (tokens[:, None] == tokens[None, :]).sum(axis=2)
    else:
        same = np.zeros((n, n), np.int8)
        for slot in tokens.T:
            same += slot[:, None] == slot[None, :]
    near = same >= least
    found = (near & (group[:, None] != group[None, :])).any(axis=1)
    cluster = np.arange(n)
    for k in np.flatnonzero(found):
        _connect(cluster, k, np.flatnonzero(near[k]))
    return np.where(found, cluster, -1)


def _parts(size: np.ndarray) -> list[np.ndarray]:
    """Deal a cluster's members to parts of bounded size so that every two of them meet in one."""
    blocks = np.cumsum(size) // (TEXT_BYTES // 2)
    at = [np.flatnonzero(blocks == k) for k in np.unique(blocks)]
    return [np.arange(len(size))] if len(at) <= 2 else [np.concatenate([a, b]) for k, a in enumerate(at) for b in at[k + 1:]]


def _candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """Clusters that may hold links, ``(cluster, id, component)``, by the minwise tokens of the members.

    ``nodes`` has ``key, id, component, tokens, bytes`` with a bounded number of rows for each key.  A
    cluster is named by its members, so that one found in many trees counts once.
    """
    share = percent / 100
    least = SLOTS * share - DEVIATIONS * (SLOTS * share * (1 - share)) ** 0.5

    def clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[np.ndarray, ...]] = []

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in zip(*out)],
                                              ["cluster", "id", "component"])

        for node in _runs(batches):
            ids, group, size = (node.column(name).to_numpy() for name in ("id", "component", "bytes"))
            if (group == group[0]).all():
                continue
            cluster = _clusters(node.column("tokens").flatten().to_numpy().reshape(len(ids), SLOTS), group, least)
            for k in np.unique(cluster[cluster >= 0]):
                members = np.flatnonzero(cluster == k)
                for part in _parts(size[members]):
                    own = members[part]
                    name = mix(ids[own].astype(np.uint64)).sum(keepdims=True).view(np.int64)
                    out.append((np.repeat(name, len(own)), ids[own], group[own]))
            if len(out) > 10_000:
                yield found()
                out.clear()
        if out:
            yield found()

    return nodes.repartition("key").sortWithinPartitions("key").mapInArrow(
        clusters, "cluster long, id long, component long").dropDuplicates(["cluster", "id"])


def _similar(sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets that similar pairs connect, by comparing them exhaustively.

    ``group`` has the component of each set.  All components that become one are linked to the
    smallest of them, so that merging the links takes few steps.
    """
    sizes = np.array([len(own) for own in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, before, group = sizes[order], group[order], group[order].copy()
    first = np.append(0, np.cumsum(sizes))
    shingle = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)[1]
    mine = np.zeros(int(shingle.max(initial=0)) + 1, bool)
    for k in range(1, len(order)):
        # smaller sets that are large enough
        low = int(np.searchsorted(100 * sizes[:k], percent * sizes[k]))
        if low == k or not sizes[k] or (group[low:k] == group[k]).all():
            continue
        own = shingle[first[k]:first[k + 1]]
        mine[own] = True
        same = np.add.reduceat(mine[shingle[first[low]:first[k]]], first[low:k] - first[low], dtype=np.int64)
        mine[own] = False
        similar = low + np.flatnonzero(100 * same >= percent * (sizes[low:k] + sizes[k] - same))
        _connect(group, k, similar)
    member = np.unique(before, return_index=True)[1]
    joined = group[member]
    # components ascend, so the first member of each joined group is in its smallest
    _, least, which = np.unique(joined, return_index=True, return_inverse=True)
    centre = member[least][which]
    return [(int(order[a]), int(order[b])) for a, b in zip(member, centre) if a != b]


def _compare(clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` within clusters, ``(cluster, id, component, text)``."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster in _runs(batches):
            ids = cluster.column("id").to_numpy()
            sets = []
            for part in slices(cluster):
                hashes, first = word_hashes(part.column("text"))
                sets += [shingles(hashes[a:b], words) for a, b in zip(first[:-1], first[1:])]
            found = _similar(sets, cluster.column("component").to_numpy(), percent)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(ids[list(end)], pa.int64()) for end in zip(*found)], ["a", "b"])

    return clusters.repartition("cluster").sortWithinPartitions("cluster").mapInArrow(links, "a long, b long")


def _deal(rows: DataFrame, depth: int) -> DataFrame:
    """Deal the members of each node to blocks of bounded size, ``(node, id, component, block)``.

    A small node is one block.  Members of the node's main component need no comparison among
    themselves: they are dealt out, and the others go to every block while they are few.  A node
    with many others gives each block its pivot instead, and is not finished by that; below
    ``DEPTH`` levels every two of its blocks meet.
    """
    count = f"cast(ceil(n / {NODE}) as int)"
    own = f"cast(pmod(xxhash64(id, node), {count}) as int)"
    return rows.select("node", "id", "component", F.explode(F.expr(f"""case
        when n <= {NODE} then array('0')
        when others <= {NODE} then if(component = main, array(string({own})), transform(sequence(0, {count} - 1), k -> string(k)))
        when {depth} > {DEPTH} then transform(sequence(0, {count} - 1), k -> concat(least(k, {own}), '-', greatest(k, {own})))
        when id = pivot then transform(sequence(0, {count} - 1), k -> string(k))
        else array(string({own})) end""")).alias("block"))


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Bring the components up to date with new links between documents."""
    ends = links
    for end in ("a", "b"):
        ends = ends.join(labels.select(F.col("id").alias(end), F.col("component").alias(f"{end}_c")), end, "left").withColumn(
            f"{end}_c", F.coalesce(f"{end}_c", end))
    merged = connected_components(materialize(ends.select(F.col("a_c").alias("a"), F.col("b_c").alias("b")), "merged"))
    moved = labels.join(merged.select(F.col("id").alias("component"), F.col("component").alias("to")), "component", "left").select(
        "id", F.coalesce("to", "component").alias("component"))
    return materialize(moved.unionByName(merged.join(labels, "id", "left_anti")), "labels")


def similar_links(docs: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Components of the similarity graph over distinct sets: rows ``(id, component)`` for linked ones.

    ``sets`` has ``id``, a document with this set, its minwise ``tokens`` and the ``bytes`` of its text.
    """
    # the first levels of a tree at once: similar sets share all their tokens in about half of the
    # trees, sets that share no more than a passage hardly ever do
    nodes = F.expr(f"transform(sequence(0, {TREES - 1}), k -> xxhash64(k, {', '.join(f'tokens[k + {at}]' for at in range(0, SLOTS, TREES))}))")
    rows = sets.select("id", F.posexplode(nodes).alias("tree", "node"))
    shared = materialize(rows.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").select("node"), "shared")
    rows = materialize(rows.join(shared, "node").withColumn("tried", F.lit(False)), "shared-rows")
    wanted = materialize(rows.select(F.col("id").alias("doc_id")).distinct(), "wanted")
    texts = materialize(docs.select("doc_id", "text").join(wanted, "doc_id").select(F.col("doc_id").alias("id"), "text"),
                        "texts")
    sets = materialize(sets.join(wanted.select(F.col("doc_id").alias("id")), "id"), "tokens")
    labels = docs.sparkSession.createDataFrame([], "id long, component long")
    rest, rows, depth = rows.where(f"tree >= {FIRST_TREES}").drop("tree"), rows.where(f"tree < {FIRST_TREES}").drop("tree"), 0
    while True:
        # a node whose members are all connected already has nothing left to find
        rows = rows.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        parts = rows.groupBy("node", "component").agg(
            F.count("*").alias("n"), F.min("id").alias("pivot"), F.bit_xor(F.xxhash64("id")).alias("name"))
        # small nodes with the same members, met in several trees, are one
        nodes = materialize(parts.groupBy("node").agg(
            F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("others"), F.max_by("component", "n").alias("main"),
            F.min("pivot").alias("pivot"), F.count("*").alias("parts"), F.bit_xor("name").alias("name")).where("parts > 1").withColumn(
            "name", F.when(F.col("n") > NODE, F.col("node")).otherwise(F.col("name"))).dropDuplicates(["n", "name"]).drop("parts", "name"), "nodes")
        large = None
        if not nodes.isEmpty():
            rows = materialize(rows.join(nodes, "node"), "open")
            wide = rows.where(f"n > {NODE} and others > {NODE}")
            blocks = _deal(rows.where(f"not tried or n <= {NODE} or others <= {NODE} or {depth} > {DEPTH}"), depth).join(
                sets, "id").select(F.xxhash64("node", "block").alias("key"), "id", "component", "tokens", "bytes")
            candidates = materialize(_candidates(blocks, percent), "candidates")
            links = materialize(_compare(candidates.join(texts, "id").select("cluster", "id", "component", "text"), words, percent), "links")
            if not links.isEmpty():
                labels = _merge(labels, links)
            if depth <= DEPTH:
                large = materialize(wide.where("not tried").select("node", "id", F.lit(True).alias("tried")).unionByName(
                    _branch(wide.where("tried"), sets)), "large")
                large = None if large.isEmpty() else large
        if rest is None and large is None:
            return labels
        rows = large
        if rest is not None:
            rows, rest = rest if rows is None else rest.unionByName(rows), None
        depth += 1


def _branch(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """The next level of wide nodes: each draws slots and parts its members by their token there, once for every draw.

    Two draws keep 96 % of the pairs of similarity 0.8 together at each level.
    """
    children = F.expr(f"transform(sequence(1, {DRAWS}), k -> xxhash64(node, k, tokens[int(pmod(xxhash64(node, k), {SLOTS}))]))")
    return rows.select("node", "id").join(sets.select("id", "tokens"), "id").select(
        F.explode(children).alias("node"), "id", F.lit(False).alias("tried"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Takes ``docs(doc_id long, text string, ...)`` and returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links,
    itself included) and ``kept`` (it is that document).

    Documents without text or words have an empty set and are linked with nothing; texts
    shorter than a shingle are one run.  Rows that repeat a doc_id count as one document.
    A row without a doc_id is linked with nothing, has a null component and is kept.
    """
    all_sets = materialize(shingle_sets(docs, words), "sets")
    # copies of one set share a row from here on, so that groups of exact copies cost nothing
    distinct = materialize(all_sets.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("tokens").alias("tokens"), F.first("bytes").alias("bytes")), "distinct")
    labels = similar_links(docs, distinct.drop("digest"), words, percent)
    classes = materialize(distinct.select("digest", "id").join(labels, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component")), "classes")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return all_sets.drop("tokens", "bytes").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table on runs of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=80)
