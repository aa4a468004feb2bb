"""Near duplicates: an exact Jaccard join on five-word shingles.

Each document's distinct shingles are hashed into groups, and the counts per
group are a point.  Two sets share at most the sum of the smaller counts, so a
tree of bounding boxes over the points finds the pairs that may be similar
enough; only those are compared shingle by shingle.

Similar sets share one of their rarest shingles, which decides who meets whom.
Documents that share one with many others form clusters; each gets trees, and
once two documents are connected they are not compared again, so thousands of
copies never meet in pairs.  Where few documents share a shingle, pairs must
share enough of them before their texts are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.selection import few_or_joined
from feedlens.llm.words import NON_SPACE, Words, mix, slices
from feedlens.session import short_batches, work_path
from feedlens.sources.tables import read_table

SHINGLE = 5
#: Similar: 100 * shared >= PERCENT * united.
PERCENT = 75
_WEIGHTS = np.random.default_rng(77).integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
#: Shingle frequencies are counted in 2^22 groups, in blocks of 2^16.
_FREQUENCY_BITS, _BLOCK_BITS = 22, 16
#: More documents with the same rare shingle than this form a cluster.
FEW = 64
#: Documents in one part of a cluster (a tree holds two parts), and in a node.
PART_ROWS, NODE_ROWS = 2_000, 32
#: Bytes of text hashed at once; hashing takes some forty times as many.
TEXT_BYTES = 1 << 18


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; one for all words of a
    text with fewer than five, none without words."""
    words = Words(texts, NON_SPACE)
    sums = np.zeros(max(0, len(words.hashes) - SHINGLE + 1), np.uint64)
    for k, weight in enumerate(_WEIGHTS):
        sums += words.hashes[k:k + len(sums)] * weight
    sums = mix(sums)
    out = []
    for a, b in zip(words.bounds, words.bounds[1:]):
        few = words.hashes[a:b]
        if b - a >= SHINGLE:
            out.append(np.unique(sums[a:b - SHINGLE + 1]))
        else:
            out.append(mix((few * _WEIGHTS[:len(few)]).sum(keepdims=True) + np.uint64(len(few)))
                       if len(few) else few)
    return out


def point(shingles: np.ndarray, groups: int) -> np.ndarray:
    """How many shingles fall into each group (a power of two)."""
    low = (shingles & np.uint64(groups - 1)).astype(np.int64)
    return np.minimum(np.bincount(low, minlength=groups), 65535).astype(np.uint16)


def may_link(shared, size_a, size_b):
    """Whether sets of these sizes are similar when they share ``shared``."""
    return 100 * shared >= PERCENT * (size_a + size_b - shared)


class PointTree:
    """Boxes over points: each node keeps the largest count per group and the
    smallest set size of its members."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]
        while len(points) > NODE_ROWS:
            starts = np.arange(0, len(points), NODE_ROWS)
            points, sizes = np.maximum.reduceat(points, starts), np.minimum.reduceat(sizes, starts)
            self.levels.append((points, sizes))

    def partners(self, p: np.ndarray, size: int) -> np.ndarray:
        """Members that may be similar to the given point, the closest first."""
        rows = np.arange(len(self.levels[-1][0]))
        for depth, (points, sizes) in enumerate(reversed(self.levels), 1):
            shared = np.minimum(points[rows], p).sum(1, dtype=np.int64)
            fits = may_link(shared, size, np.maximum(sizes[rows], shared))
            rows, shared = rows[fits], shared[fits]
            if depth < len(self.levels):
                rows = (rows[:, None] * NODE_ROWS + np.arange(NODE_ROWS)).ravel()
                rows = rows[rows < len(self.levels[-1 - depth][0])]
        return rows[np.argsort(-shared, kind="stable")]


def tree_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all that are connected."""
    order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    sets = [sets[k] for k in order]
    sizes = np.array([len(s) for s in sets])
    groups = 1 << min(12, int(sizes.max()).bit_length())
    tree = PointTree(np.array([point(s, groups) for s in sets]), sizes)
    component, found = np.arange(len(sets)), []
    for k, own in enumerate(sets):
        partners = tree.partners(tree.levels[0][0][k], len(own))
        partners = partners[component[partners] != component[k]]
        while len(partners):
            other, partners = int(partners[0]), partners[1:]
            if may_link(len(np.intersect1d(own, sets[other], True)), len(own), len(sets[other])):
                found.append((order[k], order[other]))
                component[component == component[other]] = component[k]
                partners = partners[component[partners] != component[k]]
    return found


def _frequencies(docs: DataFrame) -> np.ndarray:
    """Order of magnitude of each group's shingle count over all documents: a
    table of four megabytes, summed in two steps so that no task gets the
    counts of all others.  It only ranks shingles, so a task counts to 255,
    in one byte a group."""
    def count(batches):
        total = np.zeros(1 << _FREQUENCY_BITS, np.uint8)
        for batch in batches:
            for _, texts in slices(batch.column(0), TEXT_BYTES):
                high = np.concatenate(shingle_sets(texts)) >> np.uint64(64 - _FREQUENCY_BITS)
                groups, n = np.unique(high, return_counts=True)
                total[groups] = np.minimum(total[groups] + n, 255)
        blocks = total.reshape(-1, 1 << _BLOCK_BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(blocks)), pa.int32()), pa.array([b.tobytes() for b in blocks])],
            names=["block", "counts"])

    def adding(kind: type):
        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(c.as_py(), kind).astype(np.uint64) for c in table["counts"])
            clipped = np.minimum(total, 2**32 - 1).astype(np.uint32)
            return pa.table({"block": table["block"][:1], "counts": pa.array([clipped.tobytes()])})
        return add

    blocks = docs.select(docs["text"]).mapInArrow(count, "block int, counts binary")
    blocks = blocks.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(256)))
    for keys, kind in ((["block", "part"], np.uint8), (["block"], np.uint32)):
        blocks = blocks.groupBy(*keys).applyInArrow(
            adding(kind), "block int, counts binary").withColumn("part", F.pmod(F.spark_partition_id(), F.lit(256)))
    counts = b"".join(r["counts"] for r in sorted(blocks.collect(), key=lambda r: r["block"]))
    return (4 * np.log2(np.frombuffer(counts, np.uint32) + 1.0)).astype(np.uint8)


def _profiles(docs: DataFrame) -> DataFrame:
    """doc_id, set size, and a code of the whole set."""
    def profile(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for begin, texts in slices(batch.column(1), TEXT_BYTES):
                sets = shingle_sets(texts)
                codes = [int(mix(s + np.uint64(9)).sum(dtype=np.uint64)) - 2**63 if len(s) else 0 for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[begin:begin + len(sets)], pa.int64()), pa.array(map(len, sets), pa.int64()),
                     pa.array(codes, pa.int64())], names=["doc_id", "size", "code"])
    return docs.mapInArrow(profile, "doc_id long, size long, code long")


def _rare_shingles(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """Each document's rarest shingles, so many that two similar sets share at
    least one of theirs: all but the ``PERCENT`` that they must share."""
    table = docs.sparkSession.sparkContext.broadcast(frequencies)

    def rarest(shingles: np.ndarray) -> np.ndarray:
        keep = len(shingles) - -(-PERCENT * len(shingles) // 100) + 1
        if keep >= len(shingles):
            return shingles
        order = table.value[shingles >> np.uint64(64 - _FREQUENCY_BITS)].astype(np.uint64)
        # Rarity first, then the hash: the same order in every document.
        return shingles[np.lexsort((shingles, order))[:keep]]

    def emit(batches):
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for begin, texts in slices(batch.column(1), TEXT_BYTES):
                sets = shingle_sets(texts)
                kept = [rarest(s) for s in sets]
                times = list(map(len, kept))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(kept).view(np.int64)),
                     pa.array(np.repeat(np.array(ids[begin:begin + len(kept)], np.int64), times)),
                     pa.array(np.repeat(list(map(len, sets)), times), pa.int32())],
                    names=["shingle", "doc_id", "size"])
    return docs.mapInArrow(emit, "shingle long, doc_id long, size int")


def _groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Cut sorted batches where the first ``n_keys`` columns change."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for k in range(n_keys):
            key = batch.column(k).to_numpy(zero_copy_only=False)
            changed[1:] |= key[1:] != key[:-1]
            changed[0] |= bool(held) and held[-1].column(k)[-1].as_py() != key[0]
        begin = 0
        for cut in np.flatnonzero(changed).tolist():
            if cut > begin:
                held.append(batch.slice(begin, cut - begin))
            yield pa.Table.from_batches(held)
            held, begin = [], cut
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)


_PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=_PAIR)


def _compared(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar, by comparing their shingles.

    Texts travel to the pair's first document, which is dealt to several tasks
    when it has many partners.  Only documents in some pair travel.
    """
    busy = pairs.groupBy("a").count().select("a", F.ceil(F.col("count") / 500).cast("int").alias("parts"))
    dealt = pairs.join(busy, "a").withColumn("part", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int"))
    wanted = dealt.select("a", "part", F.col("b").alias("doc_id")).union(
        busy.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                    F.col("a").alias("doc_id")))
    ids = few_or_joined(wanted.select("doc_id").distinct())
    texts = (docs.join(ids, "doc_id", "left_semi").join(wanted, "doc_id")
             .select("a", "part", (F.col("doc_id") != F.col("a")).alias("partner"), "doc_id", "text")
             .repartition("a", "part").sortWithinPartitions("a", "part", "partner"))

    def compare(batches):
        centre, key = [], None
        for batch in batches:
            owners, parts, partner, ids_, texts_ = [c.to_pylist() for c in batch.columns]
            found = []
            for begin, run in slices(texts_, TEXT_BYTES):
                for k, own in enumerate(shingle_sets(run), begin):
                    if (owners[k], parts[k]) != key:
                        centre, key = [], (owners[k], parts[k])
                    if not partner[k]:
                        centre.append(own)
                    elif any(may_link(len(np.intersect1d(own, c, True)), len(own), len(c)) for c in centre):
                        found.append((owners[k], ids_[k]))
            yield _pairs(found)

    return texts.mapInArrow(compare, "a long, b long")


def _pairs_sharing_enough(members: DataFrame) -> DataFrame:
    """Pairs (a, b) that share as many rare shingles as similar sets must.

    Of the shingles that a set of size n must share at least, only so many can
    be missing among the rarest of the other.
    """
    lists = members.groupBy("shingle").agg(F.sort_array(F.collect_set(F.struct("doc_id", "size"))).alias("docs"))
    pairs = (lists.select("docs", F.posexplode("docs").alias("at", "a"))
             .select("a", F.explode(F.slice("docs", F.col("at") + 2, F.lit(FEW))).alias("b"))
             .where(f"100 * least(a.size, b.size) >= {PERCENT} * greatest(a.size, b.size) and a.doc_id != b.doc_id"))
    must_share = F.ceil(PERCENT * (F.col("a.size") + F.col("b.size")) / (100 + PERCENT) - F.lit(1e-9))
    needed = must_share - F.ceil(PERCENT * F.greatest("a.size", "b.size") / 100 - F.lit(1e-9)) + 1
    return (pairs.groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), needed.alias("needed"))
            .count().where("count >= needed").select("a", "b"))


def _cluster_links(members: DataFrame, profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that connect the similar documents of each cluster."""
    clusters = connected_components(members.select(F.col("first").alias("a"), F.col("doc_id").alias("b")))
    placed = clusters.join(profiles, clusters["node"] == profiles["doc_id"]).select(
        F.col("component").alias("cluster"), "doc_id", "size", "code")
    same = placed.groupBy("cluster", "size", "code").agg(F.min("doc_id").alias("a"))
    equal = placed.join(same, ["cluster", "size", "code"]).where("a != doc_id").select("a", F.col("doc_id").alias("b"))
    parts = same.groupBy("cluster").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    blocks = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                         lambda q: F.struct(F.least(q, "part").alias("i"), F.greatest(q, "part").alias("j")))
    dealt = (same.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("a"), F.col("parts")).cast("int"))
             .select("cluster", F.col("a").alias("doc_id"), F.explode(blocks).alias("block"))
             .select("cluster", "block.i", "block.j", "doc_id"))
    rows = (docs.join(few_or_joined(same.select(F.col("a").alias("doc_id")).distinct()), "doc_id", "left_semi")
            .join(dealt, "doc_id").select("cluster", "i", "j", "doc_id", "text")
            .repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j"))

    def link(batches):
        for group in _groups(batches, 3):
            ids, sets = group.column(3).to_pylist(), []
            for _, texts in slices(group.column(4), TEXT_BYTES):
                sets += shingle_sets(texts)
            yield _pairs([(ids[a], ids[b]) for a, b in tree_links(sets)])

    return equal.union(rows.mapInArrow(link, "a long, b long"))


def link_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id,
    text): the smallest doc_id that links lead to, its own without any.

    Null and blank texts have no shingles and link with nothing.  Rows with the
    same doc_id are one document; rows without one are linked with nothing and
    have no component.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "near_duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(docs["doc_id"].cast("long"), docs["text"])
    known = docs.where("doc_id is not null")
    with short_batches(spark):
        profiles = stored(_profiles(docs), "profiles")
        rare = _rare_shingles(known, _frequencies(known))
        shared = stored(rare.groupBy("shingle").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                        .where("n > 1"), "shared")
        members = stored(rare.join(shared, "shingle"), "members")
        clusters = stored(_cluster_links(members.where(F.col("n") > FEW), profiles, known), "clusters")
        pairs = stored(_pairs_sharing_enough(members.where(F.col("n") <= FEW)), "pairs")
        components = connected_components(clusters.union(_compared(pairs, known)))
    return profiles.join(components, profiles["doc_id"] == components["node"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return link_documents(read_table(spark, root, "documents"))
