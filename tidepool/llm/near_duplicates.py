"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every document has several signatures, one for each tree: a fixed number of MinHash values in a
fixed order. A tree is the table of all documents sorted by that signature. Neighbours in this order
share the longest prefixes, so they are the most similar documents that the tree knows. Where few
documents share the first values a short common prefix makes a candidate pair; where many do, each
document is first paired with those next to it, which share longer prefixes, and with the region's
first document and its most central one. Where a region still holds several groups, the pairs across them are compared: all of them in a
small region; in a dense one those that share one of their rarest shingles, as any near duplicates must.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import shingles_of, text_chunks, words_of
from tidepool.operators.graph import component_stars
from tidepool.session import written
from tidepool.sources.tables import read_table

TREES = 12
DEPTH = 6
#: MinHash values that two documents must share at the start of a signature.
LEAST_DEPTH = 2
#: Comparisons for each document, on average, up to which a region is compared in full.
OPEN_PAIRS = 8
#: Bits of 64 in which two documents may differ to be compared. At a similarity of 0.8 a bit differs with
#: probability 0.1, so a pair above it is lost less than once in a million times; unrelated texts differ in about 32.
UNLIKE_BITS = 20
#: Neighbours before it in the order that a document is paired with.
REACH = 2


def _low_bits(least: np.ndarray) -> np.ndarray:
    """The last bits of the first 64 MinHash values of each row, as one integer."""
    bits = np.packbits((least[:, :64] & 1).astype(np.uint8), axis=1)
    return np.pad(bits, ((0, 0), (0, 8 - bits.shape[1]))).view(">i8").astype(np.int64).ravel()


def _sketches(shingle_words: int, trees: int, depth: int):
    factors = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, trees * depth, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                sets, ends = shingles_of(words_of(data, bounds), shingle_words)
                sizes = np.diff(ends)
                full = np.flatnonzero(sizes)
                least = np.zeros((len(full), trees * depth), dtype=">u4")
                if len(full):
                    for j, f in enumerate(factors):
                        least[:, j] = np.minimum.reduceat((sets * f) >> np.uint64(32), ends[full])
                ids = batch.column("doc").slice(row, len(sizes)).take(pa.array(full))
                prints = [hashlib.blake2b(sets[ends[i]:ends[i + 1]].tobytes(), digest_size=16).digest() for i in full]
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(sizes[full], pa.int64()), pa.array(prints, pa.binary()),
                    pa.array([x.tobytes() for x in least], pa.binary()), pa.array(_low_bits(least))],
                    names=["doc", "n_shingles", "print", "signatures", "bits"])

    return run


def _shingle_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch.column("text")):
                sets, ends = shingles_of(words_of(data, bounds), shingle_words)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sets.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc").slice(row, len(lists)), lists],
                                                 names=["doc", "shingles"])

    return run


def _neighbours(least_depth: int, reach: int, percent: int):
    """Pairs of near rows of a sorted part of the forest, and the part's first and last row."""
    names = ["a", "b", "tree", "region"]
    types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.zeros((0, least_depth + 1), dtype=">u4")
        rows, heads = np.zeros((0, 3), dtype=np.int64), np.zeros((0, 3), dtype=np.int64)   # doc, n_shingles, bits
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            region = np.frombuffer(b"".join(batch.column("region").to_pylist()), dtype=">u4").reshape(batch.num_rows, least_depth)
            tree, *values = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("tree", "doc", "n_shingles", "bits"))
            keys, rows = np.concatenate([keys, np.column_stack([tree.astype(">u4"), region])]), np.concatenate([rows, np.column_stack(values)])
            old = len(heads)
            same = np.zeros(len(keys), dtype=bool)
            same[1:] = (keys[1:] == keys[:-1]).all(axis=1)
            start = np.maximum.accumulate(np.where(same, 0, np.arange(len(keys))))
            # the first document of the region stands for it, also if it came in an earlier batch
            heads = np.where(((start == 0) & (old > 0))[:, None], heads[:1] if old else rows[:1], rows[start])
            new = np.arange(old, len(keys))
            pairs = [(rows[new], heads[new])]
            for lag in range(1, reach + 1):
                i = new[start[new] <= new - lag]
                pairs.append((rows[i], rows[i - lag]))
            x, y = (np.concatenate(side) for side in zip(*pairs))
            alike = ((x[:, 0] != y[:, 0]) & (100 * np.minimum(x[:, 1], y[:, 1]) >= percent * np.maximum(x[:, 1], y[:, 1]))
                     & (np.bitwise_count((x[:, 2] ^ y[:, 2]).view(np.uint64)) <= UNLIKE_BITS))
            a, b = np.minimum(x[alike, 0], y[alike, 0]), np.maximum(x[alike, 0], y[alike, 0])
            none = [None] * len(a)
            edge = [] if last else [(int(rows[0, 0]), None, int(keys[0, 0]), keys[0, 1:].tobytes())]
            yield pa.RecordBatch.from_arrays([pa.array([*c, *e], t) for c, e, t in zip((a, b, none, none), zip(*edge) if edge else [()] * 4, types)], names=names)
            last = (int(heads[-1, 0]), None, int(keys[-1, 0]), keys[-1, 1:].tobytes())
            # rows of an earlier region are not needed again
            keep = min(reach, len(keys) - start[-1])
            keys, rows, heads = keys[-keep:], rows[-keep:], heads[-keep:]
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, types)], names=names)

    return run


def tree_rows(sketches: DataFrame, trees: int, depth: int) -> DataFrame:
    """One row per document and tree with its signature there (``label``)."""
    width = 4 * depth
    rows = sketches.select("doc", "n_shingles", "bits", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "signatures")
    return rows.select("doc", "n_shingles", "bits", "tree", F.expr(f"substring(signatures, tree * {width} + 1, {width})").alias("label"))


def candidate_pairs(sketches: DataFrame, percent: int, trees: int, depth: int, least_depth: int = LEAST_DEPTH,
                    reach: int = REACH) -> DataFrame:
    """Distinct pairs ``a < b`` of documents that are neighbours in one of the trees."""
    rows = tree_rows(sketches, trees, depth)
    order = ["tree", "label", "doc"]
    found = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
             .select("doc", "n_shingles", "bits", "tree", F.substring("label", 1, 4 * least_depth).alias("region"))
             .mapInArrow(_neighbours(least_depth, reach, percent), "a long, b long, tree int, region binary"))
    found = written(found, "neighbours")
    # A region can reach over several parts of the order: its heads there are paired with each other.
    edges = found.where("b is null").groupBy("tree", "region").agg(F.array_sort(F.collect_set("a")).alias("x"))
    across = edges.where("size(x) > 1").select(F.explode(F.slice("x", 2, F.size("x"))).alias("b"), F.col("x")[0].alias("a"))
    return found.where("b is not null").select("a", "b").unionByName(across.select("a", "b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    # the same join at every size, so that what is moved grows with the pairs
    both = (pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x")).hint("merge"), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y")).hint("merge"), "b"))
    common = F.size(F.array_intersect("x", "y")).cast("long")
    sizes = both.select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("total"))
    return sizes.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def _region_members(classes: DataFrame, trees: int, depth: int, least_depth: int) -> DataFrame:
    """The tree rows of all documents that share their region there with another one."""
    rows = tree_rows(classes, trees, depth).withColumn("region", F.substring("label", 1, 4 * least_depth))
    shared = rows.groupBy("tree", "region").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(shared, ["tree", "region"], "left_semi").drop("region")


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the smallest id (``component``) of the group that the links put them in."""
    stars = component_stars(links).withColumnRenamed("u", "doc")
    return members.drop("component").join(stars, "doc", "left").withColumn("component", F.coalesce("root", "doc")).drop("root")


def _open_regions(members: DataFrame, key: list[str]) -> DataFrame:
    """Regions that hold several groups: their members, main group and pairs across groups."""
    parts = members.groupBy(*key, "component").agg(F.count(F.lit(1)).alias("n"))
    whole = parts.groupBy(*key).agg(F.sum("n").alias("members"), F.max(F.struct("n", "component"))["component"].alias("main"),
                                    ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("open"))
    return whole.where("open > 0")


def _alike(a: str, b: str, percent: int) -> Column:
    """False where two rows' set sizes or sketch bits rule out that they are near duplicates."""
    small, large = (f(f"{a}.n_shingles", f"{b}.n_shingles") for f in (F.least, F.greatest))
    return (100 * small >= percent * large) & (F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits"))) <= UNLIKE_BITS)


def _hub_pairs(members: DataFrame, percent: int, least_depth: int) -> DataFrame:
    """In regions with several groups: the most central document with each one of another group.

    The text that others were copied from shares its prefixes with most of them, over all trees.
    """
    key = ["tree", "region"]
    m = members.withColumn("region", F.substring("label", 1, 4 * least_depth))
    open_ones = _open_regions(m, key).select(*key)
    m = m.join(open_ones, key, "left_semi").withColumn("longer", F.substring("label", 1, 4 * least_depth + 4))
    crowd = m.groupBy("tree", "longer").agg(F.count(F.lit(1)).alias("n"))
    central = m.join(crowd, ["tree", "longer"]).groupBy("doc").agg(F.sum("n").alias("central"))
    best = F.max(F.struct("central", (-F.col("doc")).alias("place"), "doc", "component", "n_shingles", "bits"))
    hubs = m.join(central, "doc").groupBy(*key).agg(best.alias("hub"))
    found = m.withColumn("own", F.struct("n_shingles", "bits")).join(hubs, key).where((F.col("hub.component") != F.col("component")) & _alike("hub", "own", percent))
    return found.select(F.least("hub.doc", "doc").alias("a"), F.greatest("hub.doc", "doc").alias("b")).distinct()


def _remaining_pairs(members: DataFrame, sets: DataFrame, percent: int, least_depth: int) -> DataFrame:
    """Pairs across groups that could be near duplicates, in all regions that hold several groups."""
    key = ["tree", "region"]
    m = members.withColumn("region", F.substring("label", 1, 4 * least_depth))
    m = written(m.join(_open_regions(m, key), key).select(
        *key, "main", (F.col("open") > OPEN_PAIRS * F.col("members")).alias("dense"), F.struct("doc", "component", "n_shingles", "bits").alias("x")), "open")
    few = m.where("not dense")
    found = few.where("x.component != main").join(few.select(*key, F.col("x").alias("y")), key)
    apart = (F.col("x.component") != F.col("y.component")) & ((F.col("y.component") == F.col("main")) | (F.col("x.doc") < F.col("y.doc")))
    found = found.where(apart & _alike("x", "y", percent)).select("x", "y")
    found = found.unionByName(_sharing_rare_shingles(m.where("dense"), sets, percent))
    return found.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()


def _sharing_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``x, y`` across groups of dense regions that share one of their rarest shingles.

    Order the shingles of all sets by rarity. Two sets of ``n`` and ``m`` shingles that overlap enough
    have at least ``percent * (n + m) / (100 + percent)`` in common, so the first common one stands
    early enough in both to leave room for the rest. Edits make shingles that few others have: a copy
    with too many of them fills this part of its order and meets nobody.
    """
    docs = members.groupBy("x").agg(F.max(F.col("x.component") != F.col("main")).alias("outside"))
    each = docs.select("x.doc").join(sets, "doc").select("doc", F.explode("shingles").alias("shingle"))
    times = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    one = F.struct(F.coalesce("times", F.lit(1)).alias("times"), "shingle")
    ranked = each.join(times, "shingle", "left").groupBy("doc").agg(F.sort_array(F.collect_list(one)).alias("all"))
    spare = F.floor(F.size("all") * (100 - percent) / 100).cast("int") + 1
    rare = ranked.select("doc", F.posexplode(F.slice("all", F.lit(1), spare)).alias("before", "one")).where("one.times > 1")
    rare = written(rare.join(docs, F.col("doc") == F.col("x.doc")).select("x", "outside", "before", F.col("one.shingle").alias("shingle")), "rare")
    other = rare.select(F.col("x").alias("y"), F.col("before").alias("y_before"), "shingle")
    needed = percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    room = (100 + percent) * F.least(F.col("x.n_shingles") - F.col("before"), F.col("y.n_shingles") - F.col("y_before"))
    found = rare.where("outside").join(other, "shingle").where((F.col("x.component") != F.col("y.component")) & (needed <= room) & _alike("x", "y", percent))
    return found.select("x", "y")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, trees: int = TREES, depth: int = DEPTH) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` % of their union.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row of ``docs``: the size of its
    set, the smallest id in its group, and whether that is its own id. Null texts and those without words
    have no shingles and are linked with nothing. Rows with the same id count as one document and get the
    same values; if their texts differ, it is in the group of each of them that has the smallest id. An
    empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    sketches = written(texts.mapInArrow(_sketches(shingle_words, trees, depth),
                                        "doc long, n_shingles long, print binary, signatures binary, bits long"), "sketches")
    classes = written(sketches.groupBy("print").agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"),
                                                    F.first("bits").alias("bits"), F.first("signatures").alias("signatures")), "classes")
    pairs = written(candidate_pairs(classes, percent, trees, depth), "pairs")
    # also those without a candidate pair so far: a near duplicate can stand further away in the order
    members = written(_region_members(classes, trees, depth, LEAST_DEPTH), "members")
    ids = members.select("doc").distinct()
    sets = written(texts.join(ids.hint("merge"), "doc", "left_semi").mapInArrow(_shingle_sets(shingle_words), "doc long, shingles array<long>"), "sets")
    links = written(_confirmed(pairs, sets, percent), "links")
    members = written(_grouped(members, links), "members")
    hubs = written(_hub_pairs(members, percent, LEAST_DEPTH), "pairs")
    links = links.unionByName(written(_confirmed(hubs, sets, percent), "links"))
    members = written(_grouped(members, links), "members")
    rest = written(_remaining_pairs(members, sets, percent, LEAST_DEPTH).join(pairs, ["a", "b"], "left_anti"), "pairs")
    links = links.unionByName(written(_confirmed(rest, sets, percent), "links"))
    groups = _grouped(classes.select("print", "doc"), links).select("print", F.col("component").alias("component_id"))
    known = (sketches.join(groups, "print").groupBy(F.col("doc").alias("_doc"))
             .agg(F.max("n_shingles").alias("n_shingles"), F.min("component_id").alias("component_id")))
    out = texts.select("doc").join(known, F.col("doc") == F.col("_doc"), "left")
    component = F.coalesce("component_id", "doc")
    return out.select(F.col("doc").alias("doc_id"), F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
                      component.alias("component_id"), (component == F.col("doc")).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by sets of four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=4)
