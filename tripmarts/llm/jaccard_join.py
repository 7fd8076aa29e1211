"""Exact Jaccard join of documents on their word n-grams.

Two sets as alike as asked for must share rare elements: with a common order,
rarest first, they share at least ``l`` elements among the first
``size - needed overlap + l`` of each. Every document picks its own ``l``: a
longer prefix costs more entries but demands more shared ones, so fewer false
candidates are left to verify. Two documents are candidates if they share as
many prefix elements as the smaller of their two ``l`` asks for.

The order and the costs come from a count sketch of fixed size. Documents with
equal sets are one class and are joined once.

An element that many classes have in their prefix marks a group of near copies.
Comparing all its members would take the square of its size. Instead one member
serves as the hub, and each other one is described by how it differs from it.
Members linked to the hub are in one component at once. A member that isn't
linked to the hub can only be linked to another if it shares about half of that
one's differences, so the rarer half of these is enough to find it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmarts.llm.components import connected_components
from tripmarts.llm.hashing import mix, shingle_sets
from tripmarts.llm.text import stored, without_ids
from tripmarts.llm.workers import lean, small_batches
from tripmarts.sources.storage import bounded_broadcast

#: Counters of the sketch as a power of two. With too few, chance hides which elements are frequent.
SKETCH_BITS = 22
SKETCH_PARTS = 64
#: Tasks' counts are added up within so many blocks of tasks first.
SKETCH_BLOCKS = 1024
#: Longest extension of a prefix, and what verifying a candidate costs in prefix entries.
MAX_SHARED = 8
VERIFY_COST = 20.0
#: Classes that may have an element in their prefix and still be compared pair by pair.
PAIRWISE_LIMIT = 48
#: So many members with a common difference from their hub are still compared pair by pair.
FAMILY_LIMIT = 128
#: Members unlike their hub get hubs of their own so many times; what is still together then is compared pair by pair.
HUB_DEPTH = 4


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _packed(counts: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(counts.astype(np.int64).tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.int64)


def _summaries(docs: DataFrame, width: int) -> DataFrame:
    """Per document its set's size and two digests; per task the counts of its elements by hash (doc_id null)."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "a", "b", "part", "block", "counts"]
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch["text"], width))
            for some in sets:
                np.add.at(counts, some >> np.uint64(64 - SKETCH_BITS), 1)
            digests = np.array([(s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)) for s in sets], np.uint64).reshape(-1, 2)
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int32()), _long(digests[:, 0].copy()),
                 _long(digests[:, 1].copy()), none.cast(pa.int32()), none.cast(pa.int32()), none.cast(pa.binary())], names)
        parts = [_packed(part) for part in np.split(counts, SKETCH_PARTS)]
        nulls = pa.nulls(SKETCH_PARTS)
        block = TaskContext.get().partitionId() % SKETCH_BLOCKS
        yield pa.RecordBatch.from_arrays(
            [nulls.cast(pa.int64()), nulls.cast(pa.int32()), nulls.cast(pa.int64()), nulls.cast(pa.int64()),
             pa.array(range(SKETCH_PARTS), pa.int32()), pa.array([block] * SKETCH_PARTS, pa.int32()), pa.array(parts, pa.binary())],
            names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(lean(summarise), "doc_id long, n int, a long, b long, part int, block int, counts binary")


def _sketch(summaries: DataFrame) -> np.ndarray:
    """Counts of all elements by hash, added up part by part; its size is fixed."""

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = np.zeros((1 << SKETCH_BITS) // SKETCH_PARTS, np.int64)
        for packed in rows["counts"]:
            total += _unpacked(packed.as_py())
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([_packed(total)], pa.binary())})

    blocks = summaries.filter("part is not null").select("part", "block", "counts")
    for keys in (["part", "block"], ["part"]):
        blocks = blocks.groupBy(*keys).applyInArrow(add, "part int, counts binary")
    counts = np.zeros((SKETCH_PARTS, (1 << SKETCH_BITS) // SKETCH_PARTS), np.int32)
    for row in blocks.collect():
        counts[row["part"]] = np.minimum(_unpacked(bytes(row["counts"])), np.iinfo(np.int32).max)
    return counts.reshape(-1)


def _prefix(elements: np.ndarray, counts: np.ndarray, floor: float, percent: int) -> tuple[np.ndarray, int]:
    """The elements to look for partners with, and how many of them a partner must share."""
    own = counts[elements >> np.uint64(64 - SKETCH_BITS)]
    order = np.lexsort((elements, own))
    overlap = -(-percent * len(elements) // 100)
    first = len(elements) - overlap + 1
    most = min(MAX_SHARED, overlap)
    entries = np.cumsum(np.maximum(own[order[: first + most - 1]] - floor, 0) + 1)[first - 1 :]
    shared = np.arange(1, most + 1)
    # Of the entries met, at most one in ``shared`` can be a document that has so many in common.
    best = int((entries * (1 + VERIFY_COST / shared)).argmin())
    return elements[order[: first + best]], best + 1


def _prefixes(docs: DataFrame, counts: np.ndarray, width: int, percent: int) -> DataFrame:
    """token, doc_id, a (set digest), n (set size) and need for every prefix element; one of equal sets per batch."""
    floor = float(np.median(counts))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in small_batches(batches):
            tokens, owners = [np.empty(0, np.uint64)], []
            for doc_id, some in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"], width)):
                digest = int(some.sum(dtype=np.uint64))
                if len(some) and digest not in seen:
                    seen.add(digest)
                    picked, need = _prefix(some, counts, floor, percent)
                    tokens.append(picked)
                    owners.append((doc_id, digest, len(some), need, len(picked)))
            columns = np.array(owners, dtype=object).reshape(-1, 5).T
            repeats = columns[4].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [_long(np.concatenate(tokens)), pa.array(np.repeat(columns[0].astype(np.int64), repeats)),
                 _long(np.repeat(columns[1].astype(np.uint64), repeats)),
                 pa.array(np.repeat(columns[2].astype(np.int32), repeats)), pa.array(np.repeat(columns[3].astype(np.int32), repeats))],
                ["token", "doc_id", "a", "n", "need"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(lean(pick), "token long, doc_id long, a long, n int, need int")


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """doc and elements (its set) of the ``wanted(doc)`` documents."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"], width)]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(sets, pa.list_(pa.int64()))], ["doc", "elements"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").join(bounded_broadcast(wanted), "doc", "left_semi")
    schema = T.StructType([T.StructField("doc", T.LongType()), T.StructField("elements", T.ArrayType(T.LongType()))])
    return texts.mapInArrow(lean(build), schema)


def _alike(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n + m - shared)


def _candidates(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs u, v of classes that share enough prefix elements, and how many."""
    left, right = entries.alias("l"), entries.alias("r")
    return (
        left.join(right, (F.col("l.token") == F.col("r.token")) & (F.col("l.doc") < F.col("r.doc")))
        .filter(100 * F.least("l.n", "r.n") >= percent * F.greatest("l.n", "r.n"))
        .groupBy(F.col("l.doc").alias("u"), F.col("r.doc").alias("v"))
        .agg(F.count("*").alias("shared"), F.min(F.least("l.need", "r.need")).alias("need"))
        .filter("shared >= need")
        .select("u", "v", "shared")
    )


def _pair_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the classes of the candidate pairs as all their links would.

    Each class first meets the one it shares most with. Pairs that this has brought
    into one component need no comparison any more.
    """

    def verified(some: DataFrame) -> DataFrame:
        of_u = sets.select(F.col("doc").alias("u"), F.col("elements").alias("x"))
        of_v = sets.select(F.col("doc").alias("v"), F.col("elements").alias("y"))
        common = F.size(F.array_intersect("x", "y"))
        alike = _alike(common, F.size("x"), F.size("y"), percent)
        return stored(some.select("u", "v").join(of_u, "u").join(of_v, "v").filter(alike).select("u", "v"))

    closest = pairs.groupBy("v").agg(F.max(F.struct("shared", "u")).alias("best")).select("best.u", "v")
    links = verified(closest)
    merged = connected_components(links)
    for end in ("u", "v"):
        own = merged.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in"))
        pairs = pairs.join(own, end, "left").withColumn(f"{end}_in", F.coalesce(f"{end}_in", end))
    return links.unionByName(verified(pairs.filter("u_in != v_in")))


def _hub_members(entries: DataFrame) -> DataFrame:
    """hub and doc: the members of each element's group, the hub being its member with most such elements."""
    weight = entries.groupBy("doc").agg(F.count("*").alias("weight"))
    hubs = entries.join(weight, "doc").groupBy("token").agg(F.max(F.struct("weight", -F.col("doc"))).alias("top"))
    hub = (-F.col("top").getField("col2")).alias("hub")
    return entries.join(hubs.select("token", hub), "token").select("hub", "doc").distinct()


def _hub_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the members of each group as all their links would.

    Documents made from one template can share a hub without being like it. Their
    common differences bring all of them together again, so such a list becomes a group
    with a hub of its own, until the lists are short enough to compare every pair.
    """
    of_hub = sets.select(F.col("doc").alias("hub"), F.col("elements").alias("h"))
    extra, missing = F.array_except("elements", "h"), F.array_except("h", "elements")
    # A partner not linked to the hub shares more than half of these changes, corrected for the sizes.
    must = F.floor(
        ((100 + percent) * F.size("changes") + (100 - percent) * (F.col("hub_n") - F.col("n"))) / (2 * (100 + percent)) - 1e-9
    ) + 1
    telling = F.slice("changes", F.lit(1), F.greatest(F.size("changes") - F.greatest(must, F.lit(1)) + 1, F.lit(0)).cast("int"))
    links = []
    for depth in range(HUB_DEPTH):
        described = stored(
            members.join(sets, "doc").join(of_hub, "hub")
            .select("hub", "doc", F.size("elements").alias("n"), F.size("h").alias("hub_n"), F.concat(extra, missing).alias("changes"))
            .withColumn("linked", _alike((F.col("n") + F.col("hub_n") - F.size("changes")) / 2, F.col("n"), F.col("hub_n"), percent))
        )
        links.append(described.filter("linked").select(F.col("doc").alias("u"), F.col("hub").alias("v")))
        strays = described.filter("not linked").select("hub", "doc", F.explode("changes").alias("token"), F.lit(1).alias("stray"))
        others = described.select("hub", "doc", F.explode(telling).alias("token"), F.lit(0).alias("stray"))
        entries = strays.unionByName(others)
        lists = entries.groupBy("hub", "token").agg(F.sum("stray").alias("strays"), F.sum(1 - F.col("stray")).alias("others"))
        met = stored(entries.join(lists.filter("strays > 0 AND others > 0 AND strays + others > 2"), ["hub", "token"]))
        # A few strays may meet any number of others; that grows no faster than the list.
        long = F.least("strays", "others") > (FAMILY_LIMIT if depth + 1 < HUB_DEPTH else float("inf"))
        links.append(_stray_links(met.filter(~long), described, percent))
        grouped = met.filter(long).select(F.xxhash64("hub", "token").alias("token"), "doc").distinct()
        members = stored(_hub_members(grouped))
        if members.isEmpty():
            break
    return reduce(DataFrame.unionByName, links)


def _stray_links(entries: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Links between members not linked to their hub and others that share a telling difference with them."""
    strays = entries.filter("stray = 1").select("hub", "token", F.col("doc").alias("u"))
    others = entries.filter("stray = 0").select("hub", "token", F.col("doc").alias("v"))
    pairs = strays.join(others, ["hub", "token"]).filter("u != v").select("hub", "u", "v").distinct()
    of_u = described.select("hub", F.col("doc").alias("u"), F.col("n").alias("n_u"), F.col("changes").alias("x"))
    of_v = described.select("hub", F.col("doc").alias("v"), F.col("n").alias("n_v"), F.col("changes").alias("y"))
    apart = F.size("x") + F.size("y") - 2 * F.size(F.array_intersect("x", "y"))
    common = (F.col("n_u") + F.col("n_v") - apart) / 2
    found = pairs.join(of_u, ["hub", "u"]).join(of_v, ["hub", "v"]).filter(_alike(common, F.col("n_u"), F.col("n_v"), percent))
    return found.select("u", "v")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of high similarity.

    ``docs`` needs doc_id (unique) and text. Words are separated by blanks, A to Z
    count as a to z. Two documents are linked when their sets of ``width``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100; a text with
    fewer words is one shingle. Returns one row per row of ``docs``: doc_id,
    n_shingles and component_id, the smallest doc_id reachable by links. Null texts
    and texts without words have no shingles and are linked with nothing.
    """
    summaries = stored(_summaries(docs, width))
    own = summaries.filter("part is null").select("doc_id", "n", "a", "b")
    classes = own.filter("n > 0").groupBy("n", "a", "b").agg(F.min("doc_id").alias("doc"))

    prefixes = _prefixes(docs, _sketch(summaries), width, percent).repartition("token")
    spread = prefixes.groupBy("token").agg(F.min("a").alias("low"), F.max("a").alias("high")).filter("low != high")
    shared = prefixes.join(spread.select("token"), "token", "left_semi")
    representative = own.join(classes, ["n", "a", "b"]).select("doc_id", "doc")
    entries = stored(shared.join(representative, "doc_id").select("token", "doc", "n", "need").distinct())
    lists = entries.groupBy("token").agg(F.count("*").alias("classes"))
    sized = stored(entries.join(lists, "token").filter("classes > 1"))
    members = stored(_hub_members(sized.filter(F.col("classes") > PAIRWISE_LIMIT)))
    pairs = stored(_candidates(sized.filter(F.col("classes") <= PAIRWISE_LIMIT), percent))
    wanted = pairs.select(F.explode(F.array("u", "v")).alias("doc")).unionByName(members.select("doc")).distinct()
    sets = stored(_sets(docs, stored(wanted), width))
    links = _pair_links(pairs, sets, percent).unionByName(_hub_links(members, sets, percent))
    merged = connected_components(links)
    groups = classes.join(merged, F.col("doc") == F.col("node"), "left").select(
        "n", "a", "b", F.coalesce("component", "doc").alias("component_id")
    )
    return own.join(groups, ["n", "a", "b"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the first document, by doc_id, of each group of near duplicates.

    Columns are those of ``docs``. Rows with one doc_id stay or go together.
    """
    groups = near_duplicate_groups(docs, width, percent)
    return without_ids(docs, groups.filter("doc_id != component_id"))
