"""N-gram Jaccard join with an R-tree over group counts.

A document's word shingles are hashed into a fixed number of groups; the counts per
group make it a point. The overlap of two sets is at most the sum of the smaller counts,
so an R-tree over the points rules out most pairs. Finer counts, with more groups for a
larger set, rule out most of what is left before whole shingle sets are compared.

Trees are built per routing shingle, so none has to hold all documents: each document is
routed by its smallest shingle hashes. A pair over the threshold t lacks a common one with
a probability of about (1 - t) ** ROUTES, which is less than that of a hash collision
mattering. Shingles that very many documents share route only those documents that consist
of such shingles to a good part; all others are found through their rarer ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .count_tree import LEAF, CountTree, leaf_pairs, overlap_needed
from .texts import HASHED_CHARS, SPACED, WordRuns, per_text

GROUPS = 64
#: Most shingles per group, on average, in the finer counts; so few that a group's count fits a byte
PER_GROUP = 4
SKETCH = 64
ROUTES = 16
COMMON = 1000
ROWS_PER_CALL = 40_000
#: Rows of one route and band that are searched together; more are split into blocks of about this size
BLOCK_ROWS = 5_000
FILTER_BITS = 22


def shingle_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts in a row, sorted within each, and where each text's start."""
    runs = WordRuns(texts, SPACED)
    sizes = np.where(runs.counts >= width, runs.counts - width + 1, np.minimum(runs.counts, 1))
    whole = np.repeat(runs.counts < width, sizes)
    hashes = np.empty(len(whole), np.uint64)
    hashes[~whole] = runs.hashes(width)[1]
    hashes[whole] = [runs.whole(row) for row in np.flatnonzero((runs.counts < width) & (runs.counts > 0))]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes) + 1, bool)
    fresh[1:-1] = hashes[1:] != hashes[:-1]
    fresh[starts] = True
    return np.concatenate([[0], np.cumsum(fresh)])[starts], hashes[fresh[:-1]]


def fine_counts(starts: np.ndarray, found: np.ndarray) -> list[bytes]:
    """Per set its counts in GROUPS groups, doubled until they hold PER_GROUP shingles or fewer on average."""
    sizes = np.diff(starts)
    groups = GROUPS << np.ceil(np.log2(np.maximum(1, sizes / (GROUPS * PER_GROUP)))).astype(np.int64)
    ends = np.cumsum(groups)
    group = np.repeat(ends - groups, sizes) + (found & np.repeat(groups - 1, sizes).astype(np.uint64)).astype(np.int64)
    data = np.minimum(np.bincount(group, minlength=groups.sum()), 255).astype(np.uint8).tobytes()
    return [data[b - n:b] for b, n in zip(ends.tolist(), groups.tolist())]


def shingle_profiles(documents: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Per document: n_shingles, a digest of the whole set, its smallest hashes and its group counts, coarse and fine."""

    def make():
        def handle(ids, texts):
            starts, found = shingle_sets(texts, width)
            sizes = np.diff(starts)
            row = np.repeat(np.arange(len(ids)), sizes)
            groups = np.bincount(row * GROUPS + (found & np.uint64(GROUPS - 1)).astype(np.int64), minlength=len(ids) * GROUPS)
            groups = groups.astype(np.int32).reshape(-1, GROUPS)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(found * (found | np.uint64(1)), dtype=np.uint64)])
            digests = (sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)
            signed = found.view(np.int64)
            return {id_col: ids, "n_shingles": sizes,
                    "digest": [d if n else None for d, n in zip(digests.tolist(), sizes.tolist())],
                    "smallest": [signed[a:min(a + SKETCH, b)] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())],
                    "counts": [g.tobytes() if n else None for g, n in zip(groups, sizes.tolist())],
                    "fine": fine_counts(starts, found)}
        return handle

    kind = documents.schema[id_col].dataType.simpleString()
    return per_text(documents, id_col, text_col, f"`{id_col}` {kind}, n_shingles bigint, digest bigint, "
                    "smallest array<bigint>, counts binary, fine binary", make, HASHED_CHARS)


def _points(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.int32).reshape(-1, GROUPS)


def may_link(a: bytes, b: bytes, similarity: float) -> bool:
    """Whether two sets with these fine counts can reach the threshold."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    n, m = int(x.sum()), int(y.sum())
    if min(n, m) < max(n, m) * similarity - 1e-6:
        return False
    if len(x) < len(y):
        y = y.reshape(-1, len(x)).sum(axis=0)
    return bool(np.minimum(x, y).sum() >= overlap_needed(n, m, similarity))


def _close(pairs: DataFrame, profiles: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) that their fine counts do not rule out."""
    @F.pandas_udf("boolean")
    def bound(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([may_link(x, y, similarity) for x, y in zip(a, b)], dtype=bool)

    return pairs.join(profiles.select(F.col("id").alias("a"), F.col("fine").alias("x")), "a").join(
        profiles.select(F.col("id").alias("b"), F.col("fine").alias("y")), "b").where(bound("x", "y")).select("a", "b")


def _bitmap(numbers: DataFrame) -> np.ndarray:
    """Bits of fixed size in which the slots of a one-column table's values are set."""
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[numbers.select(_slot(numbers.columns[0]).alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    return np.packbits(bits)


def _slot(column: str):
    return F.pmod(F.xxhash64(column), F.lit(1 << FILTER_BITS)).cast("int")


def _held(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (7 - (slots & 7)) & 1).astype(bool)


def _routes(profiles: DataFrame) -> DataFrame:
    """(id, routes): the shingles by which each distinct set is routed.

    Common shingles are told by a bitmap. One that shares its slot counts as common for all documents alike,
    which only makes them use their next one.
    """
    plain = profiles.select(F.explode(F.slice("smallest", 1, ROUTES)).alias("route"))
    common = plain.groupBy("route").count().where(F.col("count") > COMMON).select("route")
    bitmap = profiles.sparkSession.sparkContext.broadcast(_bitmap(common))

    def run(batches):
        for batch in batches:
            lists, slots = batch.column(1), batch.column(2).flatten().to_numpy()
            sizes = np.diff(lists.offsets.to_numpy())
            starts = np.cumsum(sizes) - sizes
            rare = ~_held(bitmap.value, slots)
            before = np.concatenate([[0], np.cumsum(rare)])
            own = before[starts + sizes] - before[starts]
            # with over a half of common shingles, a document also keeps its plain routes
            kept = rare & (before[1:] - np.repeat(before[starts], sizes) <= ROUTES)
            kept |= np.repeat(own * 2 < sizes, sizes) & (np.arange(len(rare)) - np.repeat(starts, sizes) < ROUTES)
            ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], starts + sizes])]
            routes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lists.flatten().filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays([batch.column(0), routes], names=["id", "routes"])

    kind = profiles.schema["id"].dataType.simpleString()
    slots = F.transform("smallest", lambda x: F.pmod(F.xxhash64(x), F.lit(1 << FILTER_BITS)).cast("int"))
    return profiles.select("id", "smallest", slots.alias("slots")).mapInArrow(run, f"id {kind}, routes array<bigint>")


def _verified(pairs: DataFrame, documents: DataFrame, id_col: str, text_col: str, width: int,
              percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets reach the threshold.

    Only documents in a pair have their sets built again; a bitmap of fixed size picks them
    during the scan, and the joins are exact.
    """
    session = documents.sparkSession
    bitmap = session.sparkContext.broadcast(_bitmap(pairs.select(F.explode(F.array("a", "b")).alias("id"))))

    def picked(slots: np.ndarray) -> np.ndarray:
        return _held(bitmap.value, slots)

    def make():
        def handle(ids, texts):
            starts, found = shingle_sets(texts, width)
            return {"id": ids, "shingles": np.split(found.view(np.int64), starts[1:-1])}
        return handle

    kind = documents.schema[id_col].dataType.simpleString()
    sets = per_text(documents, id_col, text_col, f"id {kind}, shingles array<bigint>", make, HASHED_CHARS, (_slot(id_col), picked))
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.select("a", "b", F.size("x").alias("n"), F.size("y").alias("m"), shared.alias("shared")).where(
        f"100 * shared >= {percent} * (n + m - shared)").select("a", "b")


def _dealt(rows: DataFrame) -> tuple[DataFrame, int]:
    """Rows with the pair of blocks (x, y) in which they are searched, and their number.

    The rows of a large (route, band) are split by a hash of their id, and each goes once to every pair
    that its own block is in. So any two rows meet, and no search has to hold more than two blocks.
    """
    blocks = F.ceil(F.col("count") / BLOCK_ROWS)
    sizes = rows.groupBy("route", "band").count().withColumn("blocks", blocks)
    total, most = sizes.agg(F.sum(F.col("count") * F.col("blocks")), F.max("blocks")).first()
    if (most or 0) < 2:
        return rows.withColumns({"block": F.lit(0), "x": F.lit(0), "y": F.lit(0)}), total or 0
    large = sizes.where("blocks > 1").select("route", "band", "blocks")
    own = rows.join(large, ["route", "band"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    met = own.withColumn("other", F.explode(F.expr("sequence(0, cast(blocks as int) - 1)")))
    return met.withColumns({"x": F.least("block", "other"), "y": F.greatest("block", "other")}).drop("blocks", "other"), total


def _tree_pairs(routed: DataFrame, similarity: float, kind: str) -> DataFrame:
    """Pairs of different components under one route that the R-tree's bound lets through.

    Routes are split by bands of set sizes; linked sets lie in one band or in neighbours. What is
    still large is searched in pairs of blocks.
    """
    band = F.floor(F.log("n_shingles") / math.log(1 / similarity))
    rows = routed.withColumn("home", band).withColumn("band", F.explode(F.array("home", F.col("home") + 1)))
    rows, total = _dealt(rows)
    # many small routes share one call, which only bounds the overhead; each is searched on its own
    calls = max(1, total // ROWS_PER_CALL)

    def asked(own: np.ndarray, comps: np.ndarray, points: np.ndarray, blocks: np.ndarray):
        """Row pairs of one large group, or of its two blocks with each other. Its largest component sends
        no queries of its own: its members are met as points."""
        names, sizes = np.unique(comps, return_counts=True)
        asks = ~own | (comps != names[np.argmax(sizes)])
        held = np.unique(blocks)
        for block, other in zip(held, held[::-1]):
            asking, met = np.flatnonzero(asks & (blocks == block)), np.flatnonzero(own & (blocks == other))
            if len(asking) and len(met):
                q, p = CountTree(points[met], similarity).search(points[asking])
                yield asking[q], met[p]

    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["route", "band", "x", "y"], kind="stable")
        ids, comps, route = part["id"].to_numpy(), part["component"].to_numpy(), part["route"].to_numpy()
        own = (part["home"] == part["band"]).to_numpy()
        points, lists, blocks = _points(part["counts"]), part["routes"].tolist(), part["block"].to_numpy()
        keys = part[["route", "band", "x", "y"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(ids)])
        small = np.repeat(sizes <= LEAF, sizes)
        found = [leaf_pairs(points, np.where(small, np.repeat(np.arange(len(starts)), sizes), -1), comps, own, similarity)]
        for x, n in zip(starts[sizes > LEAF].tolist(), sizes[sizes > LEAF].tolist()):
            if own[x:x + n].any() and (comps[x:x + n] != comps[x]).any():
                found += [(x + q, x + p) for q, p in asked(own[x:x + n], comps[x:x + n], points[x:x + n], blocks[x:x + n])]
        q, p = (np.concatenate(f) for f in zip(*found))
        apart = comps[q] != comps[p]
        q, p = q[apart], p[apart]
        # a pair that meets on several routes is reported on the smallest
        first = [min(set(lists[a]).intersection(lists[b])) for a, b in zip(q.tolist(), p.tolist())]
        q, p = q[route[q] == first], p[route[q] == first]
        return pd.DataFrame({"a": np.maximum(ids[q], ids[p]), "b": np.minimum(ids[q], ids[p])})

    return rows.select("route", "band", "x", "y", "block", "home", "id", "component", "counts", "routes").groupBy(
        F.pmod(F.xxhash64("route", "band", "x", "y"), F.lit(calls))).applyInPandas(search, f"a {kind}, b {kind}").distinct()


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """Per document its number of distinct word shingles and its group of near duplicates.

    Two documents link when their sets of `width`-word shingles have a Jaccard similarity of
    `percent` hundredths or more; component_id is the smallest id reachable by links. A text
    shorter than `width` words is one shingle; a null text or one without words has none and
    stays alone. Repeated rows of one id give repeated result rows. Other columns are ignored.
    Ids must be of one orderable type and not null.
    """
    similarity = percent / 100
    kind = documents.schema[id_col].dataType.simpleString()
    profiles = shingle_profiles(documents, id_col, text_col, width).withColumn(
        "digest", F.coalesce("digest", F.xxhash64(id_col))).checkpoint()
    same = profiles.groupBy("n_shingles", "digest").agg(F.min(id_col).alias("id"))
    # equal sets have equal profiles, so the first one found serves for all
    distinct = profiles.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(
        F.min(id_col).alias("id"), *[F.first(c).alias(c) for c in ("smallest", "counts", "fine")]).checkpoint()
    routed = _routes(distinct).checkpoint()
    routes = routed.select("id", F.explode("routes").alias("route"))
    first = routes.groupBy("route").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    shared = routes.join(first.select("route", "b"), "route").withColumnRenamed("id", "a").checkpoint()
    # every document against the first one on each of its routes
    near = _close(shared.where("a > b").select("a", "b").distinct(), distinct, similarity).checkpoint()
    links = _verified(near, documents, id_col, text_col, width, percent).checkpoint()
    groups = connected_components(links)
    # then the routes on which several groups meet
    member = shared.select("route", F.col("a").alias("id")).join(
        groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_routes = member.groupBy("route").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    meeting = member.join(open_routes.select("route"), "route", "left_semi").join(
        distinct.select("id", "n_shingles", "counts"), "id").join(routed, "id").where(
        F.array_contains("routes", F.col("route"))).checkpoint()
    rest = _tree_pairs(meeting, similarity, kind).join(near, ["a", "b"], "left_anti")
    rest = _close(rest, distinct, similarity).checkpoint()
    more = _verified(rest, documents, id_col, text_col, width, percent)
    groups = connected_components(links.union(more))
    return profiles.select(id_col, "n_shingles", "digest").join(same, ["n_shingles", "digest"]).join(
        groups.withColumnRenamed("node", "id"), "id", "left").select(
        id_col, "n_shingles", F.coalesce("component", "id").alias("component_id"))


def near_duplicate_groups(spark, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 hundredths of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4, percent=85)
