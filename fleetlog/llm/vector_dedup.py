"""Near-duplicate vectors found by searching a robust-pruned neighbour graph.

Vectors are dealt to the shards of their nearest centres, several each, so that shards overlap. Every
shard builds a flat graph whose edges lead to near vectors in different directions, and a vector's lists
from all its shards are united. Each vector then looks for its neighbours in the shard of its nearest
centre: a greedy search from the medoid and its own place finds the region, and the range is widened
along edges until no closer vector turns up. Links are verified by exact cosine. An exact comparison of
some vectors that have links decides whether shards must overlap more; where that does not suffice, all
vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.components import connected_components
from fleetlog.llm.staging import staged

COSINE = 0.95
#: The range search passes through vectors this close to find others that are linked.
PASSING = 0.9
#: Vectors for each centre, and the most centres; they are vectors themselves, less alike than ``APART``.
SHARD_VECTORS, MAX_CENTRES, APART = 2000, 4096, 0.7
#: A larger shard is searched in parts, each by all its vectors.
PART_VECTORS = 4096
#: Vectors in a part when all are compared, so that each is sent to fewer parts.
COMPARED_VECTORS = 16384
#: Shards of each vector at first, audited vectors, and the share of their links that must be found.
OVERLAP, AUDITED, RECALL = 3, 256, 0.98
#: Orders in which linked vectors are looked for to audit them, and how many neighbours in order are compared.
ORDERS, WINDOW = 4, 512
DEGREE, POOL, FAR, SPREAD, BEAM = 24, 48, 16, 1.2, 32


def unit_vectors(data: list[bytes]) -> np.ndarray:
    """Rows of length 1 in double precision."""
    rows = np.frombuffer(b"".join(data), np.float32).reshape(len(data), -1).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def build_graph(x: np.ndarray) -> np.ndarray:
    """Neighbours of every row of ``x``, padded with ``len(x)``.

    Of a row's nearest others and some far ones, the nearest is taken, and with it go all that are
    clearly nearer to it than to the row; then the next. Edges lead both ways.
    """
    n = len(x)
    draw = np.random.default_rng(n)
    sources, targets = [], []
    for start in range(0, n, 256):
        own = np.arange(start, min(n, start + 256))
        similar = x[own] @ x.T
        similar[np.arange(len(own)), own] = -2
        near = np.argpartition(-similar, min(POOL, n - 1), axis=1)[:, :POOL]
        pool = np.hstack([near, draw.integers(0, n, (len(own), FAR))])
        close = np.take_along_axis(similar, pool, 1)
        order = np.argsort(-close, axis=1)
        pool, close = np.take_along_axis(pool, order, 1), np.take_along_axis(close, order, 1)
        distance = np.sqrt(np.maximum(2 - 2 * close, 0))
        between = x[pool]
        between = np.sqrt(np.maximum(2 - 2 * between @ between.transpose(0, 2, 1), 0))
        open_ = close > -2
        kept = np.zeros_like(open_)
        for j in range(pool.shape[1]):
            take = open_[:, j] & (kept.sum(1) < DEGREE)
            kept[take, j] = True
            open_[take] &= SPREAD * between[take, j] > distance[take]
        row, place = np.nonzero(kept)
        sources.append(own[row])
        targets.append(pool[row, place])
    a, b = np.concatenate(sources), np.concatenate(targets)
    return padded_lists(np.concatenate([a, b]), np.concatenate([b, a]), x)


def padded_lists(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Edges a -> b as a matrix of lists, the nearest 2 * DEGREE of each row."""
    n = len(x)
    edges = np.unique(a.astype(np.int64) * n + b)
    a, b = edges // n, edges % n
    order = np.lexsort((-np.einsum("ij,ij->i", x[a], x[b]), a))
    a, b = a[order], b[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    out = np.full((n + 1, 2 * DEGREE), n)
    out[a[rank < 2 * DEGREE], rank[rank < 2 * DEGREE]] = b[rank < 2 * DEGREE]
    return out


def search(x: np.ndarray, lists: np.ndarray, queries: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, row of ``x``) with a cosine of ``COSINE`` or more that the graph leads to.

    ``starts`` has each query's first rows (padded with ``len(x)``).
    """
    n, m = len(x), len(queries)
    x = np.vstack([x, np.zeros(x.shape[1])])
    every = np.arange(m)
    seen = np.zeros((m, n + 1), bool)
    seen[:, n] = True
    pool = np.full((m, BEAM), n)
    pool[:, :starts.shape[1]] = starts
    close = np.where(pool < n, np.einsum("ijk,ik->ij", x[pool], queries), -2)
    np.put_along_axis(seen, pool, True, 1)
    expanded = pool == n
    while not expanded.all():
        best = np.where(expanded, -3, close).argmax(1)
        ahead = np.where(expanded[every, best][:, None], n, lists[pool[every, best]])
        expanded[every, best] = True
        ahead = np.where(np.take_along_axis(seen, ahead, 1), n, ahead)
        np.put_along_axis(seen, ahead, True, 1)
        new = np.where(ahead < n, np.einsum("ijk,ik->ij", x[ahead], queries), -2)
        pool, close = np.hstack([pool, ahead]), np.hstack([close, new])
        expanded = np.hstack([expanded, ahead == n])
        order = np.argsort(-close, axis=1)[:, :BEAM]
        pool, close, expanded = (np.take_along_axis(v, order, 1) for v in (pool, close, expanded))
    query, place = np.nonzero(close >= PASSING)
    row = pool[query, place]
    seen[:] = False
    seen[:, n] = True
    seen[query, row] = True
    found = [np.empty((2, 0), np.int64)]
    while len(query):
        exact = np.einsum("ij,ij->i", x[row], queries[query])
        found.append(np.stack([query, row])[:, exact >= COSINE])
        query, row = query[exact >= PASSING], row[exact >= PASSING]
        query, row = np.repeat(query, lists.shape[1]), lists[row].ravel()
        new = ~seen[query, row]
        pairs = np.unique(query[new] * (n + 1) + row[new])
        query, row = pairs // (n + 1), pairs % (n + 1)
        seen[query, row] = True
    pairs = np.concatenate(found, axis=1)
    return pairs[0], pairs[1]


def _build(table: pa.Table) -> pa.Table:
    """Neighbour lists of one part of a shard."""
    ids = table["vec_id"].to_numpy()
    lists = build_graph(unit_vectors(table["data"].to_pylist())) if len(ids) > 1 else np.full((2, 1), 1)
    return pa.table([table["vec_id"], pa.array([ids[row[row < len(ids)]] for row in lists[:-1]], pa.list_(pa.int64()))],
                    names=["vec_id", "near"])


def _search(table: pa.Table, compare_all: bool) -> pa.Table:
    """Links of some vectors of a shard (queries) with those of one of its parts (the others).

    ``links`` counts rows with their copies, ``others`` different vectors. With ``compare_all`` no graph is used.
    """
    asks = table["asks"].to_numpy()
    part, asking = table.filter(pa.array(~asks)), table.filter(pa.array(asks))
    ids, copies = part["vec_id"].to_numpy(), part["copies"].to_numpy()
    own = asking["vec_id"].to_numpy()
    if not len(ids) or not len(own):
        return pa.table([pa.array([], pa.int64())] * 5, names=["vec_id", "links", "others", "a", "b"])
    order = np.argsort(ids)
    x = unit_vectors(part["data"].to_pylist())

    def places(wanted: np.ndarray) -> np.ndarray:
        at = order[np.minimum(np.searchsorted(ids, wanted, sorter=order), len(ids) - 1)]
        return np.where(ids[at] == wanted, at, len(ids))

    near = part["near"].combine_chunks()
    targets = places(near.values.to_numpy())
    sources = np.repeat(np.arange(len(ids)), np.diff(near.offsets.to_numpy()))
    lists = padded_lists(sources[targets < len(ids)], targets[targets < len(ids)], x)
    medoid = int((x @ x.mean(0)).argmax())
    home = places(own)
    starts = np.stack([np.full(len(own), medoid), np.where(home == medoid, len(ids), home)], 1)
    queries = unit_vectors(asking["data"].to_pylist())
    links, others, group, edges = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64), np.arange(len(ids)), []
    for first in range(0, len(own), 64):
        some = slice(first, min(first + 64, len(own)))
        query, row = (np.nonzero(queries[some] @ x.T >= COSINE) if compare_all
                      else search(x, lists, queries[some], starts[some]))
        links[some] = np.bincount(query, copies[row], some.stop - first)
        others[some] = np.bincount(query, row != home[some][query], some.stop - first)
        sort = np.argsort(query, kind="stable")
        for q, rows in zip(np.unique(query).tolist(), np.split(row[sort], np.flatnonzero(np.diff(query[sort])) + 1)):
            tied, where = np.unique(group[rows], return_index=True)
            edges += [(int(own[first + q]), int(i)) for i in ids[rows[where]]]
            if len(tied) > 1:
                group[np.isin(group, tied)] = tied[0]
    counts = pa.table([pa.array(own), pa.array(links), pa.array(others), *[pa.nulls(len(own), pa.int64())] * 2],
                      names=["vec_id", "links", "others", "a", "b"])
    ties = pa.table([pa.nulls(len(edges), pa.int64())] * 3 + [pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)],
                    names=["vec_id", "links", "others", "a", "b"])
    return pa.concat_tables([counts, ties])


def choose_centres(distinct: DataFrame) -> np.ndarray:
    """A bounded sample of the vectors, drawn by hash, without those that are like an earlier one."""
    most = min(MAX_CENTRES, max(1, distinct.count() // SHARD_VECTORS))
    sample = [bytes(r.data) for r in distinct.select("data").orderBy(F.xxhash64("vec_id")).limit(2 * most).collect()]
    kept: list[np.ndarray] = []
    for vector in unit_vectors(sample) if sample else []:
        if len(kept) < most and (not kept or (np.stack(kept) @ vector).max() < APART):
            kept.append(vector)
    return np.array(kept)


def _shards(distinct: DataFrame, centres: np.ndarray, overlap: int, part_vectors: int) -> DataFrame:
    """Every vector once for each of its ``overlap`` nearest centres; ``home`` marks the nearest."""
    shared = distinct.sparkSession.sparkContext.broadcast(centres)
    overlap = min(overlap, len(centres))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                similar = unit_vectors(batch["data"].to_pylist()) @ shared.value.T
                nearest = np.argsort(-similar, axis=1)[:, :overlap]
                for k in range(overlap):
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest[:, k]), pa.array(
                        np.full(batch.num_rows, k == 0))], names=[*batch.schema.names, "shard", "home"])

    dealt = distinct.mapInArrow(deal, "vec_id long, data binary, copies long, shard long, home boolean")
    parts = dealt.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / part_vectors).alias("parts"))  # a row for each centre
    return dealt.join(F.broadcast(parts), "shard").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")))


def _find_links(distinct: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """Links that the graphs of shards lead to."""
    dealt = staged(_shards(distinct, centres, overlap, PART_VECTORS), "vector_shards")
    lists = dealt.select("shard", "part", "vec_id", "data").groupBy("shard", "part").applyInArrow(
        _build, "vec_id long, near array<long>")
    united = lists.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    return _search_parts(dealt.join(united, "vec_id"), dealt, compare_all=False)


def _compare_all(distinct: DataFrame, centres: np.ndarray) -> DataFrame:
    """All links: every vector is compared with every other one, which takes time with the square of their number."""
    dealt = staged(_shards(distinct, centres[:1], 1, COMPARED_VECTORS), "vector_shards")
    return _search_parts(dealt.withColumn("near", F.array().cast("array<long>")), dealt, compare_all=True)


def _search_parts(listed: DataFrame, dealt: DataFrame, compare_all: bool) -> DataFrame:
    """Search every part of a shard (``listed``) for the links of the vectors at home in the shard."""
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    searched = listed.select("shard", "part", every_part.alias("of"), "vec_id", "data", "copies",
                                                   "near", F.lit(False).alias("asks"))
    asking = dealt.filter("home").select("shard", every_part.alias("part"), F.col("part").alias("of"), "vec_id", "data",
                                         "copies", F.array().cast("array<long>").alias("near"), F.lit(True).alias("asks"))
    return staged(searched.unionByName(asking).groupBy("shard", "part", "of").applyInArrow(
        lambda table: _search(table, compare_all), "vec_id long, links long, others long, a long, b long"), "vector_links")


def linked_sample(distinct: DataFrame) -> list[Row]:
    """Up to ``AUDITED`` vectors (vec_id, data) that are linked with another one, found without the graph.

    Vectors are sorted by the sides of random planes they lie on, which brings linked ones together, and
    neighbours in order are compared. Other planes follow until enough vectors are found.
    """
    first = distinct.select("data").first()
    found: dict[int, Row] = {}
    for seed in range(ORDERS if first else 0):
        planes = np.random.default_rng(seed).normal(size=(len(first.data) // 4, 62))

        def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    above = unit_vectors(batch["data"].to_pylist()) @ planes > 0
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above @ (1 << np.arange(62)))],
                                                     names=["vec_id", "data", "sides"])

        def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, WINDOW):
                    some = batch.slice(start, WINDOW)
                    x = unit_vectors(some["data"].to_pylist())
                    yield some.filter(pa.array((x @ x.T >= COSINE).sum(1) > 1))

        ordered = distinct.select("vec_id", "data").mapInArrow(sides, "vec_id long, data binary, sides long").orderBy("sides", "vec_id")
        sample = (ordered.select("vec_id", "data").mapInArrow(linked, "vec_id long, data binary")
                  .orderBy(F.xxhash64("vec_id", F.lit(1))).limit(AUDITED).collect())
        found |= {r.vec_id: r for r in sample}
        if len(found) >= AUDITED:
            break
    return list(found.values())[:AUDITED]


def audit_recall(distinct: DataFrame, links: DataFrame, sample: list[Row]) -> float:
    """Share of the links of the vectors in ``sample`` with different vectors that the search has found.

    It is taken over all links and as a vector's average, and the smaller counts: neither a large group
    nor many small ones can hide what the others lose.
    """
    if not sample:
        return 1.0
    ids = np.array([r.vec_id for r in sample])
    queries = distinct.sparkSession.sparkContext.broadcast(unit_vectors([bytes(r.data) for r in sample]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                linked = unit_vectors(batch["data"].to_pylist()) @ queries.value.T >= COSINE
                linked &= batch["vec_id"].to_numpy()[:, None] != ids
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked.sum(0))], names=["vec_id", "n"])

    true = distinct.select("vec_id", "data").mapInArrow(compare, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    found = links.filter(F.col("vec_id").isin(ids.tolist())).groupBy("vec_id").agg(F.sum("others").alias("found"))
    share = F.coalesce("found", F.lit(0))
    return true.join(found, "vec_id", "left").agg(F.least(F.sum(share) / F.sum("n"), F.avg(share / F.col("n")))).first()[0]


def near_vector_groups(vectors: DataFrame) -> DataFrame:
    """Links and groups of vectors with a cosine of 0.95 or more.

    Returns one row per row of ``vectors`` (vec_id, embedding: array of float): vec_id, n_links (other
    vectors linked directly), component_id (the smallest vec_id that links reach) and kept (whether it is
    that one). Vectors link within their length only, and each length is searched on its own. Vectors that
    are null, empty or zero or hold null or non-finite numbers are linked with nothing; so are rows with a
    null vec_id.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    length = F.greatest(F.coalesce(F.size("embedding"), F.lit(0)), F.lit(0))
    lengths = sorted(r[0] for r in vectors.select(length).distinct().collect()) or [0]
    groups = [_groups_of_length(vectors.filter(length == n), n) for n in lengths]
    return reduce(DataFrame.unionByName, groups)


def _groups_of_length(vectors: DataFrame, length: int) -> DataFrame:
    """:func:`near_vector_groups` of vectors with the same ``length``."""
    if not length:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = []
            for row in batch["embedding"]:
                row = np.array(row.values, np.float32)
                data.append((row + np.float32(0)).tobytes() if np.isfinite(row).all() and row.any() else None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(data, pa.binary())], names=["vec_id", "data"])

    packed = staged(vectors.mapInArrow(pack, "vec_id long, data binary"), "vectors")
    distinct = staged(packed.filter("data is not null and vec_id is not null").groupBy("data").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")).select("vec_id", "data", "copies"), "distinct_vectors")
    centres = choose_centres(distinct)
    sample, overlap = linked_sample(distinct), OVERLAP
    links = _find_links(distinct, centres, overlap)
    while audit_recall(distinct, links, sample) < RECALL:
        overlap *= 2
        if overlap >= len(centres):
            links = _compare_all(distinct, centres)
            break
        links = _find_links(distinct, centres, overlap)

    groups = connected_components(links.filter("a is not null").select("a", "b"))
    found = links.filter("vec_id is not null").groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = (distinct.join(found, "vec_id").join(groups, F.col("vec_id") == F.col("node"), "left")
             .select("data", F.col("links"), F.coalesce("component", "vec_id").alias("group")))
    return (packed.withColumn("data", F.when(F.col("vec_id").isNotNull(), F.col("data"))).join(found, "data", "left")
            .select("vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("group", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
