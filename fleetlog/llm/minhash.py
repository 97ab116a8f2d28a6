"""Near-duplicate texts by b-bit MinHash and an exact check.

1. Every text becomes its set of five-word shingles, hashed to 64 bits. Texts with equal sets form one
   class from here on.
2. A class keeps the minima of ``BANDS * ROWS`` hash functions: a hash of each band, by which candidates
   meet, and the two low bits of each minimum, packed into four numbers. Equal bits of two signatures,
   less those that agree by chance, estimate the similarity of the sets.
3. Where classes share a band, estimates tie them into loose clusters, with room for their error.
4. Within a cluster all sets are compared in full, block by block, and the links give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm.components import connected_components
from fleetlog.llm.staging import only_likely, staged
from fleetlog.llm.words import Block, mix, prefix_hashes, span_hashes, text_blocks, word_hashes

SHINGLE = 5
SIMILARITY = 0.75
#: A pair at the threshold shares no band of four with a chance of 1 in 13,000.
BANDS, ROWS = 25, 4
#: Estimates err by 0.05 (one standard deviation). A class this close to another one stands for it ...
SAME = 0.9
#: ... and whatever the other one may link to is then at least so close by estimate.
NEAR = 0.38
#: Sets that are compared in full at a time.
BLOCK_SETS = 256
_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in turn, and where each text's set begins (plus the end).

    A text of fewer than five words has one shingle, all of it; one without words has none.
    """
    words, first = word_hashes(block)
    count = np.diff(first)
    count = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(count)])
    starts = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], count)
    ends = np.minimum(starts + SHINGLE, np.repeat(first[1:], count))
    hashes = span_hashes(prefix_hashes(words | np.uint64(1)), starts, ends)
    new = np.ones(len(hashes), bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        part = hashes[start:end]
        part.sort()
        new[start + 1:end] = part[1:] != part[:-1]
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, set digest, band keys and packed low bits of every text."""
    for batch in batches:
        n = batch.num_rows
        size, digest = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64)
        bands, bits = np.zeros((n, BANDS), np.uint64), np.zeros((n, 4), np.uint64)
        for block in text_blocks(batch["text"]):
            hashes, offsets = shingle_sets(block)
            full = np.flatnonzero(np.diff(offsets))
            rows, starts = full + block.rows.start, offsets[full]
            size[rows] = np.diff(offsets)[full]
            if not len(full):
                continue
            digest[rows, 0] = np.add.reduceat(hashes, starts)
            digest[rows, 1] = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts)
            for band in range(BANDS):
                key = np.full(len(rows), band, np.uint64)
                for i in range(band * ROWS, (band + 1) * ROWS):
                    low = mix(np.minimum.reduceat(hashes * _SEEDS[i], starts))
                    key = mix(key * np.uint64(3) ^ low)
                    for plane in (0, 1):
                        bits[rows, 2 * plane + i // 64] |= (low >> np.uint64(plane) & np.uint64(1)) << np.uint64(i % 64)
                bands[rows, band] = key

        def lists(values: np.ndarray) -> pa.Array:
            offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, values.ravel().view(np.int64))

        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(size), lists(digest), lists(bands), lists(bits)],
                                         names=["doc_id", "n_shingles", "digest", "bands", "bits"])


def estimated_similarity(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of sets by their packed low bits: pairs of bits agree by chance in a quarter of cases."""
    differ = np.bitwise_xor(bits, others)
    equal = 1 - np.bitwise_count(differ[..., :2] | differ[..., 2:]).sum(-1) / (BANDS * ROWS)
    return (equal - 0.25) / 0.75


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that tie classes of the same band into loose clusters; rows come sorted by band key.

    A class is compared with the leaders of its band: those that were not the same as an earlier one. It
    is tied to one leader of each cluster that it comes near to. Memory holds the leaders of one band.
    """
    key, leaders, bits, cluster = None, [], np.empty((0, 4), np.uint64), np.empty(0, np.int64)
    for batch in batches:
        keys = batch["key"].to_numpy()
        ids = batch["doc_id"].to_numpy()
        signatures = np.stack([batch[f"b{i}"].to_numpy() for i in range(4)], 1).view(np.uint64)
        edges: list[tuple[int, int]] = []
        alone = np.ones(len(keys), bool)  # a key with one row ties nothing; the last row may go on in the next batch
        alone[1:] &= keys[1:] != keys[:-1]
        alone[:-1] &= keys[1:] != keys[:-1]
        alone[[0, -1]] = False
        for i in np.flatnonzero(~alone).tolist():
            if keys[i] != key:
                key, leaders, bits, cluster = keys[i], [], np.empty((0, 4), np.uint64), np.empty(0, np.int64)
            similar = estimated_similarity(signatures[i], bits)
            near = np.flatnonzero(similar >= NEAR)
            own = len(leaders)
            if len(near):
                tied, where = np.unique(cluster[near], return_index=True)
                edges += [(int(ids[i]), leaders[j]) for j in near[where].tolist()]
                own = int(tied[0])
                if len(tied) > 1:
                    cluster[np.isin(cluster, tied)] = own
            if not len(near) or similar.max() < SAME:
                leaders.append(int(ids[i]))
                bits, cluster = np.vstack([bits, signatures[i]]), np.append(cluster, own)
        if edges:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*edges)], names=["a", "b"])


def _to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle set of every text, as the bytes of its sorted hashes."""
    for batch in batches:
        for block in text_blocks(batch["text"]):
            hashes, offsets = shingle_sets(block)
            sets = [hashes[s:e].tobytes() for s, e in zip(offsets[:-1], offsets[1:])]
            rows = batch.slice(block.rows.start, len(sets))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["cluster"], rows["blocks"], pa.array(sets, pa.binary())],
                                             names=["doc_id", "cluster", "blocks", "shingles"])


def intersections(sets: list[np.ndarray], columns: int = 1 << 14) -> np.ndarray:
    """How many elements each two sets share, as products of membership matrices over slices of the elements."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[element]
    owner, element = owner[keep], number[element[keep]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    out = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), columns):
        part = slice(*np.searchsorted(element, [start, start + columns]))
        member = np.zeros((len(sets), columns), np.float32)
        member[owner[part], element[part] - start] = 1
        out += member @ member.T
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def _link(table: pa.Table) -> pa.Table:
    """Edges from the first to every other class of each group that exact links form among these sets."""
    ids = table["doc_id"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    shared = intersections(sets)
    size = np.diag(shared)
    linked = 100 * shared >= 100 * SIMILARITY * (size[:, None] + size[None, :] - shared)
    edges, open_ = [], np.ones(len(ids), bool)
    for i in range(len(ids)):
        if open_[i]:
            group = np.zeros(len(ids), bool)
            new = np.array([i])
            while len(new):
                group[new] = True
                new = np.flatnonzero(linked[new].any(0) & ~group)
            open_ &= ~group
            edges += [(int(ids[i]), int(j)) for j in ids[group] if j != ids[i]]
    return pa.table([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], names=["a", "b"])


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Groups of texts that are linked by a Jaccard similarity of 0.75 or more of their shingle sets.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id (the smallest doc_id
    that links reach) and kept (whether it is that one). Null, empty and blank texts have no shingles and
    are linked with nothing. Rows with a null doc_id are kept and in no group.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = staged(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, digest array<long>, bands array<long>, bits array<long>"), "sketches")
    named = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("first_id"))

    firsts = named.join(classes, F.col("doc_id") == F.col("first_id"), "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("key"), *(F.col("bits")[i].alias(f"b{i}") for i in range(4)))
    ties = banded.repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_tie, "a long, b long")
    clusters = connected_components(ties)

    # A cluster of several blocks is compared as pairs of blocks; a set goes to each pair that holds its block.
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"))
    members = clusters.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks")
    near_others = only_likely(docs, members, "doc_id")  # most texts aren't, and stay where they are
    sets = near_others.join(members, "doc_id").mapInArrow(_to_sets, "doc_id long, cluster long, blocks long, shingles binary")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    pairs = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = pairs.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    links = pairs.select("doc_id", "cluster", "low", "high", "shingles").groupBy("cluster", "low", "high").applyInArrow(
        _link, "a long, b long")
    groups = connected_components(links)

    of_class = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    grouped = sketches.withColumn("digest", F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col("digest")))
    return (grouped.join(of_class, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
