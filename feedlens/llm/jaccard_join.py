"""Exact Jaccard similarity join of texts on word shingles, in the metric space of their sets.

The Jaccard distance obeys the triangle inequality, which drives the join:

1. Texts without a common shingle are all at distance 1, where pivots can't separate them.  So
   the space is first cut exactly: two sets at or above the threshold share one of their
   first shingles in any fixed order, and each such shingle's smallest set is a pivot.
   Where no set is small enough to link with the next larger ones, those get a pivot of their own.
2. A pivot's region holds every set that shares such a shingle with it.  Small sketches, whose
   distance is never above the true one, first leave out sets that can't link there.  Sets near the pivot
   are linked through it.  A set beyond the threshold can only link to near sets in a window
   of distances to the pivot, so only boundary sets are compared with those.
3. What is left of the region is joined in the same way, around its own next pivot.

No step drops or samples anything, so components are exactly those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import fresh, mixed, text_blocks, words, written
from feedlens.llm.components import connected_components

#: Words of a shingle, and the least similarity of linked texts in percent.
SHINGLE_WORDS = 5
THRESHOLD = 80
#: Buckets that count how common shingles are, and common buckets remembered at most.
BUCKET_BITS = 22
COMMON_BUCKETS = 200_000
#: Sets that one task joins in memory; larger regions are split.
CHUNK = 1_000
#: Sets or groups so common that their details are broadcast: at most this many.
FREQUENT_KEYS = 1_000
#: Bits of the filter that tells which rows can have a key of a small table.
FILTER_BITS = 25
#: Odd factors, one for each place in a shingle.
PLACES = mixed(np.arange(101, 101 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text; a shorter text is one shingle, one without words none."""
    starts, _, fingerprints = words(data, ends)
    first = np.searchsorted(starts, np.concatenate([[0], ends]))
    count = max(len(fingerprints) - SHINGLE_WORDS + 1, 0)
    rolled = np.zeros(count, np.uint64)
    for place, factor in enumerate(PLACES):
        rolled += fingerprints[place : place + count] * factor
    rolled = mixed(rolled)
    sets = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        if end - begin >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[begin : end - SHINGLE_WORDS + 1]))
        else:
            short = (fingerprints[begin:end] * PLACES[: end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            sets.append(mixed(np.array([short] if end > begin else [], np.uint64)))
    return sets


def common_buckets(texts: DataFrame) -> np.ndarray:
    """Which buckets of fingerprints hold unusually many shingles.  They only set the order, never what is compared."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int32)
        for _, data, ends in text_blocks(batches):
            for shingles in shingle_sets(data, ends):
                np.add.at(counts, (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), 1)
        common = np.flatnonzero(counts > 6 + 4 * counts.mean())
        yield pa.RecordBatch.from_arrays([pa.array(common), pa.array(counts[common], pa.int64())], ["bucket", "n"])

    counted = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "bucket").limit(COMMON_BUCKETS).select("bucket").toArrow()
    common = np.zeros(1 << BUCKET_BITS, bool)
    common[rows["bucket"].to_numpy()] = True
    return common


def distances(pivot: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard distance from ``pivot`` to each set, and whether it is linked (decided in whole numbers)."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    merged = np.concatenate(sets)
    place = np.minimum(np.searchsorted(pivot, merged), len(pivot) - 1)
    shared = np.add.reduceat((pivot[place] == merged).astype(np.int64), np.cumsum(sizes) - sizes)
    union = sizes + len(pivot) - shared
    return 1 - shared / union, 100 * shared >= THRESHOLD * union


def boundary_links(edge: list[int], near: np.ndarray, gap: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """A link from each boundary set to one near set, if there is any; near sets are linked among themselves.

    ``gap`` holds the distances to the pivot: by the triangle inequality those of linked sets
    differ by no more than the threshold's distance.
    """
    reach = 1 - THRESHOLD / 100 + 1e-9
    for one in edge:
        window = near[np.abs(gap[near] - gap[one]) <= reach]
        for start in range(0, len(window), 200):
            part = window[start : start + 200]
            linked = distances(sets[one], [sets[i] for i in part])[1]
            if linked.any():
                yield one, int(part[np.argmax(linked)])
                break


def region_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect the sets of a region exactly as all its links do."""
    rest, reach = np.arange(len(sets)), 2 * (1 - THRESHOLD / 100) + 1e-9
    gap = np.zeros(len(sets))
    while len(rest) > 1:
        pivot, rest = rest[0], rest[1:]
        gap[rest], linked = distances(sets[pivot], [sets[i] for i in rest])
        near, rest = rest[linked], rest[~linked]
        yield from ((int(pivot), int(i)) for i in near)
        if len(near):
            yield from boundary_links(rest[gap[rest] <= reach].tolist(), near, gap, sets)


def link_table(ids: np.ndarray, links: list[tuple[int, int]]) -> pa.Table:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])


def unpacked(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls in each of at least twice as many bins, as packed bits.

    Two sketches differ in no more bits than their sets differ in shingles.  XOR-ing the
    halves of a sketch gives the one with half as many bins.
    """
    bins = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bins - 1)).astype(np.int64), minlength=bins) & 1)


def possible_partners(sizes: np.ndarray, sketches: list[np.ndarray]) -> np.ndarray:
    """Which sets of a region may link with another: no set that does is ever left out."""
    order = np.argsort(sizes, kind="stable")
    sizes, sketches = sizes[order], [sketches[i] for i in order]
    folded = [np.bitwise_xor(*np.split(x, 2)) for x in sketches]
    possible = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes[:-1]):
        end = int(np.searchsorted(sizes, size * 100 // THRESHOLD, "right"))
        width = len(sketches[i])
        if end > i + 1:
            others = np.stack([sketches[j] if len(sketches[j]) == width else folded[j] for j in range(i + 1, end)])
            differing = np.bitwise_count(others ^ sketches[i]).sum(axis=1, dtype=np.int64)
            # Similarity s allows a difference of at most (1 - s) / (1 + s) of both sizes together.
            close = differing * (100 + THRESHOLD) <= (100 - THRESHOLD) * (size + sizes[i + 1 : end])
            possible[i + 1 : end] |= close
            possible[i] |= close.any()
    return order[possible]


def filter_region(table: pa.Table) -> pa.Table:
    sketches = [np.frombuffer(x, np.uint8) for x in table["sketch"].to_pylist()]
    return table.select(["pivot", "class"]).take(np.sort(possible_partners(table["n_shingles"].to_numpy(), sketches)))


def join_region(table: pa.Table) -> pa.Table:
    return link_table(table["class"].to_numpy(), list(region_links(unpacked(table))))


def large_region_links(large: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of regions with too many sets for one task.

    One pass measures every set against the pivot, dealt over many tasks.  Near sets are
    then settled but for boundary sets, which meet them in blocks.  The sets beyond meet each
    other in pairs of blocks.
    """
    of_pivot = sets.select(F.col("class").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    dealt = lambda count, seed=1: F.pmod(F.xxhash64(F.lit(seed), "class"), F.greatest(count, F.lit(1))).cast("int")
    chunks = lambda n: F.ceil(F.col(n) / CHUNK).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1))
    sizes = written(large.groupBy("pivot").agg(F.count(F.lit(1)).alias("n")), "sizes")
    pivots = sizes.join(of_pivot, "pivot").select("pivot", every(chunks("n")).alias("part"), "pivot_shingles")
    members = large.join(sizes, "pivot").join(sets, "class").select("pivot", dealt(chunks("n")).alias("part"), "class", "shingles")

    def measure(_key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        gap, linked = distances(np.frombuffer(left["pivot_shingles"][0].as_py(), np.uint64), unpacked(right)) if right.num_rows else ([], [])
        return pa.table([right["pivot"], right["class"], pa.array(gap, pa.float64()), pa.array(linked, pa.bool_())], ["pivot", "class", "gap", "near"])

    keys = ["pivot", "part"]
    measured = pivots.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(measure, "pivot long, class long, gap double, near boolean")
    measured = written(measured, "measured")
    reach = 2 * (1 - THRESHOLD / 100) + 1e-9
    is_edge = F.expr("NOT near") & (F.col("gap") <= reach)
    counts = measured.groupBy("pivot").agg(F.count_if("near").alias("nears"), F.count_if(is_edge).alias("edges"), F.count_if(~F.col("near")).alias("beyond"))
    rest = written(measured.join(counts, "pivot").join(sets, "class"), "rest")

    near = rest.where("near AND edges > 0").select("*", dealt(chunks("nears")).alias("u"), every(chunks("edges")).alias("v"))
    edge = rest.where(is_edge & (F.col("nears") > 0)).select("*", every(chunks("nears")).alias("u"), dealt(chunks("edges")).alias("v"))

    def meet(table: pa.Table) -> pa.Table:
        flags, gap = table["near"].to_numpy(), table["gap"].to_numpy()
        found = boundary_links(np.flatnonzero(~flags).tolist(), np.flatnonzero(flags), gap, unpacked(table))
        return link_table(table["class"].to_numpy(), list(found))

    columns = ["pivot", "u", "v", "class", "gap", "near", "shingles"]
    across = near.select(*columns).unionAll(edge.select(*columns)).groupBy("pivot", "u", "v").applyInArrow(meet, "a long, b long")
    block = rest.where("NOT near").withColumn("own", dealt(chunks("beyond"))).withColumn("other", every(chunks("beyond")))
    paired = block.select("pivot", F.least("own", "other").alias("u"), F.greatest("own", "other").alias("v"), "class", "shingles")
    beyond = paired.groupBy("pivot", "u", "v").applyInArrow(join_region, "a long, b long")
    return measured.where("near").select(F.col("pivot").alias("a"), F.col("class").alias("b")).unionAll(across).unionAll(beyond)


def with_details(rows: DataFrame, details: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns of ``details``, which holds each key once and, as ``count``, how many rows have it.

    Keys that a large share of all rows have are broadcast, so no task gets all rows of one.
    As each takes up that share, there are at most ``FREQUENT_KEYS`` of them.
    """
    total = details.agg(F.sum(count)).first()[0] or 0
    frequent = F.broadcast(details.where(F.col(count) * FREQUENT_KEYS >= total))
    others = rows.join(frequent.select(key), key, "left_anti")
    return rows.join(frequent, key).unionByName(others.join(details, key))


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be one of ``keys`` (one column of the same type), and those where it surely isn't.

    The filter behind this is broadcast and of bounded size, so large rows that match nothing need no shuffle.
    """
    place = lambda value: F.pmod(F.xxhash64(value), F.lit(1 << FILTER_BITS))
    placed, word, bits = (fresh(rows, name) for name in ("place", "word", "bits"))
    words = keys.select(place(F.col(keys.columns[0])).alias("at")).groupBy(F.expr("at div 64").alias(word))
    words = words.agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 AS int)))").alias(bits))
    checked = rows.withColumn(placed, place(key)).withColumn(word, F.expr(f"{placed} div 64")).join(F.broadcast(words), word, "left")
    possible = F.expr(f"coalesce(shiftright({bits}, cast({placed} % 64 AS int)) & 1L, 0L) = 1")
    return checked.where(possible).drop(placed, word, bits), checked.where(~possible).drop(placed, word, bits)


def document_name(doc_id: Column, text: Column) -> Column:
    """What tells documents apart: the id, or a digest of the text where the id is NULL."""
    return F.coalesce(doc_id.cast("long").cast("string"), F.md5(F.coalesce(text, F.lit(""))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Two texts link when their sets of distinct five-word shingles (A-Z as a-z) have a Jaccard
    similarity of at least 0.8; component_id is the smallest id that links reach.  A text of
    fewer words is one shingle.  NULL, empty and blank texts have none and link with nothing.
    Rows that repeat an id get the component of their own text.  A NULL id is never a
    component's name unless its component has no other.
    """
    return text_groups(docs, id_col, text_col).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def text_groups(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, digest (of texts with a NULL id), n_shingles, and the smallest id and digest of its group for every row."""
    digest = F.when(F.col(id_col).isNull(), document_name(F.col(id_col), F.col(text_col)))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), digest.alias("digest"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(np.packbits(common_buckets(texts)))

    def class_of(shingles: np.ndarray) -> int:
        """A fingerprint of the whole set, so that equal sets are one class."""
        return int(mixed(np.array([mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, ends in text_blocks(batches):
            sets = shingle_sets(data, ends)
            classes = pa.array([class_of(x) if len(x) else None for x in sets], pa.int64())
            sketches = pa.array([parity_sketch(x).tobytes() if len(x) else None for x in sets], pa.binary())
            columns = [block.column("doc_id"), block.column("digest"), pa.array(list(map(len, sets)), pa.int64()), classes, sketches]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "n_shingles", "class", "sketch"])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_common = np.unpackbits(common.value).astype(bool)
        for _, data, ends in text_blocks(batches):
            tokens, classes, sizes, leads, seen = [], [], [], [], set()
            for shingles in shingle_sets(data, ends):
                name = class_of(shingles) if len(shingles) else None
                if name is None or name in seen:
                    continue
                seen.add(name)
                late = is_common[(shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
                length = len(shingles) + (-THRESHOLD * len(shingles)) // 100 + 1
                tokens.append(np.concatenate([shingles[~late], shingles[late]])[:length])
                classes.append(np.full(length, name))
                sizes.append(np.full(length, len(shingles), np.int32))
                # The smaller of two linked sets has their first common shingle even earlier.
                leads.append(np.arange(length) <= len(shingles) + (-2 * THRESHOLD * len(shingles)) // (100 + THRESHOLD))
            if tokens:
                columns = [np.concatenate(tokens).view(np.int64), *map(np.concatenate, (classes, sizes, leads))]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["token", "class", "size", "leads"])

    summary = written(texts.mapInArrow(summarize, "doc_id long, digest string, n_shingles long, class long, sketch binary"), "summary")
    tokens = texts.mapInArrow(prefixes, "token long, class long, size int, leads boolean")
    # A window moves each shingle once; a join with the pivots would move it twice and cut the texts again.
    by_size = Window.partitionBy("token").orderBy("size", "class")
    smaller = F.last(F.when(F.col("leads"), F.col("size")), ignorenulls=True).over(by_size.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(100 * smaller.cast("long") < THRESHOLD * F.col("size").cast("long"), F.lit(True))
    first = F.last(F.when(F.col("apart"), F.col("class")), ignorenulls=True)
    pivots = tokens.withColumn("apart", apart).withColumn("pivot", first.over(by_size.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    members = written(pivots.where("class <> pivot").select("pivot", "class").distinct(), "members")

    sizes = members.groupBy("pivot").agg((F.count(F.lit(1)) >= CHUNK).alias("is_large"))
    sized = written(members.join(sizes, "pivot"), "regions")
    small = sized.where("NOT is_large").select("pivot", "class")
    large = sized.where("is_large").select("pivot", "class")
    whole = small.unionAll(small.select("pivot", F.col("pivot").alias("class")).distinct())
    sketches = summary.where("class IS NOT NULL").dropDuplicates(["class"]).select("class", "n_shingles", "sketch")
    possible = written(whole.join(sketches, "class").groupBy("pivot").applyInArrow(filter_region, "pivot long, class long"), "possible")

    involved = possible.select("class").unionAll(large.select("class")).unionAll(large.select("pivot")).distinct()
    copies = [F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"), F.min("digest").alias("digest")]
    classes = written(summary.where("class IS NOT NULL").groupBy("class").agg(*copies), "classes")
    owners = classes.join(involved, "class", "left_semi").select(F.coalesce(F.col("doc_id").cast("string"), "digest"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, ends in text_blocks(batches):
            sets = [x for x in shingle_sets(data, ends) if len(x)]
            yield pa.RecordBatch.from_arrays([pa.array(list(map(class_of, sets)), pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], ["class", "shingles"])

    wanted, _ = split_by_keys(texts, F.coalesce(F.col("doc_id").cast("string"), "digest"), written(owners, "owners"))
    packed = wanted.mapInArrow(pack, "class long, shingles binary")
    sets = written(packed.dropDuplicates(["class"]), "sets")
    links = possible.join(sets, "class").groupBy("pivot").applyInArrow(join_region, "a long, b long")
    if not large.isEmpty():
        links = links.unionAll(large_region_links(large, sets))

    groups = connected_components(links).select(F.col("node").alias("class"), F.col("component").alias("group"))
    grouped = written(classes.join(groups, "class", "left").withColumn("group", F.coalesce("group", "class")), "grouped")
    least = [F.count(F.lit(1)).alias("members"), F.min("doc_id").alias("component_id"), F.min("digest").alias("least_digest")]
    names = written(grouped.groupBy("group").agg(*least), "names")
    named = written(with_details(grouped.select("class", "n", "group"), names, "group", "members").drop("group", "members"), "named")
    found = with_details(summary.drop("sketch").where("class IS NOT NULL"), named, "class", "n")
    blank = summary.where("class IS NULL").withColumns({"component_id": F.lit(None).cast("long"), "least_digest": F.lit(None).cast("string")})
    columns = ["doc_id", "digest", "n_shingles", "component_id", "least_digest"]
    return found.select(*columns).unionAll(blank.select(*columns))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id.

    Texts with a NULL id stay only when no document of their group has an id, and then one of them does.
    """
    other = fresh(docs, "dropped")
    is_copy = "doc_id <> component_id OR (doc_id IS NULL AND (component_id IS NOT NULL OR digest <> least_digest))"
    name = F.coalesce(F.col("doc_id").cast("string"), "digest")
    dropped = text_groups(docs, id_col, text_col).where(is_copy).select(name.alias(other)).distinct()
    dropped, name = written(dropped, "dropped"), document_name(F.col(id_col), F.col(text_col))
    suspects, others = split_by_keys(docs, name, dropped)
    return others.unionAll(suspects.join(dropped, name == F.col(other), "left_anti"))
