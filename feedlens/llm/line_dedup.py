"""Lines that repeat an earlier line of a corpus, exactly or up to a few edits.

Longer lines may differ in more edits, so that a changed word still counts as the same line.
A line has one segment more than the edits allowed, so at least one segment is whole in any line within
reach.  More exactly, one is whole with no more edits before it than segments before it, and no more
edits after it than segments after it.  So every line is indexed by its segments, the first
half placed from its start and the rest from its end, and probes the few places where such a segment
of a line as long as it or shorter can lie.  Lines with room for longer segments need fewer keys:
both lines of a pair pick a piece of each segment by what it says, so it matters little how far edits shift it.  Pairs that meet there and have similar sketches are compared with the banded edit distance
that Spark has built in.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.common import shuffles_freed, written

#: Edits that still count as the same line, by the least characters of the shorter line; still shorter ones must be equal.
THRESHOLDS = {20: 2, 40: 4, 60: 8}
LEAST_CHARS = min(THRESHOLDS)
#: Lengths at which segments grow, so that those of long lines are rarely equal by chance.
LONGER_SEGMENTS = (72, 90, 100, 140, 200, 280, 400)
#: Characters that a piece picked from a segment has at least, so that few lines share it by chance.
LEAST_PIECE = 9
#: Classes of lines under this length have short segments, and need sketches to leave out chance meetings.
SKETCHED_CHARS = 200
#: Columns that hold a sketch.
SKETCH = ["bits_0", "bits_1", "bits_2", "bits_3"]


def length_classes(thresholds: Mapping[int, int]) -> list[tuple[int, int | None, int]]:
    """Least length, the next class's least length (None for the last) and edits allowed, for each class of lines."""
    starts = sorted({*thresholds, *(n for n in LONGER_SEGMENTS if n > min(thresholds))})
    edits = [thresholds[max(n for n in thresholds if n <= start)] for start in starts]
    return list(zip(starts, [*starts[1:], None], edits, strict=True))


def placed_keys(lines: DataFrame, places: list[tuple[int, int]], least: int, size: int) -> DataFrame:
    """``lines`` with a row for each place (segment number and start, from the end if not positive) and the ``key`` of its ``size`` characters."""
    every = F.array(*(F.struct(F.lit(number).alias("number"), F.lit(start).alias("start")) for number, start in places))
    start = F.when(F.col("place.start") > 0, F.col("place.start")).otherwise(F.col("chars") + F.col("place.start"))
    text = F.substring("line", start, F.lit(size))
    return lines.withColumn("place", F.explode(every)).withColumn("key", F.xxhash64(F.lit(least), "place.number", text))


def segment_places(least: int, edits: int) -> tuple[int, list[tuple[int, int]], list[tuple[int, int]]]:
    """Size of a class's segments, where a line is indexed, and where it may hold segments of a line of the class as long as it or shorter."""
    size = least // (edits + 1)
    indexed, probes = [], []
    for number in range(edits + 1):
        after = edits - number
        start, reach = (number * size + 1, number) if number <= after else (1 - (after + 1) * size, after)
        indexed.append((number, start))
        probes += [(number, start + shift) for shift in range(-reach, reach + 1)]
    return size, indexed, probes


def window_size(least: int, edits: int) -> int:
    """Characters of a segment that are left when edits shift it as far as they can."""
    return (least - sum(min(number, edits - number) for number in range(edits + 1))) // (edits + 1)


def picked_keys(lines: DataFrame, least: int, edits: int) -> DataFrame:
    """``lines`` with a row for each ``key`` of a class; lines of the class within reach of each other share at least one.

    A segment that is whole in both lines is shifted by at most ``reach``.  Each line looks at the ``reach`` + 1 windows of
    its segment, so one window of each says the same.  A window's piece starts after its first space if that is near,
    so most windows of a segment share their piece.
    """
    reaches = [min(number, edits - number) for number in range(edits + 1)]
    window = window_size(least, edits)
    spare = max(0, min(window // 3, window - LEAST_PIECE))
    segments = []
    for number, reach in enumerate(reaches):
        before, after = (sum(x) + len(x) * window for x in (reaches[:number], reaches[number:]))
        segments.append(F.struct(F.lit(number).alias("number"), F.lit(reach).alias("reach"), F.lit(before + 1 if number <= edits - number else 1 - after).alias("start")))
    start = F.when(F.col("segment.start") > 0, F.col("segment.start")).otherwise(F.col("chars") + F.col("segment.start"))
    cut = lines.withColumn("segment", F.explode(F.array(*segments))).withColumn("text", F.substring("line", start, F.col("segment.reach") + window))
    shifted = cut.withColumn("shift", F.explode(F.sequence(F.lit(1), F.col("segment.reach") + 1)))
    space = lambda shift: F.instr(F.substring("text", shift, F.lit(spare)), " ")
    # A window whose piece is that of the window before it adds no key.
    new = shifted.where((F.col("shift") == 1) | (space(F.col("shift") - 1) - 1 != space(F.col("shift"))))
    piece = F.substring("text", F.col("shift") + space(F.col("shift")), F.lit(window - spare))
    return new.withColumn("key", F.xxhash64(F.lit(least), "segment.number", piece))


def sketched(lines: DataFrame, below: int) -> DataFrame:
    """``lines`` with the parities of their character pairs in 256 bins, as ``SKETCH``.

    All are 0 for lines of ``below`` characters or more.  An edit replaces at most two pairs by two others, so it changes at most four bits.
    """
    # Short chunks, as finding a character takes longer the further it is from the start.
    chunks = "transform(sequence(1, length(line) - 1, 32), i -> substring(line, i, 33))"
    bins = F.expr(f"flatten(transform({chunks}, x -> transform(sequence(1, length(x) - 1), i -> xxhash64(substring(x, i, 2)) & 255)))")
    part = lambda n: F.expr(f"aggregate(filter(bins, x -> shiftright(x, 6) = {n}), 0L, (bits, x) -> bits ^ shiftleft(1L, cast(x & 63 AS int)))")
    binned = lines.withColumn("bins", F.when(F.length("line") < below, bins).otherwise(F.array().cast("array<bigint>")))
    return binned.withColumns({name: part(n) for n, name in enumerate(SKETCH)}).drop("bins")


def shared_keys(keys: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose key another line has too, if the key's class holds one of them."""
    group = Window.partitionBy("key")
    marked = keys.withColumns({"first_id": F.min("line_id").over(group), "last_id": F.max("line_id").over(group), "any_held": F.max("held").over(group)})
    return marked.where("first_id < last_id AND any_held").select(keys.columns)


def close_pairs(held: DataFrame, others: DataFrame) -> DataFrame:
    """a, b and the edits allowed for lines of both sides that share a key, with similar lengths and, if there, sketches."""
    sketch = [c for c in SKETCH if c in held.columns]
    others = others.select("key", *(F.col(c).alias(f"other_{c}") for c in ("line_id", "chars", *sketch)))
    met = held.join(others, "key").where("other_chars - chars BETWEEN 0 AND allowed AND (chars < other_chars OR line_id < other_line_id)")
    if sketch:
        met = met.where(" + ".join(f"bit_count({c} ^ other_{c})" for c in sketch) + " <= 4 * allowed")
    return written(met.select(F.col("line_id").alias("a"), F.col("other_line_id").alias("b"), "allowed").distinct(), "pairs")


def near_pairs(lines: DataFrame, thresholds: Mapping[int, int]) -> DataFrame:
    """a, b and the edits allowed for pairs of sketched ``lines`` that may be within reach; none that is gets lost.

    Lines with short segments share most keys by chance, so their keys carry sketches from the start.  Most keys of other
    lines are their own, and go before any sketch is added.  Classes take turns, so that the disk holds few keys at a time.
    """
    lines = lines.withColumn("chars", F.length("line"))
    pairs, turns = [], {}
    for least, end, edits in length_classes(thresholds):
        own = F.col("chars") >= least
        within = own if end is None else own & (F.col("chars") < end)
        reached = lines.where(own if end is None else own & (F.col("chars") < end + edits))
        if window_size(least, edits) >= LEAST_PIECE:
            keys = picked_keys(reached, least, edits).select("key", "line_id", "chars", F.lit(edits).alias("allowed"), within.alias("held"))
            turns.setdefault(least < SKETCHED_CHARS, []).append(keys)
        else:
            size, indexed, probes = segment_places(least, edits)
            held = placed_keys(lines.where(within), indexed, least, size).select("key", F.lit(edits).alias("allowed"), "line_id", "chars", *SKETCH)
            pairs.append(close_pairs(held, placed_keys(reached, probes, least, size)))
    for has_sketch, classes in turns.items():
        keys = written(shared_keys(reduce(DataFrame.unionAll, classes)), "keys")
        if has_sketch:
            keys = keys.join(lines.select("line_id", *SKETCH), "line_id")
        pairs.append(close_pairs(keys.where("held"), keys))
    return reduce(DataFrame.unionAll, pairs)


def corpus_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, line_no (from 0), line and its 128-bit digest for every line that isn't blank."""
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line"))
    return lines.where("trim(line) <> ''").withColumn("digest", F.unhex(F.md5("line")))


def repeated_lines(docs: DataFrame, threshold: int | Mapping[int, int] = THRESHOLDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each line that repeats an earlier one: doc_id, line_no, keep_doc_id, keep_line_no and edits.

    Lines are ordered by doc_id (NULL first) and line_no.  An equal earlier line is reported
    with 0 edits; otherwise the first earlier line within ``threshold`` edits.  ``threshold``
    maps the least length of the shorter line to the edits allowed from there on; a number
    holds from ``LEAST_CHARS`` characters on.  Shorter lines must be equal.  Blank lines and NULL
    texts never repeat.  A document that repeats an id counts as the same place, and its lines stay.
    """
    thresholds = threshold if isinstance(threshold, Mapping) else {LEAST_CHARS: threshold}
    lines = corpus_lines(docs, id_col, text_col)
    place = F.struct("doc_id", "line_no")
    long_line = F.when(F.length("line") >= min(thresholds), F.col("line"))
    distinct = lines.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), F.any_value(long_line).alias("line"))
    distinct = sketched(distinct.withColumn("line_id", F.monotonically_increasing_id()), SKETCHED_CHARS + max(thresholds.values()))
    with shuffles_freed(docs.sparkSession):
        distinct = written(distinct, "lines")
        long_lines, first = distinct.where("line IS NOT NULL"), distinct.select("digest", "first", "n")
        pairs = near_pairs(long_lines, thresholds)
        wanted = pairs.select(F.col("a").alias("line_id")).unionAll(pairs.select("b")).distinct()
        texts = written(long_lines.join(wanted, "line_id", "left_semi"), "texts")
        side = lambda name: texts.select(F.col("line_id").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("digest", "line", "first")))
        near = (
            pairs.join(side("a"), "a").join(side("b"), "b")
            .withColumn("edits", F.expr("CASE {} END".format(" ".join(f"WHEN allowed = {n} THEN levenshtein(a_line, b_line, {n})" for n in sorted(set(thresholds.values()))))))
            .where("edits >= 0")
            .select(F.when(F.expr("a_first < b_first"), F.col("b_digest")).otherwise(F.col("a_digest")).alias("digest"), F.struct(F.least("a_first", "b_first").alias("first"), "edits").alias("near"))
            .groupBy("digest").agg(F.min("near").alias("near"))
        )
        near = written(near, "near")
    repeats = first.join(near, "digest", "left").where("n > 1 OR near IS NOT NULL")
    found = lines.select("doc_id", "line_no", "digest").join(repeats, "digest")
    is_first = F.expr("doc_id <=> first.doc_id AND line_no = first.line_no")
    keep = F.when(is_first, F.col("near")).otherwise(F.struct(F.col("first"), F.lit(0).alias("edits")))
    return found.withColumn("keep", keep).where("keep IS NOT NULL").select(
        "doc_id", "line_no", F.col("keep.first.doc_id").alias("keep_doc_id"), F.col("keep.first.line_no").alias("keep_line_no"), "keep.edits"
    )
