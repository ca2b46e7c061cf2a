import random
import re
import time

import pytest
from pyspark.sql import functions as F

from feedlens.llm.common import shuffles_freed
from feedlens.llm.line_dedup import THRESHOLDS, near_pairs, picked_keys, repeated_lines, sketched


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def brute_force(rows, threshold):
    first = {}
    places = sorted((i, n, line) for i, text in rows for n, line in enumerate((text or "").split("\n")) if line.strip(" "))
    for i, n, line in places:
        first.setdefault(line, (i, n))
    out = []
    for i, n, line in places:
        if first[line] != (i, n):
            out.append((i, n, *first[line], 0))
            continue
        near = [(place, distance(line, other)) for other, place in first.items() if place < (i, n) and len(line) >= 20 <= len(other) and abs(len(line) - len(other)) <= threshold and distance(line, other) <= threshold]
        if near:
            out.append((i, n, *min(near)[0], min(near)[1]))
    return sorted(out)


@pytest.mark.parametrize("threshold", [1, 2, 3])
def test_matches_brute_force(spark, threshold):
    # Made-up lines: a few bases with random edits, so many pairs lie on both sides of the threshold.
    draw = random.Random(threshold)
    bases = ["".join(draw.choice("abcd é") for _ in range(draw.randrange(18, 30))) for _ in range(8)]

    def line():
        chars = list(draw.choice(bases))
        for _ in range(draw.randrange(4)):
            at = draw.randrange(len(chars))
            chars[at : at + draw.randrange(2)] = draw.choice(["", "x", "y"])
        return "".join(chars)

    rows = [(i, "\n".join(line() for _ in range(4))) for i in range(60)] + [(100, None), (101, ""), (102, "a\n \n\na"), (103, "z" * 50_000)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, line string, digest int")
    assert sorted(map(tuple, repeated_lines(docs, threshold).collect())) == brute_force(rows, threshold)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "same"), (5, "same"), (6, "x"), (6, "x")], "doc_id long, text string")
    assert [tuple(r) for r in repeated_lines(docs).collect()] == [(5, 0, None, 0, 0)]
    assert repeated_lines(docs.limit(0)).count() == 0


def test_changed_words(spark):
    # Made-up lines: the edits allowed grow with the shorter line, also where two lengths with different limits meet.
    draw = random.Random(5)
    limits = {20: 2, 40: 4, 60: 8}
    bases = ["".join(draw.choice("abcdefgh ") for _ in range(n)) for n in (22, 39, 41, 58, 61, 66, 99, 103, 198, 205, 399, 420)]

    def line(base, edits):
        chars = list(base)
        for _ in range(edits):
            at = draw.randrange(len(chars))
            chars[at : at + draw.randrange(2)] = draw.choice(["", "x", "y"])
        return "".join(chars)

    lines = [line(base, edits) for base in bases for edits in (0, 1, 2, 3, 4, 5, 7, 8, 9, 10)]
    lines += ["the committee will publish its final report on the new harbour next spring", "the committee will publish its annual report on the new harbour next spring"]
    draw.shuffle(lines)
    expected = {}
    for n, one in enumerate(lines):
        for place, other in enumerate(lines[:n]):
            allowed = max((k for least, k in limits.items() if least <= min(len(one), len(other))), default=0)
            if n not in expected and abs(len(one) - len(other)) <= allowed and distance(one, other) <= allowed and one not in lines[:n]:
                expected[n] = (place, distance(one, other))
        if one in lines[:n]:
            expected[n] = (lines.index(one), 0)
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    found = {r.line_no: (r.keep_line_no, r.edits) for r in repeated_lines(docs).collect()}
    assert found == expected
    assert max(edits for _, edits in found.values()) == 8


@pytest.mark.parametrize("least", [100, 140, 200, 400])
def test_long_lines_share_one_of_few_keys(spark, least):
    # Made-up lines of short words; every second one is the line before it with 8 edits, and is never shorter.
    draw = random.Random(least)
    lines = []
    for _ in range(150):
        line = "".join(draw.choice("abcdefgh  ") for _ in range(least + draw.randrange(20)))
        chars = list(line)
        for _ in range(8):
            at = draw.randrange(len(chars))
            chars[at : at + draw.randrange(2)] = "x"
        lines += [line, "".join(chars)]
    rows = spark.createDataFrame([(n // 2, n % 2, line, len(line)) for n, line in enumerate(lines)], "pair long, side int, line string, chars int")
    keys = picked_keys(rows, least, 8).select("pair", "side", "key").collect()
    sides = [{(r.pair, r.key) for r in keys if r.side == side} for side in (0, 1)]
    assert {pair for pair, _ in sides[0] & sides[1]} == set(range(150))
    assert len(keys) <= 25 * len(lines)
    assert least < 200 or len(keys) <= 16 * len(lines)


def test_unrelated_short_lines_are_rarely_compared(spark):
    # Made-up lines that share a phrase in the middle and nothing else.
    draw = random.Random(3)
    text = lambda n: "".join(draw.choice("eeettaaooiinnsshhrrdlucmfwyg   ") for _ in range(n))
    lines = [text(26) + " according to " + text(24) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    assert near_pairs(sketched(rows, 208), THRESHOLDS).count() == 0


def test_shuffles_leave_the_disk(spark, tmp_path):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    stored = lambda: set(re.findall(r"shuffle_\d+_\d+_\d+\.data", blocks.getAllFiles().mkString(" ")))
    held = stored()
    with shuffles_freed(spark):
        spark.range(1000).groupBy(F.col("id") % 7).count().write.parquet(str(tmp_path / "counts"))
    until = time.monotonic() + 20
    while stored() - held and time.monotonic() < until:
        time.sleep(0.1)
    assert not stored() - held
    assert spark.conf.get(key) == before
