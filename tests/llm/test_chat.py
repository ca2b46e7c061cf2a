import random

from feedlens.llm.chat import format_chats

SCHEMA = "conv_id long, turn long, role string, text string, position int, a string"


def brute_force(rows):
    convs = {}
    for conv, turn, role, text in set(rows):
        if conv is not None:
            convs.setdefault(conv, []).append((turn, role, text))
    key = lambda t: tuple((x is not None, x) if x is not None else (False,) for x in t)
    whole = {c: tuple((r, t) for _, r, t in sorted(turns, key=key)) for c, turns in convs.items()}
    starts = {turns[:n] for turns in whole.values() for n in range(len(turns))}
    out = {}
    for conv in sorted(whole):
        turns = whole[conv]
        if turns not in starts:
            first, copies = out.get(turns, (conv, 0))
            out[turns] = (first, copies + 1)
    render = lambda turns: "".join(f"<|im_start|>{r or 'user'}\n{t or ''}<|im_end|>\n" for r, t in turns)
    return sorted((conv, len(turns), copies, render(turns)) for turns, (conv, copies) in out.items())


def run(spark, rows):
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in format_chats(table).select("conv_id", "n_turns", "n_copies", "text").collect())


def test_matches_brute_force(spark):
    # Made-up chat turns: a few openings, continued at random and logged as snapshots.
    draw = random.Random(5)
    rows = []
    for conv in range(400):
        draw.seed(conv // 4)
        turns = [draw.choice(["hello", "tell me more", "thanks", None, ""]) for _ in range(8)]
        for turn in range(1 + conv % 4 * 2):
            rows.append((conv, turn, "user" if turn % 2 == 0 else "assistant", turns[turn]))
    assert run(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    # Made-up turns with missing parts, a repeated row and a very long text.
    rows = [
        (1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, None, None), (2, 0, "user", "hi"), (3, None, "user", "x" * 200_000),
        (None, 0, "user", "lost"), (4, 0, "user", "hi"), (4, 1, None, ""), (5, 0, "user", "hi"), (5, 1, None, None),
    ]
    found = run(spark, rows)
    assert found == brute_force(rows)
    assert [(r[0], r[2]) for r in found] == [(1, 2), (3, 1), (4, 1)]


def test_empty_table(spark):
    assert run(spark, []) == []
