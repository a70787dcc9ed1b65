"""Near-duplicates, repeated lines and connected components against plain Python. All texts are made up."""

import random

import numpy as np
import pytest

from provenant.llm import line_dedup
from tests.llm import models

LONG = "a line that is long enough to count"


def family(draw, words, n, edits):
    """Copies of one random text, each with up to ``edits`` words replaced."""
    base = [draw.choice(words) for _ in range(60)]
    for _ in range(n):
        text = list(base)
        for _ in range(draw.randint(0, edits)):
            text[draw.randrange(len(text))] = draw.choice(words)
        yield " ".join(text)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    out = [None, "", " \n\t", "one", "One", "one two", "ONE  two\n", "é É", LONG]
    for n, edits in ((2, 1), (5, 3), (40, 4), (300, 5)):
        out += family(draw, words, n, edits)
    shared = " ".join(draw.choice(words) for _ in range(30))
    out += [f"{shared} " + " ".join(draw.choice(words) for _ in range(draw.randint(1, 60))) for _ in range(150)]
    draw.shuffle(out)
    return list(enumerate(out, 10))


def test_lines_match_the_plain_reading(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "LONG_RUN", 12)
    draw = random.Random(8)
    lines = [LONG, LONG.upper(), f"  {LONG}\t", "short", "", "twenty code points é", "nineteen characters", *(f"a passage of some length {i}" for i in range(30))]
    docs = [(i, "\n".join(draw.choice(lines) for _ in range(draw.randint(1, 150)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "\n"), (103, "\r\n")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, bits string")
    bitmaps = line_dedup.drop_bitmaps(frame, line_dedup.run_dir(spark, "test"))
    kept = {r.doc.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in line_dedup.keep_lines(frame, bitmaps).collect()}
    assert kept == {i: (n, lost, text) for i, n, lost, text in models.kept_lines(docs)}


def test_dropping_lines_keeps_the_columns(spark):
    docs = spark.createDataFrame([(i, f"own {i}\n{LONG}", 5, "a") for i in range(3)] + [(None, None, None, None)], "doc_id long, text string, n_chars long, lines string")
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, (tuple(r) for r in left.collect()))) == sorted(
        map(str, [(0, "own 0", 5, "a"), (1, "own 1", 5, "a"), (2, f"own 2\n{LONG}", 5, "a"), (None, None, None, None)])
    )
