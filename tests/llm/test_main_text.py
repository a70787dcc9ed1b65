"""Main text of made-up pages, and the minimum cut against all labellings."""

import itertools
import random

from provenant.llm import main_text


def cost(labels, scores, edges):
    against = sum(abs(s) for s, x in zip(scores, labels) if (s > 0) != x and s)
    return against + sum(c for (i, j), c in edges.items() if labels[i] != labels[j])


def test_no_labelling_is_cheaper():
    draw = random.Random(8)
    for _ in range(400):
        n = draw.randint(1, 9)
        scores = [draw.randint(-12, 12) for _ in range(n)]
        edges = {(i, j): draw.randint(1, 12) for i, j in itertools.combinations(range(n), 2) if draw.random() < 0.5}
        best = min(cost(x, scores, edges) for x in itertools.product((True, False), repeat=n))
        assert cost(main_text.minimum_cut(scores, edges), scores, edges) == best


def test_a_long_page_of_uncertain_blocks():
    n = 60_000
    labels = main_text.minimum_cut([3 if i % 2 else -2 for i in range(n)], {(i, i + 1): 20 for i in range(n - 1)})
    assert all(labels)


SENTENCE = "The river rose over night, and by morning the lower road was under water."

WITH_ARTICLE = f"""<!DOCTYPE html><html><head><title>Flood</title><script>var x = "<p>no</p>";</script></head><body class="has-sidebar">
<header><a href="/">The Daily Made-Up</a></header><nav><ul><li><a href="/a">News</a><li><a href="/b">Sport</a></ul></nav>
<article><header><h1>Flood &amp; rain</h1></header><p>{SENTENCE}<p>Short.<div class="ad-slot">Buy   boots now, they are the best boots you can get.</div>
<p>It <b>was</b>\n the third<br>time.</p><ul><li>one boat was lost</li><li>nobody was hurt</li></ul><footer>Share this</footer></article>
<section id="comments"><p>{SENTENCE} I saw it myself, and it was worse than they say.</p></section>
<aside><p>{SENTENCE}</p></aside><form><label>Your mail</label><input name="m"><button>Send</button></form>
<div class="cookie-notice"><p>{SENTENCE}</p></div><footer>&copy; 2020</footer></body></html>"""

PLAIN = f"""<body><div id="menu"><a href="/1">Home</a> <a href="/2">Archive</a></div><div class="story"><h2>Flood</h2>
<div>{SENTENCE} {SENTENCE}</div><div>Yes.</div><div>{SENTENCE} {SENTENCE}</div></div><div><a href="/3">Older</a> | <a href="/4">Newer</a></div>
<div style="display: none">{SENTENCE}</div>"""


def test_pages(spark):
    pages = [
        (1, WITH_ARTICLE, "Flood & rain\n" + SENTENCE + "\nShort.\nIt was the third time.\none boat was lost\nnobody was hurt"),
        (2, PLAIN, f"Flood\n{SENTENCE} {SENTENCE}\nYes.\n{SENTENCE} {SENTENCE}"),
        (3, None, ""),
        (4, "", ""),
        (5, "<nav>Home</nav><script>unclosed", ""),
        (6, "<article><p>" + "word " * 400_000 + "</article>", " ".join(["word"] * 400_000)),
        (7, "<article>" + f"<div><p>{SENTENCE}" * 20_000, "\n".join([SENTENCE] * 20_000)),
        (None, WITH_ARTICLE[: WITH_ARTICLE.index("Short")], "Flood & rain\n" + SENTENCE),
    ]
    rows = spark.createDataFrame([(i, html, "x") for i, html, _ in pages + pages[:1]], "page_id long, html string, n string")
    found = main_text.extract_text(rows, ["page_id", "n"]).collect()
    assert len(found) == len(pages) + 1
    for row, (i, _, text) in zip(sorted(found, key=lambda r: (r.page_id is None, r.page_id)), sorted(pages + pages[:1], key=lambda p: (p[0] is None, p[0]))):
        assert (row.page_id, row.text, row.n_chars) == (i, text, len(text))
    assert main_text.extract_text(rows.limit(0), ["page_id"]).collect() == []
