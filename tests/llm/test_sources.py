"""Quality rules, mixing, languages, archives and neighbours against plain Python. All texts are made up."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from provenant.llm import nearest_vectors, quality_rules, source_mixing, web_archives, word_languages
from provenant.runtime import run_dir
from tests.llm import models


def test_measures_match_the_plain_reading(spark):
    draw = random.Random(1)
    parts = ["a", "b", "ab", "é", "#", "<|>", " ", " ", "\n", "\t", "\x0b", "\xa0"]
    texts = [None, "", " ", "\n\n", "one two\none two\n one two", "w " * 40, "漢 字 " * 9]
    texts += ["".join(draw.choice(parts) for _ in range(draw.randint(1, 200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for r in quality_rules.score(docs, [F.col("doc_id")]).collect():
        want = models.quality(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_a_source_that_fails_throughout_takes_its_documents_along(spark):
    good, bad = " ".join(map(str, range(30))), "too short"
    rows = [("bad", bad)] * 95 + [("bad", good)] * 5 + [("good", good)] * 100 + [("good", bad)] * 4 + [("small", bad)] * 2 + [("small", good), (None, good), (None, None)]
    docs = spark.createDataFrame([(i, s, t, True) for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string, kept boolean")
    left = quality_rules.keep_good_documents(docs)
    assert left.columns == docs.columns
    assert Counter(r.source for r in left.collect()) == {"good": 100, "small": 1, None: 1}
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def test_sources_are_judged_by_how_they_stand_out(spark):
    counts = {f"usual {i}": (1000, 80 + 10 * i) for i in range(8)} | {"bad": (1000, 700), "unlucky": (3, 3), "fair": (1000, 300), None: (50, 4)}
    rows = [(s, k < failed) for s, (n, failed) in counts.items() for k in range(n)]
    scored = spark.createDataFrame(rows, "source string, base_failed boolean")
    found = quality_rules.judge_sources(scored, run_dir(spark, "test-sources")).collect()
    assert {r.source for r in found if r.source_failed} == {"bad"} and len(found) == len(counts)
    alone = quality_rules.judge_sources(scored.filter("source = 'bad'"), run_dir(spark, "test-sources")).collect()
    assert [r.source_failed for r in alone] == [False]


def test_targets_fill_up_small_sources(spark):
    draw = random.Random(3)
    for n in (1, 2, 7, 40):
        sizes = {f"s{i}": draw.choice([0, 1, 5, 1000, 200_000]) for i in range(n)} | {None: 70, "é": 3}
        found = source_mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
        want = models.targets(sizes)
        assert {r.source: round(r.target, 3) for r in found.collect()} == {s: round(t, 3) for s, t in want.items()}


def test_the_mix_meets_its_targets_evenly(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), "w " * draw.choice([0, 3, 30, 300, 9000])) for i in range(400)] + [(900, "a", None), (901, "d", "w"), (None, "a", "w w")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, source string, text string, size string")
    placed, pieces = source_mixing.mix(docs, run_dir(spark, "test-mix"))
    sources = {r.source: r for r in placed.dropDuplicates(["source"]).collect()}
    taken, by_quarter, by_doc = Counter(), Counter(), Counter()
    found = pieces.collect()
    slots = 1 << max(p.slot for p in found).bit_length()
    for p in found:
        taken[p.source] += p.words
        by_quarter[p.source, 4 * p.slot // slots] += p.words
        by_doc[p.source, p.start] += p.words
    total = sum(r.source_size for r in sources.values())
    assert placed.count() == len(rows)
    for source, r in sources.items():
        assert abs(taken[source] - r.target) <= 2 * max(1, total / source_mixing.LEAST_SLOTS)
        assert all(abs(by_quarter[source, k] - taken[source] / 4) <= 4 * max(1, total / slots) for k in range(4))
    assert all(by_doc[r.source, r.start] <= 3 * r["size"] for r in placed.filter("size > 0").collect())
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert max(Counter(r.doc_id for r in mixed.collect()).values()) <= 3
    assert source_mixing.mixed_documents(docs.limit(0)).count() == 0


def test_small_sources_get_their_targets_beside_large_ones(spark):
    words = 1100 * source_mixing.SLOT_WORDS * source_mixing.LEAST_SLOTS // 1000
    rows = [("large", words // 1000)] * 1000 + [(f"s{i}", i) for i in range(1, 60)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, n int").selectExpr("doc_id", "source", "repeat('w ', n) as text")
    placed, pieces = source_mixing.mix(docs, run_dir(spark, "test-mix"))
    taken = {r.source: r.words for r in pieces.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    assert taken == {r.source: int(r.target) for r in placed.select("source", "target").distinct().collect()}
    assert pieces.groupBy("slot").agg(F.count_distinct("source").alias("n")).filter("n > 1").count() == 0


def test_slots_are_the_points_of_a_run_in_order(spark):
    runs = [(0, 1), (0, 37), (5, 6), (13, 64), (31, 100), (64, 128)]
    rows = [(first, past, nth) for first, past in runs for nth in range(past - first)]
    found = spark.createDataFrame(rows, "first long, past long, nth long").select("first", "past", source_mixing.nth_slot(7).alias("slot")).collect()
    want = [(first, past, slot) for first, past in runs for slot in sorted(int(f"{p:07b}"[::-1], 2) for p in range(first, past))]
    assert sorted(map(tuple, found)) == sorted(want)


def test_no_table_of_slots_is_broadcast(spark):
    docs = spark.range(200).selectExpr("id as doc_id", "'a' as source", "repeat('w ', 100) as text")
    _, pieces = source_mixing.mix(docs, run_dir(spark, "test-mix"))
    plan = pieces._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and "sequence(first" not in plan


def test_mixed_documents_come_in_order_of_their_slots(spark, tmp_path):
    rows = [(i, "abc"[i % 3], "w " * (i % 40)) for i in range(600)] + [(None, "c", "w w w")] * 50
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    _, pieces = source_mixing.mix(docs, run_dir(spark, "test-mix"))
    begun = pieces.filter("first_word = 0").orderBy("slot", "start").collect()
    source_mixing.mixed_documents(docs).write.parquet(f"{tmp_path}/mixed")
    written = [r for part in sorted(tmp_path.glob("mixed/part-*")) for r in spark.read.parquet(str(part)).collect()]
    assert [(r.doc_id, r.source) for r in written] == [(p.doc_id, p.source) for p in begun]


def test_languages_of_held_out_and_switching_texts(spark):
    draw = random.Random(5)
    syllables = {"en": ["the", "ing", "tion", "wh", "and", "er"], "de": ["sch", "ung", "ein", "ü", "und", "cht"], "es": ["ción", "ar", "los", "ñ", "que", "ado"]}
    word = lambda lang: "".join(draw.choice(syllables[lang]) for _ in range(draw.randint(1, 3)))
    rows = [(i, " ".join(word(lang) for _ in range(draw.randint(5, 80))), lang) for i in range(600) for lang in [draw.choice(list(syllables))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = word_languages.fit_languages(docs.filter("doc_id % 3 > 0"))
    found = word_languages.predict_languages(docs.filter("doc_id % 3 = 0"), model, [F.col("doc_id")]).collect()
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)

    both = " ".join([*(word("en") for _ in range(12)), *(word("de") for _ in range(14))])
    odd = spark.createDataFrame([(0, both), (1, None), (2, ""), (3, "12 !? 3"), (4, "½ ²")], "doc_id long, text string")
    switched, *none = word_languages.predict_languages(odd, model, [F.col("doc_id")]).orderBy("doc_id").collect()
    assert [s.lang for s in switched.switches] == ["en", "de"] and abs(switched.switches[1].word - 12) <= 1
    assert [(r.lang_pred, r.score) for r in none] == [("und", 0.0)] * 4
    unlearned = word_languages.predict_languages(odd, word_languages.fit_languages(docs.limit(0)), [F.col("doc_id")])
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


def test_copies_of_a_text_enter_the_sample_once(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(word_languages.Languages, "fit", lambda self, samples: fitted.append(samples) or self)
    rows = [(f"own {i}", "en") for i in range(300)] + [("copied text", "en")] * 700 + [("copied text", "de")] * 2
    word_languages.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(fitted[0]) == sorted([(0, [b"copied", b"text"]), (1, [b"copied", b"text"]), *((1, [b"own", str(i).encode()]) for i in range(300))])


def test_forward_backward_sums_over_all_labellings():
    from itertools import product

    draw = np.random.default_rng(1)
    scores, moves, lengths = draw.normal(size=(7, 3)), draw.normal(size=(3, 3)), np.array([4, 1, 2])
    chance, moved, log_total = word_languages.marginals(scores, lengths, moves)
    want, expected, total = np.zeros((7, 3)), np.zeros((3, 3)), 0.0
    for at, n in ((0, 4), (4, 1), (5, 2)):
        paths = list(product(range(3), repeat=n))
        weight = np.exp([sum(scores[at + i, y] for i, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        total += np.log(weight.sum())
        for p, w in zip(paths, weight / weight.sum()):
            for i, y in enumerate(p):
                want[at + i, y] += w
            for a, b in zip(p, p[1:]):
                expected[a, b] += w
    assert np.allclose(chance, want) and np.allclose(moved, expected) and np.isclose(log_total, total)


def test_archives_hold_each_payload_once(spark):
    rows = [(1, "http://a/ b\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "http://c", "<p>é</p>"), (4, "http://d", None), (5, "http://e", ""), (6, "http://f", "WARC/1.1\r\n\r\n" * 50)]
    folder = run_dir(spark, "test-archives")
    web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    records = web_archives.read_archives(spark, folder).withColumn("payload_bytes", F.length("payload").cast("long"))
    assert {bytes(r.payload).decode() for r in records.collect() if r.payload is not None} == {r[2] or "" for r in rows}
    found = web_archives.resolve_revisits(records.drop("payload"))
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found.collect()} == models.archive([(i, h) for i, _, h in rows])


def test_pages_without_ids_repeated_pages_and_none(spark):
    rows = [(None, None, "a"), (None, None, "b"), (3, None, "b"), (3, None, "b")]
    folder = run_dir(spark, "test-archives")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archives.write_archives(pages, folder)
    found = sorted((str(r.page_id), r.record_type, r.refers_to) for r in web_archives.read_archives(spark, folder).collect())
    assert found == [("3", "response", None), ("3", "response", None), ("None", "response", None), ("None", "revisit", 3)]
    empty = run_dir(spark, "test-archives")
    web_archives.write_archives(pages.limit(0), empty)
    assert web_archives.read_archives(spark, empty).count() == 0


def test_neighbours_are_found(spark):
    draw = np.random.default_rng(7)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(3000, 24)).astype(np.float32))]
    vectors += [(3000 + i, vectors[50][1]) for i in range(40)]
    vectors += [(5000, None), (5050, [0.0] * 24), (5100, [float("nan")] * 24), (5150, [None] * 24), (5200, [float("inf")] * 24), (None, vectors[0][1])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in nearest_vectors.nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(found[r.query_id]) == r.rank
    want = models.neighbours([v for v in vectors if v[0] is not None], lambda i: i % 50 == 0, 5)
    assert found.keys() == want.keys()
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in want[q]}) / 5 for q in want]) >= 0.9
    assert [i for i, _ in found[50]] == [3000, 3001, 3002, 3003, 3004]
    scores = {(q, i): s for q, w in want.items() for i, s in w}
    assert all(abs(s - scores[q, i]) < 1e-12 for q, f in found.items() for i, s in f if (q, i) in scores)


def test_few_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.rank, r.vec_id) for r in nearest_vectors.nearest(frame, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest_vectors.nearest(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_cosines_of_very_large_and_small_vectors():
    data = np.array([[3.0, 4.0], [4.0, 3.0], [-1.0, 2.0]])
    ids = np.arange(3)
    want = sorted(nearest_vectors.VectorBlock(ids, data).nearest(ids, data, 2))
    for size in (2.0**660, 2.0**-660):
        assert sorted(nearest_vectors.VectorBlock(ids, data * size).nearest(ids, data, 2)) == want


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 0.0, 0.0]), (3, [1.0, 0.1, 0.0]), (4, [0.0, 1.0]), (5, [2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest(frame, F.lit(True)).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(a, b) for group in ((0, 1, 4), (2, 3)) for a in group for b in group if a != b}
