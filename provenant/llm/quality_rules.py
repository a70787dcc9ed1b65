"""Quality rules per document, and what they say about whole sources.

Each text is measured and judged by base rules. A source is judged as a whole, too:
its failure rate is shrunk by a beta prior fitted to all other sources, so a few bad
documents don't condemn a small one. It fails if the rate stands out from theirs and
its documents are more likely bad than good; the verdict goes back to all of them.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.texts import map_texts, table
from provenant.runtime import materialize, run_dir

#: Texts with fewer words fail.
LEAST_WORDS = 20
#: So do those with more than this percentage of their words in repeated windows.
REPEATED_PERCENT = 30
#: Words of a window.
WINDOW = 8
#: A source is rejected from this shrunk failure rate on, if it also lies so many standard deviations above the others.
SOURCE_FAILURES = 0.5
STANDS_OUT = 3
#: Documents that the prior weighs as much as, at most.
MOST_PRIOR = 100

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

COUNTED = [c.split()[0] for c in COUNTS.split(", ")]

BYTES = np.arange(256)
#: Bytes that begin a character of a word, and the symbols counted.
IN_WORD = ((BYTES & 0xC0) != 0x80) & (BYTES != 0x20) & ((BYTES < 0x09) | (BYTES > 0x0D))
SYMBOL = np.isin(BYTES, list(b"#*$%&|<>"))

#: Odd multiplier for hashes of windows, modulo 2**64.
MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[list[bytes]]) -> np.ndarray:
    """Per text, the words that lie in a window found twice or more in it.

    Windows are compared by 64-bit hashes, those of all texts of a slice at once.
    """
    counts = np.array(list(map(len, words)), np.int64)
    n = int(counts.sum())
    if n < WINDOW:
        return np.zeros(len(words), np.int64)
    hashes = np.fromiter(map(hash, chain.from_iterable(words)), np.int64, n).view(np.uint64)
    text = np.repeat(np.arange(len(words)), counts)
    windows = text[: n - WINDOW + 1].astype(np.uint64)
    for k in range(WINDOW):
        windows = windows * MIX + hashes[k : n - WINDOW + 1 + k]
    start = np.flatnonzero(text[: n - WINDOW + 1] == text[WINDOW - 1 :])
    windows = windows[start]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(words), np.int64)
    start = start[np.isin(windows, twice)]
    edges = np.zeros(n + 1, np.int64)
    edges[start] += 1
    edges[start + WINDOW] -= 1
    return np.bincount(text[np.cumsum(edges[:-1]) > 0], minlength=len(words)).astype(np.int64)


def measure(texts: list[bytes]) -> list[np.ndarray]:
    """The columns of COUNTS for each text."""
    words = [t.split() for t in texts]
    raw = np.frombuffer(b"".join(texts) + b" ", np.uint8)
    ends = np.cumsum(list(map(len, texts)), dtype=np.int64)
    within = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags[raw], dtype=np.int64)])[np.concatenate([[0], ends])])
    repeated_lines = []
    for t in texts:
        lines = [x for x in t.split(b"\n") if x and not x.isspace()]
        repeated_lines.append(len(lines) - len(set(lines)))
    return [np.array(list(map(len, words)), np.int64), within(IN_WORD), within(SYMBOL), np.array(repeated_lines, np.int64), repeated_words(words)]


def score(docs: DataFrame, keep: list[Column], text: str = "text", returned: str | None = None) -> DataFrame:
    """``keep``, the columns of COUNTS and ``base_failed`` for each row; the text itself as ``returned``, if named.

    A null text has no words. Repeated rows are each scored for themselves.
    """
    scored = map_texts(docs, keep, text, lambda: measure, COUNTS, returned)
    return scored.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words")))


def judge_sources(scored: DataFrame, folder: str) -> DataFrame:
    """One row per source of ``scored`` (source, base_failed): its shrunk failure rate and ``source_failed``.

    The prior's mean is the failure rate of all other sources, and its strength comes
    from how far their rates spread beyond chance (method of moments). Rows without
    a source are one of their own. A single source has no others to stand out from.
    """
    n, failures = F.col("n"), F.col("failures")
    sources = materialize(
        scored.groupBy("source").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("double")).alias("failures")), folder
    )
    sums = {"sources": F.lit(1), "documents": n, "failed": failures, "squares": n * n, "spread": failures * failures / n}
    total = sources.agg(*(F.sum(c).alias(k) for k, c in sums.items())).first()
    others = {k: F.lit(float(total[k] or 0)) - c for k, c in sums.items()}
    documents = F.greatest(others["documents"], F.lit(1.0))
    mean = others["failed"] / documents
    chance = mean * (1 - mean)
    # Variance between sources: what is left of the spread after binomial noise.
    left = others["spread"] - others["failed"] * mean - (others["sources"] - 1) * chance
    between = left / F.greatest(documents - others["squares"] / documents, F.lit(1.0))
    strength = F.when(between > chance / (MOST_PRIOR + 1), F.greatest(chance / between - 1, F.lit(1.0))).otherwise(F.lit(float(MOST_PRIOR)))
    fitted = sources.withColumns({"mean": mean, "chance": chance, "strength": strength})
    judged = fitted.withColumn("failure_rate", (failures + F.col("mean") * F.col("strength")) / (n + F.col("strength")))
    far = F.col("failure_rate") > F.col("mean") + STANDS_OUT * F.sqrt(F.col("chance") / (F.col("strength") + 1))
    alone = F.lit((total["sources"] or 0) < 2)
    return judged.select("source", "n", "failures", "failure_rate", (~alone & far & (F.col("failure_rate") >= SOURCE_FAILURES)).alias("source_failed"))


def with_verdicts(scored: DataFrame, sources: DataFrame) -> DataFrame:
    """``scored`` with ``kept``: neither the document nor its source failed."""
    failed = sources.filter("source_failed").select(F.col("source").alias("failed_source"), F.lit(True).alias("in_failed_source"))
    joined = scored.join(failed, scored["source"].eqNullSafe(failed["failed_source"]), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("in_failed_source").isNull()).drop("failed_source", "in_failed_source")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, source and any others) that the rules keep, unchanged."""
    folder = run_dir(docs.sparkSession, "quality-rules")
    rest = F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("rest")
    # Written once with their texts, so that each is measured once.
    scored = materialize(score(docs, [rest, F.col("source")], returned="text").drop(*COUNTED), f"{folder}/scores")
    judged = with_verdicts(scored, judge_sources(scored, f"{folder}/sources"))
    return judged.filter("kept").select(*(F.col(c if c == "text" else f"rest.`{c}`") for c in docs.columns))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    folder = run_dir(spark, "quality-rules")
    scored = materialize(score(table(spark, root, "documents"), [F.col("doc_id"), F.col("source")]), f"{folder}/scores")
    return with_verdicts(scored, judge_sources(scored, f"{folder}/sources")).drop("source")
