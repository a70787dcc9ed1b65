"""The language of each word, and so of each text, by a linear-chain conditional random field.

A word speaks for a language by its affixes, the byte n-grams inside it and the
languages whose lexicon has it; learned transitions between neighbours carry what
one word says over to the next, so a text that switches languages is labelled word
by word. Forward-backward gives each word's probabilities, and their mean is the
text's.

Weights are fitted on the driver to a bounded sample of labelled texts, spliced
into sequences that switch languages as often as SWITCH says.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.texts import map_texts, table

#: Words of a chain; longer texts are several.
CHAIN = 32
#: The sample: labelled texts per language, about, and chains of words taken from each at most.
SAMPLE_TEXTS = 500
SAMPLE_CHAINS = 8
#: Words of the sample that a language's lexicon may have, and the least times each occurs.
LEXICON, LEXICON_TIMES = 5000, 3
#: How likely the next word of a training chain comes from another text.
SWITCH = 0.05
#: Rows of the table of feature weights; features share them by hash.
ROWS = 1 << 16
STEPS, RATE, SHRINK = 60, 0.2, 1e-6

#: Letters, and some signs such as fractions that str.isalpha tells from them.
LETTER = re.compile(r"[^\W\d_]")
MIX = np.uint64(0x9E3779B97F4A7C15)


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weight table for all words, one after another, and how many each has.

    They are the n-grams of two and three bytes, with marks for the word's ends,
    and the prefix and suffix of four.
    """
    marked = np.frombuffer(b"".join(b"^" + w + b"$" for w in words) + b"   ", np.uint8).astype(np.uint64)
    sizes = np.array(list(map(len, words)), np.int64) + 2
    ends = np.cumsum(sizes)
    starts = ends - sizes
    byte = np.uint64(8)
    two = marked[:-1] << byte | marked[1:]
    three = two[:-1] << byte | marked[2:]
    four = three[:-1] << byte | marked[3:]
    # At a word's last places the n-grams reach into the next; they stay short there.
    at = np.arange(len(marked) - 3)[: ends[-1]]
    left = np.repeat(ends, sizes) - at
    grams = np.stack([two[: ends[-1]], np.where(left > 2, three[: ends[-1]], two[: ends[-1]] & np.uint64(0xFF00)), np.zeros(ends[-1], np.uint64)], 1)
    grams[:, 1] += np.uint64(1 << 40)
    grams[starts, 2] = four[starts] + np.uint64(2 << 40)
    last = ends - 1
    grams[last, 2] = four[np.maximum(last - 3, starts)] + np.uint64(3 << 40)
    grams[last, 0] = sizes.astype(np.uint64) + np.uint64(4 << 40)
    return ((grams * MIX) >> np.uint64(48)).astype(np.int64).ravel() % ROWS, sizes * 3


def chains(counts: np.ndarray) -> np.ndarray:
    """Lengths of the chains that texts of so many words are cut into."""
    full, rest = np.divmod(counts, CHAIN)
    parts = np.repeat(CHAIN, full.sum() + len(rest))
    parts[np.cumsum(full + 1) - 1] = rest
    return parts[parts > 0]


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward over many chains at once.

    ``scores`` has a row per word and a column per label, the chains one after
    another. Returns each word's label probabilities, the expected number of each
    transition, and the log of the partition functions' product.
    """
    n, (words, labels) = len(lengths), scores.shape
    steps = int(lengths.max(initial=0))
    step = np.exp(transitions)
    within = np.arange(steps) < lengths[:, None]
    top = scores.max(1, keepdims=True)
    emitted = np.ones((n, steps, labels))
    emitted[within] = np.exp(scores - top)
    forward, scale = np.empty((n, steps, labels)), np.ones((n, steps))
    for t in range(steps):
        now = emitted[:, t] * (forward[:, t - 1] @ step if t else 1.0)
        scale[:, t] = now.sum(1)
        forward[:, t] = now / scale[:, t, None]
    backward, moved = np.ones((n, steps, labels)), np.zeros((labels, labels))
    for t in range(steps - 2, -1, -1):
        goes_on = within[:, t + 1]
        ahead = emitted[:, t + 1] * backward[:, t + 1] / scale[:, t + 1, None]
        backward[goes_on, t] = (ahead @ step.T)[goes_on]
        moved += (forward[goes_on, t].T @ ahead[goes_on]) * step
    both = (forward * backward)[within]
    return both / both.sum(1, keepdims=True), moved, float(np.log(scale[within]).sum() + top.sum())


class Languages:
    """A fitted model: label names, feature weights, lexicons and transitions."""

    def __init__(self, names: list[str]):
        self.names, n = names, len(names)
        self.weights, self.transitions = np.zeros((ROWS, n)), np.zeros((n, n))
        self.lexicon, self.lexicon_weights = {}, np.zeros((n, n))

    def members(self, words: list[bytes]) -> np.ndarray:
        """Which languages' lexicons have each word."""
        none = np.zeros(len(self.names))
        return np.array([self.lexicon.get(w, none) for w in words]).reshape(len(words), -1)

    def score(self, words: list[bytes]) -> np.ndarray:
        rows, counts = features(words)
        starts = np.cumsum(counts) - counts
        return np.add.reduceat(self.weights[rows], starts, axis=0) + self.members(words) @ self.lexicon_weights

    def fit(self, samples: list[tuple[int, list[bytes]]]) -> Languages:
        """Fit to runs of words, each with the number of its language, by gradient steps on the likelihood."""
        labels = np.repeat([i for i, _ in samples], [len(w) for _, w in samples])
        words = list(chain.from_iterable(w for _, w in samples))
        distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
        index, n = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words)), len(self.names)
        names = list(distinct)
        seen = np.bincount(index * n + labels, minlength=len(names) * n).reshape(-1, n)
        for label in range(n):
            often = [i for i in np.argsort(-seen[:, label], kind="stable")[:LEXICON] if seen[i, label] >= LEXICON_TIMES]
            for i in often:
                self.lexicon.setdefault(names[i], np.zeros(n))[label] = 1.0

        # Texts are spliced: a cut now and then, and the pieces in random order.
        draw = np.random.default_rng(1)
        cuts = np.concatenate([[0], np.flatnonzero((np.diff(labels) != 0) | (draw.random(len(words) - 1) < SWITCH)) + 1, [len(words)]])
        order = np.concatenate([np.arange(cuts[i], cuts[i + 1]) for i in draw.permutation(len(cuts) - 1)])
        index, labels = index[order], labels[order]
        lengths = chains(np.array([len(words)]))
        follows = np.ones(len(words), bool)
        follows[np.cumsum(lengths) - lengths] = False
        true = np.eye(n)[labels]
        moves = np.zeros((n, n))
        np.add.at(moves, (labels[:-1][follows[1:]], labels[1:][follows[1:]]), 1)

        rows, counts = features(names)
        owner, starts, members = np.repeat(np.arange(len(names)), counts), np.cumsum(counts) - counts, self.members(names)
        parts = [self.weights, self.lexicon_weights, self.transitions]
        first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        for turn in range(1, STEPS + 1):
            by_word = np.add.reduceat(self.weights[rows], starts, axis=0) + members @ self.lexicon_weights
            guessed, moved, _ = marginals(by_word[index], lengths, self.transitions)
            off = true - guessed
            per_word = np.stack([np.bincount(index, off[:, k], len(names)) for k in range(n)], 1)
            per_row = np.stack([np.bincount(rows, per_word[owner, k], ROWS) for k in range(n)], 1)
            for p, gradient, a, b in zip(parts, (per_row, members.T @ per_word, moves - moved), first, second):
                gradient = gradient / len(words) - SHRINK * p
                a += 0.1 * (gradient - a)
                b += 0.01 * (gradient**2 - b)
                p += RATE * (a / (1 - 0.9**turn)) / (np.sqrt(b / (1 - 0.99**turn)) + 1e-8)
        return self

    def label(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of all words of the texts, one text after another, and their numbers of words."""
        words = [t.decode().lower().encode().split() for t in texts]
        counts = np.array(list(map(len, words)), np.int64)
        distinct: dict[bytes, int] = {}
        index = np.fromiter((distinct.setdefault(w, len(distinct)) for w in chain.from_iterable(words)), np.int64, int(counts.sum()))
        if not len(index):
            return np.zeros((0, len(self.names))), counts
        return marginals(self.score(list(distinct))[index], chains(counts), self.transitions)[0], counts


def fit_languages(docs: DataFrame, text: str = "text", label: str = "lang") -> Languages:
    """A model of the labels in ``docs``, from at most about SAMPLE_TEXTS different texts of each; rows without one are ignored.

    Texts are drawn by hash, so reruns agree. Copies of a text count once.
    """
    labelled = docs.filter(F.col(label).isNotNull() & F.col(text).isNotNull())
    known = labelled.select(F.col(label).alias("label"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    # One row per language.
    counts = {r["label"]: r["texts"] for r in known.groupBy("label").agg(F.count_distinct("hash").alias("texts")).collect()}
    names = sorted(counts)
    if not names:
        return Languages([])
    share = F.create_map(*(F.lit(x) for name in names for x in (name, min(1.0, SAMPLE_TEXTS / counts[name]))))
    draw = F.pmod("hash", F.lit(1 << 20)) / (1 << 20)
    different = known.filter(draw < F.element_at(share, F.col("label"))).dropDuplicates(["label", "hash"])

    def cut(texts: list[bytes]) -> list:
        taken = []
        for t in texts:
            words = t.decode().lower().encode().split()
            starts = range(0, len(words), CHAIN * max(1, -(-len(words) // (CHAIN * SAMPLE_CHAINS))))
            taken.append([b" ".join(words[a : a + CHAIN]) for a in starts])
        return [pa.array(taken, pa.list_(pa.binary()))]

    drawn = map_texts(different, [F.col("label")], "text", lambda: cut, "runs array<binary>")
    sample = sorted((names.index(r["label"]), bytes(run)) for r in drawn.collect() for run in r["runs"])
    return Languages(names).fit([(i, run.split()) for i, run in sample if run]) if any(run for _, run in sample) else Languages([])


def predict_languages(docs: DataFrame, model: Languages, keep: list[Column], text: str = "text") -> DataFrame:
    """``keep``, lang_pred, score and ``switches`` for each row.

    ``score`` is the mean probability of the language over the text's words, and
    ``switches`` has the number of the first word and the language of each run of
    words in one. A text that is null or has no letter is ``und``, with score 0.
    """
    fitted = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = fitted.value
        names = np.array([*model.names, "und"], object)

        def of(texts: list[bytes]) -> list:
            lettered = np.array([any(m[0].isalpha() for m in LETTER.finditer(t.decode())) for t in texts]) & bool(model.names)
            chance, counts = model.label([t if x else b"" for t, x in zip(texts, lettered)])
            ends = np.cumsum(counts)
            owner = np.repeat(np.arange(len(texts)), counts)
            total = np.stack([np.bincount(owner, c, len(texts)) for c in chance.T] or [np.zeros(len(texts))], 1)
            best = np.where(lettered, total.argmax(1), len(model.names))
            score = np.where(lettered, total.max(1) / np.maximum(1, counts), 0.0)
            label = chance.argmax(1) if len(chance) else np.zeros(0, np.int64)
            new = np.ones(len(label), bool)
            new[1:] = (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])
            runs = np.flatnonzero(new)
            spans = pa.StructArray.from_arrays(
                [pa.array(runs - (ends - counts)[owner[runs]], pa.int64()), pa.array(names[label[runs]], pa.string())], names=["word", "lang"]
            )
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[runs], minlength=len(texts)))]).astype(np.int32)
            return [pa.array(names[best], pa.string()), np.minimum(score, 1.0), pa.ListArray.from_arrays(offsets, spans)]

        return of

    return map_texts(docs, keep, text, make, "lang_pred string, score double, switches array<struct<word: bigint, lang: string>>")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them.

    ``held_out`` marks the fourth quarter, by a checksum of the doc_id.
    """
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.filter(~held_out))
    return predict_languages(docs, model, [F.col("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out")]).drop("switches")
