"""How the tokens of two tokenizers overlap, and how usual each overlap is.

The ends of a text's tokens are byte offsets, ascending for either tokenizer.
Merging the two lists cuts the text into stretches that lie in one token of each:
those are the links. Where both lists have the same end, a group of tokens closes.

1. Merging follows a path through the grid of both lists. Diagonals cut it into
   pieces of equal work, each found by binary search, so that a piece needs nothing
   of the others. A cut between equal ends moves behind them, so groups stay whole.
2. A block of texts lists its distinct id pairs once, and its links as places in that
   list. Only the lists are shuffled to count the pairs of the whole corpus.
3. The counts return to their blocks, and each text adds up those of its links.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from provenant.llm.texts import map_batches, slices, table
from provenant.llm.vocabularies import WHITE, load, memo, shipped, tokenizer_path
from provenant.runtime import materialize, run_dir

#: Ends that one piece of the merge path covers.
PIECE_ENDS = 1 << 16

#: Neither tokenizer joins a character to the space behind it, so texts are encoded in parts cut there.
CUT = re.compile(f"(?<=[^{WHITE}])(?= )")

#: Bytes of text in a block.
BLOCK_BYTES = 1 << 20

#: Words whose ids a task remembers.
MEMO_WORDS = 200_000

#: Words that a library encodes in one call.
BATCH = 4096

TOTALS = ["n_a", "n_b", "n_groups", "n_links"]
RESULT = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def path_cuts(a: np.ndarray, b: np.ndarray, work: int) -> list[tuple[int, int]]:
    """Where each piece of the merge of ``a`` and ``b``, both ascending, begins in them; the last entry is the end."""
    cuts = [(0, 0)]
    for diagonal in range(work, len(a) + len(b), work):
        low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
        while low < high:
            i = (low + high) // 2
            low, high = (i + 1, high) if a[i] <= b[diagonal - i - 1] else (low, i)
        i, j = low, diagonal - low
        cuts.append((i, j + (0 < i and j < len(b) and a[i - 1] == b[j])))
    return [*cuts, (len(a), len(b))]


def overlaps(a: np.ndarray, b: np.ndarray, work: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The links between tokens that end at ``a`` and at ``b``: index in each, end, and whether both end there."""
    found, cuts = [], path_cuts(a, b, work)
    for (i, j), (i_end, j_end) in zip(cuts, cuts[1:]):
        ends = np.concatenate([a[i:i_end], b[j:j_end]])
        ends.sort(kind="stable")
        first = np.flatnonzero(np.diff(ends, prepend=-1))
        both = np.diff(first, append=len(ends)) == 2
        ends = ends[first]
        found.append((i + np.searchsorted(a[i:i_end], ends), j + np.searchsorted(b[j:j_end], ends), ends, both))
    return tuple(map(np.concatenate, zip(*found)))


class Aligner:
    """Texts to links between a byte-level BPE (A) and a sentencepiece model (B) that adds a space in front."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.first, self.second = load(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.first.encode_special_tokens = True
        names = self.first.get_vocab()
        self.a_size, self.b_size = max(names.values()) + 1, self.second.get_piece_size()
        # A byte-level vocabulary writes each byte as one character.
        self.a_lengths = np.zeros(self.a_size, np.int64)
        self.a_lengths[list(names.values())] = list(map(len, names))
        spelled = map(self.second.id_to_piece, range(self.b_size))
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(spelled)
        ]
        self.b_lengths = np.array(list(map(len, self.b_bytes)), np.int64)
        self.space = self.second.piece_to_id("▁")
        # Each token as written in the text of groups: with more of its own side behind it, or as the last one.
        self.written = [f"{i}{end}".encode() for size, ends in ((self.a_size, ",|"), (self.b_size, ",;")) for end in ends for i in range(size)]

    def ids(self, words: list[str]) -> list[tuple[bytes, bytes] | None]:
        """The ids of each word, which begins with a space, in A and B; None if their bytes aren't the word's."""
        found, spelled, length = [], self.b_bytes.__getitem__, self.a_lengths.tolist().__getitem__
        for at in range(0, len(words), BATCH):
            part = words[at : at + BATCH]
            second = self.second.encode([w[1:] for w in part], num_threads=1)
            for word, a, b in zip(part, self.first.encode_batch_fast(part, add_special_tokens=False), second):
                b, raw = [self.space] if word == " " else b, word.encode()
                a = a.ids
                same = b"".join(map(spelled, b)) == raw and sum(map(length, a)) == len(raw)
                found.append((array("I", a).tobytes(), array("I", b).tobytes()) if same else None)
        return found

    def align(self, texts: list[bytes], known) -> dict:
        """Links and groups of each text, ``known`` being a memo of ``ids``."""
        words = [CUT.split(f" {t.decode()}") if t else [] for t in texts]
        known.learn(chain.from_iterable(words))
        pairs = [[known[w] for w in text] for text in words]
        pairs = [[] if None in text else text for text in pairs]
        a, b = (np.frombuffer(b"".join(p[side] for text in pairs for p in text), np.uint32).astype(np.int64) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        sizes = np.array([len(t) + 1 if p else 0 for t, p in zip(texts, pairs)], np.int64)
        i, j, ends, both = overlaps(a_ends, b_ends)
        text_ends, groups = np.cumsum(sizes), ends[both]
        upto = [np.concatenate([[0], np.searchsorted(x, text_ends, "right")]) for x in (a_ends, b_ends, groups, ends)]
        # In the text of groups, the tokens of B wait until those of A in their group are written.
        a_group, b_group = np.searchsorted(groups, a_ends), np.searchsorted(groups, b_ends)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + self.a_size * (a_ends == groups[a_group])
        order[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = 2 * self.a_size + b + self.b_size * (b_ends == groups[b_group])
        starts = upto[0] + upto[1]
        written = [b"".join(map(self.written.__getitem__, order[x:y].tolist()))[:-1] for x, y in zip(starts, starts[1:])]
        return {
            "pairs": a[i] * self.b_size + b[j],
            "totals": [np.diff(x) for x in upto],
            "groups_sha256": [hashlib.sha256(w).hexdigest() if w else "" for w in written],
        }


def packed(places: np.ndarray) -> bytes:
    """Ascending numbers as compressed steps, bytes of equal weight together."""
    steps = np.diff(places, prepend=0).astype("<u8")
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    raw = pa.decompress(data, 8 * n, codec="zstd", asbytes=True) if n else b""
    return np.cumsum(np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel().astype(np.int64))


def aligned_blocks(docs: DataFrame, key: str, text: str, byte_level: str, pieces: str) -> DataFrame:
    """A row per block of texts: keys and totals of its texts, distinct id pairs with their counts, and the texts' links."""
    spark = docs.sparkSession
    file = shipped(spark, byte_level)
    with open(pieces, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    fields = StructType.fromDDL(
        f"block long, {', '.join(f'{c} array<long>' for c in TOTALS)}, groups_sha256 array<string>, pairs array<long>, counts array<long>, links binary"
    )
    schema = StructType([StructField("keys", ArrayType(rows.schema["key"].dataType)), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = memo("alignment", file.value + str(hash(model.value)), lambda: Aligner(file.value, model.value).ids, MEMO_WORDS)
        aligner, block = known.work.__self__, TaskContext.get().partitionId() << 40
        for part in (p for batch in batches for p in slices(batch, "text", BLOCK_BYTES)):
            found = aligner.align([t or b"" for t in part.column("text").to_pylist()], known)
            pairs, place, counts = np.unique(found["pairs"], return_inverse=True, return_counts=True)
            place += len(pairs) * np.repeat(np.arange(part.num_rows), found["totals"][3])
            place.sort()
            lists = [part.column("key"), *found["totals"], found["groups_sha256"], pairs, counts]
            lists = [pa.ListArray.from_arrays([0, len(x)], x if isinstance(x, pa.Array) else pa.array(x)) for x in lists]
            lists[1:1] = [pa.array([block])]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([packed(place)], pa.binary())], names=schema.names)
            block += 1

    return map_batches(rows, run, schema)


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the columns of RESULT for each text.

    ``byte_level`` is a byte-level BPE file of the tokenizers library (A), which
    encodes the text with a space in front; ``pieces`` is a sentencepiece model (B)
    that adds this space itself. n_best counts the links whose id pair is linked
    most often in the corpus among the pairs of its B id, and count_sum adds up how
    often the pair of each link is linked. A text that is null or empty, or that one
    of the tokenizers doesn't give back byte for byte, has no tokens. Repeated rows
    count each for itself.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "token-alignment")
    stored = materialize(aligned_blocks(docs, key, text, byte_level, pieces), f"{folder}/blocks")
    with open(pieces, "rb") as f:
        b_size = SentencePieceProcessor(model_proto=f.read()).get_piece_size()
    listed = stored.select(F.explode(F.arrays_zip("pairs", "counts")).alias("x")).select(F.col("x.pairs").alias("pair"), F.col("x.counts").alias("n"))
    tally = materialize(listed.groupBy("pair").agg(F.sum("n").alias("n")), f"{folder}/pairs").withColumn("b", F.col("pair") % b_size)
    usual = tally.groupBy("b").agg(F.max("n").alias("most"))
    scored = tally.join(usual, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    places = stored.select("block", F.posexplode("pairs").alias("place", "pair"))
    # A block has no more distinct pairs than its texts have links.
    answers = places.join(scored, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "n", "best"))).alias("x"))
    answered = stored.drop("pairs", "counts").join(answers.select("block", F.col("x.n").alias("n"), F.col("x.best").alias("best")), "block", "left")
    schema = StructType([StructField(key, docs.schema[key].dataType), *StructType.fromDDL(RESULT)])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            part = {name: row.column(name) for name in row.schema.names}
            flat = {name: c.flatten() for name, c in part.items() if pa.types.is_list(c.type)}
            totals = [flat[c].to_numpy(zero_copy_only=False) for c in TOTALS]
            n, best = (flat[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("n", "best"))
            texts, place = np.divmod(unpacked(part["links"][0].as_py(), int(totals[3].sum())), max(1, len(n)))
            sums = []
            for values in (best, n):
                upto = np.concatenate([[0], np.cumsum(values[place])])
                sums.append(np.diff(upto[np.searchsorted(texts, np.arange(len(totals[0]) + 1))]))
            yield pa.RecordBatch.from_arrays([flat["keys"], *map(pa.array, [*totals, *sums]), flat["groups_sha256"]], names=schema.names)

    return map_batches(answered, settle, schema)


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in every document."""
    return align_tokens(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
