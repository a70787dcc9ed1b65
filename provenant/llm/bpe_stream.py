"""Byte-pair encoding as a stream: bounded lookahead in, stable tokens out.

Merging a word needs all of it only in principle. A change to the right of some
point reaches left through a chain of merges of rising rank, each taking as its
right part a token that begins where the one before it has left off. The
longest such chain that a merge list allows is its *lookahead*: tokens that end
further than that from the end of what has been read can't change any more.
``Transducer`` emits them and keeps only the symbols behind them, so its memory
doesn't grow with the word.

``Detokenizer`` turns ids back into text the same way: it keeps at most the
first bytes of a character between calls.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.texts import map_texts, table
from provenant.llm.vocabularies import PIECE, WHITE, little_endian, load, memo, shipped, tokenizer_path

#: Symbols read before stable tokens are emitted, besides the lookahead.
BLOCK = 512

#: Symbols up to which words are merged side by side; longer ones are streamed.
SHORT = 32

#: Pieces or words taken side by side.
TOGETHER = 8192

#: Ids decoded at once.
DECODE_IDS = 1 << 16


class Transducer:
    """The merges of a BPE model applied to words given as strings of symbols."""

    def __init__(self, model: dict):
        self.ids: dict[str, int] = model["vocab"]
        self.end = model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.lookahead = self._lookahead()
        # The same as arrays: merges in order of their pairs, and the ids of symbols by code point.
        self.spread = max(self.ids.values(), default=0) + 1
        pairs = np.array([a * self.spread + b for a, b in self.merges] + [np.iinfo(np.int64).max])
        self.order = pairs.argsort()
        self.pairs, self.merged = pairs[self.order], np.array([merged for _, merged in self.merges.values()], np.int64)
        self.inner, self.final = np.zeros((2, 1 + max(map(ord, byte_alphabet()))), np.int64)
        for symbol in byte_alphabet():
            self.inner[ord(symbol)], self.final[ord(symbol)] = self.ids[symbol], self.ids[symbol + self.end]

    def _lookahead(self) -> int:
        """How many symbols before the end of the input can still change.

        ``reach[x]`` is how far left a chain gets whose last merge has x as its
        left part. Merges come in order of rank, so each one extends only
        chains of lower rank: those that freed or used up a token with which
        its right part begins.
        """
        self.size, first, reach = {}, {}, {}
        for (a, b), (_, merged) in self.merges.items():
            start, behind = b, 0
            while start is not None:
                behind, start = max(behind, reach.get(start, 0)), first.get(start)
            reach[a] = max(reach.get(a, 0), self.size.get(a, 1) + behind)
            self.size.setdefault(merged, self.size.get(a, 1) + self.size.get(b, 1))
            first.setdefault(merged, a)
        return max(reach.values(), default=0) + 1  # the last symbol changes when it turns out to end the word

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; pairs that don't merge rank behind all others."""
        pairs = left * self.spread + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.order[at], len(self.merges))

    def encode_short(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words of up to SHORT symbols, all merged side by side.

        Each round joins one pair in every word that still has one to join, so
        words of equal length stay equally long. Shorter words enter when the
        longer ones have shrunk to their length.
        """
        by_length, encoded = defaultdict(list), {}
        for word in words:
            by_length[len(word)].append(word)
        none, longest = len(self.merged), max(by_length, default=0)
        names = np.empty(0, object)
        ids, ranks = np.empty((0, longest), np.int64), np.empty((0, longest - 1 if longest else 0), np.int64)
        for length in range(longest, 0, -1):
            if fresh := by_length[length]:
                points = np.frombuffer("".join(fresh).encode("utf-32-le"), "<u4").reshape(-1, length)
                begun = np.hstack([self.inner[points[:, :-1]], self.final[points[:, -1:]]])
                ids, ranks = np.vstack([ids, begun]), np.vstack([ranks, self.ranks(begun[:, :-1], begun[:, 1:])])
                names = np.concatenate([names, np.array(fresh, object)])
            rows = np.arange(len(ids))
            first = ranks.argmin(axis=1) if length > 1 else rows
            best = ranks[rows, first] if length > 1 else np.full(len(ids), none)
            done = best == none
            stable, size = ids[done].astype("<u4").tobytes(), 4 * length
            encoded.update((name, stable[i * size : (i + 1) * size]) for i, name in enumerate(names[done]))
            if length == 1:
                break
            left = ~done
            names, ids, ranks, first, best = names[left], ids[left], ranks[left], first[left], best[left]
            rows, n = np.arange(len(ids)), len(ids)
            ids[rows, first] = self.merged[best]
            ids = ids[np.arange(length) != first[:, None] + 1].reshape(n, length - 1)
            ranks = ranks[np.arange(length - 1) != first[:, None]].reshape(n, length - 2)
            for side in (first - 1, first):  # the pairs that the new token is part of
                at = np.flatnonzero((side >= 0) & (side < length - 2))
                ranks[at, side[at]] = self.ranks(ids[at, side[at]], ids[at, side[at] + 1])
        return encoded

    def merge(self, word: list[int]) -> list[int]:
        """Apply the merges to symbols, lowest rank first and from the left."""
        merges, n = self.merges, len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(m[0], i, pair) for i, pair in enumerate(zip(word, word[1:])) if (m := merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if word[i] != pair[0] or j >= n or word[j] != pair[1]:
                continue
            word[i], word[j], k = merges[pair][1], -1, after[j]
            after[i] = k
            if k < n:
                before[k] = i
                if m := merges.get(new := (word[i], word[k])):
                    heapq.heappush(queue, (m[0], i, new))
            if (h := before[i]) >= 0 and (m := merges.get(new := (word[h], word[i]))):
                heapq.heappush(queue, (m[0], h, new))
        return [t for t in word if t >= 0]

    def encode(self, symbols: Iterable[str]) -> Iterator[int]:
        """The ids of one word, whose symbols come in strings of any length."""
        ids, held = self.ids, []
        for more in symbols:
            for at in range(0, len(more), BLOCK):
                held += more[at : at + BLOCK]
                if len(held) >= BLOCK + self.lookahead:
                    stable = used = 0
                    tokens = self.merge([ids[s] for s in held])
                    for t in tokens:
                        if used + self.size.get(t, 1) > len(held) - self.lookahead:
                            break
                        stable, used = stable + 1, used + self.size.get(t, 1)
                    yield from tokens[:stable]
                    del held[:used]
        if held:
            yield from self.merge([*(ids[s] for s in held[:-1]), ids[held[-1] + self.end]])


class Encoder:
    """Texts to ids, with a tokenizer file's own normalizer and pre-tokenizer before the merges."""

    def __init__(self, tokenizer: str):
        library, described = load(tokenizer), json.loads(tokenizer)
        self.transducer = Transducer(described["model"])
        self.normal = library.normalizer.normalize_str if library.normalizer else str
        self.cut = library.pre_tokenizer.pre_tokenize_str
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.marks = re.compile("(" + ("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)") + ")")
        self.keeps_letters = len(self.cut(ascii_letters * 2)) == 1
        self.drops_space = not self.cut(self.normal(" \n "))
        self.apart = re.compile(f"{self.marks.pattern}|[{WHITE}]")
        self.pieces = memo("pieces", tokenizer, lambda: self.encode_pieces)
        self.split = bytes.split if self.drops_space else lambda text: PIECE.findall(text.decode())

    def words(self, piece: str) -> list[str | int]:
        """The words of a piece; special tokens, whose strings in a text count as such, by their id."""
        found: list[str | int] = []
        for i, part in enumerate(self.marks.split(piece)):
            if i % 2:
                found.append(self.special[part])
            elif part:
                found += [word for word, _ in self.cut(self.normal(part))]
        return found

    def words_of_all(self, pieces: list[str]) -> Iterator[list[str | int]]:
        """The words of each piece. Where white space only separates, one call cuts many pieces."""
        if not self.drops_space or any(map(self.apart.search, pieces)):
            yield from map(self.words, pieces)
            return
        normal = self.normal(" ".join(pieces)).split(" ")
        mixed = " ".join(p for p in normal if not self.is_word(p))
        cut = iter(self.cut(mixed))
        none = "", (len(mixed), 0)
        (word, (start, _)), end = next(cut, none), -1
        for piece in normal:
            if self.is_word(piece):
                yield [piece]
                continue
            end, found = end + 1 + len(piece), []
            while start < end:
                found.append(word)
                word, (start, _) = next(cut, none)
            yield found

    def is_word(self, piece: str) -> bool:
        return self.keeps_letters and piece.isascii() and piece.isalpha()

    def encode_pieces(self, pieces: list) -> list[bytes]:
        texts = [p.decode() if isinstance(p, bytes) else p for p in pieces]
        cut = [words for a in range(0, len(texts), TOGETHER) for words in self.words_of_all(texts[a : a + TOGETHER])]
        ids: dict[str | int, bytes] = {}
        short = []
        for word in set(chain.from_iterable(cut)):
            if isinstance(word, int):
                ids[word] = little_endian(array("I", [word]))
            elif len(word) > SHORT:
                ids[word] = little_endian(array("I", self.transducer.encode([word])))
            else:
                short.append(word)
        for a in range(0, len(short), TOGETHER):
            ids |= self.transducer.encode_short(short[a : a + TOGETHER])
        return [b"".join(map(ids.__getitem__, words)) for words in cut]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        pieces = [self.split(t) for t in texts]
        self.pieces.learn(p for x in pieces for p in x)
        return [b"".join(map(self.pieces.__getitem__, x)) for x in pieces]


class Detokenizer:
    """Ids to text, special tokens included.

    A file with a byte-level decoder names bytes: they are put together to
    characters, and what is no UTF-8 becomes U+FFFD. A file without a decoder
    gives its tokens' own strings, a space between two.
    """

    def __init__(self, tokenizer: str):
        described = json.loads(tokenizer)
        names = {i: s for s, i in described["model"]["vocab"].items()} | {t["id"]: t["content"] for t in described["added_tokens"]}
        self.between = b"" if described["decoder"] else b" "
        if described["decoder"]:
            byte_of = byte_alphabet()
            names = {i: bytes(byte_of[c] for c in s) for i, s in names.items()}
        else:
            names = {i: s.encode() for i, s in names.items()}
        self.bytes_of = [names.get(i, b"") for i in range(max(names, default=-1) + 1)]

    def feed(self, runs: Iterable[list[int]]) -> Iterator[str]:
        """Text as soon as its characters are complete."""
        state, between = codecs.getincrementaldecoder("utf-8")("replace"), b""
        for ids in runs:
            yield state.decode(between + self.between.join(map(self.bytes_of.__getitem__, ids)))
            between = self.between
        yield state.decode(b"", final=True)

    def __call__(self, ids: bytes) -> str:
        all_ids = np.frombuffer(ids, "<u4")
        return "".join(self.feed(all_ids[a : a + DECODE_IDS].tolist() for a in range(0, len(all_ids), DECODE_IDS)))


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 stands for itself; the other bytes take the code points from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def encode_and_decode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the ids of each text (unsigned 32-bit little-endian) and what they decode to.

    A null or empty text has no ids and decodes to an empty one. Each row is
    encoded for itself, repeated keys included.
    """
    file = shipped(docs.sparkSession, tokenizer)

    def make():
        encode, decode = Encoder(file.value), Detokenizer(file.value)

        def of(texts: list[bytes]) -> list:
            ids = encode(texts)
            return [pa.array(ids, pa.binary()), pa.array(list(map(decode, ids)), pa.string())]

        return of

    return map_texts(docs, [F.col(key)], text, make, "ids binary, decoded string")


def documents_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded text."""
    return digests(encode_and_decode(table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json")))


def digests(coded: DataFrame) -> DataFrame:
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
