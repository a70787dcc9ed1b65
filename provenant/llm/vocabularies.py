"""Encoding with the tokenizers library, each distinct piece of text once.

Both pre-tokenizers used here never join characters across the start of a run
of white space, so a text's ids are the ids of its pieces in order. Pieces
repeat as words do; a bounded memo answers for those already seen, and the
library encodes the rest in batches.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from provenant.llm.texts import kept

#: Characters with the Unicode property White_Space, as \s has it in the tokenizer files.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A run of white space with what follows it, or one that ends the text.
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

#: Entries of a memo's generation, and the longest piece it keeps.
MEMO_ENTRIES = 400_000
MEMO_PIECE = 64


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that TOKENIZER_DIR gives."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str):
    """The tokenizer file's text, sent to each executor once (about 2 MB)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def load(text: str) -> Tokenizer:
    """The tokenizer of a file's text, single-threaded: Spark runs the tasks side by side."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(text)


def little_endian(ids: array) -> bytes:
    """The bytes of unsigned integers, lowest first on any machine."""
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


class Memo(dict):
    """What ``work`` makes of each piece, kept for the pieces seen last.

    After ``entries`` pieces a new generation begins; it takes over from the one
    before what is seen again, and the rest is forgotten with the next change.

    ``learn`` must see the pieces of a slice before they are looked up. Longer
    pieces than MEMO_PIECE are forgotten with the next slice.
    """

    def __init__(self, work, entries: int = MEMO_ENTRIES):
        super().__init__()
        self.work, self.entries, self.long, self.before = work, entries, [], {}

    def learn(self, pieces: Iterable) -> None:
        for piece in self.long:
            self.pop(piece, None)
        if len(self) > self.entries:
            self.before = dict(self)
            self.clear()
        # Looked up one by one: set operations with a mapping run through all of it.
        new = []
        for piece in set(pieces):
            if piece not in self:
                if piece in self.before:
                    self[piece] = self.before[piece]
                else:
                    new.append(piece)
        self.long = [p for p in new if len(p) > MEMO_PIECE]
        self.update(zip(new, self.work(new)))


def memo(purpose: str, tokenizer: str, make, entries: int = MEMO_ENTRIES) -> Memo:
    """The memo for a purpose and tokenizer, shared by the tasks of a job that run in one process."""
    memos, key = kept(), (purpose, hash(tokenizer))
    if key not in memos:
        memos[key] = Memo(make(), entries)
    return memos[key]


class TextEncoder:
    """Whole texts to ids as little-endian unsigned integers of ``width`` bytes."""

    def __init__(self, tokenizer: str, width: int = 4):
        kind = {2: "H", 4: "I"}[width]

        def make():
            library = load(tokenizer)
            drops_space = not library.encode(" \n ", add_special_tokens=False).ids

            def ids(pieces: list) -> list[bytes]:
                texts = [p.decode() for p in pieces] if drops_space else pieces
                return [little_endian(array(kind, e.ids)) for e in library.encode_batch_fast(texts, add_special_tokens=False)]

            ids.drops_space = drops_space
            return ids

        self.memo = memo(f"ids {width}", tokenizer, make)
        self.split = bytes.split if self.memo.work.drops_space else lambda text: PIECE.findall(text.decode())

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        pieces = [self.split(t) for t in texts]
        self.memo.learn(chain.from_iterable(pieces))
        return [b"".join(map(self.memo.__getitem__, x)) for x in pieces]
