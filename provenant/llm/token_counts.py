"""Token counts of whole texts without encoding them.

Most words are vocabulary entries that the merges build as one token. Which
entries do is proved once, by encoding the text of each alone; a pre-token among
them counts as one, and only the others are merged. Counts are kept per piece of
text (white space and the word behind it), as pieces repeat.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provenant.llm.texts import map_texts, table
from provenant.llm.vocabularies import PIECE, load, memo, shipped, tokenizer_path

#: Texts with more tokens than this are over the limit.
CONTEXT_TOKENS = 1024

#: Pieces merged at once; the library's results for more of them outgrow the cache.
BATCH = 4096


def whole_tokens(tokenizer: str) -> frozenset[str]:
    """The texts of vocabulary entries that encode, alone, as the one token they name."""
    library = load(tokenizer)
    ids = sorted(library.get_vocab(with_added_tokens=False).values())
    texts = library.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = library.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(text for i, text, e in zip(ids, texts, encoded) if e.ids == [i])


def piece_counter(tokenizer: str, whole: frozenset[str]):
    """A function that counts the tokens of each of a list of distinct pieces."""
    library = load(tokenizer)

    def counts(pieces: list[str]) -> list[int]:
        found = dict.fromkeys(pieces, 1)
        rest = [p for p in pieces if p not in whole]
        for a in range(0, len(rest), BATCH):
            part = rest[a : a + BATCH]
            found.update(zip(part, map(len, library.encode_batch_fast(part, add_special_tokens=False))))
        return list(found.values())

    return counts


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_bytes and n_tokens of each text; a null or empty text has none of either.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library without a
    normalizer. Each row is counted for itself, repeated keys included.
    """
    spark = docs.sparkSession
    file = shipped(spark, tokenizer)
    whole = spark.sparkContext.broadcast(whole_tokens(file.value))

    def make():
        counts = memo("counts", file.value, lambda: piece_counter(file.value, whole.value))

        def of(texts: list[bytes]) -> list:
            pieces = [PIECE.findall(t.decode()) for t in texts]
            counts.learn(chain.from_iterable(pieces))
            return [np.array(list(map(len, texts)), np.int64), np.array([sum(map(counts.__getitem__, x)) for x in pieces], np.int64)]

        return of

    return map_texts(docs, [F.col(key)], text, make, "n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds CONTEXT_TOKENS."""
    counted = count_tokens(table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
