"""Encoding, counting and token files against the tokenizers library. All texts are made up."""

import random
import zlib

import numpy as np
import pytest

from provenant.llm import bpe_stream, token_counts, token_files, vocabularies
from provenant.runtime import run_dir

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    parts = [*"aAbZ'sStre 12\n\t.,!?éñ漢字ΑΣς😀½²<|>#", "\x0b", "\x1c", "\x85", "\xa0", "́", "　", "  ", "\r\n", " the", "'LL", "<|endoftext|>", "<|startoftext|>"]
    return [None, "", " ", "x" * 3000, "ha" * 4000, *("".join(draw.choice(parts) for _ in range(draw.randint(1, 60))) for _ in range(800))]


@pytest.fixture(scope="module", params=FILES)
def tokenizer(request):
    path = vocabularies.tokenizer_path(request.param)
    with open(path, encoding="utf-8") as f:
        return path, vocabularies.load(f.read())


def library_ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoding_and_decoding(spark, texts, tokenizer):
    path, library = tokenizer
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary")
    rows = {r.doc_id: r for r in bpe_stream.encode_and_decode(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = library_ids(library, text)
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == ids
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_long_words_are_encoded_in_parts(tokenizer):
    path, library = tokenizer
    with open(path, encoding="utf-8") as f:
        transducer = bpe_stream.Encoder(f.read()).transducer
    assert 0 < transducer.lookahead < 2000
    draw = random.Random(4)
    for letters in ("ha", "aeinrst", "thenigor", "="):
        word = "".join(draw.choice(letters) for _ in range(6000))
        parts = (word[i : i + 700] for i in range(0, len(word), 700))
        assert list(transducer.encode(parts)) == library_ids(library, word)


def test_bytes_that_are_no_text_decode_to_replacement_characters():
    path = vocabularies.tokenizer_path("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        text = f.read()
    library, decode = vocabularies.load(text), bpe_stream.Detokenizer(text)
    draw = random.Random(6)
    for _ in range(300):
        ids = [draw.randrange(260) for _ in range(draw.randint(0, 12))]
        assert decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_counts(spark, texts):
    path = vocabularies.tokenizer_path("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        library = vocabularies.load(f.read())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()}
    assert found == {i: (len((t or "").encode()), len(library_ids(library, t))) for i, t in enumerate(texts)}


def test_token_files_read_back(spark, texts, tokenizer):
    path, library = tokenizer
    rows = [(i * 7 % 5000, t) for i, t in enumerate(texts)] + [(None, "no id"), (None, None), (35, "the id comes twice")]
    folder = run_dir(spark, "test-files")
    index = token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, folder)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert index.agg({"n_docs": "sum"}).first()[0] == len(found) == len(rows)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    want = sorted((i or -1, zlib.crc32(np.array([*library_ids(library, t), 1], "<u4").tobytes())) for i, t in rows)
    assert sorted((r.doc_id or -1, zlib.crc32(r.ids)) for r in found) == want


def test_empty_tables(spark):
    docs, path = spark.createDataFrame([], "doc_id long, text string"), vocabularies.tokenizer_path(FILES[0])
    folder = run_dir(spark, "test-files")
    token_files.write_token_files(docs, path, folder)
    assert token_files.read_token_files(spark, folder).count() == 0
    assert bpe_stream.encode_and_decode(docs, path).count() == 0
