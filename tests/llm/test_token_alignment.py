"""Overlaps of two tokenizers' tokens against a merge token by token. All texts are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from provenant.llm import token_alignment, vocabularies

A, B = map(vocabularies.tokenizer_path, ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def byte_alphabet():
    """Byte of each character in a byte-level vocabulary: printable bytes stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


@pytest.fixture(scope="module")
def tokens():
    """A function of a text: (id, bytes) of its tokens in A and in B, encoded as a whole."""
    with open(A, encoding="utf-8") as f:
        library = vocabularies.load(f.read())
    library.encode_special_tokens = True
    names = {i: t for t, i in library.get_vocab().items()}
    alphabet, pieces = byte_alphabet(), sentencepiece.SentencePieceProcessor(model_file=B)

    def of(text):
        a = [(i, bytes(map(alphabet.__getitem__, names[i]))) for i in library.encode(" " + text, add_special_tokens=False).ids]
        b = []
        for i in pieces.encode(text):
            p = pieces.id_to_piece(i)
            b.append((i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()))
        raw = (" " + text).encode()
        whole = text and all(b"".join(x for _, x in side) == raw for side in (a, b))
        return (a, b) if whole else ([], [])

    return of


def expected(texts, tokens):
    rows, counts = [], Counter()
    for text in texts:
        a, b = tokens(text or "")
        i = j = at = 0
        links, groups, group = [], [], ([], [])
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
        while i < len(a):
            links.append((a[i][0], b[j][0]))
            at = min(ends[0][i], ends[1][j])
            both = ends[0][i] == ends[1][j]
            if ends[0][i] == at:
                group[0].append(a[i][0])
                i += 1
            if ends[1][j] == at:
                group[1].append(b[j][0])
                j += 1
            if both:
                groups.append("|".join(",".join(map(str, side)) for side in group))
                group = ([], [])
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(na, nb, g, len(x), sum(counts[p] == most[p[1]] for p in x), sum(counts[p] for p in x), sha) for na, nb, g, x, sha in rows]


def test_alignment_of_odd_texts(spark, tokens):
    draw = random.Random(5)
    parts = [*"aAbZ'sStre 12\n\t.,!?éñ漢字ΑΣς😀½²<|>#", "\x0b", "\x1c", "\x85", "\xa0", ";\r", ")\r ", "　", "  ", "\r\n", " the", "ing", "'LL", "<|endoftext|>", "<s>", "\x00", "ﬁ"]
    texts = [None, "", " ", "  ", " a ", "one word▁two", "x" * 3000, "ha" * 4000, *(["the same text twice"] * 3)]
    texts += ["".join(draw.choice(parts) for _ in range(draw.randint(1, 60))) for _ in range(500)]
    docs = spark.createDataFrame([(None if i == 9 else i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = token_alignment.align_tokens(docs.repartition(3), A, B)
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    want = expected(texts, tokens)
    assert len(rows) == len(texts)
    for i, row in enumerate(want):
        assert rows[None if i == 9 else i] == row, texts[i]


def test_no_text(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align_tokens(docs, A, B).collect() == []
    only_empty = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    assert [tuple(r) for r in token_alignment.align_tokens(only_empty, A, B).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * 2


def test_pieces_of_the_path_give_what_the_whole_gives():
    draw = random.Random(6)
    for _ in range(60):
        last = draw.randint(1, 80)
        a, b = (np.array(sorted({*draw.choices(range(1, last + 1), k=draw.randint(1, 40)), last})) for _ in range(2))
        whole = [x.tolist() for x in token_alignment.overlaps(a, b, 1000)]
        for work in (2, 3, 7):
            assert [x.tolist() for x in token_alignment.overlaps(a, b, work)] == whole
        ends = sorted({*a.tolist(), *b.tolist()})
        assert whole[2] == ends and whole[3] == [e in a and e in b for e in ends]
