"""What the corpus operators must return, worked out row by row in plain Python."""

import base64
import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
WHITE = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def shingles(text, width):
    words = WORDS.findall(lower(text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def groups(docs, width, percent):
    """{doc_id: (n_shingles, smallest reachable doc_id)} by comparing all pairs that share a shingle."""
    sets = {i: shingles(t, width) for i, t in docs}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i in sorted(sets):
        both = Counter(j for s in sets[i] for j in holders[s])
        for j, n in both.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), find(i)) for i in sets}


def quality(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def kept_lines(docs):
    """[(doc_id, lines, lost lines, what stays)] in the order of ``docs``."""
    key = lambda line: lower(line.strip(WHITE))
    holders = defaultdict(set)
    for i, t in docs:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    lost = {k: max(h) for k, h in holders.items() if len(k) >= 20 and len(h) >= 3}
    out = []
    for i, t in docs:
        lines = (t or "").split("\n")
        stay = [x for x in lines if lost.get(key(x), i) == i]
        out.append((i, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return out


def targets(sizes):
    """{source: words it gives}, filling up one source after another."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        rest = sum(weight[s] for s in names if s not in full) or 1
        over = {s for s in names if s not in full and left * weight[s] / rest > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else left * weight[s] / rest for s in names}
        full |= over


def neighbours(vectors, asked, k):
    """{query_id: [(vec_id, cosine)]}, nearest first, for finite vectors other than zero."""
    fine = {i: np.array(v, float) for i, v in vectors if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    ids = np.array(sorted(fine))
    matrix = np.array([fine[i] for i in ids])
    lengths = np.linalg.norm(matrix, axis=1)
    out = {}
    for q in (i for i in ids.tolist() if asked(i)):
        cosine = (matrix * fine[q]).sum(1) / (lengths * np.linalg.norm(fine[q]))
        others = [j for j in np.lexsort((ids, -cosine)) if ids[j] != q]
        out[q] = [(int(ids[j]), float(cosine[j])) for j in others[:k]]
    return out


def archive(pages):
    """{page_id: (bytes, digest, type, refers_to)}."""
    largest = {}
    for i, html in pages:
        largest[html or ""] = max(i, largest.get(html or "", i))
    out = {}
    for i, html in pages:
        payload, first = (html or "").encode(), largest[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out[i] = (len(payload), digest, "response" if i == first else "revisit", None if i == first else first)
    return out
