"""The backward as-of lookup against a brute-force scan, with hot keys split over buckets."""

import random

import pytest

from provenant.operators.asof import AFTER_OWN_LINE, BEFORE_OWN_LINE, asof_lookup


def _brute(probes, versions, after_own):
    out = {}
    for pid, key, seq in probes:
        best = None
        for vkey, vseq, val in versions:
            if key is None or vkey != key:
                continue
            if vseq < seq or (after_own and vseq == seq):
                if best is None or vseq > best[0] or (vseq == best[0]):
                    best = (vseq, val)
        out[pid] = best
    return out


@pytest.mark.parametrize("after_own", [False, True])
@pytest.mark.parametrize("bucket", ["7", "1048576"])
def test_asof_matches_brute_force(spark, after_own, bucket):
    rnd = random.Random(7)
    # One hot key holds most rows; versions repeat seqs and carry nulls.
    keys = ["hot"] * 8 + ["a", "b", "c", None]
    versions = [(rnd.choice(keys[:-1]), rnd.randrange(1, 200), rnd.choice([None, "x", "y", "z"])) for _ in range(300)]
    seen = set()
    versions = [v for v in versions if (v[0], v[1]) not in seen and not seen.add((v[0], v[1]))]
    probes = [(i, rnd.choice(keys), rnd.randrange(1, 220)) for i in range(400)]
    spark.conf.set("provenant.asof.bucketLines", bucket)
    try:
        p = spark.createDataFrame([(i, k, s, 0) for i, k, s in probes], "pid int, k string, seq bigint, file int")
        v = spark.createDataFrame([(k, s, val, 0) for k, s, val in versions], "k string, seq bigint, val string, file int")
        phase = AFTER_OWN_LINE if after_own else BEFORE_OWN_LINE
        got = asof_lookup(p, v, ["file", "k"], ["val"], probe_phase=phase).collect()
    finally:
        spark.conf.unset("provenant.asof.bucketLines")
    want = _brute(probes, versions, after_own)
    assert len(got) == len(probes)
    for r in got:
        w = want[r["pid"]]
        assert r["v_found"] == (w is not None), r
        if w is not None:
            assert (r["v_seq"], r["v_val"]) == w, r
