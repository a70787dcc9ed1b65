"""Events logged before their socket is declared. All records are made up for the tests."""

import random

from pyspark.sql import functions as F

from builders import event, netflow, write_captures
from provenant.sources.lines import LINE_COLUMNS, dialect_lines
from provenant.streaming import late_sockets

WAIT = 100


def expected(files):
    """{(capture, seq): (flow_seq, late)} read line by line; lines are ("flow", uuid) or (kind, uuid, ts)."""
    found = {}
    for capture, first, lines in files:
        for k, line in enumerate(lines):
            if line[0] not in ("SENDTO", "RECVFROM"):
                continue
            before = [j for j in range(k) if lines[j] == ("flow", line[1])]
            after = [j for j in range(k, len(lines)) if lines[j] == ("flow", line[1])]
            if before:
                found[capture, first + k] = (first + before[-1], False)
            elif after and max(x[2] for x in lines[: after[0]] if x[0] != "flow") <= line[2] + WAIT:
                found[capture, first + k] = (first + after[0], True)
    return found


def test_late_events_in_any_batches(spark, tmp_path):
    draw, files, captures = random.Random(5), [], []
    for capture, dialect in (("one", "trace"), ("two", "theia")):
        parts, first = [], 1
        for _ in range(2):
            lines = []
            for k in range(90):
                uuid = f"e{draw.randint(0, 9)}" if k % 3 else f"d{draw.randint(0, 9)}{draw.randint(0, 9)}"
                lines.append(("flow", uuid) if draw.random() < 0.2 else (draw.choice(["SENDTO", "RECVFROM", "OPEN"]), uuid, 8 * k + draw.randint(-60, 60) + 500))
            files.append((capture, first, lines))
            parts.append([netflow(x[1], "10.0.0.1", 1, "10.0.0.2", 2) if x[0] == "flow" else event(f"EVENT_{x[0]}", "a1", x[1], x[2], "sh") for x in lines])
            first += len(lines)
        captures.append((capture, dialect, parts))
    write_captures(spark, str(tmp_path), captures)
    want = expected(files)
    assert {late for _, late in want.values()} == {True, False}
    lines = dialect_lines(spark, str(tmp_path), ("trace", "theia")).select(*LINE_COLUMNS).cache()
    events = sum(x[0] in ("SENDTO", "RECVFROM") for _, _, part in files for x in part)
    for name, cuts in (("whole", [0, 90]), ("pieces", [0, 37, 90])):
        source, out = f"{tmp_path}/{name}", f"{tmp_path}/{name}-out"
        for a, b in zip(cuts, cuts[1:]):
            piece = lines.filter(F.col("line_no").between(a + 1, b))
            piece.write.mode("append").parquet(source)
            late_sockets.start(spark, source, out, WAIT).awaitTermination()
        # The last batch, run again as after a stop, replaces what it wrote.
        late_sockets.settle_batch(piece, len(cuts) - 2, out, WAIT)
        found = late_sockets.finish(spark, out).collect()
        assert {(r.capture, r.seq): (r.flow_seq, r.late) for r in found} == want and len(found) == len(want)
        assert spark.read.parquet(f"{out}/rejects").count() == events - len(want)
