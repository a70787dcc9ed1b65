"""Raw log folders as a data source. All lines are made up for the tests."""

import random

from provenant.sources import folder


def write(path, text, mode="ab"):
    with open(path, mode) as f:
        f.write(text)


def by_file(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.start, r.place)):
        found.setdefault(r.file_name, []).append(r.line)
    return found


def test_lines_of_every_range(spark, tmp_path):
    draw = random.Random(1)
    folder.register(spark)
    texts = {f"log.json.{k}": [draw.choice(["", "é", "x" * 300, '{"a": 1}']) for _ in range(draw.randint(0, 200))] for k in range(5)}
    for name, lines in texts.items():
        write(tmp_path / name, "".join(f"{x}\n" for x in lines).encode())
    write(tmp_path / "log.json.9", b"one\nwithout an end")
    want = {k: v for k, v in texts.items() if v} | {"log.json.9": ["one", "without an end"]}
    for size in (64, 301, 1 << 20):
        assert by_file(spark.read.format("host_logs").option("rangeBytes", size).load(str(tmp_path)).collect()) == want


def test_a_stream_reads_each_line_once_it_is_complete(spark, tmp_path):
    folder.register(spark)
    logs, out = tmp_path / "logs", str(tmp_path / "out")
    logs.mkdir()
    for pieces in ({"a": b"1\n2"}, {"a": b"2\n", "b": b"x"}, {"b": b"y\n\n"}, {}):
        for name, text in pieces.items():
            write(logs / name, text)
        stream = spark.readStream.format("host_logs").load(str(logs)).writeStream.format("parquet").option("path", out)
        stream.option("checkpointLocation", f"{out}-checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert by_file(spark.read.parquet(out).collect()) == {"a": ["1", "22"], "b": ["xy", ""]}
