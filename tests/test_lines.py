"""Numbering lines across a capture, raw text reading, and the 50-line pack layout."""

import pytest

from builders import part_name, write_captures
from provenant.plans import captures
from provenant.sources.lines import read_text_lines


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lines"))
    many = [[f'{{"i": {i}, "n": {n}}}' for n in range(i % 3 + 1)] for i in range(12)]
    write_captures(spark, path, [
        ("many", "theia", many),
        ("p49", "cadets", [["{}"] * 49]),
        ("p50", "cadets", [["{}"] * 50]),
        ("p70-40", "cadets", [["{}"] * 70, ["{}"] * 40]),
        ("p49-2", "cadets", [["{}"] * 49, ["{}"] * 2]),
        ("odd", "sysdig", [["", "", "{broken", "{}", "{}"]]),
    ], extra_deliveries=3)
    # Lines of a file that is not in the catalogue are left out.
    spark.createDataFrame([(1, "stray.json", 1, "{}")], "line_id bigint, file_name string, line_no bigint, line string") \
        .write.mode("append").parquet(f"{path}/cdm_lines.parquet")
    return path


def test_seq_is_a_bijection_in_suffix_order(spark, root):
    rows = captures.capture_lines(spark, root).collect()
    by_capture = {}
    for r in rows:
        by_capture.setdefault(r["capture"], []).append(r)
    assert "stray" not in {r["capture"] for r in rows}
    for capture, rs in by_capture.items():
        ordered = sorted(rs, key=lambda r: (r["file_idx"], r["line_no"]))
        assert [r["seq"] for r in ordered] == list(range(1, len(rs) + 1)), capture
    many = sorted(by_capture["many"], key=lambda r: r["seq"])
    assert [r["file_idx"] for r in many] == sorted(r["file_idx"] for r in many)
    assert max(r["file_idx"] for r in many) == 11


def test_blank_broken_and_repeated_lines_keep_their_rows(spark, root):
    odd = [r for r in captures.capture_lines(spark, root).collect() if r["capture"] == "odd"]
    assert sorted((r["seq"], r["line"]) for r in odd) == [(1, ""), (2, ""), (3, "{broken"), (4, "{}"), (5, "{}")]


def test_pack_layout_boundaries(spark, root):
    layout = captures.capture_pack_layout(spark, root).collect()

    def packs(capture):
        rs = sorted((r for r in layout if r["capture"] == capture), key=lambda r: (r["file_idx"], r["pack_no"]))
        return [(r["file_idx"], r["pack_no"], r["first_seq"], r["last_seq"]) for r in rs], rs[0]["final_pack_count"]

    assert packs("p49") == ([(0, 0, 1, 49)], 1)
    assert packs("p50") == ([(0, 0, 1, 49), (0, 1, 50, 50)], 2)
    assert packs("p70-40") == ([(0, 0, 1, 49), (0, 1, 50, 70), (1, 1, 71, 99), (1, 2, 100, 110)], 3)
    assert packs("p49-2") == ([(0, 0, 1, 49), (1, 0, None, None), (1, 1, 50, 51)], 2)


def test_catalogue_counts_deliveries_and_lines(spark, root):
    cat = {r["file_name"]: r for r in captures.capture_file_catalogue(spark, root).collect()}
    assert cat[part_name("many", 10)]["n_lines"] == 2
    assert sum(r["deliveries"] for r in cat.values()) == len(cat) + 3
    assert all(r["missing_before"] == 0 for r in cat.values())


def test_read_text_lines_numbers_without_sorting(spark, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    texts = {"a.json": [f'{{"k": {i}, "pad": "{"x" * (i % 50)}"}}' for i in range(3000)],
             "a.json.1": ["", "x"] * 700}
    for name, lines in texts.items():
        (src / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, [str(src / n) for n in texts], str(tmp_path / "scratch")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for name, lines in texts.items():
        mine = sorted((r["line_no"], r["line"]) for r in got if r["file_name"] == name)
        assert mine == list(enumerate(lines, start=1)), name


def test_slice_appends_lines_in_order(spark, root, tmp_path):
    out = str(tmp_path / "cut")
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "earlier.txt").write_text("kept\n", encoding="utf-8")
    cut = captures.slice_capture_lines(spark, root, "p70-40", start=100, out_dir=out).collect()
    assert sorted(r["seq"] for r in cut) == list(range(100, 111))
    captures.slice_capture_lines(spark, root, "p70-40", start=105, out_dir=out)
    parts = sorted((tmp_path / "cut").glob("append=*/part-*"))
    text = "".join(p.read_text(encoding="utf-8") for p in parts).splitlines()
    assert text == ["{}"] * 17
    assert len({p.parent for p in parts}) == 2
    assert (tmp_path / "cut" / "earlier.txt").read_text(encoding="utf-8") == "kept\n"
