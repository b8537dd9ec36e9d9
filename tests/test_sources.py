"""Round trips through sources and sinks."""

import os
import uuid

import pytest

from tests.oracle import assert_same, duck
from clicklens.operators.cells import export_cells, import_cells
from clicklens.plans import jobs
from clicklens.sources import (
    read_table,
    file_inventory,
    scan_delimited,
    scan_json,
    scan_text,
    sink_delimited,
    sink_partitioned,
    table_load_delimited,
)


def test_sink_delimited_modes(spark, scratch):
    df = spark.createDataFrame([("p1", 1, 2), ("p2", 3, 4)], "phone string, up long, down long")
    out = os.path.join(scratch, "totals")
    sink_delimited(df, out, "\t", "overwrite")
    sink_delimited(df, out, "\t", "overwrite")
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["p1\t1\t2", "p2\t3\t4"]
    with pytest.raises(Exception):
        sink_delimited(df, out, "\t", "error")
    assert sorted(r.value for r in spark.read.text(out).collect()) == lines


def test_sink_partitioned_one_folder_per_value(spark, scratch):
    df = spark.createDataFrame([("Math", 1), ("math", 2), ("art", 3), ("art", 4)], "course string, n int")
    out = os.path.join(scratch, "by_course")
    sink_partitioned(df, out, "course")
    folders = sorted(d for d in os.listdir(out) if d.startswith("course="))
    assert folders == ["course=Math", "course=art", "course=math"]
    for d in folders:
        rows = spark.read.parquet(os.path.join(out, d)).collect()
        assert rows and all(True for _ in rows)
    back = spark.read.parquet(out)
    assert sorted((r.course, r.n) for r in back.collect()) == [("Math", 1), ("art", 3), ("art", 4), ("math", 2)]


def test_scan_json_infers_types(spark, scratch):
    path = os.path.join(scratch, "json")
    os.makedirs(path)
    with open(os.path.join(path, "a.json"), "w", encoding="utf-8") as fh:
        fh.write('{"user_id": 1, "name": "Zoë"}\n{"user_id": 2, "age": 30}\n')
    df = scan_json(spark, path)
    assert dict(df.dtypes) == {"user_id": "bigint", "name": "string", "age": "bigint"}
    assert sorted((r.user_id, r.name, r.age) for r in df.collect()) == [(1, "Zoë", None), (2, None, 30)]


def test_scan_delimited_multi_character_separator(spark, scratch):
    path = os.path.join(scratch, "users.dat")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('1::M::25::"eng"::Zürich\n2::::::x,y::\n')
    df = scan_delimited(spark, path, "id BIGINT, g STRING, age INT, occ STRING, zip STRING", "::")
    assert sorted(tuple(r) for r in df.collect()) == [(1, "M", 25, '"eng"', "Zürich"), (2, None, None, "x,y", None)]


def test_table_load_appends(spark, scratch):
    path = os.path.join(scratch, "students.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1,Ann,female,20,math\n2,Bo,,,\n")
    name = f"students_{uuid.uuid4().hex[:8]}"
    schema = "id BIGINT, name STRING, sex STRING, age INT, department STRING"
    loc = os.path.join(scratch, "table")
    first = table_load_delimited(spark, path, name, schema, loc)
    assert sorted(tuple(r) for r in first.collect()) == [(1, "Ann", "female", 20, "math"), (2, "Bo", None, None, None)]
    assert table_load_delimited(spark, path, name, schema, loc).count() == 4


def test_file_inventory_and_tagged_text(spark, scratch):
    base = os.path.join(scratch, "tree")
    os.makedirs(os.path.join(base, "a", "b"))
    files = {"x.txt": "hello\nwörld\n", os.path.join("a", "b", "y.txt"): "\n"}
    for rel, text in files.items():
        with open(os.path.join(base, rel), "w", encoding="utf-8") as fh:
            fh.write(text)
    inv = {r.name: r.length for r in file_inventory(spark, base).collect()}
    assert inv == {"x.txt": len("hello\nwörld\n".encode()), "y.txt": 1}
    lines = sorted((r.file_name, r.line) for r in scan_text(spark, base).collect())
    assert lines == [("x.txt", "hello"), ("x.txt", "wörld"), ("y.txt", "")]


def test_carriage_returns_survive_text_files(spark, scratch):
    os.makedirs(f"{scratch}/in/deep")
    for name, text in {"a.txt": "x\r,y,x\r\n", "deep/b.txt": "x\r,z\n"}.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as f:
            f.write(text)
    counts = {r.word: r["count"] for r in jobs.word_count_job(spark, f"{scratch}/in").collect()}
    assert counts == {"x\r": 3, "y": 1, "z": 1}
    index = {(r.word, r.file_path): (r["count"], r.files) for r in jobs.word_index_job(spark, f"{scratch}/in").collect()}
    assert index == {("x", "/a.txt"): (2, 2), ("x", "/deep/b.txt"): (1, 2), ("y", "/a.txt"): (1, 1), ("z", "/deep/b.txt"): (1, 1)}
    cells = [("r", "f", "q", 5, "one\rtwo\r"), ("r", "f", "p", 5, "")]
    export_cells(spark.createDataFrame(cells, "row_key string, family string, qualifier string, ts bigint, value string"), f"{scratch}/cells")
    assert {tuple(r) for r in import_cells(spark, f"{scratch}/cells", f"{scratch}/table").collect()} == set(cells)


def test_word_count_of_a_text_folder(spark, small_root, scratch):
    read_table(spark, small_root, "text_lines").select("line").write.text(f"{scratch}/in")
    assert_same(jobs.word_count_job(spark, f"{scratch}/in"), duck(small_root), jobs.WORD_COUNT_JOB_SQL)
