"""Real files of a folder: numbered lines and verdicts.

All files are made up for the test.
"""

import gzip
import os
import tempfile

from feedcheck.plans.folder_jobs import validate_folder
from feedcheck.sources import folders
from feedcheck.sources.folders import list_folder, numbered_lines, with_readable_names
from test_landing_verdicts import CASES, DICT_SCHEMA, DICTIONARY, SETTINGS

PREFIX = "s3://"


def write(folder, name, data):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with (gzip.open if name.lower().endswith(".gz") else open)(f"{folder}/{name}", "wb") as f:
        f.write(data)


def test_lines_are_numbered_across_blocks(spark):
    folder, expected = tempfile.mkdtemp(prefix="run-"), {}
    names = ["a b/x%20y[1]/1 + 2.csv", "a b/q%41.csv", "é{x}.CSV", "_hidden.csv", ".dot.csv", "g.csv.gz", "g.csv.GZ"]
    for name in names:
        data = "".join(f"line {i}\r\n" if i % 3 else f"{i}\r é\n" for i in range(150)) + "no line feed"
        write(folder, name, data.encode())
        expected[PREFIX + name] = data.split("\n")
    write(folder, "empty.csv", b"")
    write(folder, "other.bin", b"\0" * 100)
    files = list_folder(spark, folder, PREFIX)
    assert {r["path"] for r in files.collect()} == {*expected, PREFIX + "empty.csv", PREFIX + "other.bin"}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        text = with_readable_names(files.where("path NOT LIKE '%.bin'"))
        found = {}
        for r in numbered_lines(text, "*.[cC][sS][vV]*").collect():
            found.setdefault(r["path"], {})[r["line_no"]] = r["line"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {path: dict(enumerate(lines, 1)) for path, lines in expected.items()}


def test_files_are_judged_where_they_lie(spark):
    folder, expected = tempfile.mkdtemp(prefix="run-"), {}
    for suffix, header, data, code in CASES.values():
        write(folder, f"bucket/{suffix}", "".join(f"{x}\n" for x in [header, *data]).encode())
        expected[f"bucket/{suffix}"] = code
    write(folder, "bucket/A/B/C/D/empty.csv", b"")
    write(folder, "bucket/A/B/C/D/_marker", b"")
    expected |= {"bucket/A/B/C/D/empty.csv": 1006, "bucket/A/B/C/D/_marker": 1001}
    # Parquet files of one feed may order their columns differently or have columns of their own.
    tables = {"ok": "1L id, 'x' ref", "turned": "'x' ref, 1L id", "extra": "1L id, 'x' ref, 2 note",
              "text": "'1' id, 'x' ref", "low": "0L id, 'x' ref"}
    for name, columns in tables.items():
        spark.sql(f"SELECT {columns}").toPandas().to_parquet(f"{folder}/{name}")
        os.makedirs(f"{folder}/bucket/P/Q/R/S", exist_ok=True)
        os.rename(f"{folder}/{name}", f"{folder}/bucket/P/Q/R/S/{name}.parquet")
    write(folder, "bucket/P/Q/R/S/broken.parquet", b"no table")
    expected |= {f"bucket/P/Q/R/S/{name}.parquet": code for name, code in
                 [("ok", 0), ("turned", 0), ("extra", 1002), ("text", 1007), ("low", 1012), ("broken", 1006)]}
    rules = [("P_Q_R_S", "id", "", "number", None, True, False, "na", "1", "na", "na", None, 1),
             ("P_Q_R_S", "ref", "", "text", None, True, False, "na", "na", "na", "na", None, 2)]
    dictionary = spark.createDataFrame([*DICTIONARY, *rules], DICT_SCHEMA)
    settings = spark.createDataFrame(SETTINGS, "setting_key string, setting_value string")
    root = tempfile.mkdtemp(prefix="run-")
    judged = validate_folder(spark, folder, PREFIX, dictionary, settings, root)
    codes = {r["path"]: r["code"] for r in judged["verdicts"].collect()}
    assert codes == {PREFIX + path: code for path, code in expected.items()}
    assert {r["path"] for r in judged["rejected"].collect()} == {path for path, code in codes.items() if code}


def test_many_parquet_files_need_few_lookups(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ["a", "b"]:
        os.makedirs(f"{folder}/{name}")
        for i in range(15):
            spark.range(1).toPandas().assign(place=f"{name}{i}").to_parquet(f"{folder}/{name}/{i}.parquet")
    write(folder, "b/empty.parquet", b"")
    spark.range(1).toPandas().to_parquet(f"{folder}/b/other.PARQUET")
    looked_up, reader_path = [], folders._reader_path
    monkeypatch.setattr(folders, "_reader_path", lambda spark, x: looked_up.append(x) or reader_path(spark, x))
    listed = list_folder(spark, f"{folder}", PREFIX)
    layouts = folders.parquet_layouts(listed.where("size_bytes > 0"))
    assert [len(members) for _, members in layouts] == [30, 1] and len(looked_up) == 4
    rows = folders.read_layout(spark, *layouts[0], "source", listed)
    assert {(r["source"], r["place"]) for r in rows.collect()} == {(f"{PREFIX}{x}/{i}.parquet", f"{x}{i}") for x in "ab" for i in range(15)}
    # Only the folder with a file of another layout is read file by file.
    assert len(looked_up) == 4 + 1 + 15
