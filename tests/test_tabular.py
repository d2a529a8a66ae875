"""CSV records, headerless text, JSON-lines checks and CSV export round trips."""

from __future__ import annotations

import os

from conftest import lines_frame

from triplestack.sources import jsonl as J
from triplestack.sources import tabular as TB

# Made-up CSV text: a byte-order mark, a quoted separator, a quoted line
# break, doubled quotes, padding, an empty field, a short and a long row and
# a blank line.
STOPS = "\n".join(
    [
        "﻿lat,lon,place",
        "50.73,7.10,North Gate",
        '50.74,,"Market, East"',
        '51.0,7.2," padded "',
        '52.0,7.3,"two',
        'lines"',
        '53.0,7.4,"say ""hi"""',
        "54.0",
        "55.0,7.5,x,extra",
        "",
    ]
)


def test_csv_records_and_fields(spark):
    df = lines_frame(spark, STOPS, "csv/stops/a.csv")
    got = {r["line_no"]: (r["lat"], r["lon"], r["place"]) for r in TB.csv_scan(df, "csv/stops/", ["lat", "lon", "place"]).collect()}
    assert got == {
        2: ("50.73", "7.10", "North Gate"),
        3: ("50.74", None, "Market, East"),
        4: ("51.0", "7.2", " padded "),
        5: ("52.0", "7.3", "two\nlines"),
        7: ("53.0", "7.4", 'say "hi"'),
        8: ("54.0", None, None),
        9: ("55.0", "7.5", "x"),
    }


def test_bad_rows_and_header_attributes(spark):
    df = lines_frame(spark, STOPS, "csv/stops/a.csv")
    bad = {r["line_no"]: (r["n_fields"], r["n_expected"]) for r in TB.csv_bad_rows(df, {"csv/": ","}).collect()}
    assert bad == {8: (1, 3), 9: (4, 3)}
    attrs = [r["attribute"] for r in TB.csv_entity_attributes(df, {"csv/": ","}).orderBy("position").collect()]
    assert attrs == ["lat", "lon", "place"]


def test_text_scan_trims_all_but_first_field(spark):
    df = lines_frame(spark, "S-1,   North Green,  zone 4\n\nS-2, \"Old\"\nS-3", "plain/a.txt")
    got = {r["line_no"]: (r["code"], r["place"], r["zone"]) for r in TB.text_scan(df, "plain/", ["code", "place", "zone"]).collect()}
    assert got == {1: ("S-1", "North Green", "zone 4"), 3: ("S-2", '"Old"', None), 4: ("S-3", None, None)}


def test_csv_export_round_trip(spark, scratch):
    rows = [("", None), ("  padded  ", "a,b"), ('q"uote', "line\nbreak"), ("ünï", "\\N-like")]
    df = spark.createDataFrame(rows, "k string, v string")
    path = os.path.join(scratch, "out")
    TB.csv_export(df, path)
    back = TB.csv_read_back(spark, path, "k string, v string")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_to_parquet_keeps_header_schema(spark, scratch):
    text = "lat;lon;place\n50,73;7,10;North Gate\n\n50,74;;East\n"
    df = lines_frame(spark, text, "txt/stops.txt")
    out = TB.csv_to_parquet(spark, df, "txt/", scratch, ";").collect()
    assert [(r["target"], r["n_rows"]) for r in out] == [("stops-parquet", 2)]
    back = spark.read.parquet(os.path.join(scratch, "stops-parquet"))
    assert back.columns == ["lat", "lon", "place"]
    assert sorted(tuple(r) for r in back.collect()) == [("50,73", "7,10", "North Gate"), ("50,74", None, "East")]


def test_json_bad_records_are_strict(spark):
    text = "\n".join(
        ['{"a": 1}', '{"a": 1} trailing', '{"a": NaN}', "{'a': 1}", "[1, 2]", '{"a": 1', "", '  {"b": "x"}  ']
    )
    df = lines_frame(spark, text, "json/a.json")
    bad = sorted(r["line_no"] for r in J.json_bad_records(df).collect())
    assert bad == [2, 3, 4, 5, 6]


def test_json_schema_and_conversion(spark, scratch):
    text = "\n".join(
        [
            '{"name":"North Gate","id":1,"pos":{"lat":50.7},"tags":["bus"]}',
            '{"id":18446744073709551616,"tags":[],"x":null,"b":true}',
            "not json",
        ]
    )
    df = lines_frame(spark, text, "json/a.json")
    report = {r["field"]: r["type"] for r in J.json_schema_report(df).collect()}
    assert report == {
        "b": "boolean",
        "id": "decimal(20,0)",
        "name": "string",
        "pos": "struct<lat:double>",
        "tags": "array<string>",
        "x": "string",
    }
    out = J.json_to_parquet(spark, df, os.path.join(scratch, "p")).collect()
    assert [(r["target"], r["n_rows"], r["n_bad"]) for r in out] == [("a.parquet", 2, 1)]


def test_rows_checksum_tells_empty_from_null_and_ignores_order(spark):
    from triplestack.plans.export import rows_checksum

    a = spark.createDataFrame([("x", ""), ("y", None)], "k string, v string")
    b = spark.createDataFrame([("y", None), ("x", "")], "k string, v string")
    c = spark.createDataFrame([("x", None), ("y", "")], "k string, v string")
    assert rows_checksum(a) == rows_checksum(b)
    assert rows_checksum(a) != rows_checksum(c)


def test_records_are_the_same_whatever_the_block_size(spark):
    # Made-up file whose quoted fields span block boundaries when blocks are 2 lines long.
    text = "\n".join(
        ["a,b", '1,"x', 'y"', '2,"p', "", 'q"', "3,plain", '4,"a ""b""', 'c"', "5,end"]
    )
    df = lines_frame(spark, text, "csv/t/f.csv")
    expected = sorted((r["line_no"], tuple(r["fields"])) for r in TB.csv_records(df, ",").collect())
    for block in (1, 2, 3):
        got = sorted((r["line_no"], tuple(r["fields"])) for r in TB.csv_records(df, ",", block_size=block).collect())
        assert got == expected
    assert expected == [
        (1, ("a", "b")),
        (2, ("1", "x\ny")),
        (4, ("2", "p\n\nq")),
        (7, ("3", "plain")),
        (8, ("4", 'a "b"\nc')),
        (10, ("5", "end")),
    ]


def test_quotes_within_plain_fields_do_not_merge_rows(spark):
    # Made-up file: inch marks in plain fields before, between and after quoted line breaks.
    text = "\n".join(
        ["size,note", '5" pipe,a', '6,"x', '7" y', 'z",b', '8" rod,"p', 'q"', '9,"r"', '"",4" nail', "10,end"]
    )
    expected = [
        (1, ("size", "note")),
        (2, ('5" pipe', "a")),
        (3, ("6", "x\n7 y")),  # the first single quote closes the field
        (5, ('z"', "b")),
        (6, ('8" rod', "p\nq")),
        (8, ("9", "r")),
        (9, ("", '4" nail')),
        (10, ("10", "end")),
    ]
    df = lines_frame(spark, text, "csv/t/f.csv")
    for block in (1, 3, 100):
        got = sorted((r["line_no"], tuple(r["fields"])) for r in TB.csv_records(df, ",", block_size=block).collect())
        assert got == expected


def test_a_file_with_only_a_header_gives_an_empty_dataset(spark, scratch):
    out = TB.csv_to_parquet(spark, lines_frame(spark, "lat;lon", "txt/none.txt"), "txt/", scratch, ";").collect()
    assert [tuple(r) for r in out] == [("txt/none.txt", "none-parquet", 0)]
    back = spark.read.parquet(os.path.join(scratch, "none-parquet"))
    assert (back.columns, back.count()) == (["lat", "lon"], 0)


def test_files_with_any_keys_are_converted_each_by_its_own_type(spark, scratch):
    # Made-up records: keys that differ in case, keys that need quotes, whole fractions, wide integers and mixtures.
    texts = {
        "json/keys.json": '{"A":1,"a":"x","e":{}}\n{"a b":[{"c:d":2.0}],"n":null,"n":1,"m":[]}',
        "json/numbers.json": '{"f":2.0,"w":123456789012345678901234567890,"i":1,"s":"2.5"}\n{"i":1e3,"s":4,"w":7}',
        "json/blank.json": "  \n",
        "json/bad.json": '{"a":1}, {"a":2}\n{"a":1}{"a":2}\n[{"a":1}]\n{"a":.5}',
        "json/none.json": "{}",
        "other/keys.json": '{"f":3.0,"w":99999999999999999999,"i":1.5,"s":true}\n{"s":"b"}',
    }
    df = None
    for name, text in texts.items():
        own = lines_frame(spark, text, name)
        df = own if df is None else df.unionByName(own)
    report = {(r["source_file"], r["field"]): r["type"] for r in J.json_schema_report(df).collect()}
    numbers = {"f": "double", "w": "decimal(20,0)", "i": "double", "s": "string"}
    assert report == {
        ("json/keys.json", "A"): "bigint",
        ("json/keys.json", "a"): "string",
        ("json/keys.json", "e"): "struct<>",
        ("json/keys.json", "a b"): "array<struct<`c:d`:double>>",
        ("json/keys.json", "n"): "bigint",
        ("json/keys.json", "m"): "array<string>",
        **{("json/numbers.json", k): v for k, v in numbers.items()},
        **{("other/keys.json", k): v for k, v in numbers.items()},
    }
    out = {r["source_file"]: (r["target"], r["n_rows"], r["n_bad"]) for r in J.json_to_parquet(spark, df, scratch).collect()}
    assert {k: v[1:] for k, v in out.items()} == {
        "json/keys.json": (2, 0), "json/numbers.json": (2, 0), "json/blank.json": (0, 0),
        "json/bad.json": (0, 4), "json/none.json": (1, 0), "other/keys.json": (2, 0),
    }
    own = spark.newSession()
    own.conf.set("spark.sql.caseSensitive", "true")
    back = own.read.parquet(os.path.join(scratch, out["json/keys.json"][0]))
    assert sorted(back.columns) == ["A", "a", "a b", "e", "m", "n"]
    assert {(r["A"], r["a"], r["e"], r["n"]) for r in back.collect()} == {(1, "x", "{}", None), (None, None, None, 1)}
    assert own.read.parquet(os.path.join(scratch, out["other/keys.json"][0])).where("f = 3 AND s = 'true'").count() == 1


def test_files_with_one_header_share_a_job_and_case_counts(spark, scratch):
    texts = {f"txt/f{n}.txt": f"Place;place;Place\n{n};b;c" for n in range(12)} | {"txt/g.txt": "lat\n5"}
    df = None
    for name, text in texts.items():
        own = lines_frame(spark, text, name)
        df = own if df is None else df.unionByName(own)
    out = TB.csv_to_parquet(spark, df, "txt/", scratch).collect()
    assert len(out) == 13
    own = spark.newSession()
    own.conf.set("spark.sql.caseSensitive", "true")
    for n in (0, 11):
        back = own.read.parquet(os.path.join(scratch, f"f{n}-parquet"))
        assert (back.columns, [tuple(r) for r in back.collect()]) == (["Place", "place"], [(str(n), "b")])


def test_text_files_are_numbered_alike_in_any_number_of_blocks(spark, scratch):
    from triplestack.sources.lines import read_text_files

    lines = ["é日😀" * 40, "", "  x\r", "\t", "", "ü" * 3000, "end", ""]
    files = {"a.nt": lines * 30, "b.nt": ["only"], "c.nt": lines[:4]}
    for name, own in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(own) + "\n")
    want = {(name, n, line) for name, own in files.items() for n, line in enumerate(own, 1)}
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for size in ("64m", "5001b", "997b"):
            spark.conf.set(setting, size)
            found = read_text_files(spark, scratch).collect()
            assert len(found) == len(want)
            assert {(r["source_file"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in found} == want
    finally:
        spark.conf.set(setting, before)
