"""Readers over small files the tests write themselves."""

import os
import tempfile

from tessera.sources.delimited import read_csv_with_header, read_delimited
from tessera.sources.records import parse_records
from tessera.sources.text import read_keyed_text, read_lines


def _write(folder, name, data: bytes):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def _tmp():
    return tempfile.mkdtemp(prefix="sources-test-")


def test_latin1_pipe_file_without_quoting(spark):
    d = _tmp()
    # made-up catalogue lines: an accented title, a double quote, a trailing space, no title
    text = ('1|Café "Noir" (1999) |01-Jan-1999||http://x|0|1\n'
            '2||02-Feb-2000||http://y|1|0\n'
            '3|Zoë (2001)|||http://z|0|0\n')
    _write(d, "items.txt", text.encode("iso-8859-1"))
    rows = sorted(tuple(r) for r in read_delimited(
        spark, d, "movie_id bigint, title string", sep="|", encoding="ISO-8859-1",
        quote="").collect())
    assert rows == [(1, 'Café "Noir" (1999) '), (2, None), (3, "Zoë (2001)")]


def test_typed_csv_bad_fields_become_null(spark):
    d = _tmp()
    _write(d, "w.csv", b"S1,18000101,TMIN,-40,,,E,0700\nS2,notadate, tmin,x\nS3,,TMAX,\n")
    rows = sorted(tuple(r) for r in read_delimited(
        spark, d, "station_id string, obs_date int, element string, value int").collect())
    assert rows == [("S1", 18000101, "TMIN", -40), ("S2", None, " tmin", None),
                    ("S3", None, "TMAX", None)]


def test_space_separated_quoted_names(spark):
    d = _tmp()
    _write(d, "names.txt", b'1 "RED FOX"\n2 "A/B [X] "\n')
    rows = sorted(tuple(r) for r in read_delimited(
        spark, d, "hero_id bigint, name string", sep=" ").collect())
    assert rows == [(1, "RED FOX"), (2, "A/B [X] ")]


def test_header_csv_infers_then_pins_types(spark):
    d = _tmp()
    _write(d, "p.csv", 'person_id,name,age,friends\n1," Ann ",19,\n2,Bo,,3\n'.encode())
    df = read_csv_with_header(spark, d, types={"person_id": "bigint"})
    assert df.schema.simpleString() == \
        "struct<person_id:bigint,name:string,age:int,friends:int>"
    assert sorted(tuple(r) for r in df.collect()) == [(1, " Ann ", 19, None), (2, "Bo", None, 3)]


def test_parse_records_by_position(spark):
    lines = spark.createDataFrame([("7,Zoë,19,3",), (",x,abc,",), ("8",)], "value string")
    rows = [tuple(r) for r in parse_records(lines, [("id", "bigint"), ("name", "string"),
                                                     ("age", "int"), ("friends", "int")])
            .collect()]
    assert rows == [(7, "Zoë", 19, 3), (None, "x", None, None), (8, None, None, None)]


def test_keyed_text_files(spark):
    d = _tmp()
    # tabs and spaces inside lines are kept; empty lines read as ""
    _write(d, "12.txt", "first line\n\n\tindented \n".encode())
    _write(os.path.join(d, "book_id=40"), "part-0.txt", b"other\n")
    rows = sorted(tuple(r) for r in read_keyed_text(spark, d, "book_id").collect())
    assert rows == [(12, ""), (12, "\tindented "), (12, "first line"), (40, "other")]
    assert read_lines(spark, os.path.join(d, "12.txt")).count() == 3


def test_parse_records_picks_fields_by_index(spark):
    lines = spark.createDataFrame([("ST1|18000101|TMIN|-40|x",)], "value string")
    got = parse_records(lines, {"element": (2, "string"), "value": (3, "int"),
                                "station": (0, "string")}, sep="|").collect()
    assert [tuple(r) for r in got] == [("TMIN", -40, "ST1")]


def test_header_csv_keeps_doubled_quotes_and_pinned_text(spark, tmp_path):
    from tessera.sources.delimited import read_csv_with_header
    (tmp_path / "a.csv").write_text('id,name,code\n1,"Ann ""A"" Lee",00501\n2,Bo,00007\n')
    df = read_csv_with_header(spark, str(tmp_path), types={"code": "string", "id": "bigint"})
    assert [tuple(r) for r in df.orderBy("id").collect()] == [(1, 'Ann "A" Lee', "00501"), (2, "Bo", "00007")]


def test_keys_with_spaces_and_signs(spark, tmp_path):
    names = ["My Book", "a+b", "50% é"]
    for name in names:
        (tmp_path / f"{name}.txt").write_text("line")
    got = read_keyed_text(spark, str(tmp_path), "book", "string").collect()
    assert sorted(r.book for r in got) == sorted(names)
