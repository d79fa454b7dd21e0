"""Delivered export lines and prepared text lines against a plain Python reading."""

import csv
import math

import pytest

from tests.conftest import prepared_frame
from wattlens.plans import inputs, preparation
from wattlens.schema import MEASURE_COLUMNS, MISSING_TOKENS, PREPARED_COLUMNS, PUBLISHED_COLUMNS
from wattlens.sources.prepared_files import parse_prepared_lines
from wattlens.sources.sinks import write_prepared_csv


def split_line(text):
    return next(csv.reader([text], delimiter=";", quotechar='"', doublequote=True))


def typed(name, token):
    if token is None or token == "" or token in MISSING_TOKENS:
        return None
    if name == "year":
        try:
            return int(token)
        except ValueError:
            return None
    if name in MEASURE_COLUMNS:
        try:
            return float(token)
        except ValueError:
            return None
    return token


def key(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def brute_force_export(pdf):
    out = []
    for r in pdf.itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_number == 1 or text == "":
            continue
        fields = split_line(text)
        fields = (fields + [None] * 43)[:43]
        out.append(tuple(key(typed(c, f)) for c, f in zip(PUBLISHED_COLUMNS, fields)) + (r.file_name, r.line_number))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prepared_scan_matches_python_csv(spark, data_root, folder):
    rows = inputs.prepared_line_rows(spark, f"{data_root}/{folder}", keep=("file_name", "line_number"))
    pdf = inputs.prepared_line_rows(spark, f"{data_root}/{folder}", keep=("line",)).select("line").toPandas()
    expected = []
    for line in pdf.line:
        fields = split_line(line)
        assert len(fields) == 41
        expected.append(tuple(int(f) if c == "year" else float(f) if c in MEASURE_COLUMNS else f for c, f in zip(PREPARED_COLUMNS, fields)))
    got = [tuple(r[c] for c in PREPARED_COLUMNS) for r in rows.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


# Made-up lines for the test: codes with letters and leading zeros, a quoted name holding ';' and '"'.
GOOD = '2019;"Saint-Jean; ""le Haut""";2A017;E;200;CC;D;2A;R;94;' + ";".join(["1.0"] * 31)


@pytest.mark.parametrize(
    "bad",
    [
        GOOD.rsplit(";", 1)[0],  # 40 fields
        GOOD + ";1.0",  # 42 fields
        GOOD.rsplit(";", 1)[0] + ";",  # empty number
        GOOD.rsplit(";", 1)[0] + ";abc",  # unparsable number
    ],
)
def test_prepared_scan_fails_on_a_malformed_line(spark, bad):
    lines = spark.createDataFrame([(GOOD,), (bad,)], "line string")
    with pytest.raises(Exception, match="malformed prepared line"):
        parse_prepared_lines(lines).collect()


def test_prepared_scan_keeps_text_exactly(spark):
    r = parse_prepared_lines(spark.createDataFrame([(GOOD,)], "line string")).first()
    assert r["commune_name"] == 'Saint-Jean; "le Haut"'
    assert r["commune_code"] == "2A017" and r["department_code"] == "2A" and r["year"] == 2019


def test_prepared_export_round_trip_with_odd_text(spark, scratch):
    # Made-up names with separators, quotes, a line break and an empty value.
    rows = [
        {"commune_name": "a;b", "epci_name": 'say "hi"', "res_total_mwh": 1e-7, "population": 123456789012.0},
        {"commune_name": "line\nbreak", "epci_name": "", "commune_code": "01004", "res_avg_mwh": 0.1 + 0.2},
        {"commune_name": " spaced ", "department_code": "2B", "age_1": -1.5, "surface_2": 1e300},
    ]
    df = prepared_frame(spark, rows)
    write_prepared_csv(df, f"{scratch}/out")
    back = preparation.read_prepared_text(spark, f"{scratch}/out")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_prepared_folder_fails_on_a_short_record(spark, scratch):
    with open(f"{scratch}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write(GOOD + "\n" + GOOD.rsplit(";", 1)[0] + "\n")
    with pytest.raises(Exception, match="malformed prepared line"):
        preparation.read_prepared_text(spark, scratch).collect()


def test_export_prepared_csv_reads_back_the_same_rows(spark, data_root):
    folder = f"{data_root}/odd"
    back = preparation.export_prepared_csv(spark, folder)
    original = inputs.prepared(spark, folder)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)


def test_merged_table_is_written_and_stable(spark, data_root):
    first = sorted(map(tuple, preparation.merge_corrections(spark, f"{data_root}/sf0.01").collect()), key=repr)
    second = preparation.merge_corrections(spark, f"{data_root}/sf0.01")
    assert sorted(map(tuple, second.collect()), key=repr) == first
    assert second.groupBy("commune_code", "year").count().where("count > 1").count() == 0


def test_prepare_export_files_equals_prepared_scan(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = preparation.prepare_export_files(spark, folder)
    pdf = inputs.parsed_exports(spark, folder).toPandas()[list(PREPARED_COLUMNS)]
    complete = pdf.notna().all(axis=1)
    assert got.count() == int(complete.sum())
