"""Exact sums, strict text, empty codes, yearly cuts and territories on small hand-worked cases."""

import math
import os
import shutil

import pytest
from pyspark.errors import PySparkException

from tests.conftest import prepared_frame, published_frame
from wattlens.operators import prepare, profiles, sectors, summary
from wattlens.plans.sector_analysis import run_sector_analysis
from wattlens.schema import PREPARED_COLUMNS, TEXT_COLUMNS
from wattlens.session import shared_dir
from wattlens.sources.prepared_files import parse_prepared_lines, read_prepared_folder
from wattlens.sources.records import read_records
from wattlens.streaming import jobs

INF = math.inf


@pytest.mark.parametrize(
    "values, mean", [([INF, 2.0], INF), ([-INF, 2.0], -INF), ([INF, -INF], math.nan), ([0.1, 0.2, 0.3], 0.2), ([4.0], 4.0)]
)
def test_a_mean_counts_every_row(spark, values, mean):
    rows = prepared_frame(spark, [{"res_avg_mwh": v, "res_sites": 1.0} for v in values])
    got = profiles.commune_table(rows).first()["mean_res_mwh"]
    assert got == pytest.approx(mean, nan_ok=True)
    totals = prepared_frame(spark, [{"res_total_mwh": v} for v in values])
    total = sectors.sector_totals_by_year(totals).filter("sector = 'Résidentiel'").first()["total_mwh"]
    assert total == pytest.approx(mean * len(values), nan_ok=True)


def test_a_value_too_large_to_add_fails(spark):
    with pytest.raises(PySparkException, match="too large"):
        profiles.commune_table(prepared_frame(spark, [{"res_avg_mwh": 1e30, "res_sites": 1.0}])).collect()


def line(**fields):
    values = {c: "" if c in TEXT_COLUMNS else "1.5" for c in PREPARED_COLUMNS} | {"year": "2020"} | fields
    return ";".join(values[c] for c in PREPARED_COLUMNS)


@pytest.mark.parametrize("number", ["NaN", "Infinity", "1.5f", "1.5d", " 1.5 ", "0x1p3", "", "1,5", "."])
def test_malformed_numbers_fail_lines_and_folders(spark, scratch, number):
    bad = line(population=number)
    with pytest.raises(PySparkException, match="malformed"):
        parse_prepared_lines(spark.createDataFrame([(bad,)], "line string")).collect()
    with open(f"{scratch}/a.txt", "w") as out:
        out.write(line() + "\n" + bad + "\n")
    with pytest.raises(PySparkException, match="malformed"):
        read_prepared_folder(spark, scratch).collect()


def test_empty_text_and_number_forms_are_kept(spark, scratch):
    good = line(population="-1.2E-3", heating_pct="+7", age_1=".5", commune_name='"a\r\nb;""c"""')
    with open(f"{scratch}/a b+%.txt", "w", newline="") as out:
        out.write(good + "\r\n" + line(epci_code='""'))
    rows = sorted(read_prepared_folder(spark, scratch).collect(), key=lambda r: r["commune_name"])
    assert [r["commune_name"] for r in rows] == ["", 'a\r\nb;"c"']
    assert rows[0]["epci_code"] == rows[0]["department_code"] == ""
    assert (rows[1]["population"], rows[1]["heating_pct"], rows[1]["age_1"]) == (-0.0012, 7.0, 0.5)
    assert {r["file_name"] for r in rows} == {"a b+%.txt"}


def test_records_are_whole_however_files_are_split(spark, scratch):
    records = [f'{i};"{"x" * (i % 7)}\n\n"";{i}\n";z' if i % 3 else f"{i};plain" for i in range(400)]
    with open(f"{scratch}/a.csv", "w", newline="") as out:
        out.write("\n".join(records) + '\n9;"cut\nshort')
    for name in "bcd":  # other files must not move the parts of the first
        with open(f"{scratch}/{name}.csv", "w") as out:
            out.write("x" * 400)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500b")
    try:
        got = sorted((r["number"], r["record"], r["open"]) for r in read_records(spark, scratch).filter("file_name = 'a.csv'").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(i, r, False) for i, r in enumerate(records, start=1)] + [(401, '9;"cut\nshort"', True)]


@pytest.mark.parametrize("part_bytes", ["128m", "7b"])
def test_every_file_counts_and_keeps_its_last_line_feed(spark, scratch, part_bytes):
    texts = {"_a.csv": 'h\n1;"x\n', ".b.csv": "\ufeffh\n2", "_c=1.csv": "h\n3\n", "d e.csv": '"h\nh"\n\n4;"', "_SUCCESS": "", "f.csv": '\ufeff"h\n\n'}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", newline="", encoding="utf-8") as out:
            out.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        got = {(r["file_name"], r["number"]): (r["record"].removeprefix("\ufeff"), r["open"]) for r in read_records(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {
        ("_a.csv", 1): ("h", False),
        ("_a.csv", 2): ('1;"x\n"', True),
        (".b.csv", 1): ("h", False),
        (".b.csv", 2): ("2", False),
        ("_c=1.csv", 1): ("h", False),
        ("_c=1.csv", 2): ("3", False),
        ("d e.csv", 1): ('"h\nh"', False),
        ("d e.csv", 2): ("", False),
        ("d e.csv", 3): ('4;""', True),
        ("f.csv", 1): ('"h\n\n"', True),
    }


def test_a_department_without_code_keeps_its_report_line(spark, scratch):
    rows = prepared_frame(spark, [{"department_code": "", "res_avg_mwh": 1.0}])
    leaders = run_sector_analysis(spark, rows, f"{scratch}/out")
    assert [tuple(r) for r in leaders.collect()] == [("Résidentiel", "", 1)]
    assert [r["value"] for r in spark.read.text(f"{scratch}/out/final").collect()] == ["Résidentiel\tDépartement  (1)"]


def test_profile_of_an_empty_table_counts_no_rows(spark):
    assert {r["rows"] for r in prepare.column_profile(published_frame(spark, [])).collect()} == {0}


def test_statistics_read_their_table_twice(spark, data_root, scratch):
    source = f"{scratch}/source.parquet"
    published_frame(spark, [{"year": 2000 + i, "population": float(i)} for i in range(9)]).coalesce(1).write.parquet(source)
    read = spark.sparkContext.accumulator(0)
    rows = spark.read.parquet(source)
    counted = rows.rdd.map(lambda r: (read.add(1), tuple(r))[1])
    described = summary.describe_numeric(spark.createDataFrame(counted, rows.schema)).collect()
    assert {r["column"]: r["p50"] for r in described}["population"] == 4.0
    assert read.value <= 18


def test_class_moves_and_yearly_cuts(spark):
    """Four municipalities with means 1 to 4; the lowest and highest change places in the second year."""
    means = {2019: [1, 2, 3, 4], 2020: [4, 2, 3, 1], 2022: [1, 2, 3, 4]}
    rows = [
        {"year": y, "commune_code": f"c{i}", "res_avg_mwh": float(v), "res_sites": 1.0} for y, vs in means.items() for i, v in enumerate(vs)
    ]
    served = prepared_frame(spark, rows + rows[:2])
    cuts = {(r["year"], r["metric"]): tuple(r)[2:] for r in profiles.profile_cuts_by_year(served).collect()}
    assert len(cuts) == 12 and cuts[2019, "conso"] == (1.0, 4.0, 2.0, 3.0, 4.0)
    moves = sorted(map(tuple, profiles.consumption_class_moves(served).collect()))
    assert moves == [(2020, 0, 3, 1), (2020, 1, 1, 1), (2020, 2, 2, 1), (2020, 3, 0, 1)]


def test_factor_strength(spark):
    cells = [(0, "a", 0, 3), (0, "a", 1, 1), (1, "a", 0, 1), (1, "a", 1, 3), (0, "b", 0, 4), (1, "b", 0, 4), (0, "b", 1, 0), (1, "b", 1, 0)]
    counts = spark.createDataFrame(cells, "conso_class int, factor string, level int, n long")
    assert sorted(map(tuple, profiles.factor_strength(counts).collect())) == [("a", 8, 2.0, 0.5), ("b", 8, 0.0, None)]


def test_a_stream_reads_its_table_alone(spark, data_root, scratch):
    for name in ("commune_energy.parquet", "commune_energy.parquet.old"):
        shutil.copy(f"{data_root}/sf0.001/commune_energy.parquet", f"{scratch}/{name}")
    streamed = jobs.stream_department_sector_counts(spark, scratch)
    expected = sectors.department_sector_counts(prepare.prepared_rows(spark.read.parquet(f"{scratch}/commune_energy.parquet")))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, expected.collect()))


def test_a_damaged_result_table_is_no_empty_result(spark, scratch):
    os.makedirs(f"{scratch}/result/batch_id=1")
    with open(f"{scratch}/result/batch_id=1/part-0.parquet", "w") as out:
        out.write("not a table")
    with pytest.raises(Exception, match="not a Parquet file"):
        jobs.latest_snapshot(spark, f"{scratch}/result", jobs.result_schema(sectors.department_sector_counts)).collect()


def test_a_session_without_shared_folder_is_refused():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session())
