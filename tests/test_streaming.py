"""Streams stopped part-way and restarted end with exactly the batch results."""

import os
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq

from wattlens.operators import profiles, sectors
from wattlens.operators.prepare import served_rows
from wattlens.plans import inputs, preparation
from wattlens.schema import PUBLISHED_COLUMNS
from wattlens.session import shared_dir
from wattlens.streaming import jobs


def split_into_files(table, folder, keys):
    """Writes one Parquet file per key value, in key order, to simulate arrivals."""
    paths = []
    for i, key in enumerate(keys):
        part = table.filter(key)
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(part, path)
        paths.append(path)
    return paths


def arrow_of(df):
    return pa.Table.from_pandas(df.toPandas(), preserve_index=False)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def staged(spark, scratch, source_table, chunks, run, name):
    """Runs a stream over the first half of the chunks, stops, adds the rest and restarts."""
    import os
    import shutil

    src, out, ckpt = f"{scratch}/{name}-src", f"{scratch}/{name}-out", f"{scratch}/{name}-ckpt"
    os.makedirs(f"{scratch}/{name}-all")
    os.makedirs(src)
    paths = split_into_files(source_table, f"{scratch}/{name}-all", chunks)
    half = len(paths) // 2
    for p in paths[:half]:
        shutil.copy(p, src)
    run(spark, src, out, ckpt)
    for p in paths[half:]:
        shutil.copy(p, src)
    run(spark, src, out, ckpt)
    run(spark, src, out, ckpt)
    return out


def test_department_counts_and_leaders_stream(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    pub = inputs.published(spark, folder)
    table = arrow_of(pub)
    years = sorted({r["year"] for r in pub.select("year").distinct().collect()})
    chunks = [pa.compute.equal(table["year"], y) for y in years]
    out = staged(spark, scratch, table, chunks, jobs.department_counts_stream, "counts")
    assert rows(jobs.latest_snapshot(spark, out)) == rows(sectors.department_sector_counts(inputs.prepared(spark, folder)))
    out = staged(spark, scratch, table, chunks, jobs.sector_leaders_stream, "leaders")
    assert rows(jobs.latest_snapshot(spark, out)) == rows(sectors.sector_leaders(inputs.prepared(spark, folder)))


def test_profiles_stream(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    pub = inputs.published(spark, folder)
    table = arrow_of(pub.select(*PUBLISHED_COLUMNS))
    years = sorted({r["year"] for r in pub.select("year").distinct().collect()})
    chunks = [pa.compute.equal(table["year"], y) for y in years]
    kept = set(os.listdir(urlparse(shared_dir(spark)).path))
    out = staged(spark, scratch, table, chunks, jobs.consumption_profiles_stream, "profiles")
    assert not [f for f in set(os.listdir(urlparse(shared_dir(spark)).path)) - kept if f.startswith("temporary-")]
    expected = profiles.consumption_profiles(served_rows(inputs.prepared(spark, folder)))
    assert rows(jobs.latest_snapshot(spark, out)) == rows(expected)


def test_export_ingest_stream_writes_each_line_once(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    lines = inputs.export_lines(spark, folder).orderBy("delivered_at", "file_name", "line_number")
    table = arrow_of(lines)
    names = [r["file_name"] for r in lines.select("file_name", "delivered_at").distinct().orderBy("delivered_at").collect()]
    chunks = [pa.compute.equal(table["file_name"], n) for n in names]
    out = staged(spark, scratch, table, chunks, jobs.prepare_export_stream, "ingest")
    got = spark.read.parquet(out)
    assert rows(got) == rows(preparation.prepare_export_files(spark, folder))


def test_a_stream_before_its_first_file_has_an_empty_result(spark, scratch):
    import os

    src = f"{scratch}/empty-src"
    os.makedirs(src)
    jobs.department_counts_stream(spark, src, f"{scratch}/empty-out", f"{scratch}/empty-ckpt")
    result = jobs.latest_snapshot(spark, f"{scratch}/empty-out", jobs.result_schema(sectors.department_sector_counts))
    assert result.count() == 0
    assert result.columns == ["department_code", "res_n", "pro_n", "agri_n", "ind_n", "ter_n", "other_n"]
