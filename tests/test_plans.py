"""Plan shape: built-in expressions only, pruned scans, partial aggregation before shuffles."""

import pytest

from wattlens.operators import prepare, profiles, sectors, summary
from wattlens.plans import inputs, preparation, profile_analysis
from wattlens.schema import PUBLISHED_COLUMNS
from wattlens.sources.sinks import write_prepared_csv


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


_FRAMES = {}


def frames(spark, folder):
    if folder not in _FRAMES:
        _FRAMES[folder] = _build_frames(spark, folder)
    return _FRAMES[folder]


def _build_frames(spark, folder):
    pub = inputs.published(spark, folder)
    prep = inputs.prepared(spark, folder)
    served = prepare.served_rows(prep)
    return {
        "sector_leaders": sectors.sector_leaders(prep),
        "sector_leaders_by_year": sectors.sector_leaders_by_year(prep),
        "commune_table": profiles.commune_table(served),
        "profile_cuts": profiles.profile_cuts(profiles.commune_metrics_long(profiles.commune_table(served))),
        "describe_numeric": summary.describe_numeric(pub),
        "column_profile": prepare.column_profile(pub),
        "repeated_commune_years": prepare.repeated_commune_years(pub),
        "scan_export_csv": inputs.parsed_exports(spark, folder),
        "scan_prepared_lines": inputs.prepared_line_rows(spark, folder),
    }


def test_no_python_in_any_plan(spark, folder):
    for name, df in frames(spark, folder).items():
        plan = plan_of(df)
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert marker not in plan, name


def test_outline_columns_are_pruned(spark, folder):
    for name in ("sector_leaders", "commune_table", "profile_cuts", "describe_numeric"):
        plan = plan_of(frames(spark, folder)[name])
        assert "geo_shape" not in plan and "geo_point" not in plan, name


def test_completeness_filter_runs_in_the_scan_stage(spark, folder):
    plan = plan_of(frames(spark, folder)["sector_leaders"])
    scan = plan.index("FileScan parquet")
    completeness = plan.index("Filter NOT greatest(isnull(year")
    assert completeness < scan
    assert "Exchange" not in plan[completeness:scan]


def test_served_filter_reaches_the_scan(spark, folder):
    plan = plan_of(frames(spark, folder)["commune_table"])
    assert "Not(EqualTo(res_sites,0.0))]" in plan


def test_department_counts_aggregate_before_the_shuffle(spark, folder):
    plan = plan_of(sectors.department_sector_counts(inputs.prepared(spark, folder)))
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(department_code")


def test_commune_table_aggregates_before_the_shuffle(spark, folder):
    plan = plan_of(frames(spark, folder)["commune_table"])
    assert "partial_sum" in plan and "partial_max" in plan


def test_rank_windows_are_partitioned(spark, folder):
    optimized = optimized_of(frames(spark, folder)["profile_cuts"])
    for line in optimized.splitlines():
        if "windowspecdefinition" in line:
            assert "windowspecdefinition(metric" in line


def test_each_analysis_scans_the_input_once(spark, folder):
    prep = inputs.prepared(spark, folder)
    for df in (sectors.sector_leaders(prep), profiles.commune_profiles(prepare.served_rows(prep))):
        optimized = optimized_of(df)
        assert optimized.count("Relation [") == 1


def test_skewed_department_costs_one_partial_row_per_task(spark, folder):
    plan = plan_of(sectors.sector_leaders(inputs.prepared(spark, folder)))
    first_exchange = plan.index("Exchange hashpartitioning(department_code")
    assert "partial_count" in plan[first_exchange:]


def test_own_files_are_read_back_in_one_scan(spark, folder):
    plan = plan_of(preparation.prepare_dataset(spark, folder))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan and "Python" not in plan


def test_text_folders_are_read_without_a_shuffle(spark, folder, scratch):
    write_prepared_csv(inputs.prepared(spark, folder), f"{scratch}/in")
    plan = plan_of(preparation.read_prepared_text(spark, f"{scratch}/in"))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("query", [profile_analysis.profile_cuts, profile_analysis.bin_range_labels])
def test_cuts_scan_the_published_table_once(spark, data_root, scratch, query, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    rows = spark.read.parquet(f"{data_root}/sf0.001/commune_energy.parquet")
    counted = spark.createDataFrame(rows.rdd.map(lambda r: (read.add(1), tuple(r))[1]), rows.schema)
    monkeypatch.setattr(inputs, "read_published", lambda *_: counted.select(*PUBLISHED_COLUMNS))
    query(spark, "").collect()
    assert read.value == rows.count()
