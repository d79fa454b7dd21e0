"""Consumption profiles as a job: per-commune stage, cuts stage, final report.

The per-commune table is written as tab-separated text and read back; the cuts,
the classification and the modes all read that small stage, so the input table
is scanned once and every later step recovers from the stage after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlens.operators import profiles, regression, summary
from wattlens.operators.prepare import served_rows
from wattlens.plans import inputs
from wattlens.schema import AGE_BAND_LABELS, SURFACE_BAND_LABELS
from wattlens.session import job_folder, job_run, materialize
from wattlens.sources.sinks import read_tab_stage, write_report_lines, write_tab_stage

COMMUNE_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("commune_code", T.StringType()),
        T.StructField("mean_res_mwh", T.DoubleType()),
        T.StructField("collective_pct", T.DoubleType()),
        T.StructField("surface_band", T.StringType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("heating_pct", T.DoubleType()),
        T.StructField("population", T.DoubleType()),
    ]
)
CUTS_STAGE_SCHEMA = T.StructType(
    [T.StructField("metric", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ("min", "max", "cut_1", "cut_2", "cut_3")]
)


def _band_ordinal(column: str, labels) -> F.Column:
    arr = F.array(*[F.lit(s) for s in labels])
    return (F.array_position(arr, F.col(column)) - 1).cast("int")


def communes_from_stage(stage: DataFrame) -> DataFrame:
    """The per-commune stage with band labels turned back into ordinals."""
    return stage.select(
        "commune_code",
        "mean_res_mwh",
        "collective_pct",
        _band_ordinal("surface_band", SURFACE_BAND_LABELS).alias("surface_band"),
        _band_ordinal("age_band", AGE_BAND_LABELS).alias("age_band"),
        "heating_pct",
        "population",
    )


def run_profile_analysis(spark: SparkSession, prepared: DataFrame, output_dir: str) -> DataFrame:
    """Writes ``communes``, ``cuts`` and ``final`` below ``output_dir``; returns the profiles."""
    communes_dir, cuts_dir, final_dir = (f"{output_dir}/{x}" for x in ("communes", "cuts", "final"))
    write_tab_stage(profiles.commune_profiles(served_rows(prepared)), communes_dir)
    communes = communes_from_stage(read_tab_stage(spark, communes_dir, COMMUNE_STAGE_SCHEMA))
    write_tab_stage(profiles.profile_cuts(profiles.commune_metrics_long(communes)), cuts_dir)
    cuts = read_tab_stage(spark, cuts_dir, CUTS_STAGE_SCHEMA)
    classified = profiles.classify_communes(communes, cuts)
    # At most four rows; materialized so the report and the returned result share them.
    result = materialize(profiles.labelled_profiles(profiles.class_factor_modes(classified), cuts))
    write_report_lines(profiles.profile_report_text(result), final_dir)
    return result


def _communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-commune table (band ordinals), materialized once for its several readers."""
    return materialize(profiles.commune_table(served_rows(inputs.prepared(spark, data_dir))))


# Queries over a folder of tables.


def served_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return served_rows(inputs.prepared(spark, data_dir))


def commune_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.commune_profiles(served_rows(inputs.prepared(spark, data_dir)))


def commune_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.commune_metrics_long(profiles.commune_table(served_rows(inputs.prepared(spark, data_dir))))


def profile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the cuts, writes them as a tab-separated stage and returns the stage read back."""
    communes = _communes(spark, data_dir)
    folder = f"{job_folder(spark, 'profile_cuts')}/cuts"
    write_tab_stage(profiles.profile_cuts(profiles.commune_metrics_long(communes)), folder)
    return read_tab_stage(spark, folder, CUTS_STAGE_SCHEMA)


def approx_profile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    communes = profiles.commune_table(served_rows(inputs.prepared(spark, data_dir)))
    return summary.approx_profile_cuts(profiles.commune_metrics_long(communes))


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    communes = _communes(spark, data_dir)
    cuts = materialize(profiles.profile_cuts(profiles.commune_metrics_long(communes)))
    return profiles.classify_communes(communes, cuts)


def classify_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classified(spark, data_dir)


def class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.class_sizes(_classified(spark, data_dir))


def class_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.class_factor_counts(_classified(spark, data_dir))


def consumption_factor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.factor_strength(materialize(class_factor_counts(spark, data_dir)))


def profile_cuts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_cuts_by_year(served_rows(inputs.prepared(spark, data_dir)))


def consumption_class_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.consumption_class_moves(served_rows(inputs.prepared(spark, data_dir)))


def class_factor_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.class_factor_modes(_classified(spark, data_dir))


def bin_range_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    communes = _communes(spark, data_dir)
    return profiles.bin_range_labels(profiles.profile_cuts(profiles.commune_metrics_long(communes)))


def consumption_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile job on the prepared rows, writing its stages below the job folder."""
    with job_run(spark, "consumption_profiles") as output:
        return run_profile_analysis(spark, inputs.prepared(spark, data_dir), output)


def consumption_profiles_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile job on prepared text lines parsed by position; a malformed line fails it."""
    rows = inputs.prepared_line_rows(spark, data_dir)
    with job_run(spark, "consumption_profiles_from_files") as output:
        return run_profile_analysis(spark, rows, output)


def profile_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    communes = _communes(spark, data_dir)
    return profiles.profile_report_text(profiles.profiles_from_communes(communes))


def consumption_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    communes = profiles.commune_profiles(served_rows(inputs.prepared(spark, data_dir)))
    return regression.consumption_factor_regression(materialize(communes))
