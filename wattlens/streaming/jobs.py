"""Streaming jobs over files that keep arriving.

Every job keeps its progress and state in a checkpoint folder, so after a stop
and restart each input row is counted exactly once. Aggregations keep one state
row per department or municipality. After every batch, ``foreachBatch`` appends
the whole current result, tagged with the batch id, to the result table; nothing
is ever deleted. The current result is the newest batch's rows: a batch replayed
after a failure appends the same rows again, which readers drop.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wattlens import __version__
from wattlens.operators import profiles, sectors
from wattlens.operators.prepare import prepared_rows, served_rows
from wattlens.schema import PREPARED_SCHEMA, PUBLISHED_SCHEMA
from wattlens.session import output_root, temporary_tables
from wattlens.sources.export_files import parse_export_lines

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


FILES_PER_TRIGGER = 1000


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """A stream of the Parquet files at ``path`` (a folder, a file or a glob), oldest first.

    Each micro-batch takes at most ``files_per_trigger`` new files, so a backlog is
    worked off in bounded batches.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def _run(writer, checkpoint: str, until_caught_up: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def prepare_export_stream(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    checkpoint: str,
    until_caught_up: bool = True,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Appends the prepared rows of arriving export lines to a Parquet table.

    Parsing is per line and stateless; the file sink commits each batch with the
    checkpoint, so a restart neither loses nor repeats a line.
    """
    lines = file_stream(spark, lines_path, EXPORT_LINE_SCHEMA, files_per_trigger)
    rows = prepared_rows(parse_export_lines(lines))
    writer = rows.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _run(writer, checkpoint, until_caught_up)


BATCH_ID = "batch_id"


def append_snapshot(result: DataFrame, folder: str, batch_id: int) -> None:
    """Appends one batch's complete result, tagged with its batch id."""
    result.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.mode("append").partitionBy(BATCH_ID).parquet(folder)


def latest_snapshot(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of the newest batch in a result table, each once.

    Before the first batch there is no table; with ``schema`` the result is then empty.
    """
    try:
        table = spark.read.parquet(folder)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    newest = table.agg(F.max(BATCH_ID)).scalar()
    return table.where(F.col(BATCH_ID) == newest).drop(BATCH_ID).dropDuplicates()


def result_schema(build) -> T.StructType:
    """Schema of a stream's result, from the same steps applied to an empty table."""
    spark = SparkSession.getActiveSession()
    return build(prepared_rows(spark.createDataFrame([], PUBLISHED_SCHEMA))).schema


def _snapshots(folder: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        append_snapshot(batch, folder, batch_id)

    return publish


def department_counts_stream(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    checkpoint: str,
    until_caught_up: bool = True,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Keeps per-department leading-sector counts of the arriving published rows."""
    rows = prepared_rows(file_stream(spark, table_path, PUBLISHED_SCHEMA, files_per_trigger))
    counts = sectors.department_sector_counts(rows)
    writer = counts.writeStream.outputMode("complete").foreachBatch(_snapshots(output_dir))
    return _run(writer, checkpoint, until_caught_up)


def sector_leaders_stream(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    checkpoint: str,
    until_caught_up: bool = True,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Publishes the current sector leaders from the running department counts."""
    rows = prepared_rows(file_stream(spark, table_path, PUBLISHED_SCHEMA, files_per_trigger))
    counts = sectors.department_sector_counts(rows)

    def publish(batch: DataFrame, batch_id: int) -> None:
        leaders = sectors.sector_leaders_from_tops(sectors.department_top_sector(batch))
        append_snapshot(leaders, output_dir, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint, until_caught_up)


def consumption_profiles_stream(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    checkpoint: str,
    until_caught_up: bool = True,
    files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Recomputes the profiles from the running per-commune state after every batch.

    The state holds each commune's decimal sum, row count and latest traits; the
    cuts are recomputed from all communes seen, so they move with the data.
    """
    served = served_rows(prepared_rows(file_stream(spark, table_path, PUBLISHED_SCHEMA, files_per_trigger)))
    communes = profiles.commune_table(served)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The cuts and the classification read the per-commune state; it is kept only while they do.
        with temporary_tables(batch.sparkSession) as hold:
            append_snapshot(profiles.profiles_from_communes(hold(batch), hold), output_dir, batch_id)

    writer = communes.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint, until_caught_up)


# Queries over a folder of tables: each stream runs until it has caught up with
# the table, then the published result is returned.


def _folders(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """Result and checkpoint folders of a stream, stable per source so restarts resume.

    The library version is part of the key: a version that keeps different state
    starts from a fresh checkpoint instead of reading an incompatible one.
    """
    key = hashlib.sha1(f"{__version__}|{source}".encode("utf-8")).hexdigest()[:16]
    base = f"{output_root(spark)}/{name}/{key}"
    return f"{base}/result", f"{base}/checkpoint"


def _table_glob(data_dir: str, name: str) -> str:
    # A stream's source must be a folder or a pattern; this one matches the table alone, file or folder.
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def stream_prepare_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    source = _table_glob(data_dir, "export_lines")
    out, ckpt = _folders(spark, "stream_prepare_export_files", source)
    prepare_export_stream(spark, source, out, ckpt)
    return spark.read.schema(PREPARED_SCHEMA).parquet(out)


def stream_department_sector_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    source = _table_glob(data_dir, "commune_energy")
    out, ckpt = _folders(spark, "stream_department_sector_counts", source)
    department_counts_stream(spark, source, out, ckpt)
    return latest_snapshot(spark, out, result_schema(sectors.department_sector_counts))


def stream_sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    source = _table_glob(data_dir, "commune_energy")
    out, ckpt = _folders(spark, "stream_sector_leaders", source)
    sector_leaders_stream(spark, source, out, ckpt)
    return latest_snapshot(spark, out, result_schema(sectors.sector_leaders))


def stream_consumption_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    source = _table_glob(data_dir, "commune_energy")
    out, ckpt = _folders(spark, "stream_consumption_profiles", source)
    consumption_profiles_stream(spark, source, out, ckpt)
    return latest_snapshot(
        spark, out, result_schema(lambda rows: profiles.profiles_from_communes(profiles.commune_table(served_rows(rows))))
    )
