"""The command line runs both analyses on a folder of prepared text."""

from pathlib import Path

import pytest

from wattlens.__main__ import main
from wattlens.operators import profiles, sectors
from wattlens.operators.prepare import served_rows
from wattlens.plans import inputs
from wattlens.session import current_run, output_run
from wattlens.sources.sinks import write_prepared_csv


def test_command_line_reports(spark, data_root, scratch, capsys):
    prepared = inputs.prepared(spark, f"{data_root}/sf0.001")
    write_prepared_csv(prepared, f"{scratch}/in")
    main(["sector", f"{scratch}/in", f"{scratch}/out-sector"])
    main(["profiles", f"{scratch}/in", f"{scratch}/out-profiles"])
    printed = capsys.readouterr().out.splitlines()
    expected = [r["text"] for r in sectors.sector_report_text(sectors.sector_leaders(prepared)).orderBy("line_number").collect()]
    expected += [
        r["text"]
        for r in profiles.profile_report_text(profiles.consumption_profiles(served_rows(prepared))).orderBy("line_number").collect()
    ]
    assert printed == expected
    written = spark.read.text(f"{scratch}/out-sector/run-*/final").collect()
    assert [r["value"] for r in written] == expected[: len(written)]


def test_from_delivered_files_to_both_reports(spark, data_root, scratch, capsys):
    """Delivered files go through ``prepare`` and ``all``, or straight through ``reports``, to the same lines; a second
    run to the same folder works."""
    delivered = Path(scratch, "delivered")
    delivered.mkdir()
    for row in spark.read.parquet(f"{data_root}/sf0.001/export_files.parquet").collect():
        Path(delivered, row["file_name"]).write_text(row["content"], encoding="utf-8", newline="")
    main(["prepare", str(delivered), f"{scratch}/prepared"])
    main(["all", f"{scratch}/prepared", f"{scratch}/reports"])
    first = capsys.readouterr().out
    main(["reports", str(delivered), f"{scratch}/reports"])
    assert capsys.readouterr().out == first != ""
    assert len(list(Path(scratch, "reports").glob("run-*"))) == 2


def test_a_rerun_takes_the_place_of_the_run_before(spark, scratch):
    base = f"{scratch}/out"
    assert current_run(spark, base) is None
    for number in range(2):
        with output_run(spark, base) as folder:
            spark.range(number, number + 1).write.parquet(folder)
        assert current_run(spark, base) == folder
        assert [r["id"] for r in spark.read.parquet(current_run(spark, base)).collect()] == [number]
    with pytest.raises(RuntimeError), output_run(spark, base) as failed:
        spark.range(5).write.parquet(failed)
        raise RuntimeError("made up for this test")
    assert current_run(spark, base) == folder


def test_an_output_folder_with_other_files_is_refused(spark, scratch):
    Path(scratch, "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="notes.txt"), output_run(spark, scratch):
        pass
    assert [p.name for p in Path(scratch).iterdir()] == ["notes.txt"]
