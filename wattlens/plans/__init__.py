"""End-to-end jobs over a folder of tables.

Each public function takes a SparkSession and the folder holding the tables
(``commune_energy.parquet``, ``export_lines.parquet``, ``prepared_lines.parquet``) and
returns the job's result as a DataFrame. Jobs that produce files write them below
:func:`wattlens.session.output_root` in a new folder for each run; the newest is current.
"""
