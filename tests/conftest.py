import os
import tempfile

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from wattlens.schema import PREPARED_COLUMNS, PREPARED_SCHEMA, PUBLISHED_COLUMNS, PUBLISHED_SCHEMA


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder
    if not SparkConf().get("spark.checkpoint.dir"):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="wattlens-ckpt-"))
    session = (
        builder.master("local[8]")
        .appName("wattlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.wattlens.output.dir", tempfile.mkdtemp(prefix="wattlens-out-"))
    yield session


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="wattlens-test-")


DEFAULTS = {
    "year": 2020,
    "commune_name": "Ville",
    "commune_code": "01001",
    "epci_name": "Groupement",
    "epci_code": "200000001",
    "epci_type": "CC",
    "department_name": "Departement",
    "department_code": "01",
    "region_name": "Region",
    "region_code": "84",
}


def prepared_frame(spark, rows):
    """Prepared rows from dicts; unspecified measures are 0 and texts take defaults."""
    full = []
    for r in rows:
        values = []
        for c in PREPARED_COLUMNS:
            if c in r:
                values.append(r[c])
            elif c in DEFAULTS:
                values.append(DEFAULTS[c])
            else:
                values.append(0.0)
        full.append(tuple(values))
    return spark.createDataFrame(full, PREPARED_SCHEMA)


def published_frame(spark, rows):
    """Published rows from dicts; outline columns default to small constant strings."""
    full = []
    for r in rows:
        values = []
        for c in PUBLISHED_COLUMNS:
            if c in r:
                values.append(r[c])
            elif c in DEFAULTS:
                values.append(DEFAULTS[c])
            elif c in ("geo_shape", "geo_point"):
                values.append("{}" if c == "geo_shape" else "0, 0")
            else:
                values.append(0.0)
        full.append(tuple(values))
    return spark.createDataFrame(full, PUBLISHED_SCHEMA)
