"""Reading the stored tables of a data folder.

Each table is one Parquet data set named ``<table>.parquet`` under a root
folder.  Columns are selected by the declared schema, so a projection reaches
the scan and extra columns in newer files are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import _parse_datatype_string

from barwise.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared column order."""
    df = spark.read.parquet(table_path(root, name))
    if name in TABLES:
        cols = [f.name for f in _parse_datatype_string(TABLES[name]).fields]
        df = df.select(*cols)
    return df


def table_schema(name: str):
    """Declared schema of a stored table."""
    return _parse_datatype_string(TABLES[name])
