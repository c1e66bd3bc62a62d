"""Typed, nested records from JSON files, each one array of objects spread over many lines.

The schema is always declared, never inferred, so types, nesting and field order come from the
record type and non-ASCII text is read as itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read multi-line JSON array files anywhere under ``path`` as rows of ``schema``."""
    return (
        spark.read.schema(schema)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .option("recursiveFileLookup", "true")
        .json(path)
    )
