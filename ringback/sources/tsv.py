"""Read and write headerless TSV files in the format expected by database bulk loaders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StringType, StructField, StructType

from ringback.functions.expressions import named
from ringback.functions.text import null_to_empty
from ringback.operators.columns import cast_to_string
from ringback.sources.tables import Table

NULL_TOKEN = r"\N"

# Escape quotes by doubling them, treat backslashes as literals, and preserve whitespace.
_CSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(df: DataFrame, path: str, null_token: str = NULL_TOKEN) -> None:
    """Write a DataFrame as TSV to a new directory. Files sorted by name preserve row order."""
    cast_to_string(df).write.csv(
        path, nullValue=null_token, emptyValue="", **_CSV_OPTIONS
    )


def read_tsv(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    null_token: str = NULL_TOKEN,
) -> DataFrame:
    """Read files written by :func:`write_tsv`. Strings equal to ``null_token`` become null."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    raw_df = spark.read.csv(
        list(paths), schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )
    # Spark reads empty fields as null regardless of the null token, so handle nulls explicitly.
    return raw_df.select(
        *(
            nullif(null_to_empty(named(name)), lit(null_token)).alias(name)
            for name in columns
        )
    )


class TsvTable(Table):
    """A published table that stores each load as TSV files."""

    def _read_files(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return read_tsv(self.spark, paths, schema.names)

    def _write_files(self, df: DataFrame, path: str) -> None:
        write_tsv(df, path)
