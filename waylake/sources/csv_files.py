"""CSV I/O in the timeline export dialect: UTF-8, a header row, and quotes escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    element_at,
    lit,
    replace,
    split,
    struct,
    to_csv,
    url_decode,
)

from waylake.sources import files

_DIALECT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_STRICT_OPTIONS = {
    "enforceSchema": "false",
    "columnPruning": "false",
    "mode": "FAILFAST",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None,
    line_sep: str = "\n",
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read all files under ``path``. Fields may contain commas, quotes, backslashes and newlines.

    The job fails if a header or row does not match ``schema``. Without a schema, all columns are
    strings and all files must have the same header. Empty fields are null; with
    ``keep_empty_text``, quoted empty fields are read as empty strings, matching ``write_csv``.

    Each file is read by one task, so prefer many moderately sized files. The line separator is
    explicit because auto-detection would also alter line breaks inside fields.
    """
    reader = spark.read.options(
        **_DIALECT_OPTIONS, **_STRICT_OPTIONS, recursiveFileLookup=True
    )
    # Spark reads fields equal to ``nullValue`` as null; the noncharacter U+FFFF is a safe sentinel.
    null_value = "\uffff" if keep_empty_text else ""
    return reader.csv(
        path, schema, multiLine=True, lineSep=line_sep, nullValue=null_value
    )


def folder_name() -> Column:
    """Return the parent folder name of each row's source file."""
    encoded_name = element_at(split("_metadata.file_path", "/"), -2)
    return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def csv_line(columns: Sequence[str]) -> Column:
    """Format ``columns`` as a newline-terminated CSV line, matching ``write_csv`` output."""
    return concat(
        to_csv(struct(*columns), {**_DIALECT_OPTIONS, "lineSep": "\n"}), lit("\n")
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite previous output with one CSV file per task and partition, preserving row order."""
    files.check_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    writer.options(
        **_DIALECT_OPTIONS, partitionOverwriteMode="static", maxRecordsPerFile=0
    )
    writer.csv(path, lineSep="\n")
