"""CSV exports in the dialect that spreadsheets and pandas expect."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.storage.files import Folder

_EXPORT_FILE_PATTERN = re.compile(r"_SUCCESS|part-.*\.csv")
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Export `df` to the directory `path` as CSV part files, preserving row order.

    Any previous export stays in place until the new one is complete, and is then archived under
    `path/_replaced`, which Spark's readers skip. It is never deleted, so a mistyped path cannot cause
    data loss. Nulls and empty strings are both written as empty fields.
    """
    folder = Folder(df.sparkSession, path)
    staging_dir = folder.reserve("_incoming-")
    archive_dir = folder.reserve("_replaced/")
    df.write.options(**_CSV_OPTIONS, emptyValue="").csv(folder.resolve(staging_dir))
    # The _SUCCESS marker sorts first, so the old one is archived first and the new one is published last.
    for name in filter(_EXPORT_FILE_PATTERN.fullmatch, folder.names()):
        folder.move(name, f"{archive_dir}/{name}")
    for name in reversed(folder.names(staging_dir)):
        folder.move(f"{staging_dir}/{name}", name)
    folder.discard(staging_dir)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export written by `write_csv`, treating empty fields as null."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
        .schema(schema)
        .csv(path)
    )
