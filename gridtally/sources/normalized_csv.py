"""Read and write the intermediate CSV files passed from normalization to replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtally.schemas import EVENT_FIELDS
from gridtally.session import job_settings
from gridtally.sources import folders

# Use RFC 4180 quoting and preserve whitespace. By default, Spark escapes with a backslash and trims values.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Values may contain line breaks, so the files are not splittable. Keep each one small enough for a single task.
ROWS_PER_FILE = 1_000_000


def write_events_csv(events: DataFrame, path: str) -> None:
    """Write the event fields as text to a CSV folder with headers, overwriting previous output.

    Raises ``FileExistsError`` instead of overwriting if the path contains anything other than previous output.
    """
    existing_names = folders.list_child_names(events.sparkSession, path)
    if foreign := [
        name
        for name in existing_names
        if not name.startswith(("part-", "_", ".part-", "._"))
    ]:
        raise FileExistsError(
            f"{path} holds {foreign[0]!r}, which is not earlier output"
        )
    writer = events.select(*EVENT_FIELDS).write.options(
        **CSV_DIALECT, maxRecordsPerFile=ROWS_PER_FILE
    )
    with job_settings(events.sparkSession):
        writer.csv(path, mode="overwrite", emptyValue="")


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as strings, with column names from the header and missing values as ``''``."""
    events = spark.read.options(**CSV_DIALECT).csv(
        path, multiLine=True, enforceSchema=False
    )
    if missing_columns := [
        field for field in EVENT_FIELDS if field not in events.columns
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return events.select(
        [F.coalesce(field, F.lit("")).alias(field) for field in EVENT_FIELDS]
    )
