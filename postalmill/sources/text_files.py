"""Folders of text files in which every line round-trips exactly.

The line reader treats U+FEFF at the start of a file as a byte order mark (BOM) and strips it. The
rare lines that start with it are therefore stored in separate small files, read with `wholetext`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postalmill.sources.folders import Folder

ALL_FILES = "*.txt"

_MARKED_PREFIX = "marked-"
_LINES_PER_MARKED_FILE = 10_000


def is_marked(line: Column) -> Column:
    """Check whether a line starts with a BOM, which would be stripped at the start of a file."""
    return line.startswith("\N{ZERO WIDTH NO-BREAK SPACE}")


def add_marked_lines(
    lines_df: DataFrame, folder: Folder, staging_folder: Folder
) -> None:
    """Write BOM-prefixed lines to a new `staging_folder`, then move the files into `folder`."""
    lines_df.write.option("maxRecordsPerFile", _LINES_PER_MARKED_FILE).text(
        staging_folder.path
    )
    for name in staging_folder.names(ALL_FILES):
        (staging_folder / name).move_to(folder / f"{_MARKED_PREFIX}{name}")


def read_lines(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read regular and BOM-prefixed lines into a `value` column, without line terminators."""
    regular_df = spark.read.text(list(folders), pathGlobFilter="part-*")
    bom_df = spark.read.text(
        list(folders), wholetext=True, pathGlobFilter=f"{_MARKED_PREFIX}*"
    )
    bom_lines = F.explode(F.regexp_extract_all("value", F.lit("[^\r\n]+"), 0))
    return regular_df.union(bom_df.select(bom_lines))
