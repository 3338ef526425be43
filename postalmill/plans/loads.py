"""Load delimited files into the warehouse.

Input DataFrames have columns `line_id`, `file_name` and `line_text`; see `inputs.as_file_lines`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalmill.functions import delimited
from postalmill.operators.joins import flag_matches
from postalmill.schemas import WAREHOUSE_COLUMNS
from postalmill.sources.batches import LoadCounts, materialize, validate_rows
from postalmill.sources.tables import TargetTable

REJECTED_COLUMNS = ("line_id", "file_name", "line_text", "reason")
_N_FIELDS = len(WAREHOUSE_COLUMNS)


class TooManyRejectedLinesError(RuntimeError):
    """Raised when the rejection rate exceeds the threshold, suggesting wrong or corrupt input."""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding the eight warehouse columns and a rejection `reason` (null if valid).

    The first failed check is reported: 'open_quote', 'too_few_fields', 'too_many_fields' or
    'bad_number'.
    """
    fields = F.col("_fields")
    values = {
        name: F.get(fields, position) for position, name in enumerate(WAREHOUSE_COLUMNS)
    }
    city_id = delimited.parse_integer(values["cod_cidade"])
    reason = (
        F.when(fields.isNull(), "open_quote")
        .when(F.size(fields) < _N_FIELDS, "too_few_fields")
        .when(F.size(fields) > _N_FIELDS, "too_many_fields")
        .when(values["cod_cidade"].isNotNull() & city_id.isNull(), "bad_number")
    )
    return (
        lines.withColumn("_fields", delimited.field_values(F.col("line_text")))
        .withColumns(values | {"cod_cidade": city_id, "reason": reason})
        .drop("_fields")
    )


def is_rejected() -> Column:
    """Return a predicate that is true for parsed lines that failed validation."""
    return F.col("reason").isNotNull()


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that a load would reject, with their rejection reasons."""
    return parse_lines(lines).where(is_rejected()).select(*REJECTED_COLUMNS)


def field_counts(lines: DataFrame) -> DataFrame:
    """Count lines by file and number of fields. This is a cheap check that ignores quoting."""
    return (
        lines.groupBy(
            "file_name", delimited.count_fields("line_text").alias("n_fields")
        )
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
        .withColumn("is_ok", F.col("n_fields") == _N_FIELDS)
    )


def reload_from_lines(
    lines: DataFrame,
    warehouse: TargetTable,
    quarantine: TargetTable,
    max_rejected_percent: float = 100,
) -> LoadCounts:
    """Validate all lines, then overwrite the warehouse with the accepted ones.

    If more than `max_rejected_percent` of the lines are rejected, raise TooManyRejectedLinesError
    and leave the warehouse unchanged.
    """
    validation = validate_rows(
        parse_lines(lines),
        is_rejected(),
        warehouse.new_folder(),
        WAREHOUSE_COLUMNS,
        REJECTED_COLUMNS,
        warehouse.layout,
    )
    quarantine.replace(validation.rejected)
    n_rejected = validation.counts.n_rejected
    n_lines = sum(validation.counts)
    if n_rejected * 100 > n_lines * max_rejected_percent:
        raise TooManyRejectedLinesError(
            f"{n_rejected} of {n_lines} lines were refused; nothing was loaded"
        )
    warehouse.replace(validation.accepted)
    return validation.counts


def load_files_atomically(
    lines: DataFrame, target: TargetTable, quarantine: TargetTable
) -> DataFrame:
    """Append each file atomically and return a report with one row per file.

    If any line is rejected, the whole file is quarantined, with `reason` set on the invalid lines.
    """
    parsed = parse_lines(lines)
    file_stats = parsed.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count("reason").alias("n_bad"),
        F.min(F.when(is_rejected(), F.col("line_id"))).alias("first_bad_line_id"),
    )
    is_valid = F.col("n_bad") == 0
    n_loaded = F.when(is_valid, F.col("n_lines")).otherwise(0)
    report = materialize(file_stats.withColumn("n_loaded", n_loaded)).read()
    flagged = flag_matches(lines, report.where(~is_valid), ["file_name"], "is_refused")
    validation = validate_rows(
        parse_lines(flagged),
        F.col("is_refused"),
        target.new_folder(),
        WAREHOUSE_COLUMNS,
        REJECTED_COLUMNS,
    )
    quarantine.append(validation.rejected)
    target.append(validation.accepted)
    return report
