"""Tests for file exports and loads. Malformed lines and edge-case strings are synthetic."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from postalmill.plans import loads
from postalmill.queries.catalog import QUERIES
from postalmill.schemas import FILE_LINES, WAREHOUSE
from postalmill.sources.inputs import as_file_lines
from postalmill.sources.tables import Table
from tests.helpers import assert_same_rows, make_df, write_data_dir

VALID_LINE = "1;BRA;VZ;7;São Alfa;;Rua A;"
VALID_ROW = ("1", "BRA", "VZ", 7, "São Alfa", None, "Rua A", None)


@pytest.fixture
def export(folder):
    return Table(folder / "export", "text")


@pytest.fixture
def quarantine(folder):
    return Table(folder / "quarantine")


def read_exported_text(export):
    files = (
        file
        for path in export.folders
        for file in Path(urlparse(path).path).glob("part-*")
    )
    return b"".join(file.read_bytes() for file in files).decode()


@pytest.mark.parametrize(
    "name",
    ["refresh_dimension", "reload_from_export", "run_all_stages", "resume_after_stop"],
)
def test_preserves_leading_byte_order_mark_in_postal_code(
    spark, folder, export, tmp_path, name
):
    codes = ["\ufeff1", "\ufeff\ufeff2"]
    data_dir = write_data_dir(
        tmp_path / "data", log_cpc=[dict(cep=code) for code in codes]
    )
    QUERIES[name](spark, data_dir, folder.path)
    assert_same_rows(Table(folder / WAREHOUSE).read().select("codigo"), zip(codes))
    assert_same_rows(export.read(), [(f"{code};BRA;;;;;;",) for code in codes])


def test_reload_from_files_on_disk(spark, folder, quarantine, tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_bytes(f"{VALID_LINE}\r\ntoo;few\r\n{VALID_LINE}".encode())
    warehouse = Table(folder / "warehouse")
    warehouse.replace(make_df(spark, [dict(codigo="old")], WAREHOUSE))
    lines_df = as_file_lines(spark.read.text(str(path)))
    counts = loads.reload_from_lines(lines_df, warehouse, quarantine)
    assert counts == (2, 1)
    assert_same_rows(warehouse.read(), [VALID_ROW] * 2)
    assert_same_rows(
        quarantine.read(), [(1, path.as_uri(), "too;few", "too_few_fields")]
    )


def test_malformed_line_quarantines_entire_file(spark, folder, quarantine):
    lines = [
        (1, "a", VALID_LINE),
        (2, "a", VALID_LINE),
        (3, "A", VALID_LINE),
        (4, "A", '"'),
    ]
    target = Table(folder / "target")
    report_df = loads.load_files_atomically(
        make_df(spark, lines, FILE_LINES), target, quarantine
    )
    assert_same_rows(report_df, [("a", 2, 0, None, 2), ("A", 2, 1, 4, 0)])
    assert_same_rows(target.read(), [VALID_ROW] * 2)
    assert_same_rows(quarantine.read(), [(*lines[2], None), (*lines[3], "open_quote")])
