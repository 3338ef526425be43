"""Check published output as external readers see it, including after a failure.

All rows are synthetic.
"""

import time
import zlib

import pyarrow.parquet as pq
import pytest

from postalmill.plans import publication
from postalmill.session import time_limit
from postalmill.sources.fixed_paths import ParquetTable
from postalmill.sources.tables import Table
from tests.helpers import SALT, assert_same_rows, make_source_dfs


@pytest.fixture
def publish(spark, folder):
    def publish_mailboxes(*mailboxes, **options):
        sources = make_source_dfs(
            spark, log_cpc=[dict(cep=cep, ufe_sg=uf) for cep, uf in mailboxes]
        )
        outputs = (
            folder / "export",
            ParquetTable(folder / "table", "shared"),
            Table(folder / "bad"),
        )
        return publication.publish(sources, SALT, *outputs, **options)

    return publish_mailboxes


def read_published(tmp_path):
    """Read the exported lines and the table's postal codes without using Spark."""
    files = (tmp_path / "export").glob("*.txt")
    lines = [
        line.decode() for file in files for line in file.read_bytes().splitlines(True)
    ]
    return sorted(lines), sorted(
        pq.read_table(tmp_path / "table")["codigo"].to_pylist()
    )


def test_publish_overwrites_previous_output(spark, publish, tmp_path):
    publish(("0", "KT"))
    assert_same_rows(spark.table("shared").select("codigo"), [("0",)])
    mailboxes = [
        ("1a", "VZ"),
        ("1A", "VZ"),
        ("\ufeff2", "VZ"),
        ("3", None),
        ("4;", "VZ"),
    ]
    manifest_df = publish(*mailboxes, ignore_case=True, crlf=True)

    lines = ["1A;BRA;VZ;;;;;\r\n", "3;BRA;;;;;;\r\n", "\ufeff2;BRA;VZ;;;;;\r\n"]
    assert read_published(tmp_path) == (lines, ["1A", "3", "\ufeff2"])
    assert spark.table("shared").count() == 3
    checksums = [zlib.crc32(line.encode()) for line in lines]
    assert_same_rows(
        manifest_df,
        [("VZ", 2, 16 + 18, checksums[0] + checksums[2]), (None, 1, 13, checksums[1])],
    )

    assert publish().isEmpty()
    assert read_published(tmp_path) == ([], [])


def test_publish_does_not_overwrite_unmanaged_directory(publish, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export/notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="not published"):
        publish(("1", "VZ"))
    assert (tmp_path / "export/notes.txt").read_text() == "mine"


def test_timeout_cancels_running_job_but_not_subsequent_jobs(spark):
    start = time.monotonic()
    with pytest.raises(TimeoutError), time_limit(spark, 0.5):
        spark.range(10**12).where("hash(id) = id").count()
    assert time.monotonic() - start < 10
    assert spark.range(3).count() == 3
