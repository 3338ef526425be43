"""Test the data written by warehouse jobs, including after failures and reruns."""

import random

import pytest
from pyspark.sql import functions as F

from postalmill.plans import backups, changes, keys, pseudonyms
from postalmill.queries.catalog import QUERIES
from postalmill.schemas import (
    ADDRESSES,
    DIMENSION_SCHEMA,
    STREET_CHANGES,
    STREETS,
    WAREHOUSE,
)
from postalmill.sources.inputs import read_table
from postalmill.sources.tables import Table
from tests.helpers import (
    SALT,
    assert_same_rows,
    measure_shuffle_bytes,
    make_df,
    write_data_dir,
)
from tests.odd_tables import START

SPACE_TOKEN = "e8LfdlUAmyN4ti7SaBDD"
OLD_ROWS = [
    ("1", "BRA", "VZ", 7, "Alfa", None, " ", "old token"),
    ("2", "BRA", "KT", 8, "Beta", None, None, None),
    ("3", "BRA", "vz", 9, "Gama", None, None, None),
    ("4", "BRA", None, 9, "Gama", None, None, None),
]
VALID_ROW = ("1", "BRA", "VZ", 7, '"Alfa"', '""', " ")
STORED_ROW = ("1", "BRA", "VZ", 7, "Alfa", None, " ", SPACE_TOKEN)
MALFORMED_ROW = ("5", "BRA", "VZ", 7, "Alfa; Sul", None, None)


@pytest.fixture
def warehouse(spark, folder):
    table = Table(folder / "warehouse")
    table.replace(make_df(spark, OLD_ROWS, WAREHOUSE))
    return table


@pytest.fixture
def quarantine(folder):
    return Table(folder / "quarantine")


@pytest.fixture
def dimension(spark):
    return make_df(spark, [VALID_ROW, MALFORMED_ROW], DIMENSION_SCHEMA)


@pytest.fixture
def broken(folder, monkeypatch):
    """Return a table whose replace() always raises OSError."""

    def fail_write(df):
        raise OSError("disk full")

    table = Table(folder / "broken")
    monkeypatch.setattr(table, "replace", fail_write)
    return table


def test_merge_does_not_shuffle_existing_rows(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    # Give existing rows long random tokens so that shuffling them would show up in the metrics.
    rng = random.Random(0)
    codes = [f"{i * 49_999:08}" for i in range(1_000)]
    old_rows = [
        (code, "BRA", "VZ", *[None] * 3, " ", rng.randbytes(1_000).hex())
        for code in codes
    ]
    streets = [dict(cep=code, ufe_sg="VZ") for code in [*codes[2:], "99999999"]]
    streets.append(dict(cep=codes[1], ufe_sg="VZ", log_no="New"))
    data_dir = write_data_dir(
        tmp_path / "data", dim_postal=old_rows, log_logradouro=streets
    )
    merge, rows = QUERIES["merge_changed_codes"], []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: rows.extend(merge(spark, data_dir).collect())
    )
    assert_same_rows([row[:-1] for row in rows if row.action == "kept"], old_rows[2:])
    changed_rows = [(row.codigo, row.action) for row in rows if row.action != "kept"]
    assert_same_rows(changed_rows, [(codes[1], "replaced"), ("99999999", "inserted")])
    assert shuffle_bytes < 500 * len(old_rows)


def list_stored_files(work_dir, name):
    return set(Table(work_dir / name).read().inputFiles())


@pytest.mark.parametrize(
    "before", ["refresh_dimension", "merge_changed_codes", "run_all_stages"]
)
def test_reload_rewrites_only_files_of_selected_states(
    spark, data_root, folder, before
):
    data_dir = str(data_root / "sf0.001")
    QUERIES[before](spark, data_dir, folder.path)
    files_before = list_stored_files(folder, WAREHOUSE)
    QUERIES["reload_chosen_states"](spark, data_dir, folder.path)
    changed_files = files_before ^ list_stored_files(folder, WAREHOUSE)
    assert_same_rows(
        spark.read.parquet(*changed_files).select("uf").distinct(), [("VZ",), ("QN",)]
    )


def test_single_street_change_rewrites_one_file_per_table(spark, folder, tmp_path):
    streets = [
        dict(log_nu=i, cep=str(i), ufe_sg="AB"[i % 2] + "CDE"[i % 3]) for i in range(60)
    ]
    change = streets[7] | dict(
        change_id=1, changed_at=START, operacao="UPD", log_no="New"
    )
    data_dir = str(tmp_path / "data")
    make_df(spark, streets, STREETS).repartition(5).write.parquet(
        f"{data_dir}/{STREETS}.parquet"
    )
    write_data_dir(tmp_path / "data", street_changes=[change])
    QUERIES["refresh_dimension"](spark, data_dir, folder.path)
    street_files = set(read_table(spark, data_dir, STREETS).inputFiles())
    warehouse_files = list_stored_files(folder, WAREHOUSE)

    assert QUERIES["apply_street_changes"](spark, data_dir, folder.path).count() == 60
    merged_df = QUERIES["merge_changed_codes"](spark, data_dir, folder.path)
    assert_same_rows(
        merged_df.where("action != 'kept'").select("codigo", "rua"), [("7", " New")]
    )
    assert (
        len(street_files),
        len(street_files - list_stored_files(folder, STREETS)),
    ) == (5, 1)
    assert (
        len(warehouse_files - list_stored_files(folder, WAREHOUSE))
        == 1
        < len(warehouse_files) / 5
    )


@pytest.mark.parametrize("max_whole_group", [1, 100])
def test_surrogate_key_is_stable_across_delete_and_reinsert(
    spark, folder, max_whole_group
):
    table = Table(folder / "keys")
    for codes in (["b", "b", None, "d"], ["c", "", "d"], ["c", "", "d"], ["b", "a"]):
        snapshot_df = make_df(spark, [dict(codigo=code) for code in codes], WAREHOUSE)
        keys.update_surrogate_keys(snapshot_df, table, max_whole_group)
    assert sorted(
        table.read().select("postal_key", "codigo", "first_update").collect()
    ) == [
        (1, None, 1),
        (2, "b", 1),
        (3, "d", 1),
        (4, "", 2),
        (5, "c", 2),
        (6, "a", 3),
    ]
    assert_same_rows(
        table.read().where("is_current").select("postal_key"), [(2,), (6,)]
    )


def test_backups_append_and_compaction_deduplicates(warehouse, folder):
    backup = Table(folder / "backup")
    compacted = Table(folder / "compacted")
    assert [backups.back_up(warehouse.read(), backup) for _ in range(2)] == [4, 4]
    assert_same_rows(backup.read(), OLD_ROWS * 2)
    backups.compact(backup.read(), warehouse.read().where("codigo = '1'"), compacted)
    assert_same_rows(compacted.read(), [(*row, 2, row[0] == "1") for row in OLD_ROWS])


def test_compaction_that_loses_rows_is_not_committed(warehouse, folder, monkeypatch):
    count_sides = backups.count_sides
    monkeypatch.setattr(
        backups, "count_sides", lambda *args: count_sides(*args).limit(1)
    )
    compacted = Table(folder / "compacted")
    with pytest.raises(backups.CompactionMismatchError):
        backups.compact(warehouse.read(), warehouse.read(), compacted)
    assert compacted.version == 0


def test_restore_missing_codes_is_idempotent(spark, warehouse):
    missing_row = ("9", *STORED_ROW[1:])
    backup_df = make_df(
        spark,
        [STORED_ROW, missing_row, missing_row, (None, *STORED_ROW[1:])],
        WAREHOUSE,
    )
    assert_same_rows(backups.restore_missing_codes(backup_df, warehouse), [missing_row])
    assert backups.restore_missing_codes(backup_df, warehouse).isEmpty()
    assert_same_rows(warehouse.read(), [*OLD_ROWS, missing_row])


def test_rotate_salt_updates_tokens_only_after_crosswalk_is_written(
    warehouse, folder, broken
):
    with pytest.raises(OSError, match="disk full"):
        pseudonyms.rotate_salt(warehouse, SALT, broken)
    assert_same_rows(warehouse.read(), OLD_ROWS)
    crosswalk = Table(folder / "crosswalk")
    pseudonyms.rotate_salt(warehouse, SALT, crosswalk)
    assert_same_rows(warehouse.read(), [STORED_ROW, *OLD_ROWS[1:]])
    assert_same_rows(crosswalk.read(), [("old token", SPACE_TOKEN), (None, None)])


def test_extend_lookup_preserves_existing_entries(spark, folder):
    lookup = Table(folder / "lookup")
    lookup.replace(
        make_df(spark, [("Rua A,B", "old token")], "rua string, rua_hash string")
    )
    streets_df = make_df(spark, [dict(tlo_tx="Rua", log_no="A;B"), {}, {}], STREETS)
    assert [pseudonyms.extend_lookup(streets_df, SALT, lookup) for _ in range(2)] == [
        1,
        0,
    ]
    assert_same_rows(lookup.read(), [("Rua A,B", "old token"), (" ", SPACE_TOKEN)])


def test_pseudonymize_rejects_unknown_column(warehouse):
    with pytest.raises(ValueError, match="ruas"):
        pseudonyms.pseudonymize(warehouse.read(), {"ruas": "token"}, SALT)


def test_apply_changes_is_idempotent(spark, folder, quarantine):
    streets = Table(folder / "streets")
    streets.replace(
        make_df(spark, [dict(log_nu=n, log_no="old") for n in (1, 1, 2, None)], STREETS)
    )
    events = [
        (2, "UPD", 1, "last"),
        (1, "DEL", 1, "old"),
        (3, "DEL", 2, "old"),
        (4, "upd", 1, "x"),
    ]
    columns = ("change_id", "operacao", "log_nu", "log_no")
    changes_df = make_df(
        spark, [dict(zip(columns, e), changed_at=START) for e in events], STREET_CHANGES
    )
    for _ in range(2):
        changes.apply_changes(changes_df, streets, quarantine)
    assert_same_rows(
        streets.read().select("log_nu", "log_no"), [(1, "last"), (None, "old")]
    )
    assert_same_rows(quarantine.read(), changes_df.where(F.col("change_id") == 4))
