"""Small synthetic test tables with nulls, duplicates and edge-case strings."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from postalmill import schemas

NAMES = [
    None,
    "",
    " ",
    "Centro",
    "CENTRO",
    "Centro ",
    " Centro",
    "das Flores",
    "das Floras",
    "das Flôres",
    "das Flo\u0302res",
    "das Flores🌼",
    "das Flores🌻",
    "dos Floras",
    "A;B",
    "A,B",
    '"A,B"',
    '"',
    "tab\there",
    "line\nbreak",
    "return\r\n",
    "back\\slash\\",
    "no\u00a0break",
    "#hash",
    "é" * 255,
    "x" * 256,
]
CODES = [
    None,
    "",
    "01000-001",
    "1000002",
    "01000001 ",
    "0100000A",
    "0100000a",
    "01000001\n",
]
CODES += ['"01000003"', "01;000004", "٠١٠٠٠٠٠١"]
CODES += [
    f"{sector:03d}0000{suffix}"
    for sector in (10, 11, 40, 41, 999)
    for suffix in range(1, 8)
]
STATES = ["VZ"] * 6 + ["QN"] * 3 + ["KT", "vz", "VZ ", '"VZ"', "", None]
NUMBERS = [None, -5, 0, *range(2**40, 2**40 + 12)]
FIELDS = [
    "",
    "a",
    " é ",
    '""',
    '"a;b"',
    'a"b;c"d',
    '"a""b"',
    '""""',
    'a""b',
    "\\",
    '"\\"',
]
CITY_FIELDS = [
    "",
    "7",
    " +7 ",
    "-0",
    '"7"',
    '""',
    " ",
    "7.0",
    "1e3",
    "\t7",
    "7\n",
    "٧",
    "0" * 30,
]
CITY_FIELDS += [str(2**63 - 1), str(2**63), str(-(2**63)), str(-(2**63) - 1)]
START = datetime(2024, 3, 9, 23, 59, 59)

_VALUE_POOLS = {
    "cep": CODES,
    "codigo": CODES[:-12],
    "cep_ant": CODES,
    "ufe_sg": STATES,
    "uf": STATES,
    "pais": ["BRA", "BRA", None],
    "cidade": ["Centro", "CENTRO ", "A;B", "", None],
    "tlo_tx": ["Rua", "Rua", "RUA ", "Avenida", "", None],
    "rua": NAMES + [f"Rua {name}" for name in NAMES[3:17]],
    "rua_hash": [None, "", "short", "A" * 20, "b+/" * 6 + "09", "A" * 20 + "\n"],
    "operacao": ["INS", "UPD", "UPD", "UPD", "DEL", "upd", None],
    "uop_in_cp": [True, False, None],
    "uop_qt_caixas": [-(2**31), 7, None],
    "uop_qt_guiches": [-3, 0, None],
    "uop_area": [Decimal("0.05"), Decimal("-12.50"), Decimal("0.00"), None],
    "uop_carga": [1e-9, 2.5, None],
    "uop_dt_inicio": [START.replace(microsecond=1), None],
    "changed_at": [START + timedelta(seconds=seconds) for seconds in (0, 1, 2, 9000)],
    "received_at": [
        START + timedelta(hours=24, seconds=seconds) for seconds in (0, 1, 2)
    ],
    "entered_at": [START + timedelta(days=days) for days in range(5)],
}
_ROW_COUNTS = {
    schemas.STREETS: 60,
    schemas.DISTRICTS: 14,
    schemas.LOCALITIES: 14,
    schemas.WAREHOUSE: 70,
    schemas.STREET_CHANGES: 90,
    schemas.ADDRESSES: 120,
}


def generate_edge_case_rows(seed):
    """Generate rows for every postal table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        name: _random_rows(rng, schema, _ROW_COUNTS.get(name, 25))
        for name, schema in schemas.SCHEMAS.items()
    }
    tables[schemas.BACKUP] += tables[schemas.WAREHOUSE][:5]
    tables[schemas.FILE_LINES] = [
        (line_id, f"file {line_id // 3}", _random_line(rng)) for line_id in range(300)
    ]
    return tables


def _random_rows(rng, schema, n_rows):
    def generate_value(field, row_index):
        if field.name in ("change_id", "addr_id"):
            return row_index
        default_pool = NAMES if field.name in schemas.text_columns(schema) else NUMBERS
        return rng.choice(_VALUE_POOLS.get(field.name, default_pool))

    rows = [
        {field.name: generate_value(field, i) for field in schema}
        for i in range(n_rows)
    ]
    rows += rng.sample(rows, n_rows // 5)
    rng.shuffle(rows)
    return rows


def _random_line(rng):
    fields = rng.choices(FIELDS, k=rng.choice([0, 7, 9] + [8] * 20))
    if fields:
        fields[3] = rng.choice(CITY_FIELDS)
    return ";".join(fields) + rng.choice(['"'] + [""] * 12)
