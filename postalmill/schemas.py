"""Table names and schemas for the postal directory. All columns are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STREETS = "log_logradouro"
DISTRICTS = "log_bairro"
LOCALITIES = "log_localidade"
BOXES = "log_cpc"
LARGE_USERS = "log_grande_usuario"
UNITS = "log_unid_oper"
SOURCE_TABLES = (STREETS, DISTRICTS, LOCALITIES, BOXES, LARGE_USERS, UNITS)

WAREHOUSE = "dim_postal"
BACKUP = "dim_postal_backup"
FILE_LINES = "postal_file_lines"
STREET_CHANGES = "street_changes"
ADDRESSES = "address_records"

_STRING = StringType()
_LONG = LongType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_STREET_FIELDS = dict(
    log_nu=_LONG,
    ufe_sg=_STRING,
    loc_nu=_LONG,
    bai_nu_ini=_LONG,
    cep=_STRING,
    tlo_tx=_STRING,
    log_no=_STRING,
    log_complemento=_STRING,
    log_no_abrev=_STRING,
)
_LOCATION_FIELDS = dict(
    pais=_STRING,
    uf=_STRING,
    cod_cidade=_LONG,
    cidade=_STRING,
    bairro=_STRING,
    rua=_STRING,
)

DIMENSION_SCHEMA = _build_schema(cep=_STRING, **_LOCATION_FIELDS)
WAREHOUSE_SCHEMA = _build_schema(codigo=_STRING, **_LOCATION_FIELDS, rua_hash=_STRING)
# Partition the warehouse by state. Malformed states share one partition to limit the file count.
WAREHOUSE_PARTITION_EXPR = (
    "CASE WHEN length(uf) = 2 AND uf RLIKE '[A-Z]{2}' THEN uf ELSE 'other' END"
)

SCHEMAS = {
    STREETS: _build_schema(**_STREET_FIELDS),
    DISTRICTS: _build_schema(
        bai_nu=_LONG, ufe_sg=_STRING, loc_nu=_LONG, bai_no=_STRING
    ),
    LOCALITIES: _build_schema(
        loc_nu=_LONG,
        ufe_sg=_STRING,
        loc_no=_STRING,
        cep=_STRING,
        loc_in_tipo=_STRING,
        loc_nu_sub=_LONG,
    ),
    BOXES: _build_schema(
        cpc_nu=_LONG,
        ufe_sg=_STRING,
        loc_nu=_LONG,
        cep=_STRING,
        cpc_no=_STRING,
        cpc_endereco=_STRING,
    ),
    LARGE_USERS: _build_schema(
        gru_nu=_LONG,
        ufe_sg=_STRING,
        loc_nu=_LONG,
        bai_nu=_LONG,
        cep=_STRING,
        gru_no=_STRING,
        gru_endereco=_STRING,
    ),
    UNITS: _build_schema(
        uop_nu=_LONG,
        ufe_sg=_STRING,
        loc_nu=_LONG,
        bai_nu=_LONG,
        cep=_STRING,
        uop_no=_STRING,
        uop_endereco=_STRING,
        uop_in_cp=BooleanType(),
        uop_qt_caixas=IntegerType(),
        uop_qt_guiches=ShortType(),
        uop_area=DecimalType(9, 2),
        uop_carga=DoubleType(),
        uop_dt_inicio=_TIMESTAMP,
    ),
    WAREHOUSE: WAREHOUSE_SCHEMA,
    BACKUP: WAREHOUSE_SCHEMA,
    FILE_LINES: _build_schema(line_id=_LONG, file_name=_STRING, line_text=_STRING),
    STREET_CHANGES: _build_schema(
        change_id=_LONG,
        changed_at=_TIMESTAMP,
        received_at=_TIMESTAMP,
        operacao=_STRING,
        **_STREET_FIELDS,
        cep_ant=_STRING,
    ),
    ADDRESSES: _build_schema(
        addr_id=_LONG,
        entered_at=_TIMESTAMP,
        cep=_STRING,
        uf=_STRING,
        cidade=_STRING,
        rua=_STRING,
        checked_log_nu=_LONG,
    ),
}

STREET_COLUMNS = tuple(_STREET_FIELDS)
DIMENSION_COLUMNS = tuple(DIMENSION_SCHEMA.names)
WAREHOUSE_COLUMNS = tuple(WAREHOUSE_SCHEMA.names)


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns in schema order."""
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def require_same_types(source: StructType, target: StructType) -> None:
    """Raise ValueError if the schemas differ in column count or in data type at any position."""
    if len(source) != len(target):
        raise ValueError(
            f"the target has {len(target)} columns but the rows have {len(source)}"
        )
    for actual, expected in zip(source, target):
        if actual.dataType.simpleString() != expected.dataType.simpleString():
            raise ValueError(
                f"column {actual.simpleString()} cannot go to {expected.simpleString()}"
            )
