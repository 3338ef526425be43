import re

from postalmill.plans import dimension
from postalmill.queries.dimension import build_dimension, one_row_per_code
from postalmill.sources.inputs import read_sources
from tests.helpers import assert_same_rows, get_executed_plan, make_source_dfs

LOOKUPS = dict(
    log_localidade=[dict(loc_nu=1, ufe_sg="VZ", loc_no="Alfa")],
    log_bairro=[dict(bai_nu=1, ufe_sg="VZ", bai_no="Centro")],
)


def make_street(cep, state="VZ", name="A"):
    return dict(
        cep=cep, ufe_sg=state, loc_nu=1, bai_nu_ini=1, tlo_tx="Rua", log_no=name
    )


def test_name_lookups_join_on_state_for_streets_but_not_fallbacks(spark):
    large_user = dict(cep="3", ufe_sg="QN", loc_nu=1, bai_nu=1, gru_endereco="Rua B, 1")
    mailbox = dict(cep="4", ufe_sg="VZ", loc_nu=9)
    sources = make_source_dfs(
        spark,
        log_logradouro=[make_street("1"), make_street("2", "QN")],
        log_grande_usuario=[large_user],
        log_cpc=[mailbox],
        **LOOKUPS,
    )
    expected = [
        ("1", "BRA", "VZ", 1, "Alfa", "Centro", "Rua A"),
        ("2", "BRA", "QN", None, None, None, "Rua A"),
        ("3", "BRA", "QN", 1, "Alfa", "Centro", "Rua B, 1"),
        ("4", "BRA", "VZ", 9, None, None, None),
    ]
    assert_same_rows(dimension.build_dimension(sources), expected)


def test_streets_take_precedence_and_fallbacks_have_equal_priority(spark):
    sources = make_source_dfs(
        spark,
        log_logradouro=[dict(cep="1"), dict(cep=None)],
        log_cpc=[dict(cep=cep, cpc_endereco="box") for cep in ("1", "2", "", None)],
        log_unid_oper=[
            dict(cep="2", uop_endereco="unit"),
            dict(cep="2", uop_endereco="box"),
        ],
    )
    result_df = dimension.build_dimension(sources).select("cep", "rua")
    assert_same_rows(
        result_df, [("1", " "), (None, " "), ("2", "box"), ("2", "unit"), ("", "box")]
    )


def test_deduplicates_before_replacing_delimiters(spark):
    streets = [make_street("1", name=name) for name in ("A;B", "A;B", "A,B")]
    result_df = dimension.build_dimension(
        make_source_dfs(spark, log_logradouro=streets)
    )
    assert_same_rows(result_df.select("rua"), [("Rua A,B",)] * 2)


def test_case_insensitive_deduplication_keeps_one_row_intact(spark):
    sources = make_source_dfs(
        spark,
        log_logradouro=[
            make_street("1a", "VZ", "SÃO"),
            make_street("1A", "vz ", "são "),
            make_street("1A", "VZ", "sao"),
        ],
        log_cpc=[dict(cep="1A ")],
        **LOOKUPS,
    )
    result_df = dimension.build_dimension_ignoring_case(sources).select(
        "cep", "uf", "cidade", "rua"
    )
    assert_same_rows(
        result_df, [("1A", "vz ", "Alfa", "Rua são "), ("1A", "VZ", "Alfa", "Rua sao")]
    )


def test_plan_has_three_joins_with_pushdown_and_column_pruning(
    spark, settings, data_root
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        }
    )
    plan = get_executed_plan(build_dimension(spark, str(data_root / "sf0.001")))
    assert len(re.findall(r"\w+Join\b", plan)) == 3
    assert plan.count("PushedFilters: [IsNotNull(cep)]") == 5
    for unwanted in (
        "Broadcast",
        "Window",
        "Python",
        "log_nu",
        "log_complemento",
        "uop_area",
    ):
        assert unwanted not in plan


def test_salting_preserves_pushdown_and_column_pruning(
    spark, settings, salting, data_root
):
    settings({"spark.sql.maxMetadataStringLength": 999})
    plan = get_executed_plan(one_row_per_code(spark, str(data_root / "sf0.001")))
    assert "_salt" in plan
    assert plan.count("PushedFilters: [IsNotNull(cep)]") == 6
    for unwanted in ("log_nu", "cpc_nu", "log_complemento", "uop_area"):
        assert unwanted not in plan


def test_state_filter_is_pushed_down_to_every_source(
    spark, settings, salting, data_root
):
    settings({"spark.sql.maxMetadataStringLength": 999})
    sources = read_sources(spark, str(data_root / "sf0.001"))
    plan = get_executed_plan(dimension.build_dimension(sources, ["QN", "VZ"]))
    assert len(re.findall(r"PushedFilters: \[[^\n]*In\(ufe_sg, \[QN,VZ", plan)) == 5
