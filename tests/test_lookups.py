"""Small, hand-computed test cases for jobs that resolve postal codes and foreign keys."""

import random
from datetime import timedelta

from postalmill.operators.clustered import Clustering
from postalmill.operators.containment import count_supersets
from postalmill.plans import addresses, repairs
from postalmill.schemas import ADDRESSES, DISTRICTS, LOCALITIES, STREET_CHANGES, STREETS
from postalmill.sources.batches import materialize
from postalmill.sources.tables import Table
from tests.helpers import assert_same_rows, get_executed_plan, make_df, make_source_dfs
from tests.odd_tables import START


def format_code(number):
    return None if number is None else f"{number:08}"


def day(offset):
    return START + timedelta(days=offset)


def feed(spark, *changes):
    """Build a change feed from (operation, street ID, old code, new code) tuples.

    Changes are one day apart, and each is emitted twice.
    """
    rows = [
        dict(change_id=i, changed_at=day(i), operacao=operation, log_nu=street_id)
        | dict(cep_ant=format_code(old_code), cep=format_code(new_code))
        for i, (operation, street_id, old_code, new_code) in enumerate(changes, start=1)
    ]
    return make_df(spark, rows * 2, STREET_CHANGES)


def test_retired_code_resolves_to_first_active_successor(spark):
    streets = [
        dict(log_nu=i, cep=format_code(c))
        for i, c in enumerate([10, 11, 20, 30, 40, 40])
    ]
    changes_df = feed(
        spark,
        ("UPD", 0, 10, 11),
        ("UPD", 0, 11, 12),
        ("UPD", 2, 20, 21),
        ("UPD", 2, 21, 22),
        ("UPD", 3, 30, 31),
        ("DEL", 3, None, 31),
        ("UPD", 4, 40, 41),
    )
    addresses_df = make_df(
        spark,
        [dict(addr_id=c, cep=format_code(c)) for c in (10, 11, 20, 30, 40)],
        ADDRESSES,
    )
    result_df = addresses.forward_codes(
        addresses_df, make_df(spark, streets, STREETS), changes_df
    ).drop("codigo")
    expected = [
        (10, format_code(11), 1, False),
        (20, format_code(22), 2, False),
        (30, format_code(31), 1, True),
    ]
    assert_same_rows(result_df, expected)


def test_code_is_validated_as_of_entry_time(spark):
    streets = [dict(log_nu=1, cep=format_code(10))] * 2 + [dict(cep=format_code(20))]
    sources = make_source_dfs(
        spark, log_logradouro=streets, log_cpc=[dict(cep=format_code(30))]
    )
    changes_df = feed(
        spark, ("UPD", 1, 10, 20), ("upd", 1, 20, 10), ("DEL", 1, None, 20)
    )
    cases = [
        (10, 0, (2, 0, True, False)),
        (10, 1, (0, 0, False, False)),
        (20, 2, (2, 1, True, True)),
        (20, 3, (1, 1, True, True)),
        (30, 0, (0, 0, True, True)),
        (None, 0, (0, 0, False, False)),
    ]
    address_rows = [
        dict(addr_id=i, cep=format_code(c), entered_at=day(d))
        for i, (c, d, _) in enumerate(cases)
    ]
    result_df = addresses.check_codes_at_entry(
        make_df(spark, address_rows * 2, ADDRESSES), sources, changes_df
    )
    assert [row[3:] for row in sorted(result_df.collect())] == [
        case[2] for case in cases
    ]


def test_streets_are_repaired_only_when_match_is_unambiguous(spark, folder):
    localities = [
        dict(loc_nu=n, ufe_sg=state) for n, state in [(1, "VZ"), (2, "QN"), (2, "KT")]
    ]
    districts = [(10, 1, "VZ"), (10, 99, "VZ"), (20, 1, "QN"), (20, 2, "KT")]
    districts = [
        dict(zip(("bai_nu", "loc_nu", "ufe_sg"), district)) for district in districts
    ]
    cases = {
        (10, None, "vz"): (1, "VZ", True),
        (10, 99, "VZ"): (1, "VZ", True),
        (20, None, "QN"): (None, "QN", False),
        (20, 2, "VZ"): (2, "VZ", False),
        (None, 2, "KT"): (2, "KT", True),
    }
    streets = Table(folder / "streets")
    repair_log = Table(folder / "log")
    rows = [dict(zip(("bai_nu_ini", "loc_nu", "ufe_sg"), case)) for case in cases]
    streets.replace(make_df(spark, rows, STREETS))
    lookups = make_df(spark, localities, LOCALITIES), make_df(
        spark, districts * 2, DISTRICTS
    )
    repaired_df = repairs.repair_streets(streets, *lookups, repair_log)
    columns = ("bai_nu_ini", "old_loc_nu", "old_ufe_sg", "loc_nu", "ufe_sg", "has_city")
    assert_same_rows(
        repaired_df.select(*columns), [(*old, *new) for old, new in cases.items()]
    )

    version = streets.version
    repairs.repair_streets(streets, *lookups, repair_log)
    assert (streets.version, repair_log.read().count()) == (version, 2)


def test_superset_counts_match_brute_force(spark):
    rng = random.Random(0)
    query_sets, candidate_sets = (
        {
            i: set(rng.choices(range(9), range(1, 10), k=rng.randint(1, 6)))
            for i in range(150)
        }
        for _ in range(2)
    )
    query_sets[0].add(99)
    input_dfs = (
        make_df(
            spark, [(i, e) for i in sets for e in sets[i]] * 2, "owner int, element int"
        )
        for sets in (query_sets, candidate_sets)
    )
    expected = [
        (i, len(s), sum(map(s.issubset, candidate_sets.values())))
        for i, s in query_sets.items()
    ]
    assert_same_rows(count_supersets(*input_dfs), expected)


def test_element_shared_by_all_sets_does_not_cause_join_explosion(spark):
    set_ids_df = spark.range(60_000).selectExpr("id AS owner")
    sets_df = set_ids_df.selectExpr(
        "owner", "explode(array(-1, if(owner % 2 = 0, -1, owner))) AS element"
    )
    counts_df = count_supersets(sets_df, sets_df).groupBy("size", "n_supersets").count()
    assert_same_rows(counts_df, [(1, 60_000, 30_000), (2, 1, 30_000)])


def test_clustered_lookup_pushes_down_bucket_filter(spark, settings):
    settings({"spark.sql.maxMetadataStringLength": 999})
    clustering = Clustering("id", "kind")
    df = spark.range(5_000).selectExpr("id", "nullif(id % 1000, 0) AS kind")
    clustered_df = materialize(clustering.arrange(df)).read()
    result_df = clustering.look_up(
        clustered_df, "kind", make_df(spark, [(7,), (None,)], "kind bigint")
    )
    assert_same_rows(result_df, df.where("id % 1000 IN (0, 7)"))
    assert "In(bucket, [" in get_executed_plan(result_df)
    assert_same_rows(clustering.look_up(clustered_df, "id", df), df)
