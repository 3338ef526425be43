"""Test similarity joins against brute-force pairwise comparison. All strings are synthetic."""

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from postalmill.operators import minhash
from postalmill.operators.minhash import similarity_join
from postalmill.queries.estimates import approx_similar_addresses
from tests.helpers import connect_duckdb, make_df, write_data_dir
from tests.odd_tables import generate_edge_case_rows


def levenshtein(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_close_pairs(left, right, max_distance):
    return [
        (left_group, left_text, right_text, distance)
        for (left_group, left_text), (right_group, right_text) in product(left, right)
        if left_group == right_group and None not in (left_group, left_text, right_text)
        if (distance := levenshtein(left_text, right_text)) <= max_distance
    ]


def random_texts(seed):
    rng = random.Random(seed)
    texts = ("".join(rng.choices("aã🌼", k=rng.randint(0, 8))) for _ in range(200))
    return [
        *{(rng.choice([1, 1, 1, 2]), text) for text in texts},
        (None, "a"),
        (1, None),
    ]


def brute_force_similar_pairs(left, right):
    def trigrams(text):
        return {text[i : i + 3] for i in range(len(text) - 2)}

    left, right = (
        {row: trigrams(row[1]) for row in rows if None not in row and len(row[1]) >= 3}
        for rows in (left, right)
    )
    pairs = {
        (left_group, left_text, right_text): len(a & b) / len(a | b)
        for ((left_group, left_text), a), ((right_group, right_text), b) in product(
            left.items(), right.items()
        )
        if left_group == right_group
    }
    return {
        (*pair, similarity) for pair, similarity in pairs.items() if similarity >= 0.7
    }


def assert_high_recall(actual_df, expected, may_miss):
    rows = [tuple(row) for row in actual_df.collect()]
    missed = expected - set(rows)
    assert expected and len(rows) == len(set(rows)) and set(rows) <= expected
    assert len(missed) <= math.ceil(may_miss * len(expected))
    assert all(similarity < 1 for *_, similarity in missed)


def test_finds_pairs_just_above_threshold_for_any_group_size(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdefghijklmnop🌼", k=36)) for _ in range(900)]
    left = [(min(i // 2, 100), text) for i, text in enumerate(texts)]
    right = [
        (group, text[:10] + "X" + text[11:25] + "Y" + text[26:]) for group, text in left
    ]
    actual_df = similarity_join(
        make_df(spark, left, "group int, ours string"),
        make_df(spark, right, "group int, theirs string"),
        ["group"],
        ("ours", "theirs"),
        0.7,
    )
    assert_high_recall(actual_df, brute_force_similar_pairs(left, right), may_miss=0.01)


def make_single_city_addresses(spark, n_rows):
    """Return matches between two spellings per address, so different that LSH misses some."""
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdefghijklmnop", k=24)) for _ in range(n_rows)]
    left = [(1, f"avenida {name}") for name in names]
    right = [(1, f"avenida {name[:14]}{name[14:].upper()}") for name in names]
    dfs = make_df(spark, left, "city int, a string"), make_df(
        spark, right, "city int, b string"
    )
    return {
        row[1:3] for row in similarity_join(*dfs, ["city"], ("a", "b"), 0.7).collect()
    }


def test_large_city_preserves_candidate_pairs_and_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    # Force every comparison to pass so the join returns all candidate pairs.
    monkeypatch.setattr(minhash, "trigram_similarity", lambda *texts: F.lit(1.0))
    small_pairs = make_single_city_addresses(spark, 40)
    large_pairs = make_single_city_addresses(spark, 3000)
    left_texts, right_texts = map(set, zip(*small_pairs))
    assert small_pairs == {
        (a, b) for a, b in large_pairs if a in left_texts and b in right_texts
    }
    assert len(large_pairs) < 0.002 * 3000**2


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_similar_addresses(spark, data_root, tmp_path, tables):
    data_dir = str(data_root / "sf0.01")
    if tables == "odd":
        table_rows = {
            name: [*rows, *generate_edge_case_rows(6)[name]]
            for name, rows in generate_edge_case_rows(5).items()
        }
        data_dir = write_data_dir(tmp_path, **table_rows)
    with connect_duckdb(data_dir) as connection:
        users, units = (
            connection.sql(
                f"SELECT loc_nu, lower(trim({column}, ' ')) FROM {table}"
            ).fetchall()
            for column, table in (
                ("gru_endereco", "log_grande_usuario"),
                ("uop_endereco", "log_unid_oper"),
            )
        )
    actual_df = approx_similar_addresses(spark, data_dir)
    assert_high_recall(
        actual_df, brute_force_similar_pairs(users, units), may_miss=0.05
    )
