import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from postalmill.functions import delimited, text
from postalmill.functions.tokens import derive_token
from tests.helpers import SALT, make_df


def evaluate_expression(spark, expression, values):
    df = make_df(spark, [(value,) for value in values], "value string")
    return dict(df.select("value", expression(F.col("value"))).collect())


def assert_maps(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def test_tokens_match_known_values(spark):
    expected = {
        " ": "e8LfdlUAmyN4ti7SaBDD",
        "Rua ": "706kA8/6MGqwEmh/GOV+",
        'Avenida "N" no,0': "lBI+YjfP1yf3PlaDFohD",
        "Avenida São João": "xQi9ZKR5QncfjklDfUT9",
        "x" * 64: "IRqYmcbqUOeioLDnNKnT",
        "y" * 65: "V1H31AMuzAKkxlebJ9D5",
        "": None,
        None: None,
    }
    assert_maps(spark, lambda value: derive_token(value, SALT), expected)


def test_tokens_hash_full_input_and_support_non_ascii_salt(spark):
    # Dummy salt for this test only.
    salt = "sal não ASCII 🧂"
    texts = ["z" * 3000 + "a", "z" * 3000 + "b"]
    keys = {
        t: hashlib.pbkdf2_hmac("sha1", t.encode(), salt.encode("utf-16-le"), 4)
        for t in texts
    }
    expected = {t: base64.b64encode(key[:15]).decode() for t, key in keys.items()}
    assert_maps(spark, lambda value: derive_token(value, salt), expected)


def test_salt_is_not_exposed_in_query_plans(spark, capsys):
    make_df(spark, [("Rua A",)], "rua string").select(
        derive_token("rua", SALT)
    ).explain(True)
    assert SALT not in capsys.readouterr().out


def test_rejects_empty_salt(spark):
    with pytest.raises(ValueError, match="salt"):
        derive_token("rua", "")


def test_format_street_never_returns_null(spark):
    parts = [("Rua", "A"), (None, "A"), ("Rua", None), (None, None)]
    result_df = make_df(spark, parts, "tlo_tx string, log_no string").select(
        text.format_street()
    )
    assert [street for (street,) in result_df.collect()] == ["Rua A", " A", "Rua ", " "]


def test_only_spaces_are_trimmed_in_comparisons(spark):
    assert_maps(
        spark, text.ignoring_case, {" SÃO  ": " são", "A\t": "a\t", " ": "", None: None}
    )
    assert_maps(
        spark, text.search_form, {" SÃO  ": "são", "A\u00a0": "a\u00a0", " ": None}
    )


def test_strips_precomposed_and_combining_accents(spark):
    expected = {" R. SÃO  João; ": "r sao joao", "Sa\u0303o": "sao", "?": ""}
    assert_maps(spark, text.plain_words, expected)


def test_trigrams_use_unicode_code_points(spark):
    assert_maps(spark, text.trigrams, {"🌼a\n🌻": ["🌼a\n", "a\n🌻"], "ab": []})


def test_field_parsing_follows_bulk_loader_rules(spark):
    expected = {
        "": [None],
        'a;;"";': ["a", None, "", None],
        'a"b;c"d;e': ["ab;cd", "e"],
        '"a""b";a""b;""""': ['a"b', "ab", '"'],
        ' a ;"\\";\\': [" a ", "\\", "\\"],
        'a;"b': None,
    }
    assert_maps(spark, delimited.field_values, expected)


def test_parsing_many_quotes_does_not_overflow_the_stack(spark):
    line = '"' + 'a""' * 50_000 + '";' + '"b"c' * 50_000
    assert_maps(spark, delimited.field_values, {line: ['a"' * 50_000, "bc" * 50_000]})
