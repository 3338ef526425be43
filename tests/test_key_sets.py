import pytest

from postalmill.operators.key_sets import LabelledCodes
from tests.helpers import assert_same_rows, make_df

# Synthetic malformed postal codes that resemble valid ones.
MALFORMED_CODES = [
    None,
    "",
    "1",
    "0000001",
    "000000001",
    "00000-001",
    " 0000001",
    "00000001\n",
]


@pytest.mark.parametrize("labels", ["a", "abc", "abcde"])
def test_lookup_returns_correct_label_for_each_code(spark, labels):
    codes = [*MALFORMED_CODES, "99999999", *(f"{number:08}" for number in range(4_200))]
    label_by_code = {
        code: labels[i % len(labels)] for i, code in enumerate(codes) if i % 7 != 3
    }
    lookup = LabelledCodes(
        make_df(spark, label_by_code.items(), "code string, label string"), labels
    )
    probe_codes = [*codes, *MALFORMED_CODES, "50000000"]
    df = make_df(spark, zip(probe_codes), "code string")
    assert_same_rows(
        lookup.labelled(df), [(code, label_by_code.get(code)) for code in probe_codes]
    )
    assert_same_rows(
        lookup.matched(df), [(code,) for code in probe_codes if code in label_by_code]
    )
    assert_same_rows(
        lookup.unmatched(df),
        [(code,) for code in probe_codes if code not in label_by_code],
    )
