import sys
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import lit

from postalmanac.functions import addresses, codes, text, times
from postalmanac.operators.relational import create_report_df
from tests.support import collect_rows


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(c) for c in range(sys.maxunicode) if chr(c).isspace()
    }


@pytest.mark.parametrize(
    "function, expected",
    [
        (text.strip, {f"{text.WHITE_SPACE}a \t b{text.WHITE_SPACE}": "a \t b"}),
        (text.strip, {"\0a": "\0a", " ": "", None: None}),
        (
            text.fold,
            {
                " São  JOÃO-2ª ": "sao joao 2",
                "c\N{COMBINING CEDILLA}a": "ca",
                "ßø": None,
            },
        ),
        (
            text.fold,
            {"\N{KELVIN SIGN}m": "m", "a\N{POSTBOX}b": "a b", "": None, None: None},
        ),
        (
            text.to_integer,
            {"+007": 7, "-0": 0, str(-(2**63)): -(2**63), "0" * 30 + "1": 1},
        ),
        (
            text.to_integer,
            dict.fromkeys(["1.0", "1e3", "1_0", "²", "1 0", "1\n", "+", str(2**63)]),
        ),
        (
            codes.normal_code,
            {"- 00100-010\xa0": "00100010", "1.2 3": "1.2 3", "-": "", None: None},
        ),
        (codes.is_well_formed, {"00100010": True, "00100010\n": False, None: False}),
        (
            codes.is_well_formed,
            {"\N{ARABIC-INDIC DIGIT ONE}" * 8: False, "0100010": False},
        ),
        (addresses.address_head, {" a , b, c": "a", ",b": "", "a": "a", None: None}),
        (
            addresses.address_tail,
            {"a , b, c ": "b, c", "a,": "", "a": None, "": None, None: None},
        ),
        (addresses.house_number, {"a, 007b": 7, "a 7": None, "a, nº 7": None}),
        (addresses.house_number, {"a,123456789": 123456789, "a,1234567890": None}),
    ],
)
def test_text_functions(spark, function, expected):
    input_df = create_report_df(spark, ([value] for value in expected), "value string")
    assert dict(collect_rows(input_df.select("value", function("value")))) == expected


def test_time_truncation_uses_utc_for_pre_epoch_timestamps(spark):
    timestamp = lit(datetime(1969, 12, 28, 23, 59, 59, 999, tzinfo=UTC))
    day = times.utc_day(timestamp)
    assert collect_rows(
        spark.range(1).select(times.utc_hour(timestamp), day, times.week_start(day))
    ) == [
        (datetime(1969, 12, 28, 23, tzinfo=UTC), date(1969, 12, 28), date(1969, 12, 22))
    ]
