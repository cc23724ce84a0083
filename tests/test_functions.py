"""Tests for column expressions on valid and malformed strings. All numbers and mis-encoded names are synthetic."""

import random
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from firmlake.functions.conditions import (
    all_matching_names,
    code_label,
    is_false_or_null,
    first_matching_name,
)
from firmlake.functions.dates import (
    compact_date,
    parse_compact_date_from,
    month_label,
    time_bucket,
)
from firmlake.functions.identifiers import check_digits, establishment_number
from firmlake.functions.numbers import decimal_number, parse_int_code
from firmlake.functions.text import (
    is_digits,
    is_member,
    normalise_text,
    split_codes,
    fix_mojibake,
    strip_accents,
)
from firmlake.register import CLOSED_LABEL, STATUS_LABELS
from firmlake.session import temporary_settings
from tests.support import evaluate, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("either_ansi_mode")


def assert_evaluates_to(spark, expression, expected):
    assert evaluate(spark, expression, expected) == expected


def test_compact_date_parses_only_valid_calendar_dates(spark):
    def date_or_none(*parts):
        try:
            return date(*parts)
        except ValueError:
            return None

    date_parts = product(
        [0, 1, 999, 1000, 1582, 1900, 2000, 2019, 2020, 9999], range(14), range(33)
    )
    assert_evaluates_to(
        spark,
        compact_date("text"),
        {"{:04d}{:02d}{:02d}".format(*ymd): date_or_none(*ymd) for ymd in date_parts},
    )


def test_compact_date_requires_exactly_eight_ascii_digits(spark):
    malformed = [
        "2005-01-03",
        "2005013",
        "200501031",
        " 2005013",
        "2005013 ",
        "+2005013",
        "2005011.",
        "20050103\n",
    ]
    assert_evaluates_to(
        spark,
        compact_date("text"),
        dict.fromkeys([None, "", "0", "٢٠٠٥", "٢٠٠٥٠١٠٣", *malformed]),
    )


def test_dates_before_min_year_are_null(spark):
    assert_evaluates_to(
        spark,
        parse_compact_date_from("text", 1900),
        {"18991231": None, "19000101": date(1900, 1, 1)},
    )


def test_month_label_and_time_bucket_ignore_session_time_zone(spark):
    dst_gap_timestamp = datetime(2018, 11, 4, 0, 30)
    timestamps_df = make_df(
        spark,
        "at timestamp_ntz",
        [(datetime(2018, 10, 31, 23, 59),), (dst_gap_timestamp,)],
    )
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        (october, first_bucket), (november, second_bucket) = collect_sorted_rows(
            timestamps_df.select(month_label("at"), time_bucket("at", 3600))
        )
    assert (october, november, second_bucket - first_bucket) == (
        "2018-10",
        "2018-11",
        73,
    )


def test_decimal_number_parses_decimal_commas_and_rejects_invalid_input(spark):
    valid_cases = {
        "1000,50": 1000.5,
        "0,00": 0.0,
        " -0012,5 ": -12.5,
        "1000.50": 1000.5,
        "1e3": 1000.0,
        ",5": 0.5,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "1.000,50", "N/D", "NaN", "Infinity", "1d", "0x10", "1e999"]
    )
    assert_evaluates_to(spark, decimal_number("text"), valid_cases | invalid_cases)


def test_parse_int_code(spark):
    assert_evaluates_to(
        spark,
        parse_int_code("text"),
        {"02": 2, " 0169 ": 169} | dict.fromkeys([None, "ab", "-1", "9" * 10]),
    )


def test_is_digits_requires_full_match_of_ascii_digits(spark):
    assert_evaluates_to(
        spark,
        is_digits("text", 2),
        {"02": True, None: None} | dict.fromkeys(["2", "02\n", "٠٢"], False),
    )


def test_is_member_can_ignore_case_but_does_not_trim(spark):
    assert_evaluates_to(
        spark,
        is_member("text", ["SP"]),
        {"SP": True, "sp": True, "SP ": False, "EX": False, None: None},
    )
    assert_evaluates_to(
        spark, is_member("text", ["SP"], ignore_case=False), {"SP": True, "sp": False}
    )


def test_strip_accents_is_idempotent(spark):
    expected = {
        "Óleo açúcar câmbio pêlo avô": "Oleo acucar cambio pelo avo",
        "Nº 1 ÑÜ": "Nº 1 NU",
        None: None,
    }
    assert_evaluates_to(spark, strip_accents("text"), expected)
    assert_evaluates_to(spark, strip_accents(strip_accents("text")), expected)


def test_fix_mojibake_repairs_misencoded_text_and_preserves_valid_text(spark):
    names = ["AÇÚCAR UNIÃO", "SÃO JOÃO", "Nº 1", "PLAIN", "É" * 5000]
    mojibake_cases = {name.encode().decode("latin-1"): name for name in names}
    assert_evaluates_to(
        spark,
        fix_mojibake("text"),
        mojibake_cases | {name: name for name in [*names, "😀 Ã§", None]},
    )


def test_normalise_text_uppercases_trims_and_collapses_spaces(spark):
    assert_evaluates_to(
        spark,
        normalise_text("text"),
        {"  praça   da Sé ": "PRAÇA DA SÉ", "a\tb": "A\tB", " ": ""},
    )


def test_split_codes_trims_deduplicates_and_drops_empty_entries(spark):
    assert_evaluates_to(
        spark,
        split_codes("text"),
        {" 1 , ,2,1,": ["1", "2"], "1 2": ["1 2"], ",": [], None: []},
    )


def test_unmapped_statuses_default_to_closed(spark):
    expected = {
        "1": "Nula",
        "2": "Ativa",
        "3": "Suspensa",
        "4": "Inapta",
    } | dict.fromkeys(["8", "5", None], "Baixada")
    assert_evaluates_to(
        spark, code_label(parse_int_code("text"), STATUS_LABELS, CLOSED_LABEL), expected
    )


def test_returns_names_of_matching_conditions(spark):
    conditions = {
        "long": F.length("text") > 2,
        "no_a": is_false_or_null(F.col("text").contains("a")),
    }
    assert_evaluates_to(
        spark, first_matching_name(conditions), {"xyz": "long", "a": None, None: "no_a"}
    )
    assert_evaluates_to(
        spark,
        all_matching_names(conditions),
        {"xyz": "long,no_a", "a": "", None: "no_a"},
    )


def test_check_digits_match_modulo_11_reference(spark):
    def append_check_digit(digits):
        remainder = (
            sum(
                int(digit) * (2 + position % 8)
                for position, digit in enumerate(reversed(digits))
            )
            % 11
        )
        return digits + str(0 if remainder < 2 else 11 - remainder)

    numbers = [
        f"{number:012d}"
        for number in [0, 10**12 - 1, *random.Random(1).sample(range(10**12), 300)]
    ]
    expected = {
        (n[:8], n[8:]): append_check_digit(append_check_digit(n))[-2:] for n in numbers
    }
    expected |= dict.fromkeys(
        [("1234567", "00001"), ("1234567A", "0001"), ("12345678", " 001")]
    )
    keys_df = make_df(spark, "cnpj string, ordem string", expected)
    result_df = keys_df.withColumn("n", establishment_number("cnpj", "ordem")).select(
        "cnpj", "ordem", check_digits("n")
    )
    assert {
        (cnpj, order): digits for cnpj, order, digits in result_df.collect()
    } == expected
