"""Tests for row-level expressions against hand-computed values."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from starmetrics.functions import keys
from starmetrics.functions.dates import (
    calendar_attributes_sql,
    strict_timestamp_sql,
    month_diff_sql,
)
from starmetrics.functions.formats import NumberFormat
from starmetrics.functions.masks import MASK_DOB, MASK_NAME, MASK_SSN, MaskPolicy
from starmetrics.functions.sql import literal, extract_identifiers, quoted
from tests.helpers import frame


def evaluate(spark, *expressions):
    return list(spark.sql(f"SELECT {', '.join(expressions)}").first())


def test_literals_round_trip(spark):
    values = [
        None,
        True,
        -(2**63),
        Decimal("-0.050"),
        1e-7,
        float("inf"),
        date(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30, 0, 5),
        ["a", None],
        "",
        "it's",
        "back\\slash\\",
        "${system:user.name}",
        "100%_\n",
        "'; --",
    ]
    assert evaluate(spark, *map(literal, values)) == values


def test_quoted_identifiers_support_special_characters(spark):
    name = "a.b `c` d"
    assert spark.sql(f"SELECT 1 AS {quoted(name)}").columns == [name]


@pytest.mark.parametrize(
    ("expression", "names"),
    [
        ("Year(Day) = year", {"day", "year"}),
        ("site.region || 'payer.x' || `Plan Year`", {"site", "plan year"}),
        ("a -- don't read b\n + c /* nor d */", {"a", "c"}),
        (r"'it\'s' || z", {"z"}),
    ],
)
def test_extract_identifiers_skips_strings_comments_and_functions(expression, names):
    assert extract_identifiers([expression]) == names


@pytest.mark.parametrize(
    ("start_month", "day", "labels"),
    [
        (10, "2023-09-30", ["FY2023", "FQ4"]),
        (10, "2023-10-01", ["FY2024", "FQ1"]),
        (10, "2024-02-29", ["FY2024", "FQ2"]),
        (1, "2024-12-31", ["FY2024", "FQ4"]),
        (2, "2024-01-31", ["FY2024", "FQ4"]),
        (2, "2024-02-01", ["FY2025", "FQ1"]),
    ],
)
def test_fiscal_year_is_labeled_by_end_year(spark, start_month, day, labels):
    attributes = calendar_attributes_sql(f"DATE '{day}'", start_month)
    assert (
        evaluate(spark, attributes["fiscal_year"], attributes["fiscal_quarter"])
        == labels
    )


def test_month_diff_ignores_day_of_month(spark):
    assert evaluate(
        spark, month_diff_sql("DATE '2023-12-31'", "DATE '2024-01-01'")
    ) == [1]
    assert evaluate(
        spark, month_diff_sql("DATE '2024-03-01'", "DATE '2023-02-28'")
    ) == [-13]


def test_strict_timestamp_parses_only_valid_values_in_exact_format(spark):
    invalid_inputs = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-1-5 1:02:03",
        "2024-01-05",
        "",
        None,
    ]
    inputs = ["2024-03-10 02:30:00", *invalid_inputs]
    parsed = evaluate(spark, *[strict_timestamp_sql(literal(text)) for text in inputs])
    assert parsed == [datetime(2024, 3, 10, 2, 30), *[None] * len(invalid_inputs)]


# The names and SSNs below are synthetic test data.
@pytest.mark.parametrize(
    ("mask", "cases"),
    [
        (
            MASK_SSN,
            {
                "900-11-2031": "***-**-2031",
                "12": "***-**-12",
                "": "***-**-",
                None: None,
            },
        ),
        (MASK_DOB, {date(1932, 2, 29): date(1932, 1, 1), None: None}),
        (
            MASK_NAME,
            {
                "Ode Pim Ra": "O**** Pim",
                "Ode": "O****",
                "": "****",
                " Ode": " **** Ode",
                "Ode  Pim": "O**** ",
                "Ode\N{NO-BREAK SPACE}Pim": "O****",
                "𠮷ヌ Zo": "𠮷**** Zo",
                None: None,
            },
        ),
    ],
)
def test_masks_work_inline_and_as_sql_functions(spark, mask, cases):
    values = [f"CAST({literal(value)} AS {mask.data_type})" for value in cases]
    mask.register(spark)
    assert evaluate(spark, *map(mask.sql, values)) == list(cases.values())
    assert evaluate(spark, *[f"{mask.name}({value})" for value in values]) == list(
        cases.values()
    )


def test_mask_policy_applies_unless_caller_is_in_exempt_group(spark):
    policy = MaskPolicy({"code": MASK_SSN}, exempt_group="auditors")
    df = frame(spark, "Code string, other string", [("abcdef", "kept")])
    assert tuple(policy.apply(df).first()) == ("***-**-cdef", "kept")
    assert tuple(policy.apply(df, ["admins"]).first()) == ("***-**-cdef", "kept")
    assert tuple(policy.apply(df, ["sales", "auditors"]).first()) == ("abcdef", "kept")
    with pytest.raises(TypeError):
        policy.apply(df, "not_auditors")


@pytest.mark.parametrize(
    ("number_format", "cases"),
    [
        (
            NumberFormat("currency", 2, compact=True),
            {
                "999.995": "$1,000.00",
                "1000": "$1.00K",
                "999999.99": "$1,000.00K",
                "-1245000": "-$1.25M",
                "1234999999999.99": "$1.23T",
                "1234000000000000": "$1,234.00T",
                "CAST(NULL AS INT)": None,
            },
        ),
        (NumberFormat("currency", 0, currency_code="CHF"), {"2.5": "CHF 3"}),
        (
            NumberFormat("number", 0, compact=True),
            {"0": "0", "999": "999", "2500": "3K", "12499": "12K"},
        ),
        (NumberFormat("number", 0), {"1204": "1,204"}),
        (
            NumberFormat("percentage", 1),
            {"0.1105": "11.1%", "0.11049": "11.0%", "-12.0": "-1,200.0%"},
        ),
    ],
)
def test_number_formats_round_half_up_without_double_rounding(
    spark, number_format, cases
):
    assert evaluate(spark, *map(number_format.sql, cases)) == list(cases.values())


def test_key_modulo_is_non_negative_and_does_not_overflow(spark):
    ids = [-(2**63), -1, 0, 2**63 - 1]
    df = frame(spark, "k bigint", [(k,) for k in ids]).select(
        keys.key_modulo(col("k"), 28000, 397, 5)
    )
    assert [row[0] for row in df.collect()] == [(397 * k + 5) % 28000 for k in ids]


def test_weighted_and_cyclic_choices_match_expected_distribution(spark):
    key = col("id")
    weights = {"a": 70, "b": 27, "c": 3}
    df = spark.range(-300, 300).select(
        keys.weighted_choice(key, weights, 7), keys.cyclic_choice(key, "xyz")
    )
    weighted, cyclic = zip(*df.collect())
    assert Counter(weighted) == {value: 6 * weight for value, weight in weights.items()}
    assert "".join(cyclic) == "xyz" * 200
