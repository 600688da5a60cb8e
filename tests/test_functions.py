import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from reelstar.functions.dates import (
    calendar_columns,
    date_from_key,
    date_key,
    parse_date,
)
from reelstar.functions.ratios import mean, percentage
from reelstar.functions.text import natural_sort_key, parse_integer, strip
from reelstar.operators.tables import create_literal_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(request, spark):
    """Evaluate an expression over the column `value`, with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, values, value_type="string"):
        df = create_literal_df(
            session, [(value,) for value in values], f"value {value_type}"
        ).repartition(1)
        return dict(df.select("value", expression).collect())

    return evaluate_expression


def valid_date_or_none(year, month, day):
    try:
        return date(year, month, day) if year >= 1000 else None
    except ValueError:
        return None


def test_strip_matches_python_for_all_latin_1_characters(evaluate):
    texts = [f"{chr(code)} a{chr(code)}b{chr(code)}" for code in range(256)] + [
        "",
        " \xa0\t",
    ]
    assert evaluate(strip("value"), texts) == {text: text.strip() for text in texts}


def test_parse_integer_accepts_only_optional_sign_and_ascii_digits_in_int64_range(
    evaluate,
):
    valid = {"+3": 3, "007": 7, "-0": 0, "\xa0 12\t": 12, "0" * 40 + "5": 5}
    valid |= {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    invalid = [
        "",
        "+",
        "3.0",
        "3.",
        "1_0",
        "1 2",
        "--1",
        "1e3",
        "\xb2",
        "\u0663",
        "\x001",
        "1\x7f",
        str(2**63),
    ]
    assert evaluate(
        parse_integer("value"), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_date_accepts_only_strict_iso_format_by_default(evaluate):
    rng = random.Random(0)
    texts = {
        "0999-12-31",
        "1000-01-01",
        "9999-12-31",
        "1582-10-10",
        "1900-02-29",
        "2000-02-29",
        "2005-1-1",
    }
    # Fuzz valid dates: up to three characters are replaced, dropped or expanded to two digits.
    for _ in range(20_000):
        characters = list(rng.choice(["2004-02-29", "1999-12-01", "1011-11-11"]))
        for position in rng.sample(range(10), rng.randint(1, 3)):
            characters[position] = rng.choice([*"0123 -+T\t\n\x00/:é", "", "11"])
        texts.add("".join(characters))

    def parse_expected_date(text):
        parts = text.split("-")
        is_iso_format = [len(part) for part in parts] == [4, 2, 2] and all(
            part.isdigit() for part in parts
        )
        return valid_date_or_none(*map(int, parts)) if is_iso_format else None

    assert evaluate(parse_date("value"), texts) == {
        text: parse_expected_date(text) for text in texts
    }


def test_parse_date_tries_formats_in_order(evaluate):
    expected = {
        "01/02/2005": date(2005, 1, 2),
        "13/02/2005": date(2005, 2, 13),
        "03.02.2005": date(2005, 2, 3),
        "03x02x2005": None,
        "1/2/2005": None,
        "30/02/2005": None,
    }
    assert (
        evaluate(
            parse_date("value", ["MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy"]), expected
        )
        == expected
    )


def test_date_format_requires_each_field_exactly_once():
    with pytest.raises(ValueError, match="once each"):
        parse_date("value", ["yyyy-MM"])


def test_valid_date_keys_round_trip_and_invalid_keys_return_null(evaluate):
    years = (999, 1000, 1900, 2000, 2004, 2005, 9999, 10000)
    dates_by_key = {
        y * 10000 + m * 100 + d: valid_date_or_none(y, m, d)
        for y in years
        for m in range(14)
        for d in range(33)
    }
    dates_by_key |= dict.fromkeys([0, -20040101, 2**31 - 1, -(2**31)])
    assert evaluate(date_from_key("value"), dates_by_key, "int") == dates_by_key
    keys_by_date = {day: key for key, day in dates_by_key.items() if day}
    assert evaluate(date_key("value"), keys_by_date, "date") == keys_by_date


def test_calendar_columns_use_iso_week_and_calendar_year(evaluate):
    dates = [date(2005, 1, 1), date(2003, 12, 29)]
    columns = calendar_columns("value")
    assert evaluate(columns["week_of_year"], dates, "date") == dict(
        zip(dates, [53, 1], strict=True)
    )
    assert evaluate(columns["year"], dates, "date") == dict(
        zip(dates, [2005, 2003], strict=True)
    )


def test_ratios_round_half_up_exactly(spark):
    cases = [
        (total, count)
        for count in (32, 800, 1600, 7)
        for total in range(count, 2 * count)
    ]
    cases += [(5 * 10**13 - 1, 10**13), (9 * 10**18, 3 * 10**12)]
    df = create_literal_df(spark, [*cases, (0, 0)], "total bigint, n bigint")
    results = {
        row[:2]: row[2:]
        for row in df.select(
            "*", mean("total", "n"), percentage("total", "n")
        ).collect()
    }
    for total, count in cases:
        expected_mean = (Decimal(total) / count).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
        assert results[total, count] == (
            float(expected_mean),
            float(expected_mean * 100),
        )
    assert results[0, 0] == (None, None)


def test_natural_sort_key_orders_embedded_numbers_numerically(evaluate):
    names = ["a2-c9", "a2-c10", "a10", "part-00007", "part-99999", "part-100000"]
    sort_keys = evaluate(natural_sort_key("value"), names)
    assert sorted(names, key=sort_keys.get) == names
