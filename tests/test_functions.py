"""Test column functions against hand-computed values. The malformed inputs are synthetic."""

import json
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.functions import display, forecast_rules, json_lists, parsing, text
from reelstats.functions.vectors import unit_vector
from tests.odd_tables import NO_BREAK_SPACE, IDEOGRAPHIC_SPACE, make_crew_json, names
from tests.support import evaluate

few_examples = settings(max_examples=10, deadline=None, database=None)


def assert_function_outputs(spark, column_func, schema, cases):
    assert dict(zip(cases, evaluate(spark, column_func, schema, cases))) == cases


def test_clean_text_preserves_consecutive_spaces(spark):
    cases = {
        " a\tb\r\nc ": "a b  c",
        f"{IDEOGRAPHIC_SPACE}x{NO_BREAK_SPACE}": "x",
        "\n": "",
        None: None,
    }
    assert_function_outputs(spark, text.clean_text, "text string", cases)


@few_examples
@given(st.lists(st.text(alphabet=text.WHITE_SPACE + "a|é🎬"), min_size=20))
def test_clean_text_is_idempotent_and_returns_single_line(spark, texts):
    cleaned = evaluate(spark, text.clean_text, "text string", texts)
    assert cleaned == evaluate(spark, text.clean_text, "text string", cleaned)
    assert all(
        line == line.strip() and not set(line) & set("\t\r\n") for line in cleaned
    )


def test_leading_names(spark):
    cases = {
        names("A", "B"): "A|B",
        names(*"ABCDEF"): "A|B|C|D|E",
        names(*"ABCDE", None): "A|B|C|D|E",
        names("", " é "): "| é ",
        f" {names('A')}\n": "A",
        names("A", None): "",
        '[{"id": 1}]': "",
        '{"name": "A"}': "",
        "[{'name': 'A'}]": "",
        '[{"name": "A"}': "",
        '[{"name": "A"}] trailing': "",
        '[{"name": "A"}]]': "",
        '[{"name": "A"}]}': "",
        '[{"name": "A"}],"x":1': "",
        '[{"name": "A"}], "objects":[{"name": "Z"}]': "",
        '[{"name": "A"}], [{"name": "Z"}]': "",
        '[{"name": "A"}], [{"name": "Z"}]]': "",
        f"{names(*'ABCDE')[:-1]}, 7]": "A|B|C|D|E",
        f'{names(*"ABCDE")[:-1]}, "x", [1]]': "A|B|C|D|E",
        f"{names(*'ABCDE')[:-1]}, 7] trailing": "",
        '[{"name": "A"}, 7]': "",
        json.dumps(['{"name": "A"}']): "",
        "[]": "",
        "null": "",
        "": "",
        None: "",
    }
    assert_function_outputs(spark, json_lists.leading_names, "text string", cases)


@few_examples
@given(st.lists(st.lists(st.text(), max_size=7), min_size=20))
def test_leading_names_decodes_arbitrary_text(spark, name_lists):
    encoded = [
        json.dumps([{"name": name} for name in entries]) for entries in name_lists
    ]
    actual = evaluate(spark, json_lists.leading_names, "text string", encoded)
    assert actual == ["|".join(entries[:5]) for entries in name_lists]


def test_get_first_name_by_job(spark):
    cases = {
        make_crew_json(
            ("Writer", "W"), ("Director", "One"), ("Director", "Two")
        ): "One",
        make_crew_json(("director", "Lower"), ("Art Director", "Art")): "",
        make_crew_json(("Director", None), ("Director", "Two")): "",
        '{"job": "Director", "name": "Alone"}': "",
        '[{"job": "Director", "name": "D"}, 7]': "D",
        None: "",
    }
    assert_function_outputs(
        spark,
        lambda crew: json_lists.get_first_name_by_job(crew, "Director"),
        "t string",
        cases,
    )


def test_decimal_number(spark):
    valid = {
        " 1.5e+07 ": 1.5e7,
        ".05": 0.05,
        "+3": 3.0,
        "-0": 0.0,
        "5.": 5.0,
        "1e-999": 0.0,
    }
    invalid = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "7,5",
        "1\n",
        "\t1",
        "１",
        None,
    ]
    assert_function_outputs(
        spark, parsing.decimal_number, "text string", valid | dict.fromkeys(invalid)
    )


def test_whole_number_preserves_64_bit_precision(spark):
    cases = {
        "415.0": 415,
        f"{2**63 - 1}.0": 2**63 - 1,
        "-7": -7,
        "4.5": None,
        "x": None,
    }
    assert_function_outputs(spark, parsing.whole_number, "text string", cases)


def test_iso_date(spark):
    invalid = [
        "2009-13-45",
        "2023-02-29",
        "2009",
        "2009-1-1",
        "2009-12-10 ",
        "0000-01-01",
        None,
    ]
    cases = {"2009-12-10": date(2009, 12, 10)} | dict.fromkeys(invalid)
    assert_function_outputs(spark, parsing.iso_date, "text string", cases)


def test_exact_id(spark):
    cases = {"12": 12, "-4": -4} | dict.fromkeys(
        ["012", "12 ", "+12", "12.0", "9" * 30, "", None]
    )
    assert_function_outputs(spark, parsing.exact_id, "text string", cases)


def test_id_list(spark):
    cases = {
        "12， 19995,abc,-3,4.5,,012": [12, 19995, 12],
        f"{'9' * 30},１": [],
        None: None,
    }
    assert_function_outputs(spark, parsing.id_list, "text string", cases)


def test_page_number(spark):
    first_page_cases = dict.fromkeys(
        ["0", "-3", "-" + "9" * 30, "2.5", "last", "", None], 1
    )
    cases = {" +2 ": 2, "0" * 30 + "3": 3, "9" * 30: 2**63 - 1} | first_page_cases
    assert_function_outputs(spark, parsing.page_number, "text string", cases)


def test_dollars_rounds_half_to_even(spark):
    cases = {
        1234567.5: "$1,234,568",
        2.5: "$2",
        -1200.0: "$-1,200",
        -0.4: "$0",
        None: "$0",
    }
    assert_function_outputs(spark, display.dollars, "amount double", cases)


def test_format_plain_number_rounds_exact_binary_value(spark):
    cases = {2.675: "2.67", 1234.5: "1234.50", -0.0: "0.00"}
    assert_function_outputs(
        spark,
        lambda number: display.format_plain_number(number, 2),
        "number double",
        cases,
    )


def test_translate_genres(spark):
    cases = {"Action|Noir, War": "动作, Noir, 战争", "action|": "action, "}
    cases |= dict.fromkeys(["-", "", None], "未知")
    assert_function_outputs(
        spark,
        lambda g: display.translate_genres(g, display.GENRE_LABELS),
        "g string",
        cases,
    )


def test_main_genre(spark):
    cases = {" War ,Drama|Noir": "War", "-|War": "-"} | dict.fromkeys(
        ["-", "", " |War", None]
    )
    assert_function_outputs(spark, display.main_genre, "genres string", cases)


def test_calibrated_revenue(spark):
    cases = {
        (100e6, 10e6, 4.0): 30e6,
        (100e6, 10e6, 5.0): 60e6,
        (100e6, 10e6, 15.0): 100e6,
        (100e6, 1e6, 9.0): 5e6,
        (100e6, 5e6, 9.0): 60e6,
        (100e6, 1e6, 10.0): 20e6,
        (100e6, 1e6, 100.0): 100e6,
        (1e6, 100e6, 50.0): 50e6,
        (1e6, 0.0, 50.0): 0.0,
        (1e6, -1.0, 50.0): -0.5,
        (None, 1e6, 50.0): None,
    }
    assert_function_outputs(
        spark, forecast_rules.calibrated_revenue, "x double, b double, p double", cases
    )


def test_forced_loss_overrides_predicted_profit(spark):
    def compute_verdict(prediction, budget, popularity):
        return forecast_rules.verdict(
            prediction, forecast_rules.forced_loss(budget, popularity)
        )

    cases = {
        (1, 999_999.0, 4.9): "亏损 (Loss)",
        (1, 100_000_001.0, 29.0): "亏损 (Loss)",
        (1, 1e6, 4.9): "盈利 (Profit)",
        (1, 100e6, 29.0): "盈利 (Profit)",
        (0, 10e6, 50.0): "亏损 (Loss)",
        (None, None, None): None,
    }
    assert_function_outputs(
        spark, compute_verdict, "prediction int, b double, p double", cases
    )


def test_unit_vector(spark):
    actual = evaluate(spark, unit_vector, "v array<float>", [[3.0, 4.0], [0.0, 0.0]])
    assert actual == [pytest.approx([0.6, 0.8]), [0.0, 0.0]]
