"""Edge-case tests for column expressions with ANSI mode on and off. Bad inputs are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from rollbook.functions import dates, identifiers, text
from rollbook.session import temporary_settings
from tests.support import rows, table, utc

UUID = "0a1b2c3d-0000-4000-8000-00000000abcd"
NIL_UUID = "00000000-0000-0000-0000-000000000000"

CASES = {
    text.title_case: {
        "winston-salem o'FALLON st.louis (iit) 3RD": "Winston-Salem O'Fallon St.Louis (Iit) 3rd",
        "plain  WORDS 2ND ": "Plain  Words 2nd ",
        "éCOLE\tнОВЫЙ x_y": "École\tНовый X_Y",
        "ⅷ Ⅷ": "ⅷ Ⅷ",
        "": "",
        None: None,
    },
    text.without_accents: {"École Việt é Йо": "Ecole Viet e Йо", None: None},
    identifiers.user_key: {
        "Learner#aLearner#b": "ab",
        "learner#a": "learner#a",
        None: None,
    },
    identifiers.canonical_uuid: {
        UUID.upper(): UUID,
        f"{{{UUID}}}": UUID,
        "-" + UUID.replace("-", ""): UUID,
        NIL_UUID: NIL_UUID,
        **dict.fromkeys(
            [f"{{{UUID}", f"{{{{{UUID}}}}}", f"{UUID}\n", UUID[1:], "", None]
        ),
    },
    identifiers.is_well_formed_uuid: {
        UUID.upper(): True,
        NIL_UUID: False,
        f"{UUID}\n": False,
    },
    dates.read_date: {
        "03/04/2000": date(2000, 4, 3),
        "29/02/2000": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        **dict.fromkeys(
            ["1/2/2000", "2000-04-03", "31/02/2000", "12/25/2000", "01/01/0000"]
        ),
        **dict.fromkeys(
            ["03/04/2000\n", " 03/04/2000", "٠٣/٠٤/٢٠٠٠", "Not Given", None]
        ),
    },
    dates.read_instant: {
        "2024-03-09T17:05:41.250Z": utc("2024-03-09T17:05:41.250"),
        "2024-03-09 17:05:41": utc("2024-03-09T17:05:41"),
        "2024-03-09T00:00:00.000001+05:30": utc("2024-03-08T18:30:00.000001"),
        "2024-03-09": utc("2024-03-09"),
        **dict.fromkeys(
            ["2024-03-09Z", "2024-03-09T17:05", "2024-03-09T23:59:60Z", "2023-02-29"]
        ),
        **dict.fromkeys(["2024-03-09T17:05:41.1234567Z", "2024", "now", "", None]),
    },
    dates.read_epoch_date: {
        "1.7001E+12": date(2023, 11, 16),
        "1704067199999": date(2023, 12, 31),
        "1704067199999.999999999": date(2023, 12, 31),
        "-1": date(1970, 1, 1),
        "-1000": date(1969, 12, 31),
        "1E-999999999": date(1970, 1, 1),
        "0E+99": date(1970, 1, 1),
        "-62135596800999": date(1, 1, 1),
        "253402300799999": date(9999, 12, 31),
        **dict.fromkeys(["-62135596801000", "253402300800000", "1E+999999999999"]),
        **dict.fromkeys(["12\n", " 12", "NaN", "Infinity", "1d", "0x10", "", None]),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function, ansi):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = table(
            spark, "text string", [(value,) for value in CASES[function]]
        ).repartition(1)
        assert dict(rows(df.select("text", function(col("text"))))) == CASES[function]


def test_date_functions_use_utc_for_pre_epoch_timestamps(spark):
    timestamps_df = table(spark, "at timestamp", [(utc("1969-12-31T23:59:59.999999"),)])
    date_parts_df = timestamps_df.select(
        dates.utc_day("at"),
        dates.utc_period("at", "quarter"),
        dates.utc_month_label("at"),
        dates.time_bucket("at", timedelta(hours=1)),
    )
    assert rows(date_parts_df) == [
        (date(1969, 12, 31), date(1969, 10, 1), "1969-12", -1)
    ]


def test_utc_period_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="fortnight"):
        dates.utc_period("at", "fortnight")


def test_leap_day_birthday_falls_on_first_of_march(spark):
    ages = {
        date(2018, 2, 28): 17,
        date(2018, 3, 1): 18,
        date(2004, 2, 29): 4,
        date(2000, 2, 1): -1,
    }
    days_df = table(spark, "day date", [(day,) for day in ages])
    age = dates.age_in_years(lit(date(2000, 2, 29)), col("day"))
    assert dict(rows(days_df.select("day", age))) == ages
