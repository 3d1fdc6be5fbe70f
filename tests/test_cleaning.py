"""Tests for cleaning transforms and schema changes. Malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from rollbook.operators import cleaning, columns
from rollbook.plans.cleaning import (
    COUNTRY_REPLACEMENTS,
    clean_accounts,
    clean_campaigns,
)
from rollbook.schemas import ACCOUNTS, CAMPAIGNS
from tests.support import assert_rows, rows, table

TEXTS = ["NULL", "null", "", " ", " a\t", "Cote d%27ivoire", "O%27Hare C++", None]

REPAIRS = {
    "sentinel": (lambda df: cleaning.nullify_sentinel(df, "text"), {"NULL": None}),
    "tokens": (
        lambda df: cleaning.nullify_tokens(df, "text"),
        {"NULL": None, "": None},
    ),
    "fill": (lambda df: cleaning.fill_text(df, {"text": "Unknown"}), {None: "Unknown"}),
    "trim": (lambda df: cleaning.trim_spaces(df, "text"), {" ": "", " a\t": "a\t"}),
    "recode": (
        lambda df: cleaning.recode_values(df, "text", COUNTRY_REPLACEMENTS),
        COUNTRY_REPLACEMENTS,
    ),
    "upper": (
        lambda df: cleaning.upper_case(df, "text"),
        {t: t.upper() for t in TEXTS if t},
    ),
}

CONVERSIONS = {
    "31/02/2000": lambda df, **kwargs: cleaning.parse_date_guarded(
        df, "text", **kwargs
    ),
    "2000-04-03": lambda df, **kwargs: cleaning.parse_date_strict(
        df, "text", "text", **kwargs
    ),
    "Invalid Date": lambda df, **kwargs: cleaning.iso_to_timestamp(
        df, "text", **kwargs
    ),
    "legacy-7": lambda df, **kwargs: cleaning.normalize_uuid(df, "text", **kwargs),
}


def texts(spark, values):
    return table(spark, "text string", [(value,) for value in values])


@pytest.mark.parametrize("name", REPAIRS)
def test_repair_changes_only_targeted_values_and_is_idempotent(spark, name):
    repair, changes = REPAIRS[name]
    expected = [(changes.get(value, value),) for value in TEXTS]
    assert_rows(repair(texts(spark, TEXTS)), expected)
    assert_rows(repair(repair(texts(spark, TEXTS))), expected)


@pytest.mark.parametrize("value", CONVERSIONS)
def test_conversion_raises_on_invalid_input_unless_on_error_is_null(spark, value):
    convert = CONVERSIONS[value]
    with pytest.raises(PySparkException, match=value):
        convert(texts(spark, [value])).collect()
    assert rows(convert(texts(spark, [value]), on_error="null")) == [(None,)]


def test_parse_date_guarded_returns_null_for_other_formats(spark):
    parsed_df = cleaning.parse_date_guarded(
        texts(spark, ["03/04/2000", "1/2/2000", None]), "text"
    )
    assert_rows(parsed_df, [(date(2000, 4, 3),), (None,), (None,)])


def test_parse_date_strict_accepts_single_digit_fields_and_drops_nulls(spark):
    parsed_df = cleaning.parse_date_strict(
        texts(spark, [" 1/2/2000 ", None]), "text", "day"
    )
    assert rows(parsed_df) == [(" 1/2/2000 ", date(2000, 2, 1))]


def test_epoch_ms_to_date_accepts_numeric_input(spark):
    epochs_df = table(spark, "at bigint", [(1704067200000,)])
    assert rows(cleaning.epoch_ms_to_date(epochs_df, "at")) == [(date(2024, 1, 1),)]


def test_delete_where_keeps_rows_when_predicate_is_null(spark):
    remaining_df = cleaning.delete_where(
        texts(spark, ["a", "b", None]), col("text") == "a"
    )
    assert_rows(remaining_df, [("b",), (None,)])


@pytest.mark.parametrize(
    ("change", "argument"),
    [
        (columns.rename_columns, {"missing": "c"}),
        (columns.rename_columns, {"a": "B"}),
        (columns.add_columns, {"a": "date"}),
        (columns.drop_columns, "missing"),
    ],
)
def test_schema_changes_reject_unknown_or_conflicting_columns(spark, change, argument):
    with pytest.raises(columns.SchemaChangeError):
        change(table(spark, "a int, b int", []), argument)


def test_rename_columns_can_swap_names(spark):
    swapped_df = columns.rename_columns(
        table(spark, "a int, b int", [(1, 2)]), {"a": "b", "b": "a"}
    )
    assert swapped_df.first().asDict() == {"b": 1, "a": 2}


def test_clean_accounts_treats_null_sentinel_city_as_missing(spark):
    sentinel_fields = dict.fromkeys(
        ["gender", "birth_date", "city", "zipcode", "state", "email"], "NULL"
    )
    cleaned_df = clean_accounts(
        table(spark, ACCOUNTS, [{"user_id": "u", **sentinel_fields}])
    )
    assert rows(cleaned_df) == [("u", "NULL", "Not Specified", *[None] * 6)]


def test_clean_campaigns_drops_footers_and_keeps_campaigns_without_account(spark):
    raw_df = table(
        spark, CAMPAIGNS, [{}, {"result": 9}, {"delivery_level": "campaign"}]
    )
    labels = ("Unknown", "Unknown", "Unknown", "campaign")
    assert rows(clean_campaigns(raw_df)) == [
        (*labels, None, 0, 0, *[None] * 4, Decimal(0), None)
    ]
