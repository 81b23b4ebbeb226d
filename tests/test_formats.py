"""Byte-level tests for the CSV and JSON input and output formats."""

from __future__ import annotations

import csv
import io
import json

import pytest

from segue.functions.id_lists import is_id_list, parse_ids
from segue.plans.staging import stage
from tests.odd_tables import MALFORMED_ID_LISTS
from tests.support import rows


def test_id_lists_accept_only_digits_and_single_commas(spark):
    df = spark.createDataFrame(
        [(text,) for text in [*MALFORMED_ID_LISTS, None, "", "007,999999999"]], ["text"]
    )
    assert rows(df.where(is_id_list("text")).select(parse_ids("text"))) == [
        ([7, 999999999],)
    ]


def test_long_id_list_is_parsed_without_truncation(spark):
    df = spark.range(1).selectExpr("array_join(sequence(id, 199999), ',') AS text")
    assert rows(df.select(parse_ids("text").alias("ids")).selectExpr("size(ids)")) == [
        (200_000,)
    ]


@pytest.fixture(scope="module")
def vocabulary(spark):
    uris = ["plain", "a,b", 'say "hi"', "two\nlines", " spaced\\ ", ""]
    return stage(
        spark.createDataFrame(list(enumerate(uris)), "item_id int, item_uri string")
    )
