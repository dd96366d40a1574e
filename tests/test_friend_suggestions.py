"""Friend suggestions against the plain join over common friends."""

import random

import duckdb
import pyarrow as pa
import pytest

from netsift.operators import suggestions


def test_only_the_first_leave_a_users_lists():
    lists = pa.table({"user_id": [0, 0], "via": [1, 2], "friends": pa.array([[0, *range(2, 900)], [0, 1, *range(500, 900)]], pa.list_(pa.int32()))})
    found = suggestions._most_met(3)(lists).to_pylist()
    assert [(x["candidate"], x["met"]) for x in found] == [(500, 2), (501, 2), (502, 2)]


def test_no_friendships(spark):
    assert suggestions.friend_suggestions(spark.createDataFrame([], "a long, b long")).count() == 0
