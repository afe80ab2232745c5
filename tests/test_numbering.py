"""Distributed row numbers against plain enumeration."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carecohort.operators.numbering import number_rows


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_numbers_are_consecutive_in_order(spark, rows):
    table = spark.range(rows).select((F.col("id") * 7919 % 5003).alias("key"), F.lit("x").alias("_part_name")).repartition(13)
    got = number_rows(table, "n", "key", start=10).orderBy("n").collect()
    assert [r["n"] for r in got] == list(range(10, 10 + rows))
    assert [r["key"] for r in got] == sorted(i * 7919 % 5003 for i in range(rows))


def test_one_key_on_a_third_of_the_rows(spark):
    table = spark.range(3000).select(F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("key"))
    got = number_rows(table, "n", F.col("key").asc_nulls_last()).collect()
    assert sorted(r["n"] for r in got) == list(range(1, 3001))
    assert all((r["key"] is None) == (r["n"] > 2000) for r in got)
