"""Patterns of the employee files accept nothing after the value, not even a carriage return."""

from pyspark.sql import functions as F

from tidemark.functions.columns import ISO_DATE_PATTERN
from tidemark.sources.staff_csv import SALARY_PATTERN


def test_no_trailing_carriage_return(spark):
    row = spark.range(1).select(F.lit("100\r").rlike(SALARY_PATTERN), F.lit("100").rlike(SALARY_PATTERN),
                                F.lit("2021-01-02\r").rlike(ISO_DATE_PATTERN),
                                F.lit("2021-01-02").rlike(ISO_DATE_PATTERN)).first()
    assert tuple(row) == (False, True, False, True)
