"""Jobs over the social roster: filters, derived columns, counts and means by age."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import rows_of_smallest_keys, value_histogram
from tessera.operators.summaries import mean_by_key
from tessera.tables import read_table

ROSTER = ("person_id", "name", "age", "friends")


def people_under_21(spark: SparkSession, tables_dir: str, bound: int = 21) -> DataFrame:
    """Persons younger than `bound` (NULL ages excluded, odd ages kept as they are)."""
    persons = read_table(spark, tables_dir, "persons", *ROSTER)
    return persons.where(F.col("age") < bound)


def people_age_plus_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's name beside their age plus ten (NULL stays NULL; an age so large that
    adding ten overflows gives NULL instead of failing the job)."""
    persons = read_table(spark, tables_dir, "persons", "person_id", "name", "age")
    return persons.select("person_id", "name",
                          F.try_add(F.col("age"), F.lit(10)).alias("age_plus_10"))


def people_count_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster rows per age, ascending, NULL ages first as one group."""
    return value_histogram(read_table(spark, tables_dir, "persons", "age"), "age")


def select_age_range(spark: SparkSession, roster: DataFrame, low: int, high: int) -> DataFrame:
    """Register `roster` as a temporary view and select low <= age <= high in SQL.

    The view has a name of its own and is dropped again, so that no view of the caller is replaced. The bounds are bound as
    named parameters, never pasted into the statement.
    """
    view = f"roster_{uuid.uuid4().hex}"
    roster.createTempView(view)
    try:
        return spark.sql(
            f"SELECT person_id, name, age, friends FROM {view} WHERE age BETWEEN :low AND :high",
            args={"low": low, "high": high})
    finally:
        spark.catalog.dropTempView(view)


def teenagers_sql(spark: SparkSession, tables_dir: str, low: int = 13,
                  high: int = 19) -> DataFrame:
    """Persons aged 13 to 19 inclusive, selected through SQL over a view of the roster."""
    persons = read_table(spark, tables_dir, "persons", *ROSTER)
    return select_age_range(spark, persons, low, high)


def friends_mean_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean friends per age, unrounded and to two places, ascending age, NULL age first."""
    persons = read_table(spark, tables_dir, "persons", "age", "friends")
    return (mean_by_key(persons, "age", "friends", mean_col="mean_friends", scale=2,
                        rounded_col="mean_friends_2dp")
            .orderBy(F.col("age").asc_nulls_first()))


def people_first_names(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Names of the `k` persons with the lowest ids, one row per id, in id order.

    Copies of a person are identical, so they collapse into one row after the few rows of
    the k smallest ids have been picked.
    """
    persons = read_table(spark, tables_dir, "persons", "person_id", "name")
    return (rows_of_smallest_keys(persons, "person_id", k)
            .dropDuplicates(["person_id"]).orderBy("person_id"))


PEOPLE_UNDER_21_SQL = """
SELECT person_id, name, age, friends FROM persons WHERE age < 21
"""

PEOPLE_AGE_PLUS_TEN_SQL = """
SELECT person_id, name, CAST(age + 10 AS INT) AS age_plus_10 FROM persons
"""

PEOPLE_COUNT_BY_AGE_SQL = """
SELECT age, count(*) AS n FROM persons GROUP BY age ORDER BY age NULLS FIRST
"""

TEENAGERS_SQL = """
SELECT person_id, name, age, friends FROM persons WHERE age BETWEEN 13 AND 19
"""

# Rounding half away from zero is done in integers so that binary fractions cannot tip it.
FRIENDS_MEAN_BY_AGE_SQL = """
SELECT age, avg(friends) AS mean_friends,
       CASE WHEN count(friends) = 0 THEN NULL
            WHEN sum(friends) >= 0
            THEN floor((200 * sum(friends) + count(friends)) / (2 * count(friends))) / 100.0
            ELSE -floor((-200 * sum(friends) + count(friends)) / (2 * count(friends))) / 100.0
       END AS mean_friends_2dp
FROM persons GROUP BY age ORDER BY age NULLS FIRST
"""

PEOPLE_FIRST_NAMES_SQL = """
SELECT DISTINCT person_id, name FROM persons
WHERE person_id IN (SELECT DISTINCT person_id FROM persons ORDER BY person_id LIMIT 10)
ORDER BY person_id
"""
