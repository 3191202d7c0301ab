import pytest

from tessera.plans import people, purchases, weather
from tests.oracle import assert_matches

CASES = [
    (people.people_under_21, people.PEOPLE_UNDER_21_SQL, False),
    (people.people_age_plus_ten, people.PEOPLE_AGE_PLUS_TEN_SQL, False),
    (people.people_count_by_age, people.PEOPLE_COUNT_BY_AGE_SQL, True),
    (people.teenagers_sql, people.TEENAGERS_SQL, False),
    (people.friends_mean_by_age, people.FRIENDS_MEAN_BY_AGE_SQL, True),
    (people.people_first_names, people.PEOPLE_FIRST_NAMES_SQL, True),
    (purchases.customer_spend_totals, purchases.CUSTOMER_SPEND_TOTALS_SQL, True),
    (weather.station_lowest_tmin, weather.STATION_LOWEST_TMIN_SQL, True),
    (weather.station_highest_tmax, weather.STATION_HIGHEST_TMAX_SQL, True),
    (weather.station_temperature_extremes, weather.STATION_TEMPERATURE_EXTREMES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, ordered, which):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql, ordered=ordered)


def test_mean_rounds_half_away_from_zero(spark):
    from tessera.operators.summaries import mean_by_key
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (1, None), (2, 41), (2, 0)] +
                               [(2, 0)] * 38, "age int, friends int")
    rows = {r.age: r for r in mean_by_key(df, "age", "friends", scale=2,
                                          rounded_col="r").collect()}
    assert rows[1].r == 1.67 and abs(rows[1].mean - 5 / 3) < 1e-12
    assert rows[2].r == 1.03


def test_money_is_exact(spark):
    from tessera.operators.summaries import total_by_key
    from decimal import Decimal
    df = spark.createDataFrame([(1, 0.10), (1, 0.20), (2, None)], "c long, a double")
    got = {r.c: r.total for r in total_by_key(df, "c", "a").collect()}
    assert got == {1: Decimal("0.30"), 2: None}


def test_extremes_exact_match(spark):
    from tessera.operators.summaries import extreme_reading
    from tessera.functions.units import tenths_celsius_to_fahrenheit
    df = spark.createDataFrame(
        [("S", "TMIN", -40), ("S", "TMIN", 10), ("S", "TMAX", 250), ("S", "PRCP", -999),
         ("S", " tmin", -500), ("S", "TMIN", -9999), ("S", "TMIN", None)],
        "station_id string, element string, value int")
    low = extreme_reading(df, "TMIN", "min", out_col="v").withColumn(
        "f", tenths_celsius_to_fahrenheit("v")).collect()
    high = extreme_reading(df, "TMAX", "max", out_col="v").withColumn(
        "f", tenths_celsius_to_fahrenheit("v")).collect()
    assert (low[0].v, low[0].f) == (-40, 24.8)
    assert (high[0].v, high[0].f) == (250, 77.0)


def test_smallest_keys_keep_all_copies(spark):
    from tessera.operators.relational import rows_of_smallest_keys
    df = spark.createDataFrame([(i % 15, f"n{i % 15}") for i in range(60)],
                               "person_id long, name string")
    got = rows_of_smallest_keys(df, "person_id", 10).collect()
    assert len(got) == 40
    assert sorted({r.person_id for r in got}) == list(range(10))
