"""Plan checks: every named job stays inside the JVM, avoids pair-producing joins, and lets
the Parquet scan prune columns and take filters."""

import inspect

import pytest

from tessera.plans import (books, heroes, logs, movies, people, purchases, recommend,
                           regression, similarity, weather)

MODULES = [books, heroes, logs, movies, people, purchases, recommend, regression, similarity,
           weather]
JOBS = [f for m in MODULES for name, f in inspect.getmembers(m, inspect.isfunction)
        if f.__module__ == m.__name__ and not name.startswith("_")
        and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]
        and inspect.signature(f).return_annotation in ("DataFrame",)]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_rows_or_pair_joins(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    # MLlib pairs blocks of user and item factors to rank items.
    allowed = ["CartesianProduct", "BroadcastNestedLoopJoin"] if job.__name__.startswith("als_top10") else []
    assert not [f for f in FORBIDDEN if f in plan and f not in allowed], plan


def test_enough_jobs_checked():
    assert len(JOBS) >= 50


def test_filters_reach_the_scan(spark, sf_dir):
    plan = _plan(weather.station_lowest_tmin(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(element), EqualTo(element,TMIN)" in plan
    assert "ReadSchema: struct<station_id:string,element:string,value:int>" in plan


def test_top_k_is_a_partial_sort(spark, sf_dir):
    assert "TakeOrderedAndProject" in _plan(books.top_words_ascii(spark, sf_dir))


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf_dir):
    plan = _plan(books.book_top_words(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_titles_join_broadcasts_only_the_few(spark, sf_dir):
    plan = _plan(movies.top_movies_named(spark, sf_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_counts_are_combined_before_the_shuffle(spark, sf_dir):
    plan = _plan(movies.movie_rating_counts(spark, sf_dir))
    assert "partial_count" in plan
