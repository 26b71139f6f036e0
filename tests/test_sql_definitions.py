"""Tests that each job with a SQL definition returns the same rows as that query on edge-case data."""

from importlib import import_module
from importlib.util import find_spec

from tapcast.jobs import discover_jobs
from tests.compare import assert_same_rows, parametrize_jobs, run_sql

SQL_DEFINITIONS = {
    name: sql
    for name, job in discover_jobs().items()
    if find_spec(f"{job.__module__}_sql")
    and (sql := vars(import_module(f"{job.__module__}_sql")).get(name.upper()))
}


@parametrize_jobs(*SQL_DEFINITIONS)
def test_job_matches_sql_definition(name, run, awkward_data):
    assert run.table.num_rows > 0
    assert_same_rows(run.table, run_sql(awkward_data, SQL_DEFINITIONS[name]))
