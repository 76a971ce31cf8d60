"""Every job that has reference SQL returns the same multiset of rows as
that SQL run by DuckDB over the same tables -- on the smallest scale and on
the table set full of nulls, repeated rows and repeated keys."""

from __future__ import annotations

import inspect

import pytest

from retainly.plans import catalog, churn, ledger, loans, payments, reference_sql, reference_sql_names, settlement, snapshots

from .conftest import PINNED_AS_OF, diff_with_sql, pin_as_of, table_dir

MODULES = (churn, snapshots, loans, ledger, payments, settlement, catalog)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, scratch, name, tables):
    base = table_dir(tables)
    fn = job(name)
    sql = reference_sql(name)
    if "as_of" in inspect.signature(fn).parameters:
        df = fn(spark, base, as_of=PINNED_AS_OF)
        sql = pin_as_of(sql)
    elif "last_day" in inspect.signature(fn).parameters:  # the month before the pinned date
        df = fn(spark, base, "2025-01-01", "2025-01-31")
        sql = pin_as_of(sql)
    else:
        df = fn(spark, base)
    result = diff_with_sql(df, sql, base, scratch)
    assert result["missing"] == 0 and result["extra"] == 0 and result["got"] == result["want"], result
