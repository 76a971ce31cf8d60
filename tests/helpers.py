"""Writes small hand-made tables in the raw layout for tests. Every row
built here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from retainly.sources.schemas import COLLECTIONS, INSTALMENTS, SNAPSHOTS, SUBSCRIBERS

D = Decimal
T = dt.datetime
Day = dt.date

P1 = "11111111-1111-1111-1111-111111111111"
P2 = "22222222-2222-2222-2222-222222222222"


def write_tables(spark, scratch: str, instalments=(), collections=(), subscribers=(), snapshots=()) -> str:
    """Writes the given rows as the raw tables; returns their folder."""
    base = os.path.join(scratch, "tables", uuid.uuid4().hex)
    for name, rows, schema in (
        ("customer_instalments", instalments, INSTALMENTS),
        ("customer_collections", collections, COLLECTIONS),
        ("subscribers", subscribers, SUBSCRIBERS),
        ("subscriber_snapshots", snapshots, SNAPSHOTS),
    ):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


def inst(loan, amount, discount=D("0.00"), created=T(2024, 1, 10, 9), entered=None, deleted=None, partner=P1):
    return (loan, partner, discount, D(amount) if isinstance(amount, str) else amount, created, entered, deleted)


def pay(loan, amount, paid_at=None, created=None, before=None, after=None, self_payment=None, auto_debit=None, partner=P1):
    return (
        partner,
        loan,
        D(amount) if isinstance(amount, str) else amount,
        self_payment,
        auto_debit,
        before,
        after,
        paid_at,
        created,
    )


def sub(cid, total="29.85", senior="0", tenure=5, contract="Month-to-month", charges=29.85, churn="No", method="Mailed check"):
    return (cid, "Female", senior, "Yes", "No", tenure, "DSL", contract, "Yes", method, charges, total, churn)


def snap(day, cid="a", tenure=5, charges=20.0, churn="No", contract="One year", service="DSL", method="Mailed check"):
    return (day, cid, tenure, service, contract, method, charges, churn)
