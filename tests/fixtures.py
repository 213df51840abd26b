"""Small hand-made change logs (invented rows) for exact, worked-by-hand cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from gmvkit.sources import schemas as S


def _ts(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2023, 1, day, hour, minute)


def _row(pid, status, release_day, amount, day, hour, minute=0, partition=0):
    release = dt.date(2023, 1, release_day) if release_day else None
    t = _ts(day, hour, minute)
    return (pid, partition, 900, pid, 0, status, release, Decimal(amount), t, t.date())


# Late data and refunds: all purchases released on 2023-01-20.
LATE_PURCHASES = [
    _row(1, "INICIADA", None, "100", 20, 8),
    _row(1, "APROVADA", 20, "100", 20, 12),
    _row(2, "APROVADA", 20, "50", 20, 13),
    _row(3, "APROVADA", 20, "30", 20, 14),
    _row(4, "APROVADA", None, "999", 20, 15),
    _row(5, "APROVADA", 20, "7", 21, 9),
    _row(6, "APROVADA", 20, "5", 21, 10),
    _row(2, "REEMBOLSADA", 20, "50", 22, 9),
]


def _info(pid, partition, subsidiary, day, hour, minute):
    t = _ts(day, hour, minute)
    return (pid, partition, subsidiary, t, t.date())


LATE_EXTRA_INFO = [
    _info(1, 0, "nacional", 20, 8, 5),
    _info(2, 0, "internacional", 20, 13, 5),
    _info(4, 0, "nacional", 20, 15, 5),
    _info(3, 0, "nacional", 21, 8, 0),
    _info(5, 0, "nacional", 21, 9, 5),
    _info(6, 1, "internacional", 21, 10, 5),
]


def late_logs(spark):
    return (spark.createDataFrame(LATE_PURCHASES, S.PURCHASE_SCHEMA),
            spark.createDataFrame(LATE_EXTRA_INFO, S.EXTRA_INFO_SCHEMA))


# The restating history those logs produce over the 20th to the 22nd.
RESTATED_HISTORY = [
    (dt.date(2023, 1, 20), "nacional", 100.0, dt.datetime(2023, 1, 21, 6), False),
    (dt.date(2023, 1, 20), "internacional", 50.0, dt.datetime(2023, 1, 21, 6), False),
    (dt.date(2023, 1, 20), None, 30.0, dt.datetime(2023, 1, 21, 6), False),
    (dt.date(2023, 1, 20), "nacional", 137.0, dt.datetime(2023, 1, 22, 6), True),
    (dt.date(2023, 1, 20), None, 5.0, dt.datetime(2023, 1, 22, 6), True),
    (dt.date(2023, 1, 20), "internacional", 0.0, dt.datetime(2023, 1, 23, 6), True),
]


def _ranked(pid, producer, item_partition, product, status, release, amount):
    t = dt.datetime(2022, 2, 1, 12)
    purchase = (pid, 0, producer, pid, item_partition, status, release, Decimal(amount), t, t.date())
    item = (pid, 0, product, Decimal(amount), t, t.date())
    return purchase, item


RANKING_ROWS = [
    _ranked(11, 1, 0, 101, "APROVADA", dt.date(2021, 1, 1), "40"),
    _ranked(12, 1, 0, 103, "APROVADA", dt.date(2021, 12, 31), "20"),
    _ranked(13, 1, 0, 102, "APROVADA", dt.date(2022, 1, 1), "20"),
    _ranked(14, 2, 0, 201, "APROVADA", dt.date(2021, 6, 1), "60"),
    _ranked(15, 2, 0, 202, "CANCELADA", dt.date(2021, 6, 1), "500"),
    _ranked(16, 3, 0, 301, "APROVADA", None, "70"),
    _ranked(17, 3, 1, 302, "APROVADA", dt.date(2020, 12, 31), "90"),
]


def ranking_logs(spark):
    return (spark.createDataFrame([p for p, _ in RANKING_ROWS], S.PURCHASE_SCHEMA),
            spark.createDataFrame([i for _, i in RANKING_ROWS], S.ITEM_SCHEMA))
