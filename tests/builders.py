"""Small input tables built inside tests, with every declared column present."""

from __future__ import annotations

import datetime as dt

from visitwatch.sources.tables import schema_of


def table(spark, name: str, rows: list[dict]):
    """A DataFrame of table ``name``; columns missing from a row are NULL."""
    schema = schema_of(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def log_row(key: str, day: str | None, hour: int | None, logged_at: str | None = None,
            year=None, month=None, dom=None) -> dict:
    """A completion-log row for ``day`` (ISO) and ``hour``; written one hour after the slot
    unless ``logged_at`` is given. ``year``/``month``/``dom`` override the parts."""
    if day is not None:
        y, m, dd = (int(p) for p in day.split("-"))
    else:
        y = m = dd = None
    if logged_at is None:
        base = dt.datetime(y, m, dd) + dt.timedelta(hours=(hour or 0) + 1)
    else:
        base = ts(logged_at)
    return {"key": key, "year": year if year is not None else y,
            "month": month if month is not None else m,
            "day": dom if dom is not None else dd, "hour": hour, "logged_at": base}


def publishers(spark):
    """Publisher 1 is not a data partner, 2 is, and 3 has no flag."""
    return table(spark, "publishers", [
        {"publisher_id": 1, "publisher_name": "p1", "is_data_partner": 0,
         "onboarded_on": d("2023-01-01")},
        {"publisher_id": 2, "publisher_name": "p2", "is_data_partner": 1,
         "onboarded_on": d("2023-01-01")},
        {"publisher_id": 3, "publisher_name": "p3", "is_data_partner": None,
         "onboarded_on": d("2023-01-01")},
    ])
