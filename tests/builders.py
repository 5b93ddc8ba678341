"""Small hand-built tables for edge-case tests."""

from __future__ import annotations

import datetime as dt

from hourcast.schema import BATCH_SCHEMA, TABLE_SCHEMA

UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def table_rows(spark, rows):
    """Stored-table rows from dicts; unspecified columns are NULL, ids are numbered."""
    full = []
    for i, r in enumerate(rows, start=1):
        rec = {f.name: None for f in TABLE_SCHEMA.fields}
        rec["id"] = i
        rec.update(r)
        full.append(tuple(rec[f.name] for f in TABLE_SCHEMA.fields))
    return spark.createDataFrame(full, TABLE_SCHEMA)


def batch_rows(spark, rows):
    """Merge-batch rows from dicts; unspecified columns are NULL."""
    full = []
    for r in rows:
        rec = {f.name: None for f in BATCH_SCHEMA.fields}
        rec.update(r)
        full.append(tuple(rec[f.name] for f in BATCH_SCHEMA.fields))
    return spark.createDataFrame(full, BATCH_SCHEMA)
