"""Build small typed log frames for unit tests; unspecified columns are NULL."""

from __future__ import annotations

from adlens.schema import LOG_COLUMNS, LOG_SCHEMA


def log_rows(spark, *rows: dict):
    data = []
    for i, r in enumerate(rows):
        full = {c: None for c in LOG_COLUMNS}
        full["sessionid"] = f"s{i}"
        full.update(r)
        data.append(tuple(full[c] for c in LOG_COLUMNS))
    return spark.createDataFrame(data, LOG_SCHEMA)
