"""DuckDB SQL stating what a query returns, one file per result, used as a test oracle.

Each file reads the tables as views named after them (``ad_log``,
``app_dict_lines``, ...).  They restate the semantics independently of the
Spark code; the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
