"""Device ids: the primary user key of a row and the list of all its ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

from adlens.functions.text import is_not_blank
from adlens.schema import ID_COLUMNS, NO_ID_KEY


def _prefixed(column: str, prefix: str, deny: Sequence[str] = ()) -> Column:
    banned = [d.removeprefix(prefix) for d in deny if d.startswith(prefix)]
    present = is_not_blank(column) & ~F.col(column).isin(*banned) if banned else is_not_blank(column)
    return F.when(present, F.concat(F.lit(prefix), F.col(column)))


def primary_user_id(no_id: str | None = NO_ID_KEY, deny: Sequence[str] = ()) -> Column:
    """Prefix plus the first non-blank id outside ``deny`` in priority order; ``no_id`` if none."""
    first = F.coalesce(*[_prefixed(c, p, deny) for c, p in ID_COLUMNS])
    return first if no_id is None else F.coalesce(first, F.lit(no_id))


def all_user_ids(deny: Sequence[str] = ()) -> Column:
    """Every non-blank prefixed id of the row outside ``deny`` in priority order, repeats kept."""
    return F.array_compact(F.array(*[_prefixed(c, p, deny) for c, p in ID_COLUMNS]))
