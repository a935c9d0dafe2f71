"""The results, stated a second time as plain DuckDB SQL.

Beside most functions of a session and a raw-table folder lies a ``.sql`` file of the same name. It
says what the function returns in the most direct way, without regard for scale, and the tests hold
the two against each other. ``crosscheck.sql`` defines the relations that the files share.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_RELATIONS_PATH = Path(__file__).with_suffix(".sql")

# A file that starts with this line describes a job that reads CSV, which can't hold empty text.
_CSV_MARKER = "-- Read through CSV"

EMPTY_TEXT_AS_NULL = """
WITH orders_raw AS (
    SELECT nullif(COLUMNS(* EXCLUDE file_hour), ''), file_hour FROM main.orders_raw
),
products_raw AS (SELECT nullif(COLUMNS(*), '') FROM main.products_raw),
customers_raw AS (SELECT nullif(COLUMNS(*), '') FROM main.customers_raw)
"""


def with_shared_relations(select: str) -> str:
    """A query that uses the shared relations, as one statement over views of the raw tables."""
    return f"{_SHARED_RELATIONS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{select}\n)"


def get_reference_sql(query: Callable) -> str | None:
    """The complete statement for a function's result, or None if SQL doesn't state it."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    body = path.read_text(encoding="utf-8")
    statement = with_shared_relations(body)
    if body.startswith(_CSV_MARKER):
        return f"{EMPTY_TEXT_AS_NULL}SELECT * FROM (\n{statement})"
    return statement
