"""Rendering parameter values into the equivalent SQL kept beside the reports.

Each report that can be stated in SQL keeps a DuckDB query as a module
constant, with ``{name}`` placeholders for its parameters.  Values are
rendered as SQL literals; text is quoted with doubled single quotes.
"""

from __future__ import annotations

import datetime as dt


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, dt.timedelta):
        return f"INTERVAL {int(value.total_seconds() * 1_000_000)} MICROSECONDS"
    text = str(value).replace("'", "''")
    return f"'{text}'"


def render(template: str, **params) -> str:
    """The SQL text with every ``{name}`` replaced by the literal of ``params[name]``."""
    return template.format(**{k: sql_literal(v) for k, v in params.items()})
