"""Domain operators: functions from DataFrames to DataFrames.

Some queries also have a plain-SQL restatement, ``<query>.sql`` beside the
operator modules (DuckDB dialect, over views named like the input tables).
It selects from the named steps of ``book_steps.sql``, or has a ``WITH`` of
its own.  The tests run each statement next to the DataFrame code and compare
results.
"""

from __future__ import annotations

from importlib import resources

STEPS = "book_steps"


def sql_statements() -> dict[str, str]:
    """Query name -> complete SQL text, for every query's ``.sql`` file beside the operators."""
    texts = {item.name[:-4]: item.read_text() for item in resources.files(__name__).iterdir()
             if item.name.endswith(".sql")}
    steps = texts.pop(STEPS)
    return {name: text if "\nWITH " in text else steps + text for name, text in sorted(texts.items())}
