"""DataFrame operators: each takes order-item DataFrames and returns a report.

Report operators expect order items with repeated rows already kept once
(``orderlens.sources.tables.unique_items``); ``uses`` records which source columns
an operator reads so that callers can project before de-duplicating.
"""

from __future__ import annotations


def uses(*columns: str):
    """Record the source columns an operator reads (``fn.columns``)."""
    def mark(fn):
        fn.columns = tuple(columns)
        return fn
    return mark
