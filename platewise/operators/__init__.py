"""Reusable DataFrame operators."""

from platewise.operators.dedup import keep_first

__all__ = ["keep_first"]
