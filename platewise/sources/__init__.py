"""Reading raw tables and extracts, the weather service and stored tables."""

from platewise.sources.raw import RawTables

__all__ = ["RawTables"]
