"""Spark jobs for border-arrival records.

The package turns raw arrival records, an airport list, city demographics and
a SAS code-label file into a star schema (one arrival fact, calendar, airport
and city dimensions), loads it into typed catalog tables, checks its quality
and answers questions about traffic per port, traveller age, peak days,
anomalies and seasonal trends.

Every public function works on Spark ``DataFrame`` or ``Column`` objects and
leaves planning to Catalyst; paths are always arguments.
"""

__all__ = [
    "functions",
    "operators",
    "plans",
    "schemas",
    "sinks",
    "sources",
    "streaming",
]
