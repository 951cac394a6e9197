"""Reusable DataFrame operators: size-checked broadcasts, dimension
selection, fan-out-free enrichment joins, surrogate keys, type conformance,
quality checks and time-series windows."""
