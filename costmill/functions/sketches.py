"""Approximate aggregates backed by sketches that use bounded memory regardless of group size."""

from __future__ import annotations

from costmill.functions.sql import literal


def approx_quantiles(value: str, *probabilities: float) -> str:
    """Return an array of approximate quantiles, each with a relative rank error of at most 1/2,000."""
    return f"percentile_approx({value}, {literal(probabilities)}, 2000)"


def distinct_sketch(value: str) -> str:
    """Build a mergeable HyperLogLog sketch of at most 16 KB, with a standard error of 0.8%."""
    return f"hll_sketch_agg({value}, 14)"
