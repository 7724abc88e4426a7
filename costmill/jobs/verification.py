"""Verify a batch of commentary against the mart."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from costmill.operators import claims
from costmill.operators.reports import fact_sheets
from costmill.sources.scratch import checkpoint
from costmill.sources.warehouse import Warehouse


class VerificationResult(NamedTuple):
    """One result row per document, and one failure row per failed number with its reason and expected value."""

    results: DataFrame
    failures: DataFrame

    def passed(self) -> bool:
        """Return whether every document passed."""
        return self.results.filter("result != 'PASS'").isEmpty()


def verify(
    warehouse: Warehouse,
    documents: DataFrame,
    mart: DataFrame,
    keep: Sequence[str] = (),
) -> VerificationResult:
    """Check every number against figures recomputed from the mart, and store the failures.

    The report tables are deliberately not used, since an error in them would go undetected.
    ``documents`` is read three times, so checkpoint it if it comes from files. ``keep`` lists
    additional document columns to include in the results.
    """
    sheets = fact_sheets(mart)
    checked_numbers = checkpoint(claims.check_numbers(documents, sheets))
    failures = warehouse.table("commentary_failures").publish(
        checked_numbers.filter("verdict != 'PASS'")
    )
    return VerificationResult(
        claims.document_results(documents, checked_numbers, sheets, keep), failures
    )
