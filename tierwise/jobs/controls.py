"""Reconciliation checks that fail a job when its row counts do not match."""


class ReconciliationError(RuntimeError):
    """Raised when rows are lost or duplicated between two steps of a job."""


def reconcile_row_counts(whole: int, **counts: int) -> None:
    """Raise ``ReconciliationError`` unless the named counts sum to the input count ``whole``."""
    if sum(counts.values()) != whole:
        breakdown = " + ".join(f"{count} {name}" for name, count in counts.items())
        raise ReconciliationError(
            f"{breakdown} rows do not add up to the {whole} of the input"
        )
