"""Exceptions raised when a load is rejected. A rejected load leaves the stored tables unchanged."""

from __future__ import annotations

from collections.abc import Mapping


class LoadError(RuntimeError):
    """Base class for all load errors."""


class SourceNotReady(LoadError):
    """The source ledger reports an incomplete table."""


class StageValidationError(LoadError):
    """An extracted table failed validation and cannot overwrite its staging table."""

    def __init__(self, message: str, extracted: int, notes: str | None) -> None:
        super().__init__(message)
        self.extracted = extracted
        self.notes = notes


class AllRowsRejected(StageValidationError):
    """A non-empty table has no valid rows."""


class ConstraintViolation(StageValidationError):
    """Otherwise valid rows violate a unique, not-null or length constraint."""


class InvalidBatch(LoadError):
    """A batch is out of order, internally inconsistent or in conflict with the stored history."""


class EmptyParentTable(LoadError):
    """Foreign keys cannot be sampled because the parent table is empty."""


class ParentTableFailed(LoadError):
    """A table was skipped because a parent table failed."""


class LayerFailed(LoadError):
    """One or more tables in a layer failed. `failures` maps table names to their errors."""

    def __init__(self, failures: Mapping[str, BaseException]) -> None:
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in failures.items())
        )
        self.failures = dict(failures)


class StageFailed(LayerFailed):
    """One or more staging tables could not be refreshed."""

    def only_refusals(self) -> bool:
        """Return whether all failures are data validation errors, as opposed to read or write errors."""
        return all(
            isinstance(error, StageValidationError) for error in self.failures.values()
        )


class MergeFailed(LayerFailed):
    """One or more detail tables could not be merged."""
