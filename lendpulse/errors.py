"""Exceptions that callers of the jobs are expected to handle."""


class SchemaMismatchError(ValueError):
    """Raised when a relation is missing a column or a column's type cannot be cast losslessly."""


class SourceFailure(RuntimeError):
    """Raised when reading from a named source fails. The underlying error is chained as the cause."""

    def __init__(self, source: str, reason: str):
        super().__init__(f"source {source!r} failed: {reason}")
        self.source = source


def require_name(name: str | None, kind: str) -> str:
    """Return `name`, or raise `ValueError` if it is None or blank."""
    if name is None or not name.strip():
        raise ValueError(f"the {kind} name must not be blank")
    return name
