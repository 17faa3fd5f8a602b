"""Exceptions that callers may want to handle."""


class FailedCheck(ValueError):
    """Raised when rows violate a declared constraint. The failing step commits no changes."""


class ConcurrentModificationError(RuntimeError):
    """Raised when another run modifies a table between a step's read and its commit."""
