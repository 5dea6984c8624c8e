"""Custom exceptions raised by jobs."""


class SourceError(ValueError):
    """An input is missing, is unreadable or lacks a required column."""


class MissingColumnsError(SourceError):
    """An input lacks a column that the job requires."""


class IntegrityError(ValueError):
    """A table has duplicate keys or a null in a required column."""


class ConvergenceError(RuntimeError):
    """An iterative algorithm did not converge within its iteration limit."""
