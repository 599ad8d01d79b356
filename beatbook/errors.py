"""Exceptions raised by Beatbook jobs."""


class BeatbookError(Exception):
    """Base class for all errors that the library raises explicitly."""


class SchemaMismatchError(BeatbookError):
    """An input is missing a declared column, or the column has a different type."""


class ConstraintViolationError(BeatbookError):
    """Rows violate a primary key, not-null or foreign key constraint, so they were not published."""


class ReconciliationError(BeatbookError):
    """The layers of a mart do not account for every source row."""


class TableNotPublishedError(BeatbookError):
    """A table was read before any version of it was published."""


class ConcurrentWriteError(BeatbookError):
    """Another writer published a version of the table first."""
