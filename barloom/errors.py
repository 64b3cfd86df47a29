"""Exceptions that callers are expected to handle."""


class BarloomError(Exception):
    """Base class for Barloom exceptions."""


class MissingTableError(BarloomError):
    """Raised when a required input table is missing from the data directory."""


class NoValidRecordsError(BarloomError):
    """Raised when no valid records remain after cleaning."""


class TickerNotFoundError(BarloomError):
    """Raised when the warehouse has no current row for a ticker."""


class NoSharedFolderError(BarloomError):
    """Raised when a cluster session has no shared directory configured for its executors."""


class ConcurrentWriteError(BarloomError):
    """Raised when another job modifies a table between this job's read and write."""


class NoDataError(BarloomError):
    """Raised when no data exists for the requested ticker and period."""
