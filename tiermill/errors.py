"""Custom exceptions raised by jobs."""


class DataCheckError(RuntimeError):
    """Raised when data validation fails, e.g. the rows read back differ from those written."""
