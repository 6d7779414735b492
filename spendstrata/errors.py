"""Exception types that callers may want to handle separately."""


class DataError(ValueError):
    """Raised when a table violates a constraint that the analysis depends on."""


class MissingOutputError(FileNotFoundError):
    """Raised when no complete version of a requested output exists."""


class TooLargeError(RuntimeError):
    """Raised when a table that must fit in a single process exceeds its size limit."""
