"""Exceptions that abort a job before it publishes any output."""


class RejectedInput(ValueError):
    """Raised when input can be neither processed nor quarantined."""


class StorageError(OSError):
    """Raised when a table or output is not in the state the job requires."""


class ControlTotalsDiffer(RuntimeError):
    """Raised when a copy's control totals do not match those of its source."""
