"""Exceptions that fail an entire job. A single invalid export is reported and never fails the job."""

from collections.abc import Sequence


class UnusableInputError(ValueError):
    """Raised when an input that every export depends on is missing or unreadable."""


class MissingColumnsError(UnusableInputError):
    """Raised when an input is missing required columns, which are listed in `columns`."""

    def __init__(self, input_name: str, columns: Sequence[str]):
        super().__init__(f"{input_name} lacks required columns: {', '.join(columns)}")
        self.columns = tuple(columns)


class StorageError(RuntimeError):
    """Raised when storage fails during a file read. The file itself may be valid, so the task is retried."""
