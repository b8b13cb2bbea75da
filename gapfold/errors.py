"""Exceptions raised by gapfold jobs."""


class GapfoldError(Exception):
    """Base class for all errors raised by this library."""


class SettingsError(GapfoldError):
    """An argument is out of range, unknown or conflicts with another."""


class DataError(GapfoldError):
    """A table violates a constraint that the job depends on."""


class StorageError(GapfoldError):
    """Stored output is missing, stale, or would be overwritten without permission."""
