"""Validation errors that abort a job before it writes any output."""


class InputError(Exception):
    """An argument or input is invalid. The message says which one and why."""


class MissingInputError(InputError, FileNotFoundError):
    """A table, file or directory does not exist."""


class SchemaError(InputError, ValueError):
    """A required input column is missing or has the wrong type."""


class NoDataError(InputError, ValueError):
    """An input exists but has no usable rows."""


class OutputPathConflictError(InputError, FileExistsError):
    """An output path contains something other than a previously written table."""
