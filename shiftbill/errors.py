"""Exceptions raised when a job cannot proceed."""


class BillingError(ValueError):
    """Base class for job errors; the message describes what needs to be fixed."""


class SchemaError(BillingError):
    """An input column is missing, has the wrong type, or collides with a column that the bill adds."""


class UnparseableValueError(BillingError):
    """A value could not be parsed as a date or number in strict mode."""


class SheetTooLargeError(BillingError):
    """A sheet would exceed the workbook row or column limit."""


class RejectedUploadError(BillingError):
    """An explicitly requested workbook cannot be processed."""


class NotConvergedError(BillingError):
    """A model did not converge within its iteration limit."""
