"""Exceptions that callers are expected to handle or report to the user."""


class DockledgerError(Exception):
    """Base class for errors that stop a job. The message describes the cause."""


class NoDropPublishedError(DockledgerError):
    """Raised when the quality gate rejects every CSV drop."""


class WarehouseMissingError(DockledgerError):
    """Raised when the directory does not contain a fully built warehouse."""


class ModelMissingError(DockledgerError):
    """Raised when the directory does not contain a fully saved model."""


class SingleClassError(DockledgerError):
    """Raised when the training data lacks the late or on-time examples a classifier needs."""
