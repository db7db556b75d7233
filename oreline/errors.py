"""Base exception for the library."""


class JobError(Exception):
    """Raised when a job cannot continue because of its data or configuration. The message tells the operator why."""
