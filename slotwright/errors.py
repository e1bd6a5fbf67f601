"""Exceptions that terminate a job with a user-facing message."""


class PlanningError(Exception):
    """Base class for errors raised by this library."""


class InputError(PlanningError):
    """An input is missing, is unreadable or does not match its declared schema."""


class CheckFailedError(PlanningError):
    """A plan failed a check that blocks its release."""
