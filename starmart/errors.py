"""Errors that the library raises on purpose."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import SparkRuntimeException


class InputError(ValueError):
    """The input cannot be loaded as it is, and nothing was written."""


class PublishError(RuntimeError):
    """What was written is not whole, or not what was sent, and readers must not get it."""


@contextmanager
def refusals_as_input_errors() -> Iterator[None]:
    """Report a row that a task refused through ``raise_error`` as an ``InputError``."""
    try:
        yield
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InputError(error.getMessageParameters()["errorMessage"]) from error
