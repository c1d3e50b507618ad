"""Exceptions raised by Tallyhouse jobs."""


class TallyhouseError(Exception):
    """Base class for all Tallyhouse exceptions."""


class MissingInputError(TallyhouseError, FileNotFoundError):
    """An input file, directory or table does not exist."""


class OutputExistsError(TallyhouseError, FileExistsError):
    """The output location already exists and must not be overwritten."""


class ConfigurationError(TallyhouseError):
    """A required setting is missing or malformed."""


class CheckFailedError(TallyhouseError):
    """A job's input or output failed a validation check."""


def check(condition: bool, message: str) -> None:
    """Raise :class:`CheckFailedError` with ``message`` if ``condition`` is false."""
    if not condition:
        raise CheckFailedError(message)
