"""Error handling for invalid job input."""

import logging

log = logging.getLogger(__name__)


class InputError(ValueError):
    """Raised when a job's input data is missing or fails validation."""


def report_skipped_input(count: int, description: str, strict: bool) -> None:
    """Log the skipped input count, or raise ``InputError`` if it is nonzero in ``strict`` mode."""
    if count and strict:
        raise InputError(f"found {count} {description}")
    log.log(
        logging.WARNING if count else logging.INFO, "left out %d %s", count, description
    )
