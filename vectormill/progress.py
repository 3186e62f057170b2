"""Progress logging for long jobs. Falls back to stderr if the application configures no logging."""

from __future__ import annotations

import logging
import sys


class _FallbackHandler(logging.Handler):
    def emit(self, record: logging.LogRecord) -> None:
        if not logging.getLogger().handlers:
            print(self.format(record), file=sys.stderr)


def enable_default_logging(logger: logging.Logger) -> None:
    """Enable INFO logs for iterations, counts and accuracy. Raise the log level to silence them."""
    handler = _FallbackHandler()
    handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
    logger.addHandler(handler)
    if logger.level == logging.NOTSET:
        logger.setLevel(logging.INFO)
