"""The package logger."""

from __future__ import annotations

import logging

log = logging.getLogger("feedlens")
if not log.handlers:
    _handler = logging.StreamHandler()
    _handler.setFormatter(logging.Formatter("feedlens %(levelname)s %(message)s"))
    log.addHandler(_handler)
    log.setLevel(logging.INFO)
