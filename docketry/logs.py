"""Shared logger that jobs use to report reviews and findings."""

import logging

log = logging.getLogger("docketry")
