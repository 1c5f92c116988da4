"""Report on, compare, copy and export retail shelf scans with Apache Spark."""

from shelfscan.session import build_session
from shelfscan.sources.instance import Instance

__all__ = ["Instance", "build_session"]
