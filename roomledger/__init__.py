"""Spark reports, billing jobs and data repairs for an apartment chain."""

from roomledger.session import build_session
from roomledger.sources.database import Database

__all__ = ["Database", "build_session"]
