"""Retail-bank analytics and loan-default modelling on Apache Spark."""

from lendlake.session import build_session
from lendlake.sources.bank import Bank

__all__ = ["Bank", "build_session"]
