"""Tariff rating and bill reconciliation for electricity delivery charges, on Spark."""

from gridtally.rules import DEFAULT_RULES, Rules
from gridtally.sources.tables import Tables

__all__ = ["DEFAULT_RULES", "Rules", "Tables"]
