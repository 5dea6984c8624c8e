"""Guaranteed school seats for next year, computed on Spark from enrollment records and seat declarations."""

from seatkeeper.errors import ConvergenceError, IntegrityError, SourceError
from seatkeeper.plans.offer import OfferPlan
from seatkeeper.plans.roster import RosterPlan
from seatkeeper.rules import RULES_2019, Rules
from seatkeeper.session import build_session
from seatkeeper.sources.csv_files import CsvSource

__all__ = [
    "RULES_2019",
    "ConvergenceError",
    "CsvSource",
    "IntegrityError",
    "OfferPlan",
    "RosterPlan",
    "Rules",
    "SourceError",
    "build_session",
]
