"""Configurable admission rules accepted by every job."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Rules:
    """Thresholds and code lists for one admission year. Defaults to the 2019 values."""

    age_cutoff: date = date(2019, 3, 31)
    min_age: int = 4
    # Education types that count as regular schooling: preschool, primary and the secondary tracks.
    regular_education: tuple[int, ...] = (10, 110, 310, 410, 510, 610, 710, 810, 910)
    min_level: int = -1
    final_level: int = 12
    promotion_step: int = 1
    published_flag: int = 1
    main_campus: int = 1
    # Placeholder codes that schools enter for a course without a specialty.
    specialty_fillers: tuple[int, ...] = (99, 999, 9999, 99999)
    # Additional Spark datetime patterns for timestamps in the declaration log, such as "dd/MM/yyyy HH:mm".
    log_time_formats: tuple[str, ...] = ()
    # Typos can give a real student two or three birth dates; an id above this limit is treated as a placeholder.
    max_birth_dates: int = 4

    @property
    def school_year(self) -> int:
        """The year covered by the enrollment records."""
        return self.age_cutoff.year - 1

    @property
    def latest_birth_date(self) -> date:
        """The latest birth date that meets the minimum age on the cutoff date."""
        year = self.age_cutoff.year - self.min_age
        month = self.age_cutoff.month
        return date(year, month, min(self.age_cutoff.day, monthrange(year, month)[1]))


RULES_2019 = Rules()
