"""Parameters and defaults for the standard reports."""

from __future__ import annotations

from dataclasses import dataclass

from gridmart.warehouse.facts import LONGEST_REGULAR_STOP_MS


@dataclass(frozen=True)
class ReportParameters:
    """Seasons, name filters and thresholds for a report run."""

    season: int = 2024
    decade: str = "1980s"
    top_drivers: int = 10
    top_teams: int = 5
    teams: tuple[str, ...] = (
        "Vorlanti",
        "Quessary",
        "Ondravex",
        "Tarn Belvic",
        "Zephrith",
    )
    rivals: tuple[str, ...] = ("quelmarsh", "dunsolvar")
    rivalry_season: int = 2021
    home_races_since: int = 2010
    first_pit_season: int = 2011
    last_pit_season: int = 2024
    min_stops: int = 20
    max_stop_ms: int = LONGEST_REGULAR_STOP_MS


DEFAULTS = ReportParameters()
