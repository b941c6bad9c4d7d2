"""Each warehouse's rules for classifying the free-text finishing status of a race entry."""

from __future__ import annotations

from pyspark.sql import Column

from gridmart.functions.labels import (
    LabelRule,
    classify,
    build_contains_pattern,
    build_equals_pattern,
)

FINISHED = "Finished"
LAPPED = "Finished (lapped)"
NOT_FINISHED = "Not finished"
DISQUALIFIED = "Disqualified"
NON_STARTER = "Did not start / Not classified"
ACCIDENT = "Accident / Collision"
HEALTH = "Driver health"
MECHANICAL = "Mechanical / Technical"
OTHER = "Other"

CLASSIFIED_GROUPS = (FINISHED, LAPPED)

# Full-string matches for disqualifications and for entries that did not start or were not classified.
DISQUALIFIED_TEXTS = ("disqualified", "excluded", "underweight")
NON_STARTER_TEXTS = (
    "did not qualify",
    "did not prequalify",
    "107% rule",
    "withdrew",
    "not restarted",
    "not classified",
)

# Substrings of a status that indicate its cause.
ACCIDENT_KEYWORDS = ("accident", "collision", "spun off", "damage", "debris", "fire")
NON_ACCIDENT_KEYWORDS = ("heat shield", "engine fire")
HEALTH_KEYWORDS = ("injur", "illness", "unwell", "physical", "eye")
MECHANICAL_KEYWORDS = (
    "engine",
    "gearbox",
    "transmission",
    "clutch",
    "hydraulics",
    "electrical",
    "radiator",
    "suspension",
    "brake",
    "differential",
    "overheating",
    "mechanical",
    "driveshaft",
    "fuel",
    "water",
    "wheel",
    "throttle",
    "steering",
    "technical",
    "electronics",
    "exhaust",
    "oil",
    "pneumatics",
    "power",
    "drivetrain",
    "ignition",
    "chassis",
    "battery",
    "halfshaft",
    "crankshaft",
    "alternator",
    "injection",
    "distributor",
    "turbo",
    "cv joint",
    "axle",
    "magneto",
    "supercharger",
    "ers",
    "cooling",
    "vibrations",
    "spark",
    "launch control",
    "heat shield",
    "undertray",
    "handling",
    "seat",
    "safety belt",
    "tyre",
    "puncture",
    "track rod",
    "stalled",
    "front wing",
    "rear wing",
    "broken wing",
)

# Full-string matches for statuses that give no cause.
UNEXPLAINED_TEXTS = ("retired", "safety", "safety concerns")

_SHARED_CAUSE_RULES = (
    LabelRule(DISQUALIFIED, build_equals_pattern(*DISQUALIFIED_TEXTS)),
    LabelRule(NON_STARTER, build_equals_pattern(*NON_STARTER_TEXTS)),
    LabelRule(
        ACCIDENT,
        build_contains_pattern(*ACCIDENT_KEYWORDS),
        unless=build_contains_pattern(*NON_ACCIDENT_KEYWORDS),
    ),
)


def coarse_group(status: Column) -> Column:
    """Classify a status into the star schema's three groups: finished, lapped or not finished."""
    rules = (
        LabelRule(FINISHED, build_equals_pattern("finished")),
        LabelRule(LAPPED, r"(?is)\A\+.*lap"),
    )
    return classify(status, rules, default=NOT_FINISHED)


def keyword_group(status: Column) -> Column:
    """Classify a status into the constellation schema's eight groups.

    Finishes require an exact match, and mechanical failures require a keyword match.
    """
    rules = (
        LabelRule(FINISHED, r"\AFinished\z"),
        LabelRule(LAPPED, r"\A\+[0-9]+ Laps?\z"),
        *_SHARED_CAUSE_RULES,
        LabelRule(HEALTH, build_contains_pattern(*HEALTH_KEYWORDS, "fatal")),
        LabelRule(MECHANICAL, build_contains_pattern(*MECHANICAL_KEYWORDS)),
    )
    return classify(status, rules, default=OTHER)


def presumed_group(status: Column) -> Column:
    """Classify a status into the history warehouse's eight groups, defaulting to mechanical."""
    rules = (
        LabelRule(FINISHED, build_equals_pattern("finished")),
        LabelRule(LAPPED, r"(?is)\A\+.* lap"),
        *_SHARED_CAUSE_RULES,
        LabelRule(HEALTH, build_contains_pattern(*HEALTH_KEYWORDS)),
        LabelRule(OTHER, build_equals_pattern(*UNEXPLAINED_TEXTS)),
    )
    return classify(status, rules, default=MECHANICAL)
