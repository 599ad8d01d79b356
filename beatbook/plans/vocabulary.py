"""Business definitions for the two source systems: source tags, statuses and severity levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bool_or, coalesce, lit, lower, when

from beatbook.functions.measures import classify
from beatbook.functions.text import plain

PRCS = "PRCS"
WALES = "PS_WALES"

# PRCS derives severity from an exact match on the crime type description.
SEVERITY_BY_TYPE = {
    "High": ("Violent Crime", "Robbery", "Burglary"),
    "Medium": ("Drugs Offence", "Car theft"),
    "Low": ("Fraud", "Forgery", "Drunk and DisOrder"),
}
UNLISTED_TYPE_SEVERITY = "Unknown"

# Wales derives severity from a crime's most severe offence. Levels must be listed from highest to lowest.
SEVERITY_BY_OFFENCE = {
    "HIGH": ("Robbery", "Murder"),
    "MEDIUM": ("Assault", "Burglary"),
}
UNLISTED_OFFENCE_SEVERITY = "LOW"

# The fact table's score for each severity level. Any other level scores 0.
SEVERITY_SCORES = {"High": 3, "Medium": 2, "Low": 1}
HIGHEST_SCORE = max(SEVERITY_SCORES.values())


def is_closed(status: Column | str = "crime_status") -> Column:
    """Return whether a status is closed, ignoring case and surrounding spaces, or null if it is null or blank."""
    return plain(status) == "closed"


def escalation_flag(status: Column, escalated_status: str = "ESCALATE") -> Column:
    """Return ``Y`` if the status exactly matches ``escalated_status``, otherwise ``N``."""
    return when(status == escalated_status, "Y").otherwise("N")


def severity_by_type(crime_type: Column) -> Column:
    """Map a crime type to its PRCS severity level."""
    return classify(crime_type, SEVERITY_BY_TYPE, UNLISTED_TYPE_SEVERITY)


def severity_by_offences(offence_type: Column) -> Column:
    """Return an aggregate expression for the highest Wales severity level in a group of offences."""
    levels = [
        when(bool_or(offence_type.isin(*types)), level)
        for level, types in SEVERITY_BY_OFFENCE.items()
    ]
    return coalesce(*levels, lit(UNLISTED_OFFENCE_SEVERITY))


def severity_score(level: Column | str) -> Column:
    """Map a severity level to its score, ignoring case because the two systems capitalise levels differently."""
    return classify(
        lower(level),
        {score: [name.lower()] for name, score in SEVERITY_SCORES.items()},
        0,
    )


def severity_name(score: Column) -> Column:
    """Map a score to its severity level, or null for 0."""
    return classify(score, {name: [value] for name, value in SEVERITY_SCORES.items()})
