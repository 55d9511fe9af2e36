"""Numeric codes for log levels, exceptions and circuit-breaker states, and episode id parsing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract,
    try_element_at,
    when,
)

# Severity of each uppercase log level; unknown levels map to 0.
INFO, WARNING, ERROR, CRITICAL = 1, 2, 3, 4
SEVERITIES = {
    "INFO": INFO,
    "WARN": WARNING,
    "WARNING": WARNING,
    "ERROR": ERROR,
    "CRITICAL": CRITICAL,
    "FATAL": CRITICAL,
}

# Codes for known exceptions, in ascending priority; unknown names map to 0.
EXCEPTION_CODES = {
    "RuntimeException": 1,
    "SocketTimeoutException": 2,
    "NullPointerException": 3,
    "SystemOverloadException": 4,
}

# Circuit-breaker state codes, and the error rate thresholds above which the breaker should trip.
BREAKER_CODES = {"closed": 0, "half-open": 1, "open": 2}
UNKNOWN_BREAKER_STATE = -1
HALF_OPEN_ERROR_RATE = 0.2
OPEN_ERROR_RATE = 0.4

# Label abbreviations used in the narrow feed's episode ids.
ID_ABBREVIATIONS = {"LS": "LATENCY_SPIKE", "CS": "CACHE_STAMPEDE"}

_EPISODE_ID_PATTERN = r"(?s)\Aep_(\d{5,18})_(.+)\z"


def _map_lookup(key: Column, mapping: Mapping[str, object], default: object) -> Column:
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return coalesce(try_element_at(map_col, key), lit(default))


def severity(level: Column) -> Column:
    """Map a trimmed, uppercase log level to a severity from 0 to 4."""
    return _map_lookup(level, SEVERITIES, 0)


def exception_code(exception: Column) -> Column:
    """Map a trimmed exception name to a code from 0 to 4 (case-sensitive)."""
    return _map_lookup(exception, EXCEPTION_CODES, 0)


def breaker_code(state: Column) -> Column:
    """Map a reported breaker state to its code, ignoring case; padded values map to unknown."""
    return _map_lookup(lower(state), BREAKER_CODES, UNKNOWN_BREAKER_STATE)


def expected_breaker_code(error_rate: Column) -> Column:
    """Return the expected breaker state code for an error rate."""
    return (
        when(error_rate.isNull(), UNKNOWN_BREAKER_STATE)
        .when(error_rate > OPEN_ERROR_RATE, BREAKER_CODES["open"])
        .when(error_rate > HALF_OPEN_ERROR_RATE, BREAKER_CODES["half-open"])
        .otherwise(BREAKER_CODES["closed"])
    )


def parse_episode_number(episode_id: Column | str) -> Column:
    """Extract the number from an id such as ``ep_20417_SLOW_QUERIES``; null if malformed."""
    return regexp_extract(episode_id, _EPISODE_ID_PATTERN, 1).try_cast("long")


def parse_episode_label(episode_id: Column | str) -> Column:
    """Extract the label suffix from an episode id, expanding abbreviations; null if malformed."""
    suffix = nullif(regexp_extract(episode_id, _EPISODE_ID_PATTERN, 2), lit(""))
    return _map_lookup(suffix, ID_ABBREVIATIONS, suffix)
