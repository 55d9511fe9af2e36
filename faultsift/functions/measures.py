"""Valid ranges, precision and derived metrics for the telemetry measures."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide, when

from faultsift.schemas import MEASURES

# Measures that are ratios in [0, 1], and measures that are integer counts.
RATIO_MEASURES = (
    "cache_hit_rate",
    "cache_miss_rate",
    "cpu_saturation",
    "db_connection_pool",
    "error_rate",
    "http_4xx_rate",
    "http_5xx_rate",
    "iops_utilization",
    "memory_utilization",
    "upstream_timeout_rate",
)
COUNT_MEASURES = (
    "active_connections",
    "network_errors",
    "queue_lag",
    "thread_pool_queue",
)

# All measures must be non-negative; these also have an upper limit.
UPPER_LIMITS = {**dict.fromkeys(RATIO_MEASURES, 1), "cpu_utilization": 100}

# Number of decimal places reported for each measure.
DECIMALS = {
    **dict.fromkeys(MEASURES, 2),
    **dict.fromkeys(RATIO_MEASURES, 4),
    **dict.fromkeys(COUNT_MEASURES, 0),
    "retry_count_per_request": 4,
    "heap_mb": 1,
}

# Single-queue database model: capacity in queries per second, idle latency and saturation load.
DB_CAPACITY_RPS = 250
DB_SERVICE_MS = 20
DB_MAX_LOAD = 0.98

# A p99 latency above this multiple of the median counts as a spike.
SPIKE_RATIO = 5


def out_of_range(name: str) -> Column:
    """Return 1 if the measure is strictly outside its valid range, otherwise 0."""
    upper_clause = (
        f" OR `{name}` > {UPPER_LIMITS[name]}" if name in UPPER_LIMITS else ""
    )
    return expr(f"IF(`{name}` < 0{upper_clause}, 1, 0)")


def clip_and_round_measure(name: str) -> Column:
    """Clip the measure to its valid range and round half-even to its precision, preserving nulls.

    ``bround`` converts to decimal internally, so it is skipped for values that are already rounded.
    """
    limit = UPPER_LIMITS.get(name)
    decimals = DECIMALS[name]
    upper_clause = f"WHEN `{name}` > {limit} THEN {limit}D" if limit else ""
    return expr(f"""CASE WHEN `{name}` < 0 THEN 0D {upper_clause}
                 WHEN rint(`{name}` * 1e{decimals}) / 1e{decimals} = `{name}` THEN `{name}`
                 ELSE bround(`{name}`, {decimals}) END""")


def db_load(rps: Column, miss_rate: Column) -> Column:
    """Return database utilization from cache misses, capped at the saturation load."""
    load = rps * miss_rate / DB_CAPACITY_RPS
    return when(load < 0, 0.0).when(load > DB_MAX_LOAD, DB_MAX_LOAD).otherwise(load)


def expected_db_latency(load: Column) -> Column:
    """Return expected query latency in milliseconds at the given load, including queueing time."""
    return DB_SERVICE_MS / (1 - load)


def tail_ratio(p99: Column | str, p50: Column | str) -> Column:
    """Return the ratio of tail latency to median latency, or null if the median is 0."""
    return try_divide(p99, p50)
