"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Files that read a relation named ``fact`` are completed with the passage-fact
SQL of the watched stations (or of the network) as a common table expression;
checks over the published marts also get ``dim`` (train dimension) and
``summary`` (daily summary).
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).resolve().parent

OVER_WATCHED_FACT = (
    "punctuality_by_day",
    "punctuality_overall",
    "operating_days",
    "daily_passage_summary",
    "trains_per_day_by_direction",
    "avg_trains_per_day",
    "latest_operating_day",
    "check_accepted_values",
)
OVER_NETWORK_FACT = (
    "network_punctuality_by_station_day",
    "network_trains_per_day",
    "cancellation_rates",
    "hourly_departure_profile",
    "station_punctuality_ranking",
    "worst_delays_top10_per_day",
    "punctuality_rollup",
    "rolling_7day_punctuality",
    "train_runs",
    "delay_gain_between_stops",
    "dwell_times",
    "segment_running_times",
)
STANDALONE = (
    "passage_facts",
    "network_passage_facts",
    "load_stations",
    "quarantine_bad_records",
    "scan_stations",
    "train_dimension",
    "stage_announcements",
)

# Over the three published marts: relations named fact, dim and summary.
OVER_PUBLISHED_MARTS = ("check_not_null",)


def sql_text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Complete, self-contained reference SQL for job ``name``."""
    if name in OVER_WATCHED_FACT:
        return f"WITH fact AS ({sql_text('passage_facts')})\n{sql_text(name)}"
    if name in OVER_NETWORK_FACT:
        return f"WITH fact AS ({sql_text('network_passage_facts')})\n{sql_text(name)}"
    if name in OVER_PUBLISHED_MARTS:
        return (
            f"WITH fact AS ({sql_text('passage_facts')}),\n"
            f"dim AS ({sql_text('train_dimension')}),\n"
            f"summary AS ({sql_text('daily_passage_summary')})\n{sql_text(name)}"
        )
    return sql_text(name)


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in OVER_WATCHED_FACT + OVER_NETWORK_FACT + STANDALONE + OVER_PUBLISHED_MARTS}
