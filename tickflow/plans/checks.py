"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

The SQL files in ``sql/`` are independent statements of the results over
the raw tables (registered as views under their table names). Several jobs
compute the same result by different routes (a batch aggregate, a streaming
final state, a replay with restarts), so they share one statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).resolve().parent / "sql"

# job name -> SQL file stem
QUERY_SQL = {
    "arrival_sliding_totals": "arrival_sliding_totals",
    "arrival_time_windows": "arrival_time_windows",
    "arrival_tumbling_volume": "arrival_tumbling_volume",
    "assign_event_time": "assign_event_time",
    "daily_symbol_totals": "daily_symbol_totals",
    "decode_outcome_counts": "decode_outcome_counts",
    "decode_tick_arrays": "decode_tick_arrays",
    "decode_ticks": "decode_ticks",
    "event_time_volume": "event_time_volume",
    "flatten_ticks": "flatten_ticks",
    "gain_loss_average": "gain_loss_average",
    "late_tick_counts": "late_tick_counts",
    "normalize_volume": "normalize_volume",
    "null_event_time_count": "null_event_time_count",
    "project_volume": "project_volume",
    "reject_bad_messages": "reject_bad_messages",
    "simple_moving_average": "simple_moving_average",
    "sliding_totals": "sliding_totals",
    "symbol_totals": "symbol_totals",
    "tumbling_totals": "tumbling_totals",
    "window_analysis_summary": "window_analysis_summary",
    "window_volume": "window_volume",
    "landed_flat_ticks": "landed_flat_ticks",
    "landed_ticks_to_flat": "landed_flat_ticks",
    "read_message_stream": "message_text",
    "ingest_tick_messages": "message_ticks",
    "ingest_array_messages": "array_message_ticks",
    "event_time_volume_job": "message_event_time_volume",
    "volume_updates_restart": "message_event_time_volume",
    "volume_results_upsert": "message_event_time_volume",
    "checkpointed_updates": "event_time_volume",
    "replay_event_time_volume": "event_time_volume",
    "stream_outcome_counts": "decode_outcome_counts",
    "format_report": "format_report",
    "volume_arrival_report": "volume_arrival_report",
    "volume_stream_report": "volume_stream_report",
    "array_volume_arrival_report": "array_volume_arrival_report",
}


def sql_for(name: str) -> str:
    """The DuckDB statement of what job ``name`` returns."""
    return (SQL_FOLDER / f"{QUERY_SQL[name]}.sql").read_text()
