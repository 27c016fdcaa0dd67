"""DuckDB SQL reference queries for the exclusion jobs."""

EXCLUDE_KEYS = """
SELECT message_id, sent_at, call_id, call_source FROM call_feed
WHERE NOT EXISTS (
    SELECT 1 FROM call_exclusions listed
    WHERE list_name = 'opt_out' AND listed.call_id IS NOT DISTINCT FROM call_feed.call_id)
"""

EXCLUDE_KEYS_MULTI = """
SELECT call_id, call_start_time, hotel_id, core_topic FROM calls
WHERE NOT EXISTS (SELECT 1 FROM call_exclusions WHERE call_id = calls.call_id)
  AND NOT EXISTS (SELECT 1 FROM call_scores WHERE call_id = calls.call_id)
  AND NOT EXISTS (SELECT 1 FROM call_outcomes WHERE call_id = calls.call_id)
"""
