"""DuckDB reference queries for the final output of the score log streaming jobs."""

from callcast.domain.rules_sql import LATEST_OUTCOMES, LATEST_SCORES, FLAGGED

LIVE_MODEL_REPORT = f"""
SELECT model_name, core_topic AS actual_results, count(*) AS n, count(*) FILTER ({FLAGGED}) AS predictions
FROM {LATEST_SCORES} JOIN {LATEST_OUTCOMES} USING (call_id)
GROUP BY model_name, core_topic
"""

SCORE_HEALTH = f"""
SELECT model_name, period_start, count(*) AS records, count(*) - count(score) AS invalid,
       count(*) FILTER ({FLAGGED}) AS flagged, avg(score) AS mean_score
FROM (SELECT model_name, if(score BETWEEN 0 AND 1, score, NULL) AS score,
             time_bucket(INTERVAL 6 HOUR, scored_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start
      FROM (SELECT DISTINCT * FROM call_scores))
GROUP BY model_name, period_start
"""
