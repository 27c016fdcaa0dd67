"""DuckDB reference queries for the exact comparison jobs."""

from callcast.domain.rules_sql import FLAGGED, SCORED_CALLS, WEEKDAY, auc_sql

ALIGN_PREDICTIONS = f"""
SELECT call_id, core_topic AS actual_results, glm_score, rf_score,
       (glm_score > 0.6::DOUBLE)::INT AS glm_predictions, (rf_score > 0.5)::INT AS rf_predictions
FROM (SELECT call_id, core_topic, score AS glm_score FROM {SCORED_CALLS} WHERE model_name = 'glm')
FULL JOIN (SELECT call_id, core_topic, score AS rf_score FROM {SCORED_CALLS} WHERE model_name = 'rf')
    USING (call_id, core_topic)
"""

COMPARE_MODELS = f"""
SELECT actual_results, count(*) AS n, sum(glm_predictions)::BIGINT AS glm_predictions,
       sum(rf_predictions)::BIGINT AS rf_predictions,
       count(*) FILTER (glm_predictions <> rf_predictions) AS disagreements
FROM ({ALIGN_PREDICTIONS}) WHERE glm_score IS NOT NULL AND rf_score IS NOT NULL
GROUP BY actual_results
"""

SEGMENT_REPORT = f"""
SELECT model_name, ['source_day', 'source', 'day', 'total'][grouping(call_source, call_start_day) + 1] AS breakdown,
       call_source, call_start_day,
       count(*) FILTER (flagged AND core_topic = 1) AS tp, count(*) FILTER (flagged AND core_topic = 0) AS fp,
       count(*) FILTER (NOT flagged AND core_topic = 0) AS tn, count(*) FILTER (NOT flagged AND core_topic = 1) AS fn
FROM (SELECT *, {WEEKDAY} AS call_start_day, {FLAGGED} AS flagged FROM {SCORED_CALLS})
GROUP BY model_name, CUBE (call_source, call_start_day)
"""

AUC_BY_HOTEL = f"""
SELECT model_name, hotel_id, hotel_name, property_type, n, positives, auc
FROM {auc_sql(SCORED_CALLS, "model_name, hotel_id")} LEFT JOIN hotels USING (hotel_id)
WHERE hotel_id IS NOT NULL
"""

WEEKLY_PERFORMANCE = f"""
WITH weekly AS (
    SELECT model_name, date_trunc('week', call_start_time)::DATE AS week_start, score, core_topic
    FROM {SCORED_CALLS} WHERE call_start_time IS NOT NULL
), pooled AS (
    SELECT * REPLACE (week_start + unnest([0, 7, 14, 21]) AS week_start) FROM weekly
), losses AS (
    SELECT model_name, week_start, avg(-ln(greatest(if(core_topic = 1, score, 1 - score), 1e-15))) AS log_loss
    FROM weekly GROUP BY model_name, week_start
)
SELECT model_name, week_start, own.n, own.auc, four.auc AS auc_4_weeks, log_loss
FROM {auc_sql("weekly", "model_name, week_start")} own
JOIN {auc_sql("pooled", "model_name, week_start")} four USING (model_name, week_start)
JOIN losses USING (model_name, week_start)
"""

GAINS_BY_DECILE = f"""
WITH placed AS (
    SELECT *, (1 + 10 * (rank() OVER (PARTITION BY model_name ORDER BY score DESC) - 1)
                   // count(*) OVER (PARTITION BY model_name))::INT AS decile
    FROM {SCORED_CALLS}
), deciles AS (
    SELECT model_name, decile, count(*) AS n, sum(core_topic)::BIGINT AS positives, min(score) AS min_score
    FROM placed GROUP BY model_name, decile
)
SELECT *,
       sum(positives) OVER (model ORDER BY decile) / nullif(sum(positives) OVER model, 0) AS captured_share,
       (positives / n) / nullif(sum(positives) OVER model / sum(n) OVER model, 0) AS lift
FROM deciles WINDOW model AS (PARTITION BY model_name)
"""

CALIBRATION_TABLE = f"""
SELECT model_name, (SELECT max(i) FROM range(10) bands(i) WHERE score >= i / 10)::INT AS band, count(*) AS n,
       avg(score) AS mean_score, avg(core_topic) AS core_rate, avg(pow(score - core_topic, 2)) AS brier
FROM {SCORED_CALLS} GROUP BY model_name, band
"""

# A call's placement count is its overall midrank minus its within-class midrank, doubled to keep it an integer.
AUC_DIFFERENCE_TEST = f"""
WITH shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, call_id, a.core_topic,
           unnest([1, -1]) AS side, unnest([a.score, b.score]) AS score
    FROM {SCORED_CALLS} a JOIN {SCORED_CALLS} b USING (call_id) WHERE a.model_name < b.model_name
), placed AS (
    SELECT *, rank() OVER everyone + count(*) OVER everyone - rank() OVER own - count(*) OVER own AS outscored
    FROM shared
    WINDOW everyone AS (PARTITION BY model_a, model_b, side ORDER BY score),
           own AS (PARTITION BY model_a, model_b, side, core_topic ORDER BY score)
), per_call AS (
    SELECT model_a, model_b, core_topic, sum(outscored) FILTER (side = 1) AS a, sum(outscored) FILTER (side = -1) AS b
    FROM placed GROUP BY model_a, model_b, call_id, core_topic
), pairs AS (
    SELECT model_a, model_b,
           count(*) FILTER (core_topic = 1) AS positives, count(*) FILTER (core_topic = 0) AS negatives,
           avg(a) FILTER (core_topic = 1) / (2 * negatives) AS auc_a,
           avg(b) FILTER (core_topic = 1) / (2 * negatives) AS auc_b,
           sqrt(var_samp(a - b) FILTER (core_topic = 1) / pow(2 * negatives, 2) / positives
                + var_samp(a - b) FILTER (core_topic = 0) / pow(2 * positives, 2) / negatives) AS std_error
    FROM per_call GROUP BY model_a, model_b
)
SELECT model_a, model_b, positives + negatives AS n, auc_a, auc_b, std_error,
       (auc_a - auc_b) / nullif(std_error, 0) AS z
FROM pairs WHERE positives >= 2 AND negatives >= 2
"""
