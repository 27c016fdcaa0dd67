"""DuckDB reference queries for the exact curve and threshold jobs."""

from callcast.domain.rules_sql import LATEST_SCORES, SCORED_CALLS, auc_sql

_POINTS = f"""(
    SELECT model_name, cutoff,
           sum(pos) OVER at_or_above::BIGINT AS tp, sum(neg) OVER at_or_above::BIGINT AS fp,
           sum(pos) OVER model::BIGINT AS positives, sum(neg) OVER model::BIGINT AS negatives
    FROM (SELECT model_name, score AS cutoff, sum(core_topic) AS pos, sum(1 - core_topic) AS neg
          FROM {SCORED_CALLS} GROUP BY model_name, score
          UNION ALL
          SELECT DISTINCT model_name, 'infinity'::DOUBLE, 0, 0 FROM {SCORED_CALLS})
    WINDOW model AS (PARTITION BY model_name), at_or_above AS (PARTITION BY model_name ORDER BY cutoff DESC)
)"""

_CONFUSION = "tp, fp, negatives - fp AS tn, positives - tp AS fn"
_RATES = "tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr"

CUTOFF_COUNTS = f"SELECT model_name, cutoff, {_CONFUSION} FROM {_POINTS}"

ROC_CURVE = f"SELECT model_name, cutoff, {_CONFUSION}, {_RATES} FROM {_POINTS}"

ROC_CUTOFF_GRID = f"""
SELECT model_name, step::INT AS step, step / 10 AS cutoff, {_CONFUSION}, {_RATES}
FROM (SELECT model_name, step,
             count(*) FILTER (core_topic = 1 AND score >= step / 10) AS tp,
             count(*) FILTER (core_topic = 0 AND score >= step / 10) AS fp,
             count(*) FILTER (core_topic = 1) AS positives, count(*) FILTER (core_topic = 0) AS negatives
      FROM (SELECT *, unnest(range(11)) AS step FROM {SCORED_CALLS})
      GROUP BY model_name, step)
"""

ROC_VS_CHANCE = f"""
SELECT model_name, positives, n - positives AS negatives, auc, auc - 0.5 AS auc_over_chance, max_gap
FROM {auc_sql(SCORED_CALLS, "model_name")}
JOIN (SELECT model_name, max(tpr - fpr) AS max_gap FROM ({ROC_CURVE}) GROUP BY model_name) USING (model_name)
"""

PRECISION_RECALL_CURVE = f"""
SELECT model_name, cutoff, tp + fp AS flagged, tp, tp / (tp + fp) AS precision, tp / nullif(positives, 0) AS recall,
       2 * tp / (tp + fp + positives) AS f1,
       max(tp / (tp + fp)) OVER (PARTITION BY model_name ORDER BY cutoff) AS best_precision
FROM {_POINTS} WHERE isfinite(cutoff)
"""

# From each hull vertex, the next vertex is the point with the steepest slope; ties go to the farthest point.
ROC_CONVEX_HULL = f"""
WITH RECURSIVE points AS MATERIALIZED (SELECT * FROM {_POINTS} WHERE positives > 0 AND negatives > 0),
corners AS (
    SELECT model_name, 1 AS corner, cutoff, tp, fp FROM points WHERE isinf(cutoff)
    UNION ALL
    SELECT here.model_name, corner + 1, there.cutoff, there.tp, there.fp
    FROM corners here JOIN points there ON there.model_name = here.model_name AND there.cutoff < here.cutoff
    QUALIFY row_number() OVER (
        PARTITION BY here.model_name
        ORDER BY (there.tp - here.tp) / (there.tp - here.tp + there.fp - here.fp) DESC, there.cutoff) = 1
)
SELECT * FROM corners
"""

SELECT_THRESHOLD = f"""
SELECT model_name, max_fpr_percent, cutoff, tp, fp, {_RATES}
FROM (SELECT *, unnest([1, 5, 10, 25]) AS max_fpr_percent FROM {_POINTS})
WHERE positives > 0 AND negatives > 0 AND 100 * fp <= max_fpr_percent * negatives
QUALIFY row_number() OVER (PARTITION BY model_name, max_fpr_percent ORDER BY tp DESC, cutoff DESC) = 1
"""

COST_OPTIMAL_THRESHOLD = f"""
SELECT model_name, fp_cost, fn_cost, cutoff, fp, fn, total_cost,
       arg_min(total_cost, cutoff) FILTER (cutoff > 0.6::DOUBLE) OVER (PARTITION BY model_name, fp_cost, fn_cost)
           AS default_cost
FROM (SELECT *, positives - tp AS fn, fp_cost * fp + fn_cost * fn AS total_cost
      FROM (SELECT *, unnest([1, 1, 3]) AS fp_cost, unnest([1, 3, 1]) AS fn_cost FROM {_POINTS}))
QUALIFY row_number() OVER (PARTITION BY model_name, fp_cost, fn_cost ORDER BY total_cost, cutoff DESC) = 1
"""

DAILY_CAPACITY_FLAGS = f"""
SELECT model_name, call_id, call_start_time::DATE AS call_date,
       row_number() OVER (PARTITION BY model_name, call_date ORDER BY score DESC, call_id) AS day_rank,
       count(*) OVER (PARTITION BY model_name, call_date) AS day_calls, score, core_topic
FROM {LATEST_SCORES} JOIN calls USING (call_id)
WHERE call_start_time IS NOT NULL
QUALIFY day_rank <= ceil(day_calls / 10)
"""
