"""Independent DuckDB reference queries for testing the ranking jobs."""

from __future__ import annotations

_MODELS = "'alder', 'birch', 'cedar', 'hazel', 'larch', 'maple', 'rowan'"
VALID_RUN_KEY = r"regexp_full_match(run_key, '\d{1,9}_\d{1,9}(_\d{1,9})?')"

LATEST_SCORES = f"""
SELECT dataset, model_name, if(negated, -mase, mase) AS mase FROM run_scores
WHERE model_name IN ({_MODELS}) AND pred_style = 'multipoint' AND starts_with(run_key, '512_')
QUALIFY run_id = max(run_id) OVER (PARTITION BY dataset, model_name) AND isfinite(run_scores.mase)"""

PENDING_RUNS = f"""
WITH sizes AS (SELECT dataset, count(*) AS n_records FROM series_records GROUP BY dataset),
styled AS (SELECT unnest(['multipoint', 'auto_regressive', 'ensemble']) AS pred_style, * FROM sizes)
SELECT * FROM (SELECT unnest([{_MODELS}]) AS model_name, * FROM styled)
ANTI JOIN (FROM run_scores WHERE starts_with(run_key, '512_')) USING (model_name, pred_style, dataset)"""

LEADERBOARD = f"PIVOT ({LATEST_SCORES}) ON model_name IN ({_MODELS}) USING first(mase) GROUP BY dataset"

DATASET_RANKS = f"""
SELECT *, rank() OVER (PARTITION BY dataset ORDER BY mase)::INT AS model_rank FROM ({LATEST_SCORES})
QUALIFY count(*) OVER (PARTITION BY dataset) = 7"""

CRITICAL_DIFFERENCE = f"""
WITH ranks AS (SELECT model_name, count(*) AS n, avg(model_rank) AS mean_rank FROM ({DATASET_RANKS}) GROUP BY ALL)
SELECT a.model_name AS model_a, b.model_name AS model_b, abs(a.mean_rank - b.mean_rank) AS rank_gap,
    2.94832 * sqrt(7 * 8 / (6 * a.n)) AS critical_gap, rank_gap > critical_gap AS differs
FROM ranks AS a JOIN ranks AS b ON a.model_name < b.model_name"""

SCORE_SUMMARY = f"""
SELECT model_name, pred_style, context_len, count(*) AS n_datasets, avg(score) AS mean_mase,
    stddev_samp(score) AS std_mase
FROM (
    SELECT model_name, pred_style, try_cast(split_part(run_key, '_', 1) AS INT) AS context_len, dataset,
        avg(if(negated, -mase, mase)) AS score
    FROM run_scores WHERE isfinite(mase) AND {VALID_RUN_KEY} GROUP BY ALL
)
GROUP BY ALL"""

SCORE_GAP_BANDS = f"""
SELECT dataset, alder - birch AS score_gap,
    CASE WHEN score_gap > 0.7 THEN 'Way Worse' WHEN score_gap > 0.2 THEN 'Worse' ELSE 'Better' END AS band,
    row_number() OVER (ORDER BY score_gap DESC, dataset)::INT AS place
FROM ({LEADERBOARD}) WHERE score_gap > 0.2 OR score_gap <= -0.2"""
