"""Reference SQL for the jobs in `study_reports`."""

from tapcast.domain import LEARNERS
from tapcast.plans.shared_sql import expand_template

_VOTES = """steps AS (
    SELECT step_no, feature_group, (sum(count(*)) OVER (ORDER BY step_no))::INT AS n_features
    FROM feature_groups GROUP BY 1, 2),
ablation AS (
    SELECT *, CASE WHEN row_number() OVER w = 1 THEN rmse + mae IS NOT NULL
        ELSE coalesce(rmse < lag(rmse) OVER w AND mae < lag(mae) OVER w, false) END AS eff
    FROM (SELECT DISTINCT * FROM study_results WHERE study = 'ablation') JOIN steps ON entry_name = feature_group
    WINDOW w AS (PARTITION BY site_id, learner ORDER BY step_no)),
votes AS (
    SELECT site_id, step_no, feature_group, n_features, count(*)::INT AS n_learners,
        sum(eff::INT)::INT AS n_effective, n_effective > n_learners / 2 AS consensus
    FROM ablation GROUP BY 1, 2, 3, 4)"""

_BENCHMARK = "benchmarks AS (SELECT DISTINCT * FROM study_results WHERE study = 'benchmark' AND entry_name = 'all')"

_IMPORTANCE = """scores AS (
    SELECT DISTINCT site_id, entry_name AS feature, score AS importance FROM study_results
    WHERE study = 'importance' AND learner = 'forest' AND score IS NOT NULL)"""

CONSENSUS_VOTE = f"WITH {_VOTES} SELECT * FROM votes"

CONSENSUS_FEATURES = f"""
WITH {_VOTES},
chosen AS (
    SELECT site_id, step_no, 'vote' AS chosen_by FROM votes JOIN sites USING (site_id) WHERE consensus
    UNION ALL
    SELECT site_id, unnest((SELECT list(step_no) FROM steps)), 'default' FROM sites ANTI JOIN votes USING (site_id))
SELECT site_id, feature, step_no, feature_group, chosen_by
FROM chosen JOIN feature_groups USING (step_no) WHERE feature_group <> 'target_lag1_2_3'"""

_METRICS_TEMPLATE = ", ".join(
    f"max({name}) FILTER (WHERE learner = '@') AS @_{name}"
    for name in ("rmse", "mae", "r2", "eff")
)

ABLATION_CURVES = f"""
WITH {_VOTES} SELECT site_id, step_no, feature_group, {expand_template(_METRICS_TEMPLATE, LEARNERS)} FROM ablation GROUP BY 1, 2, 3"""

BENCHMARK_MATRIX = f"""
WITH {_BENCHMARK}
SELECT site_id, metric, {expand_template("max(value) FILTER (WHERE learner = '@') AS @", LEARNERS)},
    count(value)::INT AS n_learners, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
    quantile_cont(value, 0.25) AS q25, median(value) AS median, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM (SELECT site_id, learner, unnest(['r2', 'rmse']) AS metric, unnest([r2, rmse]) AS value FROM benchmarks)
WHERE learner IN ({expand_template("'@'", LEARNERS)}) GROUP BY 1, 2"""

STUDY_SUMMARY = f"""
WITH {_VOTES}, {_BENCHMARK},
curves AS (
    SELECT site_id, list(rmse ORDER BY step_no) AS curve FROM ablation
    WHERE learner = 'forest' AND rmse IS NOT NULL GROUP BY 1)
SELECT site_id, learner AS best_learner, rmse AS best_rmse, r2 AS best_r2,
    100 * (curve[1] - curve[-1]) / nullif(curve[1], 0) AS improvement_pct
FROM benchmarks LEFT JOIN curves USING (site_id) WHERE rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY rmse, learner) = 1"""

TOP_FEATURES_PER_SITE = f"""
WITH {_IMPORTANCE}
SELECT *, (row_number() OVER (PARTITION BY site_id ORDER BY importance DESC, feature))::INT AS importance_rank
FROM scores QUALIFY importance_rank <= 15"""

IMPORTANCE_MATRIX = f"""
WITH {_IMPORTANCE},
leaders AS (
    SELECT feature, (row_number() OVER (ORDER BY round(avg(importance), 9) DESC, feature))::INT AS overall_rank,
        count(*) AS n_sites, avg(importance) AS mean_importance
    FROM scores GROUP BY 1 QUALIFY overall_rank <= 20)
SELECT * FROM (SELECT unnest((SELECT list(DISTINCT site_id) FROM scores)) AS site_id, * FROM leaders)
LEFT JOIN scores USING (site_id, feature)"""

TUNING_LEADERBOARD = """
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY score, entry_name, learner))::INT AS trial_rank,
    entry_name AS trial, learner, score AS validation_mse, trial_rank = 1 AS is_best
FROM (SELECT DISTINCT * FROM study_results WHERE study = 'tuning' AND score IS NOT NULL) QUALIFY trial_rank <= 20"""
