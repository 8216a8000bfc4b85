"""DuckDB reference SQL for the ``evaluation`` queries with exact results."""

from riskframe.queries.common_sql import null_if_nan

_SCORED_POLICIES = f"""(SELECT periodo, tipcandes, prob_f AS score, coalesce(nro_siniestros > 0, false) AS y
    FROM policies WHERE {null_if_nan("prob_f")} IS NOT NULL)"""


def auc_by_group(group_by: str) -> str:
    """Return SQL for class counts, mean score and rank-sum (Mann-Whitney) AUC, grouped by a column or constant."""
    return f"""(
        SELECT {group_by}, count(*) FILTER (y) AS n_positive, count(*) FILTER (NOT y) AS n_negative,
               avg(score) AS mean_score,
               (sum(midrank) FILTER (y) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS midrank FROM {_SCORED_POLICIES})
        GROUP BY ALL)"""


THRESHOLD_FLAGS = f"SELECT row_id, p_auto, coalesce({null_if_nan('prob')} >= 0.5, false)::INT AS flag FROM churn_scores"

THRESHOLD_METRICS = f"""
SELECT step_no, cutoff, count(*) FILTER (score >= cutoff) AS n_predicted,
       coalesce(avg((score >= cutoff)::INT) FILTER (y), 0) AS recall_score,
       coalesce(avg(((score >= cutoff) = y)::INT), 0) AS accuracy_score,
       coalesce(avg(y::INT) FILTER (score >= cutoff), 0) AS precision_score
FROM (SELECT *, step_no::DOUBLE / 100 AS cutoff
      FROM (SELECT score, y, unnest(range(100))::INT AS step_no
            FROM (SELECT score, y FROM {_SCORED_POLICIES} UNION ALL SELECT NULL, NULL)))
GROUP BY ALL
"""

ROC_CURVE = f"""
WITH points AS (
    SELECT row_number() OVER w - 1 AS point_no, score, (sum(positives) OVER w)::BIGINT AS n_true_positive,
           (sum(negatives) OVER w)::BIGINT AS n_false_positive
    FROM (SELECT score, count(*) FILTER (y) AS positives, count(*) FILTER (NOT y) AS negatives
          FROM {_SCORED_POLICIES} GROUP BY score UNION ALL SELECT NULL, 0, 0)
    WINDOW w AS (ORDER BY score DESC NULLS FIRST))
SELECT *, n_true_positive / nullif(max(n_true_positive) OVER (), 0) AS tpr,
       n_false_positive / nullif(max(n_false_positive) OVER (), 0) AS fpr
FROM points
"""

AUC_GINI = f"SELECT n_positive, n_negative, auc, 2 * auc - 1 AS gini FROM {auc_by_group('true')}"

AUC_BY_MONTH = f"SELECT * FROM {auc_by_group('periodo')}"

RESERVE_RMSE = f"""
SELECT floor(periodo / 100)::INT AS period_year, count(*) AS n_rows,
       sqrt(avg(pow(mto_reserva - mto_siniestro, 2))) AS rmse
FROM policies WHERE {null_if_nan("mto_reserva")} > 0 AND {null_if_nan("mto_siniestro")} IS NOT NULL GROUP BY 1
"""
