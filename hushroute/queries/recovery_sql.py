"""DuckDB SQL equivalents of the non-iterative estimators."""

from hushroute.queries.inputs_sql import CAMPAIGN_REPORTS, utc

_ROUTE_SCORES = f"""{CAMPAIGN_REPORTS},
route_scores AS (
    SELECT campaign_id, sent_at, s.zone_code AS start_zone, e.zone_code AS end_zone,
        (noise_start[s.zone_pos]::INTEGER - q) * (noise_end[e.zone_pos]::INTEGER - q)
        / (p - q) ** 2 AS score
    FROM accepted_reports JOIN zone_codes s ON s.zone_pos <= dest_size
        JOIN zone_codes e ON e.zone_pos <= dest_size
)"""

DEBIASED_ROUTES = f"""
WITH {_ROUTE_SCORES}
SELECT *, greatest(estimate, 0)
    / nullif(sum(greatest(estimate, 0)) OVER (PARTITION BY campaign_id), 0) AS prob
FROM (
    SELECT campaign_id, start_zone, end_zone, avg(score) AS estimate,
        stddev_samp(score) / sqrt(count(*)) AS std_error
    FROM route_scores GROUP BY ALL
)
"""

ROUTE_DRIFT = f"""
WITH {_ROUTE_SCORES},
weekly AS (
    SELECT campaign_id, date_trunc('week', {utc("sent_at")})::DATE AS week_start,
        start_zone, end_zone, avg(score) AS estimate
    FROM route_scores WHERE sent_at IS NOT NULL GROUP BY ALL
),
shifted AS (
    SELECT campaign_id, week_start + 7 AS week_start, start_zone, end_zone,
        estimate AS previous_estimate
    FROM weekly
)
SELECT campaign_id, week_start,
    row_number() OVER (
        PARTITION BY campaign_id, week_start
        ORDER BY round(abs(estimate - previous_estimate), 9) DESC, start_zone, end_zone
    )::INTEGER AS change_rank,
    start_zone, end_zone, estimate, previous_estimate
FROM weekly JOIN shifted USING (campaign_id, week_start, start_zone, end_zone)
QUALIFY change_rank <= 5
"""
