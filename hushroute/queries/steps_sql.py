"""DuckDB SQL equivalents of the likelihood and single-iteration EM queries."""

from hushroute.queries.inputs_sql import (
    CAMPAIGN_REPORTS,
    likelihood,
    likelihoods,
    build_one_hot_columns,
    cross_join_routes,
    priors,
    build_study_ctes,
)

_POSTERIORS = """
posteriors AS (
    SELECT *,
        prior * prob / sum(prior * prob) OVER (PARTITION BY noise_start, noise_end) AS posterior
    FROM likelihoods JOIN priors USING (start_pos, end_pos)
)"""

CANDIDATE_ROUTES = f"""
WITH {build_study_ctes(15)}
SELECT {build_one_hot_columns(15)}, count(start_zone) AS trips
FROM {cross_join_routes("(SELECT 1)", 15)} LEFT JOIN labelled USING (start_pos, end_pos)
GROUP BY start_pos, end_pos
"""

UNIFORM_PRIOR = f"WITH {build_study_ctes(15)} SELECT DISTINCT {build_one_hot_columns(15)}, 1 / 225 AS theta FROM labelled"

ENDPOINT_LIKELIHOODS = f"""
WITH {CAMPAIGN_REPORTS},
strings AS (
    SELECT DISTINCT campaign_id, dest_size, p, q, unnest([noise_start, noise_end]) AS bits
    FROM accepted_reports
)
SELECT campaign_id, bits, zone_code, {likelihood("bits", "zone_pos", "p", "q")} AS likelihood
FROM strings JOIN zone_codes ON zone_pos <= dest_size
"""

EXPANDED_REPORTS = f"""
WITH {likelihoods(5)}
SELECT noise_start, noise_end, origin_start, origin_end, reports, start_likelihood, end_likelihood
FROM likelihoods
"""

PAIR_LIKELIHOODS = f"""
WITH {likelihoods(5)}
SELECT noise_start, noise_end, origin_start, origin_end, reports, prob FROM likelihoods
"""

POSTERIORS = f"""
WITH {likelihoods(5)}, {priors(5)}, {_POSTERIORS}
SELECT noise_start, noise_end, start_zone, end_zone, reports, posterior FROM posteriors
"""

UPDATED_WEIGHTS = f"""
WITH {likelihoods(15)}, {priors(15)}, {_POSTERIORS}
SELECT *, max(abs(theta - prior)) OVER () AS step_size
FROM (
    SELECT start_zone, end_zone, prior, sum(reports * posterior) / sum(reports) AS theta
    FROM posteriors GROUP BY ALL
)
"""

FIRST_STEP_SIZE = f"""
WITH {likelihoods(5)},
priors AS (SELECT * FROM {cross_join_routes("(SELECT 1 / 25 AS prior)", 5)}), {_POSTERIORS}
SELECT max(change) AS step_size
FROM (
    SELECT abs(sum(reports * posterior) / sum(reports) - prior) AS change
    FROM posteriors GROUP BY start_pos, end_pos, prior
)
"""
