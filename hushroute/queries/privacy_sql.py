"""DuckDB reference queries for the report summaries, noise audits and exposure metrics."""

from hushroute.queries.inputs_sql import (
    CAMPAIGN_REPORTS,
    likelihood,
    priors,
    build_study_ctes,
)

_LABELLED_BITS = f"""{build_study_ctes(15)},
labelled_bits AS (
    SELECT *, (noise_start || noise_end)[bit_no]::INTEGER AS value,
        bit_no IN (start_pos, 15 + end_pos) AS true_bit, if(true_bit, 0.5::DOUBLE, exp(-1)) AS mean
    FROM (
        SELECT *, unnest(generate_series(1, 30))::INTEGER AS bit_no
        FROM (SELECT *, row_number() OVER () AS row_no FROM labelled)
    )
)"""

REPORT_HISTOGRAM = f"WITH {build_study_ctes(15)} SELECT * FROM histogram"

DISTINCT_REPORTS = (
    f"WITH {build_study_ctes(5)} SELECT noise_start, noise_end FROM histogram"
)

REPORT_SUMMARY = f"""
WITH {CAMPAIGN_REPORTS},
valid AS (
    SELECT campaign_id, count(*) AS reports, count(DISTINCT (noise_start, noise_end)) AS pairs
    FROM accepted_reports GROUP BY ALL
)
SELECT campaign_id, count(report_id) AS deliveries, count(DISTINCT report_id) AS reports,
    least(min(length(noise_start)), min(length(noise_end)))::INTEGER AS min_width,
    greatest(max(length(noise_start)), max(length(noise_end)))::INTEGER AS max_width,
    coalesce(max(valid.reports), 0) AS valid_reports, coalesce(max(pairs), 0) AS distinct_pairs
FROM campaigns LEFT JOIN device_reports USING (campaign_id) LEFT JOIN valid USING (campaign_id)
GROUP BY campaign_id
"""

BIT_RATES = f"""
WITH {_LABELLED_BITS}
SELECT if(bit_no <= 15, 'start', 'end') AS side, (bit_no - 1) % 15 + 1 AS zone_pos, true_bit,
    count(*) AS bit_total, sum(value)::BIGINT AS ones, avg(value) AS rate,
    (sum(value) - count(*) * mean) / sqrt(count(*) * mean * (1 - mean)) AS z_score
FROM labelled_bits GROUP BY bit_no, true_bit, mean
"""

BIT_CORRELATIONS = f"""
WITH {_LABELLED_BITS},
residuals AS MATERIALIZED (
    SELECT row_no, bit_no, (value - mean) / sqrt(mean * (1 - mean)) AS residual FROM labelled_bits
)
SELECT a.bit_no AS bit_a, b.bit_no AS bit_b, avg(a.residual * b.residual) AS correlation,
    correlation * sqrt(count(*)) AS z_score
FROM residuals a JOIN residuals b ON a.row_no = b.row_no AND a.bit_no < b.bit_no
GROUP BY a.bit_no, b.bit_no
"""

DEVICE_BIT_SCORES = f"""
WITH {CAMPAIGN_REPORTS}
SELECT taxi_id, count(*) AS reports,
    sum(len(regexp_extract_all(noise_start || noise_end, '1')))::BIGINT AS ones,
    sum(2 * (p + (dest_size - 1) * q)) AS expected_ones,
    (ones - expected_ones)
        / sqrt(sum(2 * (p * (1 - p) + (dest_size - 1) * q * (1 - q)))) AS z_score,
    abs(z_score) > 5 AS flagged
FROM accepted_reports WHERE taxi_id IS NOT NULL GROUP BY taxi_id
"""

BUDGET_PER_TAXI = f"""
WITH {CAMPAIGN_REPORTS}
SELECT taxi_id, count(*) AS reports, sum(2 * epsilon) AS stated_budget, sum(cost) AS real_budget,
    count(*) FILTER (cost > 2 * epsilon) AS understated_reports
FROM known_reports WHERE taxi_id IS NOT NULL GROUP BY taxi_id
"""

HOME_ZONE_EXPOSURE = f"""
WITH {CAMPAIGN_REPORTS},
scores AS (
    SELECT taxi_id, zone_code, count(*) AS reports,
        round(sum(
            (noise_start[zone_pos]::INTEGER + noise_end[zone_pos]::INTEGER)
            * ln(p * (1 - q) / (q * (1 - p)))
        ), 6) AS score
    FROM accepted_reports JOIN zone_codes ON zone_pos <= dest_size
    WHERE dest_size = 25 AND taxi_id IS NOT NULL GROUP BY ALL
),
guessed AS (
    SELECT taxi_id, reports, first(zone_code ORDER BY score DESC, zone_code) AS guessed_zone
    FROM scores GROUP BY ALL
),
usual AS (
    SELECT taxi_id, first(dest ORDER BY visits DESC, dest) AS usual_zone
    FROM (
        SELECT taxi_id, dest, count(*) AS visits
        FROM taxi_visits JOIN zone_codes ON dest = zone_code GROUP BY ALL
    )
    GROUP BY taxi_id
)
SELECT *, guessed_zone = usual_zone AS exposed FROM guessed LEFT JOIN usual USING (taxi_id)
"""

DECODED_REPORTS = f"""
WITH {CAMPAIGN_REPORTS}, {priors(25)},
scored AS MATERIALIZED (
    SELECT report_id, zone_pos,
        {likelihood("noise_start", "zone_pos", "p", "q")} AS as_start,
        {likelihood("noise_end", "zone_pos", "p", "q")} AS as_end
    FROM accepted_reports JOIN zone_codes ON zone_pos <= dest_size
),
joint AS (
    SELECT s.report_id, start_zone, end_zone, prior * s.as_start * e.as_end AS weight
    FROM priors JOIN scored s ON s.zone_pos = start_pos
        JOIN scored e ON e.zone_pos = end_pos AND e.report_id = s.report_id
),
posteriors AS (
    SELECT * EXCLUDE (weight), weight / sum(weight) OVER (PARTITION BY report_id) AS posterior
    FROM joint
)
SELECT * FROM posteriors
QUALIFY row_number() OVER (
    PARTITION BY report_id ORDER BY round(posterior, 9) DESC, start_zone, end_zone
) = 1
"""
