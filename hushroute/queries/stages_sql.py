"""DuckDB SQL equivalents of the file-based job queries."""

from hushroute.queries.inputs_sql import (
    PARSED_VISITS,
    likelihoods,
    build_one_hot_columns,
    build_study_ctes,
    trips,
)

RAW_VISITS = f"WITH {PARSED_VISITS} SELECT * EXCLUDE (file_name) FROM parsed_visits"

ROWS_PER_FILE_AND_STATUS = f"""
WITH {PARSED_VISITS}
SELECT file_name,
    CASE WHEN taxi_id IS NULL THEN 'no_taxi'
        WHEN (day_no BETWEEN 1 AND 7) IS NOT TRUE THEN 'bad_day'
        WHEN (time_slot BETWEEN 0 AND 47) IS NOT TRUE THEN 'bad_slot'
        WHEN zone_code IS NULL THEN 'unknown_zone'
        ELSE 'accepted' END AS status,
    count(*) AS row_count
FROM parsed_visits LEFT JOIN zone_codes ON dest = zone_code
GROUP BY ALL
"""

NOISE_STAGE = "SELECT * FROM noisy_trips_wide"

CLEANED_NOISE_STAGE = f"WITH {build_study_ctes(15)} SELECT * FROM usable"

ROWS_PER_FORMAT = f"""
WITH {build_study_ctes(5)}
SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS file_format, * FROM usable
"""

TRUE_ROUTES = f"""
WITH {PARSED_VISITS}, {trips(15, "parsed_visits")}
SELECT {build_one_hot_columns(15)}, prob FROM route_totals
"""

LIKELIHOOD_TABLE = f"""
WITH {likelihoods(5)}
SELECT noise_start, origin_start, noise_end, origin_end, prob FROM likelihoods
"""

LIKELIHOOD_TOTALS = f"""
WITH {likelihoods(15)}
SELECT origin_start, origin_end,
    count(*) AS pairs, sum(prob) AS prob_sum, sum(ln(prob)) AS log_prob_sum
FROM likelihoods GROUP BY ALL
"""
