"""DuckDB SQL equivalents of the streaming jobs' output after all input has been processed."""

from hushroute.queries.inputs_sql import CAMPAIGN_REPORTS, utc

DAILY_INTAKE = f"""
SELECT {utc("received_at")}::DATE AS received_day,
    CASE WHEN dest_size IS NULL THEN 'unknown_campaign'
        WHEN noise_start IS NULL OR noise_end IS NULL THEN 'missing_bits'
        WHEN length(noise_start) <> dest_size OR length(noise_end) <> dest_size THEN 'wrong_width'
        WHEN NOT regexp_full_match(noise_start || noise_end, '[01]+') THEN 'bad_character'
        ELSE 'accepted' END AS status,
    count(DISTINCT report_id) AS reports
FROM device_reports LEFT JOIN campaigns USING (campaign_id)
GROUP BY ALL
"""

CAMPAIGN_HISTOGRAMS = f"""
WITH {CAMPAIGN_REPORTS}
SELECT campaign_id, noise_start, noise_end, count(*) AS reports FROM accepted_reports GROUP BY ALL
"""

DAILY_DEPARTURES = f"""
WITH {CAMPAIGN_REPORTS}
SELECT campaign_id, {utc("sent_at")}::DATE AS sent_day, zone_code, count(*) AS reports,
    count(*) FILTER (noise_start[zone_pos] = '1') AS ones,
    (ones - reports * q) / (p - q) AS departures
FROM accepted_reports JOIN zone_codes ON zone_pos <= dest_size
WHERE abs(epoch_us(sent_at) - epoch_us(received_at)) <= 86_400_000_000
GROUP BY campaign_id, sent_day, zone_code, p, q
"""

BUDGET_ALERTS = f"""
WITH {CAMPAIGN_REPORTS},
running AS (
    SELECT taxi_id, report_id, received_at,
        count(*) OVER account AS reports, sum(cost) OVER account AS spent
    FROM known_reports WHERE taxi_id IS NOT NULL
    WINDOW account AS (PARTITION BY taxi_id ORDER BY received_at, report_id)
)
SELECT * REPLACE ({utc("received_at")} AS received_at) FROM running WHERE spent > 100
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY reports) = 1
"""
