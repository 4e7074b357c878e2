"""DuckDB SQL equivalents of the queries on ground-truth visits."""

from hushroute.queries.inputs_sql import (
    SLOT_OF_WEEK,
    TAXI_WINDOW,
    build_one_hot_columns,
    build_study_ctes,
    trips,
)

_MERGED_STOPS = f"""
merged_stops AS (
    SELECT taxi_id, day_no, time_slot, dest FROM taxi_visits JOIN zone_codes ON dest = zone_code
    WHERE taxi_id IS NOT NULL AND day_no IS NOT NULL AND time_slot IS NOT NULL
    QUALIFY dest IS DISTINCT FROM lag(dest) OVER ({TAXI_WINDOW})
)"""

PROJECTED_VISITS = (
    "SELECT taxi_id, day_no, time_slot, dest AS start_zone FROM taxi_visits"
)

LISTED_VISITS = f"""
{PROJECTED_VISITS} WHERE dest IN (SELECT zone_code FROM zone_codes WHERE zone_pos <= 15)
"""

NEXT_STOPS = f"WITH {trips(15)} SELECT taxi_id, day_no, time_slot, start_zone, end_zone FROM stops"

COMPLETE_TRIPS = f"""
WITH {trips(15)} SELECT taxi_id, day_no, time_slot, start_zone, end_zone FROM trip_rows
"""

ONE_HOT_TRIPS = f"""
WITH {trips()} SELECT taxi_id, day_no, time_slot, start_zone, end_zone, {build_one_hot_columns(25)} FROM trip_rows
"""

ONE_HOT_STUDY_TRIPS = f"""
SELECT taxi_id, day_no, time_slot, start_zone, end_zone, {build_one_hot_columns(15)}
FROM noisy_trips_wide
    LEFT JOIN zone_codes s(start_code, start_pos) ON start_code = start_zone AND start_pos <= 15
    LEFT JOIN zone_codes e(end_code, end_pos) ON end_code = end_zone AND end_pos <= 15
"""

NUMBERED_ROUTE_COUNTS = f"""
WITH {trips()}
SELECT *, row_number() OVER (ORDER BY origin_start, origin_end)::INTEGER AS route_no
FROM (SELECT {build_one_hot_columns(25)}, trips, prob AS origin_prob FROM route_totals)
"""

ROUTE_PROBABILITIES = (
    f"WITH {trips()} SELECT start_zone, end_zone, trips, prob FROM route_totals"
)

NUMBERED_STUDY_ROUTES = f"""
WITH {build_study_ctes(15)}
SELECT origin_start, origin_end, count(*) / sum(count(*)) OVER () AS origin_prob,
    row_number() OVER (ORDER BY origin_start, origin_end)::INTEGER AS route_no
FROM (SELECT {build_one_hot_columns(15)} FROM labelled) GROUP BY origin_start, origin_end
"""

TOP_ROUTES = f"""
WITH {trips()}
SELECT row_number() OVER (ORDER BY trips DESC, start_zone, end_zone)::INTEGER AS route_rank,
    start_zone, end_zone, trips, prob
FROM route_totals QUALIFY route_rank <= 10
"""

TOP_ROUTES_BY_SLOT = f"""
WITH {trips()}
SELECT day_no, time_slot,
    row_number() OVER (
        PARTITION BY day_no, time_slot ORDER BY trips DESC, start_zone, end_zone
    )::INTEGER AS route_rank,
    start_zone, end_zone, trips, trips / sum(trips) OVER (PARTITION BY day_no, time_slot) AS prob
FROM (SELECT day_no, time_slot, start_zone, end_zone, count(*) AS trips FROM trip_rows GROUP BY ALL)
QUALIFY route_rank <= 3
"""

TRANSITION_PROBABILITIES = f"""
WITH {trips()}
SELECT start_zone, end_zone, trips, trips / sum(trips) OVER (PARTITION BY start_zone) AS prob,
    row_number() OVER (PARTITION BY start_zone ORDER BY trips DESC, end_zone)::INTEGER AS dest_rank
FROM route_totals
"""

ROUTES_BY_SIZE = " UNION ALL ".join(f"""(
    WITH {trips(size)}
    SELECT {size} AS dest_size, start_zone, end_zone, trips, prob FROM route_totals
    )""" for size in (5, 15, 25))

DIRECT_ROUTES = f"""
WITH moves AS (
    SELECT dest AS start_zone, lead(dest) OVER taxi AS end_zone, lead(slot) OVER taxi - slot AS gap
    FROM (SELECT *, {SLOT_OF_WEEK} AS slot FROM taxi_visits)
    WHERE taxi_id IS NOT NULL AND slot IS NOT NULL
    WINDOW taxi AS ({TAXI_WINDOW})
)
SELECT start_zone, end_zone, count(*) AS trips, count(*) / sum(count(*)) OVER () AS prob
FROM moves
WHERE gap <= 2 AND start_zone <> end_zone
    AND start_zone IN (SELECT zone_code FROM zone_codes)
    AND end_zone IN (SELECT zone_code FROM zone_codes)
GROUP BY start_zone, end_zone
"""

EVENT_ROUTES = """
WITH moves AS (
    SELECT event_type AS start_place,
        lead(event_type) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS end_place
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT start_place, end_place, count(*) AS trips, count(*) / sum(count(*)) OVER () AS prob
FROM moves WHERE end_place IS NOT NULL GROUP BY start_place, end_place
"""

ZONE_FLOWS = f"""
WITH {trips()}
SELECT zone_code,
    count(*) FILTER (start_zone = zone_code AND end_zone <> zone_code) AS departures,
    count(*) FILTER (start_zone <> zone_code AND end_zone = zone_code) AS arrivals,
    count(*) FILTER (start_zone = end_zone) AS stays,
    arrivals - departures AS net_inflow
FROM zone_codes LEFT JOIN trip_rows ON zone_code IN (start_zone, end_zone)
GROUP BY zone_code
"""

STATIONARY_SHARES = f"""
WITH RECURSIVE {trips()},
transitions AS MATERIALIZED (
    SELECT start_zone, end_zone, trips / sum(trips) OVER (PARTITION BY start_zone) AS prob
    FROM route_totals
    UNION ALL
    SELECT zone_code, unnest((SELECT list(zone_code) FROM zone_codes)), 1 / 25
    FROM zone_codes WHERE zone_code NOT IN (SELECT start_zone FROM route_totals)
),
walk AS (
    SELECT 0 AS step, zone_code, 1 / 25 AS share FROM zone_codes
    UNION ALL
    SELECT step + 1, end_zone, sum(share * prob)
    FROM walk JOIN transitions ON zone_code = start_zone WHERE step < 100 GROUP BY step, end_zone
)
SELECT zone_code, coalesce(share, 0) AS share
FROM zone_codes LEFT JOIN (SELECT * FROM walk WHERE step = 100) USING (zone_code)
"""

ROUTE_COUNTS_PER_DELIVERY = """
WITH deliveries AS (
    SELECT batch_no AS upto, lead(batch_no) OVER (ORDER BY batch_no) AS next_batch
    FROM (SELECT DISTINCT batch_no FROM taxi_visits)
),
stops AS (
    SELECT upto, next_batch, day_no, time_slot, dest AS start_zone,
        lead(dest) OVER (
            PARTITION BY upto, taxi_id ORDER BY day_no NULLS FIRST, time_slot NULLS FIRST, dest
        ) AS end_zone
    FROM taxi_visits JOIN zone_codes ON dest = zone_code JOIN deliveries ON batch_no <= upto
    WHERE taxi_id IS NOT NULL
),
totals AS (
    SELECT upto, next_batch, start_zone, end_zone, count(*) AS trips FROM stops
    WHERE day_no IS NOT NULL AND time_slot IS NOT NULL AND end_zone IS NOT NULL GROUP BY ALL
)
SELECT batch_no, start_zone, end_zone,
    sum(trips)::BIGINT AS trips, sum(change)::BIGINT AS trips_change
FROM (
    SELECT upto AS batch_no, start_zone, end_zone, trips, trips AS change FROM totals
    UNION ALL
    SELECT next_batch, start_zone, end_zone, 0, -trips FROM totals WHERE next_batch IS NOT NULL
)
GROUP BY ALL
"""

TOP_PATHS = f"""
WITH {_MERGED_STOPS},
triples AS (
    SELECT taxi_id, dest AS start_zone,
        lead(dest) OVER taxi AS via_zone, lead(dest, 2) OVER taxi AS end_zone
    FROM merged_stops WINDOW taxi AS ({TAXI_WINDOW})
)
SELECT row_number() OVER (
        ORDER BY count(*) DESC, start_zone, via_zone, end_zone
    )::INTEGER AS path_rank,
    start_zone, via_zone, end_zone, count(*) AS passages, count(DISTINCT taxi_id) AS taxis
FROM triples WHERE end_zone IS NOT NULL
GROUP BY start_zone, via_zone, end_zone QUALIFY path_rank <= 10
"""

FREQUENT_PATHS = f"""
WITH {_MERGED_STOPS},
runs AS (
    SELECT list(dest) OVER ({TAXI_WINDOW} ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS codes
    FROM merged_stops
)
SELECT array_to_string(codes, '>') AS path, count(*) AS passages,
    sum(count(*)) OVER ()::BIGINT AS total
FROM runs WHERE len(codes) = 5 GROUP BY codes QUALIFY passages * 2000 >= total
"""

VISIT_OUTCOMES = """
WITH fates AS (
    SELECT CASE WHEN dest IS NULL THEN 'no_zone'
        WHEN zone_code IS NULL THEN 'outside_zones'
        WHEN taxi_id IS NULL THEN 'no_taxi'
        WHEN day_no IS NULL OR time_slot IS NULL THEN 'no_time'
        WHEN lead(dest) OVER (
            PARTITION BY taxi_id, zone_code IS NULL
            ORDER BY day_no NULLS FIRST, time_slot NULLS FIRST, dest
        ) IS NULL THEN 'last_visit'
        ELSE 'trip' END AS fate
    FROM taxi_visits LEFT JOIN zone_codes ON dest = zone_code
)
SELECT fate, count(*) AS visits, count(*) / sum(count(*)) OVER () AS share FROM fates GROUP BY fate
"""

GAP_SUMMARY = f"""
WITH {trips()}
SELECT start_zone, end_zone, count(*) AS trips, count(*) FILTER (gap IS NULL) AS untimed,
    count(*) FILTER (gap = 0) AS tied, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM trip_rows GROUP BY ALL
"""

GAP_QUANTILES = f"""
WITH {trips()},
ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY start_zone, end_zone ORDER BY gap) AS reached
    FROM trip_rows WHERE gap IS NOT NULL
)
SELECT start_zone, end_zone, count(*) AS trips, min(gap) FILTER (reached >= 0.5) AS gap_p50,
    min(gap) FILTER (reached >= 0.9) AS gap_p90, min(gap) FILTER (reached >= 0.99) AS gap_p99
FROM ranked GROUP BY ALL
"""
