"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The SQL implements the definitions directly, without any of the library's optimizations.
"""

TAXI_WINDOW = """
    PARTITION BY taxi_id ORDER BY day_no NULLS FIRST, time_slot NULLS FIRST, dest NULLS FIRST
"""
SLOT_OF_WEEK = """
    CASE WHEN day_no BETWEEN 1 AND 7 AND time_slot BETWEEN 0 AND 47 THEN 48 * day_no + time_slot END
"""

PARSED_VISITS = """
data_lines AS (
    SELECT file_name, raw_line FROM visit_lines WHERE trim(raw_line, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1
),
split_lines AS (
    SELECT file_name, list_transform(
        regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\\1'), '')
    ) AS fields
    FROM data_lines
),
parsed_visits AS (
    SELECT fields[1] AS taxi_id,
        try_cast(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS INTEGER) AS day_no,
        try_cast(regexp_extract(fields[3], '^[+-]?[0-9]+$') AS INTEGER) AS time_slot,
        fields[4] AS weather, fields[5] AS dest,
        fields[6] AS cnt_on, fields[7] AS cnt_off, fields[8] AS cnt_emp, file_name
    FROM split_lines
)"""

CAMPAIGN_REPORTS = """
known_reports AS (
    SELECT *, p_value AS p, exp(-epsilon) AS q, 2 * abs(ln(p * (1 - q) / (q * (1 - p)))) AS cost
    FROM (SELECT DISTINCT * FROM device_reports) JOIN campaigns USING (campaign_id)
),
accepted_reports AS (
    SELECT * FROM known_reports
    WHERE length(noise_start) = dest_size AND length(noise_end) = dest_size
        AND regexp_full_match(noise_start || noise_end, '[01]+')
)"""


def trips(zone_count: int = 25, visits_table: str = "taxi_visits") -> str:
    """Build ``stops``, ``trip_rows`` and ``route_totals`` for the first ``zone_count`` zones."""
    return f"""
stops AS (
    SELECT taxi_id, day_no, time_slot, dest AS start_zone, lead(dest) OVER taxi AS end_zone,
        zone_pos AS start_pos, lead(zone_pos) OVER taxi AS end_pos,
        lead({SLOT_OF_WEEK}) OVER taxi - {SLOT_OF_WEEK} AS gap
    FROM {visits_table} JOIN zone_codes ON dest = zone_code
    WHERE taxi_id IS NOT NULL AND zone_pos <= {zone_count}
    WINDOW taxi AS ({TAXI_WINDOW})
),
trip_rows AS (
    SELECT * FROM stops WHERE day_no IS NOT NULL AND time_slot IS NOT NULL AND end_zone IS NOT NULL
),
route_totals AS (
    SELECT start_zone, end_zone, start_pos, end_pos, count(*) AS trips,
        count(*) / sum(count(*)) OVER () AS prob
    FROM trip_rows GROUP BY start_zone, end_zone, start_pos, end_pos
)"""


def build_study_ctes(width: int) -> str:
    """Build the ``usable``, ``histogram`` and ``labelled`` CTEs for a stored study."""
    table = {5: "noisy_trips", 15: "noisy_trips_wide"}[width]
    return f"""
usable AS (
    SELECT * FROM {table}
    WHERE regexp_full_match(noise_start, '[01]{{{width}}}')
        AND regexp_full_match(noise_end, '[01]{{{width}}}')
),
histogram AS (SELECT noise_start, noise_end, count(*) AS reports FROM usable GROUP BY ALL),
labelled AS (
    SELECT usable.*, s.zone_pos AS start_pos, e.zone_pos AS end_pos
    FROM usable JOIN zone_codes s ON s.zone_code = start_zone
        JOIN zone_codes e ON e.zone_code = end_zone
    WHERE s.zone_pos <= {width} AND e.zone_pos <= {width}
)"""


def likelihoods(width: int) -> str:
    """Build the study CTEs plus ``likelihoods``: one row per noisy pair and candidate route."""
    return f"""{build_study_ctes(width)},
likelihoods AS (
    SELECT *, {build_one_hot_columns(width)},
        {likelihood("noise_start", "start_pos")} AS start_likelihood,
        {likelihood("noise_end", "end_pos")} AS end_likelihood,
        start_likelihood * end_likelihood AS prob
    FROM {cross_join_routes("histogram", width)}
)"""


def priors(zone_count: int) -> str:
    """Build a CTE of normalized priors for allowed routes in the first ``zone_count`` zones."""
    return f"""
priors AS (
    SELECT start_zone, end_zone, s.zone_pos AS start_pos, e.zone_pos AS end_pos,
        sum(weight) / sum(sum(weight)) OVER () AS prior
    FROM route_priors JOIN zone_codes s ON s.zone_code = start_zone
        JOIN zone_codes e ON e.zone_code = end_zone
    WHERE weight > 0 AND s.zone_pos <= {zone_count} AND e.zone_pos <= {zone_count}
    GROUP BY start_zone, end_zone, s.zone_pos, e.zone_pos
)"""


def cross_join_routes(table: str, width: int | str) -> str:
    """Build a subquery that cross joins ``table`` with every ``(start_pos, end_pos)`` pair."""
    positions = f"unnest(generate_series(1, {width}))"
    return f"(SELECT *, {positions} AS end_pos FROM (SELECT *, {positions} AS start_pos FROM {table}))"


def build_one_hot_columns(width: int) -> str:
    """One-hot encode ``start_pos`` and ``end_pos`` as ``origin_start`` and ``origin_end``."""
    return ", ".join(
        f"repeat('0', {side}_pos - 1) || '1' || repeat('0', {width} - {side}_pos) AS origin_{side}"
        for side in ("start", "end")
    )


def likelihood(
    bits: str, position: str, p: str = "0.5::DOUBLE", q: str = "exp(-1)"
) -> str:
    """Build the likelihood of ``bits`` given the zone at ``position``, as a per-bit product."""
    rate = f"if(k = {position}, {p}, {q})"
    return f"""list_product(list_transform(
        generate_series(1, length({bits})), lambda k: if({bits}[k] = '1', {rate}, 1 - {rate})
    ))"""


def utc(timestamp: str) -> str:
    """Convert a timestamp to UTC wall-clock time, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"
