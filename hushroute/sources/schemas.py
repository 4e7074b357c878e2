"""DDL schemas for the input tables and stage tables."""

VISITS = """
    taxi_id string, day_no int, time_slot int, weather string, dest string,
    cnt_on string, cnt_off string, cnt_emp string
"""
DELIVERED_VISITS = f"{VISITS}, batch_no int"
VISIT_LINES = "file_name string, line_no bigint, raw_line string"
DEVICE_REPORTS = """
    report_id bigint, campaign_id bigint, taxi_id string, sent_at timestamp,
    received_at timestamp, noise_start string, noise_end string
"""

ZONE_CODES = "zone_code string, zone_pos int"
CAMPAIGNS = "campaign_id bigint, dest_size int, epsilon double, p_value double"
ROUTE_PRIORS = "start_zone string, end_zone string, weight double"

ORIGIN_STAGE = "origin_start string, origin_end string, prob double"
NOISE_STAGE = """
    taxi_id string, day_no int, time_slot int, start_zone string, end_zone string,
    noise_start string, noise_end string
"""
LIKELIHOOD_STAGE = """
    noise_start string, origin_start string, noise_end string, origin_end string, prob double
"""
RESULT = "origin_start string, origin_end string, origin_prob double, noise_prob double"
