"""DuckDB SQL for the data quality queries."""

from chatgauge.plans.shared_sql import (
    DECODED_CTE,
    ENRICHED_CTE,
    HISTORY_CTE,
    LINES_CTE,
    LISTINGS_CTE,
    ROSTER_CTE,
    build_status_cte,
)

TOPIC_HEALTH = f"""WITH {DECODED_CTE}
SELECT date_trunc('minute', t.arrival_ts) AS minute_start, count(*) AS records,
    count(*) FILTER (readable IS NULL) AS rejected, count(bad_field) AS fallbacks,
    count(*) FILTER (readable AND sent_ts IS NULL) AS untimed,
    count(*) FILTER (t.arrival_ts > ts + INTERVAL 10 SECOND) AS late,
    floor(max(epoch_us(t.arrival_ts) - epoch_us(ts)) / 1000)::BIGINT AS max_lag_ms
FROM chat_topic t LEFT JOIN checked USING (seq) GROUP BY minute_start"""

FALLBACK_ATTRIBUTION = f"""WITH {DECODED_CTE}
SELECT channel AS claimed_channel, bad_field, count(*) AS records,
    min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM checked WHERE bad_field IS NOT NULL GROUP BY ALL"""

DROPPED_LINES_AUDIT = f"""WITH {ENRICHED_CTE}, fates AS (
    SELECT channel, seq IN (SELECT seq FROM enriched) AS is_published,
        EXISTS (FROM versions v WHERE v.channel = l.channel AND valid_from <= ts) AS was_followed
    FROM lines l
)
SELECT channel, count(*) AS line_count, count(*) FILTER (is_published) AS published,
    count(*) FILTER (was_followed AND NOT is_published) AS after_eviction,
    count(*) FILTER (NOT was_followed) AS not_yet_followed
FROM fates GROUP BY channel"""

HISTORY_RECONCILIATION = f"""WITH {HISTORY_CTE}, {build_status_cte("chat_messages")}
SELECT channel, date_key, count(*) FILTER (a.message_count IS NULL) AS stored_only,
    count(*) FILTER (s.message_count IS NULL) AS archive_only,
    count(*) FILTER (a.message_count = s.message_count) AS agreeing,
    count(*) FILTER (a.message_count <> s.message_count) AS differing,
    coalesce(sum(a.message_count - s.message_count), 0)::BIGINT AS count_gap
FROM history s FULL JOIN status a USING (channel, date_key, time_ms) GROUP BY ALL"""

SILENT_LISTINGS = f"""WITH {LISTINGS_CTE}, judged AS (
    SELECT *, NOT EXISTS (
        FROM chat_messages m
        WHERE m.channel = l.channel AND ts >= poll_ts - INTERVAL 30 SECOND AND ts < poll_ts
    ) AS is_silent
    FROM listings l
    WHERE poll_ts >= (SELECT min(ts) FROM chat_messages)
        AND poll_ts <= (SELECT max(ts) FROM chat_messages)
)
SELECT channel, strftime(poll_ts, '%Y%m%d') AS date_key, count(*) AS polls,
    count(*) FILTER (is_silent) AS silent_polls,
    max(viewers) FILTER (is_silent) AS peak_silent_viewers
FROM judged GROUP BY ALL"""

ALLOWED_DELAY_TRADEOFF = """
SELECT strftime(ts, '%Y%m%d') AS date_key, allowed_delay_s,
    count(*) FILTER (arrival_ts > ts + to_seconds(allowed_delay_s)) AS late,
    count(*) AS message_count, late / message_count AS late_share
FROM chat_messages, unnest([0, 1, 2, 5, 10, 30, 60, 300, 3600]) delays(allowed_delay_s)
GROUP BY date_key, allowed_delay_s"""

HISTORY_OUTAGES = f"""WITH {HISTORY_CTE}, {build_status_cte("chat_messages")}, stored AS (
    SELECT DISTINCT window_end AS resumed_at FROM history
), due AS (
    SELECT window_end, count(*) AS channels FROM status GROUP BY window_end
)
SELECT min(window_end) AS first_end, max(window_end) AS last_end, resumed_at,
    sum(channels)::BIGINT AS missing_rows, max(channels) AS peak_channels
FROM due ASOF LEFT JOIN stored ON window_end <= resumed_at
WHERE window_end IS DISTINCT FROM resumed_at GROUP BY resumed_at"""

ROSTER_SIZE_TRADEOFF = f"""WITH {ROSTER_CTE}, {LINES_CTE}, followed AS (
    SELECT channel, list_position, poll_ts, coalesce((
        SELECT min(p.poll_ts) FROM polls p WHERE p.poll_number % 19 = 0 AND p.poll_ts > e.poll_ts
    ), 'infinity') AS swept_at
    FROM entries e JOIN polls USING (poll_ts)
), placed AS (
    SELECT seq, ts, min(list_position) FILTER (poll_ts <= ts AND ts < swept_at) AS best
    FROM lines LEFT JOIN followed USING (channel) GROUP BY seq, ts
)
SELECT strftime(ts, '%Y%m%d') AS date_key, roster_size,
    count(*) FILTER (best < roster_size) AS published, count(*) AS line_count,
    published / line_count AS published_share
FROM placed, unnest([10, 50, 100, 250, 500, 1000, 2000]) sizes(roster_size)
GROUP BY date_key, roster_size"""

HISTORY_REQUEST_OUTCOMES = f"""WITH {HISTORY_CTE}, asked AS (
    SELECT ts, channel AS name, coalesce(date_key, strftime(ts, '%Y%m%d')) AS day
    FROM read_requests WHERE kind = 'history'
), judged AS (
    SELECT strftime(ts, '%Y%m%d') AS asked_on, CASE
        WHEN EXISTS (FROM history WHERE channel = name AND date_key = day AND window_end <= ts)
            THEN 'answered'
        WHEN EXISTS (FROM history WHERE channel = name AND date_key = day) THEN 'too_early'
        WHEN name IS NULL THEN 'no_channel'
        WHEN NOT regexp_full_match(day, '[0-9]{{8}}') THEN 'malformed_date'
        WHEN EXISTS (FROM history WHERE channel = name) THEN 'nothing_that_day'
        WHEN EXISTS (FROM history WHERE lower(channel) = lower(name)) THEN 'wrong_case'
        ELSE 'unknown_channel' END AS outcome
    FROM asked
)
SELECT asked_on, outcome, count(*) AS requests FROM judged GROUP BY ALL"""
