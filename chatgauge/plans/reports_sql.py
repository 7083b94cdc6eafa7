"""DuckDB SQL for the channel and game reports."""

from chatgauge.plans.shared_sql import (
    BROADCASTS_CTE,
    ENGAGEMENT,
    HISTORY_CTE,
    LISTINGS_CTE,
)

CHANNEL_DAILY_SUMMARY = f"""WITH {HISTORY_CTE}, counted AS (
    SELECT *, count(*) OVER (PARTITION BY channel, date_key, game) AS game_points
    FROM history WHERE channel <> 'Error'
)
SELECT channel, date_key, count(*) AS points, avg(viewers) AS mean_viewers,
    max(viewers) AS peak_viewers, first(time_ms ORDER BY viewers DESC, time_ms) AS peak_time_ms,
    max(message_count) AS peak_activity,
    2000 * sum(message_count) / nullif(sum(viewers), 0) AS engagement,
    sum(token_count) / sum(message_count) AS spam,
    first(game ORDER BY game_points DESC, game) AS main_game
FROM counted GROUP BY channel, date_key"""

CHAT_SPIKES = f"""WITH {HISTORY_CTE}
SELECT channel, window_end, game, message_count, avg(message_count) OVER recent AS baseline
FROM history WHERE channel <> 'Error'
WINDOW recent AS (
    PARTITION BY channel ORDER BY epoch(window_end) RANGE BETWEEN 300 PRECEDING AND 30 PRECEDING)
QUALIFY count(*) OVER recent >= 6 AND message_count >= 10
    AND message_count * count(*) OVER recent >= 3 * sum(message_count) OVER recent"""

TRENDING_CHANNELS = f"""WITH {LISTINGS_CTE}, counted AS (
    SELECT * FROM listings WHERE viewers IS NOT NULL
), gains AS (
    SELECT a.poll_ts, a.channel, a.viewers,
        a.viewers::BIGINT - arg_max(b.viewers, b.poll_ts) AS gain
    FROM counted a JOIN counted b ON a.channel = b.channel
        AND b.poll_ts BETWEEN a.poll_ts - INTERVAL 180 SECOND AND a.poll_ts - INTERVAL 60 SECOND
    GROUP BY a.poll_ts, a.channel, a.viewers
)
SELECT poll_ts, (row_number() OVER (PARTITION BY poll_ts ORDER BY gain DESC, channel DESC))::INT
    AS place, channel, viewers, gain
FROM gains WHERE gain > 0 QUALIFY place <= 10"""

BROADCAST_REPORT = f"""WITH {BROADCASTS_CTE}
SELECT b.*, count(seq) AS message_count, count(DISTINCT user_name) AS chatters
FROM broadcasts b LEFT JOIN chat_messages m
ON m.channel = b.channel AND started_at <= ts AND ts < ended_at GROUP BY ALL"""

GAME_SEGMENTS_SQL = f"""WITH {HISTORY_CTE}, marked AS (
    SELECT *, CASE WHEN window_end <= lag(window_end) OVER in_order + INTERVAL 380 SECOND
        THEN lag(game) OVER in_order END AS game_before
    FROM history WHERE channel <> 'Error'
    WINDOW in_order AS (PARTITION BY channel ORDER BY window_end)
), numbered AS (
    SELECT *, count(*) FILTER (game IS DISTINCT FROM game_before)
        OVER (PARTITION BY channel ORDER BY window_end) AS segment
    FROM marked
)
SELECT channel, min(window_end) AS first_end, max(window_end) AS last_end, game,
    first(game_before ORDER BY window_end) AS previous_game, count(*) AS points,
    first(viewers ORDER BY window_end) AS first_viewers,
    last(viewers ORDER BY window_end) AS last_viewers, avg(message_count) AS mean_activity
FROM numbered GROUP BY channel, segment, game"""

GAME_AUDIENCE_SERIES_SQL = f"""WITH {LISTINGS_CTE}, games AS (
    SELECT poll_ts, game, count(*) AS channels, coalesce(sum(viewers), 0)::BIGINT AS total_viewers,
        last(channel ORDER BY coalesce(viewers, 0), channel) AS top_channel
    FROM listings GROUP BY poll_ts, game
)
SELECT poll_ts, game, channels, total_viewers,
    total_viewers / nullif(sum(total_viewers) OVER (PARTITION BY poll_ts), 0) AS share, top_channel
FROM games"""

GAME_VALUE_REPORT_SQL = f"""WITH {LISTINGS_CTE}, both_sides AS (
    SELECT poll_ts AS ts, game, viewers FROM listings
    UNION ALL BY NAME
    SELECT ts, game, seq, user_name FROM chat_messages WHERE channel <> 'Error'
)
SELECT strftime(ts, '%Y%m%d') AS date_key, game, coalesce(sum(viewers), 0) / 180 AS viewer_hours,
    count(seq) AS message_count, count(DISTINCT user_name) AS chatters,
    message_count * 1000 / nullif(viewer_hours * 60, 0) AS engagement
FROM both_sides GROUP BY date_key, game"""

# Sorted engagement values per game, used as the reference for the approximate percentiles.
ENGAGEMENT_BY_GAME_SQL = f"""WITH {HISTORY_CTE}
SELECT game, list_sort(list({ENGAGEMENT})) AS engagements
FROM history WHERE channel <> 'Error' AND viewers > 0 GROUP BY game"""
