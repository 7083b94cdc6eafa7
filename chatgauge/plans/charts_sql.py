"""DuckDB SQL equivalents of the history and chart queries."""

from chatgauge.plans.shared_sql import (
    AS_OF,
    ENGAGEMENT,
    HISTORY_CTE,
    HISTORY_DOCUMENT,
    build_boards_cte,
    build_scores_cte,
)

_BOARD_CHANNEL_HISTORY = f"""{HISTORY_CTE}, {build_scores_cte("history", f"window_end <= {AS_OF}")}, {build_boards_cte("scores")},
shown AS (
    SELECT metric, place, history.* FROM boards JOIN history USING (channel)
    WHERE date_key = '20240229' AND history.window_end <= {AS_OF}
)"""

_SERIES_COLUMNS = f"""channel, window_end, epoch_ms(window_end) AS epoch_ms, viewers,
    message_count AS activity, {ENGAGEMENT} AS engagement, token_count / message_count AS spam"""

CHANNEL_DAY = f"""WITH {HISTORY_CTE}
SELECT date_key, time_ms, message_count, viewers, token_count
FROM history WHERE channel = 'velmora_arena' AND date_key = '20240229' ORDER BY time_ms"""

ANSWER_HISTORY_REQUESTS = f"""WITH {HISTORY_CTE}
SELECT request_id, h.channel, h.date_key, time_ms, message_count, viewers, token_count
FROM read_requests r JOIN history h
ON r.channel = h.channel AND coalesce(r.date_key, strftime(ts, '%Y%m%d')) = h.date_key
WHERE kind = 'history' AND window_end <= ts"""

HISTORY_DOCUMENTS = f"""WITH {HISTORY_CTE}
SELECT channel, date_key, count(*) AS points, {HISTORY_DOCUMENT}
FROM history GROUP BY channel, date_key"""

METRIC_SERIES = f"WITH {HISTORY_CTE} SELECT {_SERIES_COLUMNS} FROM history"

TOP_CHANNEL_SERIES = f"""WITH {_BOARD_CHANNEL_HISTORY}
SELECT {_SERIES_COLUMNS} FROM shown WHERE metric = 'activity' AND place = 1"""

TRAILING_RANGE = f"""WITH {HISTORY_CTE}
SELECT range_name, channel, date_key, window_end, message_count, viewers
FROM history, (VALUES ('10m', 600), ('1h', 3600), ('day', 86400)) ranges(range_name, seconds)
QUALIFY max(time_ms) OVER (PARTITION BY channel, date_key) - time_ms <= seconds * 1000"""

DASHBOARD_VIEW = f"""WITH {_BOARD_CHANNEL_HISTORY}
SELECT channel, window_end, message_count FROM shown WHERE metric = 'activity' AND place = 1
QUALIFY max(time_ms) OVER () - time_ms <= 600000"""

BOARD_CHANNEL_SERIES = f"""WITH {_BOARD_CHANNEL_HISTORY}
SELECT metric, place, channel, window_end, CASE metric
    WHEN 'viewers' THEN viewers WHEN 'activity' THEN message_count
    WHEN 'engagement' THEN {ENGAGEMENT} ELSE token_count / message_count END AS point_value
FROM shown"""

SERIES_DOWNSAMPLE = f"""WITH {HISTORY_CTE}
SELECT channel, to_timestamp(epoch_ms(window_end) // 300000 * 300) AS bucket_start,
    count(*) AS points, first(viewers ORDER BY window_end) AS first_viewers,
    last(viewers ORDER BY window_end) AS last_viewers, min(viewers) AS min_viewers,
    max(viewers) AS max_viewers, avg(message_count) AS mean_activity,
    max(message_count) AS peak_activity, sum(token_count) / sum(message_count) AS spam
FROM history GROUP BY channel, bucket_start"""

SERIES_GAP_FILL = f"""WITH {HISTORY_CTE}, gaps AS (
    SELECT *, date_diff(
        'second', window_end, lead(window_end) OVER (PARTITION BY channel ORDER BY window_end)
    ) AS gap_s
    FROM history
)
SELECT channel, window_end, message_count, viewers, false AS is_filled FROM history
UNION ALL
SELECT channel, window_end + to_seconds(later_s), 0, viewers, true
FROM gaps, range(10, 300, 10) offsets(later_s) WHERE gap_s <= 300 AND later_s < gap_s"""

SMOOTHED_ACTIVITY = f"""WITH {HISTORY_CTE}, weighted AS (
    SELECT a.channel, a.window_end, a.message_count, b.message_count AS earlier_count,
        pow(0.5, (epoch_ms(a.window_end) - epoch_ms(b.window_end)) / 60000) AS weight
    FROM history a JOIN history b ON a.channel = b.channel AND b.window_end <= a.window_end
)
SELECT channel, window_end, message_count, sum(earlier_count * weight) / sum(weight) AS smoothed
FROM weighted GROUP BY ALL"""
