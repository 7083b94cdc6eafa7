"""DuckDB SQL for the expected output of the streaming jobs once all captured input is processed."""

from chatgauge.plans.shared_sql import (
    BOARD_DOCUMENT,
    CONSUMED_CTE,
    DECODED_CTE,
    ENGAGEMENT,
    ALL_BOARDS_JOIN,
    HISTORY_CTE,
    HISTORY_DOCUMENT,
    POSTS_CTE,
    build_boards_cte,
    build_windows_subquery,
    build_scores_cte,
    build_status_cte,
)

_MAX_EVENT_TIME = "(SELECT max(ts) FROM kept)"
_WINDOW_CLOSED = f"window_end <= {_MAX_EVENT_TIME} - INTERVAL 10 SECOND"


def _kept(source: str) -> str:
    return (
        f"kept AS (SELECT * FROM {source} WHERE arrival_ts <= ts + INTERVAL 10 SECOND)"
    )


HISTORY_SINK_STREAM = f"""WITH {HISTORY_CTE}
SELECT channel, date_key, time_ms, message_count, viewers, game, token_count, write_seq
FROM history"""

SCORES_SINK_STREAM = (
    f"WITH {HISTORY_CTE}, {build_scores_cte('history')} SELECT * FROM scores"
)

TOPIC_TO_HISTORY_STREAM = f"""WITH {DECODED_CTE},
kept AS (SELECT * REPLACE (arrival_ts AS ts) FROM decoded), {build_status_cte("kept")}
SELECT * EXCLUDE window_end FROM status WHERE window_end <= {_MAX_EVENT_TIME}"""

LIVE_BOARDS = f"""WITH {DECODED_CTE}, {_kept("decoded")}, {build_status_cte("kept")},
{build_scores_cte("status", _WINDOW_CLOSED)}, {build_boards_cte("scores")}
SELECT metric, place, channel, score FROM boards"""

LIVE_DOCUMENTS = f"""WITH {DECODED_CTE}, kept AS (SELECT * REPLACE (arrival_ts AS ts) FROM decoded),
{build_status_cte("kept")}, {build_scores_cte("status")}, {build_boards_cte("scores")}
SELECT 'history' AS kind, channel AS name, date_key, {HISTORY_DOCUMENT}
FROM status GROUP BY channel, date_key
UNION ALL
SELECT 'board', metric, '', {BOARD_DOCUMENT} FROM {ALL_BOARDS_JOIN} GROUP BY metric"""

LIVE_SERVICE = f"""WITH {CONSUMED_CTE}, {build_status_cte("messages", 60, 20)}
SELECT * EXCLUDE window_end, window_end = max(window_end) OVER (PARTITION BY channel) AS is_scored
FROM status"""

CHART_SELECTION_STREAM = f"""WITH {HISTORY_CTE}, clicks AS (
    SELECT request_id, ts, CASE WHEN kind = 'history' THEN channel END AS new_channel,
        CASE WHEN kind IN ('viewers', 'activity', 'engagement', 'spam') THEN kind END AS new_metric
    FROM read_requests WHERE new_channel IS NOT NULL OR new_metric IS NOT NULL
), {build_scores_cte("history", "window_end <= (SELECT min(ts) FROM clicks)")}, {build_boards_cte("scores")},
chosen AS (
    SELECT request_id, ts, strftime(ts, '%Y%m%d') AS date_key,
        coalesce(last_value(new_metric IGNORE NULLS) OVER so_far, 'activity') AS metric,
        coalesce(last_value(new_channel IGNORE NULLS) OVER so_far,
            (SELECT channel FROM boards b WHERE b.metric = 'activity' AND place = 1)) AS channel
    FROM clicks WINDOW so_far AS (ORDER BY ts, request_id)
)
SELECT request_id, metric, channel, window_end, CASE metric
    WHEN 'viewers' THEN viewers WHEN 'activity' THEN message_count
    WHEN 'engagement' THEN {ENGAGEMENT} ELSE token_count / message_count END AS point_value
FROM chosen JOIN history USING (channel, date_key) WHERE window_end <= ts
QUALIFY max(time_ms) OVER (PARTITION BY request_id) - time_ms <= 600000"""

TOPIC_RESEND_FILTER = """
SELECT seq, arrival_ts, payload FROM chat_topic later
WHERE NOT EXISTS (
    FROM chat_topic earlier
    WHERE earlier.payload = later.payload
        AND (earlier.arrival_ts, earlier.seq) < (later.arrival_ts, later.seq)
        AND earlier.arrival_ts >= later.arrival_ts - INTERVAL 600 SECOND
)"""

CHANNEL_STATUS_STREAM = f"""WITH {_kept("chat_messages")}, {build_status_cte("kept")}
SELECT * EXCLUDE (date_key, time_ms) FROM status WHERE {_WINDOW_CLOSED}"""

# Exact distinct counts, used as the reference for the approximate streaming chatter counts.
EXACT_LIVE_CHATTERS = f"""WITH {POSTS_CTE}, {_kept("posts")}
SELECT channel, window_end, count(*) AS message_count, count(DISTINCT user_name) AS chatters
FROM {build_windows_subquery("kept", 600, 60)} WHERE {_WINDOW_CLOSED} GROUP BY channel, window_end"""

CHANNEL_SILENCE_STREAM = f"""WITH {_kept("chat_messages")}
SELECT channel, ts AS last_ts, viewers, game FROM kept
QUALIFY ts < {_MAX_EVENT_TIME} - INTERVAL 70 SECOND AND coalesce(
    lead(ts) OVER (PARTITION BY channel ORDER BY ts, seq) > ts + INTERVAL 60 SECOND, true)"""

CHATTER_SESSIONS_STREAM = f"""WITH {POSTS_CTE}, {_kept("posts")}, marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY channel, user_name ORDER BY ts, seq)
        + INTERVAL 300 SECOND AS after_pause
    FROM kept
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY channel, user_name ORDER BY ts, seq)
        AS pauses
    FROM marked
)
SELECT channel, user_name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS message_count
FROM numbered GROUP BY channel, user_name, pauses HAVING last_ts < {_MAX_EVENT_TIME} - INTERVAL 310 SECOND"""

SPIKE_ALERTS_STREAM = f"""WITH RECURSIVE
{_kept("(SELECT * FROM chat_messages WHERE channel <> 'Error')")}, slots AS (
    SELECT channel, window_end, count(*) AS message_count
    FROM {build_windows_subquery("kept", 10, 10)} WHERE {_WINDOW_CLOSED} GROUP BY ALL
), erupting AS (
    SELECT *, sum(message_count) OVER (PARTITION BY channel ORDER BY epoch(window_end)
        RANGE BETWEEN 60 PRECEDING AND 10 PRECEDING) AS earlier
    FROM slots QUALIFY message_count >= 10 AND message_count * 6 >= earlier * 4
), alerts AS (
    SELECT channel, min(window_end) AS window_end FROM erupting GROUP BY channel
    UNION ALL
    SELECT channel, min(e.window_end) FROM alerts a JOIN erupting e USING (channel)
    WHERE e.window_end >= a.window_end + INTERVAL 60 SECOND GROUP BY channel
)
SELECT channel, window_end AS slot_end, message_count, earlier / 6 AS baseline
FROM alerts JOIN erupting USING (channel, window_end)"""
