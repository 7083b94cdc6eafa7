"""DuckDB SQL equivalents of the batch consumer queries."""

from chatgauge.plans.shared_sql import (
    CONSUMED_CTE,
    DECODED_CTE,
    HISTORY_CTE,
    build_boards_cte,
    build_windows_subquery,
    build_scores_cte,
    build_status_cte,
)

_HISTORY_COLUMNS = (
    "channel, date_key, time_ms, message_count, viewers, game, token_count"
)

DECODE_MESSAGES = f"""WITH {DECODED_CTE}
SELECT seq, coalesce(outcome, 'rejected') AS outcome, ts, channel, user_name, message, viewers,
    game, delay
FROM chat_topic LEFT JOIN decoded USING (seq)"""

CHANNEL_STATUS = f"WITH {build_status_cte('chat_messages')} SELECT * FROM status"

TUMBLING_WINDOW_SCORES = f"""WITH {build_status_cte("chat_messages", 60, 60)}
SELECT channel, window_end, viewers::DOUBLE AS viewers_score,
    message_count::DOUBLE AS activity_score,
    CASE WHEN viewers = 0 THEN 'Infinity'::DOUBLE
        ELSE floor(activity_score / (viewers_score / 1000)) END AS engagement_score,
    floor(token_count / message_count) AS spam_score
FROM status"""

LONG_WINDOW_STATUS = f"""WITH {build_status_cte("chat_messages", 600, 10)}
SELECT channel, window_end, message_count, viewers, game, token_count,
    CASE WHEN viewers = 0 THEN 'Infinity'::DOUBLE ELSE (message_count / 10) / (viewers / 1000) END
        AS engagement
FROM status"""

TOPIC_TO_HISTORY = f"WITH {DECODED_CTE}, {build_status_cte('decoded')} SELECT {_HISTORY_COLUMNS} FROM status"

TOPIC_TO_SCORES = f"""WITH {DECODED_CTE}, {build_status_cte("decoded")},
{build_scores_cte("status", "window_end <= TIMESTAMPTZ '2024-03-01 00:05:00+00'")}
SELECT * EXCLUDE is_fresh, CASE WHEN NOT is_fresh THEN 'kept'
    WHEN count(*) OVER (PARTITION BY channel) = 1 THEN 'inserted' ELSE 'replaced' END AS outcome
FROM (SELECT *, true AS is_fresh FROM scores UNION ALL SELECT *, false FROM saved_scores)
QUALIFY row_number() OVER (PARTITION BY channel ORDER BY window_end DESC, is_fresh DESC) = 1"""

HISTORY_BACKFILL = f"""WITH {HISTORY_CTE}, {build_status_cte("chat_messages")}
SELECT status.* EXCLUDE window_end,
    CASE WHEN write_seq IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome
FROM status LEFT JOIN history USING (channel, date_key, time_ms)
UNION ALL
SELECT {_HISTORY_COLUMNS}, 'kept'
FROM history ANTI JOIN status USING (channel, date_key, time_ms)"""

SCORES_RESET = f"""WITH {HISTORY_CTE},
{build_scores_cte("history", "window_end > ALL (SELECT reset_ts FROM board_resets)")}
SELECT * FROM scores"""

FALLBACK_REPAIR = f"""WITH {DECODED_CTE}, completed AS (
    SELECT seq, ts, channel, message, coalesce(viewers, (
        SELECT last(sound.viewers ORDER BY sound.ts, sound.seq) FROM checked sound
        WHERE sound.bad_field IS NULL AND sound.channel = faulty.channel
            AND (sound.ts, sound.seq) < (faulty.ts, faulty.seq)
    )) AS viewers, coalesce(game, '') AS game
    FROM checked faulty WHERE bad_field IS NOT NULL AND channel IS NOT NULL AND message IS NOT NULL
), mended AS (
    FROM completed WHERE viewers IS NOT NULL
), messages AS (
    FROM mended UNION ALL BY NAME FROM decoded ANTI JOIN mended USING (seq)
), {build_status_cte("messages")}, gains AS (
    SELECT channel, window_end, count(*) AS repaired FROM {build_windows_subquery("mended")} GROUP BY ALL
)
SELECT {_HISTORY_COLUMNS}, coalesce(repaired, 0) AS repaired
FROM status LEFT JOIN gains USING (channel, window_end)"""

CHAT_TO_BOARDS = f"""WITH {CONSUMED_CTE}, {build_status_cte("messages")},
{build_scores_cte("status", "window_end <= TIMESTAMPTZ '2024-03-01 00:04:00+00'")}, {build_boards_cte("scores")}
SELECT metric, place, channel, score, window_end FROM boards"""
