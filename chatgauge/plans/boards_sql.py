"""DuckDB SQL equivalents of the leaderboard queries."""

from chatgauge.plans.shared_sql import (
    AS_OF,
    BOARD_DOCUMENT,
    ALL_BOARDS_JOIN,
    HISTORY_CTE,
    SCORE_COLUMNS,
    build_boards_cte,
    build_scores_cte,
    build_status_cte,
)

_WINDOW_CLOSED = f"window_end <= {AS_OF}"

_SCORE_SPANS = f"""{HISTORY_CTE}, held AS (
    SELECT channel, window_end, {SCORE_COLUMNS}, coalesce(
        lead(window_end) OVER (PARTITION BY channel ORDER BY window_end), 'infinity') AS replaced_at
    FROM history
)"""

_BOARD_FROM_MESSAGES = f"""WITH {build_status_cte("chat_messages")}, {build_scores_cte("status", _WINDOW_CLOSED)},
{build_boards_cte("scores")}
SELECT place, channel, score, window_end FROM boards"""

MOST_ACTIVE = f"""SELECT place, channel, window_end, score::BIGINT AS message_count
FROM ({_BOARD_FROM_MESSAGES} WHERE metric = 'activity')"""

MOST_VIEWED = f"{_BOARD_FROM_MESSAGES} WHERE metric = 'viewers'"

MOST_ENGAGED = f"{_BOARD_FROM_MESSAGES} WHERE metric = 'engagement'"

MOST_SPAMMED = f"{_BOARD_FROM_MESSAGES} WHERE metric = 'spam'"

LATEST_SCORES = f"""WITH {HISTORY_CTE}, {build_scores_cte("history", _WINDOW_CLOSED)}
SELECT *, date_diff('second', window_end, {AS_OF}) AS age_s FROM scores"""

RANKED_BOARDS = f"""WITH {HISTORY_CTE}, {build_scores_cte("history", _WINDOW_CLOSED)}, {build_boards_cte("scores")}
SELECT metric, place, channel, score FROM boards"""

BOARD_DOCUMENTS = f"""WITH {HISTORY_CTE}, {build_scores_cte("history")}, {build_boards_cte("scores")}
SELECT metric, {BOARD_DOCUMENT} FROM {ALL_BOARDS_JOIN} GROUP BY metric"""

ANSWER_BOARD_REQUESTS = f"""WITH {_SCORE_SPANS}, seen AS (
    SELECT request_id, kind, held.* FROM read_requests JOIN held
    ON window_end <= ts AND ts < replaced_at
    WHERE NOT EXISTS (FROM board_resets WHERE reset_ts BETWEEN window_end AND ts)
), {build_boards_cte("seen", "request_id")}
SELECT request_id, metric, place, channel, score FROM boards WHERE metric = kind"""

BOARD_TIMELINE = f"""WITH {_SCORE_SPANS}, seen AS (
    SELECT * FROM (SELECT DISTINCT window_end AS as_of FROM history WHERE time_ms % 60000 = 0)
    JOIN held ON window_end <= as_of AND as_of < replaced_at
), {build_boards_cte("seen", "as_of")}
SELECT as_of, metric, place, channel, score FROM boards"""

BOARD_TENURE = f"""WITH {_SCORE_SPANS}, minutes AS (
    SELECT unnest(range(
        date_trunc('minute', min(window_end)),
        max(window_end) + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE
    )) AS as_of
    FROM history
), seen AS (
    SELECT * FROM minutes JOIN held ON window_end <= as_of AND as_of < replaced_at
), {build_boards_cte("seen", "as_of")}
SELECT strftime(as_of, '%Y%m%d') AS date_key, metric, channel, count(*) AS minutes,
    count(*) FILTER (as_of > window_end + INTERVAL 60 SECOND) AS stale_minutes,
    min(place) AS best_place
FROM boards GROUP BY ALL"""

LEADER_SPELLS = f"""WITH {_SCORE_SPANS}, leaders AS (
    SELECT as_of, channel, activity_score FROM (SELECT DISTINCT window_end AS as_of FROM history)
    JOIN held ON window_end <= as_of AND as_of < replaced_at
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY activity_score DESC, channel DESC) = 1
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY as_of)
        - row_number() OVER (PARTITION BY channel ORDER BY as_of) AS spell
    FROM leaders
)
SELECT min(as_of) AS led_from, lead(min(as_of)) OVER (ORDER BY min(as_of)) AS led_to, channel,
    max(activity_score)::BIGINT AS peak_score
FROM numbered GROUP BY channel, spell"""

GAME_BOARDS = f"""WITH {HISTORY_CTE}, {build_scores_cte("history", _WINDOW_CLOSED)}, chatting AS (
    SELECT scores.*, game FROM scores JOIN history USING (channel, window_end)
    WHERE channel <> 'Error' AND window_end >= {AS_OF} - INTERVAL 60 SECOND
), {build_boards_cte("chatting", "game", skipping=False)}
SELECT game, metric, place, channel, score FROM boards"""
