"""DuckDB SQL for the parts of the model outputs that are determined by the input data alone."""

from chatgauge.plans.shared_sql import HISTORY_CTE, POSTS_CTE

EXPECTED_CHAT_MODEL = f"""WITH {HISTORY_CTE}, days AS (
    SELECT channel, date_key, avg(viewers) AS mean_viewers, avg(message_count) AS mean_activity,
        ln(mean_viewers) AS x, ln(mean_activity) AS y
    FROM history WHERE channel <> 'Error' AND viewers > 0 GROUP BY channel, date_key
), fit AS (
    SELECT avg(x) AS mean_x, avg(y) AS mean_y,
        CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) ELSE 0 END AS slope
    FROM days
)
SELECT channel, date_key, mean_viewers, mean_activity,
    exp(mean_y + slope * (x - mean_x)) AS expected_activity,
    mean_activity / expected_activity AS chat_ratio, chat_ratio < 1 / 3 AS suspicious
FROM days, fit"""

WINDOWS_TO_FORECAST = f"""WITH {HISTORY_CTE}
SELECT a.channel, a.window_end, b.message_count AS actual FROM history a JOIN history b
ON a.channel = b.channel AND b.window_end = a.window_end + INTERVAL 30 SECOND
WHERE a.channel <> 'Error' AND a.date_key >= '20240229'"""

CHANNEL_PROFILES = f"""WITH {HISTORY_CTE}
SELECT channel, avg(viewers) AS mean_viewers, avg(message_count) AS mean_activity,
    sum(token_count) / sum(message_count) AS spam
FROM history WHERE channel <> 'Error' AND viewers > 0 GROUP BY channel"""

CHATTERS_OF_THE_DAY = f"""WITH {POSTS_CTE}
SELECT user_name, count(*) FILTER (ts::DATE = '2024-02-29') AS message_count,
    bool_or(ts::DATE = '2024-03-01') AS returned
FROM posts GROUP BY user_name HAVING message_count > 0"""
