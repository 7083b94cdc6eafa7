"""DuckDB SQL equivalents of the chatter and message content queries."""

from chatgauge.plans.shared_sql import (
    BROADCASTS_CTE,
    POSTS_CTE,
    TOKEN_COUNT,
    WORDS,
    build_windows_subquery,
)

_MESSAGE_WORDS = f"""said AS (
    SELECT seq, ts, channel, unnest({WORDS}) AS word FROM chat_messages WHERE channel <> 'Error'
)"""

_AUDIENCES = f"""{POSTS_CTE}, members AS (
    SELECT DISTINCT channel, user_name FROM posts
), sizes AS (
    SELECT channel, count(*) AS audience FROM members GROUP BY channel
)"""

_CHANNEL_PAIRS = f"""{_AUDIENCES}, pairs AS (
    SELECT a.channel AS channel_a, b.channel AS channel_b, count(*) AS shared,
        x.audience AS audience_a, y.audience AS audience_b
    FROM members a JOIN members b ON a.user_name = b.user_name AND a.channel < b.channel
    JOIN sizes x ON x.channel = a.channel JOIN sizes y ON y.channel = b.channel
    GROUP BY ALL HAVING shared >= 5
)"""

MESSAGE_LENGTH_HISTOGRAM = f"""WITH lengths AS (
    SELECT channel, ({TOKEN_COUNT})::INT AS tokens, count(*) AS message_count
    FROM chat_messages GROUP BY ALL
)
SELECT *, message_count / sum(message_count) OVER (PARTITION BY channel) AS share,
    sum(message_count) OVER (PARTITION BY channel ORDER BY tokens)
        / sum(message_count) OVER (PARTITION BY channel) AS cumulative_share
FROM lengths"""

CHANNEL_TOP_WORDS = f"""WITH {_MESSAGE_WORDS}
SELECT channel, (row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, word DESC))::INT
    AS place, word, count(*) AS occurrences, count(DISTINCT seq) AS message_count
FROM said GROUP BY channel, word QUALIFY place <= 10"""

FREQUENT_WORDS = f"""WITH {_MESSAGE_WORDS}
SELECT strftime(ts, '%Y%m%d') AS date_key, word, count(*) AS occurrences,
    (sum(count(*)) OVER (PARTITION BY date_key))::BIGINT AS day_words
FROM said GROUP BY date_key, word QUALIFY occurrences * 200 >= day_words"""

REPEATED_TEXT_WAVES = f"""WITH {POSTS_CTE}
SELECT channel, window_end, message, count(DISTINCT user_name) AS chatters, count(*) AS copies,
    count(*) / sum(count(*)) OVER (PARTITION BY channel, window_end) AS share
FROM {build_windows_subquery("posts")} GROUP BY channel, window_end, message QUALIFY chatters >= 5"""

TOP_CHATTERS = f"""WITH {POSTS_CTE}
SELECT channel,
    (row_number() OVER (PARTITION BY channel ORDER BY count(*) DESC, user_name DESC))::INT AS place,
    user_name, count(*) AS message_count,
    count(*) / sum(count(*)) OVER (PARTITION BY channel) AS share
FROM posts GROUP BY channel, user_name QUALIFY place <= 10"""

FLOODING_USERS = f"""WITH {POSTS_CTE}, bursts AS (
    SELECT *, count(*) OVER (PARTITION BY channel, user_name ORDER BY epoch_us(ts)
        RANGE BETWEEN 29999999 PRECEDING AND CURRENT ROW) AS burst
    FROM posts
)
SELECT channel, user_name, max(burst) AS peak_burst, first(ts ORDER BY burst DESC, ts) AS peak_ts,
    count(*) AS flood_messages
FROM bursts WHERE burst > 20 GROUP BY channel, user_name"""

MODERATED_ENGAGEMENT = """WITH minutes AS (
    SELECT channel, strftime(ts, '%Y%m%d') AS date_key, count(*) AS sent, max(viewers) AS viewers,
        count(*) FILTER (user_name IN (SELECT user_name FROM bot_list)) AS automated
    FROM chat_messages WHERE channel <> 'Error' GROUP BY channel, date_key, date_trunc('minute', ts)
)
SELECT channel, date_key, sum(sent)::BIGINT AS message_count,
    sum(automated)::BIGINT AS automated_messages,
    message_count / nullif(sum(viewers) / 1000, 0) AS engagement,
    (message_count - automated_messages) / nullif(sum(viewers) / 1000, 0) AS human_engagement
FROM minutes GROUP BY channel, date_key"""

BOT_LIST_REVIEW = f"""WITH {POSTS_CTE}, accounts AS (
    SELECT user_name, count(*) AS sent FROM posts GROUP BY user_name
), listed AS (
    SELECT user_name, count(*) AS entries, min(listed_ts) AS first_listed
    FROM bot_list WHERE user_name IS NOT NULL GROUP BY user_name
), matched AS (
    SELECT listed.*, own.sent, (
        SELECT first(other.user_name ORDER BY other.sent DESC, other.user_name DESC)
        FROM accounts other
        WHERE lower(trim(other.user_name, ' ')) = lower(trim(listed.user_name, ' '))
    ) AS lookalike
    FROM listed LEFT JOIN accounts own USING (user_name)
)
SELECT user_name, entries, first_listed, coalesce(sent, 0) AS message_count,
    CASE WHEN sent > 0 THEN 'active' WHEN lookalike IS NULL THEN 'unseen' ELSE 'mistyped' END
        AS finding,
    CASE WHEN sent IS NULL THEN lookalike END AS meant
FROM matched"""

CHATTER_RETENTION = f"""WITH {POSTS_CTE}, visits AS (
    SELECT DISTINCT channel, user_name, ts::DATE AS visit FROM posts
), days AS (
    SELECT channel, visit, count(*) AS chatters, count(*) FILTER (earlier IS NULL) AS new_chatters,
        count(*) FILTER (earlier = visit - 1) AS retained_chatters
    FROM (
        SELECT *, (SELECT max(e.visit) FROM visits e
            WHERE (e.channel, e.user_name) = (v.channel, v.user_name) AND e.visit < v.visit
        ) AS earlier
        FROM visits v
    ) GROUP BY channel, visit
)
SELECT d.channel, strftime(d.visit, '%Y%m%d') AS date_key, d.chatters, d.new_chatters,
    d.retained_chatters, d.retained_chatters / p.chatters AS retention
FROM days d LEFT JOIN days p ON p.channel = d.channel AND p.visit = d.visit - 1"""

# The exact distinct counts that the reach sketches approximate.
EXACT_REACH = f"""WITH {POSTS_CTE}
SELECT grain, label, count(*) AS message_count, count(DISTINCT user_name) AS chatters
FROM (
    SELECT user_name, unnest(['channel', 'game', 'day', 'all']) AS grain,
        unnest([channel, game, strftime(ts, '%Y%m%d'), 'all']) AS label
    FROM posts
) GROUP BY grain, label"""

AUDIENCE_OVERLAP = f"""WITH {_CHANNEL_PAIRS}
SELECT *, shared / (audience_a + audience_b - shared) AS jaccard FROM pairs"""

CHANNEL_COMMUNITIES = f"""WITH RECURSIVE {_CHANNEL_PAIRS}, links AS (
    SELECT unnest([channel_a, channel_b]) AS near, unnest([channel_b, channel_a]) AS far
    FROM pairs WHERE shared * 10 >= audience_a + audience_b - shared
), reachable AS (
    SELECT channel, channel AS other FROM sizes
    UNION
    SELECT channel, far FROM reachable JOIN links ON near = other
)
SELECT channel, min(other) AS community, count(*) AS community_size FROM reachable GROUP BY ALL"""

_CHANNEL_TRANSITIONS = f"""{POSTS_CTE}, moves AS (
    SELECT lag(channel) OVER by_user AS origin, lag(ts) OVER by_user AS left_at,
        channel AS target, ts AS arrived_at
    FROM posts WINDOW by_user AS (PARTITION BY user_name ORDER BY ts, seq)
    QUALIFY origin <> target AND arrived_at <= left_at + INTERVAL 600 SECOND
)"""

AUDIENCE_HANDOFFS = f"""WITH {_CHANNEL_TRANSITIONS}, {BROADCASTS_CTE}
SELECT channel, ended_at,
    (row_number() OVER (broadcast ORDER BY count(*) DESC, target DESC))::INT AS place, target,
    count(*) AS chatters, count(*) / sum(count(*)) OVER broadcast AS share
FROM moves JOIN broadcasts
ON origin = channel AND started_at <= left_at AND left_at < ended_at AND ended_at <= arrived_at
GROUP BY channel, ended_at, target
WINDOW broadcast AS (PARTITION BY channel, ended_at) QUALIFY place <= 3"""

CHANNEL_INFLUENCE = f"""WITH RECURSIVE {_CHANNEL_TRANSITIONS}, channels AS (
    SELECT channel, (SELECT count(*) FROM moves WHERE target = channel) AS moves_in,
        (SELECT count(*) FROM moves WHERE origin = channel) AS moves_out, count(*) OVER () AS n
    FROM (SELECT DISTINCT channel FROM posts)
), shares AS (
    SELECT a.channel AS giver, b.channel AS taker, 0.15::DOUBLE / a.n AS base,
        CASE WHEN a.moves_out = 0 THEN 1 / a.n ELSE count(origin) / a.moves_out END AS part
    FROM channels a CROSS JOIN channels b
    LEFT JOIN moves ON origin = a.channel AND target = b.channel
    GROUP BY a.channel, b.channel, a.n, a.moves_out
), ranks AS (
    SELECT 0 AS step, channel, 1 / n AS influence FROM channels
    UNION ALL
    SELECT step + 1, taker, base + 0.85 * sum(influence * part)
    FROM ranks JOIN shares ON giver = channel WHERE step < 20 GROUP BY step, taker, base
)
SELECT channel, moves_in, moves_out, influence FROM channels JOIN ranks USING (channel)
WHERE step = 20"""

REACH_PLAN = f"""WITH RECURSIVE {_AUDIENCES}, picks AS (
    SELECT 0 AS place, NULL::VARCHAR AS channel, 0::BIGINT AS added, []::VARCHAR[] AS users
    UNION ALL (
        SELECT place + 1, m.channel, count(*), any_value(users) || list(user_name)
        FROM picks, members m
        WHERE place < 10 AND user_name NOT IN (SELECT unnest(users) FROM picks)
        GROUP BY place, m.channel ORDER BY count(*) DESC, m.channel DESC LIMIT 1
    )
)
SELECT place, channel, audience, added, len(users) AS reached
FROM picks JOIN sizes USING (channel)"""
