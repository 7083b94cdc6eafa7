"""DuckDB common table expressions (CTEs) shared by the reference queries.

The SQL favors simplicity over scalability so that it validates the Spark code independently
instead of mirroring it. It requires the session time zone to be UTC.
"""

AS_OF = "TIMESTAMPTZ '2024-02-29 23:59:00+00'"

WORDS = r"regexp_extract_all(message, '[^\t-\r ]+')"
TOKEN_COUNT = rf"""CASE WHEN message = '' THEN 1
    ELSE len({WORDS}) + regexp_matches(message, '^[\t-\r ]+[^\t-\r ]')::INT END"""
ISO_TIME = "strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ')"

ENGAGEMENT = """CASE WHEN viewers = 0 THEN 'Infinity'::DOUBLE
    ELSE message_count::DOUBLE * 2 / (viewers::DOUBLE / 1000) END"""
SCORE_COLUMNS = f"""viewers::DOUBLE AS viewers_score, message_count::DOUBLE AS activity_score,
    floor({ENGAGEMENT}) AS engagement_score, floor(token_count / message_count) AS spam_score"""

HISTORY_CTE = """history AS (
    SELECT *, strptime(date_key, '%Y%m%d')::TIMESTAMPTZ + to_milliseconds(time_ms) AS window_end
    FROM status_history
    QUALIFY row_number() OVER (PARTITION BY channel, date_key, time_ms ORDER BY write_seq DESC) = 1
)"""

LISTINGS_CTE = """listings AS (
    SELECT * FROM directory_entries
    QUALIFY row_number() OVER (PARTITION BY poll_ts, channel ORDER BY list_position DESC) = 1
)"""

BROADCASTS_CTE = f"""{LISTINGS_CTE}, marked AS (
    SELECT *, poll_ts > lag(poll_ts) OVER (PARTITION BY channel ORDER BY poll_ts)
        + INTERVAL 380 SECOND AS after_break
    FROM listings
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY channel ORDER BY poll_ts) AS breaks
    FROM marked
), broadcasts AS (
    SELECT channel, min(poll_ts) AS started_at, max(poll_ts) + INTERVAL 20 SECOND AS ended_at,
        count(*) AS polls, max(viewers) AS peak_viewers, avg(viewers) AS mean_viewers
    FROM numbered GROUP BY channel, breaks
)"""

POSTS_CTE = "posts AS (SELECT * FROM chat_messages WHERE channel <> 'Error' AND user_name IS NOT NULL)"

ROSTER_CTE = """lists AS (
    SELECT page_id, poll_ts, page_offset,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body, '$.streams') = 'ARRAY' THEN json_extract(body, '$.streams[*]')
        END END AS items
    FROM directory_pages
), entries AS (
    SELECT page_id, poll_ts, page_offset + place - 1 AS list_position,
        item ->> '$.channel.name' AS channel, (item ->> '$.viewers')::INT AS viewers,
        item ->> '$.game' AS game, (item ->> '$.delay')::INT AS delay
    FROM (
        SELECT page_id, poll_ts, page_offset, unnest(items) AS item,
            generate_subscripts(items, 1) AS place
        FROM lists
    )
), verdicts AS (
    SELECT poll_ts, count(*) AS pages, count(*) FILTER (
        items IS NULL OR page_id IN (SELECT page_id FROM entries WHERE coalesce(channel, '') = '')
    ) AS bad_pages
    FROM lists GROUP BY poll_ts
), polls AS (
    SELECT poll_ts, row_number() OVER (ORDER BY poll_ts) AS poll_number
    FROM verdicts WHERE bad_pages = 0
), listed AS (
    SELECT * FROM entries JOIN polls USING (poll_ts)
    QUALIFY row_number() OVER (
        PARTITION BY poll_ts, channel ORDER BY list_position DESC, page_id DESC) = 1
), versions AS (
    SELECT channel, poll_ts AS valid_from, least(
            lead(poll_ts) OVER (PARTITION BY channel ORDER BY poll_ts),
            (SELECT min(p.poll_ts) FROM polls p
             WHERE p.poll_number % 19 = 0 AND p.poll_ts > listed.poll_ts)
        ) AS valid_to, viewers, game, delay
    FROM listed
)"""

LINES_CTE = """lines AS (
    SELECT DISTINCT seq, ts, substring(target_name, 2) AS channel, user_name, message
    FROM chat_lines
)"""

ENRICHED_CTE = f"""{ROSTER_CTE}, {LINES_CTE}, enriched AS (
    SELECT seq, ts, l.channel, user_name, message, viewers, game, delay, valid_from AS poll_ts
    FROM lines l JOIN versions v ON l.channel = v.channel AND ts >= valid_from
    WHERE valid_to IS NULL OR ts < valid_to
)"""

CONSUMED_CTE = f"""{ENRICHED_CTE}, records AS (
    SELECT * REPLACE (date_trunc('millisecond', ts) AS ts),
        viewers IS NULL OR game IS NULL OR message IS NULL AS is_faulty
    FROM enriched
), messages AS (
    SELECT seq, ts, channel, message, viewers, game FROM records WHERE NOT is_faulty
    UNION ALL
    SELECT seq, ts, 'Error', '', 0, 'Error' FROM records WHERE is_faulty
)"""


def _json_string_field(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


DECODED_CTE = rf"""parsed AS (
    SELECT seq, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM chat_topic
), objects AS (
    SELECT * FROM parsed
    WHERE json_type(doc) = 'OBJECT' AND seq NOT IN (
        SELECT seq FROM parsed, json_tree(doc) node
        GROUP BY seq, node.parent, node.key HAVING count(*) > 1
    )
), claims AS (
    SELECT seq, arrival_ts, doc IS NOT NULL AS readable,
        {_json_string_field("Channel")} AS channel, {_json_string_field("User")} AS user_name,
        {_json_string_field("Message")} AS message, {_json_string_field("Game")} AS game,
        CASE WHEN json_type(doc, '$.Viewers') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match({_json_string_field("Viewers")}, '[+-]?[0-9]+')
            THEN try_cast(trunc((doc ->> '$.Viewers')::DOUBLE) AS INT) END AS viewers,
        CASE WHEN json_type(doc, '$.Delay') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.Delay' AS INT) END AS delay,
        CASE WHEN regexp_full_match(
                {_json_string_field("Time")}, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{{3}}Z')
            THEN try_cast(doc ->> '$.Time' AS TIMESTAMPTZ) END AS sent_ts
    FROM chat_topic LEFT JOIN objects USING (seq)
), checked AS (
    SELECT *, coalesce(sent_ts, arrival_ts) AS ts,
        CASE WHEN channel IS NULL THEN 'Channel' WHEN viewers IS NULL THEN 'Viewers'
            WHEN game IS NULL THEN 'Game' WHEN message IS NULL THEN 'Message' END AS bad_field
    FROM claims WHERE readable
), decoded AS (
    SELECT seq, 'ok' AS outcome, ts, channel, user_name, message, viewers, game, delay, arrival_ts
    FROM checked WHERE bad_field IS NULL
    UNION ALL
    SELECT seq, 'fallback', ts, 'Error', NULL, '', 0, 'Error', NULL, arrival_ts
    FROM checked WHERE bad_field IS NOT NULL
)"""


def json_quote(column: str) -> str:
    """Return SQL that encodes a column as a JSON string with minimal escaping and lowercase hex."""
    return rf"""coalesce('"' || array_to_string(list_transform(
        regexp_extract_all({column}, '(?s).'), lambda c: CASE
            WHEN c IN ('"', '\') THEN '\' || c
            WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn_fr'[unicode(c) - 7]
            WHEN unicode(c) < 32 THEN printf('\u%04x', unicode(c))
            ELSE c END), '') || '"', 'null')"""


# Aggregate expressions that build one JSON document per channel and date, and one per leaderboard.
HISTORY_DOCUMENT = f"""'{{"channelName":' || {json_quote("channel")} || ',"channelViews":'
    || to_json(list({{
        date: date_key, count: message_count, time: time_ms, viewers: viewers,
        messageLength: token_count
    }} ORDER BY time_ms)) || '}}' AS document"""
BOARD_DOCUMENT = f"""'{{"top":[' || coalesce(string_agg(
    '{{"name":' || {json_quote("channel")} || ',"value":'
    || CASE WHEN isinf(score) THEN '"Infinity"' ELSE printf('%.1f', score) END || '}}',
    ',' ORDER BY place), '') || ']}}' AS document"""
ALL_BOARDS_JOIN = """unnest(['viewers', 'activity', 'engagement', 'spam']) metrics(metric)
LEFT JOIN boards USING (metric)"""


def build_windows_subquery(source: str, size_s: int = 30, slide_s: int = 10) -> str:
    """Build a subquery that emits each row, with `window_end`, once per window containing its `ts`."""
    return f"""(
    SELECT r.*, to_timestamp((epoch_us(ts) // {slide_s}000000 + step) * {slide_s}) AS window_end
    FROM {source} r, range(1, {size_s // slide_s + 1}) steps(step)
)"""


def build_status_cte(source: str, size_s: int = 30, slide_s: int = 10) -> str:
    """Build the `status` CTE, which aggregates messages to one row per channel and window."""
    return f"""status AS (
    SELECT channel, window_end, strftime(window_end, '%Y%m%d') AS date_key,
        epoch_ms(window_end) % 86400000 AS time_ms, count(*) AS message_count,
        last(viewers ORDER BY ts, seq) AS viewers, last(game ORDER BY ts, seq) AS game,
        sum({TOKEN_COUNT})::BIGINT AS token_count
    FROM {build_windows_subquery(source, size_s, slide_s)} GROUP BY channel, window_end
)"""


def build_scores_cte(source: str, condition: str = "true") -> str:
    """Build the `scores` CTE from each channel's latest status window that matches `condition`."""
    return f"""scores AS (
    SELECT channel, window_end, {SCORE_COLUMNS} FROM {source} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY channel ORDER BY window_end DESC) = 1
)"""


def build_boards_cte(
    source: str, partition_by: str = "NULL", skipping: bool = True
) -> str:
    """Build the `boards` CTE, which ranks channel scores and keeps places 1 to 10 per metric."""
    return f"""boards AS (
    SELECT *, (
        row_number() OVER (PARTITION BY {partition_by}, metric ORDER BY score DESC, channel DESC)
        - ({skipping} AND metric IN ('engagement', 'spam'))::INT
    )::INT AS place
    FROM (
        SELECT *, unnest(['viewers', 'activity', 'engagement', 'spam']) AS metric,
            unnest([viewers_score, activity_score, engagement_score, spam_score]) AS score
        FROM {source}
    )
    QUALIFY place BETWEEN 1 AND 10
)"""
