"""Explicit schemas for the service's input tables. Schema inference is never used."""

DIRECTORY_PAGES_SCHEMA = (
    "page_id BIGINT, poll_ts TIMESTAMP, page_offset BIGINT, body STRING"
)
DIRECTORY_ENTRIES_SCHEMA = "poll_ts TIMESTAMP, list_position BIGINT, channel STRING, viewers INT, game STRING, delay INT"
CHAT_LINES_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP, user_name STRING, target_name STRING, message STRING"
)
CHAT_TOPIC_SCHEMA = "seq BIGINT, arrival_ts TIMESTAMP, payload STRING"
CHAT_MESSAGES_SCHEMA = (
    "seq BIGINT, ts TIMESTAMP, arrival_ts TIMESTAMP, channel STRING, user_name STRING, "
    "message STRING, viewers INT, game STRING, delay INT"
)
STATUS_HISTORY_SCHEMA = (
    "channel STRING, date_key STRING, time_ms BIGINT, message_count BIGINT, viewers INT, "
    "game STRING, token_count BIGINT, write_seq BIGINT"
)
ROSTER_SCHEMA = "channel STRING, viewers INT, game STRING, delay INT"
SCORES_SCHEMA = (
    "channel STRING, window_end TIMESTAMP, viewers_score DOUBLE, activity_score DOUBLE, "
    "engagement_score DOUBLE, spam_score DOUBLE"
)
READ_REQUESTS_SCHEMA = (
    "request_id BIGINT, ts TIMESTAMP, kind STRING, channel STRING, date_key STRING"
)
BOARD_RESETS_SCHEMA = "reset_ts TIMESTAMP"
BOT_LIST_SCHEMA = "entry_id BIGINT, user_name STRING, listed_ts TIMESTAMP"

TABLE_SCHEMAS = {
    "directory_pages": DIRECTORY_PAGES_SCHEMA,
    "directory_entries": DIRECTORY_ENTRIES_SCHEMA,
    "chat_lines": CHAT_LINES_SCHEMA,
    "chat_topic": CHAT_TOPIC_SCHEMA,
    "chat_messages": CHAT_MESSAGES_SCHEMA,
    "status_history": STATUS_HISTORY_SCHEMA,
    "saved_roster": ROSTER_SCHEMA,
    "saved_scores": SCORES_SCHEMA,
    "read_requests": READ_REQUESTS_SCHEMA,
    "board_resets": BOARD_RESETS_SCHEMA,
    "bot_list": BOT_LIST_SCHEMA,
}
