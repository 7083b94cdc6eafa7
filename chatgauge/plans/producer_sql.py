"""DuckDB SQL for the producer queries."""

from chatgauge.plans.shared_sql import ENRICHED_CTE, ISO_TIME, LINES_CTE, json_quote

LAND_CHAT_LINES = f"""WITH {LINES_CTE}
SELECT seq, ts, {ISO_TIME} AS iso_time, strftime(ts, '%Y%m%d') AS date_key, channel, user_name,
    message
FROM lines"""

ENRICH_MESSAGES = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

ENRICH_CURRENT_ROSTER = (
    f"WITH {LINES_CTE} SELECT * FROM lines JOIN saved_roster USING (channel)"
)

ENCODE_MESSAGES = f"""
SELECT seq, '{{"Time":"' || {ISO_TIME} || '","Channel":' || {json_quote("channel")}
    || ',"User":' || {json_quote("user_name")} || ',"Message":' || {json_quote("message")}
    || ',"Viewers":' || viewers || ',"Game":' || {json_quote("game")}
    || ',"Delay":' || coalesce(delay::VARCHAR, 'null') || '}}' AS payload
FROM chat_messages"""

PUBLISH_CHAT_TOPIC = f"""WITH {ENRICHED_CTE}
SELECT {ISO_TIME} AS iso_time, channel, user_name, message, viewers, game, delay FROM enriched"""

PUBLISH_CHAT_STREAM = PUBLISH_CHAT_TOPIC
