"""DuckDB SQL equivalents of the directory and roster queries."""

from chatgauge.plans.shared_sql import ROSTER_CTE

_ROSTER_CHANGES = f"""{ROSTER_CTE}, held_before AS (
    SELECT poll_ts, poll_number, channel, valid_from AS last_seen FROM polls JOIN versions
    ON valid_from < poll_ts AND poll_ts <= coalesce(valid_to, 'infinity')
), added AS (
    SELECT poll_ts, channel FROM listed ANTI JOIN held_before USING (poll_ts, channel)
), absent AS (
    SELECT poll_ts, channel, last_seen, poll_number % 19 = 0 AS evicted
    FROM held_before ANTI JOIN listed USING (poll_ts, channel)
)"""

DIRECTORY_SCAN = f"WITH {ROSTER_CTE} SELECT * FROM entries"

VALID_SNAPSHOTS = f"""WITH {ROSTER_CTE}
SELECT poll_ts, pages, bad_pages, bad_pages = 0 AS is_valid, poll_number,
    coalesce(poll_number % 19 = 0, false) AS is_sweep
FROM verdicts LEFT JOIN polls USING (poll_ts)"""

TOP_CHANNELS = f"""WITH {ROSTER_CTE}
SELECT poll_ts, list_position, channel, viewers, game, delay
FROM entries JOIN polls USING (poll_ts) WHERE list_position < 500
QUALIFY row_number() OVER (PARTITION BY poll_ts, list_position ORDER BY page_id DESC) = 1"""

DISTINCT_CHANNELS = """
SELECT poll_ts, channel, list_position, viewers, game, delay,
    count(DISTINCT list_position) OVER (PARTITION BY poll_ts, channel) AS listings
FROM directory_entries
QUALIFY row_number() OVER (PARTITION BY poll_ts, channel ORDER BY list_position) = 1"""

ROSTER_HISTORY = f"WITH {ROSTER_CTE} SELECT * FROM versions"

CHANNELS_ADDED = f"""WITH {_ROSTER_CHANGES}
SELECT poll_ts, channel, list_position, viewers,
    poll_ts > (SELECT min(valid_from) FROM versions v WHERE v.channel = added.channel) AS rejoined
FROM added JOIN entries USING (poll_ts, channel)
QUALIFY row_number() OVER (PARTITION BY poll_ts, channel ORDER BY list_position, page_id) = 1"""

CHANNELS_REMOVED = f"WITH {_ROSTER_CHANGES} SELECT * FROM absent"

ROSTER_CHURN = f"""WITH {_ROSTER_CHANGES}, counts AS (
    SELECT poll_ts, poll_number,
        (SELECT count(*) FROM listed x WHERE x.poll_ts = p.poll_ts) AS listed,
        (SELECT count(*) FROM added x WHERE x.poll_ts = p.poll_ts) AS added,
        (SELECT count(*) FROM absent x WHERE x.poll_ts = p.poll_ts) AS absent,
        (SELECT count(*) FROM absent x WHERE x.poll_ts = p.poll_ts AND x.evicted) AS evicted
    FROM polls p
)
SELECT *, (sum(added - evicted) OVER (ORDER BY poll_ts))::BIGINT AS roster_size FROM counts"""

ROSTER_UPSERT = """
SELECT channel, viewers, game, delay, poll_ts AS last_seen,
    CASE WHEN channel IN (SELECT channel FROM saved_roster) THEN 'replaced' ELSE 'inserted' END
        AS outcome
FROM directory_entries
QUALIFY row_number() OVER (PARTITION BY channel ORDER BY poll_ts DESC, list_position DESC) = 1
UNION ALL
SELECT channel, viewers, game, delay, NULL, 'kept'
FROM saved_roster ANTI JOIN directory_entries USING (channel)"""

ROSTER_STREAM = f"""WITH {_ROSTER_CHANGES}
SELECT channel, viewers, game, delay,
    (SELECT max(poll_ts) FROM added a WHERE a.channel = v.channel) AS joined_at,
    valid_from AS last_seen
FROM versions v WHERE valid_to IS NULL"""
