"""A small synthetic capture dataset covering edge cases that are rare in real data.

Includes low-cardinality names to force key collisions and tied scores, timestamps on and one
microsecond either side of each boundary, multi-day gaps, large sender clock skew, and text that
exercises JSON escaping.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chatgauge.schemas import TABLE_SCHEMAS

MIDNIGHT = datetime(2024, 3, 1, tzinfo=timezone.utc)
CHANNELS = [
    *(
        "velmora_arena",
        "Error",
        "error",
        " ",
        "é",
        "😀",
        "￮",
        'say "hi"\\',
        "a\x1fb",
        "a/b=c",
    ),
    *(f"channel{number}" for number in range(8)),
]
USERS = [None, "", " ", *(f"user{number}" for number in range(40))]
GAMES = ["", "chess", "Chess", "chess ", "Error"]
TEXTS = [
    *(
        "",
        " ",
        "   ",
        "gg",
        "gg",
        "gg",
        "GG!",
        " gg",
        "gg ",
        "a  b\tc\x0bd\n",
        "a\xa0b　c",
    ),
    *(
        "gg gg wp",
        "\\u001F",
        "\\\x1f\x00\x01\x7f",
        '"quoted" /  ',
        "😀 😀",
        "12",
        "true",
        "{}",
    ),
    "long " * 300,
]
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema_ddl: str, rows) -> pa.Table:
    """Build an Arrow table from tuples and a flat Spark DDL schema."""
    fields = (column.split() for column in schema_ddl.split(", "))
    schema = pa.schema(
        (column, _ARROW_TYPES[type_name]) for column, type_name in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_capture(folder: Path, tables: dict[str, list[tuple]]) -> Path:
    """Write every capture table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


class EdgeCaseCapture(random.Random):
    """Random test data generator with one method per table that returns its rows."""

    def tables(self) -> dict[str, list[tuple]]:
        return {name: self._shuffled(getattr(self, name)()) for name in TABLE_SCHEMAS}

    def directory_pages(self):
        pages, poll_ts = [], MIDNIGHT - timedelta(days=2, minutes=10)
        for poll in range(75):
            step_s = (
                2 * 86_400 if poll == 12 else self.choice([20, 20, 20, 1, 0.000001, 90])
            )
            poll_ts += timedelta(seconds=step_s)
            offsets = self.choices([0, 0, 2, 100, 498, 700], k=self.randint(1, 3))
            pages += [(poll_ts, offset, self._page()) for offset in offsets]
        return self._numbered(pages)

    def chat_lines(self):
        targets = [
            None,
            "",
            "#",
            "😀channel0",
            "#CHANNEL1",
            *(f"#{name}" for name in CHANNELS),
        ]
        lines = self._numbered(
            (
                self._time(),
                self.choice(USERS),
                self.choice(targets),
                self.choice([None, *TEXTS]),
            )
            for _ in range(900)
        )
        return lines + self.choices(lines, k=100)

    def chat_topic(self):
        records = []
        for _ in range(600):
            sent_ts = self._time()
            records.append((sent_ts + self._lag(), self._payload(sent_ts)))
        for _ in range(200):
            arrival_ts, payload = self.choice(records[-60:])
            delay = timedelta(seconds=self.choice([0, 1, 400, 600, 600.000001, 1_100]))
            records.append((arrival_ts + delay, payload))
        return self._numbered(records)

    def chat_messages(self):
        events = [
            (self._time(), self._channel(), self.choice(USERS)) for _ in range(1_500)
        ]
        for _ in range(24):
            start = self._time()
            channel = self._channel()
            spammer = self.choice(USERS)
            senders = self.choice([USERS, [spammer]])
            for _ in range(self.randint(10, 60)):
                offset = timedelta(
                    seconds=self.choice([0, 0, 1, 30, 30, 50, 50, 60, 60, 60])
                )
                events.append((start + offset, channel, self.choice(senders)))
        end = max(ts for ts, _, _ in events) + timedelta(seconds=20, microseconds=500)
        rows = [self._message(ts, ts + self._lag(), *event) for ts, *event in events]
        # The latest message comes from a sender whose clock is days ahead. The others fall on and
        # around the resulting watermark cutoffs at which a silence or session is still open.
        rows.append(self._message(end, end - timedelta(days=3), "channel0", "user0"))
        for seconds in (70, 310):
            for micros in (-1, 0, 1):
                ts = end - timedelta(seconds=seconds, microseconds=micros)
                rows.append(self._message(ts, ts, f"edge{seconds}{micros:+}", "user1"))
        return self._numbered(rows)

    def directory_entries(self):
        entries = [
            (poll_ts, position, self._channel(), *self._attributes())
            for poll_ts in sorted({self._time() for _ in range(300)})
            for position in self.sample(range(40), self.randint(1, 25))
        ]
        return entries + self.choices(entries, k=100)

    def status_history(self):
        writes = []
        for _ in range(3_000):
            end = self._window_end()
            time_ms = (end - MIDNIGHT).seconds * 1_000
            count = self.choice([1, 1, 2, 2, 3, 7, 10, 30])
            status = (
                count,
                self._viewers(),
                self.choice(GAMES[:2] + ["go"] * 20),
                count * 3 // 2,
            )
            writes.append((self._channel(), end.strftime("%Y%m%d"), time_ms, *status))
        writes.append(("whale", "20240229", 86_390_000, 9 * 10**11, 1, "go", 0))
        return [(*write, seq) for seq, *write in self._numbered(writes)]

    def saved_roster(self):
        return [
            (channel, *self._attributes()) for channel in ["", "gone", *CHANNELS[::2]]
        ]

    def saved_scores(self):
        channels = ["gone", *CHANNELS[1::2]]
        return [
            (channel, self._window_end(), 0.0, 1.0, float("inf"), 2.0)
            for channel in channels
        ]

    def read_requests(self):
        kinds = [
            "history",
            "history",
            "viewers",
            "activity",
            "engagement",
            "spam",
            "Spam",
            "",
        ]
        dates = [None, None, "20240229", "20240301", "2024-02-29", "20240230", ""]
        boundary_timestamps = [
            reset_ts + timedelta(microseconds=micros)
            for (reset_ts,) in self.board_resets()
            for micros in (-1, 0, 1, 10**7) * 3
        ]
        return self._numbered(
            (
                ts,
                self.choice(kinds),
                self.choice([None, *CHANNELS[:4]]),
                self.choice(dates),
            )
            for ts in boundary_timestamps + [self._time() for _ in range(300)]
        )

    def board_resets(self):
        return [
            (MIDNIGHT + timedelta(seconds=s),)
            for s in (-86_400, -86_400, -125.5, -122, 300)
        ]

    def bot_list(self):
        names = [*USERS[:8], "USER1", " user20", "User21 ", "  ", "nobody"]
        return self._numbered((self.choice(names), self._time()) for _ in range(60))

    def _shuffled(self, rows):
        return self.sample(rows, len(rows))

    def _numbered(self, rows):
        """Shuffle rows and prepend unordered IDs that vary in high bits, low bits and sign."""
        rows = self._shuffled(list(rows))
        return [
            (self.choice([-(2**62), 0, 2**40]) + n, *row) for n, row in enumerate(rows)
        ]

    def _channel(self):
        return self.choice(CHANNELS[: self.choice([1, 6, len(CHANNELS)])])

    def _viewers(self):
        return self.choice([0, -3, 35, 35, 1_000, self.randint(1, 5_000), 2**31 - 1])

    def _attributes(self):
        viewers = None if self.random() < 0.1 else self._viewers()
        return viewers, self.choice([None, *GAMES]), self.choice([None, 0, 30])

    def _window_end(self):
        base_ts = MIDNIGHT + timedelta(
            hours=self.choice([0, 0, 0, 0, -6, -12, -24, -96])
        )
        return base_ts + timedelta(seconds=10 * round(self.gauss(0, 25)))

    def _time(self):
        micros = self.choice([0, 0, 0, 1, -1, 999, self.randrange(10**7)])
        return self._window_end() + timedelta(microseconds=micros)

    def _lag(self):
        return timedelta(
            seconds=self.choice([0, 0.2, 0.2, 3, 9, 10, 10.000001, 4_000, -2, -45])
        )

    def _message(self, ts, arrival_ts, channel, user):
        attributes = (self._viewers(), self.choice(GAMES), self.choice([None, 5]))
        return ts, arrival_ts, channel, user, self.choice(TEXTS), *attributes

    def _page(self):
        keys = ("viewers", "game", "delay")
        entries = [
            {"channel": {"name": name}, **dict(zip(keys, self._attributes()))}
            for name in self.choices(CHANNELS, k=self.choice([0, 1, 1, 4]))
        ]
        body = json.dumps(
            {"streams": entries, "total": 1}, ensure_ascii=self.random() < 0.5
        )
        if self.random() > 0.1:
            return body
        unnamed_entries = (
            None,
            {},
            {"channel": None},
            {"channel": {"name": ""}, "viewers": 1},
        )
        return self.choice(
            [
                *(
                    None,
                    "",
                    "<html>",
                    "null",
                    "{}",
                    '{"streams":null}',
                    "{'streams':[]}",
                ),
                *(body[:-1], body + "}", body + body, f"[{body}]", '{"Streams":[]}'),
                *(
                    json.dumps({"streams": [*entries, entry]})
                    for entry in unnamed_entries
                ),
            ]
        )

    def _payload(self, sent_ts):
        record = {
            "Time": sent_ts.isoformat(timespec="milliseconds").replace("+00:00", "Z"),
            "Channel": self._channel(),
            "User": self.choice(USERS),
            "Message": self.choice(TEXTS),
            "Viewers": self._viewers(),
            "Game": self.choice(GAMES),
            "Delay": 5,
        }
        edge_cases = [
            *(
                None,
                True,
                12,
                -12.9,
                5.0,
                1e30,
                2**31,
                -(2**31),
                [],
                {"Channel": "inner"},
            ),
            *("12", "+12", "-0", "12.9", " 12", "12\n", "", "99999999999", "١٢"),
            *(
                "2024-02-30T00:00:00.000Z",
                "2024-02-29T24:00:00.000Z",
                "2024-02-29T23:59:60.000Z",
            ),
            *(
                "2024-02-29T23:59:00Z",
                "2024-02-29 23:59:00.000Z",
                "2024-02-29T23:59:00.000Z\n",
            ),
        ]
        if self.random() < 0.5:
            record[self.choice([*record, "Viewers", "Time", "viewers"])] = self.choice(
                edge_cases
            )
        if self.random() < 0.05:
            del record[self.choice(list(record))]
        separators = (",", ":") if sent_ts.minute % 2 else (", ", ": ")
        text = json.dumps(
            record, ensure_ascii=self.random() < 0.5, separators=separators
        )
        if self.random() > 0.15:
            return text
        return self.choice(
            [
                *(
                    None,
                    "",
                    " ",
                    "null",
                    "12",
                    '"text"',
                    "{}",
                    f" {text}\n",
                    f"[{text}]",
                ),
                text[:-1],
                *(
                    text + "x",
                    text + "]",
                    f"{text},{text}",
                    text + text,
                    text.replace('"', "'"),
                ),
                *(
                    text[:-1] + ',"Game":"again"}',
                    text[:-1] + ',"extra":{"a":1,"a":2}}',
                ),
            ]
        )
