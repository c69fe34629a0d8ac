"""Small tables dense with edge cases: ties, nulls, duplicates, skewed keys and malformed text.

All data is synthetic, including the deliberately corrupted timestamps and JSON.
"""

import json
import random
from datetime import datetime

from lanewright.functions.times import WEEKDAYS
from tests.builders import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    NOON,
    SECOND,
    callin,
    notice,
    make_reassignment,
    response,
    stop,
    toggle,
    update,
)

REP_IDS = ["busy", "Ann", "ann", "a&b<c>", "émile", "ｚ", "\U0001f69a", "idle"]
REP_IDS += [f"rep{number}" for number in range(24)]
UNKNOWN_USER_IDS = ["ann ", "ANN", "", None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "TBD",
    "20240230120000Z",
    "20240130120000",
    "20240130120000+1900",
]
UTC_OFFSET_MINUTES = {
    "Z": 0,
    "-0000": 0,
    "-0600": -360,
    "+05:30": 330,
    "+1800": 1080,
    "-18:00": -1080,
}
STATUS_CODES = [200] * 8 + [204, 299, 199, 300, 500, None]
INVALID_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '[{"id":"1"}',
    '{"id":"1"} x',
    '[{"id":"1"},null]',
    "[1]",
    "7",
]


class EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.load_ids = [f"{number:04d}" for number in range(1000)] + [
            "7-A&B<",
            "",
            "é",
        ]

    def often(self, default, *edge_cases):
        return default if self.random.random() < 0.93 else self.pick(edge_cases)

    def moment(self) -> datetime:
        """Return a whole-second timestamp at or near noon, midnight or the US Central cutoff."""
        days = self.pick(
            [*range(-1, 15)] * 4 + [14, 14, 28, 30, 44, 45, *range(15, 44)]
        )
        hours = self.pick([0, 0, 4, 6, 12])
        seconds = self.pick([0, 1, -1])
        return NOON - days * DAY + hours * HOUR + seconds * SECOND

    def log_time(self) -> datetime:
        near_run_time = NOON + self.pick(range(-13, 26)) * 5 * MINUTE
        return (
            self.pick([self.moment(), near_run_time])
            + self.pick([0, 0, 1, -1]) * MICROSECOND
        )

    def compact(self, timestamp: datetime) -> str | None:
        suffix, minutes = self.pick(list(UTC_OFFSET_MINUTES.items()))
        text = f"{timestamp + minutes * MINUTE:%Y%m%d%H%M%S}{suffix}"
        return self.often(text, text, text, text, *INVALID_TIMESTAMPS)

    def user(self) -> str | None:
        return self.often(self.pick(["busy", self.pick(REP_IDS)]), *UNKNOWN_USER_IDS)

    def load_id(self) -> str:
        return self.pick(
            ["0000", self.pick(self.load_ids), self.pick(self.load_ids[:60])]
        )

    def rep(self, index: int) -> dict:
        counters = ("load_counter", "track_counter", "ontime_counter")
        valid_times = [
            "2024-01-30T10:00:00",
            "2024-01-30T10:00:00.000",
            "2024-01-30T10:00:00.5",
        ]
        invalid_times = [
            None,
            "",
            "n/a",
            "2024-02-30T10:00:00",
            "2024-01-30 10:00:00",
            "2024-01-30",
        ]
        return {
            "user_id": REP_IDS[index],
            "email": self.pick([f"m{index}"] * 6 + ["m3", "", None]),
            "manager_email": self.pick(
                [f"m{index - 1}"] * 5 + [f"m{index}", "m3", "m9", "", None]
            ),
            "work_days": self.often(
                self.random.choices([*WEEKDAYS, "wednesday", None], k=7), [], None
            ),
            "in_office": self.pick(["yes"] * 5 + ["no", "YES", None]),
            "qualified": self.pick(["true"] * 5 + ["false", "True", None]),
            **{
                name: self.pick([100, 100, 90, 80, 29, 3, 0, -2, 301, None])
                for name in counters
            },
            "movements": self.often(
                [self.often(self.load_id(), None, "?") for _ in "abcdef"], None
            ),
            "last_used": self.pick(
                [*valid_times, *valid_times, *invalid_times, "2024-01-31T12:07:00"]
            ),
        }

    def load(self, load_id: str) -> dict:
        arrival = self.moment()
        sequences = self.often(
            self.pick([[1], [1, 2], [3, 2, 1], [1, 2, 2, 4]]), [], [1, 3], [2, 2]
        )
        stops = []
        for sequence in sequences:
            arrived_at = arrival - (len(sequences) - sequence) * DAY
            delays = [-900, 0, 1800, 3600] * (
                5 if sequence == len(sequences) else 1
            ) + [3601, 9000]
            due_at = arrived_at - self.pick(delays) * SECOND
            window = self.pick([(due_at, None), (due_at - HOUR, due_at)])
            times = [ts and self.compact(ts) for ts in (*window, arrived_at)]
            entry = stop(sequence, *times, self.pick(["A", "A", "B", "a", None]))
            stops.append(
                self.often(
                    entry, entry, entry, None, {**entry, "movement_sequence": None}
                )
            )
        dispatcher_id = self.often(self.user(), "unassigned")
        return {
            "id": load_id,
            "dispatcher_user_id": "busy" if dispatcher_id == "idle" else dispatcher_id,
            "status": self.often(self.often("D", "A"), "V", "d", "D ", None),
            "stops": self.often(stops, stops, stops, None),
            "booked_at": self.often(
                self.pick([arrival - 2 * DAY, self.log_time()]), arrival, None
            ),
            "carrier_id": self.often(
                self.pick(["big", f"c{self.pick(range(9))}"]), "", None
            ),
            "distance_miles": self.pick([0.0, 120.0, 900.0, -1.0, None]),
        }

    def callins(self, load_id: str) -> list[dict]:
        count = 300 if load_id == "0000" else self.often(self.pick([1, 2, 5]), 0)
        called_at = self.moment()
        gaps = [0 * HOUR, MINUTE, 4 * HOUR, 4 * HOUR + MICROSECOND, -HOUR]
        rows = []
        for sequence in sorted(self.random.sample(range(1, 30_000), count)):
            called_at += self.pick(gaps)
            latitude = self.often(
                self.pick([32.0, 32.1, 36.0]), 0.0, None, 999.0, -90.0
            )
            longitude = self.often(-96.0, 0.0, None, 84.0, 180.0)
            ingest_fields = {
                "received_at": called_at
                + self.pick([0, 1, -1, 86400, 86401, 900_000]) * SECOND,
                "channel": self.pick(["app", "edi", "unknown", None]),
            }
            rows.append(
                callin(
                    load_id,
                    sequence,
                    latitude,
                    longitude,
                    self.often(called_at, None),
                    **ingest_fields,
                )
            )
        return rows

    def load_item(self, load_id: str) -> dict:
        item = {
            **self.load(load_id),
            "booked_at": None,
            "extra": {"a.b": [[1.5], {"c": True}]},
        }
        return {name: value for name, value in item.items() if self.often(True, False)}

    def callin_item(self) -> dict:
        edge_cases = [0, "0", "n/a", "", " 1", "1e2", "NaN", 1e-7, None, True]
        item = {
            "latitude": self.often(self.pick([32.5, "32.5", 33]), *edge_cases),
            "longitude": self.often(self.pick([-96.25, "-96"]), *edge_cases),
            "called_at": self.compact(self.moment()),
            "channel": self.pick(["app", None]),
        }
        return self.often(item, {}, {"Latitude": 1}, {"longitude": 0})

    def response(self, response_id: int) -> dict:
        endpoint = self.pick(
            ["search", "queue", "movement", "callins", "callins", "other"]
        )
        key, size = self.load_id(), self.pick([0, 1, 1, 2, 12])
        if response_id == 0:
            items = [self.load_item(load_id) for load_id in self.load_ids]
            return response(response_id, "search", "busy", items, at=NOON + DAY)
        if endpoint == "callins":
            items = [self.callin_item() for _ in range(size)]
        else:
            items = [
                self.load_item(self.pick([key, self.load_id()])) for _ in range(size)
            ]
            key = {"search": self.user() or "", "queue": "unassigned"}.get(
                endpoint, key
            )
        payload = self.pick([items, items[0] if items else None]) if size < 2 else items
        body = self.pick(["", " \n"]) + json.dumps(payload, indent=self.pick([None, 1]))
        fetched_at = NOON + self.pick([0, 0, 299, 300, -1]) * SECOND
        body = self.often(self.often(body, *INVALID_BODIES), *INVALID_BODIES)
        return response(
            response_id, endpoint, key, body, self.pick(STATUS_CODES), fetched_at
        )

    def put(self, put_id: int) -> dict:
        fields = {
            "user_id": self.often(
                self.pick(REP_IDS[:12] + ["hire"]), 5, *UNKNOWN_USER_IDS
            ),
            "email": self.pick(["new@example.com", None]),
            "days": self.pick(
                [["Sunday", "Monday", "Monday", "friday"], "Tuesdays & Monday", "Mon"]
            ),
            "inOffice": self.pick(["yes", "no"]),
            "qualified": self.pick(["true", "True", True]),
        }
        item = json.dumps(
            {name: value for name, value in fields.items() if self.often(True, False)}
        )
        item = self.pick(
            [item] * 6 + [item[:-1], f"[{item}]", f"{item}}}", "null", None]
        )
        return {
            "put_id": put_id,
            "put_at": NOON + self.pick([0, 1]) * SECOND,
            "item": item,
        }

    def change(self, change_id: int) -> dict:
        from_user = self.pick(
            ["unassigned"] * 9 + [self.pick(REP_IDS), self.pick(UNKNOWN_USER_IDS)]
        )
        to_user = (
            self.user()
            if from_user == "unassigned"
            else self.pick(REP_IDS + ["unassigned"])
        )
        status_code = self.pick(STATUS_CODES)
        return make_reassignment(
            change_id,
            self.log_time(),
            self.load_id(),
            from_user,
            to_user or "",
            status_code,
        )

    def mail(self, change: dict) -> dict:
        lag = self.pick(
            [0 * SECOND, MINUTE, 5 * MINUTE, 5 * MINUTE - MICROSECOND, -MICROSECOND]
        )
        mail = notice(
            change["change_id"], change["changed_at"] + lag, change["movement_id"]
        )
        return {
            **mail,
            "subject": self.often(mail["subject"], "new load 0001", "New load", None),
        }

    def landed(self, rows: list[dict]) -> list[dict]:
        """Return the rows in random order, with some of them duplicated."""
        with_duplicates = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    gen = EdgeCaseGenerator(seed)
    toggle_values = ["yes"] * 4 + ["no", "no", "YES", "", None]
    changes = [gen.change(change_id) for change_id in range(400)]
    updated_loads = [gen.load(gen.often(gen.load_id(), "new")) for _ in range(300)]
    logs = {
        "movements": [gen.load(load_id) for load_id in gen.load_ids],
        "movement_updates": [
            update(
                update_id,
                NOON + gen.pick(range(4)) * 7 * HOUR,
                load,
                gen.pick(STATUS_CODES),
            )
            for update_id, load in enumerate(updated_loads)
        ],
        "callins": [
            row for load_id in [*gen.load_ids, "lost"] for row in gen.callins(load_id)
        ],
        "toggles": [
            toggle(n, gen.log_time(), gen.user(), gen.pick(toggle_values))
            for n in range(500)
        ],
        "roster_puts": [gen.put(put_id) for put_id in range(60)],
        "reassignments": changes,
        "mail_log": [gen.mail(change) for change in changes],
    }
    return {
        "reps": [gen.rep(index) for index in range(len(REP_IDS))],
        "payloads": [gen.response(response_id) for response_id in range(700)],
        **{table: gen.landed(rows) for table, rows in logs.items()},
    }
