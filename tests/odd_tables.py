"""Generate a small, fully synthetic test dataset with a high rate of edge-case rows.

Zone codes deliberately do not sort by zone position, so that tests catch any confusion between
"lowest code" and "first zone".
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CODES = [str(4000 + zone_pos * 37 % 101) for zone_pos in range(1, 26)]
CAMPAIGNS = [
    (1, 25, 1.0, 0.5),
    (2, 25, 3.0, 0.75),
    (3, 5, 0.4, 0.5),
    (4, 5, 2.0, 0.6),
    (5, 1, 1.0, 0.7),
    (6, 3, 2.0, 0.5),
    (7, 10, 1.5, 0.5),
    (8, 2, 1.0, 0.5),
]

_TYPES = {
    "text": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float64(),
    "utc": pa.timestamp("us", "UTC"),
    "local": pa.timestamp("us"),
}
_MONDAY = datetime(2025, 3, 3, tzinfo=timezone.utc)
_HEADER = "T_Link_ID,Day,Time,Weather,Dest,CntOn,CntOff,CntEmp,"
_MALFORMED_LINES = [
    "",
    "  ",
    _HEADER,
    "-- note --",
    "T_1;1;1;1",
    "T_2,3",
    ",,,,,,,,",
    '"",1,2,"",',
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all input tables to ``output_dir`` as Parquet."""
    generator = _EdgeCaseGenerator(seed)
    trip_columns = "taxi_id:text day_no:int time_slot:int start_zone:text end_zone:text"
    noise_columns = "noise_start:text noise_end:text"
    tables = {
        "zone_codes": ("zone_code:text zone_pos:int", sorted(zip(CODES, range(1, 26)))),
        "campaigns": (
            "campaign_id:long dest_size:int epsilon:float p_value:float",
            CAMPAIGNS,
        ),
        "route_priors": (
            "start_zone:text end_zone:text weight:float",
            generator.priors(),
        ),
        "taxi_visits": (
            "taxi_id:text day_no:int time_slot:int weather:text dest:text "
            "cnt_on:text cnt_off:text cnt_emp:text batch_no:int",
            generator.visits(),
        ),
        "visit_lines": ("file_name:text line_no:long raw_line:text", generator.lines()),
        "noisy_trips": (f"{trip_columns} {noise_columns}", generator.noisy_trips(5)),
        "noisy_trips_wide": (
            f"{trip_columns} {noise_columns}",
            generator.noisy_trips(15),
        ),
        "device_reports": (
            f"report_id:long campaign_id:long taxi_id:text sent_at:utc received_at:utc {noise_columns}",
            generator.device_reports(),
        ),
        "events": (
            "event_id:long ts:local user_id:long event_type:text",
            generator.events(),
        ),
    }
    for name, (columns, rows) in tables.items():
        fields = [column.split(":") for column in columns.split()]
        schema = pa.schema([(field, _TYPES[type_name]) for field, type_name in fields])
        pq.write_table(
            pa.table(list(zip(*rows)), schema=schema), output_dir / f"{name}.parquet"
        )


class _EdgeCaseGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: Sequence, rate: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < rate else default

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def taxi(self) -> str | None:
        taxi_id = "T_0" if self.random() < 0.33 else f"T_{self.randint(1, 30)}"
        return self.mostly(taxi_id, [None, "", "t_1", "T_1 ", "택시", "T" * 1200])

    def time(self) -> tuple:
        day = self.mostly(self.randint(1, 7), [None, -1, 0, 8, 2**31 - 1, -(2**31)])
        return day, self.mostly(
            self.choice([0, 1, 2, 3, 20, 46, 47]), [None, -1, 48, 2330]
        )

    def place(self, width: int) -> int:
        """Sample a zone index, skewed toward low values. The 25th zone is never sampled."""
        return int(min(width, 24) * self.random() ** 2.5)

    def code(self, zone_index: int) -> str | None:
        code = CODES[zone_index]
        return self.mostly(
            code, [None, "", "9999", f"{code} ", f"{code}.0", "４０３７"], 0.08
        )

    def bits(
        self, zone_index: int, width: int, p: float = 0.5, q: float = 1 / math.e
    ) -> str | None:
        bits = "".join(
            str(int(self.random() < (p if k == zone_index else q)))
            for k in range(width)
        )
        prefix = bits[:-1]
        malformed = [
            None,
            "",
            prefix,
            f"{bits}0",
            f"{bits}\n",
            f"{prefix}\n",
            f"{prefix}2",
            f"{prefix}１",
        ]
        return self.mostly(bits, malformed, 0.05)

    def visit(self) -> tuple:
        taxi_id = self.taxi()
        home_zone = sum((taxi_id or "").encode()) % 12
        zone_index = home_zone if self.random() < 0.4 else self.place(25)
        return (
            taxi_id,
            *self.time(),
            self.mostly("1", [None, "rain, sleet"]),
            self.code(zone_index),
        )

    def visits(self) -> list[tuple]:
        rows = self.with_copies(
            [(*self.visit(), "1", None, "n/a") for _ in range(1500)]
        )
        rows += [("only once", 1, 1, "1", CODES[0], "1", "1", "1")]
        rows += [("ends untimed", 1, 1, "1", CODES[0], "1", "1", "1")]
        rows += [("ends untimed", 2, None, "1", CODES[1], "1", "1", "1")]
        batched_rows = [(*row, self.choice([-1, 2, 7, 40])) for row in rows]
        return [*batched_rows, (None, None, None, None, None, None, None, None, 3)]

    def lines(self) -> list[tuple]:
        rows = [("empty.csv", 1, _HEADER)]
        for file_name in ("a.csv", "_b c+d%20=e.csv", "방문.csv"):
            lines = [" ", _HEADER]
            for _ in range(400):
                taxi_id, day, slot, *rest = (
                    "" if value is None else value for value in self.visit()
                )
                day = self.mostly(
                    day, ["Mon", "3.0", " 3", "03", "+3", "4294967297", "３"]
                )
                fields = [
                    str(value)
                    for value in (taxi_id, day, slot, *rest, "1", "", "a\\", "")
                ]
                quoted = [
                    f'"{f}"' if "," in f or self.random() < 0.1 else f for f in fields
                ]
                line = ",".join(quoted) + self.mostly("", ["x,y"])
                lines.append(self.mostly(line, _MALFORMED_LINES))
            rows += [
                (file_name, line_no, line)
                for line_no, line in enumerate(lines, start=1)
            ]
        self.shuffle(rows)
        return rows

    def noisy_trips(self, width: int) -> list[tuple]:
        rows = []
        for _ in range(600):
            taxi_id = self.taxi()
            home_zone = sum((taxi_id or "").encode()) % (width - 1)
            start = self.mostly(home_zone, [self.place(width - 1)], 0.5)
            end = self.place(width)
            zone_codes = (self.code(start), self.code(end))
            trip = (taxi_id, *self.time(), *zone_codes)
            rows.append((*trip, self.bits(start, width), self.bits(end, width)))
        return self.with_copies(rows)

    def device_reports(self) -> list[tuple]:
        day = timedelta(hours=24)
        delays = [
            day,
            -day,
            day + timedelta(microseconds=1),
            3 * day,
            timedelta(hours=-9),
        ]
        rows = [(0, 6, "single report", _MONDAY, _MONDAY, "010", "001")]
        for i, (campaign_id, width) in enumerate([(2, 25), (8, 2)] * 4):
            rows.append(
                (5000 + i, campaign_id, "stuck", _MONDAY, _MONDAY, *["1" * width] * 2)
            )
        for report_id in self.sample(range(1, 5000), 900):
            campaign_id, width, epsilon, p = self.choice(CAMPAIGNS[:5])
            received_at = _MONDAY + timedelta(hours=self.randint(0, 500))
            sent_at = received_at - self.mostly(timedelta(minutes=5), delays, 0.2)
            sent_at = self.mostly(
                sent_at, [None, datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc)]
            )
            bit_strings = [
                self.bits(self.place(width), width, p, math.exp(-epsilon)) for _ in "se"
            ]
            campaign_id = self.mostly(campaign_id, [None, 99], 0.04)
            rows.append(
                (
                    report_id,
                    campaign_id,
                    self.taxi(),
                    sent_at,
                    received_at,
                    *bit_strings,
                )
            )
        return self.with_copies(rows)

    def priors(self) -> list[tuple]:
        routes = [
            (self.code(self.place(25)), self.code(self.place(25))) for _ in range(250)
        ]
        allowed = [route for route in routes if route != (CODES[0], CODES[0])]
        weights = (
            self.mostly(self.choice([1.0, 2.0, 7.5]), [None, 0.0, -3.0])
            for _ in allowed
        )
        return self.with_copies(
            [(*route, weight) for route, weight in zip(allowed, weights)]
        )

    def events(self) -> list[tuple]:
        rows = []
        for _ in range(500):
            ts = self.mostly(
                datetime(2025, 1, 1) + timedelta(hours=self.randint(0, 40)), [None]
            )
            event_type = self.mostly(
                self.choice(["view", "click", "buy"]), [None, "", "View", "𝔞", "ａ"]
            )
            rows.append(
                (
                    self.randint(1, 20),
                    ts,
                    self.mostly(self.randint(1, 6), [None]),
                    event_type,
                )
            )
        return self.with_copies(rows)
