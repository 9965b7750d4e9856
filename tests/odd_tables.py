"""Small made-up input tables that are mostly edge cases.

Times sit on coarse grids, so ties and exact boundaries are common. They cross UTC midnight, local
midnight and the end of daylight saving time. All corrupted payloads are made up for the tests.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from tests.support import append_input_file

MIDNIGHT = datetime(2025, 11, 3, tzinfo=UTC)
METERS = ["M0000"] * 5 + [
    "M0001",
    "m0001",
    "M0001 ",
    "M0002",
    "M0003",
    "",
    "M\U0001f50c",
    "MＡ",
]
REGIONS = ["MAIN", "MAIN", "main", "WEST"]
CITIES = [
    ("Alder", "MAIN", 30.0, -97.0),
    ("Birch", "MAIN", 30.0, -97.3),
    ("Cedar", "MAIN", 30.0, -96.7),
    ("Cedar's Twin", "MAIN", 30.0, -96.7),
    ("Doña Ana", "MAIN", 33.0, -101.0),
    ("Elm", "WEST", 30.0, -97.01),
    ("Fir", "WEST", -16.5, 179.9),
    ("Gum", "WEST", -16.5, -179.9),
    ("Holly", "main", 89.9, 10.0),
    ("Ivy", "EMPTY", 0.0, 0.0),
]
CITY_NAMES = [city for city, *_ in CITIES[:-1]] + ["alder", "Alder ", "Nowhere"]


class EdgeCaseTables:
    """One method per input table, each returning its rows."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def rarely(self, usual, *odd, chance=0.1):
        return self.pick(*odd) if self.random.random() < chance else usual

    def number(self, low: float, high: float, decimals: int = 1) -> float:
        return round(self.random.uniform(low, high), decimals)

    def instant(
        self, step_seconds: int, steps: int, around_hours=(-48, -24, -17, 0)
    ) -> datetime:
        offset = self.random.randint(-steps, steps) * step_seconds
        nudge = self.rarely(0, 1, -1, 2_500_000)
        hours = self.pick(*around_hours)
        return MIDNIGHT + timedelta(hours=hours, seconds=offset, microseconds=nudge)

    def stored_at(self, ts: datetime) -> datetime | None:
        return self.pick(
            None, ts, ts, ts + timedelta(hours=1), ts + timedelta(days=2), MIDNIGHT
        )

    def with_repeats(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def iso(self, ts: datetime, separator: str = "T") -> str:
        zone = timezone(timedelta(minutes=self.pick(0, -300, -360, 330)))
        return (
            ts.astimezone(zone)
            .isoformat(separator)
            .replace("+00:00", self.pick("Z", "+00:00"))
        )

    def payload(self, fields: dict) -> str | None:
        kept = {
            name: value for name, value in fields.items() if self.random.random() > 0.04
        }
        text = json.dumps(kept, ensure_ascii=self.pick(True, False))
        odd = (None, "", "null", text[:-1], text + " x", f"[{text}]", f" {text}\n")
        return self.rarely(text, *odd)

    def cities(self):
        return CITIES

    def meter_telemetry(self):
        rows = []
        for _ in range(1100):
            ts = self.instant(5, self.pick(8, 40, 250))
            meter = self.pick(*METERS, "only readings")
            city = self.rarely(
                CITY_NAMES[sum(meter.encode()) % 9], *CITY_NAMES, chance=0.3
            )
            power = self.rarely(self.number(0, 6, 3), 0.0, -1.25, 900.0)
            voltage = self.pick(
                self.number(238, 242), self.number(238, 242), self.number(228, 235)
            )
            voltage = self.rarely(voltage, None, 235.5, 244.5, 250.0, 0.0, chance=0.25)
            rows.append((ts, meter, city, power, voltage, self.stored_at(ts)))
        return self.with_repeats(rows) + [
            (MIDNIGHT, "one reading", "Gum", 1.0, None, None)
        ]

    def meter_events(self):
        rows = []
        for _ in range(350):
            ts = self.instant(5, self.pick(8, 40, 250))
            meter = self.pick(*METERS, "only events")
            kind = self.pick("offline", "offline", "online", "online", "fault")
            kind = self.rarely(kind, "OFFLINE", "online ", "", "reboot")
            rows.append(
                (ts, meter, kind, self.pick(None, "", 'a "b"\nç'), self.stored_at(ts))
            )
        return self.with_repeats(rows)

    def grid_conditions(self):
        rows = {}
        for _ in range(700):
            ts = self.instant(300, self.pick(15, 40))
            region = self.pick(*REGIONS)
            load = self.rarely(
                self.number(650, 990, 2), 750.0, 1500.0, 1500.5, 0.0, -5.0, math.nan
            )
            capacity = self.rarely(1000.0, None, 0.0)
            wind = self.rarely(self.number(0, 300), None)
            solar = self.rarely(0.0, None)
            rows[ts, region] = (
                ts,
                region,
                load,
                capacity,
                wind,
                solar,
                self.stored_at(ts),
            )
        return [
            *rows.values(),
            (MIDNIGHT, "NO LOAD", math.nan, 1000.0, None, None, None),
        ]

    def weather(self):
        rows = {}
        for _ in range(220):
            ts = self.instant(1800, 7)
            city = self.pick(*CITY_NAMES[:-1])
            measures = [self.rarely(self.number(15, 40), None, 24.0) for _ in range(3)]
            rows[ts, city] = (ts, city, *measures, self.stored_at(ts))
        return list(rows.values())

    def grid_pulls(self):
        return [
            (pull, self.pick(*REGIONS), self.instant(3600, 1)) for pull in range(1, 30)
        ]

    def load_feed(self):
        def sample():
            load = self.rarely(self.number(500, 900), None, math.nan)
            return (
                self.random.randint(0, 26),
                self.rarely(self.instant(150, 12), None),
                load,
            )

        return self.with_repeats([sample() for _ in range(700)])

    def fuel_feed(self):
        headers = (
            "Time,Wind,Solar",
            "SOLAR_MW,Wind Status,Inland wind,Wind,Time",
            "Time,Gas",
            "Time,Wind and Solar,Gas",
            "When,Wind",
        )

        def cell(name: str) -> str:
            if name in ("Time", "When"):
                time = self.iso(self.instant(150, 12), " ")
                return self.rarely(time, "", "pending", "2025", "2025-11-31 00:00:00Z")
            if name == "Wind Status":
                return self.pick("ok", "")
            number = self.pick("", "NaN", "-3", "1e2", str(self.number(0, 99)))
            return self.rarely(number, "ERR", chance=0.02)

        def body() -> str:
            header = self.pick(*headers)
            lines = [
                ",".join(map(cell, header.split(",")))
                for _ in range(self.pick(0, 2, 30, 30))
            ]
            lines = [
                self.rarely(line, line + ",", line.rpartition(",")[0], "")
                for line in lines
            ]
            end = self.pick("\n", "\r\n")
            return end.join([header, *self.with_repeats(lines)]) + self.pick(end, "")

        return [(pull, body()) for pull in range(3, 32)] + [(32, "")]

    def weather_payloads(self):
        def answer() -> str | None:
            hours = [self.instant(1800, 7) for _ in range(self.pick(0, 6, 6, 6))]
            suffix = self.pick("", "", ":00", ":00Z", "-05:00", ":30.5+0100")
            times = [f"{hour:%Y-%m-%dT%H:%M}{suffix}" for hour in hours]
            bad_times = (None, "2025-11-31T25:00", "2025-11-02", 7)
            hourly = {
                "time": [self.rarely(time, *bad_times, chance=0.03) for time in times]
            }
            for name in ("temperature_2m", "relative_humidity_2m", "wind_speed_10m"):
                values = [
                    self.rarely(self.number(10, 40), None, 20, "n/a") for _ in hours
                ]
                hourly[name] = self.rarely(
                    values, values[:4], values[:4], values * 2, None, 5
                )
            return self.payload(
                {"hourly": self.rarely(hourly, None, [], "none", {}), "extra": [1]}
            )

        def fetch() -> tuple:
            return (
                self.pick(*CITY_NAMES),
                self.instant(3600, 2),
                self.rarely(200, 503, None),
            )

        return [(number, *fetch(), answer()) for number in range(250)]

    def meter_messages(self):
        odd_powers = (1.0005, 1.0015, 2, "2.5", None, True)

        def message() -> str | None:
            return self.payload(
                {
                    "ts": self.rarely(
                        self.iso(self.instant(5, 40)), None, "unknown", 2025
                    ),
                    "meter_id": self.pick(*METERS, 7, 12345, "42", None),
                    "city": self.rarely(self.pick(*CITY_NAMES), None, ""),
                    "power_kw": self.pick(self.number(-1, 6, 4), *odd_powers),
                    "voltage_v": self.pick(
                        self.number(230, 250, 2), 240.25, 240.35, "high", None
                    ),
                    "event_type": self.pick(
                        "offline", "online", "fault", "", "reboot", None
                    ),
                    "detail": self.pick(None, "", 'a "b"\nç\U0001f50c', "x" * 5000),
                    "firmware": {"ts": "not this one"},
                }
            )

        topics = ("telemetry", "telemetry", "events", "events", "Events", "diagnostics")
        return [
            (n, self.pick(*topics), self.instant(5, 40), message()) for n in range(400)
        ]

    def grid_uploads(self):
        def upload() -> str | None:
            measures = ("load_mw", "capacity_mw", "wind_mw", "solar_mw")
            return self.payload(
                {
                    "ts": self.rarely(
                        self.iso(self.instant(300, 4, (0, 30))), None, "soon"
                    ),
                    "region": self.rarely(self.pick(*REGIONS), None, ""),
                    **{
                        name: self.rarely(self.number(0, 999), None, "900", 5)
                        for name in measures
                    },
                }
            )

        return [(number, self.instant(3600, 1), upload()) for number in range(300)]


def generate_edge_case_rows(name: str, seed: int = 0) -> list[tuple]:
    return getattr(EdgeCaseTables(seed), name)()


def write_edge_case_tables(data_dir: Path, names, seed: int = 0) -> Path:
    """Write the tables as three files each, so that repeats and ties span tasks."""
    for name in names:
        rows = generate_edge_case_rows(name, seed)
        for part in range(3):
            append_input_file(data_dir, name, rows[part::3])
    return data_dir
