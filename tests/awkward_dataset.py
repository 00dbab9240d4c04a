"""A small dataset covering the edge cases that the real tables allow.

All data is synthetic, and much of it is deliberately corrupted. Every nullable column has nulls,
and keys are skewed: one athlete, contest, sport, country and message key each cover about a third
of the rows.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from podiumflow.domain import BIO_TABLE, BIO_TYPES, RESULT_TYPES, RESULTS_TABLE
from podiumflow.sources.dataset import (
    BETS,
    CHANGES,
    CSV_LINES,
    FEATURE_MESSAGES,
    RESULT_MESSAGES,
    START_LISTS,
    TABLE_TYPES,
)
from tests.builders import arrow_table, parse_utc

ATHLETES = [7, -3, 0, 2**31, 2**60 + 1, 2**60 + 2, *range(100, 140)]
NEWCOMERS = [900, 901, 902]
SPORTS = [
    "Judo",
    " JUDO ",
    "judo\t",
    "Fjäll/Run",
    "Гребля",
    'Sail "470", mixed',
    "",
    "  ",
]
COUNTRIES = ["XAA", "xaa ", " XAA", "XBB", "XCC", "XDD", ""]
MEDALS = [None, "Gold", " gold", "SILVER", "Bronze", "bronze\t", "none", ""]
SEXES = ["Male", "male ", "Female", "FEMALE", ""]
MALFORMED_MEASURES = [
    "",
    "unknown",
    "70-75",
    "63, 64",
    "180 CM",
    "80kg",
    "1,78",
    "NaN",
    "-Infinity",
]
EDGE_CASE_MEASURES = ["Infinity", "0", "-1", "1.78", "1780", " 180 ", "1.78e2"]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "ping",
    "[]",
    "null",
    "{}",
    '[{"athlete_id":7}]',
    "{'athlete_id':7}",
]
MISTYPED_VALUES = [7.5, "7", True, {"athlete_id": 7}, ["Judo"], 12, 2**70, None]
# Timestamps around a year boundary, a leap day, a DST transition and the Unix epoch.
BOUNDARY_TIMESTAMPS = [
    "2019-12-31T23:59:59.999999",
    "2020-01-01",
    "2020-02-29",
    "2021-11-07T04:00",
    "1969-12-31",
]


class _DatasetGenerator(random.Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def holed(self, row: dict, non_nullable: tuple[str, ...] = ()) -> dict:
        return {
            k: None if k not in non_nullable and self.random() < 0.04 else v
            for k, v in row.items()
        }

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 15

    def instant(self, year: int, n_days: int) -> dt.datetime:
        return parse_utc(f"{year}-01-01") + dt.timedelta(days=self.uniform(0, n_days))

    def measure(self, mean: float) -> str:
        if self.random() < 0.15:
            return self.choice(MALFORMED_MEASURES + EDGE_CASE_MEASURES)
        return f"{self.gauss(mean, 9):.{self.choice([0, 1])}f}"

    def profile(self) -> dict:
        return {
            "sex": self.skewed(SEXES),
            "country_noc": self.skewed(COUNTRIES),
            "height": self.measure(175),
            "weight": self.measure(70),
        }

    def athlete(self) -> dict:
        long_text = "word, " * 3000
        description = self.choice(
            [None, None, long_text + "a", long_text + "b", 'A "b"\\\r\nc\n']
        )
        identity = {
            "athlete_id": self.skewed(ATHLETES),
            "full_name": self.choice(["Åv", " ÅV"]),
        }
        birth_date = dt.date(self.randint(1960, 1961), 1, 1)
        return self.holed(
            identity | self.profile() | {"born": birth_date, "description": description}
        )

    def result(self, result_id: int) -> dict:
        held_at = (
            parse_utc(self.choice(BOUNDARY_TIMESTAMPS))
            if self.random() < 0.1
            else self.instant(2019, 5 * 365)
        )
        row = {
            "result_id": self.skewed([5, -9, 2**62 + result_id, *[result_id] * 20]),
            "contest_id": self.skewed(list(range(40))),
            "athlete_id": self.skewed(ATHLETES + NEWCOMERS),
            "sport": self.skewed(SPORTS),
            "event_name": self.choice(["Sprint, Men", '"Night" Cup']),
            "medal": self.skewed(MEDALS),
            "country_noc": self.skewed(COUNTRIES),
            "place": self.randint(1, 9),
            "verified": self.random() < 0.9,
            "held_at": held_at,
        }
        return self.holed(row)

    def changes(self) -> list[dict]:
        rows = []
        for change_id in range(90):
            change = {
                "change_id": change_id,
                "athlete_id": self.skewed([7, *ATHLETES[:20], *NEWCOMERS * 5]),
                "change_kind": self.choice(["upsert", "upsert", "upsert", "delete"]),
                "changed_at": parse_utc("2024-01-01")
                + dt.timedelta(days=13 * self.randrange(28)),
            }
            values = self.profile() if change["change_kind"] == "upsert" else {}
            rows.append(
                self.holed(change | values, ("change_id", "change_kind", "changed_at"))
            )
        chain = [(n, n + 1) for n in range(500, 519)]
        cycles = [(600, 601), (601, 602), (602, 600), (603, 600), (604, 604)]
        star = [(n, 510) for n in range(700, 715)]
        for source, target in (
            chain + cycles + star + [(130, 131), (131, 132), (133, 600)]
        ):
            merge = {
                "athlete_id": source,
                "change_kind": "delete",
                "merged_into": target,
            }
            rows.append(
                merge
                | {"change_id": 1000 + source, "changed_at": parse_utc("2024-12-30")}
            )
        return self.with_copies(rows)

    def pick(self) -> dict:
        entrant = {
            "contest_id": self.skewed([*range(12), 2**40]),
            "athlete_id": self.skewed(ATHLETES),
        }
        return self.holed(entrant | {"sport": self.skewed(SPORTS)})

    def start(self, entry_id: int) -> dict:
        # Some result deadlines coincide exactly with message arrival times.
        starts_at = parse_utc("2023-12-31") + dt.timedelta(days=13 * self.randrange(31))
        timestamps = {"entered_at": self.instant(2024, 365), "starts_at": starts_at}
        return (
            self.pick()
            | timestamps
            | {"entry_id": entry_id, "scratched": self.random() < 0.2}
        )

    def bet(self, bet_id: int) -> dict:
        amounts = [
            2.5,
            2.5,
            1.0,
            17.25,
            40.0,
            0.0,
            -1.0,
            0.5,
            float("nan"),
            float("inf"),
            None,
        ]
        bet_terms = {"stake": self.skewed(amounts), "odds": self.skewed(amounts)}
        placed_at = parse_utc("2024-01-01") + dt.timedelta(days=self.randrange(5))
        return (
            self.pick() | bet_terms | {"bet_id": bet_id * 2**20, "placed_at": placed_at}
        )

    def damaged(self, payload: dict) -> str | None:
        payload = {name: value for name, value in payload.items() if value is not None}
        name = self.choice(list(payload))
        if self.random() < 0.1:
            payload[name] = self.choice(MISTYPED_VALUES)
        elif self.random() < 0.05:
            payload[name.upper()] = payload.pop(name)
        text = json.dumps(payload, ensure_ascii=self.random() < 0.5)
        if self.random() < 0.12:
            return self.choice(
                [None, text[:-1], text[:30], text + " x", text * 2, *MALFORMED_PAYLOADS]
            )
        return text

    def messages(self, n_messages: int, make_message) -> list[dict]:
        offsets, rows = {0: 0, 1: 2**33, 5: 17}, []
        for _ in range(n_messages):
            partition = self.skewed(list(offsets))
            offsets[partition] += self.choice([1] * 12 + [2, 40])
            # Arrival times have ties, are out of offset order, and skip the third quarter.
            arrived_at = parse_utc("2024-01-01") + dt.timedelta(
                13 * self.choice([*range(14), 22, 28])
            )
            key, payload = make_message(arrived_at)
            position = {"msg_partition": partition, "msg_offset": offsets[partition]}
            value = self.damaged(payload)
            rows.append(
                position
                | {"arrived_at": arrived_at, "msg_key": key, "msg_value": value}
            )
        return rows

    def live_result(self, arrived_at: dt.datetime) -> tuple[str | None, dict]:
        result = self.result(self.randrange(150))
        hours_late = self.choice([0, 0.5, 3, 23.9, 24, -24, 24.01, -24.01, 500, -9000])
        tz = dt.timezone(dt.timedelta(hours=self.choice([0, 5.5, -8])))
        event_time = (
            (arrived_at - dt.timedelta(hours=hours_late)).astimezone(tz).isoformat()
        )
        result |= {
            "held_at": None,
            "timestamp": self.choice([event_time] * 9 + ["n/a", "2024"]),
        }
        return None if result["result_id"] is None else str(result["result_id"]), result

    def snapshot(self, arrived_at: dt.datetime) -> tuple[None, dict]:
        calculated_at = arrived_at - dt.timedelta(days=13 * self.randrange(2))
        row = {
            "sport": self.skewed(SPORTS[:3]),
            "medal": self.skewed(MEDALS[:2]),
            "sex": "Male",
            "country_noc": "XAA",
            "avg_height": self.choice(
                [175, 176, 177.25, 177.25, "NaN", "Infinity", "n/a"]
            ),
            "avg_weight": self.gauss(70, 1),
            "timestamp": calculated_at.isoformat(),
        }
        return None, self.holed(row)

    def csv_lines(self, header: list[str], records: list[dict]) -> list[dict]:
        def format_field(value) -> str:
            if value is None:
                return ""
            text = (
                f"{value:%Y-%m-%dT%H:%M:%SZ}"
                if isinstance(value, dt.datetime)
                else str(value)
            )
            text = text.translate(
                str.maketrans({"\\": "", "\r": "", "\n": "", '"': '\\"'})
            )
            return f'"{text}"' if "," in text or '"' in text or not text else text

        def format_line(record: dict) -> str:
            fields = [format_field(record[name]) for name in header]
            mistyped = [
                "x7" if name == "athlete_id" else f for name, f in zip(header, fields)
            ]
            return ",".join(
                self.choice([fields] * 20 + [[], fields[:3], [*fields, "x"], mistyped])
            )

        # Files arrive out of ID order, two arrive at the same time, and one is header-only.
        arrival_times = {
            4: "01-03T00:30",
            2: "01-03T00:30",
            1: "01-09T23:59",
            3: "01-20",
            8: "01-21",
        }
        files = {file_id: [",".join(header)] for file_id in arrival_times}
        uppercased = [
            {
                name: value.upper() if isinstance(value, str) else value
                for name, value in r.items()
            }
            for r in records[:20]
        ]
        for record in self.with_copies(records + uppercased):
            files[self.skewed([1, 2, 3, 4])].append(format_line(record))
        return [
            (file_id, line_no, parse_utc(f"2024-{arrival_times[file_id]}"), text)
            for file_id, lines in files.items()
            for line_no, text in enumerate(lines, 1)
        ]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    """Generate all dataset tables and write them to `output_dir` as Parquet."""
    generator = _DatasetGenerator(seed)
    athletes = [generator.athlete() for _ in range(120)]
    results = [generator.result(result_id) for result_id in range(600)]
    tables = {
        BIO_TABLE: generator.with_copies(athletes),
        RESULTS_TABLE: generator.with_copies(results),
        CHANGES: generator.changes(),
        RESULT_MESSAGES: generator.messages(500, generator.live_result),
        FEATURE_MESSAGES: generator.messages(200, generator.snapshot),
        CSV_LINES[BIO_TABLE]: generator.csv_lines(list(BIO_TYPES), athletes),
        CSV_LINES[RESULTS_TABLE]: generator.csv_lines(
            list(RESULT_TYPES), results[:250]
        ),
        START_LISTS: generator.with_copies(
            [generator.start(entry_id) for entry_id in range(300)]
        ),
        BETS: generator.with_copies([generator.bet(bet_id) for bet_id in range(400)]),
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(TABLE_TYPES[name], rows), output_dir / f"{name}.parquet"
        )
