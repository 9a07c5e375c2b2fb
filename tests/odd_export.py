"""Generate a small export covering edge cases and data quality issues.

All data, including the malformed files, is synthetic test data.
"""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from matchlake.sources.export import TABLES, table_path
from tests.support import arrow_table

BIG_ID = 2**62 + 1
TEAM_IDS = [1, 2, 3, 4, 5, 6, 7, -8, BIG_ID]
CLUBS = [
    "FC Ávila",
    " fc ávila ",
    "FC Avila",
    "Norte",
    "Norte II",
    "Sur (1.º)",
    "",
    "Este",
    "Oeste",
]
PLAYERS = [
    "Ana Ríos",
    "Ana Rios",
    "ana ríos",
    "Bo",
    "Bo Ng",
    "de Luz",
    "De Luz Bo",
    "O'Neil*",
    "",
    "Eva Bono",
    "Eva ",
]
WATCHED_NAMES = ["Ríos", "Rios", "Bo", "BO", "De Luz", "O'Neil*", "Nobody"]
VALID_DATES = [
    "2019-12-31",
    "2020-01-01",
    "2020-01-02",
    "2020-02-29",
    "2020-03-01",
    "2020-05-17",
]
INVALID_DATES = [
    "",
    "postponed",
    "09/03/2020",
    "2019-02-29 00:00:00",
    "2020-1-2",
    " 2020-01-01",
    "2020",
    "0000-00-00 00:00",
]
WORDS = [
    "Barcelona",
    "REAL\r\n  Madrid",
    "real\xa0madrid",
    "Atlético",
    "Valencian",
    "la\x0bliga",
    "left-back",
    "SAID",
    "the",
    "goal",
    "goals",
    "Goal,",
    "İstanbul",
    "Ríós",
    "2020",
    '"quoted"',
    "back\\slash",
    "⚽",
    "Bond",
    "x_Bo",
    "Bo9",
]
BROKEN_JSON = [
    "",
    " \n\t",
    "[]",
    "[ ]\n",
    '[{"id": "cut',
    '{"id": "lone"}',
    '{"id": "a"}\n{"id": "b"}\n',
    "<html>503</html>",
    '[{"id": "tail"}] tail',
    '[{"id": "a"}][{"id": "b"}]',
    '[{"id": "mixed"}, 7]',
    '[{"id": "hole"}, null]',
    "null",
    '[[{"id": "deep"}]]',
    "[{'id': 'single'}]",
    '[{"id":"a"}],"next_page":2',
    '[{"id":"a"}],"more":[{"id":"b"}]',
    '[],"x":1',
    '{"id": "a"}, {"id": "b"}',
]


def write(output_dir: Path, seed: int = 7) -> str:
    generator = _ExportGenerator(seed)
    tables = generator.tables()
    tables["match_events"] += generator.events_of_regulars()
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, TABLES[name]), table_path(str(output_dir), name)
        )
    return str(output_dir)


def write_empty_export(output_dir: Path) -> str:
    for name, schema in TABLES.items():
        pq.write_table(arrow_table([], schema), table_path(str(output_dir), name))
    return str(output_dir)


class _ExportGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values, null_rate: float = 0.08):
        return (
            None
            if self.random.random() < null_rate
            else self.random.choice(list(values))
        )

    def named(self, names, prefix: str = ""):
        return self.pick([{f"{prefix}id": 1, f"{prefix}name": self.pick(names)}])

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))

    def moment(self) -> datetime:
        return datetime(2020, 1, 1, tzinfo=UTC) + timedelta(
            days=self.random.randrange(3)
        )

    def day(self):
        if self.random.random() < 0.15:
            return self.pick(INVALID_DATES)
        return self.pick(VALID_DATES, 0) + self.pick(["", " 00:00:00", "T23:59Z"], 0)

    def result(self, result_id: int) -> dict:
        return {
            "id": result_id,
            "country_id": self.pick([1, 2, 9]),
            "league_id": self.pick([10, 20, 99]),
            "season": self.pick(["2018/2019", "2019/2020", "2021/2022", ""]),
            "stage": self.pick(range(3)),
            "date": self.day(),
            "match_api_id": self.pick([BIG_ID, 5]),
            "card": self.pick(["", "<card>é</card>"], 0.5),
            "home_team_api_id": self.pick(TEAM_IDS),
            "away_team_api_id": self.pick(TEAM_IDS),
            "home_team_goal": self.pick(range(4)),
            "away_team_goal": self.pick(range(3)),
        }

    def details(self, match_id: int, version: int) -> dict:
        return {
            "match_id": match_id,
            "match_date": self.pick(VALID_DATES + [self.day()]),
            "kick_off": self.pick(["20:00:00.000"]),
            "match_week": self.pick([1]),
            "home_score": self.pick(range(3)),
            "away_score": self.pick(range(2)),
            "home_team": self.named(CLUBS, "home_team_"),
            "away_team": self.named(CLUBS, "away_team_"),
            "competition": self.named(["Liga", "Copa"], "competition_"),
            "season": self.named(["2019/2020"], "season_"),
            "stadium": self.named(["Campo \\ Ñ"]),
            "last_updated": f"2020-06-0{version}T00:00:00",
        }

    def event(self, event_number: int) -> dict:
        return {
            "id": f"é{event_number}" if event_number % 7 else f"E{event_number}",
            "index": self.pick(range(25)),
            "period": self.pick([1, 2]),
            "minute": self.pick([-1, 0, 4, 5, 47]),
            "second": self.pick([0, 59]),
            "type": self.named(["Pass", "Pass", "Pass", "Shot", "pass", "Carry"]),
            "team": self.named(CLUBS[:4] + [""]),
            "player": self.named(PLAYERS),
            "position": self.named(["Back", "Wing", "back"]),
            "location": self.pick(
                [
                    [],
                    [5.0],
                    [0.0, 0.0],
                    [120.0, 80.0],
                    [119.9, 10.0, 2.0],
                    [-0.1, 5.0],
                    [60.0, 80.1],
                    [None, 3.0],
                ]
            ),
            "possession": self.pick(range(4)),
            "possession_team": self.named(CLUBS),
            "play_pattern": self.named(["Open Play"]),
            "duration": self.pick(
                [0.0, 1.005, -1.005, 0.015, 2.675, 0.000001, 9876543.21], 0.3
            ),
            "under_pressure": self.pick([True, False], 0.5),
            "pass": self.pick(
                [
                    {
                        "recipient": self.named(PLAYERS),
                        "outcome": self.pick([self.named(["Out"])], 0.7),
                    }
                ]
            ),
        }

    def events_of_regulars(self) -> list[dict]:
        """Generate enough events to compute a playing style for a few players."""
        team = {"id": 1, "name": CLUBS[0]}
        players = [{"id": 1, "name": name} for name in PLAYERS[:8]]
        events = [
            self.event(1000 + i) | {"player": players[i % len(players)]}
            for i in range(200)
        ]
        return self.with_copies(
            [event | {"match_id": 3, "team": team} for event in events]
        )

    def article(self, article_number: int) -> dict:
        words = self.random.choices(
            WORDS + PLAYERS + CLUBS, k=self.random.randrange(14)
        )
        content = "".join(
            word + self.pick([" ", " ", "\n", "\t ", "\f"], 0) for word in words
        )
        return {
            "link": self.pick([f"link {article_number}"]),
            "title": self.pick([" A, title ", "\tTitle\n", "", "Sevilla"]),
            "content": self.pick([content]),
            "author": self.pick(["Ana"]),
            "source": self.pick(["Uno", "uno", ""]),
            "publish_time": self.day(),
        }

    def json_files(self, make_records, count: int) -> list[dict]:
        dump_options = [{"indent": 2}, {"ensure_ascii": False}, {"sort_keys": True}]
        bodies = [
            json.dumps(make_records(), **self.pick(dump_options, 0))
            for _ in range(count)
        ]
        name_templates = [
            "_hidden {}.json",
            "with space+plus%20 {}.json",
            "ñ/{}.json",
            "plain-{}.json",
        ]
        return [
            {
                "file_name": self.pick(name_templates, 0).format(i),
                "match_id": self.pick([-1, 1, 2], 0),
                "delivered_at": self.moment(),
                "body": body,
            }
            for i, body in enumerate(bodies + bodies[:2] + BROKEN_JSON)
        ]

    def delivered_events(self) -> list[dict]:
        overrides = [
            {},
            {"id": None},
            {"related_events": ["a", None]},
            {"Duration": "other", "a.b": 1, "a": {"b": 2, "c": {}}},
            {"a": [1, "x"]},
        ]
        events = [
            self.event(self.random.randrange(880, 930)) | self.pick(overrides, 0)
            for _ in range(8)
        ]
        return [
            {
                key: value
                for key, value in event.items()
                if value is not None or self.pick([0], 0.5)
            }
            for event in events
        ]

    def csv_file(self, n_rows: int) -> dict:
        buffer = io.StringIO()
        line_ending = self.pick(["\n", "\r\n"], 0)
        writer = csv.writer(
            buffer,
            quoting=self.pick([csv.QUOTE_ALL, csv.QUOTE_MINIMAL], 0),
            lineterminator=line_ending,
        )
        buffer.write(f"link,title,content,author,source,publish-time{line_ending}")
        for i in range(n_rows):
            writer.writerow(
                [*self.article(i).values(), "surplus"][: self.pick([3, 6, 6, 7], 0)]
            )
            buffer.write(self.pick(["", "", line_ending], 0))
        return {
            "file_name": f"press {n_rows}.csv",
            "delivered_at": self.moment(),
            "body": buffer.getvalue(),
        }

    def tables(self) -> dict[str, list[dict]]:
        disconnected_pairs = [(100, 101), (101, 102), (103, 103), (104, None)]
        valid_fields = {
            "date": VALID_DATES[0],
            "home_team_goal": 1,
            "away_team_goal": 1,
        }
        results = [self.result(result_id) for result_id in range(300)] + [
            self.result(300 + i)
            | valid_fields
            | {"home_team_api_id": home, "away_team_api_id": away}
            for i, (home, away) in enumerate(disconnected_pairs)
        ]
        updates = [
            self.result(self.random.randrange(270, 320))
            | {"update_id": i, "changed_at": self.moment()}
            for i in range(90)
        ]
        return {
            "countries": [{"id": 1, "name": "Norteña"}, {"id": 2}],
            "leagues": [{"id": 10, "country_id": 1, "name": "Liga"}, {"id": 20}],
            "teams": [
                {
                    "id": i,
                    "team_api_id": self.pick(TEAM_IDS[1:]),
                    "team_long_name": self.pick(CLUBS),
                }
                for i in range(16)
            ],
            "league_matches": results,
            "match_updates": self.with_copies(updates),
            "match_details": self.with_copies(
                [
                    self.details(match_id, version)
                    for match_id in range(2, 40)
                    for version in (1, 2)
                ]
            ),
            "match_events": self.with_copies(
                [
                    self.event(i) | {"match_id": self.pick([1, 2, 2, 3], 0)}
                    for i in range(900)
                ]
            ),
            "news_articles": self.with_copies([self.article(i) for i in range(200)]),
            "watch_names": [{"name": name} for name in WATCHED_NAMES],
            "event_files": self.json_files(self.delivered_events, 12),
            "match_files": self.json_files(
                lambda: [self.details(self.random.randrange(9), 3) for _ in range(3)], 4
            ),
            "news_files": [self.csv_file(n_rows) for n_rows in range(9)],
        }
