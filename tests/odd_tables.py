"""Small test tables with a high density of edge cases. All names, addresses and malformed strings are synthetic."""

import json
import random
from datetime import date, timedelta
from html import escape
from itertools import product
from pathlib import Path
from urllib.parse import quote

from tests.helpers import at, write_table
from tourledger.sources import tables

NBSP = "\N{NO-BREAK SPACE}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"

PLAYER_IDS = [f"p{n}" for n in range(22)] + ["P1", "é", "𝒳", "ｚ", 'q"\\', ""]
KNOWN_AND_UNKNOWN_IDS = [*PLAYER_IDS, "ghost", "it's"]
NAMES = [
    "Tor Bavund",
    "tor bavund",
    "Tor Bavunde",
    "Élvo Dørn, Jr.",
    f"E{COMBINING_ACUTE}lvo Dorn",
    f"Ana{NBSP}Lee",
    "Ana  Lee",
]
NAMES += ["Банан", "", "Al", "Bo", "Anna Banana", "Ola Vund\n", "ﬁn O'Hara"]
BIRTHDATES = [
    "1999/03/04",
    "1999/03/04",
    f" 1999-03-04{NBSP}",
    "2000/02/29",
    "2024/09/01",
    "1999/02/30",
    "",
    None,
]

VALID_WEEKS = [
    str(date(2024, 5, 6) + timedelta(weeks=n))
    for n in (*range(20), *range(23, 40), 52, 53)
]
VALID_WEEKS += [
    "1969-12-29",
    "2019-06-03",
    "2020-06-29",
    "2020-07-06",
    "2021-12-27",
    "2022-08-01",
    "2023-12-25",
]
WEEKS = [
    *VALID_WEEKS,
    "2019.03.04",
    "2023-02-30",
    "2024-5-6",
    "2024-05-06 ",
    "${env:HOME}'\\",
    "",
]
TRUNCATED_WEEK = "2024-09-30"
NEW_WEEKS = [str(date(2025, 6, 30) - timedelta(weeks=n)) for n in range(7)] + [
    "2019-03-04"
]

RANKING_TYPE_VALUES = ["singles", "singles", "doubles"]
TOURNAMENT_TYPE_VALUES = ["gs", "atp", "ch", "fu", "fu", "GS", "cup"]
NUMBER_TEXTS = [
    "7",
    "7",
    "12",
    "T7",
    "7T",
    "1,204",
    "+3",
    "-4",
    " 7",
    f"{NBSP}8\n",
    "-",
    "--5",
    "12.5",
    "٣",
    "9" * 20,
    "",
    None,
]
DATE_TEXTS = [
    "3 - 9 May, 2024",
    "3-9 May 2024 (final)",
    "28 April - 4 June, 2025",
    "30 December, 2023 - 5 January, 2024",
]
DATE_TEXTS += [
    f" 1{NBSP}-\n 8  June,  2025",
    "10 - 16 June, 2024",
    "3 - 9 Sep, 2024",
    "30 - 31 February, 2025",
]
DATE_TEXTS += ["100 - 101 May, 2024", "3 – 9 May, 2024", "soon", "", None]
BIO_TEXTS = {
    "Age": ["24 (2001/01/10)", "24", "x 12001/13/401"],
    "DOB": ["1990/05/06", ""],
    "Weight": [
        "194 lbs (88kg)",
        f"170{NBSP}lbs",
        "170lbs",
        "85 kg",
        f"170 lbs ({'9' * 20}kg)",
        None,
    ],
    "Height": ["6'4\" (192cm)", "6'3\"", "2'1\"", "tall"],
    "Turned pro": ["2013", "2013 ", "-1", "9" * 20],
    "Country": ["Kethmark \n KEX", "\nKEX", "Ormünia"],
    "Birthplace": ["Here, There", ""],
    "Plays": [
        "Left-Handed, One-Handed Backhand",
        "Left-Handed or Right-Handed, Two-Handed Backhand",
        "Two-Handed",
    ],
    "Coach": ["A & B", " "],
    "coach": ["ignored"],
}
RESULT_LINES = [
    '{"ok": true, "result": {"weeks_scraped": 3}}',
    f'{NBSP}{{"ok": 1, "result": {{"weeks_scraped": "3", "tournaments_scraped": 2.0, "players_updated": 4}}}} ',
    '{"ok": "yes", "result": [1]}',
    '{"ok": true, "ok": 0.0, "error": "second thoughts"}',
    '{"ok": [], "error": 5}',
    '{"ok": {}, "error": ""}',
    '{"ok": null, "error": "a\\nb"}',
    '{"ok": "", "result": {"weeks_scraped": 3}}',
]
NON_RESULT_LINES = [
    '{"ok": true} x',
    '{"ok": true',
    "{'ok': true}",
    '{"OK": true}',
    '["ok"]',
    '{"a": {"ok": 1}}',
    " hm ",
    "",
    NBSP,
]


class _RowGenerator(random.Random):
    """Generate random rows for each table. Repeating a candidate value increases its sampling weight."""

    def pick(self, *values):
        return self.choice(values)

    def some(self, values, max_size: int) -> list:
        return self.choices(values, k=self.randint(0, max_size))

    def fetch_time(self):
        return at(hours=self.randrange(6), microseconds=self.pick(0, 0, 120))

    def href(self):
        player_id = self.choice([*PLAYER_IDS[:12], "new1", "new2", "é"])
        return self.pick(
            *[f"/en/players/{self.pick('one', 'one', 'two')}/{player_id}/overview"] * 7,
            "/en/players/x/p1",
            "",
            None,
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def feed(self, count: int, make_row) -> list[dict]:
        return self.with_copies(
            [
                {"row_id": n, "fetched_at": self.fetch_time()} | make_row()
                for n in range(count)
            ]
        )

    def players(self):
        for player_id in PLAYER_IDS:
            bio = {
                "birthdate": self.choice(BIRTHDATES),
                "weight_kg": self.pick(70, 82, 0, 900, None),
                "height_cm": self.pick(170, 180, 191, 0, None),
                "turned_pro": self.pick(2015, None),
                "country": self.pick(
                    "Kethmark", "KETHMARK", "Ormünia", "Kethmark\n", "", None
                ),
                "handedness": self.pick("Left-Handed", "left", "", None),
                "backhand": self.pick("One-Handed", None),
            }
            yield {
                "player_id": player_id,
                "player_name": self.choice(NAMES),
                "player_slug": self.pick("stored", "", None, None),
                "scrape_attempted_at": self.pick(
                    None, None, "2025-06-24T11:59:59.9", "2025-06-24T12:00:00", "2030"
                ),
            } | self.pick(bio, bio, bio, {})

    def rankings(self):
        for player_id in [*KNOWN_AND_UNKNOWN_IDS[1:], None]:
            for ranking_type in ("singles", "doubles", "mixed"):
                density = self.pick(0, 0.05, 0.15, 0.6, 0.95, 1)
                for week in (week for week in WEEKS if self.random() < density):
                    yield {
                        "player_id": player_id,
                        "week_date": week,
                        "ranking_type": ranking_type,
                        "player_rank": self.pick(
                            1, 2, 2, 7, 10, 11, 100, 101, 70_000, 0, None
                        ),
                        "points": self.pick(
                            0,
                            7,
                            7,
                            12,
                            450,
                            12_045,
                            66_000,
                            5_000_000_000,
                            *range(20, 28),
                            -3,
                            None,
                        ),
                        "dropping": self.pick(7, None),
                    }
        for player_id in ("p1", "ghost"):
            yield {
                "player_id": player_id,
                "week_date": TRUNCATED_WEEK,
                "ranking_type": "singles",
                "player_rank": 7,
            }

    def tournaments(self):
        rows_by_key = {}
        for _ in range(170):
            end_date = date.fromisoformat(self.choice(VALID_WEEKS)) - timedelta(
                days=self.pick(0, 1, 1, 28, 29, -1)
            )
            row = {
                "season": self.pick(2019, 2022, 2023, 2024, 2024, 2025, 1980),
                "tournament_type": self.choice(TOURNAMENT_TYPE_VALUES),
                "tournament_name": self.pick("Open", "Cup", "Éclat", "", None),
                "venue": self.pick("Here", None),
                "country_code": self.pick("KEX", "kex", "ORW", None),
                "start_date": self.pick(
                    *[
                        str(end_date - timedelta(days=days))
                        for days in (6, 6, 7, 0, -2)
                    ],
                    "2024-05-03",
                    None,
                ),
                "end_date": self.pick(*[str(end_date)] * 7, "2024-02-30", None),
                "singles_winner_id": self.pick(
                    self.choice(KNOWN_AND_UNKNOWN_IDS),
                    self.choice(KNOWN_AND_UNKNOWN_IDS),
                    "p1",
                    " p1",
                    None,
                ),
                "singles_winner_name": self.pick("Tor", "", None),
                "doubles_winner_ids": self.pick(",", f" ,{NBSP}", ",,").join(
                    self.some(KNOWN_AND_UNKNOWN_IDS, self.pick(1, 1, 1, 3))
                )
                or None,
            }
            if row["season"] == 2022:
                row["singles_winner_id"] = None
            rows_by_key[tuple(row[name] for name in tables.TOURNAMENTS.key)] = row
        return rows_by_key.values()

    def ranking_cells(self) -> dict:
        columns = (
            "rank_text",
            "points_text",
            "move_text",
            "played_text",
            "dropping_text",
            "next_best_text",
        )
        return {column: self.choice(NUMBER_TEXTS) for column in columns} | {
            "ranking_type": self.choice(RANKING_TYPE_VALUES),
            "week_date": self.choice(WEEKS[:2] + WEEKS[-2:] + NEW_WEEKS[:4]),
            "player_href": self.href(),
            "player_name": self.pick("Tor", "Tor", "Tor", "tor", "A & <B>", "", None),
        }

    def event(self) -> dict:
        return {
            "season": self.pick(2016, 2022, 2024, 2025),
            "tournament_type": self.choice(TOURNAMENT_TYPE_VALUES),
            "tournament_name": self.pick("Open", "Open", "", None),
            "venue": self.pick("Here", "Here | ", "A | B||", "", None),
            "date_text": self.choice(DATE_TEXTS),
            "country_code": self.pick("KEX", None),
            "singles_name": self.pick("Tor", "", None),
            "singles_href": self.href(),
            "doubles_names": self.pick(self.some(["A", "B, Jr.", "", None], 3), None),
            "doubles_hrefs": self.pick(
                [self.href() for _ in range(self.randrange(4))], None
            ),
        }

    def bio(self) -> dict:
        items = [
            {"item_label": label, "item_text": self.choice(BIO_TEXTS[label])}
            for label in self.some(list(BIO_TEXTS), 9)
        ]
        unlabelled = [{"item_label": None, "item_text": "x"}, None]
        return {
            "player_id": self.choice(KNOWN_AND_UNKNOWN_IDS),
            "bio_items": self.pick(items, items, items + unlabelled, unlabelled, None),
        }

    def query_string(self):
        def make_encoded_ids() -> str:
            return self.pick(",", "%2C", "+,%c2%a0").join(
                quote(player_id) for player_id in self.some(KNOWN_AND_UNKNOWN_IDS, 4)
            )

        params = [
            f"{name}={make_encoded_ids()}"
            for name in (
                "players",
                "players",
                "p",
                "%70layers",
                "ids",
                "ids",
                "player_ids",
            )
        ]
        params += [
            "type=doubles",
            "type=Doubles",
            "axis=age",
            "axis=age",
            "metric=points",
            "players",
            "",
            "=",
            "ref=100%",
        ]
        params += [
            f"range={self.pick('YTD', '3Y', '5Y', 'All', 'all', '')}",
            "p=p1%zz,%FF,%E2%82,%ED%A0%80,a=b",
        ]
        params += [
            f"titles={self.pick('FU,+gs,gs', 'ch', 'none', 'all', 'ALL', '')}",
            f"ranking_type={self.pick('doubles', 'mixed', '')}",
        ]
        params += [
            f"q={quote(self.pick('AN', 'ana', 'a', 'Él', 'bavund', 'a lee', 'бан', '.*', ' ', ''))}"
        ] * 2
        return self.pick(
            *[self.pick("", "", "?", "??") + "&".join(self.some(params, 12))] * 9, None
        )

    def requests(self):
        for request_id in range(900):
            is_admin = request_id >= 600
            paths = ["/"] * 6 + [
                "/players/search",
                "/players/search",
                "/players",
                "/rankings/stored",
                "/admin",
            ]
            seconds = (
                self.randrange(86_340, 86_470)
                if is_admin
                else self.randrange(400) * 900
            )
            yield {
                "request_id": request_id * 7919 % 900,
                "requested_at": at(seconds, microseconds=self.pick(0, 0, 0, 1)),
                "peer_ip": self.pick("192.0.2.1", "192.0.2.2", " 192.0.2.2", "", None),
                "forwarded_for": self.pick(
                    *["192.0.2.1"] * 12 * is_admin,
                    f"{NBSP}192.0.2.3 , 192.0.2.9",
                    " ,x",
                    "",
                    None,
                ),
                "url_path": (
                    self.pick(*["/admin/jobs"] * 12, "/admin/dashboard")
                    if is_admin
                    else self.choice(paths)
                ),
                "query_string": self.query_string(),
            }

    def job_runs(self):
        for job_id in range(160):
            params = {
                "ranking_type": self.pick(
                    '"singles"', '"singles"', '"doubles"', '"Singles"', '["singles"]'
                ),
                "max_weeks": self.pick("1", "500", "null", "0", "5.0", '"5"', "true"),
                "num_players": self.pick("10", "10", "501", "1e2", "null", "9" * 20),
                "start_year": self.pick("1990", "2020", "2020", "2030", "1989"),
                "end_year": self.pick("2020", "2020", "2020", "2030", '"2020"'),
                "types": json.dumps(
                    self.pick(
                        ["gs"],
                        ["gs"],
                        ["fu", "fu"],
                        [],
                        ["gs", None],
                        ["gs", 1],
                        "gs",
                        [["gs"]],
                    )
                ),
            }
            payload = (
                "{"
                + ", ".join(
                    f'"{name}": {value}'
                    for name, value in params.items()
                    if self.random() < 0.93
                )
                + "}"
            )
            duplicate_key_payload = (
                '{"num_players": 0, "ranking_type": 1, ' + payload[1:]
            )
            yield {
                "job_id": job_id * 100 - 300,
                "job_type": self.pick(
                    *["rankings", "tournaments", "tournaments", "players"] * 3,
                    "Players",
                ),
                "params_json": self.pick(
                    *[payload] * 12,
                    duplicate_key_payload,
                    f" {payload}\n",
                    payload + "}",
                    payload[:-1],
                    f"[{payload}]",
                    NBSP + payload,
                    None,
                ),
                "started_at": at(job_id),
                "completed_at": self.pick(*[at(hours=self.randrange(9))] * 6, None),
                "exit_code": self.pick(0, 7, None),
            }

    def job_lines(self):
        for job_id in range(165):
            for line_no in range(1, self.randint(1, 6)):
                yield {
                    "job_id": job_id * 100 - 300,
                    "line_no": line_no,
                    "logged_at": self.fetch_time(),
                    "log_channel": self.pick("stdout", "stdout", "stderr"),
                    "line_text": self.choice(RESULT_LINES + NON_RESULT_LINES * 2),
                }

    def element(self, tag: str, css_class: str, text: str | None) -> str:
        opening_tag = self.pick(
            f'{tag} class="x {css_class}"',
            f"{tag.upper()} CLASS='{css_class}'",
            f"{tag} class={css_class}",
        )
        return (
            ""
            if text is None
            else f"<{opening_tag}>&nbsp;<b>{escape(text)}</b>\n</{tag}>"
        )

    def link(self, href: str | None, text: str | None) -> str:
        return (
            ""
            if href is None
            else f'<a href="{escape(href)}">{self.element("span", "n", text)}</a>'
        )

    def page(self, body: str) -> dict:
        ignored_markup = self.pick(
            "", f"<!-- {body} -->", f"<script>if (a < b) draw(`{body}`)</script>"
        )
        html = f"<!DOCTYPE html><html><body>{ignored_markup}<main>{body}{self.pick('', '</main></body></html>')}"
        return {
            "url": f"https://tour.example/{self.randrange(25)}",
            "fetched_at": self.fetch_time() + timedelta(days=30, hours=-3),
            "html": self.pick(*[html] * 12, "", '{"error": "timeout"}', None),
        }

    def ranking_page(self) -> dict:
        css_classes = {
            "rank_text": "rank",
            "points_text": "points",
            "move_text": "pointsMove",
            "played_text": "tourns",
        }
        rows = ""
        for cells in (self.ranking_cells() for _ in range(self.randrange(7))):
            link = self.link(cells["player_href"], cells["player_name"])
            numeric_cells = "".join(
                self.element("td", css, cells[column])
                for column, css in css_classes.items()
            )
            rows += f'<tr class="lower-row"><td class="player"><span>2</span><img src=x>{link}</td>{numeric_cells}</tr>'
        table = f'<table class="desktop-table"><thead><tr class="lower-row"></tr></thead><tbody>{rows}</tbody></table>'
        return self.page(table) | {
            "ranking_type": self.choice(RANKING_TYPE_VALUES),
            "week_date": self.choice(NEW_WEEKS + WEEKS[:1]),
        }

    def index_page(self) -> dict:
        options = "".join(
            f'<option value="{week}">w</option>'
            for week in [*self.sample(NEW_WEEKS, 7), "", WEEKS[0]]
        )
        select = f'<select id="dateWeek-filter"><option value="Current Week"> 2025.06.30 </option>{options}</select>'
        empty_select = (
            '<select id="dateWeek-filter"><option value="">Choose</option></select>'
        )
        return self.page(self.pick(select, select, empty_select)) | {
            "ranking_type": self.choice(RANKING_TYPE_VALUES),
            "week_date": None,
        }

    def archive_page(self) -> dict:
        items = '<li class="promo">Tickets</li>'
        for event in (self.event() for _ in range(self.randrange(6))):
            info = f'<svg class="tour-flag"><use href="/s.svg#flag-{self.pick("kex", "ab1", "")}"></use></svg>'
            info += "".join(
                self.element("span", *field)
                for field in zip(("name", "venue", "Date"), list(event.values())[2:])
            )
            winner_blocks = ""
            for label in self.some(
                ["Singles Winner", "Doubles Winners", "Singles and Doubles", "singles"],
                3,
            ):
                links = "".join(
                    self.link(self.href(), name) for name in self.some("AB", 2)
                )
                winner_blocks += (
                    f'<dl class="winner"><dt>{label}</dt><dd>{links}</dd></dl>'
                )
            items += f'<li><div class="tournament-info">{info}</div><div class="cta-holder">{winner_blocks}</div></li>'
        archive_key = {
            name: value
            for name, value in self.event().items()
            if name in ("season", "tournament_type")
        }
        return self.page(f'<ul class="events">{items}</ul>') | archive_key

    def bio_page(self) -> dict:
        items = "<li><span>Coach</span><div><span>too deep</span></div></li>"
        for label in self.some(list(BIO_TEXTS), 8):
            items += f"<li><span>{label}</span>{self.element('span', 'v', self.choice(BIO_TEXTS[label]))}</li>"
        return self.page(f'<div class="pd_content"><ul>{items}</ul></div>') | {
            "player_id": self.choice(KNOWN_AND_UNKNOWN_IDS)
        }


def _make_listing_requests() -> list[dict]:
    """Build requests for each listing endpoint with boundary, out-of-range and invalid query parameters."""
    queries = [
        "limit=500",
        "limit=501",
        "limit=5001",
        "limit=",
        "limit=+7+",
        "limit=1.5",
        f"limit={'9' * 25}",
    ]
    queries += [
        "year=2024",
        "year=last",
        "has_bio=TRUE",
        "has_bio=maybe",
        "latest_only=",
        "latest_only=off",
    ]
    queries += ["limit=0", "limit=-5", "country=(", "country=mark$"]
    path_query_pairs = product(
        ["/players", "/rankings/stored", "/tournaments"], queries
    )
    return [
        {
            "request_id": request_id,
            "requested_at": at(),
            "url_path": path,
            "query_string": query,
        }
        for request_id, (path, query) in enumerate(path_query_pairs, start=1000)
    ]


def _assign_page_ids(pages: list[dict]) -> list[dict]:
    return [page | {"page_id": page_id} for page_id, page in enumerate(pages)]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all edge-case tables. Only key and non-null constraints are guaranteed to hold."""
    generator = _RowGenerator(seed)
    table_rows = [
        (tables.PLAYERS, generator.players()),
        (tables.RANKINGS, generator.rankings()),
        (tables.TOURNAMENTS, generator.tournaments()),
        (tables.RANKING_FEED, generator.feed(400, generator.ranking_cells)),
        (tables.EVENT_FEED, generator.feed(300, generator.event)),
        (tables.BIO_FEED, generator.feed(120, generator.bio)),
        (
            tables.WEB_REQUESTS,
            generator.with_copies(list(generator.requests()))
            + _make_listing_requests(),
        ),
        (tables.JOB_RUNS, generator.job_runs()),
        (tables.JOB_LINES, generator.with_copies(list(generator.job_lines()))),
        (
            tables.RANKING_PAGES,
            _assign_page_ids(
                [generator.ranking_page() for _ in range(40)]
                + [generator.index_page() for _ in range(12)]
            ),
        ),
        (
            tables.ARCHIVE_PAGES,
            _assign_page_ids([generator.archive_page() for _ in range(40)]),
        ),
        (tables.BIO_PAGES, _assign_page_ids([generator.bio_page() for _ in range(50)])),
        (
            tables.REFETCH_PAGES,
            _assign_page_ids(
                [
                    generator.ranking_page() | {"week_date": week}
                    for week in [*WEEKS, *[TRUNCATED_WEEK] * 9]
                ]
            ),
        ),
    ]
    for table, rows in table_rows:
        write_table(output_dir, table, list(rows))
