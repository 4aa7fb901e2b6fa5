"""Brute-force reference implementations for logic SQL can't express: HTML parsing, accents, recurrences and graphs.

Each query function takes a folder of tables and returns the expected rows of the query with the same name.
Pages are parsed with the standard library's HTML parser and normalized with the feed queries' equivalent SQL.
"""

import re
import tempfile
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from html.parser import HTMLParser
from itertools import combinations, permutations, product
from xml.etree.ElementTree import Element, SubElement

from tests.helpers import at, read_table, run_sql, write_table
from tourledger.domain import BIO_FIELDS, CORE_BIO_FIELDS
from tourledger.plans.equivalent_sql import load_equivalent_sql
from tourledger.plans.inputs import AS_OF
from tourledger.sources import tables

SQL = load_equivalent_sql()
KNOWN_LABELS = {
    "Age",
    "DOB",
    "Weight",
    "Height",
    "Turned pro",
    "Country",
    "Birthplace",
    "Plays",
    "Coach",
}
OPTIONS, ROWS, EVENTS = (
    "select#dateWeek-filter option",
    "table.desktop-table tbody tr.lower-row",
    "ul.events li",
)


def run_equivalent_sql(folder: str, query: str) -> list[dict]:
    return run_sql(folder, SQL[query]).to_pylist()


def get_client_key(request: dict) -> str:
    forwarded_for = request["forwarded_for"]
    return (
        forwarded_for.split(",")[0].strip() if forwarded_for else request["peer_ip"]
    ) or "unknown"


def _select_columns(row: dict, *columns: str) -> dict:
    return {column: row.get(column) for column in columns}


def _get_row_key(row: dict, table: tables.Table) -> tuple:
    return tuple(row[column] for column in table.key)


class _HtmlTreeBuilder(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.open = [Element("root")]
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("img", "br", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        assert self.open.pop().tag == tag

    def handle_data(self, data):
        SubElement(self.open[-1], "#text").text = data


def _select(scope: Element, selector: str) -> list[Element]:
    matches = [scope]
    for part in selector.split():
        tag, prefix, name = re.fullmatch(r"(\w*)([.#]?)(.*)", part).groups()
        matches = [
            element
            for parent in matches
            for element in parent.iterfind(f".//{tag or '*'}")
            if not prefix
            or name in element.get("class" if prefix == "." else "id", "").split()
        ]
    return matches


def _select_from_page(page: dict, selector: str) -> list[Element]:
    return _select(_HtmlTreeBuilder(page["html"]).open[0], selector)


def _text(scope: Element, selector: str = "") -> str | None:
    return next(
        ("".join(element.itertext()).strip() for element in _select(scope, selector)),
        None,
    )


def _get_href(scope: Element, selector: str) -> str | None:
    return next((element.get("href") for element in _select(scope, selector)), None)


def _read_pages_in_fetch_order(folder: str, table: tables.Table) -> list[dict]:
    return sorted(
        read_table(folder, table),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )


def _normalize_feed_rows(
    rows: list[dict], feed: tables.Table, query: str
) -> list[dict]:
    with tempfile.TemporaryDirectory() as tmp_dir:
        write_table(
            tmp_dir,
            feed,
            [row | {"row_id": i, "fetched_at": at()} for i, row in enumerate(rows)],
        )
        return sorted(run_equivalent_sql(tmp_dir, query), key=lambda row: row["row_id"])


def extract_ranking_rows(
    folder: str, pages_table: tables.Table = tables.RANKING_PAGES
) -> list[dict]:
    selectors = {
        "rank_text": ".rank",
        "player_name": ".player a span",
        "points_text": ".points",
        "move_text": ".pointsMove",
    }
    selectors |= {
        "played_text": ".tourns",
        "dropping_text": ".drop",
        "next_best_text": ".best",
    }
    return [
        _select_columns(page, "page_id", "ranking_type", "week_date")
        | {"row_no": row_no, "player_href": _get_href(row, ".player a") or None}
        | {column: _text(row, selector) for column, selector in selectors.items()}
        for page in _read_pages_in_fetch_order(folder, pages_table)
        for row_no, row in enumerate(_select_from_page(page, ROWS), start=1)
    ]


def _parse_event(item: Element) -> dict:
    info = _select(item, ".tournament-info")[0]
    venue, flag_match = _text(info, ".venue"), re.search(
        "#flag-([a-z]+)", _get_href(info, "svg.tour-flag use") or ""
    )
    blocks = [
        (_text(block, "dt") or "", _select(block, "a"))
        for block in _select(item, ".cta-holder dl.winner")
    ]
    singles = [block for block in blocks if "Singles" in block[0] and block[1]]
    doubles = [
        block for block in blocks if "Doubles" in block[0] and block not in singles
    ]
    return {
        "tournament_name": _text(info, ".name"),
        "venue": venue and venue.removesuffix("|").rstrip(),
        "date_text": _text(info, ".Date"),
        "country_code": flag_match and flag_match[1].upper(),
        "singles_name": _text(singles[-1][1][0]) if singles else None,
        "singles_href": singles[-1][1][0].get("href") if singles else None,
        "doubles_names": [_text(link) for link in doubles[-1][1]] if doubles else None,
        "doubles_hrefs": (
            [link.get("href") for link in doubles[-1][1]] if doubles else None
        ),
    }


def extract_archive_events(folder: str) -> list[dict]:
    rows = []
    for page in _read_pages_in_fetch_order(folder, tables.ARCHIVE_PAGES):
        items = [
            item
            for item in _select_from_page(page, EVENTS)
            if _select(item, ".tournament-info")
        ]
        metadata = _select_columns(page, "page_id", "season", "tournament_type")
        rows += [
            metadata | {"event_no": event_no} | _parse_event(item)
            for event_no, item in enumerate(items, start=1)
        ]
    return rows


def _parse_bio_items(page: dict) -> list[dict] | None:
    span_lists = (
        item.findall("span") for item in _select_from_page(page, "div.pd_content li")
    )
    items = [
        {"item_label": _text(spans[0]), "item_text": _text(spans[1])}
        for spans in span_lists
        if len(spans) > 1
    ]
    return items if _select_from_page(page, "div.pd_content") else None


def extract_bio_items(folder: str) -> list[dict]:
    return [
        _select_columns(page, "page_id", "player_id") | {"item_no": item_no} | item
        for page in read_table(folder, tables.BIO_PAGES)
        for item_no, item in enumerate(_parse_bio_items(page) or [], start=1)
    ]


def _parse_weeks(page: dict) -> list[str]:
    options = (
        (option.get("value"), _text(option))
        for option in _select_from_page(page, OPTIONS)
    )
    return list(
        filter(
            None,
            (
                text.replace(".", "-") if value == "Current Week" else value
                for value, text in options
            ),
        )
    )


def page_fetch_outcomes(folder: str) -> list[dict]:
    event_counts = Counter(event["page_id"] for event in extract_archive_events(folder))
    parsed = []
    for page in read_table(folder, tables.RANKING_PAGES):
        if page["week_date"] is None:
            parsed.append(
                (
                    "index",
                    page,
                    _select_from_page(page, OPTIONS),
                    len(_parse_weeks(page)),
                )
            )
        else:
            parsed.append(
                (
                    "ranking",
                    page,
                    _select_from_page(page, ROWS),
                    len(_select_from_page(page, ROWS)),
                )
            )
    for page in read_table(folder, tables.ARCHIVE_PAGES):
        parsed.append(
            (
                "archive",
                page,
                _select_from_page(page, EVENTS),
                event_counts[page["page_id"]],
            )
        )
    for page in read_table(folder, tables.BIO_PAGES):
        items = _parse_bio_items(page)
        parsed.append(
            (
                "bio",
                page,
                items is not None,
                sum(item["item_label"] in KNOWN_LABELS for item in items or []),
            )
        )
    successful_urls = {(kind, page["url"]) for kind, page, _, count in parsed if count}
    return [
        _select_columns(page, "page_id", "url")
        | {
            "page_kind": kind,
            "item_count": count,
            "needs_refetch": (kind, page["url"]) not in successful_urls,
        }
        | {"outcome": "ok" if count else "empty" if selector_matched else "failed"}
        for kind, page, selector_matched, count in parsed
    ]


def _get_latest_index_pages(folder: str) -> dict[str, dict]:
    pages = _read_pages_in_fetch_order(folder, tables.RANKING_PAGES)
    return {
        page["ranking_type"]: page
        for page in pages
        if page["week_date"] is None and _parse_weeks(page)
    }


def week_list_cache(folder: str) -> list[dict]:
    return [
        {
            "ranking_type": ranking_type,
            "week_no": week_no,
            "week_date": week,
            "age_hours": age_hours,
        }
        for ranking_type, page in _get_latest_index_pages(folder).items()
        if (age_hours := (AS_OF - page["fetched_at"]) / timedelta(hours=1)) <= 12
        for week_no, week in enumerate(_parse_weeks(page), start=1)
    ]


def missing_weeks(folder: str) -> list[dict]:
    stored_weeks = {
        (row["ranking_type"], row["week_date"])
        for row in read_table(folder, tables.RANKINGS)
    }
    return [
        {"ranking_type": ranking_type, "week_date": week, "place": position}
        for ranking_type, page in _get_latest_index_pages(folder).items()
        for position, (_, week) in enumerate(
            sorted(
                {(ranking_type, week) for week in _parse_weeks(page)} - stored_weeks,
                reverse=True,
            ),
            start=1,
        )
    ]


def _parse_page_rankings(
    folder: str, weeks: list[dict], pages_table: tables.Table = tables.RANKING_PAGES
) -> list[dict]:
    week_keys = {(row["ranking_type"], row["week_date"]) for row in weeks}
    raw_rows = [
        row
        for row in extract_ranking_rows(folder, pages_table)
        if (row["ranking_type"], row["week_date"]) in week_keys
    ]
    return _normalize_feed_rows(raw_rows, tables.RANKING_FEED, "normalize_ranking_rows")


def refresh_rankings(folder: str) -> list[dict]:
    new_rows = {
        _get_row_key(row, tables.RANKINGS): row
        for row in _parse_page_rankings(folder, missing_weeks(folder))
    }
    stored_rows = [
        row | {"is_new": False} for row in read_table(folder, tables.RANKINGS)
    ]
    return stored_rows + [
        _select_columns(row, *tables.RANKINGS.columns) | {"is_new": True}
        for row in new_rows.values()
    ]


def refetch_truncated_lists(folder: str) -> list[dict]:
    suspect_weeks = [
        row for row in run_equivalent_sql(folder, "truncated_lists") if row["suspect"]
    ]
    stored_rows = {
        _get_row_key(row, tables.RANKINGS): row
        for row in read_table(folder, tables.RANKINGS)
    }
    merged_rows = {
        key: row | {"merge_action": "kept"} for key, row in stored_rows.items()
    }
    for fetched_row in _parse_page_rankings(
        folder, suspect_weeks, tables.REFETCH_PAGES
    ):
        key, row = _get_row_key(fetched_row, tables.RANKINGS), _select_columns(
            fetched_row, *tables.RANKINGS.columns
        )
        action = (
            "inserted"
            if key not in stored_rows
            else "unchanged" if row == stored_rows[key] else "updated"
        )
        merged_rows[key] = row | {"merge_action": action}
    return list(merged_rows.values())


def refresh_with_week_cache(folder: str) -> list[dict]:
    pages = _read_pages_in_fetch_order(folder, tables.RANKING_PAGES)
    raw_rows = extract_ranking_rows(folder)
    normalized_rows = _normalize_feed_rows(
        raw_rows, tables.RANKING_FEED, "normalize_ranking_rows"
    )
    stored_keys, cache, rows = (
        {
            _get_row_key(row, tables.RANKINGS)
            for row in read_table(folder, tables.RANKINGS)
        },
        {},
        [],
    )
    for run_no, ranking_type in product((1, 2, 3), ("singles", "doubles")):
        now, ttl = AS_OF + timedelta(hours=12 * (run_no - 3)), timedelta(hours=12)
        visible_pages = {
            page["page_id"]: page
            for page in pages
            if page["ranking_type"] == ranking_type and page["fetched_at"] <= now
        }
        week_sets = [
            weeks
            for page in visible_pages.values()
            if page["week_date"] is None and (weeks := set(_parse_weeks(page)))
        ]
        source = (
            "cache"
            if ranking_type in cache and now - cache[ranking_type][0] <= ttl
            else "index" if week_sets else "none"
        )
        if source == "index":
            cache[ranking_type] = (now, week_sets[-1])
        available_weeks = cache[ranking_type][1] if source != "none" else set()
        weeks_to_load = available_weeks - {
            week for stored_type, week, _ in stored_keys if stored_type == ranking_type
        }
        visible_rows = (
            row
            for raw_row, row in zip(raw_rows, normalized_rows)
            if raw_row["page_id"] in visible_pages
        )
        loaded_keys = {
            _get_row_key(row, tables.RANKINGS)
            for row in visible_rows
            if row["week_date"] in weeks_to_load
        }
        stored_keys |= loaded_keys
        rows.append(
            {
                "run_no": run_no,
                "ranking_type": ranking_type,
                "week_source": source,
                "offered_count": len(available_weeks),
            }
            | {
                "missing_count": len(weeks_to_load),
                "weeks_loaded": len({week for _, week, _ in loaded_keys}),
            }
            | {"rows_after": sum(key[0] == ranking_type for key in stored_keys)}
        )
    return rows


def refresh_ranked_players(folder: str) -> list[dict]:
    players = {
        row["player_id"]: row | {"merge_action": "kept"}
        for row in read_table(folder, tables.PLAYERS)
    }
    rows = _parse_page_rankings(folder, missing_weeks(folder))
    for player_id, latest in {
        row["player_id"]: row for row in rows if row["player_id"] and row["player_name"]
    }.items():
        if player_id not in players:
            players[player_id] = _select_columns(latest, *tables.PLAYERS.columns) | {
                "merge_action": "added"
            }
        elif players[player_id]["player_slug"] is None:
            players[player_id] |= {
                "player_slug": latest["player_slug"],
                "merge_action": "slug_filled",
            }
    return list(players.values())


def bootstrap_store(folder: str) -> list[dict]:
    available_weeks = [
        page | {"week_date": week}
        for page in _get_latest_index_pages(folder).values()
        for week in _parse_weeks(page)
    ]
    rows = _parse_page_rankings(folder, available_weeks)
    registered_ids = {
        row["player_id"] for row in rows if row["player_id"] and row["player_name"]
    }
    rankings_by_week = defaultdict(dict)
    for row in rows:
        rankings_by_week[row["ranking_type"], row["week_date"]][row["player_id"]] = row
    return [
        {
            "ranking_type": ranking_type,
            "week_date": week,
            "row_count": len(rows_by_player),
            "ranked_count": sum(
                row["player_rank"] is not None for row in rows_by_player.values()
            ),
            "max_points": max(
                {row["points"] for row in rows_by_player.values()} - {None},
                default=None,
            ),
            "registered_count": len(registered_ids & set(rows_by_player)),
        }
        for (ranking_type, week), rows_by_player in rankings_by_week.items()
    ]


def _get_pending_units(folder: str) -> set[tuple]:
    units = run_equivalent_sql(folder, "pending_tournament_units")
    return {
        (unit["season"], unit["tournament_type"])
        for unit in units
        if unit["pending"] and 2015 <= unit["season"] <= 2025
    }


def _parse_page_events(folder: str) -> list[dict]:
    pending = _get_pending_units(folder)
    events = [
        event
        for event in extract_archive_events(folder)
        if (event["season"], event["tournament_type"]) in pending
    ]
    return _normalize_feed_rows(events, tables.EVENT_FEED, "normalize_event_rows")


def refresh_tournaments(folder: str) -> list[dict]:
    stored_rows = [
        row | {"from_page": False} for row in read_table(folder, tables.TOURNAMENTS)
    ]
    new_rows = [
        _select_columns(row, *tables.TOURNAMENTS.columns) | {"from_page": True}
        for row in _parse_page_events(folder)
    ]
    return list(
        {
            _get_row_key(row, tables.TOURNAMENTS): row for row in stored_rows + new_rows
        }.values()
    )


def _fold_to_ascii(name: str) -> str:
    return "".join(filter(str.isascii, unicodedata.normalize("NFKD", name))).lower()


def _generate_slug(player: dict) -> str:
    return "".join(
        "-" if c == " " else c
        for c in _fold_to_ascii(player["player_name"])
        if c.isalnum() or c in " -"
    )


def resolve_player_slugs(folder: str) -> list[dict]:
    feed = sorted(
        read_table(folder, tables.RANKING_FEED),
        key=lambda row: (row["fetched_at"], row["row_id"]),
    )
    link_slugs = {
        match[2]: match[1]
        for row in feed
        if (match := re.search("/players/([^/]+)/([^/]+)/", row["player_href"] or ""))
    }
    rows = []
    for player in read_table(folder, tables.PLAYERS):
        slugs = {
            "link": link_slugs.get(player["player_id"]),
            "stored": player["player_slug"],
            "generated": _generate_slug(player),
        }
        source = next(filter(slugs.get, slugs), "generated")
        rows.append(
            _select_columns(player, "player_id")
            | {
                "generated_slug": slugs["generated"],
                "slug": slugs[source],
                "slug_source": source,
            }
        )
    return rows


def _get_slugs_to_refresh(folder: str) -> dict[str, str]:
    return {
        player["player_id"]: player["player_slug"] or _generate_slug(player)
        for player in read_table(folder, tables.PLAYERS)
        if None in map(player.get, CORE_BIO_FIELDS)
        and (player["scrape_attempted_at"] or "") < "2025-06-24T12:00:00"
    }


def bio_refresh_worklist(folder: str) -> list[dict]:
    slugs = _get_slugs_to_refresh(folder)
    candidates = sorted(
        (
            row
            for row in run_equivalent_sql(folder, "best_ranks")
            if row["player_id"] in slugs
        ),
        key=lambda row: row["player_id"],
    )
    candidates.sort(key=lambda row: row["best_rank_date"] or "", reverse=True)
    candidates.sort(key=lambda row: (row["best_rank"] is None, row["best_rank"]))
    return [
        _select_columns(row, "player_id", "best_rank", "best_rank_date")
        | {"place": position, "slug": slugs[row["player_id"]]}
        for position, row in enumerate(candidates[:500], start=1)
    ]


def refresh_player_bios(folder: str) -> list[dict]:
    latest_pages = {
        page["player_id"]: page
        for page in _read_pages_in_fetch_order(folder, tables.BIO_PAGES)
    }
    attempts = [
        row
        | {
            "bio_items": _parse_bio_items(
                latest_pages.get(row["player_id"], {"html": None})
            )
        }
        for row in bio_refresh_worklist(folder)
    ]
    players = {
        row["player_id"]: row | {"outcome": None}
        for row in read_table(folder, tables.PLAYERS)
    }
    for bio in _normalize_feed_rows(attempts, tables.BIO_FEED, "parse_bio_fields"):
        player = players[bio["player_id"]]
        player |= {
            field: bio[field]
            for field in (*BIO_FIELDS, "outcome")
            if player[field] is None
        }
        player["scrape_attempted_at"] = "2025-07-01T12:00:00"
    return list(players.values())


def fetch_worklist(folder: str) -> list[dict]:
    weeks = [(row["ranking_type"], row["week_date"]) for row in missing_weeks(folder)]
    paths = {
        "ranking": {
            unit: "rankings/{}?rankRange=0-5000&dateWeek={}".format(*unit)
            for unit in weeks
        },
        "archive": {
            unit: "scores/results-archive?year={}&tournamentType={}".format(*unit)
            for unit in _get_pending_units(folder)
        },
        "bio": {
            (player_id,): f"players/{slug}/{player_id}/overview"
            for player_id, slug in _get_slugs_to_refresh(folder).items()
        },
    }
    rows = []
    for kind, table in zip(
        paths, (tables.RANKING_PAGES, tables.ARCHIVE_PAGES, tables.BIO_PAGES)
    ):
        fetch_times = defaultdict(list)
        for page in read_table(folder, table):
            if page["html"] is not None:
                fetch_times[
                    tuple(page[column] for column in list(table.columns)[1:-3])
                ].append(page["fetched_at"])
        rows += [
            {
                "page_kind": kind,
                "unit_key": "/".join(map(str, unit)),
                "url": f"https://tour.example/en/{path}",
            }
            | {
                "pages_held": len(fetch_times[unit]),
                "last_fetched_at": max(fetch_times[unit], default=None),
            }
            for unit, path in paths[kind].items()
        ]
    return rows


def run_refresh_jobs(folder: str) -> list[dict]:
    rows = _parse_page_rankings(
        folder, [week for week in missing_weeks(folder) if week["place"] <= 10]
    )
    week_counts = Counter(
        ranking_type
        for ranking_type, _ in {(row["ranking_type"], row["week_date"]) for row in rows}
    )
    players = [
        row for row in rows if row["player_id"] and row["player_name"]
    ] + read_table(folder, tables.PLAYERS)
    with tempfile.TemporaryDirectory() as staging_dir:
        new_rows = {_get_row_key(row, tables.RANKINGS): row for row in rows}
        write_table(
            staging_dir,
            tables.RANKINGS,
            [*read_table(folder, tables.RANKINGS), *new_rows.values()],
        )
        write_table(
            staging_dir,
            tables.PLAYERS,
            list({row["player_id"]: row for row in players}.values()),
        )
        write_table(staging_dir, tables.BIO_PAGES, read_table(folder, tables.BIO_PAGES))
        players_updated = sum(
            row["outcome"] == "ok" for row in refresh_player_bios(staging_dir)
        )
    steps = [
        {"job_type": "rankings", "weeks_scraped": week_counts["singles"]},
        {"job_type": "rankings", "weeks_scraped": week_counts["doubles"]},
        {
            "job_type": "tournaments",
            "tournaments_scraped": len(_parse_page_events(folder)),
        }
        | {
            "total_tournaments": len(refresh_tournaments(folder)),
            "skipped": 44 - len(_get_pending_units(folder)),
        },
        {"job_type": "players", "players_updated": players_updated},
        {
            "job_type": "matches",
            "error_text": "unknown_type: can't run 'matches' with {}",
        },
    ]
    columns = {column for step in steps for column in step}
    return [
        _select_columns(step, *columns) | {"step_no": n, "ok": n < 5}
        for n, step in enumerate(steps, start=1)
    ]


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def duplicate_player_candidates(folder: str) -> list[dict]:
    valid_dates = {str(at(days=-days_ago).date()) for days_ago in range(-4000, 50_000)}
    players_by_birthdate = defaultdict(list)
    for player in read_table(folder, tables.PLAYERS):
        birthdate = (player["birthdate"] or "").strip().replace("/", "-")
        if birthdate in valid_dates and (
            name := "".join(filter(str.isalpha, _fold_to_ascii(player["player_name"])))
        ):
            players_by_birthdate[birthdate].append((player["player_id"], name))
    return [
        {
            "player_a": id_a,
            "player_b": id_b,
            "born_on": birthdate,
            "edit_distance": distance,
        }
        for birthdate, players in players_by_birthdate.items()
        for (id_a, name_a), (id_b, name_b) in combinations(sorted(players), 2)
        if (distance := edit_distance(name_a, name_b)) <= 2
    ]


def merge_duplicate_players(folder: str) -> list[dict]:
    players = {row["player_id"]: row for row in read_table(folder, tables.PLAYERS)}
    components = {player_id: {player_id} for player_id in players}
    ranking_weeks = defaultdict(list)
    titles = defaultdict(set)
    for pair in duplicate_player_candidates(folder):
        merged_component = components[pair["player_a"]] | components[pair["player_b"]]
        components |= dict.fromkeys(merged_component, merged_component)
    for row in read_table(folder, tables.RANKINGS):
        ranking_weeks[row["player_id"]].append((row["ranking_type"], row["week_date"]))
    for title in run_equivalent_sql(folder, "title_winners"):
        titles[title["player_id"]].add(
            (*_get_row_key(title, tables.TOURNAMENTS), title["ranking_type"])
        )
    rows = []
    for player_id, component in components.items():
        week_keys = [key for member in component for key in ranking_weeks[member]]
        ids = (
            sorted(component) if len(week_keys) == len(set(week_keys)) else [player_id]
        )
        surviving_id = max(ids, key=lambda member: len(ranking_weeks[member]))
        unmerged_action = "kept" if len(component) == 1 else "conflict"
        merged_action = "survivor" if surviving_id == player_id else "merged"
        rows.append(
            {
                "player_id": player_id,
                "surviving_id": surviving_id,
                "merge_action": unmerged_action if len(ids) == 1 else merged_action,
            }
            | {"ranking_rows": sum(len(ranking_weeks[member]) for member in ids)}
            | {"title_count": len(set().union(*(titles[member] for member in ids)))}
            | {
                "bio_fields": sum(
                    any(players[member][field] is not None for member in ids)
                    for field in BIO_FIELDS
                )
            }
        )
    return rows


def apply_rate_limit(requests: list[dict], limit: int, window: timedelta) -> list[dict]:
    admitted_times, rows = defaultdict(list), []
    for request in sorted(
        requests, key=lambda row: (row["requested_at"], row["request_id"])
    ):
        hits = sum(
            request["requested_at"] - timestamp <= window
            for timestamp in admitted_times[request["client_key"]]
        )
        rows.append(request | {"hits_before": hits, "admitted": hits < limit})
        admitted_times[request["client_key"]] += [request["requested_at"]] * (
            hits < limit
        )
    return rows


def stream_admin_throttle(folder: str) -> list[dict]:
    requests = {
        row["request_id"]: _select_columns(row, "request_id", "requested_at")
        | {"client_key": get_client_key(row)}
        for row in read_table(folder, tables.WEB_REQUESTS)
        if row["url_path"].startswith("/admin/")
        and row["url_path"] != "/admin/dashboard"
    }
    return apply_rate_limit(list(requests.values()), 60, timedelta(seconds=60))


def partner_distance(folder: str) -> list[dict]:
    teams, nearest = [], {}
    for row in read_table(folder, tables.TOURNAMENTS):
        teams.append(
            {raw_id.strip() for raw_id in (row["doubles_winner_ids"] or "").split(",")}
            - {""}
        )
        if row["tournament_type"] == "gs":
            nearest |= {member: (0, member) for member in teams[-1]}
    edges = [edge for team in teams for edge in permutations(team, 2)]
    while frontier := [
        (v, (nearest[u][0] + 1, nearest[u][1]))
        for u, v in edges
        if u in nearest and v not in nearest
    ]:
        nearest |= dict(sorted(frontier, reverse=True))
    return [
        dict(
            zip(
                ("player_id", "hops", "nearest_source_id"),
                (member, *nearest.get(member, (None, None))),
            )
        )
        for member in set().union(*teams)
    ]


def compared_players_pagerank(folder: str) -> list[dict]:
    known_ids = {player["player_id"] for player in read_table(folder, tables.PLAYERS)}
    links = run_equivalent_sql(folder, "parse_share_links")
    weights = Counter(
        edge
        for link in links
        for edge in permutations(known_ids.intersection(link["player_ids"]), 2)
    )
    out_weights = Counter(src for src, _ in weights.elements())
    scores = {player_id: 1 / len(out_weights) for player_id in out_weights}
    for _ in range(20):
        prev_scores, scores = scores, {
            player_id: 0.15 / len(out_weights) for player_id in out_weights
        }
        for (src, dst), weight in weights.items():
            scores[dst] += 0.85 * prev_scores[src] * weight / out_weights[src]
    return [
        {"player_id": player_id, "total_weight": total, "score": scores[player_id]}
        for player_id, total in out_weights.items()
    ]
