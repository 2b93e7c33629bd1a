"""Generators for a small dataset with a high density of edge cases.

All data is synthetic, including the deliberately malformed CSV lines and JSON.
"""

import csv
import datetime as dt
import io
import json
import random
from decimal import Decimal

from shoptrail import schemas

LOWEST, HIGHEST = -(2**63), 2**63 - 1
START = dt.datetime(2024, 1, 29, 23, 0)
# Offsets at and around leg, inactivity gap, day, week and month boundaries. March is skipped.
DAYS = (0, 0, 0, 1, 2, 3, 7, 8, 30, 70, 71)
SECONDS = (0, 0, 1, 3, 4, 30, 31, 1799, 1800, 1801, 3599, 3600, 3601, 5401)
BAD_TIMES = (
    None,
    "",
    "  ",
    "0000-01-01 00:00:00",
    "2024-02-30 10:00:00",
    "2024-02-01 24:00:00",
    "2024-02-01T10:00:00",
    "2024-02-01 10:00",
    "2024-2-1 10:00:00",
    "\t2024-02-01 10:00:00",
)
USERS = (None, LOWEST, HIGHEST, -3, 0, 1, 1, 1, 1, *range(2, 36))
EDGE_CASE_SESSIONS = (None, "", " ", " s1 ", "S1", "s" * 400, "😀", "ｓ")
SESSIONS = (*EDGE_CASE_SESSIONS, *["hot"] * 15, *(f"s{n}" for n in range(40)))
PAGES = (None, LOWEST, HIGHEST, -1, 0, 63, 64, 1, 1, 1, 2, 2, 2, 3, 3, 4, 5, 6, 7)
EDGE_CASE_TEXT = ("a,b", 'say "hi"', "tab\t", "😀", "ｚ")
KEYWORDS = ("spade", " SPADE ", "hose", "HOSE", "LÉGÈRE spade", *EDGE_CASE_TEXT)
CODES = (None, "", " a.b ", "a.b", "A.B", "c.d", "é", "-1", "28")
CATEGORIES = ("1", " 2", "3 ", "01", "10", "9", "x", "X", *map(str, range(11, 16)))
PRICES = (None, "0.00", "-5.01", "0.01", "19.99", "20.00", "99999999.99")

TASKS = (
    ("SESSION", "{}", "CREATED"),
    (
        " session ",
        {"minAge": "25", "sex": " MALE ", "targetPageFlow": "1, 2,x,3,+4,01,2,,99,1"},
        None,
    ),
    (
        "FUNNEL",
        {"endDate": "2024-01-31", "targetPageFlow": "2,2,3,2,1", "maxAge": 40},
        "RUNNING",
    ),
    (
        None,
        {"endDate": "2024-01-31", "keywords": "spade, 😀", "targetPageFlow": "1,2"},
        "FAILED",
    ),
    (
        "SESSION",
        {"categoryIds": 1, "cities": "Xi'an,,Beijing", "professions": "teacher"},
        "FINISHED",
    ),
    (
        "SESSION",
        {"startDate": "2030-01-01", "minAge": 2.5, "targetPageFlow": "1"},
        "finished",
    ),
    ("top10", {"startDate": "2024-02-01", "endDate": "2024-02-30"}, " FINISHED "),
    (
        "TOP10",
        {"startDate": "2030-01-01", "minSupport": 7, "extractNumber": -1},
        "CREATED",
    ),
    ("RANDOM", {"extractNumber": 5, "startDate": "2024-02-02"}, "CREATED"),
    ("RANDOM", {"extractNumber": 2000}, "CREATED"),
    ("RANDOM", {"extractNumber": 0}, "CREATED"),
    ("RANDOM", {"extractNumber": -1}, "CREATED"),
    ("RANDOM", None, "FINISHED"),
    ("PROFILE", " ", "CREATED"),
    ("ASSOCIATION", {"minSupport": "0.2", "minConfidence": 0}, "CREATED"),
    ("ASSOCIATION", {"minSupport": 1e-1, "minConfidence": 1}, "CREATED"),
    ("ASSOCIATION", {"minSupport": "NaN"}, "CREATED"),
    ("SESSION", "[{}]", "CREATED"),
    ("SESSION", "null", "CREATED"),
    ("SESSION", "{} and more", "CREATED"),
    ("SESSION", "{}] and more", "CREATED"),
    ("SESSION", "{'sex': 'male'}", "FINISHED"),
)


def _random_timestamp(pick, suffixes=("",)) -> str | None:
    if pick(range(12)) == 0:
        return pick(BAD_TIMES)
    timestamp = START + dt.timedelta(days=pick(DAYS), seconds=pick(SECONDS))
    return f"{pick(('', '', ' '))}{timestamp}{pick(suffixes)}"


def _random_event(pick) -> dict:
    price = pick(PRICES)
    return {
        "event_time": _random_timestamp(pick, (" UTC", " UTC", "", ".250 UTC")),
        "event_type": pick(
            (None, "VIEW", "wishlist", " cart", *["view", "cart", "purchase"] * 3)
        ),
        "product_id": pick((None, LOWEST, -1, 0, 0, 1, 1, 2, 3, 4, 5, 200, 201)),
        "category_id": pick((None, LOWEST, 77, -77, HIGHEST)),
        "category_code": pick(CODES),
        "brand": pick((None, "", 'Acme, "the best"')),
        "price": price and Decimal(price),
        "user_id": pick(USERS),
        "user_session": pick(SESSIONS),
    }


def _random_action(pick) -> dict:
    def random_id_list() -> str | None:
        id_list = ",".join(
            pick(("", " ", *CATEGORIES)) for _ in range(pick((1, 2, 3, 5)))
        )
        return pick((None, "", " , ", id_list, id_list))

    timestamp = _random_timestamp(pick, ("", "", "", "", "", "  ", " UTC"))
    return {
        "date": pick(
            (None, "2024/02/01", " 2024-01-31 ", *[(timestamp or "").strip()[:10]] * 9)
        ),
        "user_id": pick(USERS),
        "session_id": pick(SESSIONS),
        "page_id": pick(PAGES),
        "action_time": timestamp,
        "search_keyword": pick((None, "", " ", None, pick(KEYWORDS))),
        "click_category_id": pick(
            (None, "", "-1", " -1 ", pick(CATEGORIES), pick(CATEGORIES))
        ),
        "click_product_id": pick((None, -1, -2, 1, 10)),
        **{name: random_id_list() for name in schemas.ID_LIST_COLUMNS},
        "city_id": pick((None, 1, 1, 2)),
    }


def _random_user(pick) -> dict:
    return {
        "user_id": pick(USERS),
        "username": pick((None, " ", "ann", " Ann", "😀", "ｚ")),
        "name": pick((None, "Doe, J.", 'J "Jay" D')),
        "age": pick((None, -1, 0, 18, 25, 40, 41, 1990)),
        "professional": pick((None, "teacher", " teacher ", "Teacher", "*")),
        "city": pick((None, "", "Xi'an", "Beijing", "unknown")),
        "sex": pick((None, "male", " MALE", "Female", "female", "unknown")),
    }


def _add_duplicates(pick, records: list[dict]) -> list[dict]:
    return (
        records + [pick(records) for _ in range(len(records) // 8)] + [records[0]] * 5
    )


def _make_delivery_lines(pick, records: list[dict]) -> list[dict]:
    header = ",".join(records[0])
    lines = []
    for record in records:
        numeric_overrides = {
            name: pick(
                (
                    value,
                    value,
                    value,
                    value,
                    f" {value} ",
                    f"{value}.0",
                    f"+{value}",
                    "n/a",
                )
            )
            for name, value in record.items()
            if isinstance(value, int | Decimal) and pick((True, False, False))
        }
        buffer = io.StringIO()
        quoting = pick((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            (record | numeric_overrides).values()
        )
        line = buffer.getvalue()
        malformed_lines = (
            line[:9],
            f"{line},",
            f'"{line}',
            f'{line}"',
            f" {line}",
            line.replace(",", ";"),
        )
        non_data_lines = ("", " ", "\r", header, f"\N{BOM}{header}\r")
        lines.append(
            pick(
                (
                    *[line] * 6,
                    f"{line}\r",
                    f"\N{BOM}{line}",
                    pick(malformed_lines),
                    pick(non_data_lines),
                )
            )
        )
    return [
        {
            "file_name": f"part-{index % 3}.csv",
            "line_no": index // 3 + 1,
            "delivered_at": START + dt.timedelta(days=(2, 1, 2)[index % 3]),
            "line": text,
        }
        for index, text in enumerate(lines)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate records for all seven input tables, keyed by table name."""
    pick = random.Random(seed).choice
    events = _add_duplicates(pick, [_random_event(pick) for _ in range(500)])
    actions = _add_duplicates(pick, [_random_action(pick) for _ in range(500)])
    users = _add_duplicates(pick, [_random_user(pick) for _ in range(45)])
    tasks = [
        {
            "task_id": index - 1,
            "task_name": f" task {index}",
            "task_type": task_type,
            "task_param": (
                json.dumps(parameters) if isinstance(parameters, dict) else parameters
            ),
            "create_time": pick((None, START, START + dt.timedelta(days=1))),
            "status": status,
        }
        for index, (task_type, parameters, status) in enumerate(TASKS)
    ]

    def make_delivery(existing: list[dict], make_record) -> list[dict]:
        return _make_delivery_lines(
            pick,
            _add_duplicates(
                pick, existing[:20] + [make_record(pick) for _ in range(60)]
            ),
        )

    return {
        "shop_events": events,
        "visit_actions": actions,
        "user_info": users,
        "analysis_tasks": tasks,
        "event_lines": make_delivery(events, _random_event),
        "action_lines": make_delivery(actions, _random_action),
        "user_lines": make_delivery(users, _random_user),
    }
