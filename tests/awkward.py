"""Generators for small random tables that cover the edge cases of the input format.

Values are drawn from small pools, so ties, duplicates, nulls and near-matches are common. The malformed JSON is
intentional.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.building import parse_utc

_RUN_DATES = [date(2024, 4, day) for day in (2, 3, 5)]
_MAILBOXES = [f"box{n}@desk.example" for n in range(14)]
_FOLDER_NAMES = [
    "Inbox",
    "inbox",
    "Support",
    " support ",
    "Billing",
    "Driver's Queries",
    "ZOLL ÜBERSEE",
    "Zoll Übersee",
    " ",
]
_SENDERS = [
    "ann@x.example",
    "ANN@x.example",
    " ann@x.example",
    "bo@x.example",
    "ölo@x.example",
    "",
    None,
]
_SUBJECTS = ["Hi", "Re: Hi", 'say "x"\\\n', "", "配送 📦", None]
_SHEET_IDS = [
    "ABC123",
    "abc123",
    " ABC123",
    "XYZ789\t",
    "QRS456",
    "AURORA 12",
    "Aurora 12",
    "ÖLOS 7",
    "007",
    "NONE",
    "",
    None,
]
_CELLS = ["Loaded", " On hold ", 'a,"b"\\\r\nc\r', "#\\", '""', "", None]
_PHRASES = [
    "container ABC123",
    "container abc123\n",
    "CONTAINERS",
    "container ",
    "Vessel",
    "customs",
    "inVOICE",
    "<p>container</p>",
    "xyz7890",
    "QRS456",
    "AURORA 12",
    "AURORA 123456",
    "ÖLOS 7",
    "ab123",
    "WXABC123",
    "thanks",
    '"\\',
    "\r\n",
    "货柜",
]
_TIMES = [
    "2024-03-20T00:00:00Z",
    "2024-03-20T00:00:00.0000019Z",
    "2024-03-31T23:30:00-05:00",
    "2024-04-01T01:00:00.5+05:30",
    "2024-01-01T10:00:00Z",
    "2024-02-29T12:00:00+00:00",
    "2024-04-01T04:30:00Z",
]
_BAD_TIMES = [
    "2023-02-29T12:00:00Z",
    "2024-04-01T24:00:00Z",
    "2024-04-01T10:00:60Z",
    "2024-04-01T10:00:00",
    "2024-04-01 10:00:00Z",
    "2024-04-01T10:00:00Z\n",
    "2024-04-01T10:00:00.Z",
    "2024-04-01",
    "",
    None,
]
_BAD_PAGES = [
    None,
    "",
    "null",
    "[]",
    '[{"value":[]}]',
    '{"value":[{"id":"m1"',
    '{"value":[]} x',
    '{"value":[]},1',
    "{'value':[]}",
    "{}",
    '{"value":null}',
    '{"error":{"code":"Busy"}}',
    '{"error":null}',
    '{"error":1,"value":[]}',
    '{"value":{},"error":""}',
]
_BAD_LISTS = [
    "",
    "null",
    '"Inbox"',
    '["Inbox"',
    '["Inbox", 1]',
    '["Inbox", null]',
    '[["Inbox"]]',
    '["Inbox"] x',
    "{}",
    "[]",
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate shuffled rows for every input table, keyed by table name."""
    rng = Random(seed)
    folders = _generate_folders(rng)
    tables = {
        "email_group": _generate_stored_emails(rng),
        "mail_folders": folders,
        "mailboxes": _generate_mailboxes(rng),
        "message_pages": _with_duplicates(rng, _generate_pages(rng, folders)),
        "ingest_requests": _generate_requests(rng),
        "inbox_messages": _with_duplicates(rng, _generate_fetches(rng)),
        "model_answers": _generate_answers(rng),
        "entities": [
            (row_pos, *_random_sheet_row(rng)) for row_pos in rng.sample(range(40), 16)
        ],
        "sheet_edits": _with_duplicates(rng, _generate_edits(rng)),
        "mail_calls": _with_duplicates(rng, _generate_calls(rng)),
        "triage_settings": _generate_settings(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _with_duplicates(rng: Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 3)


def _email_id(number: int) -> str:
    return f"{'mMé😀ｍ'[number % 5]}{number // 5}"


def _random_thread_id(rng: Random) -> str | None:
    return rng.choice(
        [
            "feed",
            "feed",
            None,
            *(f"{rng.choice('tT')}{rng.randrange(35)}" for _ in range(4)),
        ]
    )


def _random_timestamp(rng: Random):
    return parse_utc("2024-03-28") + timedelta(
        hours=7 * rng.randrange(14), microseconds=rng.choice([0, 0, 1])
    )


def _random_sheet_row(rng: Random) -> tuple:
    return rng.choice(_SHEET_IDS), rng.choice(_CELLS), rng.choice(_CELLS)


def _generate_stored_emails(rng: Random) -> list:
    rows = []
    for number in rng.sample(range(400), 260):
        utc_time = parse_utc("2024-02-24") + timedelta(hours=21 * rng.randrange(40))
        utc_time += timedelta(microseconds=rng.choice([0, 0, 0, 250_001]))
        local_time = utc_time + timedelta(hours=rng.choice([0, 0, -8, 9]))
        loaded_on = min(
            utc_time.date() + timedelta(days=rng.choice([0, 1, 1, 2, 20])),
            date(2024, 4, 1),
        )
        sender = rng.choice(_SENDERS)
        subject = rng.choice(_SUBJECTS)
        folder = rng.choice(_FOLDER_NAMES)
        received = local_time.date(), local_time.strftime("%H:%M:%S"), utc_time
        rows.append(
            (
                _email_id(number),
                _random_thread_id(rng),
                None,
                sender,
                subject,
                *received,
                folder,
                loaded_on,
            )
        )
    return rows


def _generate_folders(rng: Random) -> list:
    rows = []
    for mailbox_index, mailbox in enumerate(_MAILBOXES[:-1]):
        ids = [f"f{mailbox_index}-{n}" for n in range(14)]
        rows.append(
            (
                ids[0],
                mailbox,
                rng.choice([None, None, None, ids[-1]]),
                "Posteingang",
                mailbox_index != 11,
                5,
            )
        )
        for i in range(1, len(ids)):
            parent_id = ids[0]
            if i >= 7:
                parent_id = rng.choice(
                    [ids[i - 1]] * 6 + [rng.choice(ids), ids[-1], "gone", None]
                )
            rows.append(
                (
                    ids[i],
                    mailbox,
                    parent_id,
                    rng.choice(_FOLDER_NAMES),
                    False,
                    rng.randrange(3),
                )
            )
    return rows


def _generate_mailboxes(rng: Random) -> list:
    folder_lists = [
        json.dumps(rng.choices(_FOLDER_NAMES[:4] + _FOLDER_NAMES, k=3))
        for _ in _MAILBOXES[5:]
    ]
    watched_folders = rng.choices(
        [*_FOLDER_NAMES[:4], *_FOLDER_NAMES, "", None], k=len(_MAILBOXES)
    )
    return list(
        zip(
            _MAILBOXES,
            watched_folders,
            [None, *folder_lists, *rng.sample(_BAD_LISTS, 4)],
        )
    )


def _random_page_item(rng: Random):
    if rng.random() < 0.04:
        return rng.choice([None, 7, '{"id": "m1"}', [], {}])
    fields = {
        "id": (
            rng.choice(["", None])
            if rng.random() < 0.05
            else _email_id(rng.randrange(330, 520))
        ),
        "conversationId": _random_thread_id(rng),
        "receivedDateTime": rng.choice(_BAD_TIMES if rng.random() < 0.1 else _TIMES),
        "subject": rng.choice(_SUBJECTS),
        "from": rng.choice(
            [
                None,
                {},
                *[{"emailAddress": {"name": "N", "address": rng.choice(_SENDERS)}}] * 8,
            ]
        ),
        "isRead": rng.choice([False, False, False, True, None]),
        "body": rng.choice(
            [None, {"contentType": "html"}, {"content": rng.choice(_PHRASES)}]
        ),
    }
    return {name: value for name, value in fields.items() if rng.random() > 0.04}


def _generate_pages(rng: Random, folders: list) -> list:
    inboxes = [folder for folder in folders if folder[4]]
    pools = [folders[:1], inboxes, folders, folders + [("gone", "nobody")] * 9]
    rows = []
    for page_id in rng.sample(range(900), 300):
        folder_id, mailbox, *_ = rng.choice(rng.choice(pools))
        items = [_random_page_item(rng) for _ in range(rng.randrange(6))]
        page = {"value": items, "@odata.nextLink": rng.choice(["n"] * 5 + ["", None])}
        page_json = rng.choice(_BAD_PAGES) if rng.random() < 0.15 else json.dumps(page)
        rows.append(
            (
                page_id,
                rng.choice(_RUN_DATES),
                mailbox,
                folder_id,
                rng.choice([0, 0, 1, 1, 2, 3]),
                page_json,
            )
        )
    return rows


def _generate_requests(rng: Random) -> list:
    mailboxes = [*_MAILBOXES, *_MAILBOXES[:1] * 6, "BOX0@desk.example", None]
    timestamps = [
        parse_utc("2024-04-02") + timedelta(hours=hours)
        for hours in (0, 23, 24, 50, 95)
    ]
    ids = rng.sample(range(200), 70)
    return [
        (request_id, rng.choice(mailboxes), rng.choice(timestamps))
        for request_id in ids
    ]


def _random_content(rng: Random) -> str:
    return " ".join(rng.choices(_PHRASES, k=rng.randrange(5)))


def _generate_fetches(rng: Random) -> list:
    return [
        {
            "fetch_id": fetch_id,
            "email_id": _email_id(rng.randrange(200)),
            "thread_id": rng.choice([None, f"t{rng.randrange(90)}"]),
            "user_email": rng.choice(_MAILBOXES[:3] + _MAILBOXES[:1] * 4),
            "sender": rng.choice([None, *[{"address": rng.choice(_SENDERS)}] * 9]),
            "subject": rng.choice(_SUBJECTS),
            "body": rng.choice([None, {}, *[{"content": _random_content(rng)}] * 15]),
            "is_read": rng.choice([False, False, False, True, None]),
            "received_at": rng.choice(
                [None, *[_random_timestamp(rng) - timedelta(minutes=20)] * 7]
            ),
            "fetched_at": _random_timestamp(rng),
        }
        for fetch_id in rng.sample(range(2000), 330)
    ]


def _generate_answers(rng: Random) -> list:
    domains = [
        "Track and Trace",
        " Track and Trace ",
        "Vessel Schedule\n",
        "track and trace",
        "Customs",
        "",
        None,
    ]
    entities = [*_SHEET_IDS, "none\n", "　aurora 12"]
    numbers = rng.sample(range(220), 160)
    return [
        (_email_id(number), rng.choice(domains), rng.choice(entities))
        for number in numbers
    ]


def _generate_edits(rng: Random) -> list:
    rows = []
    for edit_id in rng.sample(range(500), 90):
        row_pos = rng.choice([3, rng.randrange(45), rng.randrange(45)])
        rows.append(
            (
                edit_id,
                row_pos,
                _random_timestamp(rng),
                rng.random() < 0.3,
                *_random_sheet_row(rng),
            )
        )
    return rows


def _random_call_time(rng: Random):
    return parse_utc("2024-03-28") + timedelta(
        seconds=150 * rng.randrange(16), microseconds=rng.choice([0, 0, 1])
    )


def _generate_calls(rng: Random) -> list:
    return [
        {
            "call_id": call_id,
            "email_id": _email_id(
                rng.choice([0, rng.randrange(20), rng.randrange(220)])
            ),
            "call_kind": rng.choice(["send", "mark_read"]),
            "status_code": rng.choice([200, 200, 202, 202, 503, None]),
            "called_at": _random_call_time(rng),
        }
        for call_id in rng.sample(range(2000), 330)
    ]


def _generate_settings(rng: Random) -> list:
    domains = [
        "Track and Trace",
        "Track and Trace",
        "Vessel Schedule",
        "Customs",
        "Other",
        "invoice",
        None,
    ]
    return [
        {
            "update_id": update_id,
            "updated_at": _random_timestamp(rng) + timedelta(hours=14),
            "forward_to": rng.choice(["night@desk.example", "", None]),
            "allowed_domains": rng.choice(
                [None, [], rng.choices(domains, k=4), rng.choices(domains, k=4)]
            ),
        }
        for update_id in rng.sample(range(50), 12)
    ]
