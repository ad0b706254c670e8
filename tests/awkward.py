"""Edge-case rows for a small test archive. All texts, malformed JSON and IP addresses are synthetic."""

import json
from itertools import cycle, product
from random import Random

from tests.rows import (
    TOKEN_BUCKETS,
    at,
    chart,
    make_comment_json,
    record,
    request,
    make_thread_response,
    scored,
)

TEXTS = [
    None,
    "",
    "   ",
    " a",
    "A  b ",
    "bello",
    "BELLO bello brutto",
    "brutto\tbrutto\nciao\x0bciao\x0ca\r",
    "Non mi piace, non mi<br>piace... NON  MI  PIACE",
    "non",
    "non, bello",
    "Capolavoro! città citta noioso NOIOSO",
    "perché perche\u0301 a\u00a0b",
    'virgolette " e \\ barre 😂 видео ²',
]

BODIES = [
    None,
    "",
    "{}",
    "null",
    "prova",
    '{"videoId": "v1"',
    f"[{make_comment_json()}]",
    f"{make_comment_json()} coda",
    f"{make_comment_json()},{make_comment_json()}",
    f"  {make_comment_json()}\n",
    "{'videoId': 'v1', 'comment': 'bello'}",
    '{"videoid": "v1", "comment": "bello"}',
    make_comment_json(video=""),
    make_comment_json(video=None),
    make_comment_json(video=7, comment=12),
    make_comment_json(comment={"testo": ["bello", None]}),
    make_comment_json(created_at=1711324800),
    make_comment_json(created_at="1711324800"),
    make_comment_json(created_at="2024-03-25T02:30:00.987654321+02:00"),
    make_comment_json(created_at="2024-03-10T02:30:00"),
    make_comment_json(created_at="2024-02-30T00:00:00Z"),
    make_comment_json(created_at="1582-10-10T00:00:00Z"),
    *(
        make_comment_json(created_at=time)
        for time in (
            "2024-03-25",
            "2024-03-25 09:05:00,5",
            "20240325T0905+02",
            20240325,
        )
    ),
    make_comment_json(created_at="ieri"),
    make_comment_json(video="unico", videoTitle="Solo"),
    make_comment_json(video=None, videoTitle="Solo"),
    make_comment_json(video=None, videoTitle="solo"),
    f" [ {make_comment_json(video=None, comment=None, videoTitle='Solo')} ] ",
    f"[{make_comment_json()}, {make_comment_json()}]",
    f"[[{make_comment_json()}]]",
    make_comment_json(created_at=None),
    make_comment_json(
        host="x",
        Host="y",
        likes=2.5,
        tags=[],
        pinned=True,
        lang=None,
        meta={"host": 1},
        **{"@version": "2"},
    ),
    *(
        make_comment_json(video=video, comment=text)
        for video, text in zip(cycle(["v1", "V1"]), TEXTS)
    ),
]

ERROR_BODIES = [
    "",
    "Bad gateway: disabled comments",
    json.dumps({"error": {"message": "The video has disabled comments."}}),
    json.dumps(
        {"error": {"message": "Disabled Comments", "detail": "disabled comments"}}
    ),
    json.dumps({"error": {"message": 403}}),
    json.dumps({"error": "disabled comments"}),
]

IP_ADDRESSES = [
    None,
    "",
    "::1",
    "10.0.0",
    "10.0.0.256",
    " 10.0.0.5",
    "10.0.0.5:80",
    "0010.0.0.5",
    "١٠.0.0.5",
    "0.0.0.0",
]
IP_ADDRESSES += [
    "10.0.0.5",
    "010.000.000.005",
    "10.0.0.9",
    "10.0.0.10",
    "10.0.64.0",
    "10.1.0.0",
    "255.255.255.255",
]

_BASE_IP = 10 << 24
RANGES = [
    (1, _BASE_IP, _BASE_IP + 65535, "XA", "Largo", 1.0, 2.0),
    (3, _BASE_IP + 4, _BASE_IP + 9, "XC", "Copia", 5.0, 6.0),
    (2, _BASE_IP + 4, _BASE_IP + 9, "XB", "Stretto", 3.0, 4.0),
    (4, _BASE_IP + 9, _BASE_IP + 9, None, None, None, None),
    (5, _BASE_IP + 20, _BASE_IP + 1, "XD", "Rovescio", 0.0, 0.0),
    (6, None, _BASE_IP, "XE", "Aperto", 0.0, 0.0),
    (7, -5, 3, "XF", "Sotto", 0.0, 0.0),
    (8, 2**32 - 2, 2**33, "XG", "Sopra", 0.0, 0.0),
]

LEXICON = [
    ("non", True, -1),
    ("mi", True, None),
    ("bello", False, 2),
    ("brutto", False, -3),
    ("ciao", False, 0),
]

WEIGHTS = [
    (-1, 1.0, -0.5),
    (TOKEN_BUCKETS[""], 1.0, 0.25),
    (TOKEN_BUCKETS["a"], 0.5, 1.0),
    (TOKEN_BUCKETS["bello"], 2.0, 1.0),
]
WEIGHTS += [
    (TOKEN_BUCKETS["brutto"], 2.0, -1.0),
    (TOKEN_BUCKETS["ciao"], 0.0, 3.0),
    (TOKEN_BUCKETS["perché"], 1.0, 2.0),
]

GENERAL_WEIGHTS = [
    ("", 0.0, 0.3, 0.0),
    ("bello", -0.1, 0.0, 0.5),
    ("brutto", 1.1, 0.0, 0.0),
]
GENERAL_WEIGHTS += [("mi piace", 0.0, 0.0, 0.1)]

BASE_LOG_ENTRY = '10.0.0.5 - ada [25/Mar/2024:09:05:00 +0130] "GET /à?q=$1 HTTP/1.1" 200 0512 "" "Prova (X; Y)"'
LOG_ENTRY_REPLACEMENTS = [
    ("+0130", "-1800"),
    ("+0130", "+1801"),
    ("+0130", "+0160"),
    ("25/Mar", "30/Feb"),
    ("Mar", "MAR"),
]
LOG_ENTRY_REPLACEMENTS += [
    ("09:05:00", "24:00:00"),
    (":00 ", ":60 "),
    ("0512", "-"),
    ("0512", "9" * 19),
    (" ada", "  ada"),
]
LOG_ENTRIES = [
    BASE_LOG_ENTRY,
    f"  {BASE_LOG_ENTRY} ",
    f"{BASE_LOG_ENTRY}\t",
    BASE_LOG_ENTRY[:-1],
    *(BASE_LOG_ENTRY.replace(*replacement) for replacement in LOG_ENTRY_REPLACEMENTS),
]

SEARCHES = [
    ("BELLO, brutto bello", None, None, None),
    ("non mi piace", True, None, None),
    ("bello bello", True, None, None),
    ("bello", False, at(0), at(30)),
    ("bello", False, at(0, microseconds=1), None),
    ("bello", None, at(9), at(0)),
    (None, True, None, None),
    ("?!", False, None, None),
]


def _build_raw_responses():
    def make_page(*texts):
        snippets = [
            {
                "publishedAt": "2024-03-24T10:00:00Z",
                "textDisplay": text,
                "textOriginal": "x",
            }
            for text in texts
        ]
        return {
            "kind": "list",
            "items": [
                {"snippet": {"topLevelComment": {"snippet": snippet}}}
                for snippet in snippets
            ],
        }

    video = {
        "id": "v1",
        "snippet": {"localized": {"title": "Altro"}, "title": "Titolo è"},
    }
    api_calls = [
        (
            "chart",
            None,
            200,
            json.dumps({"items": [video, None, {"ID": "V1"}, {"id": "v1"}]}, indent=2),
        ),
        ("thread", "v1", 200, json.dumps(make_page(*TEXTS))),
        (
            "thread",
            "v1",
            200,
            '{"items": [null, {"snippet": {"toplevelcomment": {}}}]}',
        ),
        ("thread", "V1", 200, json.dumps(make_page("bello"))),
        ("thread", None, 200, '{"items": null}'),
        ("Thread", "v1", 200, json.dumps(make_page("bello"))),
        ("thread", "v1", None, json.dumps(make_page("bello"))),
        ("chart", None, 200, '{"items": [{"id": "v1"}'),
        *(("thread", "v1", 403, error) for error in [None, *ERROR_BODIES]),
    ]
    return [
        (i, kind, 0, None, video_id, at(0), *response)
        for i, (kind, video_id, *response) in enumerate(api_calls)
    ]


def tables():
    """Return the edge-case rows for every archive table, keyed by table name."""
    rng = Random(5)
    videos = ["v1", "v1", "V1", "", None]
    times = [
        None,
        at(-4000),
        at(0),
        at(15),
        at(30, microseconds=1),
        at(59.999),
        at(180),
        at(584.99),
        at(585),
        at(600),
    ]
    labels = [0, 0, 1, 1, None, 2, -1]
    batch_ids = [-1, 0, 3, 70_000]
    titles = [None, "A", "B"]
    envelopes = [
        None,
        b"\xff",
        "riga",
        '{"payload": null}',
        '{"payload": ""}',
        '{"payload": 9}',
        '{"payload": " à "}',
    ]
    return dict(
        chart_responses=[
            chart(1, ["v1", None, "v1", "V1", *"abcdefgh"]),
            chart(2, ["V1", "v1"], title=None),
            chart(3, [], time=at(300), run=2),
            chart(4, None, time=at(600), run=2),
            chart(5, ["v1", ""], time=at(900), run=2, title="Nuovo {}"),
            chart(6, ["v1"], region="it"),
            chart(7, ["v1"], region=None),
            chart(8, ["v1", "z"], time=None),
            *(
                chart(20 + i, ["v1"], run=3, error=error)
                for i, error in enumerate(ERROR_BODIES)
            ),
        ],
        thread_responses=[
            make_thread_response(1, 1, "v1", TEXTS),
            make_thread_response(
                2, 1, "v1", ["bello"] * 99 + ["centesimo", "escluso"], time=at(15)
            ),
            make_thread_response(3, 1, None, ["bello"]),
            make_thread_response(4, 1, "V1", None, time=at(15, microseconds=1)),
            make_thread_response(5, 1, "h", ["undicesimo"]),
            make_thread_response(6, 5, "", [], time=at(900)),
            make_thread_response(7, 99, "v1", ["bello"]),
            {
                **make_thread_response(8, 2, "v1", None, time=at(-1)),
                "threads": [None, {"snippet": None}],
            },
            *(
                make_thread_response(3 + chart_id, chart_id, "v1", TEXTS, time=None)
                for chart_id in (6, 7, 8)
            ),
            *(
                make_thread_response(20 + i, 1, "abcdef"[i], ["bello"], error=error)
                for i, error in enumerate(ERROR_BODIES)
            ),
            make_thread_response(30, 1, "v1", None, error=ERROR_BODIES[2]),
        ],
        http_requests=[
            *(
                request(i, body, time=at(i * 7.01))
                for i, body in enumerate(BODIES)
                for _ in range(1 + i % 2)
            ),
            *(
                request(100 + i, make_comment_json(), method)
                for i, method in enumerate(["post", "GET", None])
            ),
            {**request(200, make_comment_json()), "http": None},
        ],
        topic_records=[
            *(
                record(3 * i + 5, body, i % 3, time=at(days=i % 9))
                for i, body in enumerate(BODIES)
            ),
            record(1, b'{"videoId": "v1", "comment": "\xff"}'),
            *(
                record(i, value, topic="connect-test")
                for i, value in enumerate(envelopes)
            ),
        ],
        labelled_comments=[
            (
                rng.choice(["x", "X", None, str(i)]),
                *rng.choices(labels, k=7),
                rng.choice(TEXTS),
            )
            for i in range(300)
        ],
        scored_comments=[
            scored(
                i,
                video,
                rng.randint(0, 1),
                rng.choice(batch_ids),
                time,
                text,
                rng.choice(titles),
            )
            for i, (video, time, text) in enumerate(product(videos, times, TEXTS))
        ],
        inbound_messages=2
        * [
            (i, at(i * 200), *pair)
            for i, pair in enumerate(zip(cycle(TEXTS), IP_ADDRESSES))
        ],
        access_log_lines=[
            (i % 3, i, f"{address or ''}{suffix}")
            for i, (address, suffix) in enumerate(
                product(IP_ADDRESSES, ["", ' - "\\à\t" '])
            )
        ]
        + [
            (3, i, line)
            for i, line in enumerate(["\ufeffprima", *LOG_ENTRIES, "\ufeffultima"])
        ],
        raw_responses=_build_raw_responses(),
        search_requests=[(i, *search) for i, search in enumerate(SEARCHES)],
        general_sentiment_weights=GENERAL_WEIGHTS,
        model_weights=WEIGHTS,
        lexicon=LEXICON,
        ip_ranges=RANGES,
    )
