"""Small input tables covering edge cases: nulls, duplicates, ties, boundary values and malformed text.

All data is synthetic, including the deliberately corrupted payloads, pages and model replies.
"""

import json
from datetime import date, timedelta
from random import Random

from moodtape.settings import ASPECTS, STRATEGIES
from tests import builders as make
from tests.builders import GOOD_REPLY, ARTICLE_TEXT, at, page

ASSETS = ("zorvyx", "c++", "émile")

URLS = [
    *(
        f"https://{host}/story-{n}"
        for host in ("a.test", "www.a.test", "b.test", "c.test", "A.test")
        for n in range(8)
    ),
    *(f"https://site{n}.test/ü {n}" for n in range(30)),
    "https://awww.b.test",
    "http://someone@WWW.c.test:8080/p?q",
    "https://[::1]/x",
    "https://b.test/\uffff",
    "https://b.test/\U0001f600",
    "ftp://files.test/x",
    "http://[broken/x",
    "//a.test/x",
    " https://a.test/padded",
    "https:///nowhere",
    "a.test/x",
    "",
]

BODIES = [
    page(),
    page("Fish &amp;amp; chips &lt;b&gt; &#233;&#x1F600;&nbsp;&copy; and more words"),
    page("é" * 25),
    page("é" * 24),
    f"<BODY><script>'</p><article>'</script><MAIN id=x><header>Top</header>{ARTICLE_TEXT}<BR/>Next\u2003 line<aside>Ad",
    f"<body>1 < 2 <p>{ARTICLE_TEXT}\r\n\r\n <navbar>kept</navbar></p> 3 <",
    f"<!-- <article> --><article></article><main>{ARTICLE_TEXT}</main>",
    "x" * 25,
    "x" * 26,
    "x" * 1000,
    "é" * 501,
    "\u00a0" * 600,
    f"<style>{ARTICLE_TEXT * 30}",
    "",
    None,
]

REPLIES = [
    *[GOOD_REPLY] * 4,
    f"```json\n{GOOD_REPLY}\n```",
    f"```\n{GOOD_REPLY}",
    f"```{GOOD_REPLY}```",
    f"\u00a0{GOOD_REPLY.replace(',', ',,')}\r\n",
    '{"sentiment": "-1.7", "confidence": 3, "aspects": {"price": {"sentiment": 2.5, "relevant": true}}}',
    '{"overall_sentiment": 0, "confidence_score": 0, "aspects": {"adoption": {"relevant": true}}}',
    '{"overall_sentiment": 0.1, "confidence_score": 1, "aspects": {"price": {"sentiment": null, "relevant": true}}}',
    '{"overall_sentiment": 0.1, "confidence_score": 1, "aspects": null}',
    '{"overall_sentiment": "high", "confidence_score": 1}',
    GOOD_REPLY * 2,
    f"[{GOOD_REPLY}]",
    f"{GOOD_REPLY}] and so on",
    "No comment.",
    "",
    None,
]

ERRORS = [
    ("BlockedPromptException", "quota talk"),
    ("ResourceExhausted", "429 RESOURCE_EXHAUSTED"),
    ("TooManyRequests", "Over QUOTA"),
    ("TooManyRequests", "quota"),
    ("Unavailable", "resource_exhausted"),
    ("Internal", None),
]

PLAIN_TIMES = [
    *(str(at(hours)) for hours in (-25, -24, 0, 0, 9, 13, 13, 24)),
    str(at(seconds=-1)),
]
BAD_PLAIN_TIMES = [
    "2024-01-30 24:00:00",
    "2024-02-30 10:00:00",
    "2024-01-30T10:00:00",
    "2024-01-30 10:00:00\n",
    "",
]
ISO_TIMES = [
    "2024-01-30T10:00:00Z",
    "2024-01-30T01:15:00.250+05:30",
    "2024-01-30T10:00:00",
    "yesterday",
    None,
]


def _generate_polls(rng: Random) -> list[dict]:
    def make_article() -> dict | None:
        fields = {
            "source": rng.choice([{"name": "Wire"}, {}, None]),
            "title": "T",
            "extra": [1],
        }
        fields |= {"url": rng.choice(URLS[::9]), "publishedAt": rng.choice(ISO_TIMES)}
        return rng.choice([None, *[fields] * 6])

    def make_status() -> dict | None:
        contents = [
            "<p>#<span>x</span> a &amp;lt; b<!-- > --> 1 < 2</p>",
            "&nbsp;<br>",
            "  plain  text ",
            None,
        ]
        fields = {
            "id": rng.choice(["1", 2, None]),
            "account": rng.choice([{"username": "ann"}, None]),
            "content": rng.choice(contents),
            "created_at": rng.choice(ISO_TIMES),
            "language": rng.choice(["en", "en", None]),
            "card": rng.choice([{"url": rng.choice(URLS), "title": None}, None]),
            "tags": rng.choice(
                [[{"name": "A"}, {"name": "A"}, {"name": None}], [], None]
            ),
        }
        return rng.choice([None, {}, *[fields] * 6])

    def make_trend_point() -> dict | None:
        timestamp = rng.choice(PLAIN_TIMES + BAD_PLAIN_TIMES)
        value = rng.choice([7, 8.5, "9", None, True])
        return rng.choice(
            [None, *[{"datetime": timestamp, "value": value, "isPartial": True}] * 9]
        )

    malformed = [
        '{"data": {"amount": "1"',
        '{"articles": []} x',
        "{'points': []}",
        '{"statuses": [],}',
        "[]",
        "",
        None,
    ]
    incomplete = [
        {},
        {"data": 1, "articles": {}, "statuses": "none"},
        {"data": {"amount": ""}, "articles": []},
    ]
    payloads = [
        *(
            ("price", {"data": {"amount": amount}})
            for amount in ("101.5", "99", "n/a", 5, None)
        ),
        *(
            ("news", {"articles": [make_article() for _ in range(12)]})
            for _ in range(4)
        ),
        *(
            ("social", {"statuses": [make_status() for _ in range(10)]})
            for _ in range(4)
        ),
        *(
            (feed, payload)
            for feed in ("price", "news", "social", "weather")
            for payload in malformed + incomplete
        ),
    ]
    polls = [
        make.poll(
            0,
            feed,
            payload,
            asset=rng.choice(ASSETS),
            fetched_at=at(20, microseconds=rng.choice([0, 120])),
        )
        for feed, payload in payloads
    ]
    polls += [{**polls[0], "http_status": status} for status in (None, 429, 502)]
    polls += [
        make.poll(
            0,
            "trends",
            {"points": [make_trend_point() for _ in range(40)]},
            asset="zorvyx",
        ),
        make.poll(0, "trends", "{", asset="zorvyx", fetched_at=at(1)),
        make.poll(0, "trends", {"points": [make_trend_point()]}, asset="c++"),
        make.poll(0, "trends", {"points": None}, asset="c++"),
        make.poll(
            0, "trends", json.dumps({"points": [{"datetime": "soon"}]}), asset="émile"
        ),
        make.poll(0, "trends", None, asset="unheard-of", http_status=429),
    ]
    return make.assign_ids("poll_id", polls)


def _generate_listings(rng: Random) -> list[dict]:
    titles = [
        "ZORVYX rises",
        "zorvyxes",
        "all about C++!",
        "ÉMILE, again",
        "_zorvyx_",
        "9zorvyx",
        None,
    ]
    return [
        make.listing(
            rng.choice([*URLS, None]),
            asset=rng.choice(ASSETS),
            source=rng.choice(["Wire", "Blog", None]),
            title=rng.choice(titles),
            description=rng.choice(titles),
            published_at=rng.choice(
                [*PLAIN_TIMES, *BAD_PLAIN_TIMES, "1969-12-31 23:30:00", None]
            ),
            uploaded_at=rng.choice(PLAIN_TIMES + BAD_PLAIN_TIMES),
        )
        for _ in range(260)
    ]


def _generate_posts(rng: Random) -> list[dict]:
    tags = ["Coin", "COIN", "É", "é", "", None, *"abcdefghijk"]
    return [
        make.post(
            rng.choice(["", *map(str, range(40))]),
            asset=rng.choice(ASSETS),
            author=rng.choice(["ann", "bo", "cy", ""]),
            content=rng.choice(["Buy ZorVyx", "unzorvyxed", "zórvyx", ""]),
            created_at=rng.choice(
                [at(), at(microseconds=1), at(10), at(11), at(-30), at(-170), None]
            ),
            lang=rng.choice(["en", "en", "en", "EN", "en-GB"]),
            card_url=rng.choice(
                [rng.choice(URLS), rng.choice(URLS), URLS[0], "", None]
            ),
            tags=rng.choices(tags, k=rng.randrange(5)),
        )
        for _ in range(260)
    ]


def _generate_ticks(rng: Random) -> list[dict]:
    prices_by_asset = {
        "zorvyx": ["99", "100.5", "101", "0103.25"],
        "c++": ["0.1"],
        "ticks-only": ["1", "2"],
    }
    ticks = [
        make.tick(
            at(hour, minutes=rng.choice([0, 30, 30, 59.99999999])),
            rng.choice(prices),
            asset,
        )
        for asset, prices in prices_by_asset.items()
        for hour in range(-400, 26)
        if not -300 < hour < -120 and rng.random() > 0.07
        for _ in range(rng.choice([1, 1, 3]))
    ]
    invalid_prices = [
        "n/a",
        "12,50",
        "0.00",
        "-5",
        "1e3",
        " 7",
        "7.",
        ".5",
        "7\n",
        "٣",
        "",
    ]
    invalid_times = [
        "2024-01-30T10",
        "2024-01-32T10:00:00",
        "2024-01-30 10:59:59",
        "2024-01-30T10:59:59.1234567",
        "",
    ]
    ticks += [
        make.tick(at(10, minutes=59.9), price, "zorvyx") for price in invalid_prices
    ]
    return ticks + [
        make.tick(timestamp, price, "zorvyx")
        for timestamp in invalid_times
        for price in ("500", "n/a")
    ]


def _generate_search_interest(rng: Random) -> list[dict]:
    return [
        make.interest_reading(at(hour, minutes=minutes), rng.choice(values), asset)
        for asset, values in (
            ("zorvyx", [10.0, 10.0, 20.0, 90.0, 0.0, None]),
            ("émile", [0.0] * 30 + [5.0]),
        )
        for hour in range(-200, 14)
        for minutes in rng.choice([(0,), (0,), (0,), (0, 20), (20, 40), ()])
    ]


def _scores(rng: Random) -> list[dict]:
    def make_aspect() -> dict | None:
        edge_case = {
            "sentiment": rng.choice([0.5, -1.0, 2.5, None]),
            "relevant": rng.choice([True, False, None]),
        }
        return rng.choice(
            [
                None,
                edge_case,
                edge_case,
                *[{"sentiment": -0.25, "relevant": True}, {"relevant": False}] * 3,
            ]
        )

    return [
        make.score(
            at(hour, minutes=rng.choice([0, 29, 30, 45])),
            rng.choice([-1.0, -0.5, -0.5, 0.0, 0.1, 0.2, 0.5, 0.5, 1.0, 1.5, None]),
            rng.choice(
                [
                    URLS[0],
                    rng.choice(URLS[::6]),
                    f"https://old{rng.randrange(9)}.test/{hour}",
                ]
            ),
            asset=asset,
            confidence_score=rng.choice([-0.2, 0.0, 0.4, 1.0, None]),
            model_version=rng.choice(["v1", "v1", "v2", "V2", "failed", None]),
            sentiment_aspects=rng.choice(
                [None, *[{name: make_aspect() for name in ASPECTS}] * 9]
            ),
        )
        for asset in ASSETS
        for hour in range(-380, 26)
        for _ in range(rng.choice([0, 0, 0, 1, 1, 4] if hour < -40 else [0, 1, 2, 4]))
    ] + [
        make.score(at(5), 0.3, asset="one-score"),
        make.score(
            at(-8), None, URLS[1], asset="only-failures", model_version="failed"
        ),
    ]


def _generate_url_texts(rng: Random) -> list[dict]:
    return [
        make.scraped(
            rng.choice(URLS[:8] + URLS[40:62]),
            rng.choice(
                [
                    ARTICLE_TEXT,
                    "Zorvyx, ZORVYX_2 and zorvyxes; Émile émile c++",
                    " ",
                    "",
                    None,
                ]
            ),
            success=rng.choice(["True"] * 6 + ["False", "true"]),
            status_code=rng.choice(
                ["200", "200.0", "nan", "OK", "200.00", "1234567890", None]
            ),
            retry_count=rng.choice(["1", "003", "None", " 1", None]),
            scraping_method=rng.choice(["requests", "None", "nan", "NaN", None]),
        )
        for _ in range(60)
    ]


def _generate_captures(rng: Random) -> list[dict]:
    captures = [
        make.capture(
            rng.choice([URLS[9], rng.choice(URLS), rng.choice(URLS)]),
            rng.choice([*STRATEGIES, *STRATEGIES, "Requests"]),
            rng.choice([0, 1, 1, 1, 2, 3, 4]),
            rng.choice(BODIES),
            rng.choice([200, 200, 200, 404, 429, 501, 524, None]),
        )
        for _ in range(700)
    ]
    return make.assign_ids("capture_id", captures)


def _generate_model_calls(rng: Random) -> list[dict]:
    def make_call(url: str) -> dict:
        fields = {
            "batch_id": rng.randrange(1, 4),
            "asset": rng.choice(ASSETS),
            "called_at": at(rng.choice([3, 20, 23.99])),
            "elapsed_s": rng.choice([0.5, 2.0, None]),
        }
        if rng.random() < 0.35:
            return make.error(url, *rng.choice(ERRORS), **fields)
        return make.model_call(url, rng.choice(REPLIES), **fields)

    calls = [
        make_call(rng.choice([URLS[2], rng.choice(URLS[:66]), rng.choice(URLS[:66])]))
        for _ in range(700)
    ]
    return make.assign_ids(
        "call_id", [*calls, make.model_call(URLS[2], called_at=at(25))]
    )


def _generate_batch_metrics(rng: Random) -> list[dict]:
    def make_nullable_list(factory) -> list | None:
        return rng.choice(
            [
                None,
                [],
                *[
                    [
                        rng.choice([None, factory(), factory(), factory()])
                        for _ in range(4)
                    ]
                ]
                * 3,
            ]
        )

    def make_error_count() -> dict:
        return {
            "error_type": rng.choice(["Timeout", "timeout", "", None]),
            "count": rng.choice([0, 1, 2, None]),
        }

    def make_source_stats() -> dict:
        name = rng.choice(["", "unknown", 'qu"ote\\é', None, *"abcdefghijklmnopqrstuv"])
        rate = 0.0 if name == "a" else rng.choice([0.0, 1 / 3, 0.5, 0.75, 1e-5, None])
        return {"source": name, "success_rate": rate}

    return [
        make.batch(
            date(2024, 1, 30) - timedelta(days=2 * rng.randrange(40)),
            *rng.choice([(0, 0), (0, 10), (1, 10), (9, 10)]),
            seconds=rng.choice([1.0, 1.0, 9.0, None]),
            errors=make_nullable_list(make_error_count),
            source_stats=make_nullable_list(make_source_stats),
        )
        for _ in range(90)
    ]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    domains = [
        "a.test",
        "b.test",
        "B.TEST",
        "idle.test",
        "unknown",
        *(f"site{n}.test" for n in range(0, 30, 2)),
    ]
    strategy_names = [*STRATEGIES, *STRATEGIES, "telnet", None]
    return {
        "feed_polls": add_duplicates(_generate_polls(rng)),
        "news_articles": add_duplicates(_generate_listings(rng)),
        "social_posts": add_duplicates(_generate_posts(rng)),
        "price_ticks": add_duplicates(_generate_ticks(rng)),
        "search_interest": _generate_search_interest(rng),
        "blacklisted_urls": [
            {"url": url}
            for url in (None, URLS[3], URLS[12], URLS[12], "b.test", URLS[17].upper())
        ],
        "domain_strategies": [
            make.strategy(seq, rng.choice(domains), rng.choice(strategy_names))
            for seq in rng.sample(range(40), 40)
        ],
        "page_captures": _generate_captures(rng),
        "url_text": add_duplicates(_generate_url_texts(rng)),
        "model_replies": _generate_model_calls(rng),
        "article_sentiments": add_duplicates(_scores(rng)),
        "processing_metrics": add_duplicates(_generate_batch_metrics(rng)),
    }
