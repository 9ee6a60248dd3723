"""Tests for effective-dated URL blocklists and allowlists. All URLs are synthetic."""

import random
from datetime import datetime, timedelta

from restock.llm.url_filters import (
    ACTIONS,
    KINDS,
    filter_captures,
    build_validity_intervals,
)

CHANGE_SCHEMA = "list_name string, kind string, pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURE_SCHEMA = (
    "page_id long, url string, fetched_at timestamp_ntz, host string, kind string"
)


def day(offset: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=offset)


def run_capture_filter(spark, captures: list[tuple], changes: list[tuple]) -> list:
    captures_df = spark.createDataFrame(
        [(*capture, "extra", "extra") for capture in captures], CAPTURE_SCHEMA
    )
    return (
        filter_captures(captures_df, spark.createDataFrame(changes, CHANGE_SCHEMA))
        .orderBy("page_id")
        .collect()
    )


def test_builds_validity_intervals_from_changes(spark):
    history = [
        ("block", None, None),
        ("remove", day(1), None),
        ("allow", day(1.5), day(9)),
        ("remove", day(3), None),
        ("block", day(3), day(4)),
        ("block", day(3), day(4)),
        ("block", day(6), day(5)),
        ("allow", day(7), None),
        ("misspelt", day(8), None),
        (None, day(8), None),
    ]
    changes = [(None, "host", "HTTP://A.example./x", *change) for change in history]
    changes += [
        ("spam", None, "b.example", "block", None, None),
        ("spam", "host", None, "block", None, None),
    ]
    rows = (
        build_validity_intervals(spark.createDataFrame(changes, CHANGE_SCHEMA))
        .orderBy("valid_from")
        .collect()
    )
    assert {row.pattern for row in rows} == {"a.example"}
    assert [row[3:] for row in rows] == [
        ("block", None, day(1)),
        ("allow", day(1.5), day(3)),
        ("block", day(3), day(4)),
        ("allow", day(7), None),
    ]


def test_filter_handles_url_variants_boundaries_and_invalid_rows(spark):
    changes = [
        ("spam", "domain", "bad.example", "block", day(10), day(20)),
        (None, "prefix", "https://bad.example/docs/", "allow", None, None),
        ("spam", "url", "ok.example/page?id=1", "block", None, None),
        ("spam", "host", "[::1]", "block", None, None),
    ]
    cases = [
        ("https://user:pw@WWW.Bad.Example.:8080/a#b", day(10), True),
        ("bad.example", day(20), False),
        ("bad.example", day(9.99), False),
        ("http://notbad.example/", day(15), False),
        ("http://ok.example/bad.example?u=x@bad.example", day(15), False),
        ("http://bad.example//docs/a", day(15), False),
        ("http://bad.example/docs2", day(15), True),
        ("http://bad.example" + "/deep" * 50_000, day(15), True),
        (" http://ok.example/page/?id=1#top", day(-9000), True),
        ("http://ok.example/page?id=2", day(0), False),
        ("http://[::1]:80/", day(0), True),
        ("http://bad.example/", None, False),
        ("not a url", day(15), False),
        ("", day(15), False),
        (None, day(15), False),
    ]
    captures = [(None, "bad.example", day(15))] * 2 + [
        (n, url, time) for n, (url, time, _) in enumerate(cases)
    ]
    assert [row.blocked for row in run_capture_filter(spark, captures, changes)] == [
        True,
        True,
        *(case[2] for case in cases),
    ]


def test_filter_results_match_change_log_replay(spark):
    rng = random.Random(0)
    hosts = ["a.example", "x.a.example", "b.example"]
    paths = ["", "/p", "/p/q", "/r"]
    changes = []
    for _ in range(250):
        kind, start = rng.choice(KINDS), rng.randrange(200) / 2
        pattern = rng.choice(hosts) + rng.choice(paths) * (kind in ("prefix", "url"))
        interval = day(start), day(start + rng.randrange(30))
        changes.append(
            (rng.choice("LM"), kind, pattern, rng.choice(ACTIONS), *interval)
        )
    captures = [
        (n, rng.choice(hosts) + rng.choice(paths), day(rng.randrange(260) / 2))
        for n in range(400)
    ]

    def replay_changes(url: str, time: datetime) -> tuple[bool, int]:
        host, state = url.split("/")[0], {}
        for name, kind, pattern, action, start, end in sorted(
            changes, key=lambda c: (c[4], ACTIONS.index(c[3]), c[5])
        ):
            in_domain = f".{host}".endswith(f".{pattern}")
            under_prefix = f"{url}/".startswith(f"{pattern}/")
            matches = [in_domain, host == pattern, under_prefix, url == pattern]
            if start <= time and matches[KINDS.index(kind)]:
                state[name, kind, pattern] = action if time < end else "remove"
        active = [
            (KINDS.index(key[1]), len(key[2]), action)
            for key, action in state.items()
            if action != "remove"
        ]
        return bool(active) and max(active)[2] == "block", len(active)

    actual = [
        (row.blocked, row.n_matches)
        for row in run_capture_filter(spark, captures, changes)
    ]
    assert actual == [replay_changes(url, time) for _, url, time in captures]


def test_filter_handles_empty_captures_or_changes(spark):
    assert [
        row.blocked for row in run_capture_filter(spark, [(1, "a.example", day(0))], [])
    ] == [False]
    assert (
        run_capture_filter(
            spark, [], [("spam", "host", "a.example", "block", None, None)]
        )
        == []
    )
