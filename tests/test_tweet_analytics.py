"""Tweet analytics checked against plain-Python computations on the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
import regex

from sluice.plans import tweet_queries as tq
from tests import helpers

WORD = regex.compile(r"\p{L}+")
EPOCH = dt.datetime(1970, 1, 1)


def _ms(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(milliseconds=1)


def _bucket(t: dt.datetime, size_ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=_ms(t) // size_ms * size_ms)


@pytest.fixture(scope="module")
def archive(sf001):
    rows = pq.read_table(f"{sf001}/tweet_messages.parquet").to_pylist()
    msgs = []
    for mid, r in helpers.first_deliveries(rows).items():
        route, f, reason = helpers.route_payload(r["data"])
        msgs.append(dict(message_id=mid, route=route, tweet_id=f[0], text=f[1], user_id=f[2], screen_name=f[3],
                         reason=reason, publish=helpers.norm(r["publish_time"]),
                         t=helpers.millis(r["publish_time"]), arrival=helpers.norm(r["pull_time"])))
    return rows, msgs


@pytest.fixture(scope="module")
def payloads(archive):
    rows, _ = archive
    return {mid: r for mid, r in helpers.first_deliveries(rows).items()}


@pytest.fixture(scope="module")
def accepted(archive):
    return [m for m in archive[1] if m["route"] != "rejected"]


def _check(spark, sf001, fn, expected):
    assert helpers.bag(fn(spark, sf001).collect()) == helpers.bag(expected)


def test_window_counts(spark, sf001, accepted):
    c = collections.Counter((_bucket(m["t"], 20000), m["route"]) for m in accepted)
    _check(spark, sf001, tq.tweet_window_counts,
           [(s, s + dt.timedelta(seconds=20), r, n) for (s, r), n in c.items()])


def _lateness(accepted):
    order = sorted(accepted, key=lambda m: m["arrival"])
    out, best, i = [], None, 0
    while i < len(order):
        j = i
        while j < len(order) and order[j]["arrival"] == order[i]["arrival"]:
            j += 1
        for m in order[i:j]:
            wm = None if best is None else best - dt.timedelta(milliseconds=500)
            end = _bucket(m["t"], 20000) + dt.timedelta(seconds=20)
            out.append((m, wm, end, wm is not None and wm >= end))
        group_max = max(m["t"] for m in order[i:j])
        best = group_max if best is None else max(best, group_max)
        i = j
    return out


def test_late_messages(spark, sf001, accepted):
    rows = [(m["message_id"], m["t"], end, m["arrival"], wm) for m, wm, end, late in _lateness(accepted) if late]
    assert rows, "the archive holds late messages"
    _check(spark, sf001, tq.late_messages, rows)


def test_lateness_profile(spark, sf001, accepted):
    per = {}
    for m, wm, end, late in _lateness(accepted):
        s = end - dt.timedelta(seconds=20)
        tot, on, lt, mx = per.get(s, (0, 0, 0, None))
        delay = int((m["arrival"] - m["t"]) / dt.timedelta(milliseconds=1))
        per[s] = (tot + 1, on + (not late), lt + late, delay if mx is None else max(mx, delay))
    _check(spark, sf001, tq.window_lateness_profile, [(s, *v) for s, v in per.items()])


def test_routes_per_hour_and_reasons(spark, sf001, archive):
    _, msgs = archive
    per = collections.defaultdict(lambda: [0, 0, 0])
    idx = {"classified": 0, "general": 1, "rejected": 2}
    for m in msgs:
        per[_bucket(m["publish"], 3600000)][idx[m["route"]]] += 1
    _check(spark, sf001, tq.route_volume_hourly, [(h, *v) for h, v in per.items()])
    c = collections.Counter((_bucket(m["publish"], 3600000), m["reason"]) for m in msgs if m["reason"])
    _check(spark, sf001, tq.reject_reason_counts, [(h, r, n) for (h, r), n in c.items()])


def test_authors(spark, sf001, accepted):
    per = {}
    for m in accepted:
        k = m["user_id"]
        n, c, g, lo, hi = per.get(k, (0, 0, 0, m["t"], m["t"]))
        per[k] = (n + 1, c + (m["route"] == "classified"), g + (m["route"] == "general"),
                  min(lo, m["t"]), max(hi, m["t"]))
    _check(spark, sf001, tq.tweets_per_user, [(k, *v) for k, v in per.items()])
    hourly = collections.Counter()
    hourly_c = collections.Counter()
    for m in accepted:
        key = (m["user_id"], _bucket(m["publish"], 3600000))
        hourly[key] += 1
        hourly_c[key] += m["route"] == "classified"
    _check(spark, sf001, tq.user_hourly_counts, [(*k, n, hourly_c[k]) for k, n in hourly.items()])
    pairs = {}
    for m in accepted:
        k = (m["user_id"], m["screen_name"])
        n, lo, hi = pairs.get(k, (0, m["t"], m["t"]))
        pairs[k] = (n + 1, min(lo, m["t"]), max(hi, m["t"]))
    names = collections.Counter(u for u, _ in pairs)
    _check(spark, sf001, tq.screen_name_history, [(*k, *v, names[k[0]]) for k, v in pairs.items()])


def test_top_users_and_distinct_users(spark, sf001, accepted):
    c = collections.Counter(m["user_id"] for m in accepted if m["route"] == "classified")
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    _check(spark, sf001, tq.top_users_by_classified, [(i + 1, u, n) for i, (u, n) in enumerate(ranked)])
    users = collections.defaultdict(set)
    tweets = collections.Counter()
    for m in accepted:
        h = _bucket(m["publish"], 3600000)
        users[h].add(m["user_id"])
        tweets[h] += 1
    _check(spark, sf001, tq.distinct_users_per_hour, [(h, len(u), tweets[h]) for h, u in users.items()])
    for r in tq.approx_distinct_users_per_hour(spark, sf001).collect():
        exact = len(users[helpers.norm(r.hour)])
        assert abs(r.users_estimate - exact) <= 0.05 * exact + 1
        assert r.tweets == tweets[helpers.norm(r.hour)]


def test_republished_and_near_misses(spark, sf001, accepted):
    per = {}
    for m in accepted:
        n, lo, hi = per.get(m["tweet_id"], (0, m["publish"], m["publish"]))
        per[m["tweet_id"]] = (n + 1, min(lo, m["publish"]), max(hi, m["publish"]))
    _check(spark, sf001, tq.republished_tweets, [(k, *v) for k, v in per.items() if v[0] >= 2])
    phrase = helpers.PHRASE
    near = [(m["message_id"], m["tweet_id"], m["text"]) for m in accepted
            if phrase in m["text"].lower() and phrase not in m["text"]]
    _check(spark, sf001, tq.phrase_near_misses, near)


def test_iso_times(spark, sf001, accepted):
    _check(spark, sf001, tq.tweet_iso_times,
           [(m["message_id"], m["tweet_id"], m["t"].strftime("%Y-%m-%dT%H:%M:%S.") +
             f"{m['t'].microsecond // 1000:03d}Z") for m in accepted])


def test_tweet_words(spark, sf001, accepted):
    words = collections.Counter(w for m in accepted for w in WORD.findall(m["text"]))
    _check(spark, sf001, tq.tweet_word_counts, list(words.items()))
    by_route = collections.Counter((m["route"], w) for m in accepted for w in WORD.findall(m["text"]))
    _check(spark, sf001, tq.route_word_counts, [(*k, n) for k, n in by_route.items()])
    per_hour = collections.Counter((_bucket(m["publish"], 3600000), w)
                                   for m in accepted for w in WORD.findall(m["text"]))
    grouped = collections.defaultdict(list)
    for (h, w), n in per_hour.items():
        grouped[h].append((w, n))
    top = [(h, i + 1, w, n) for h, ws in grouped.items()
           for i, (w, n) in enumerate(sorted(ws, key=lambda x: (-x[1], x[0].encode("utf-8")))[:10])]
    _check(spark, sf001, tq.top_words_per_hour, top)
    total = sum(words.values())
    phi = 0.001
    got = {r.word: r.count_estimate for r in tq.approx_top_words(spark, sf001, phi).collect()}
    for w, c in words.items():
        if c >= phi * total:
            assert w in got
        if c < phi * total / 2:
            assert w not in got
    for w, est in got.items():
        assert words[w] - phi * total / 2 <= est <= words[w]
    est = {r.source: r for r in tq.approx_distinct_words(spark, sf001).collect()}
    assert est["tweets"].tokens == total
    assert abs(est["tweets"].distinct_estimate - len(words)) <= 0.05 * len(words)


def test_delivery_lag_quantiles(spark, sf001, archive):
    _, msgs = archive
    lags = collections.defaultdict(list)
    for m in msgs:
        lags[_bucket(m["publish"], 3600000)].append((m["arrival"] - m["publish"]) / dt.timedelta(milliseconds=1))
    for r in tq.delivery_lag_quantiles(spark, sf001).collect():
        values = sorted(lags[helpers.norm(r.hour)])
        n = len(values)
        assert r.messages == n
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            tol = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got) < 1e-6]
            assert any(abs(k - target) <= tol for k in ranks), (r.hour, q)


def test_truncated_phrase_misses(spark, sf001, archive, payloads):
    _, msgs = archive
    want = []
    for m in msgs:
        if m["route"] != "general":
            continue
        full = helpers.json_string(helpers.strict_object(payloads[m["message_id"]]["data"]),
                                   "extended_tweet.full_text")
        if full is not None and helpers.PHRASE in full:
            want.append((m["message_id"], m["tweet_id"], m["text"], full))
    _check(spark, sf001, tq.truncated_phrase_misses, want)


def test_stream_notices(spark, sf001, archive, payloads):
    _, msgs = archive
    c = collections.Counter()
    for m in msgs:
        obj = helpers.strict_object(payloads[m["message_id"]]["data"])
        if obj is not None and len(obj) == 1 and next(iter(obj)) in ("delete", "limit"):
            c[(_bucket(m["publish"], 3600000), next(iter(obj)))] += 1
    assert c
    _check(spark, sf001, tq.stream_notices_hourly, [(*k, n) for k, n in c.items()])


def test_corpus_distinct_estimate(spark, sf001):
    lines = pq.read_table(f"{sf001}/text_lines.parquet").column("line").to_pylist()
    words = collections.Counter(w for line in lines for w in WORD.findall(line))
    est = {r.source: r for r in tq.approx_distinct_words(spark, sf001).collect()}
    assert est["corpus"].tokens == sum(words.values())
    assert abs(est["corpus"].distinct_estimate - len(words)) <= 0.05 * len(words)


def test_tweet_windows_and_window_words(spark, sf001, accepted):
    _check(spark, sf001, tq.tweet_windows,
           [(m["message_id"], m["route"], m["t"], _bucket(m["t"], 20000),
             _bucket(m["t"], 20000) + dt.timedelta(seconds=20)) for m in accepted])
    c = collections.Counter((_bucket(m["t"], 600000), w) for m in accepted for w in WORD.findall(m["text"]))
    _check(spark, sf001, tq.tweet_window_word_counts,
           [(s, s + dt.timedelta(minutes=10), w, n) for (s, w), n in c.items()])


def test_rejects_keep_payload_and_time(spark, sf001, archive, payloads):
    _, msgs = archive
    want = [(m["message_id"], payloads[m["message_id"]]["data"], m["t"], m["reason"])
            for m in msgs if m["route"] == "rejected"]
    _check(spark, sf001, tq.tweet_rejects, want)


def test_rule_vs_labels_on_real_labels(spark, sf001, accepted):
    from sluice.plans import label_queries

    labels = {}
    for r in pq.read_table(f"{sf001}/tweet_labels.parquet").to_pylist():
        labels[r["label_id"]] = r
    votes = collections.defaultdict(collections.Counter)
    for r in labels.values():
        v = (r["label"] or "").strip(" ").lower()
        if r["label"] is not None and v in ("job_seeking", "other"):
            votes[r["tweet_id"]][v] += 1
    truth = {t: c["job_seeking"] > c["other"] for t, c in votes.items() if c["job_seeking"] != c["other"]}
    pred = collections.defaultdict(bool)
    for m in accepted:
        pred[m["tweet_id"]] |= m["route"] == "classified"
    tp = fp = fn = tn = 0
    for t, y in truth.items():
        if t not in pred:
            continue
        p = pred[t]
        tp += p and y
        fp += p and not y
        fn += (not p) and y
        tn += (not p) and (not y)
    r = label_queries.rule_vs_labels(spark, sf001).collect()[0]
    assert (r.tp, r.fp, r.fn, r.tn) == (tp, fp, fn, tn)
    assert r.precision == (tp / (tp + fp) if tp + fp else None)
    assert r.recall == (tp / (tp + fn) if tp + fn else None)


def test_classified_and_general_tables(spark, sf001, accepted):
    for route, fn in (("classified", tq.classified_tweets), ("general", tq.general_tweets)):
        _check(spark, sf001, fn, [(m["tweet_id"], m["text"], m["t"], m["user_id"], m["screen_name"])
                                  for m in accepted if m["route"] == route])


def test_trending_words(spark, sf001, accepted):
    users = collections.defaultdict(set)
    for m in accepted:
        for word in {None, *WORD.findall(m["text"])}:
            users[_bucket(m["publish"], 3600000), word].add(m["user_id"])
    hours = collections.defaultdict(list)
    for (hour, word), found in users.items():
        if word is not None:
            day = [hour - dt.timedelta(hours=h) for h in range(1, 25)]
            p, m = (sum(len(users.get((h, w), ())) for h in day) for w in (word, None))
            expected = len(users[hour, None]) * (p + 1) / (m + 1)
            score = (len(found) - expected) / math.sqrt(expected + 1)
            if score > 0:
                hours[hour].append((-round(score, 6), word, len(found), round(expected, 6)))
    want = {(hour, i + 1, *row) for hour, rows in hours.items() for i, row in enumerate(sorted(rows)[:10])}
    got = tq.trending_words_job(spark, sf001).collect()
    assert {(helpers.norm(r.hour), r["rank"], -round(r.score, 6), r.word, r.authors, round(r.expected, 6))
            for r in got} == want
