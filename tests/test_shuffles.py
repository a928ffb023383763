"""Steps that send few rows between tasks, with the same results as plain Python."""

import datetime as dt
import math
import re
from collections import Counter

from tally.operators import context, influence, phrases, similarity, words


def test_document_keywords_with_few_common_words(spark, monkeypatch):
    monkeypatch.setattr(words, "COMMON_WORDS", 2)
    texts = [(1, "a a b c"), (2, "a b d d"), (3, "a e"), (3, "e b f"), (4, None), (5, " "), (6, "a")]
    got = words.document_keywords(spark.createDataFrame(texts, "doc_id long, text string"), 3)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    found = {}
    for doc, text in texts:
        if text and text.split():
            found.setdefault(doc, Counter()).update(text.split())
    df = Counter(w for counts in found.values() for w in counts)
    total = sum(1 for _, text in texts if text and text.split())
    want = []
    for doc, counts in found.items():
        ranked = sorted((-round(n * math.log(total / df[w]), 6), w, n) for w, n in counts.items())[:3]
        want += [(doc, w, n, -score, k + 1) for k, (score, w, n) in enumerate(ranked)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_document_keywords_deal_texts_by_length_and_rule_words_out(spark, monkeypatch):
    monkeypatch.setattr(words, "COMMON_WORDS", 3)
    monkeypatch.setattr(words, "TEXT_PER_TASK", 50)
    saved, save = {}, words.save_and_reread

    def spy(df, name):
        saved[name] = (df._jdf.queryExecution().executedPlan().toString(), save(df, name))
        return saved[name][1]

    monkeypatch.setattr(words, "save_and_reread", spy)
    texts = [(d, f"a b a c x{d} x{d} x{d} y{d % 7} y{d % 7} z{d % 3} q{d}") for d in range(20)] + [(None, "a n"), (None, "n m"), (3, "x3 y4"), (4, None), (21, "")]
    got = words.document_keywords(spark.createDataFrame(texts, "doc_id long, text string"), 2).collect()
    counts = {}
    for doc, text in texts:
        counts.setdefault(doc, Counter()).update((text or "").split())
    df = Counter(w for found in counts.values() for w in found)
    total = sum(1 for _, text in texts if text)
    want = set()
    for doc, found in counts.items():
        ranked = sorted((-round(n * math.log(total / df[w]), 6), w, n) for w, n in found.items())[:2]
        want |= {(doc, w, n, -score, k + 1) for k, (score, w, n) in enumerate(ranked)}
    assert set(map(tuple, got)) == want and len(got) == len(want)
    plan, kept = saved["document-words"]
    length = sum(len(text or "") for _, text in texts)
    assert re.search(rf"hashpartitioning\(doc_id#\d+L?, {math.ceil(length / 50)}\)", plan)
    assert kept.where("word = 'a' and doc_id < 20").isEmpty()  # others of the same document are better, whatever their df


def test_places_of_phrases_carry_numbers_instead_of_words(spark):
    lines = spark.createDataFrame([(1, "the end of the end"), (2, None), (3, ""), (4, "End")], "line_id long, line string")
    movies = [(7, "The End"), (7, "the end (1999)"), (7, "End of"), (None, "end"), (8, None), (9, "of the beginning")]
    asked = phrases.title_phrases(spark.createDataFrame(movies, "item_id long, title string"))
    found = phrases.find_phrases(phrases.word_positions(lines), asked)
    plan = found._jdf.queryExecution().executedPlan().toString()
    keys = [k for k in re.findall(r"keys=\[([^\]]*)\]", plan) if "start#" in k]
    assert keys and not any("words#" in k for k in keys)
    want = [(1, 0, 7)] * 2 + [(1, 3, 7)] * 2 + [(1, 1, 7), (1, 1, None), (1, 4, None), (4, 0, None)]
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_events_are_shuffled_once_for_each_kind_of_earlier_ratings(spark):
    start, nan = dt.datetime(2026, 3, 1, 9, 50, tzinfo=dt.timezone.utc), float("nan")
    minutes = [0, 0, 5, 9, 10, 10, 11, 75, 75, 300, 300, 301]
    events = [(k, [1, 2, None][k % 3], [7, 8, 7, None][k % 4], start + dt.timedelta(minutes=m), [4.0, 2.5, None, nan, 1.0][k % 5]) for k, m in enumerate(minutes)]
    events += [(50, 1, 7, None, 3.0), *events[:3]]
    got = context.rating_context(spark.createDataFrame(events, "event_id long, user_id long, item_id long, rated_at timestamp, rating double"))
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 8
    dated = {e[0]: e for e in events if e[3]}.values()

    def earlier(event, column):
        found = [e[4] for e in dated if e[column] == event[column] is not None and e[3] < event[3] and e[4] is not None and e[4] == e[4]]
        return len(found), sum(found) / len(found) if found else None

    assert sorted(map(tuple, got.collect())) == sorted((e[0], *earlier(e, 2), *earlier(e, 1)) for e in dated)


def test_signatures_have_one_row_per_user(spark):
    likes = spark.createDataFrame([(u, i) for u in range(5) for i in range(u, u + 9)], "user_id long, item_id long")
    assert similarity.minhash_signatures(likes, 6).count() == 5
    got = {(r.user_a, r.user_b): r.similarity for r in similarity.similar_users(likes, 0.5, 60, 1).collect()}
    assert got == {(a, b): (9 - b + a) / (9 + b - a) for a in range(5) for b in range(a + 1, 5) if b - a <= 3}


def test_influence_writes_one_kind_of_node_per_round(spark, monkeypatch):
    written, save = [], influence.save_and_reread
    monkeypatch.setattr(influence, "save_and_reread", lambda df, name: written.append((name, df.columns[0])) or save(df, name))
    likes = spark.createDataFrame([(1, 1), (1, 2), (2, 2), (2, 2), (3, 3)], "user_id long, item_id long")
    got = {(r.kind, r.id): r.score for r in influence.like_graph_influence(likes).collect()}
    rounds = [column for name, column in written if name == "like-scores"]
    assert rounds[:4] == ["item_id", "user_id", "item_id", "user_id"]
    assert len(got) == 6 and math.isclose(sum(got.values()), 1) and math.isclose(got["user", 3], 1 / 6, rel_tol=1e-4)
