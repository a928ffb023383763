"""The corpus operators on small rows made up for these tests, against plain Python versions."""

import os
import re
import time
import unicodedata
import zlib
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import decontamination, near_dedup, quality_rules, queries
from tally.llm.compression_quality import fit_quality, score_quality
from tally.llm.html_text import main_text, main_texts
from tally.llm.language import language_prototypes, predict_language
from tally.llm.line_dedup import drop_repeated_runs
from tally.llm.mixing import mix_sources, repetition_rates
from tally.llm.sharding import shard
from tally.llm.url_reputation import host_reputation, judge_urls
from tally.session import shared_dir

SCHEMA = "doc_id long, text string, lang string, source string, shard string, copy string, runs string, score string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def words(rng, n, size=400):
    return [f"w{rng.integers(size)}" for _ in range(n)]


def odd_docs(spark):
    """Nulls everywhere, blanks, repeated rows, a long text, and columns named like results."""
    rng = np.random.default_rng(5)
    base = words(rng, 120)
    near = base[:60] + ["changed"] + base[61:]
    texts = [None, "", " \n\t ", "one", "one two", " ".join(base), " ".join(base), " ".join(near), " ".join(words(rng, 30_000)), "é\u0085x   y"]
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "a", "x", "x", "x", "x") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, None, None, None, None, None, None, None), (None, " ".join(base), "en", "b", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def shingles(text, n):
    found = [w for w in SPACE.split(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(found[i : i + n]) for i in range(len(found) - n + 1)} or ({tuple(found)} if found else set())


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(60):
        base = words(rng, int(rng.integers(1, 90)), 3_000)
        for _ in range(int(rng.integers(1, 6))):
            edited = [w if rng.random() > 0.03 else "edit" for w in base]
            rows.append((len(rows), " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = [shingles(t, 2) for _, t in rows]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, shingle_words=2).collect()}
    assert got == {i: (len(sets[i]), label[i], label[i] == i) for i in range(len(rows))}


def test_links_between_groups_are_found(spark):
    """A chain of texts: each resembles the next one only, so the first alone does not join them."""
    rng = np.random.default_rng(2)
    run = words(rng, 400, 10**6)
    rows = [(i, " ".join(run[i * 10 : i * 10 + 200])) for i in range(20)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows[::-1], "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_texts_that_no_comparison_needs_are_not_sent(spark):
    rows = spark.createDataFrame([(k if k else None, f"text {k}") for k in range(2_000)], "id long, text string")
    chosen = rows.where("id is null or id % 400 = 0").select(F.col("id").alias("class_id"), F.xxhash64("text").alias("class_digest"))
    got = {r.text for r in near_dedup._maybe_chosen(rows, chosen).collect()}
    assert got >= {f"text {k}" for k in range(0, 2_000, 400)} and len(got) < 10


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_docs(spark)
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    assert [by_id[i].component_id for i in (0, 1, 2, 3, 5, 6, 7)] == [0, 1, 2, 3, 5, 5, 5]
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.select("doc_id").collect())
    assert ids[5] == 1 and ids[6] == ids[7] == 0 and ids[0] == ids[1] == 1


def test_one_row_of_each_group_stays(spark):
    """Groups whose members have no id, share one, or have both."""
    rng = np.random.default_rng(13)
    a, b, c, d = (words(rng, 200, 10**6) for _ in range(4))
    near = lambda text: " ".join([*text[:-1], "changed"])
    rows = [(None, " ".join(a)), (None, " ".join(a)), (None, near(a)), (7, " ".join(b)), (7, near(b)), (7, " ".join(c)), (None, " ".join(d)), (9, near(d)), (None, None), (None, " ")]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = Counter((r.doc_id, (r.text or "").split(" ")[0]) for r in kept)
    assert groups == {(None, a[0]): 1, (7, b[0]): 1, (7, c[0]): 1, (9, d[0]): 1, (None, ""): 2}


def test_quality_counts_equal_plain_python(spark):
    rng = np.random.default_rng(3)
    texts = [" ".join(words(rng, 80, 20)) + "\n# a | b\n# a | b\n \n\n", "a b c a b c a b c", None, "", "\u0085 x\u000bz <tag>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    for r in quality_rules.judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        found = [w for w in SPACE.split(text) if w]
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        many = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if many[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if SPACE.sub("", x)]
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])


def jensen_shannon(p, q):
    """By its definition, from dictionaries of shares."""
    total = 0.0
    for k in set(p) | set(q):
        a, b = p.get(k, 0), q.get(k, 0)
        total += sum(x * np.log2(2 * x / (a + b)) for x in (a, b) if x)
    return np.sqrt(max(total / 2, 0))


def test_quality_rules_learn_from_the_documents(spark):
    """Two made-up languages with common words of their own, and texts that stray from them."""
    rng = np.random.default_rng(4)
    common = {"xa": "ka lo mi su".split(), "xb": "bor den tis".split()}
    prose = lambda lang, n: " ".join(rng.choice(common[lang]) if rng.random() < 0.5 else f"long{chr(97 + rng.integers(26))}{chr(97 + rng.integers(26))}word" for _ in range(n)) + "."
    rows = [(i, prose(lang, int(rng.integers(300, 500))), lang) for i, lang in enumerate(["xa", "xb"] * 80)]
    rows += [(900, " | ".join(f"Item{i}" for i in range(400)), "xa"), (901, prose("xb", 400), "xa"), (902, prose("xb", 400), None), (903, prose("xa", 400).upper(), "xa"), (904, prose("xa", 400), "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = quality_rules.common_words(docs)
    assert {k: set(v[: len(common[k])]) for k, v in learned.items()} == {k: set(v) for k, v in common.items()}
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert sum(got[i].kept for i in range(160)) >= 158
    assert {i: got[i].kept for i in range(900, 905)} == {900: False, 901: False, 902: True, 903: False, 904: True}
    assert quality_rules.keep_good_text(docs).count() == sum(r.kept for r in got.values())

    # Distances to the mean shares of each language, worked out again.
    shares = {}
    for i, text, lang in rows:
        found = text.split()
        lang = "xb" if i == 902 else lang
        held = Counter(w.lower() for w in found if w.lower() in learned.get(lang, ()) and w in (w.lower(), w.capitalize()))
        shares[i] = lang, {None: 1 - held.total() / len(found)} | {w: n / len(found) for w, n in held.items()}
    for i in (0, 1, 900, 901, 902):
        lang = shares[i][0]
        others = [s for x, s in shares.values() if x == lang]
        usual = {w: np.mean([s.get(w, 0) for s in others]) for w in [None, *learned[lang]]}
        assert got[i].word_distance == pytest.approx(jensen_shannon(shares[i][1], usual), abs=1e-6)


def test_shards_are_even_and_gapless(spark):
    rng = np.random.default_rng(6)
    # One text holds a third of all bytes.
    rows = [(i, "hot " * 50 if i % 3 == 0 else " ".join(words(rng, int(rng.integers(1, 60))))) for i in range(6_000)]
    got = shard(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 6_000 and sorted(sizes.index) == list(range(8)) and sizes.max() < 1.03 * sizes.min()
    for _, part in got.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    cold = got[~got["text"].str.startswith("hot")]
    assert (cold.groupby("text")["shard"].nunique() == 1).all()


def test_mixing_reaches_target_weights(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("ten bytes").alias("text"), F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("source"))
    weights = spark.createDataFrame([("rare", 3.0), ("common", 1.0), ("absent", 5.0)], "source string, weight double")
    rates = {r.source: r.rate for r in repetition_rates(docs, weights).collect()}
    assert rates == pytest.approx({"rare": 7.5, "common": 0.25 / 0.9})
    mixed = mix_sources(docs, weights).groupBy("source", "doc_id").count().toPandas()
    repeats = mixed[mixed["source"] == "rare"]["count"]
    assert mixed["count"].sum() == pytest.approx(20_000, rel=0.03)
    assert repeats.sum() / 2_000 == pytest.approx(7.5, rel=0.03)
    assert repeats.var() == pytest.approx(7.5, rel=0.15)


def test_repeated_runs_are_deleted_once(spark):
    rng = np.random.default_rng(7)
    line = lambda: " ".join(words(rng, 20, 10**6))
    run, own = [line() for _ in range(4)], [line() for _ in range(6)]
    texts = [
        "\n".join([own[0], *run, own[1]]),
        "\n".join([own[2], *run, own[3]]),
        "\n".join([own[4], *run[:2], own[5]]),  # 40 words only
        "\n".join([*run[1:], "", *run]),
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_runs(docs).collect()}
    assert got == {0: texts[0], 1: f"{own[2]}\n{own[3]}", 2: texts[2], 3: "", 4: None, 5: ""}


def test_repeated_runs_reach_to_their_last_line(spark):
    """Lines of unequal length, where the last ones are too short for a window of their own."""
    rng = np.random.default_rng(10)
    line = lambda n: " ".join(words(rng, n, 10**6))
    run, own = [line(n) for n in (5, 60, 20, 20)], [line(30) for _ in range(5)]
    texts = ["\n".join([own[0], *run, own[1]]), "\n".join([own[2], *run, own[3]]), "\n".join([*run[1:], own[4], *run[2:]]), "\n".join([own[0], *run, own[1]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_runs(docs).collect()}
    assert got == {0: texts[0], 1: f"{own[2]}\n{own[3]}", 2: "\n".join([own[4], *run[2:]]), 3: ""}


def test_benchmark_items_are_found(spark):
    rng = np.random.default_rng(8)
    items = [(i, " ".join(words(rng, int(rng.integers(12, 150)), 5_000)) + ".", " ".join(words(rng, 4, 5_000))) for i in range(40)]
    filler = lambda n: " ".join(words(rng, n, 5_000))
    rows = [(i, f"{filler(300)} {q} {a} {filler(500)}") for i, q, a in items] + [(100 + i, f"{filler(50)} {q}") for i, q, _ in items] + [(999, filler(20_000)), (1_000, None)]
    asked = spark.createDataFrame([*items, (None, None, None), (77, "", "")], "item_id long, question string, answer string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.find_leaks(docs, asked).collect()}
    assert got == {i: [str(i)] if i < 100 else [] for i, _ in rows}
    assert decontamination.drop_contaminated(docs, asked.where("false")).count() == len(rows)


def test_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    """Every id stands for two items, which can fall into different parts."""
    rng = np.random.default_rng(14)
    items = [(i % 12, " ".join(words(rng, 30, 5_000)), " ".join(words(rng, 6, 5_000))) for i in range(24)]
    rows = [(i, f"{items[i][1]} {items[i][2]} {items[i + 12][1]} {items[i + 12][2]}") for i in range(12)] + [(50, None), (51, ""), (0, "other")]
    asked, docs = spark.createDataFrame(items, "item_id long, question string, answer string"), spark.createDataFrame(rows, "doc_id long, text string")
    whole = decontamination.find_leaks(docs, asked).collect()
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", 8)
    found = decontamination.find_leaks(docs, asked)
    # Scores and overlaps are those of a single index.
    assert sorted(map(repr, found.collect())) == sorted(map(repr, whole))
    assert "ArrowEvalPython" not in found._jdf.queryExecution().toString()
    got = sorted((r.doc_id, [x.item_id for x in r.leaks]) for r in found.collect())
    assert got == sorted([(i, [str(i)]) for i in range(12)] + [(50, []), (51, []), (0, [])])


def test_short_answers_with_marks_are_found():
    """Made-up items whose answer has few words, one of them with marks attached."""
    rng = np.random.default_rng(11)
    question = " ".join(words(rng, 30, 5_000))
    index = decontamination.ItemIndex([("1", question + ".", "ka lo ee."), ("2", " ".join(words(rng, 30, 5_000)), "so mi")])
    found = lambda text: [(x["item_id"], x["answer_overlap"]) for x in index.leaks(text)]
    assert found(f"before {question}. ka lo ee.$$$ after") == [("1", 1.0)]
    assert found(f"({question}) -- \"ka\" lo other") == [("1", pytest.approx(2 / 3))]
    assert found(f"{question}. ee and lo then ka") == []


def test_items_in_capitals_are_found():
    """A made-up item with accents, in capitals and with accents as characters of their own."""
    rng = np.random.default_rng(12)
    question, answer = (" ".join(f"é{w}ß" for w in words(rng, n, 5_000)) for n in (30, 6))
    index = decontamination.ItemIndex([("1", question, answer)])
    for text in (f"{question} {answer}".upper(), unicodedata.normalize("NFD", f"{question}\u00a0{answer}")):
        assert [(x["question_overlap"], x["answer_overlap"]) for x in index.leaks(text)] == [(1.0, 1.0)]


def test_block_search_equals_full_scoring():
    rng = np.random.default_rng(9)
    items = [(str(i), " ".join(words(rng, 20, 120)), "") for i in range(60)]
    index = decontamination.ItemIndex(items)
    for _ in range(200):
        passage = np.unique(rng.integers(0, len(index.words), 40))
        full = (index.entry_parts[:60] * np.isin(index.entry_words[:60], passage)).sum(axis=1)
        assert {e for e, _ in index.search(passage)} == set(np.flatnonzero(full >= decontamination.MIN_SCORE - 1e-6))


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>var x='<p>no</p>'</script></head><body><div class='top menu'><a>Home</a></div>"
        "<article><h1>Head &amp; line</h1><div class=advert>Buy</div><p>First <b>bold</b>\n part<p>Second&nbsp;part<form>Name</form>"
        "<section id='comments'><p>Nice!</p></section></article><aside>More</aside><footer>&copy; me</footer>"
    )
    assert main_text(page) == "Head & line\nFirst bold part\nSecond part"
    unmarked = "<nav>Home</nav><div><h2>Title</h2><p>A sentence that is long.</p><p>Another.</p></div><div class='cookie-notice'>Accept</div>"
    assert main_text(unmarked) == "Title\nA sentence that is long.\nAnother."
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<p>cut off <b"), (4, "<p>" + "long " * 50_000)], "page_id long, html string")
    got = {r.page_id: r.text for r in main_texts(rows).collect()}
    assert got[1] == got[2] == "" and got[3].startswith("cut off") and len(got[4]) == 5 * 50_000 - 1


def test_names_of_wrappers_do_not_hide_the_text():
    text = "<p>The first part is long enough.</p><p>So is the second part.</p>"
    want = "The first part is long enough.\nSo is the second part."
    for name in ("has-sidebar", "content-with-sidebar", "sidebar-layout", "widget"):
        for inside in (f"<article>{text}</article>", f"<main>{text}</main>", text):
            page = f"<nav>Home</nav><div class='{name}'>{inside}<div class='left-sidebar'>More</div></div><footer>me</footer>"
            assert main_text(page) == want, page
    headed = f"<div class='widget'><h1>Title</h1>{text}</div><div>Some more words on the page</div>"
    assert main_text(headed).startswith(f"Title\n{want}")
    assert main_text(f"<div class='ad'>{'Buy this now. ' * 9}</div><div><h1>Title</h1>{text}</div>") == f"Title\n{want}"
    replies = f"<article>{text}</article><div id='comments'><article>{'I think so too. ' * 20}</article></div>"
    assert main_text(replies) == main_text(f"{text}<div id='comments'><p>{'I think so too. ' * 20}</p></div>") == want


def test_quotes_and_names_in_an_article():
    assert main_text("<p title=it's>Hello you.</p><p>Second, don't stop.</p><p>Third.</p>") == "Hello you.\nSecond, don't stop.\nThird."
    assert main_text("<p data-a='>' b=\">'\" c = 'x>y'>Text</p><p a=\"b>open</p>") == "Text\nopen"
    names = "share-price search-results no-comments adSpace"
    article = "".join(f"<div class='{name}'>The {name} stays here.</div>" for name in names.split())
    asides = "".join(f"<div class='{name}'>The {name} goes.</div>" for name in ("left-sidebar", "relatedPosts", "ad-3", "wide cookie_notice"))
    assert main_text(f"<article><p>First.</p>{article}{asides}</article>") == "First.\n" + "\n".join(f"The {n} stays here." for n in names.split())


@pytest.mark.parametrize("part", ["<p ", "<b></i>", "<main>x</main>", "<p a=\"x' ", "<! ", "</", "<script", "<div class=ad>x", "<b>x<div>", "<!--"])
def test_time_grows_with_the_length_of_broken_pages(part):
    """Made-up pages of half a megabyte."""
    start = time.process_time()
    main_text("<p>Text</p>" + part * (500_000 // len(part)))
    assert time.process_time() - start < 10


def test_text_goes_on_behind_asides():
    links = "<div class='related'><ul>" + "<li>Read this too</li>" * 5 + "</ul></div>"
    menu = "<div class='menu'>" + "<div>Entry</div>" * 4 + "</div>"
    first, second, third = "Here the text begins.", "It goes on for quite a while, longer than all else.", "And here it ends."
    parts = [
        f"<div>{first}</div>{links}<div>{second}</div>{links}<div>{third}</div>",
        f"<div><p>{first}</p></div>{links}<h2>{second}</h2>{links}<div><p>{third}</p></div>",
        f"{first}{links}{second}{links}{third}",
    ]
    for part in parts:
        page = f"<body><div><div>Welcome</div></div>{menu}<div id='text'>{part}</div>{menu}<div><div>Imprint</div></div></body>"
        assert main_text(page) == f"{first}\n{second}\n{third}", page


def test_languages_and_texts_without_letters(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    prototypes = language_prototypes(docs.where("doc_id % 2 = 0"))
    judged = predict_language(docs.where("doc_id % 2 = 1"), prototypes).where("length(text) > 20").toPandas()
    assert (judged["lang"] == judged["lang_pred"]).mean() > 0.98
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in predict_language(odd, prototypes).collect()} == {("und", 0.0)}
    assert predict_language(docs, {}).where("lang_pred != 'und'").count() == 0


def test_quality_score_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = queries.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    order = scored["score"].rank()
    good = scored["quality"] == 1
    area = (order[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.93 and scored["score"].between(0, 1).all()
    assert all(h == (zlib.crc32(str(d).encode()) % 3 == 1) for d, h in zip(scored["doc_id"], scored["held_out"], strict=True))


def test_quality_score_without_labels(spark):
    docs = spark.createDataFrame([(1, "text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert {r.score for r in score_quality(docs, fit_quality(docs, none)).collect()} == {0.5}


def test_host_reputation_leans_on_parents(spark):
    told = [("bad.site.com", True)] * 40 + [("bad.site.com", False)] * 2 + [("good.org", False)] * 60 + [("one.net", True)]
    outcomes = spark.createDataFrame([*told, (None, True), ("x.org", None)], "host string, bad boolean")
    hosts = spark.createDataFrame([("bad.site.com",), ("new.site.com",), ("good.org",), ("one.net",), ("",), (None,)], "host string")
    got = {r.host: r for r in host_reputation(hosts, outcomes).collect()}
    assert got["bad.site.com"].lower_bound > 0.6 > 0.3 > got["good.org"].bad_share
    assert got["new.site.com"].bad_share > got["good.org"].bad_share and got["new.site.com"].outcomes == 0
    pages = spark.createDataFrame([(1, "http://BAD.site.com/a?b"), (2, "https://a.good.org#x"), (3, "http://x.bad.site.com/ok/1"), (4, None), (5, "no scheme")], "page_id long, url string")
    judged = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes, ["org/"], ["site.com/ok/"]).collect()}
    assert judged[1] == ("bad.site.com", "/a", None, "block")
    assert judged[2][:3] == ("a.good.org", "", None)
    assert judged[3] == ("x.bad.site.com", "/ok/1", "site.com/ok/", "allow")
    assert judged[4][:3] == judged[5][:3] == ("", "", None)


OPERATORS = {
    "near duplicates": lambda d: near_dedup.drop_near_duplicates(d),
    "quality rules": lambda d: quality_rules.keep_good_text(d),
    "leaks": lambda d: decontamination.find_leaks(d, d.selectExpr("doc_id item_id", "text question", "lang answer").where("doc_id = 4")),
    "mixing": lambda d: mix_sources(d, d.selectExpr("source", "1.0 weight").distinct()),
    "shards": lambda d: shard(d, 3),
    "lines": lambda d: drop_repeated_runs(d),
    "languages": lambda d: predict_language(d, language_prototypes(d)),
    "quality": lambda d: score_quality(d, fit_quality(d, d.selectExpr("doc_id", "cast(doc_id % 2 as int) quality"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = odd_docs(spark)
    got = OPERATORS[name](docs)
    assert set(docs.columns) <= set(got.columns)
    assert len(got.columns) == len(set(got.columns))
    if name in ("shards", "lines", "languages", "quality", "leaks"):
        assert got.count() == docs.count()
    else:
        got.count()
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_every_stage_keeps_columns_with_any_name(spark, tmp_path):
    """Names that the operators might use themselves, and odd rows."""
    import corpus_pipeline

    names = "_id _text _kept _runs _leaks copy size row id text_ digest kept runs leaks found key copies part lang_ n_words _digest _found DIGEST2".split()
    docs = odd_docs(spark).select("doc_id", "text", "lang", "source", *[F.concat(F.lit(n), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).alias(n) for n in names])
    spark.createDataFrame([(1, "What is it? A thing."), (None, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for table in (docs, docs.where("false")):
        for name, stage in corpus_pipeline.STAGES:
            got = stage(spark, table, str(tmp_path))
            last = name == corpus_pipeline.STAGES[-1][0]
            assert got.columns == docs.columns if not last else set(docs.columns) <= set(got.columns), name
            for r in got.collect():
                assert all(r[n] == n + str("" if r.doc_id is None else r.doc_id) for n in names if not (last and n == "size")), name
    before = set(os.listdir(urlparse(shared_dir(spark)).path))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns[:4] == docs.columns[:4] and result.count() > 0
    # Of the tables made on the way, only the last stage's input is left.
    left = {x for x in set(os.listdir(urlparse(shared_dir(spark)).path)) - before if not x.startswith("rdd-")}
    assert len(left) == 1 and left.pop().startswith("source-mixing")
    lines = drop_repeated_runs(docs)
    assert lines.columns[: len(docs.columns)] == docs.columns and lines.count() == docs.count()
