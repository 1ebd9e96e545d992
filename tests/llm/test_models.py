"""Toxicity, quality, URL filter and benchmark leaks: held-out rows, rules and brute-force search."""

from __future__ import annotations

import random

import numpy as np

from helpers import WORDS, documents, prose
from streamrelay.llm import decontamination, quality_model, toxicity, url_filter, url_labels
from streamrelay.llm.decontamination import ItemIndex


def best_segments(scores: list[float]) -> list[tuple[int, int]]:
    """Maximal-scoring segments by their definition: the best one, then the same to its left and right."""
    totals = {(a, b): sum(scores[a:b + 1]) for a in range(len(scores)) for b in range(a, len(scores))}
    if not totals or max(totals.values()) <= 0:
        return []
    top = max(totals.values())
    a, b = min((s for s, t in totals.items() if abs(t - top) < 1e-9), key=lambda s: s[1] - s[0])
    return best_segments(scores[:a]) + [(a, b)] + [(x + b + 1, y + b + 1) for x, y in best_segments(scores[b + 1:])]


def test_passages_are_the_maximal_segments():
    rng = random.Random(6)
    for _ in range(200):
        hits = [(i, rng.uniform(0.2, 3)) for i in range(25) if rng.random() < 0.3]
        scores = [-1.0] * 25
        for i, s in hits:
            scores[i] = s
        assert [p[:2] for p in toxicity.passages(hits, 1.0)] == best_segments(scores)


def test_toxicity_on_held_out_rows(spark):
    """The insults are made up for the test."""
    rng = random.Random(9)
    texts, toxic = [None, "", "zorgface"], [0, 0, 1]
    for i in range(600):
        words = prose(rng, rng.randrange(20, 200)).split()
        bad = i % 5 == 0
        for _ in range(4 * bad):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgface", "blunkhead", "grimblewitted" + rng.choice(WORDS)]))
        texts.append(" ".join(words))
        toxic.append(int(bad))
    labels = spark.createDataFrame([(i, t if i % 7 else None) for i, t in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    docs = documents(spark, texts)
    model = toxicity.fit(docs, labels)
    got = {r["doc_id"]: r for r in toxicity.score(docs, model).collect()}
    assert len(got) == len(texts) and all(0 <= r["score"] <= 1 for r in got.values())
    held = [i for i in range(3, len(texts)) if i % 3 == 0]
    assert sum((got[i]["score"] >= 0.5) == toxic[i] for i in held) / len(held) > 0.97
    assert got[0]["score"] == got[1]["score"] < 0.5 and got[0]["passages"] == []
    none = toxicity.fit(docs, labels.limit(0))
    assert {r["score"] for r in toxicity.score(docs, none).collect()} == {0.5}


def test_copies_of_labelled_documents(spark):
    """The insults are made up for the test."""
    rng = random.Random(10)
    texts = [prose(rng, 60) + rng.choice([" glorp", " glorpish"]) * (i % 10 == 0) for i in range(400)]
    copied = prose(rng, 80)
    for _ in range(200):  # one toxic text with an edit in each copy tells nothing about its words
        words = copied.split()
        words[rng.randrange(80)] = rng.choice(WORDS)
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    kept = {r["doc_id"] for r in toxicity.without_copies(docs).collect()}
    assert set(range(400)) <= kept and len(kept) < 430
    labels = spark.createDataFrame([(i, int(i % 10 == 0 or i >= 400)) for i in range(600)], "doc_id long, toxic int")
    assert set(toxicity.fit(docs, labels).weights) <= {"glorp", "glo*", "glor*", "glorp*", "glorpi*", "glorpis*", "glorpish"}


def test_url_rules_and_model(spark):
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/"), url_filter.Rule("block", "example.com", "/de/")]
    urls = {
        "https://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://a.example.net/enx": ("a.example.net", "/enx", "net/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://example.com/de/#a://b": ("example.com", "/de/", "example.com/de/", "block"),
        "http://a.net": ("a.net", "", None, None),
        "http://a.net?q=/": ("a.net", "", None, None),
        "//nothing": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None),
        "http://www.cheap-casino.example.org/fr/9": ("www.cheap-casino.example.org", "/fr/9", None, "block"),
        "http://blog.weather.example.org/fr/9": ("blog.weather.example.org", "/fr/9", None, "allow"),
        "http://h\n/p\nq?": ("h\n", "/p\nq", None, None),
    }
    labelled = spark.createDataFrame([*url_labels.rows(), (None, 1), ("http://x.example.com/", None)], "url string, blocked int")
    model = url_filter.train(labelled)
    pages = spark.createDataFrame([(i, u, "h", 0.0) for i, u in enumerate(urls)], "page_id long, url string, host string, prediction double")
    got = {r["page_id"]: r for r in url_filter.judge(pages, rules, model).collect()}
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule)
        assert got[i]["verdict"] in ("allow", "block") and verdict in (None, got[i]["verdict"])


def test_search_finds_all_items_above_the_threshold():
    rng = random.Random(11)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(1, 9)))) for i in range(300)]
    index = ItemIndex(items)
    for threshold in (0.3, 0.7, 0.95):
        for _ in range(60):
            terms = [index.terms[w] for w in set(rng.choices(WORDS, k=rng.randrange(1, 8))) if w in index.terms]
            scores: dict[int, float] = {}
            for t in terms:
                for item, impact in zip(*index.postings[t]):
                    scores[item] = scores.get(item, 0) + impact
            found = index.search(terms, threshold)
            assert {i for i, _ in found} == {i for i, s in scores.items() if s >= threshold}
            assert not found or index.possible(np.array(terms), threshold)


def test_leaks(spark):
    rng = random.Random(12)
    items = [(i, prose(rng, rng.randrange(8, 60)) + ". " + prose(rng, rng.choice([1, 3, 9]))) for i in range(30)]
    texts: list[str | None] = [None, ""]
    expected = set()
    for i, item in items:
        texts.append(prose(rng, rng.randrange(300)) + "\n" + item.upper() + " " + prose(rng, rng.randrange(200)))
        expected.add((len(texts) - 1, i))
        texts.append(prose(rng, 50) + " " + item.split(". ")[0] + " " + prose(rng, 50))  # the answer is missing
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "?!")], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_leaks_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rng = random.Random(13)
    items = [(i, prose(rng, rng.randrange(8, 60)) + ". " + prose(rng, rng.choice([1, 3, 9]))) for i in range(40)]
    texts = [prose(rng, rng.randrange(300)) + " " + item + " " + prose(rng, rng.randrange(200)) for _, item in items]
    benchmark = spark.createDataFrame([*items, (90, "?!")], "item_id long, text string")
    # Without some of its words an item scores less than 1, by how rare they are among all items.
    texts += [" ".join(w for n, w in enumerate(item.split()) if n != 2) for _, item in items]
    found = []
    for most in (1000, 7):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", most)
        rows = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
        found.append({(r["doc_id"], r["item_id"], round(r["score"], 9), r["first_word"], r["last_word"]) for r in rows})
    assert found[0] == found[1] and any(score < 0.999 for _, _, score, _, _ in found[0])


def test_quality_on_held_out_rows(spark):
    rng = random.Random(14)
    texts: list[str | None] = [None, "", " \n"]
    quality: list[int | None] = [0, 0, None]
    for i in range(900):
        text = prose(rng, rng.randrange(20, 200)) + "."
        junk = [text.upper(), text.replace(" ", " | "), text.replace(" ", "### "), (text.split()[0] + " ") * 80]
        texts.append(rng.choice(junk) if i % 4 == 0 else text)
        quality.append(int(i % 4 > 0))
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(quality) if i % 3], "doc_id long, quality int")
    docs = documents(spark, texts)
    model = quality_model.fit(docs, labels)
    got = {r["doc_id"]: r["score"] for r in quality_model.score(docs, model).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    held = [i for i in range(3, len(texts)) if i % 3 == 0]
    assert sum((got[i] >= 0.5) == quality[i] for i in held) / len(held) > 0.97
    assert got[0] == got[1]
    for none in (quality_model.fit(docs, labels.limit(0)), quality_model.fit(docs.limit(0), labels)):
        assert {r["score"] for r in quality_model.score(docs, none).collect()} == {0.5}
    assert quality_model.score(docs.limit(0), model).count() == 0


def test_isotonic_curve():
    rng = np.random.default_rng(15)
    values, labels = rng.permutation(40) / 40, rng.integers(0, 2, 40).astype(float)
    at, curve = quality_model.isotonic(values, labels)
    assert (np.diff(curve) > 0).all() and (np.diff(at) > 0).all()
    # The least-squares rising fit at each place is the largest over starts of the least mean over ends.
    ordered = labels[np.argsort(values)]
    fit = [max(min(ordered[a:b].mean() for b in range(i + 1, 41)) for a in range(i + 1)) for i in range(40)]
    assert np.allclose(np.unique(np.round(fit, 12)), np.round(curve, 12))
