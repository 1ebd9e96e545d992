"""Repeated bytes, repeated passages and near-duplicate groups against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from helpers import documents, prose
from streamrelay.llm import byte_dedup, components, simhash, substring_dedup


def passages(rng: random.Random) -> list[str | None]:
    """Texts that share passages at odd places, with copies, edits and periodic runs."""
    shared = [prose(rng, n) for n in (14, 30, 60, 13)]
    texts: list[str | None] = [None, "", " \n ", "one", "yew " * 70, "yew " * 40]
    for _ in range(40):
        parts = [prose(rng, rng.randrange(25))]
        for part in rng.sample(shared, rng.randrange(3)):
            cut = part.split()[rng.randrange(3):]
            if rng.random() < 0.3:
                cut[len(cut) // 2] = "edited"
            parts += [" ".join(cut), prose(rng, rng.randrange(12))]
        texts.append(rng.choice(["\n", " ", "  "]).join(parts))
    return texts + texts[8:12] + ["é" + texts[9], texts[10][3:]]


def cut_bytes(texts: list[str | None], size: int) -> list[tuple[bytes, int]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(d, gone) if not g), spans))
    return out


def cut_words(rows: list[tuple[int, str | None]], size: int) -> dict[int, list[str]]:
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict = {}
    for i, words in split:
        for at in range(len(words) - size + 1):
            key = tuple(words[at:at + size])
            first[key] = min(first.get(key, i), i)
    kept = {}
    for i, words in split:
        gone = set()
        for at in range(len(words) - size + 1):
            if first[tuple(words[at:at + size])] < i:
                gone.update(range(at, at + size))
        kept[i] = [w.decode() for at, w in enumerate(words) if at not in gone]
    return kept


@pytest.mark.parametrize("size", [200, 37])
def test_repeated_bytes(spark, size):
    texts = passages(random.Random(size))
    expected = cut_bytes(texts, size)
    got = {r["doc_id"]: r for r in byte_dedup.remove_repeated_bytes(documents(spark, texts), size).collect()}
    assert len(got) == len(texts)
    for i, (kept, spans) in enumerate(expected):
        assert (bytes(got[i]["kept"]), got[i]["n_spans"]) == (kept, spans), i
        assert got[i]["n_bytes"] - got[i]["n_removed"] == len(kept)


@pytest.mark.parametrize("size", [13, 5])
def test_repeated_passages(spark, size):
    rng = random.Random(size)
    texts = passages(rng)
    ids = rng.sample(range(1000), len(texts))
    expected = cut_words(list(zip(ids, texts)), size)
    got = {r["doc_id"]: r for r in substring_dedup.remove_repeated_passages(documents(spark, texts, ids), size).collect()}
    assert {i: r["text"].split() for i, r in got.items()} == expected
    assert all(r["n_words"] - r["n_removed"] == len(expected[i]) for i, r in got.items())
    for i, text in zip(ids, texts):
        if not got[i]["n_removed"]:
            assert got[i]["text"] == (text or "")


def test_long_texts_are_cut_in_segments(spark, monkeypatch):
    rng = random.Random(3)
    texts = [prose(rng, 700)]
    texts += ["start " + texts[0][40:], prose(rng, 90) + texts[0][1000:3000]]
    for module in ("streamrelay.llm.repeats.SEGMENT", "streamrelay.llm.sequences.STEP"):
        monkeypatch.setattr(module, 512)
    from streamrelay.llm import repeats, sequences
    import numpy as np

    words = np.frombuffer(texts[1].encode(), np.uint8)
    assert len(sequences.word_values(words)) == len(texts[1].split())
    windows = repeats.Windows(13, 4, sequences.word_values, sequences.word_spans)
    found = repeats.runs([t.encode() for t in texts], windows)
    counts = Counter()
    for text, count in zip(found["text"], found["count"]):
        counts[int(text)] += int(count)
    assert counts == {i: len(t.split()) - 12 for i, t in enumerate(texts)}


def test_null_ids_and_empty_tables(spark):
    text = prose(random.Random(1), 40)
    rows = substring_dedup.remove_repeated_passages(documents(spark, [text, text], [5, None])).collect()
    assert {r["doc_id"]: r["n_removed"] for r in rows} == {5: 0, None: 40}
    none = documents(spark, ["x"]).limit(0)
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert byte_dedup.remove_repeated_bytes(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    rng = random.Random(7)
    shared, own = prose(rng, 30), [prose(rng, 40) for _ in range(4)]
    texts = [shared + " " + own[0], own[1] + " " + shared, own[2], own[3], own[3]]
    ids = [1, 7, 7, None, None]
    rows = substring_dedup.remove_repeated_passages(documents(spark, texts, ids)).collect()
    assert sorted((r["doc_id"] or 99, r["text"].strip()) for r in rows) == sorted([(1, texts[0]), (7, own[1]), (7, own[2]), (99, own[3]), (99, "")])
    expected = Counter((i, kept) for i, (kept, _) in zip(ids, cut_bytes(texts, 60)))
    assert Counter((r["doc_id"], bytes(r["kept"])) for r in byte_dedup.remove_repeated_bytes(documents(spark, texts, ids), 60).collect()) == expected


def groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest id reachable over links, by trying all pairs."""
    of = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and of[a] > of[b]:
                    of[a], changed = of[b], True
    return of


def test_near_duplicate_groups(spark):
    rng = random.Random(5)
    texts: list[str | None] = [None, "", "OAK Fir", "oak\tfir", "one two three"]
    for _ in range(25):
        words = prose(rng, rng.choice([6, 60, 200])).split()
        for _ in range(rng.randrange(1, 5)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "edited"
    prints = {i: simhash.fingerprint((t or "").encode(), 4) & (2**64 - 1) for i, t in enumerate(texts)}
    expected = groups(prints, 4)
    assert 10 < len(set(expected.values())) < len(set(prints.values()))
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert got == expected


def test_links_at_every_distance(spark):
    rng = random.Random(8)
    prints = {}
    for i in range(0, 120, 2):
        value = rng.getrandbits(64)
        prints[i] = value
        prints[i + 1] = value ^ sum(1 << b for b in rng.sample(range(64), 1 + i // 2 % 6))
    signed = {i: v - 2**64 if v >= 2**63 else v for i, v in prints.items()}
    found = simhash.links(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")).collect()
    linked = {frozenset((r["fingerprint"], r["hub"])) for r in found}
    near = {frozenset((signed[i], signed[i + 1])) for i in range(0, 120, 2) if (prints[i] ^ prints[i + 1]).bit_count() <= 4}
    assert linked == near


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(40, 90)] + [(3, 7), (7, 3), (9, 9), (100, 2), (100, 5)]
    random.Random(1).shuffle(chain)
    got = {r["node"]: r["smallest"] for r in components.smallest_reachable(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 40 for i in range(41, 91)} | {7: 3, 100: 2, 5: 2}
