"""Line dedup, near duplicates, decontamination and URL verdicts on small hand-made rows."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from marktspur.llm import decontamination, near_duplicates, site_lines, url_templates
from marktspur.llm.components import connected_components

DOCS = "doc_id long, text string, source string, kept string, site_key string"


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def test_boilerplate_lines_go_and_rows_stay(spark):
    rows = [(i, f"own line {i}\n  Menu \n\nmore {i}", "a", "x", "y") for i in range(20)]
    rows += [(90, "Menu", "b", None, None), (91, None, "a", None, None), (92, "", None, None, None),
             (93, "Menu", "a", None, None), (93, "Menu", "a", None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = site_lines.drop_boilerplate_lines(docs, ratio=0.5, dropped="cut")
    assert got.columns == [*docs.columns, "cut"]
    by_id = {r.doc_id: (r.text, r.cut) for r in got.collect()}
    assert got.count() == len(rows)
    assert by_id[3] == ("own line 3\n\nmore 3", 1)
    assert by_id[90] == ("Menu", 0)  # another site, where it is no boilerplate
    assert by_id[91] == (None, None) and by_id[92] == ("", 0) and by_id[93] == ("", 1)
    assert site_lines.drop_boilerplate_lines(docs.limit(0)).count() == 0


def test_small_sites_lose_what_all_their_pages_have(spark):
    rows = [(i, f"Menu\nown {i}" + "\nshared" * (i < 3), "small", "", "") for i in range(4)]
    rows += [(10 + i, f"text\nversion {i}", "two", "", "") for i in range(2)]
    got = {r.doc_id: r.text for r in site_lines.drop_boilerplate_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {0: "own 0\nshared", 1: "own 1\nshared", 2: "own 2\nshared", 3: "own 3", 10: "text\nversion 0", 11: "text\nversion 1"}


def test_copies_of_one_page_are_not_boilerplate(spark):
    docs = spark.createDataFrame([(i, "same\ntext", "a", "", "") for i in range(50)], DOCS)
    assert {r.text for r in site_lines.drop_boilerplate_lines(docs).collect()} == {"same\ntext"}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(300, 340)]
    rng = random.Random(2)
    links = chain + star + [(5, 5)]
    rng.shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {found[i] for i in range(100, 161)} == {100}
    assert {found[i] for i in [7, *range(300, 340)]} == {7}


def brute_force_classes(texts):
    owner, element, _ = near_duplicates.shingles(pa.array([t or "" for t in texts]))
    sets = [set(element[owner == i].tolist()) for i in range(len(texts))]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if (texts[i] or "") == (texts[j] or "") or both and both >= 0.8 * len(sets[i] | sets[j]):
            parent[root(j)] = root(i)
    return {frozenset(j for j in range(len(texts)) if root(j) == root(i)) for i in range(len(texts))}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "one", "one", "One.", "two words"]
    for size in (2, 3, 30):  # groups whose members differ from their common source in a few words
        source = words(rng, 150)
        for _ in range(size):
            copy = source.copy()
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(150)] = "changed"
            texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 60)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {}
    for row in near_duplicates.near_duplicate_classes(docs).collect():
        classes.setdefault(row.class_id, set()).add(row.doc_id)
    assert set(map(frozenset, classes.values())) == brute_force_classes(texts)
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_copies_that_repeat_a_block_are_near_duplicates(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(15):
        source = words(rng, 150)
        texts += [" ".join(source), " ".join(source + source[-30:] * 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {}
    for row in near_duplicates.near_duplicate_classes(docs).collect():
        classes.setdefault(row.class_id, set()).add(row.doc_id)
    assert set(map(frozenset, classes.values())) == brute_force_classes(texts) == {frozenset((i, i + 1)) for i in range(0, 30, 2)}


@pytest.mark.parametrize("block", [8, 500])
def test_large_groups_match_brute_force_however_they_are_dealt(spark, monkeypatch, block):
    rng = random.Random(block)
    base, texts = words(rng, 120), []
    for _ in range(250):  # copies of one text: some near each other, some only near the original
        copy = list(base)
        for at in rng.sample(range(120), rng.choice([0, 1, 2, 3, 4])):
            copy[at] = rng.choice("xyz") * 3
        texts.append(" ".join(copy))
    chain = words(rng, 120)
    for i in range(0, 120, 2):  # each is near the next few only
        chain[i] = f"changed{i}"
        texts.append(" ".join(chain))
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for row in near_duplicates.near_duplicate_classes(docs).collect():
        found.setdefault(row.class_id, set()).add(row.doc_id)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, brute_force_classes(texts)))


def test_shared_shingles_are_counted_over_all_columns(monkeypatch):
    monkeypatch.setattr(near_duplicates, "COLUMNS", 7)
    rng = np.random.default_rng(3)
    sets = [set(rng.choice(60, n, replace=False).tolist()) for n in rng.integers(0, 40, 30)]
    member = np.repeat(np.arange(30), [len(s) for s in sets])
    got = near_duplicates.shared_counts(member, np.array([x for s in sets for x in s]), 30)
    off = ~np.eye(30, dtype=bool)
    assert (got == [[len(a & b) for b in sets] for a in sets])[off].all()


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(1)
    shared, left, right = (words(rng, n) for n in (4000, 500, 500))
    owner, element, times = near_duplicates.shingles(pa.array([" ".join(shared + left), " ".join(shared + right)]))
    a, b = near_duplicates.signatures(owner, element, times, 2)
    assert abs((a == b).mean() - 0.8) < 0.15


@pytest.mark.parametrize("every", [0, 3, 4, 5])
def test_substituted_benchmark_passages_are_found(spark, every):
    rng = random.Random(every)
    item = words(rng, 40)
    leaked = ["other" if every and i % every == 1 else w for i, w in enumerate(item)]
    rows = [(1, " ".join(words(rng, 30) + leaked + words(rng, 30))), (2, " ".join(words(rng, 100))), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item).upper()), (8, None), (None, "x")], "item_id long, text string")
    least = 0.6 if every in (3, 4) else 0.75
    found = decontamination.benchmark_overlaps(docs, benchmark, least_agreement=least)
    assert [r.item_id for r in found.collect()] == [9]


def test_some_mask_avoids_every_allowed_choice_of_changed_words():
    for size in range(1, 14):
        masks = decontamination.MASKS if size >= decontamination.SHORTEST else decontamination.short_masks(size, 0.8)
        looks = [{start + i for i, bit in enumerate(mask) if bit == "1"} for mask in masks for start in range(size - len(mask) + 1)]
        for changed in itertools.combinations(range(size), size // 5):
            assert any(look.isdisjoint(changed) for look in looks), (size, changed)


def test_short_and_unspaced_benchmark_items_are_found(spark):
    docs = spark.createDataFrame([(1, "They asked: who wrote Faust? Nobody knew."), (2, "他说今天的天气非常好我们去公园散步吧然后回家"),
                                  (3, "now name the largest moon of Saturn"), (4, "who read Faust, and wrote?")], "doc_id long, text string")
    items = [(1, "Who wrote Faust?"), (2, "今天的天气非常好我们去公园散步吧"), (3, "Name the largest planet of Saturn")]
    found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_only_contaminated_rows_are_dropped(spark):
    rng = random.Random(8)
    item = " ".join(words(rng, 25))
    rows = [(1, f"see {item} there", "a"), (2, "clean text", "b"), (2, "clean text", "b"), (3, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontamination.drop_contaminated(docs, benchmark)
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == [2, 2, 3]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 4


def test_url_rules_and_templates(spark):
    pages = [(1, "http://Shop.Example.com/en/1?q"), (2, "https://www.example.com/en/"), (3, None), (4, "no address"),
             (5, "http://a.net/fr"), (6, "http://a.net/fr/x#top"), (7, "http://net"), (8, "http://ÀB.org?x")]
    pages += [(100 + i, f"http://h.org/spam/{i}") for i in range(60)] + [(200 + i, f"http://h.org/news/{i}") for i in range(60)]
    labels = [(url, int("spam" in url)) for _, url in pages if url and "h.org" in url][::2]
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/fr/", "block")]
    got = url_templates.judge_urls(spark.createDataFrame(pages, "page_id long, url string"),
                                   spark.createDataFrame(labels, "url string, bad int"), rules)
    by_id = {r.page_id: r for r in got.collect()}
    assert len(by_id) == len(pages)
    assert [(by_id[i].rule, by_id[i].verdict) for i in range(1, 9)] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), (None, "allow"), (None, "allow"),
        (None, "allow"), ("net/fr/", "block"), (None, "allow"), (None, "allow")]
    assert (by_id[1].host, by_id[1].path, by_id[3].host, by_id[4].path, by_id[8].host) == ("shop.example.com", "/en/1", "", "", "Àb.org")
    assert {by_id[100 + i].verdict for i in range(60)} == {"block"} and {by_id[200 + i].verdict for i in range(60)} == {"allow"}
    assert by_id[101].template == "/spam/*"


def test_branches_that_differ_deep_down_are_told_apart(spark):
    pages = [(i, f"http://h.org/a/b/c/d/e/{'spam' if i % 3 == 0 else 'news'}/{i}") for i in range(180)]
    labels = [(url, int("spam" in url)) for _, url in pages[::2]]
    got = url_templates.judge_urls(spark.createDataFrame(pages, "page_id long, url string"),
                                   spark.createDataFrame(labels, "url string, bad int"), [])
    assert {r.page_id for r in got.filter("verdict = 'block'").collect()} == set(range(0, 180, 3))
