"""URL rules, archives, embeddings and quoted messages of small made-up tables."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from adlytics.llm import collisions, neighbours, quotations, urls, warc
from adlytics.llm.components import connected_components


def test_url_rules_match_brute_force(spark):
    rng = random.Random(1)
    names = [f"s{i}.{t}" for i in range(300) for t in ("com", "net")]
    rules = {f"{n}/{rng.choice(['', 'en/', 'e'])}": rng.choice(["block", "allow"]) for n in rng.sample(names, 120)} | {"net/": "block"}
    links = [None, "", "x", "http://", "http://a.net", "HTTP://S1.Net/en/x?y", "a://b\nc.net/\n", "http://x.net:80/", "http://net/"] + [
        f"http://{rng.choice(['', 'www.', 'a.b.'])}{n}/{rng.choice(['en/', 'de/x', '', 'e'])}" for n in names]

    def judged(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fit = [r for r in rules if (host == (h := r.split("/")[0]) or host.endswith("." + h)) and path.startswith(r[len(h):])]
        best = max(fit, key=len, default=None)
        return host, path, best, rules.get(best, "allow")

    listed = lambda v: spark.createDataFrame([(k,) for k, x in rules.items() if x == v] + [(None,)], "key string")
    pages = spark.createDataFrame([(u, "mine") for u in links], "url string, host string")
    found = urls.judge_urls(pages, listed("block"), listed("allow")).collect()
    assert len(found) == len(links) and {r.row.host for r in found} == {"mine"}
    assert all((r.host, r.path, r.rule, r.verdict) == judged(r.row.url) for r in found)
    assert urls.judge_urls(pages.limit(0), listed("block"), listed("allow")).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, listed("none"), listed("none")).collect()} == {"allow"}


def test_very_long_hosts_offer_only_what_rules_can_fit(spark):
    rules = spark.createDataFrame([("a.net/",)], "key string")
    pages = spark.createDataFrame([("http://" + "x." * 30_000 + "a.net/",), ("http://" + "x." * 30_000 + "b.net/",)], "url string")
    found = urls.judge_urls(pages, rules, rules.limit(0)).collect()
    assert sorted((r.rule or "", r.verdict) for r in found) == [("", "allow"), ("a.net/", "block")]


def test_large_lists_share_several_filters(spark, monkeypatch):
    monkeypatch.setattr(urls, "MAX_BITS", 600)
    keys = spark.range(2000).coalesce(1).select(F.col("id").cast("string").alias("key"))
    cascade = urls.FilterCascade(keys.where("key % 5 = 0"), keys)
    assert len(cascade.levels[0].parts) > 1
    assert keys.where(cascade.holds(F.col("key")) != (F.col("key") % 5 == 0)).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    cascade = urls.FilterCascade(keys.where("key % 7 = 0"), keys)
    assert len(cascade.levels) > 2
    assert keys.where(cascade.holds(F.col("key")) != (F.col("key") % 7 == 0)).count() == 0


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    html = ["a" * 1000, "a" * 1000, "b" * 999, "b" * 999, None, "", "é\r\n\r\n" * 500, "a" * 1000, "c" * 200_000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://h/{i} é", h, "x") for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload string")
    index = warc.write_bundles(warc.page_records(pages), warc.archive_folder(spark))
    found = {int(r.record_id): r for r in warc.read_bundles(index).collect()}
    for i, h in enumerate(html):
        data, same = (h or "").encode(), 7 if i in (0, 1) else None
        assert (found[i].record_type, found[i].refers_to) == (("revisit", "7") if same else ("response", None))
        assert found[i].payload_bytes == len(data) and found[i].payload_digest == hashlib.sha1(data).hexdigest()
        assert found[i].payload == (None if same else data)
    one = warc.read_records(index.where("record_id = '6'")).collect()
    assert [r.payload for r in one] == [html[6].encode()]
    empty = warc.write_bundles(warc.page_records(pages.limit(0)), warc.archive_folder(spark))
    assert warc.read_bundles(empty).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, data string")


def odd_vectors(n=400, size=16):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, size)).astype(np.float32)
    x[50:80] = x[0]  # copies
    x[80:120] = x[1] + rng.normal(size=(40, size)).astype(np.float32) * 0.05
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [None, [], [0.0] * size, [float("nan")] * size, [float("inf")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [1.0]]
    return x.astype(float), rows + [(n + k, v) for k, v in enumerate(bad)]


def test_neighbours_reach_the_recall(spark):
    x, rows = odd_vectors()
    found = neighbours.nearest_neighbours(vectors(spark, rows), F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, len(x), 20):
        score = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort([np.arange(len(x)), -score]) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11))
        assert all(abs(r.score - score[r.vec_id]) < 1e-12 for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 10 * len(range(0, len(x), 20))
    assert neighbours.nearest_neighbours(vectors(spark, rows).limit(0), F.lit(True)).count() == 0


def test_vectors_of_every_length_take_part(spark):
    rows = [(i, [1.0, 2.0, 3.0, float(i % 2)]) for i in range(6)] + [(i, [3.0, float(i)]) for i in (10, 11, 12)] + [(20, [1.0])]
    found = neighbours.nearest_neighbours(vectors(spark, rows), F.lit(True), k=2).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found if r.query_id > 9} == {
        (10, 1, 12), (10, 2, 11), (11, 1, 12), (11, 2, 10), (12, 1, 11), (12, 2, 10)}
    linked = {r.vec_id: (r.n_links, r.component_id) for r in collisions.near_duplicate_vectors(vectors(spark, rows)).collect()}
    assert linked == {**{i: (5, 0) for i in range(6)}, **{i: (2, 10) for i in (10, 11, 12)}, 20: (0, 20)}


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.array(np.meshgrid(*[range(8)] * 3, indexing="ij")).reshape(3, -1).T
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_linked_vectors_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(collisions, "BLOCK", 100)
    x, rows = odd_vectors()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    component = np.arange(len(x))
    for _ in range(10):
        component = np.where(linked, component, len(x)).min(axis=1)
    found = {r.vec_id: r for r in collisions.near_duplicate_vectors(vectors(spark, rows)).collect()}
    assert len(found) == len(rows)
    for i in range(len(rows)):
        want = (linked[i].sum() - 1, component[i]) if i < len(x) else (0, i)
        assert (found[i].n_links, found[i].component_id) == want and found[i].kept == (want[1] == i)
    assert collisions.near_duplicate_vectors(vectors(spark, rows).limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    links = spark.createDataFrame([*zip(order, order[1:]), (5, 5), (900, 901)], "a long, b long")
    found = dict(connected_components(links).collect())
    assert found == {**{i: 0 for i in range(300)}, 900: 900, 901: 900}


def test_quotes_become_conversations(spark):
    # Messages made up for the test.
    rows = [(1, 10, "user", "How do I start?\n\nThanks!"), (2, 20, "helper", "> How do I  start?\nPress the button."),
            (3, 30, "user", "> > How do I start?\n> Press the\n> button.\n\nWhich one?"), (4, 200, None, "> Which one?\r\nThe red one."),
            (5, 210, "user", "Unrelated > text"), (6, 220, "user", "> never written"), (7, 5, "user", None), (8, None, "user", "> Which one?\nlost"),
            (1, 10, "user", "How do I start?\n\nThanks!"), (None, 1, "user", "nobody"), (9, 230, "user", ">> Press the button.\nme too")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "message_id long, sent long, role string, text string, level string")
    found = {r.message_id: r for r in quotations.conversations(table, period=50).collect()}
    assert {i: r.parent_id for i, r in found.items()} == {1: None, 2: 1, 3: 2, 4: 3, 5: None, 6: None, 7: None, 8: None, 9: 2}
    assert [(found[i].conversation_id, found[i].position, found[i].depth) for i in (1, 2, 3, 4, 9)] == [
        (1, 0, 0), (1, 1, 1), (1, 2, 2), (1, 3, 3), (1, 4, 2)]
    assert found[3].text == "Which one?" and found[4].text == "The red one." and found[7].text == ""
    assert found[4].formatted == "<|im_start|>user\nThe red one.<|im_end|>\n"
    assert quotations.conversations(table.limit(0)).count() == 0
