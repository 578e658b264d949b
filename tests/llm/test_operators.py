"""The training-data operators against brute force on small made-up rows, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablebridge import workspace
from tablebridge.llm import (embedding_links, exact_dedup, mixing, near_duplicates, packing, page_text, repeated_text, token_shards,
                             toxicity, url_filter)
from tablebridge.llm.golomb import decode_sorted, encode_sorted
from tablebridge.llm.suffix_array import suffix_array

# Further columns with names that the operators use inside.
DOCS = "doc_id long, text string, source string, key string, size string, block string"


def words(rnd, n):
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    base, passage = words(rnd, 150), words(rnd, 120)
    texts = [None, "", " \n", "one two", base, base, base.replace(" ", "\n "), base + " tail", "x" * 3000, passage,
             words(rnd, 60) + " " + passage + " " + words(rnd, 60), passage[:900] + " " + words(rnd, 40), words(rnd, 5000)]
    texts += [" ".join(words(rnd, 1) if rnd.random() < 0.01 else w for w in base.split()) for _ in range(12)]
    texts += [words(rnd, rnd.randrange(1, 80)) for _ in range(30)]
    return [(i, t, rnd.choice(["a", "a", "a", "b", None]), "k", "s", "b") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_suffix_array_sorts_suffixes():
    rnd = random.Random(1)
    for _ in range(300):
        a = [rnd.randrange(rnd.choice([1, 2, 3, 9])) for _ in range(rnd.randrange(30))]
        assert suffix_array(np.array(a, int)).tolist() == sorted(range(len(a)), key=lambda i: a[i:])


def test_golomb_round_trip():
    rng = np.random.default_rng(2)
    for n in (0, 1, 2, 1000):
        v = np.sort(rng.integers(0, 2 ** 64, n, dtype=np.uint64))
        assert (decode_sorted(encode_sorted(v)) == v).all()


def test_repeated_text(docs, rows, empty):
    data = {r[0]: (r[1] or "").encode() for r in rows}
    starts = Counter(d[i:i + 400] for d in data.values() for i in range(len(d) - 399))
    for r in repeated_text.remove_repeats(docs).collect():
        d, gone = data[r.doc_id], set()
        for i in range(len(d) - 399):
            if starts[d[i:i + 400]] > 1:
                gone.update(range(i, i + 400))
        kept = bytes(b for i, b in enumerate(d) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(d), len(gone), spans, kept)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert repeated_text.remove_repeats(empty).isEmpty()


def test_token_shards_round_trip(spark, docs, rows, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = workspace.new_dir(spark, "shards")
    token_shards.write_shards(docs, file, path, end_id=2)
    plain = Tokenizer.from_file(file)
    start = 0
    for r, (_, text, *_) in zip(token_shards.read_documents(spark, path).orderBy("doc_id").collect(), rows, strict=True):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    got = token_shards.fetch(spark, path, [3, 999])
    assert list(got) == [3] and got[3].tolist() == plain.encode("one two").ids + [2]


def test_url_rules_and_learned_verdicts(spark):
    urls = [None, "no address", "HTTP://A.Net/x", "https://b.example.net/en/1?q", "http://example.com/de/", "http://x.org/fr/#a", "http://x.org"]
    urls += [f"http://ads{i}.example.com/de/{i}?a=1&b=2&c=3" for i in range(40)] + [f"https://site{i}.org/fr/page" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, trees=3).collect()}
    assert [got[i].rule for i in range(7)] == [None, None, "net/", "example.net/en/", "example.com/de/", "org/fr/", None]
    assert (got[2].host, got[2].path, got[0].host, got[6].path) == ("a.net", "/x", "", "")
    assert {r.verdict for r in got.values()} == {"allow", "block"}
    assert url_filter.filter_urls(pages.limit(0)).isEmpty()


def test_exact_copies(docs, rows, empty):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.find_copies(docs).collect()}
    assert got == want and exact_dedup.find_copies(empty).isEmpty()


def test_page_text(spark):
    # "Follow us" is in the same place on every page, so it is template.
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='cookie notice'>ok?</div><article><h1>Head {0}</h1>"
            "<p>Some&nbsp;text &amp; more {0}<br><p>Follow us<p><b>second {0}<script>x()</script></article><div id='comments'><p>nice</p></div></body>")
    rows = [(i, "http://h/1", page.format(i)) for i in range(30)] + [(30, None, None), (31, "x", ""), (32, "u", "<b>" * 3000 + "deep")]
    got = {r.page_id: r for r in page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 33 and all(got[i].text == f"Head {i}\nSome text & more {i}\nsecond {i}" for i in range(30))
    assert (got[30].text, got[31].n_chars, got[32].text) == ("", 0, "deep")


def test_layout_names_keep_the_article():
    pages = ["<body><article class='post no-sidebar'><p>whole text</article>", "<body><div class='content has-sidebar comments-open'><p>whole text</div>",
             "<body><div class='content sidebar'><article class='notice'><p>whole text</article></div>",
             "<body><div><p>whole text</div><div id=comments class=comments-area><article><p>nice</article></div>",
             "<body><div><p>whole text</div><div class='cookie-banner'>ok?</div>"]
    assert [page_text.extract([p]) for p in pages] == [["whole text"]] * len(pages)


def test_all_parts_of_an_article_are_kept():
    few, many = "few words", "many more words " * 5 + "end"
    teaser = "<article><h2><a href=x>Another page</a></h2><p>its start</article>"
    pages = [f"<body><h1>Head</h1><p>{few}</p><ul><li>{many}</ul>", f"<body><article><h1>Head</h1><p>{few}</article><article><p>{many}</article>{teaser}"]
    assert [page_text.extract([p]) for p in pages] == [[f"Head\n{few}\n{many}"]] * 2
    assert page_text.extract([teaser * 2]) == ["Another page\nits start\nAnother page\nits start"]


def test_dropping_copies_keeps_one_row_of_each_text(spark):
    rows = [(1, "same"), (1, "same"), (2, "sa me"), (None, "twice"), (None, "twice"), (None, "once"), (3, "twice"), (4, None), (4, "")]
    got = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in got} == {(2, "sa me"), (3, "twice"), (None, "once"), (4, None)} and len(got) == 4


def test_shared_articles_are_no_template():
    story = "<h1>Head</h1><p>One story that all pages carry"
    advert = "<div class=ad>{0}</div>"
    want = "Head\nOne story that all pages carry"
    for page in (f"<body>{advert}<article>{story}</article>", f"<body>{advert}<div>{story}</div>"):
        assert page_text.extract([page.format(i) for i in range(20)]) == [want] * 20
    for page in (f"<body><article>{story}<p>{{0}} views</article>", f"<body><div>{story}<p>{{0}} views</div>"):
        assert page_text.extract([page.format(i) for i in range(20)]) == [f"{want}\n{i} views" for i in range(20)]
    few = [f"<article><p>A frequent line<p>and the longer text number {i}</article>" for i in range(4)]
    assert page_text.extract(few) == [f"A frequent line\nand the longer text number {i}" for i in range(4)]


def test_mixing_meets_targets(docs, rows, empty):
    got = mixing.mix(docs).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows}
    assert {r.doc_id: r["size"] for r in got} == size
    per = defaultdict(list)
    for r in got:
        assert r.taken == r.times * r["size"] <= 3 * r["size"]
        per[r.source].append(r)
    assert abs(sum(g[0].target for g in per.values()) - sum(size.values())) < 1e-6
    for g in per.values():
        assert abs(sum(r.taken for r in g) - g[0].target) <= max(r["size"] for r in g)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(docs).collect())) and mixing.mix(empty).isEmpty()


def test_packing(docs, rows, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack_documents(docs, file).collect()
    n = {i: len(Tokenizer.from_file(file).encode(t or "", add_special_tokens=False).ids) + 1 for i, t, *_ in rows}
    total, bins = Counter(), defaultdict(list)
    for r in got:
        total[r.doc_id] += r.length
        bins[r.sequence_id].append((r.offset, r.length))
    assert total == n and len(bins) <= -(-sum(n.values()) // 4096) + 1
    for b in bins.values():
        b.sort()
        assert [o for o, _ in b] == [sum(x for _, x in b[:i]) for i in range(len(b))] and sum(x for _, x in b) <= 4096
    assert packing.pack_documents(empty, file).isEmpty()


def test_embedding_links(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((6, 32))
    v = [(base[i % 6] + rng.standard_normal(32) * 0.12).tolist() for i in range(60)] + [base[0].tolist()] * 2
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32]
    rows = [(i, x, i % 2) for i, x in enumerate(v + odd)] + [(90, v[0], None)]
    ok = np.array(v) / np.linalg.norm(v, axis=1, keepdims=True)
    near = (ok @ ok.T >= 0.98) & (np.arange(62)[:, None] % 2 == np.arange(62)[None] % 2) & ~np.eye(62, dtype=bool)
    got = {r.vec_id: r for r in embedding_links.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert [got[i].n_links for i in range(62)] == near.sum(axis=1).tolist() and near.any()
    assert all(got[i].n_links == 0 and got[i].kept for i in (62, 63, 64, 65, 66, 90))


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 4])
def test_near_copies(docs, rows, empty, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)  # small blocks split the group of near copies
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates.find_near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}
    assert near_duplicates.find_near_copies(empty).isEmpty()


def test_toxicity_on_held_out_rows(spark):
    rnd = random.Random(5)
    # "grobble" is a made-up insult.
    toxic = [rnd.random() < 0.3 for _ in range(800)]
    rows = [(i, words(rnd, 20) + (" you grobble " if t else " ") + words(rnd, 20)) for i, t in enumerate(toxic)] + [(800, None), (801, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(801, None)], "doc_id long, toxic int")
    model = toxicity.fit(toxicity.training_rows(docs, labels))
    got = toxicity.score(docs, model, ["doc_id"]).select("doc_id", "score", toxicity.held_out().alias("out")).collect()
    assert len(got) == 802 and all(0 <= r.score <= 1 for r in got)
    tested = [r for r in got if r.out and r.doc_id < 800]
    assert sum((r.score >= toxicity.THRESHOLD) == toxic[r.doc_id] for r in tested) >= 0.97 * len(tested)
    assert toxicity.score(docs.limit(0), model, ["doc_id"]).isEmpty()
