"""Operators on text corpora against brute force on small rows; all texts are made up for these tests."""

import math
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plantstar.llm import components, decontamination, lm_scoring, minhash_dedup, mixing, page_text, secrets, toxicity, vector_dedup
from plantstar.llm.licenses import find_licenses
from plantstar.llm.page_text import extract_text
from plantstar.llm.secrets import find_secrets, mask_secrets
from plantstar.llm.token_counts import count_tokens
from plantstar.llm.vector_dedup import near_duplicate_vectors

WORDS = [f"{a}{b}{c}" for a in ("ba", "ke", "li", "mo") for b in ("ran", "ten", "vis", "dor") for c in ("a", "e", "i")]
DOCS = "doc_id long, text string, lang string, source string, kept string"


def sentence(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n).tolist())


def frame(spark, texts, start=1):
    """Documents with a column whose name clashes with a result's."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", "own") for i, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \n\t ", "x", "x", "word " * 30_000, sentence(1), sentence(1), "ÄÖ ß 😀 é"]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i: i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def reachable(ids, linked):
    up = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    up[a] = up[b] = min(up[a], up[b])
    return up


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_DOCS", 4)  # large groups are compared over several blocks
    base = sentence(2, 80).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 80, 6)]
    chain = [" ".join(base[k: k + 50]) for k in range(0, 30, 5)]
    texts = [*ODD, *near, *chain, *(sentence(s) for s in range(10, 16))]
    sets = {i: shingles(t) for i, t in enumerate(texts, 1)}

    def linked(a, b):
        both = len(sets[a] & sets[b])
        return both > 0 and 100 * both >= 75 * len(sets[a] | sets[b])

    expected = reachable(list(sets), linked)
    docs = frame(spark, texts)
    found = minhash_dedup.near_duplicates(docs, spark)
    rows = found.collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)
    kept = minhash_dedup.drop_duplicates(docs, found, spark)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_documents_of_one_form_are_compared_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_DOCS", 2)
    compare, tasks = minhash_dedup._blocks, []

    def watched(rows):
        tasks.append((rows.count(), rows.agg({"buckets": "max"}).first()[0] or 1))
        return compare(rows)

    monkeypatch.setattr(minhash_dedup, "_blocks", watched)
    # Longer endings stay apart from each other, but lie so close to the linked short ones that all must be compared.
    form = sentence(3, 44)
    texts = [f"{form} own{i} {sentence(i, 5 if i % 2 else 7)}" for i in range(100, 260)]
    found = minhash_dedup.near_duplicates(frame(spark, texts), spark)
    assert found.where("kept").count() == 81
    assert max(n for n, _ in tasks) > 8000
    assert all(n / buckets <= 1000 for n, buckets in tasks)


def test_compared_rows_grow_with_the_documents_of_one_form(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_DOCS", 4)
    compare, compared = minhash_dedup._blocks, []

    def watched(rows):
        compared.append(rows.count())
        return compare(rows)

    monkeypatch.setattr(minhash_dedup, "_blocks", watched)
    form = sentence(3, 50)
    for n in (60, 240):
        compared.clear()
        copies = [f"{form} {sentence(100, 14)} {word}" for word in WORDS[:6]]
        texts = copies + [f"{form} {sentence(i, 14)}" for i in range(101, 101 + n)]
        found = minhash_dedup.near_duplicates(frame(spark, texts), spark)
        assert found.where("kept").count() == n + 1
        assert sum(compared) <= 4 * len(texts)


def test_components_of_a_long_chain(spark, monkeypatch):
    monkeypatch.setattr(components, "LAST_EDGES", 0)
    edges = spark.range(1, 40).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 100L, 90L"))
    found = {r.node: r.component for r in components.connected_components(edges, spark).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), 90: 90, 100: 90}


def test_secrets_equal_python_matches_and_are_masked(spark):
    key = "AKIA" + "Q7" * 8  # made up
    texts = [*ODD, f'Token : "abcdef0123456789abcd" and {key}.', "secret=short token=secret: abcdefghijkl",
             "é password='p4ssw0rdp4ssw0rd' é ffffffffffffffff", "plain k3yk3yk3yk3yk3yk3yk3y tail"]
    assign = re.compile(secrets.PATTERNS[0][1], re.A)
    found = secrets.find_secrets(frame(spark, texts), spark)
    for r in found.collect():
        text = texts[r.doc_id - 1] or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert [(s.start, s.rank, s.end) for s in r.base] == sorted(spans)
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(frame(spark, texts), found).collect()}
    n = len(ODD)
    assert masked[n + 1] == '[SECRET]" and [SECRET].'
    assert masked[n + 4] == "plain [SECRET] tail"
    assert [masked[i] for i in range(1, n + 1)] == ODD


def test_copied_values_are_no_live_secrets(spark):
    value = "k3yk3yk3yk3yk3yk3yk3y"
    rows = secrets.find_secrets(frame(spark, [f"see {value} here {i}" for i in range(9)]), spark).collect()
    assert all(r.owned == [] for r in rows)


def test_licenses(spark):
    texts = [*ODD, "Under the MIT-License, or the GNU General Public License (MIT license)",
             "Redistribution and use in source and binary forms, with or without any modification, are permitted provided"]
    rows = {r.doc_id: r for r in find_licenses(frame(spark, texts), spark).collect()}
    first, second = rows[len(ODD) + 1], rows[len(ODD) + 2]
    assert [(p.start, p.label) for p in first.places] == [(2, "mit"), (7, "gpl"), (10, "mit")]
    assert [n.label for n in second.notices] == ["bsd"] and not second.places
    assert rows[6].n_words == 30_000 and rows[1].n_words == 0


def test_benchmark_items_also_with_other_values(spark):
    frame_text = "so {a} has {n} apples and walks {m} km to the market, where {b} sells them for 7 dollars each day."
    docs = frame(spark, [*ODD, frame_text.format(a="Anna", b="Anna", n=12, m=5), frame_text.format(a="Anna", b="Bob", n=1, m=5),
                         "What is love"])
    items = spark.createDataFrame([(1, "In May " + frame_text.format(a="Tom", b="Tom", n=3, m=9)[3:]), (2, None), (3, "what is LOVE?"),
                                   (4, "1 2 3 4 5 6 7 8 9")], "item_id long, text string")
    found = decontamination.find_leaks(docs, items, spark)
    n = len(ODD)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(n + 1, 1), (n + 3, 3)]
    assert decontamination.drop_leaks(docs, found, spark).count() == n + 1


def test_short_benchmark_items_inside_documents(spark):
    around = sentence(5, 30)
    held = ["What is the capital of Peru?", "7 + 5 * 3 = 22, 8 + 6 * 2 = 20", "Which planet has the most moons of all?", "Lima"]
    items = spark.createDataFrame(list(enumerate(held)), "item_id long, text string")
    texts = [f"{around} {held[0]} {around}", f"{around}. {held[1]} {around}", f"{around} the teacher asked {held[2]} {around}",
             f"{around} Lima {around}", "Lima", f"{around} What is the capital of Chile? {around}",
             f"{around} 7 + 5 * 3 = 22, 8 + 6 * 2 = 21 {around}", f"{around} the teacher asked Whose planet has the most moons of all?"]
    found = decontamination.find_leaks(frame(spark, texts, start=0), items, spark).collect()
    assert sorted((r.doc_id, r.item_id, r.changed_slots) for r in found) == [(0, 0, 0), (1, 1, 0), (2, 2, 0), (4, 3, 0)]


def test_mixing_meets_its_targets(spark):
    docs = spark.createDataFrame([(i, sentence(i, 20), "en" if i % 5 else "de", f"s{min(i % 7, 2)}") for i in range(4000)],
                                 "doc_id long, text string, lang string, source string")
    described = mixing.describe(docs)
    out = mixing.sample(described, mixing.mixture(described, spark)).toPandas()
    for margin in mixing.MARGINS:
        share = out.groupby(margin)["n_tokens"].sum() ** mixing.POWERS[margin]
        got = out[out["sampled"]].groupby(margin)["n_tokens"].sum()
        assert np.allclose(got / got.sum(), share / share.sum(), atol=0.04)
    assert abs(out["sampled"].mean() - mixing.SAMPLE_SHARE) < 0.05


def test_toxicity_finds_marked_texts(spark):
    rude = [i % 4 == 0 for i in range(400)]
    docs = frame(spark, [sentence(i, 40) + (" you vile grobnik " if r else "") for i, r in enumerate(rude)])
    labels = spark.createDataFrame([(i, int(r)) for i, r in enumerate(rude, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where(~toxicity.in_fold("doc_id")), spark)
    scored = toxicity.score(docs, model).collect()
    assert np.mean([(r.toxicity >= 0.5) == rude[r.doc_id - 1] for r in scored]) > 0.98
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score(frame(spark, ODD), model).collect())


def test_toxicity_knows_long_words_by_more_than_their_parts(spark):
    # Made-up words: every part of up to five letters of the marked word stands in the clean texts, too.
    parts = "zorva orvak rvaki vakit akitu"
    texts = [f"{sentence(i, 20)} {parts} {'zorvakitu' if i % 4 == 0 else 'zorva'} {sentence(i + 500, 20)}" for i in range(200)]
    docs = frame(spark, texts, start=0)
    labels = spark.createDataFrame([(i, i % 4 == 0) for i in range(160)], "doc_id long, toxic boolean")
    found = {r.doc_id: r.toxicity >= 0.5 for r in toxicity.score(docs, toxicity.train(docs, labels, spark)).collect()}
    assert found == {i: i % 4 == 0 for i in range(200)}


def test_language_model_prefers_its_target(spark):
    texts = [sentence(i, 50) if i % 2 else sentence(i, 50).translate(str.maketrans("aeiou", "uoiea")) for i in range(60)]
    docs = frame(spark, texts, 0)
    counts = lm_scoring.train(docs, docs.where("doc_id % 2 = 1 and doc_id < 40").select("doc_id"), spark)
    rows = {r.doc_id: r.score for r in lm_scoring.score(docs, counts, spark).collect()}
    assert max(rows[i] for i in range(41, 60, 2)) < min(rows[i] for i in range(40, 60, 2))
    assert {r.score for r in lm_scoring.score(frame(spark, ODD[:2]), counts, spark).collect()} == {0.0}


@pytest.mark.parametrize("frequent", [lm_scoring.FREQUENT, 3])
def test_language_models_count_every_word_pair(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    texts = [*ODD, *(sentence(i, 40) for i in range(30)), "A b a B a", "b"]
    target = set(range(3, len(texts), 3))
    trained = lm_scoring.train(frame(spark, texts, 0), spark.createDataFrame([(i,) for i in target], "doc_id long"), spark)
    words = [[w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] for t in texts]
    seen, both = ([Counter(), Counter()] for _ in range(2))
    for i, w in enumerate(words):
        seen[i in target].update(w)
        both[i in target].update(zip(w, w[1:]))
    size, unseen = [sum(c.values()) for c in seen], 1 / len(set(seen[0]) | set(seen[1]))

    def loss(w, side):
        scale, k = (1 if side else size[1] / size[0]), lm_scoring.BACKOFF
        alone = [(seen[side][x] * scale + k * unseen) / (size[1] + k) for x in w]
        pairs = [(both[side][a, b] * scale + k * p) / (seen[side][a] * scale + k) for a, b, p in zip(w, w[1:], alone[1:])]
        return -sum(map(math.log, alone[:1] + pairs)) / max(len(w), 1)

    for rows in (lm_scoring.score_trained(trained), lm_scoring.score(frame(spark, texts, 0), trained, spark)):
        found = {r.doc_id: r for r in rows.collect()}
        assert len(found) == len(texts)
        for i, w in enumerate(words):
            assert found[i].n_tokens == len(w)
            assert (found[i].target_loss, found[i].background_loss) == pytest.approx((loss(w, 1), loss(w, 0)), rel=1e-4)


def test_page_text_drops_templates_and_marked_parts(spark):
    page = ("<html><head><title>t</title></head><body><header>top</header><div>Site box &amp; more</div><nav>menu</nav>"
            "<div><h1>T {0}</h1><p>One <b>bo</b>ld &lt;x&gt;<br>two {0}<p>three words {1}</div>"
            "<div class='user comments'>no</div><form>f</form><script>var a='</p>'</script></body></html>")
    rows = [(i, "http://h.example/a", page.format(i, sentence(i, 30))) for i in range(12)]
    rows += [(90, None, None), (91, "x", ""), (92, "x", "plain <p>text"), (93, "x", "<article><p>in</p></article>out")]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), spark)
             .collect()}
    for i in range(12):
        assert found[i].text == f"T {i} One bold <x> two {i} three words {sentence(i, 30)}"
        assert found[i].n_chars == len(found[i].text)
    assert [found[i].text for i in (90, 91, 92, 93)] == ["", "", "plain text", "in"]


def test_near_duplicate_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 24))
    rows = [*base, *(base[:20] + draw.normal(size=(20, 24)) * 0.2), *base[:5], *(base[5:8] * 3)]
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [(100, None), (101, []), (102, [0.0] * 24), (103, [float("nan")] * 24), (104, [None] * 24), (105, [1.0, 2.0]), (None, [1.0])]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    expected = reachable(range(len(rows)), lambda a, b: near[a, b])
    found = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(data + odd, "vec_id long, embedding array<double>"), spark).collect()}
    assert len(found) == len(data) + len(odd)
    assert all((found[i].n_links, found[i].component_id) == (near[i].sum() - 1, expected[i]) for i in range(len(rows)))
    assert all(found[i].n_links == 0 and found[i].component_id == i for i, _ in odd)


@pytest.mark.parametrize("common", [0, 1])
@pytest.mark.parametrize("rows", [10_000, 10_000_000])
def test_close_vectors_meet_in_a_table(common, rows):
    draw = np.random.default_rng(3)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    shared = unit(draw.normal(size=(1, 64)))  # a direction that takes half of each vector's squared length
    one = unit(unit(draw.normal(size=(13_000, 64))) + common * shared)
    across = draw.normal(size=one.shape)
    across = unit(across - (across * one).sum(axis=1, keepdims=True) * one)
    two = 0.9 * one + np.sqrt(1 - 0.9 ** 2) * across
    centre, project, masks = vector_dedup.learn_tables(one[:10_000], rows)
    apart = vector_dedup.encode(one[10_000:], centre, project) ^ vector_dedup.encode(two[10_000:], centre, project)
    assert ((apart[:, None] & masks) == 0).any(axis=1).mean() > 0.97


def test_token_counts_equal_the_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    texts = [*ODD, "'s's 'sat can't'll ,'s ''s '", "<|endoftext|>hi<|startoftext|> x", "1234 ½ Ⅷ don’t", "İ ΑΣ ǅ"]
    found = {r.doc_id: r for r in count_tokens(frame(spark, texts), path).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts, 1):
        assert found[i].n_tokens == len(library.encode(text or "", add_special_tokens=False))
        assert found[i].n_bytes == len((text or "").encode())


@pytest.mark.parametrize("texts", [[], ODD])
def test_every_stage_handles_empty_and_odd_documents(spark, tmp_path, texts):
    docs = frame(spark, texts)
    docs.select("doc_id").selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, sentence(50, 20))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), spark, "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "kept"]
    assert docs.count() <= len(texts)


@pytest.mark.parametrize("page, text", [
    ('<div class="content has-sidebar"><p>a b</p></div>', "a b"),
    ('<article class="post comment-open">text</article>', "text"),
    ('<div class="entry ad-free">text</div>', "text"),
    ('<div class="sidebar"><article>text</article>menu</div>', "text"),
    ("<p><a title=it's>link</a> and text, it's here</p>", "link and text, it's here"),
    ("<article>a long story</article><article>teaser</article>", "a long story"),
    ('<article>story</article><div class="comments"><article>a longer comment</article></div>', "story"),
    ('<p>a</p><div class="site-footer">b</div><div id="comments">c</div>', "a"),
])
def test_page_text_keeps_the_article(page, text):
    assert page_text.main_text(page, set()) == text


@pytest.mark.parametrize("piece", ["<div>", "<a ", "<!", "<p>", "<b>", "</i><i>", "<a x='"])
def test_page_text_takes_linear_time(piece):
    def seconds(n):
        began = time.perf_counter()
        page_text.main_text(piece * n, set())
        return time.perf_counter() - began

    assert seconds(80_000) < 12 * seconds(20_000) + 0.5


def test_footers_of_small_hosts_are_templates(spark):
    page = "<div>{}</div><div>Site footer text, as long as it may be</div>"
    rows = [(i, "http://small.example/", page.format(f"story {i}")) for i in range(4)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), spark)
    assert {r.page_id: r.text for r in found.collect()} == {i: f"story {i}" for i in range(4)}


def test_links_and_words_are_no_secrets(spark):
    # Made-up tokens.
    texts = ["https://example.org/blog/2024/05/my-first-garden", "order-number-2024-spring-edition", "aVeryLongNameOfSomethingInCode",
             "https://example.org/f/a8Kd93hZq0Lm27Xw51Pv", "see a8Kd93hZq0Lm27Xw51Pv"]
    docs = frame(spark, texts).withColumn("source", F.lit("s"))
    masked = mask_secrets(docs, find_secrets(docs, spark))
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [*texts[:4], "see [SECRET]"]


def test_values_of_many_documents_are_copies(spark):
    # A made-up password.
    docs = frame(spark, [f"{i} password=abcdefgh12345" for i in range(11)]).withColumn("source", F.lit("s"))
    assert {(r.n_live, r.n_copied) for r in find_secrets(docs, spark).collect()} == {(0, 1)}


def test_mixing_takes_given_targets(spark):
    rows = [(i, "a b c d", ("en", "de")[i % 2], ("web", "wiki", "code")[i % 3]) for i in range(600)]
    described = mixing.describe(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    targets = spark.createDataFrame([("source", "web", 3.0), ("source", "wiki", 1.0), ("lang", "en", 9.0), ("lang", "de", 1.0)],
                                    "margin string, value string, weight double")
    fitted = mixing.mixture(described, spark, targets)
    told = {(r.margin, r.value): r for r in mixing.gaps(fitted).collect()}
    assert {k: round(r.goal) for k, r in told.items()} == {
        ("source", "web"): 900, ("source", "wiki"): 300, ("source", "code"): 0, ("lang", "en"): 1080, ("lang", "de"): 120, ("topic", "prose"): 1200}
    # English pages of the web and the wiki hold 400 tokens each, so not all goals can be met, and the gaps say so.
    assert told["source", "code"].weight == 0 and told["lang", "en"].gap > 200
    assert all(abs(r.goal - r.weight - r.gap) < 1e-6 for r in told.values())


def test_different_names_of_an_item_stay_different(spark):
    item = "the teacher saw that Tom gave 3 red apples to his friend Bob before school started today"
    texts = [item, item.replace("Tom", "Eva").replace("Bob", "Max"), item.replace("Tom", "Anna").replace("Bob", "Anna")]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, texts), benchmark, spark)
    assert sorted(r.doc_id for r in found.collect()) == [1, 2]
