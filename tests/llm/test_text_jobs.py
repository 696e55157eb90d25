"""Text jobs against plain versions of themselves, on small rows that the tests build.

All texts, pages and labels here are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import json
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quire.llm import (boilerplate_lines, curve_search, mixing, near_duplicates, page_text,
                       pair_bpe, quality_model, quality_rules, token_counts, token_files)
from quire.operators.components import connected_components
from quire.llm.page_blocks import read_blocks
from quire.llm.shingles import least_matches

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(400)]


def words(rng: random.Random, count: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(count)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies from exact to far, shared lines, and odd rows."""
    rng, texts = random.Random(4), []
    for _ in range(25):
        base = words(rng, rng.randint(30, 120))
        texts += [" ".join(base)] * rng.randint(1, 3)
        for edits in (1, 2, 4, 9, 20):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "x" + str(rng.randrange(9999))
            texts.append(" ".join(copy))
    hub = words(rng, 100)  # a group with more near copies than a short posting list holds
    for _ in range(60):
        copy = list(hub)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(100)] = "y" + str(rng.randrange(9999))
        texts.append(" ".join(copy).upper())
    texts = [f"{text}\nAll rights reserved." if i % 3 else text for i, text in enumerate(texts)]
    texts += [None, "", " \n\t ", "one", "ONE", "one two", "é 日本 <|endoftext|> 'S", "a " * 9000,
              "<|startoftext|>x", "\x1c\x1d"]
    return [(i, text, "en", None if i % 17 == 0 else f"site{i % 13}", len(text or ""))
            for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        found = (text or "").encode().lower().split()
        size = min(width, len(found))
        sets[i] = {tuple(found[j:j + size]) for j in range(len(found) - size + 1)} if found else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            common = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * common >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates.near_duplicates(docs, width, percent).collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), group[i], group[i] == i) for i in sets]


def test_a_frequent_phrase_joins_no_families(spark):
    """Two groups of near copies share one value of their signatures, as a frequent phrase gives."""
    signatures = [(i, [7] + [1000 * (i % 2) + place for place in range(1, 31)] + [5000 + i]) for i in range(40)]
    nodes = spark.createDataFrame(signatures, "node long, signature array<int>")
    postings = near_duplicates._rare_postings(nodes, 32, 32)
    found = dict(map(tuple, near_duplicates._families(postings, nodes, 15).collect()))
    assert found == {i: i % 2 for i in range(40)}


def test_least_matches_misses_almost_no_link():
    matches = least_matches(32, 0.8)
    agreeing = np.random.default_rng(0).binomial(32, 0.8, 1_000_000)
    assert (agreeing < matches).sum() == 0 and matches > 8


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_tokens_equal_the_library(spark, docs, rows, scratch):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    path, start = os.path.join(scratch, "tokens"), 0
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), path)
    stored = {r.doc_id: tuple(r) for r in token_files.token_checksums(spark, path).collect()}
    digests = {r.doc_id: tuple(r) for r in pair_bpe.round_trip_digests(
        docs, tokenizer_file("word_bpe_49k.json")).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = np.array([*ids, 1], dtype="<u4").tobytes()
        assert stored[i] == (i, start, len(ids) + 1, zlib.crc32(packed))
        assert digests[i] == (i, len(ids), hashlib.sha256(packed[:-4]).hexdigest(), hashlib.sha256(
            library.decode(ids, skip_special_tokens=False).encode()).hexdigest())
        start += len(ids) + 1
    one = token_files.read_token_files(spark, path).where("doc_id = 3")
    assert one.first().start == stored[3][1]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,3)" in plan.split("tokens", 1)[1]  # pushed into the scan that reads tokens


def test_encoding_keeps_rows_and_clashing_columns(docs, rows):
    clashing = docs.withColumnRenamed("lang", "token_ids")
    out = pair_bpe.encode_documents(clashing, tokenizer_file("word_bpe_49k.json"))
    assert out.columns == ["doc_id", "text", "source", "n_chars", "token_ids"]
    assert out.count() == len(rows) and out.where("token_ids is null").count() == 0


def test_spliced_counts_equal_the_library(docs, rows):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), 100, 50, 6)
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False)),
                 n > 100) for i, t, *_ in rows]
    assert sorted(map(tuple, found.collect())) == expected


def test_recurring_words_are_encoded_once(monkeypatch):
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    # Odd pieces made up for the test, white space of several kinds among them.
    pieces = ["it's", "We'll", " ", "  ", "\n", "\t ", "\r\n", "\xa0", "\x1c", "\x85", "\u3000", "\x0b", "x" * 60,
              "<|endoftext|>", "été", "日本", "12", "?!", "'", "🙂"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(3000)]
    for prefix in (False, True):
        definition["pre_tokenizer"]["add_prefix_space"] = prefix
        library = Tokenizer.from_str(json.dumps(definition))
        counter = token_counts.ChunkedCounter(json.dumps(definition), 20_000, 200)
        counter.words.most = 50
        assert [counter.count(text) for text in texts] == [
            len(library.encode(text, add_special_tokens=False)) for text in texts]
        assert len(counter.words) <= 50
    definition["pre_tokenizer"]["add_prefix_space"] = False
    counter = token_counts.ChunkedCounter(json.dumps(definition), 20_000, 200)
    encoded, encode = [], counter.encode
    monkeypatch.setattr(counter, "encode", lambda text: encoded.append(text) or encode(text))
    assert [counter.count("one two two" + " two" * n) for n in range(3)] == [3, 4, 5]
    assert encoded == ["one", " two"]


def test_mix_meets_targets(docs, rows):
    sizes = collections.Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len((text or "").encode().split())
    first = mixing.words_taken(docs, slot_words=50).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, mixing.words_taken(docs, slot_words=50).collect()))
    taken, target = collections.Counter(), {}
    for row in first:
        source = rows[row.doc_id][3]
        taken[source] += row.taken
        target[source] = row.target
        assert row.source_size == sizes[source] and row.taken <= 3 * row.size
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - target[s]) < 1 and target[s] <= 3 * sizes[s] for s in sizes)
    cut = collections.Counter()  # every pass takes whole documents, but for the one where the target ends
    for row in first:
        if row.source_size:
            passes = int(row.target) // row.source_size
            assert passes * row.size <= row.taken <= (passes + 1) * row.size
            cut[rows[row.doc_id][3]] += row.size > 0 and row.taken % row.size > 0
    assert max(cut.values()) <= 1


def test_mix_takes_documents_without_id(spark):
    rows = [(None if i % 2 else i, f"text {i}", "en", "site", 6) for i in range(20)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.text for r in mixed) == sorted(text for _, text, *_ in rows)


def test_targets_are_shared_again():
    assert mixing.share_targets([10, 100, 0], [5, 2, 1]) == pytest.approx([30, 80, 0])


def test_lines_on_many_sites_stay_once(docs, rows):
    sites, first = collections.defaultdict(set), {}
    for i, text, _, source, _ in rows:
        for place, line in enumerate((text or "").split("\n")):
            if line := line.strip(" \t\r"):
                sites[line].add(source)
                first.setdefault(line, (i, place))
    found = {r.doc_id: r for r in boilerplate_lines.remove_boilerplate(docs, 10).collect()}
    for i, text, *_ in rows:
        kept = None if text is None else "\n".join(
            line for place, line in enumerate(text.split("\n"))
            if len(sites[line.strip(" \t\r")]) < 10 or first[line.strip(" \t\r")] == (i, place))
        assert found[i].text == kept
    assert sum(r.n_removed for r in found.values()) > 50


def test_licence_line_on_four_sites_stays_once(spark):
    rows = [(i, f"text {i}\nReleased under a licence.", "en", f"site{i}", 0) for i in range(4)]
    found = boilerplate_lines.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id, r.n_removed) for r in found) == [(0, 0), (1, 1), (2, 1), (3, 1)]


def labelled(spark, rng):
    """Good texts, and bad ones full of symbols or of repeated words."""
    texts, labels = [], []
    for i in range(600):
        text = words(rng, rng.randint(60, 200))
        if i % 4 == 0:
            text = [w + "###" for w in text] if i % 8 else [w for w in text for _ in range(4)]
        texts.append((i, " ".join(text), "en", "s", 0))
        labels.append((i, int(i % 4 > 0)))
    return (spark.createDataFrame(texts, DOCS), spark.createDataFrame(labels, "doc_id long, quality int"),
            dict(labels))


def test_quality_on_held_out_documents(spark, docs, rows):
    some, labels, truth = labelled(spark, random.Random(8))
    model = quality_model.train_quality_model(some, labels)
    scored = quality_model.score_quality(some, model).where("held_out").collect()
    assert len(scored) > 60 and np.mean([truth[r.doc_id] == r.predicted for r in scored]) > 0.97
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in scored)
    assert quality_model.keep_good(some, model).columns == some.columns
    odd = quality_model.score_quality(docs, model).collect()
    assert len(odd) == len(rows) and all(0 <= r.score <= 1 for r in odd)
    judged, rules = quality_rules.apply_quality_rules(some, labels)
    assert rules and np.mean([truth[r.doc_id] == r.kept for r in judged.collect()]) > 0.97


def test_models_without_labels(spark, docs, rows):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.train_quality_model(docs, none)
    assert {r.score for r in quality_model.score_quality(docs, model).collect()} == {0.5}
    judged, rules = quality_rules.apply_quality_rules(docs, none)
    assert rules == [] and judged.count() == len(rows)


def test_text_statistics():
    text = "a b c a b c\nx | y\nx | y\n\n \nÉ#"
    assert quality_rules._count(text.encode())[:5] == (13, 14, 3, 1, 12)


def test_text_statistics_equal_a_plain_version():
    """Random texts of few words, symbols and all kinds of white space, so that lines and windows repeat."""
    rng = random.Random(12)
    parts = ["a", "b", "é#", "日本", "$|", "Q!", "\u00a0", " ", " ", " ", "\t", "\n", "\n", "\r", "\x0b", "\x1c"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 60)))
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        repeated = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
        assert quality_rules._count(text.encode())[:5] == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated)), repr(text)


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 16)).astype(np.float32)
    vectors[100:160] = vectors[100]  # ties
    bad = [(800, None), (801, [0.0] * 16), (802, [float("nan")] * 16), (803, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + bad,
                                  "vec_id long, embedding array<float>")
    expected, exact = [], vectors.astype(np.float64)
    for query in range(0, 700, 50):
        scores = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:20]
        expected += [(query, rank, int(i)) for rank, i in enumerate(order, 1)]
    found = curve_search.nearest(table, 50).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == expected


def test_vectors_of_another_length_remove_no_others(spark):
    """One vector is a number too long, and three are shorter."""
    vectors = [(i, [1.0, float(i), 0.0, 1.0]) for i in range(30)] + [(40, [1.0] * 5)]
    vectors += [(50, [1.0, 2.0]), (51, [3.0, 1.0]), (52, [1.0, 1.0])]
    found = curve_search.nearest(spark.createDataFrame(
        vectors, "vec_id long, embedding array<float>"), 10, k=2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found) == [
        (0, 1, 1), (0, 2, 2), (10, 1, 29), (10, 2, 28), (20, 1, 29), (20, 2, 28),
        (50, 1, 51), (50, 2, 52)]


def test_hilbert_neighbours_touch():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = curve_search.hilbert_keys(cells, 3)
    path = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


PAGE = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a href='#'>"
        "Home</a></li></ul></nav><div class='cookie-notice'>We use cookies</div><{0}><h1>Title &amp; more"
        "</h1><p>First <b>part\n of</b> it<p>Second &lt;one&gt;</{0}><section class='comments'><p>Nice"
        "</p></section><footer>&copy; us</footer></body></html>")


def test_main_text(spark):
    rng = random.Random(6)
    pages = [(i, "u", PAGE.format("article" if i % 2 else "main")) for i in range(20)]
    pages += [(90, "u", None), (91, None, ""), (92, "u", "<nav>only</nav>"), (93, "u", "<p" * 500)]
    found = {r.page_id: r for r in page_text.extract_main_text(spark.createDataFrame(
        pages, "page_id long, url string, html string")).collect()}
    wanted = "Title & more\nFirst part of it\nSecond <one>"
    assert {found[i].text for i in range(20)} == {wanted} and found[0].n_chars == len(wanted)
    assert len(found) == 24 and found[90].text == found[91].text == ""
    model = page_text.train_labeller([" ".join(words(rng, 300)) for _ in range(30)])
    tried = [page_text.compose_page([" ".join(words(rng, 300))], rng) for _ in range(100)]
    right = [list(a) == b for a, (_, b) in zip(model.label([x for x, _ in tried]), tried, strict=True)]
    assert np.mean(right) > 0.95
    assert [b.text for b in read_blocks("a<!-- x -->b<br>c<div>d")] == ["ab c", "d"]


#: Hand-written page layouts, some with names that training pages use too; {m} stands for article text,
#: {o} for other text.
LAYOUTS = (
    "<h1>{m}</h1><p>{m}</p><p>{m}</p>",
    "<div class='entry'><h1>{m}</h1><p>{m}</p><div class='promo'>{o}</div><p>{m}</p></div>",
    "<article><h1>{m}</h1><p>{m}</p></article><div class='disqus'><p>{o}</p><p>{o}</p></div>",
    "<main><h1>{m}</h1><p>{m}</p></main><section id='responses'><div><p>{o}</p></div></section>",
    "<article><p>{m}</p><figure><figcaption>{m}</figcaption></figure><p>{m}</p></article><footer>{o}</footer>",
    "<div class='wrap'><h2>{m}</h2><p>{m}</p><table><tr><th>{m}</th><td>{m}</td></tr></table></div>",
    "<div class='column'><p>{m}</p><p>{m}</p></div><div class='reader-comments'><p>{o}</p></div>",
    "<div class='hentry'><p>{m}</p><aside class='sponsored-box'><p>{o}</p></aside><p>{m}</p></div>")


def test_main_text_of_other_layouts(spark):
    rng, pages, wanted = random.Random(8), [], {}
    for i in range(10 * len(LAYOUTS)):
        main, page = [], LAYOUTS[i % len(LAYOUTS)]
        while "{" in page:
            text = " ".join(words(rng, 40))
            if page[page.index("{") + 1] == "m":
                main.append(text)
            page = page.replace(page[page.index("{"):page.index("}") + 1], text, 1)
        pages.append((i, "u", f"<html><body>{page}</body></html>"))
        wanted[i] = "\n".join(main)
    found = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    right = [r.text == wanted[r.page_id] for r in found.collect()]
    assert len(right) == len(pages) and np.mean(right) >= 0.9


def test_training_texts_are_as_long_as_asked(spark, monkeypatch):
    drawn, train = [], page_text.train_labeller
    monkeypatch.setattr(page_text, "train_labeller", lambda texts: drawn.extend(texts) or train(["a b"], 1))
    pages = spark.createDataFrame([(1, "u", "<p>" + "word " * 6000)], "page_id long, url string, html string")
    page_text.extract_main_text(pages, sample_chars=25_000)
    assert [len(text) for text in drawn] == [25_000]


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    word, path = tokenizer_file("word_bpe_49k.json"), os.path.join(scratch, "none")
    token_files.write_token_files(none, word, path)
    for result in (near_duplicates.near_duplicates(none), mixing.words_taken(none),
                   mixing.mixed_documents(none), boilerplate_lines.remove_boilerplate(none),
                   pair_bpe.round_trip_digests(none, word), token_files.token_checksums(spark, path),
                   token_counts.count_tokens(none, tokenizer_file("byte_bpe_50k.json")),
                   quality_model.score_quality(none, quality_model.train_quality_model(none, labels)),
                   quality_rules.apply_quality_rules(none, labels)[0],
                   curve_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), 5),
                   page_text.extract_main_text(spark.createDataFrame(
                       [], "page_id long, url string, html string"))):
        assert result.count() == 0


def test_custom_elements_and_empty_drawings_hide_no_text():
    html = ("<p>one</p><svg-icon name=x></svg-icon><p>two</p><svg/><p>three</p><style-guide><p>four</p>"
            "</style-guide><template-x><p>five</p><svg width=1><text>drawn</text></svg><p>six</p>")
    assert [block.text for block in read_blocks(html)] == ["one", "two", "three", "four", "five", "six"]
