"""Corpus operators against plain versions, on small invented texts with odd rows."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pitchside.llm import contamination, html_text, language, language_model, packing, quality, set_join, substrings, token_files, tokens, vectors
from pitchside.llm.components import components

SCHEMA = "doc_id long, text string, n_words string, block int"


def _lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def _words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, text or "")


@pytest.fixture(scope="module")
def rows():
    """Random word sequences with shared passages, copies, near copies and odd rows."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randrange(1, 4)))
    passage = [word() for _ in range(40)]
    texts = []
    for _ in range(120):
        text = [word() for _ in range(draw.randrange(60))]
        if draw.random() < 0.5:
            at = draw.randrange(20)
            text += passage[at: at + draw.randrange(5, 21)]
        texts.append(" ".join(text))
    texts += draw.choices(texts, k=30) + [f"{t} {word()}" for t in draw.choices(texts, k=30)]
    texts += [None, "", " \n\t", "a", "a " * 3000, "ß x  y\r\nz", "x" * 20000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts beside columns named like those that the operators add."""
    return spark.createDataFrame([(i, t, "n", 1) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_go(docs, rows, empty):
    seen, want = set(), {}
    for i, text in rows:
        found = _words(text)
        gone = [False] * len(found)
        for s in range(len(found) - 19):
            key = tuple(found[s: s + 20])
            if key in seen:
                gone[s: s + 20] = [True] * 20
            seen.add(key)
        want[i] = (len(found), sum(gone), " ".join(w for w, g in zip(found, gone) if not g))
    for size in (2000, 1 << 20):
        assert {r[0]: tuple(r[1:]) for r in substrings.remove_repeats(docs, block_bytes=size).collect()} == want
    assert substrings.remove_repeats(empty).count() == 0


def test_every_difference_has_a_common_place():
    for period, cover in substrings.COVERS.items():
        assert all(any((i + d) % period in cover and (j + d) % period in cover for d in range(period)) for i in range(period) for j in range(period))


def test_benchmark_items_are_found(spark, docs, rows, empty):
    items = [(str(i), " ".join(_words(t)[-n:])) for (i, t), n in zip(rows[:12], [3, 15, 30] * 4)] + [("none", None), ("blank", "!!"), (None, "b a")]
    table, windows = spark.createDataFrame(items, "item_id string, text string"), {}
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    for name, text in items:
        found = _words(_lower(text), pattern)
        for s in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[s: s + 10]), set()).add(name or "")
    want = {}
    for i, text in rows:
        found, names, hit = _words(_lower(text), pattern), set(), set()
        for n in {len(w) for w in windows}:
            for s in range(len(found) - n + 1):
                if here := windows.get(tuple(found[s: s + n])):
                    names |= here
                    hit.update(range(s, s + n))
        want[i] = (len(found), len(hit), sorted(names))
    got = contamination.find_items(docs, table, block_bytes=3000).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    assert all(sum(s["last"] - s["first"] + 1 for s in r.spans) == r.n_hit for r in got)
    assert contamination.find_items(empty, table).count() == 0
    assert contamination.find_items(docs, table.limit(0)).where("n_hit > 0").isEmpty()


@pytest.mark.parametrize(("shingle", "percent"), [(1, 80), (3, 90)])
def test_similar_sets_share_a_group(docs, rows, shingle, percent):
    sets = {}
    for i, text in rows:
        found = _words(_lower(text))
        sets[i] = {tuple(found[s: s + shingle]) for s in range(max(1, len(found) - shingle + 1))} if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = set_join.similar_groups(docs, shingle=shingle, percent=percent, block_bytes=4000)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: (len(s), group[i]) for i, s in sets.items()}


def test_outlines_differ_no_more_than_their_sets():
    draw = np.random.default_rng(4)
    sets = [draw.choice(2000, n, replace=False).astype(np.uint64) for n in (0, 1, 300, 900, 900, 1500)]
    outline = set_join.outlines(np.concatenate(sets), np.cumsum([0, *map(len, sets)])).astype(int)
    assert outline.sum(1).tolist() == [len(x) for x in sets]
    for a, x in zip(sets, outline):
        for b, y in zip(sets, outline):
            assert (np.abs(x - y).sum() == 0) if a is b else 0 < np.abs(x - y).sum() <= len(np.setxor1d(a, b))


@pytest.mark.parametrize("shingle, percent, partners", [(3, 90, 1000), (5, 80, 1000), (3, 90, 0), (5, 80, 0)])
def test_links_among_copies_that_differ_from_their_centre(spark, monkeypatch, shingle, percent, partners):
    """Many edited copies of one text, most of them not similar enough to the others, compared in both ways."""
    monkeypatch.setattr(set_join, "_PARTNERS", partners)
    draw = random.Random(3)
    base, sets = [str(i) for i in range(150)], {}
    for i in range(300):
        text = list(base) if i % 3 or not i else sets[i - 3][0][:]
        for at in draw.sample(range(150), draw.randrange(1, 9)):
            text[at: at + 1] = draw.choice([[], [f"new{draw.randrange(400)}"], ["both", "new"]])
        sets[i] = (text, set(zip(*(text[k:] for k in range(shingle)))))
    group = {i: i for i in sets}
    for i, (_, a) in sets.items():
        for j in range(i):
            if 100 * len(a & sets[j][1]) >= percent * len(a | sets[j][1]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, (t, _) in sets.items()], "doc_id long, text string")
    got = set_join.similar_groups(docs, shingle=shingle, percent=percent, block_bytes=20000)
    assert 1 < len(set(group.values())) < 300
    assert {r.doc_id: r.component_id for r in got.collect()} == group


def test_groups_leave_no_sets_behind(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(set_join, "fresh_path", lambda _, name: f"{tmp_path}/{name}")
    docs = spark.createDataFrame([(1, "a b c"), (2, "A b c"), (3, "d")], "doc_id long, text string")
    assert sorted(map(tuple, set_join.similar_groups(docs).collect())) == [(1, 1, 1), (2, 1, 1), (3, 1, 3)]
    assert not list(tmp_path.iterdir())


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    assert {r.id: r.component for r in components(links).collect()} == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_whole_texts(rows, name):
    import pyarrow as pa

    draw, odd = random.Random(2), [*"aZé'.,!\n\t  　\x85ß1\x01s中̈", "'s", " the", "<|endoftext|>"]
    texts = [t for _, t in rows] + ["".join(draw.choices(odd, k=draw.randrange(30))) for _ in range(3000)]
    encoder = tokens.Encoder(tokens.tokenizer_path(name))
    ids, bounds = encoder.encode(pa.array(texts))
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokens.tokenizer_path(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert any(len(set(e.ids) & {49407, 50256}) for e in whole)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [e.ids for e in whole]


def test_packing_is_gapless_and_nearly_full(spark, docs, tmp_path):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    packing.cut_documents(docs, path, capacity=64).write.parquet(str(tmp_path / "pieces"))
    packed = packing.pack(spark.read.parquet(str(tmp_path / "pieces")), 64)
    places, total = {}, 0
    for r in packed.collect():
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        total += r.length
    for own in places.values():
        ends = [0, *(a + n for a, n in sorted(own))]
        assert [a for a, _ in sorted(own)] == ends[:-1] and ends[-1] <= 64
    assert len(places) <= total / 64 * 1.02 + 1
    assert packing.sequences(packed).selectExpr("sum(size(ids))").first()[0] == total


def test_token_files_read_back(spark, docs, rows, tmp_path):
    encoder = tokens.encoder(tokens.tokenizer_path("word_bpe_49k.json"))
    for encoding in token_files.ENCODINGS:
        path, start = str(tmp_path / encoding), 0
        token_files.write_tokens(docs, path, tokens.tokenizer_path("word_bpe_49k.json"), encoding=encoding)
        got = {r.doc_id: r for r in token_files.read_tokens(spark, path).collect()}
        for i, text in rows:
            ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            assert (got[i].start, got[i].n_tokens, got[i].ids) == (start, len(ids), ids)
            start += len(ids)


def test_pair_model_beats_single_words(spark):
    draw = random.Random(4)
    follow = {w: draw.choices(string.ascii_lowercase, k=3) for w in string.ascii_lowercase}
    texts = []
    for i in range(300):
        text = ["a"]
        while len(text) < 30:
            text.append(draw.choice(follow[text[-1]]))
        texts.append((i, " ".join(text)))
    rows = [*texts, (300, None), (301, "unheard of")]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), block_bytes=3000).collect()
    held = [r for r in got if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.6
    assert all(np.isfinite(r.score) and r.score <= 0 for r in got) and len(got) == 302
    # One word of each count from 1 to 3, and the unknown one.
    counts = language_model.Counts.of([3, 1, 1, 1, 0, 0, 0, 6] * 2)
    assert counts.alone(np.array([1, 2, 3, 0])).sum() == pytest.approx(1)


def test_model_backs_off_from_triples_to_pairs_to_words(spark):
    draw = random.Random(7)
    texts = [[draw.choice("aabbcdefgh") for _ in range(draw.randrange(12))] for _ in range(150)] + [["unheard", "a", "b"]]
    got = language_model.score_texts(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"), block_bytes=300).collect()
    padded = lambda i, k: ["<"] * k + texts[i] + [">"]
    split = lambda i, k: [tuple(padded(i, k)[at: at + k + 1]) for at in range(len(texts[i]) + 1)]
    grams = [Counter(g for r in got if not r.held_out for g in split(r.doc_id, k)) for k in range(3)]
    corpus = language_model.Counts.of([n for g in grams for n in [len(g), *(sum(c == i for c in g.values()) for i in range(1, 7)), sum(g.values())]])

    def chance(gram):
        k = len(gram) - 1
        if not k:
            return float(corpus.alone(np.array([grams[0][gram]]))[0])
        after = {g: c for g, c in grams[k].items() if g[:-1] == gram[:-1]}
        if not after:
            return chance(gram[1:])
        total, kept = sum(after.values()), {g: corpus.discount[k][min(c, 6)] * c for g, c in after.items()}
        scale = min(1, total / (total + 1) * total / sum(kept.values())) / total
        if gram in after:
            return kept[gram] * scale
        return (1 - sum(kept.values()) * scale) / (1 - sum(chance(g[1:]) for g in after)) * chance(gram[1:])

    assert {r.doc_id: r.score for r in got} == pytest.approx({i: sum(np.log10(chance(g)) for g in split(i, 2)) for i in range(len(texts))}, rel=1e-4)


def test_quality_and_language_are_learned(spark):
    draw = random.Random(6)
    kinds = {"aa": ["the", "thing", "and"], "bb": ["les", "eaux", "une"]}
    make = lambda lang, bad: " ".join(draw.choice(kinds[lang]) + ("###" if bad else "") for _ in range(40))
    rows = [(i, make("ab"[i % 2] * 2, i % 3 == 0), "ab"[i % 2] * 2, int(i % 3 != 0)) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    learn, rest = frame.where("doc_id < 180"), frame.where("doc_id >= 180").unionByName(spark.createDataFrame([(999, None, None, None), (998, "12 !", None, None)], frame.schema))
    scored = quality.score_quality(rest, quality.fit_quality(learn, learn)).collect()
    assert np.mean([(r.score >= 0.3) == bool(r.quality) for r in scored if r.text and r.lang]) > 0.95
    named = language.predict_language(rest, language.fit_language(learn)).collect()
    assert np.mean([r.lang_pred == r.lang for r in named if r.lang]) > 0.95
    assert {r.lang_pred for r in named if not r.lang} == {"und"}
    assert language.fit_language(frame.limit(0)) is None


def test_quality_of_a_text_does_not_depend_on_its_neighbours():
    import pyarrow as pa

    draw = np.random.default_rng(1)
    model = quality.QualityModel(draw.normal(size=quality.BUCKETS).astype(np.float32) * 9, 0.1)
    texts = ["hello", "", "a", None, "and then some", "é", "xyz"]
    alone = [model.score(pa.array([t], pa.string()))[0] for t in texts]
    assert model.score(pa.array(texts)) == pytest.approx(alone) and model.score(pa.array(texts[::-1])) == pytest.approx(alone[::-1])


def test_quality_is_learned_from_whole_texts(spark):
    draw = random.Random(8)
    text = lambda end: " ".join([*draw.choices(["the", "thing", "and"], k=2500), *draw.choices(end, k=1500)])
    rows = [(i, text(["###", "$$$"] if i % 2 else ["les", "eaux"]), 1 - i % 2) for i in range(80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality.score_quality(frame, quality.fit_quality(frame.where("doc_id < 60"), frame)).where("doc_id >= 60").collect()
    assert all(r.score > 0.8 if r.quality else r.score < 0.2 for r in scored)


def test_near_vectors_are_linked(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + draw.normal(size=16) * 0.08).tolist()) for i in range(300)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16)]
    rows += [(400 + i, rows[0][1]) for i in range(5)] + [(500, [1.0, 2.0])]
    real = [r for r in rows if r[0] < 300 or 400 <= r[0] < 500]
    unit = np.array([v for _, v in real])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = dict(zip([i for i, _ in real], ((unit @ unit.T) >= 0.95).sum(1) - 1))
    got = {r.vec_id: r for r in vectors.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in (300, 301, 302, 500))
    assert all(got[i].n_links <= n for i, n in want.items())
    assert sum(got[i].n_links for i in want) >= 0.9 * sum(want.values())


def test_page_layout():
    page = ("<title>t</title><h1>A &amp; B</h1><p>one <b>two</b><p>three<br>four<ul><li>x<li>y<ol><li>z</ol></ul>"
            "<table><tr><th>name<th>n<tr><td>long one<td>1</table><p hidden>no</p><script>1<2</script>end <")
    assert html_text.visible_text(page) == "A & B\n\none two\n\nthree\nfour\n\n- x\n- y\n  1. z\n\nname      n\nlong one  1\n\nend <"
    assert html_text.visible_text("") == ""


@pytest.mark.parametrize(("page", "text"), [
    ("<html><head><title>t</title><style>x</style><p>one<p>two", "one\n\ntwo"),
    ("<head><meta charset=utf-8>one <b>two</b>", "one two"),
    ("<head><title>t</title></head><body>one<head>two", "onetwo"),
    ("<p>one</p><td>two<p>three</p>four", "one\n\ntwo\n\nthree\n\nfour"),
    ("<div><th>one</th> two</div><table><tr><td>a<td>b</table>", "one two\n\na  b"),
    ("a<svg><title>t</title><defs><text>no</text></defs> no <g><path d='M0'/><text x=1>one <tspan>two</tspan></text><text>three</text></g></svg>b", "a\none two\nthree\nb"),
    ("<svg><text display=none>no</text><text/>no<foreignObject><p>one</p></foreignObject></svg>two", "one\n\ntwo"),
    ("<svg/>one<svg><path><p>two", "one\n\ntwo"),
])
def test_pages_keep_text_despite_missing_or_stray_tags(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize(("page", "text"), [
    # Cells that reach down keep their columns, up to the end of their section.
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td>a<td rowspan=2 colspan=2>b<td>c<tr><td>d<td>e</table>", "a  b    c\nd       e"),
    ("<table><tbody><tr><td rowspan=0>a<td>b<tr><td>c<tbody><tr><td>d</table>", "a  b\n   c\nd"),
    # A page laid out in a table keeps its blocks.
    ("<table><tr><td><ul><li>x<li>y</ul><td><h1>h</h1><p>one<p>two<tr><td>a<td>b</table>", "- x\n- y\n\nh\n\none\n\ntwo\n\na  b"),
    ("<table><tr><td>a<br>bb<td>c<br>d<br>e<tr><td>f<td>g</table>", "a   c\nbb  d\n    e\nf   g"),
    ("<ul><li>x<ul><li>y<table><tr><td><ol><li>z</ol></table></ul></ul>", "- x\n  - y\n\n  1. z"),
    ("<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table></table>", "a  b   c\n   dd  e"),
    # One long cell does not widen the others.
    (f"<table><tr><td>{'x' * 5000}<td>a<tr><td>b<td>c</table>", f"{'x' * 5000}  a\nb{' ' * 121}c"),
])
def test_tables_keep_columns_and_blocks(page, text):
    assert html_text.visible_text(page) == text


@pytest.mark.parametrize(("page", "text"), [
    ("a<details><summary>more</summary>no<p>no<summary>no</summary></details>b", "a\nmore\nb"),
    ("<details open><summary>more</summary>one<p>two</details>", "more\none\n\ntwo"),
    ("<details style='display:none'><summary>no</summary></details>a", "a"),
    ("<div hidden><details><summary>no</summary></details></div>a", "a"),
    ("<p style='visibility:hidden'>no <b style='visibility: Visible'>one</b> no</p>", "one"),
    ("<p style='display:none'>no <b style='visibility:visible'>no</b></p>a", "a"),
    ("<p style='backface-visibility:hidden'>one</p><p style='display:none;display:block'>two</p>", "one\n\ntwo"),
])
def test_hidden_parts_of_pages(page, text):
    assert html_text.visible_text(page) == text
