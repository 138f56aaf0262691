"""Each operator against a plain version of itself, on small texts made up for the
tests: repeated, empty, null and odd ones among them."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgermart.llm import (
    decontamination,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    page_text,
    quality_model,
    quality_rules,
    repeated_passages,
    token_store,
)
from ledgermart.llm.tokenization import TextEncoder

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, path string"


def _tokenizer(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _made_texts(seed=5, many=60):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    line = " ".join(word() for _ in range(40))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(many)]
    texts += [f"{texts[0]} {line}", f"{line}\n{texts[1]}", line, line, "x " * 90, None, "", " \t\n", "a  b　c"]
    base = [word() for _ in range(150)]
    for changes in range(90):  # a crowd of near copies
        copy = list(base)
        for _ in range(changes % 9):
            copy[rng.randrange(150)] = word()
        texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "extra") for i, t in enumerate(_made_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoder_equals_the_tokenizer():
    rng = random.Random(2)
    letters = " \n\t'sab12,.!é½_́　\x1c<|>=İ\xa0"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 30))) for _ in range(3000)]
    # made-up texts that spell out the tokenizers' own markers
    marks = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", " ", "end", "\n", "'s", "é"]
    texts += ["".join(rng.choice(marks) for _ in range(rng.randint(1, 8))) for _ in range(1000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(_tokenizer(name))
        got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(texts)]
        plain = Tokenizer.from_str(_tokenizer(name))
        assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_store_round_trip(spark, docs, nothing, tmp_path):
    json = _tokenizer("word_bpe_49k.json")
    plain, start, want = Tokenizer.from_str(json), 0, []
    for doc, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 1]
        want.append((doc, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    token_store.write_token_store(docs, str(tmp_path / "store"), json, end_id=1)
    got = token_store.read_token_store(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [(*r[:3], bytes(r.ids)) for r in got] == want
    one = token_store.read_documents(spark, str(tmp_path / "store"), [7]).collect()
    assert [(r.doc_id, bytes(r.ids)) for r in one] == [(7, want[7][3])]
    token_store.write_token_store(nothing, str(tmp_path / "empty"), json, end_id=1)
    assert token_store.read_token_store(spark, str(tmp_path / "empty")).count() == 0


def test_packing_plan_places_every_piece_once():
    rng = random.Random(1)
    for _ in range(200):
        length = rng.randint(5, 40)
        counts = {rng.randint(1, length): rng.randint(1, 9) for _ in range(rng.randint(0, 9))}
        placed, sequences = Counter(), defaultdict(list)
        for size, first, times, sequence, offset in packing.plan_packing(counts, length):
            assert first == placed[size]
            placed[size] += times
            for i in range(times):
                sequences[sequence + i].append((offset, size))
        assert placed == Counter(counts)
        for parts in sequences.values():
            end = 0
            for offset, size in sorted(parts):
                assert offset == end
                end += size
            assert end <= length


def test_packed_documents_are_whole(docs, nothing):
    json = _tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_str(json)
    pieces = defaultdict(list)
    for r in packing.pack_documents(docs, json, length=64).collect():
        pieces[r.doc_id].append(r)
    for r in docs.collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[r.doc_id], key=lambda p: p.piece)
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        assert sum(p.length for p in own) == len(ids) and all(p.length == 64 for p in own[1:])
        assert all(p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
                   for p in own)
    assert packing.pack_documents(nothing, json).count() == 0


@pytest.mark.parametrize("window", [5, 35])
def test_repeated_passages(docs, nothing, window):
    rows = [(r.doc_id, WORDS.findall(r.text or "")) for r in docs.collect()]
    seen = Counter(tuple(w[k:k + window]) for _, w in rows for k in range(len(w) - window + 1))
    want = []
    for doc, w in rows:
        gone = {i for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1
                for i in range(k, k + window)}
        want.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = repeated_passages.remove_repeated_passages(docs, window)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates(docs, nothing, n, percent):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    sets = {}
    for r in docs.collect():
        w = WORDS.findall((r.text or "").translate(lower))
        sets[r.doc_id] = {tuple(w[k:k + n]) for k in range(max(len(w) - n + 1, min(len(w), 1)))}
    label = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j]) if i < j else 0
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    got = near_duplicates.near_duplicate_groups(docs, n, percent)
    assert sorted(map(tuple, got.collect())) == sorted((i, len(s), label[i]) for i, s in sets.items())
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_the_map_of_shared_ngrams_grows_with_their_number():
    small, large = (near_duplicates._meeting_bits(ngrams, 80) for ngrams in (10**6, 10**9))
    assert small == near_duplicates.MEETING_BITS[0] < large == near_duplicates.MEETING_BITS[-1]


def test_language_identification(spark, nothing):
    rng = random.Random(3)
    sounds = {"aa": ["tion", "the", "ing"], "bb": ["keit", "sch", "ung"]}
    rows = [(i, " ".join(rng.choice(sounds[lang]) + rng.choice(sounds[lang]) for _ in range(30)), lang, "")
            for i, lang in enumerate(["aa", "bb"] * 100)]
    model = language_id.fit_language_model(spark.createDataFrame(rows[:150], SCHEMA))
    odd = [(900, None, None, ""), (901, "12 !?", None, ""), (902, "", None, "")]
    got = {r.doc_id: r for r in language_id.predict_language(
        spark.createDataFrame(rows[150:] + odd, SCHEMA), model).collect()}
    assert all(got[i].lang_pred == lang and 0.5 < got[i].score <= 1 for i, _, lang, _ in rows[150:])
    assert all(got[i].lang_pred == "und" and not got[i].accepted for i, *_ in odd)
    empty = language_id.fit_language_model(nothing)
    assert language_id.predict_language(spark.createDataFrame(rows[:3], SCHEMA), empty).where(
        "lang_pred = 'und'").count() == 3


def test_licences(spark):
    rows = [(1, "Under the MIT License; under the mit-license", None, ""), (2, None, None, ""),
            (3, "SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH x) AND Apache-2.0\ncc-by-nc", None, "")]
    got = {r.doc_id: r for r in license_scan.scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert tuple(got[1])[1:7] == (8, 2, 0, 4, "mit", "mit")
    assert tuple(got[2])[1:] == (0, 0, None, None, "", "", 0.0)
    assert (got[3].base_labels, got[3].labels) == ("cc-by-nc", "apache-2,cc-by-nc,gpl,mit")
    for line, labels in (("See the SPDX License Identifier list", ""), ("SPDX-License-Identifier: see below", ""),
                         ("SPDX-License-Identifier: EPL-2.0 */", "epl-2.0"), ("spdx-license-identifier:Zlib", "zlib"),
                         ("// SPDX-License-Identifier: LicenseRef-Own OR MIT", "licenseref-own,mit")):
        found = license_scan.scan_text(line, license_scan._automaton(license_scan.BASE_PHRASES))
        assert found[5] == labels, line
    assert license_scan.to_postfix("a OR b AND c WITH d") == ["a", "b", "c", "d", "with", "and", "or"]
    assert license_scan.evaluate(license_scan.to_postfix("(MIT AND")) == ({"mit"}, 1.0)


def test_benchmark_passages(spark):
    item = " ".join(f"w{i}" for i in range(30))
    parts = item.split()
    moved = " ".join(parts[15:] + ["and"] + parts[:15]).upper()
    rows = [(1, f"so {item}.", None, ""), (2, f"- {moved}!", None, ""), (3, " ".join(parts[:9]), None, ""),
            (4, None, None, ""), (5, "What now?", None, "")]
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "what now")], "item_id long, text string")
    texts = spark.createDataFrame(rows, SCHEMA)
    for block in (10, 1000):
        got = decontamination.find_benchmark_passages(texts, items, block_words=block).collect()
        assert sorted((r.doc_id, r.item_id, r.n_tiles) for r in got) == [(1, 7, 1), (2, 7, 2), (5, 10, 1)]


def _tiled(text, item, run):
    """(covered words, tiles) by looking for the longest free match again and again."""
    text_free, item_free, tiles = [True] * len(text), [True] * len(item), 0
    while True:
        best = (run - 1, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n]
                       and text_free[a + n] and item_free[b + n]):
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        n, a, b = best
        if n < run:
            return item_free.count(False), tiles
        text_free[a:a + n], item_free[b:b + n], tiles = [False] * n, [False] * n, tiles + 1


def test_tiles_equal_a_search_for_the_longest_match(spark):
    rng = random.Random(11)
    made = lambda longest: [rng.choice("abc") for _ in range(rng.randint(4, longest))]
    texts, items = {i: made(50) for i in range(12)}, {i: made(25) for i in range(8)}
    got = {(r.doc_id, r.item_id): (r.covered_words, r.n_tiles) for r in decontamination.find_benchmark_passages(
        spark.createDataFrame([(i, " ".join(w), None, "") for i, w in texts.items()], SCHEMA),
        spark.createDataFrame([(i, ", ".join(w)) for i, w in items.items()] * 2, "item_id long, text string"),
        min_coverage=0.01, block_words=60).collect()}
    want = {(i, j): _tiled(t, w, 4) for i, t in texts.items() for j, w in items.items()}
    assert got == {pair: found for pair, found in want.items() if found[1]}


def test_no_benchmark_items_match_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c d e", None, ""), (2, None, None, "")], SCHEMA)
    none = spark.createDataFrame([(1, None), (2, " ")], "item_id long, text string")
    assert decontamination.find_benchmark_passages(docs, none).count() == 0


def test_quality_model_learns(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        good = i % 4 > 0
        rows.append((i, " ".join(f"{rng.choice('abcdefgh') * 4}{'' if good else '***'}" for _ in range(50)), None, ""))
        labels.append((i, int(good)))
    docs = spark.createDataFrame([*rows, (900, None, None, "")], SCHEMA)
    known = spark.createDataFrame(labels[:300], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_model.score_quality(
        docs, quality_model.fit_quality_model(docs, known)).collect()}
    assert all(got[i].predicted == quality for i, quality in labels[300:]) and 0 <= got[900].score <= 1
    none = quality_model.fit_quality_model(docs, known.limit(0))
    assert quality_model.score_quality(docs, none).count() == 401


def test_quality_rules(spark, docs):
    labels = spark.createDataFrame([(0, 1), (1, None), (2, 0)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    for r in docs.collect():
        text = r.text or ""
        w = WORDS.findall(text)
        seen = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        twice = {i for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for i in range(k, k + 5)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        failed = len(w) < 10 or 100 * len(twice) > 20 * len(w)
        assert tuple(got[r.doc_id])[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
                                             len(lines) - len(set(lines)), len(twice), failed)
        assert got[r.doc_id].kept != failed  # three labels prove no cut-off


def test_page_text():
    page = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><div id="content"><article><h1>Head&amp;line</h1>
    <p>First  <b>bo</b>ld text that goes on for a while &lt;here&gt;.<p>Second paragraph, also long enough.
    <div class="ad">Buy</div></article><section class="comments"><p>I disagree with all of it.</p></section></div>
    <aside>More</aside><footer>Imprint</footer></body></html>"""
    assert page_text.main_text(page) == ("Head&line First bold text that goes on for a while <here>. "
                                         "Second paragraph, also long enough.")
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<nav>x</nav>") == ""
    assert page_text.main_text("<p>only") == "only"


def test_page_text_inside_elements_that_look_like_clutter():
    story = "<p>A first long paragraph of the story.</p><p>And a second one, as long as that.</p>"
    want = "A first long paragraph of the story. And a second one, as long as that."
    comments = f"<div class='comments'><article><p>{'I disagree. ' * 40}</p></article></div>"
    for page in (f"<div class='content-sidebar-wrap'><main>{story}</main></div>",
                 f"<div class='has-sidebar'><nav>Menu</nav><article>{story}</article></div><aside>More</aside>",
                 f"<form action='/'><div class='nav'><a href='/'>Home</a></div><div>{story}</div></form>",
                 f"<html><head><title>Title</title><body><div>{story}</div></body></html>",
                 f"<html><head><title>Title</title><div>{story}</div></html>",
                 f"<article>{story}</article>{comments}",
                 f"<main>{story}{comments}</main>"):
        assert page_text.main_text(page) == want, page


@pytest.mark.parametrize("names, stays", [
    ("id='related-work'", True), ("class='section social-history'", True), ("class='notice-of-appeal'", True),
    ("class='related-posts'", False), ("class='share-bar'", False), ("id='comments'", False),
    ("class='box ad-slot'", False), ("class='social-history' hidden", False)])
def test_sections_of_articles_go_only_if_their_whole_name_is_clutter(names, stays):
    story = "<p>A first long paragraph of the story, with a few more words in it.</p>"
    part = "Others have looked at this before, and came to the same end."
    text = page_text.main_text(f"<body><article>{story}<section {names}><p>{part}</p></section>{story}</article></body>")
    assert (part in text) == stays and text.count("first long paragraph") == 2
    links = "<a href='/1'>Another story</a> <a href='/2'>And one more</a>"
    text = page_text.main_text(f"<article>{story}<div {names}>{links}</div>{story}</article>")
    assert "Another" not in text


def test_token_store_splits_crowds_of_copies(spark, tmp_path, monkeypatch):
    """Copies compress to almost nothing; what one segment unpacks to is bounded all the same."""
    monkeypatch.setattr(token_store, "IDS_BYTES", 4000)
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('one line for all ', 50) as text").coalesce(1)
    path = str(tmp_path / "copies")
    token_store.write_token_store(docs, path, _tokenizer("word_bpe_49k.json"), end_id=1)
    segments = spark.read.parquet(f"{path}/segments").collect()
    assert all(2 * sum(s.n_tokens) <= 4000 for s in segments)
    rows = token_store.read_token_store(spark, path).orderBy("doc_id").collect()
    assert [r.start for r in rows] == [r.doc_id * 201 for r in rows] and len(rows) == 300
