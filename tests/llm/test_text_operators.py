"""Text preparation operators against brute-force readings of small tables.

All texts are made up for these tests.
"""

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from scriptorium.llm import bpe, chat, fingerprints, language_model, mixing, quality, repeats, similarity
from scriptorium.llm.pages import main_text
from scriptorium.sources.tables import load_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string, token int"


def _texts():
    rng = random.Random(3)
    words = ["la", "sala", "Archivio", "carta", "legge", "mappa", "però", "anno", "1650", "stampa", "e", "di"]
    base = " ".join(rng.choice(words) for _ in range(120))
    near = base.replace("mappa", "mappe", 2)
    other = " ".join(rng.choice(words) + str(rng.randint(0, 99)) for _ in range(90))
    return [base, near, base, None, "", " \n\t", "sala", "Sala", other, other[:300] + " " + base[:200],
            "x" * 3000, "#%& " * 40, "STOP!! " * 50, other.upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, ["a", "b", None][i % 3], len(t or ""), "clash", i) for i, t in enumerate(_texts())]
    rows += [rows[0], (None, _texts()[0], "it", "a", 1, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _similar_by_all_pairs(texts):
    """Number of shingles and smallest linked document of each text."""
    sets = []
    for text in texts:
        w = _words(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = list(range(len(sets)))
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_similar_groups_equal_all_pairs(docs, empty):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similarity.similar_groups(docs).collect()}
    assert {g for g in got if g[0] is not None} == _similar_by_all_pairs(_texts())
    assert similarity.similar_groups(empty).count() == 0


@pytest.mark.parametrize("part", [similarity.PART, 300])
def test_similar_groups_near_the_threshold(spark, monkeypatch, part):
    """Versions of a few texts, most of them just similar enough or just not, compared in one part and in several."""
    monkeypatch.setattr(similarity, "PART", part)
    rng, texts = random.Random(5), []
    for base in ([f"{b}w{k}" for k in range(80)] for b in "abc"):
        for _ in range(40):
            words = list(base)
            for k in rng.sample(range(80), rng.randint(0, 4)):
                words[k] = rng.choice(["x", "y", f"z{rng.random()}"])
            texts.append(" ".join(words[rng.randint(0, 6):]))
    rng.shuffle(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in similarity.similar_groups(rows).collect()}
    assert got == _similar_by_all_pairs(texts)


def test_one_of_each_group_keeps_columns(docs):
    left = similarity.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert {1, 2, 7}.isdisjoint(r.doc_id for r in left.collect())


def test_repeats_equal_position_by_position_search(docs, empty):
    texts = {i: (t or "").encode() for i, t in enumerate(_texts())}
    for row in repeats.cut_repeats(docs.filter("doc_id is not null")).collect():
        data, gone = texts[row.doc_id], set()
        for p in range(len(data) - 49):
            if any(data[p:p + 50] in texts[j] for j in range(row.doc_id)):
                gone.update(range(p, p + 50))
        assert row._kept == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (row._removed, row._spans) == (len(gone), sum(k - 1 not in gone for k in gone))
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    assert repeats.without_repeats(empty).count() == 0


def test_repeats_sort_only_places_that_may_still_be_equal(monkeypatch):
    rng = np.random.default_rng(5)
    letters = rng.integers(97, 123, 40_000, np.uint8).tobytes()
    texts, docs = [letters[:20_000], letters[20_000:], letters[5_000:5_060]], np.array([7, 3, 5])
    want = np.repeat(docs, [19_951, 19_951, 11])
    want[5_000:5_011] = 5
    placed = []
    monkeypatch.setattr(np, "argsort", lambda x, *a, sort=np.argsort, **k: placed.append(len(x)) or sort(x, *a, **k))
    found = repeats.first_documents(texts, docs)
    assert np.concatenate([np.atleast_1d(x) for x in found]).tolist() == want.tolist()
    assert sum(placed) < 1.5 * len(letters)


def test_quality_measures_and_verdict(docs, empty):
    for row in quality.measure(docs).collect():
        words, lines = _words(row.text), [x for x in (row.text or "").split("\n") if _words(x)]
        runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    kept = quality.keep_good(docs)
    assert {r.doc_id for r in kept.collect()} == {None, 0, 1, 2, 8, 9, 13}
    assert kept.columns == docs.columns and quality.keep_good(empty).count() == 0


def test_quality_rejects_stutter_repeated_lines_and_odd_words(spark):
    clean = " ".join(f"parola{i}" for i in range(60))
    rows = [(clean, None), (" ".join(w for i in range(9) for w in [f"voce{i}"] * 7), "stutters"),
            ("\n".join(["Torna su"] * 6 + [clean] + ["Torna su"] * 3), "repeats_lines"),
            (" ".join(f"{i:x}" for i in range(60)), "odd_word_length"),
            (" ".join(f"{i}" * 12 for i in range(10, 50)), "odd_word_length")]
    table = spark.createDataFrame(rows, "text string, expected string")
    found = quality.first_rejection(quality.RULES, table.text)
    assert [r.found for r in table.select(found.alias("found")).collect()] == [r[1] for r in rows]


def test_quality_rules_agree_with_labelled_documents(spark, sf001):
    labelled = load_table(spark, sf001, "documents").join(load_table(spark, sf001, "labels"), "doc_id")
    found = labelled.select("quality", quality.first_rejection(quality.RULES, labelled.text).alias("found")).collect()
    assert {r.found for r in found if r.quality == 1} <= {None, "too_short", "repeats_itself"}
    assert all(r.found for r in found if r.quality == 0)


def test_mix_meets_targets_and_agrees_on_rerun(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 1000)], "source string, source_size long")
    target = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert target["b"] == pytest.approx(30) and target["a"] == pytest.approx(1980 * 5 / 6)
    pieces, placed = mixing.mix_sources(docs)
    taken = {}
    for r in pieces.collect():
        taken[r.doc_id, r.copy] = taken.get((r.doc_id, r.copy), 0) + r.n_words
    sized = {(r.doc_id, r["copy"]): r["size"] for r in placed.collect()}
    assert all(n <= 3 * sized[k] for k, n in taken.items())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and sorted(map(repr, mixed.collect())) == sorted(map(repr, mixed.collect()))
    assert sum(len(_words(r.text)) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mixed_documents(empty).count() == 0


def test_chat_reads_back_what_was_formatted(spark):
    rows = [(1, 0, "user", "a <|im_end|>\n b"), (1, 1, "assistant", r"x <\|im_sep|> <\\| <"), (1, 1, "assistant", None),
            (1, None, None, "late"), (2, 5, "assistant", ""), (None, 0, "user", "<|im_start|>user\n")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(table)
    got = {r.conv_id: r for r in out.select("conv_id", chat.read_turns(out.formatted).alias("turns"),
                                            chat.learned_text(out.segments).alias("learned")).collect()}
    assert [tuple(t) for t in got[1].turns] == [
        ("user", rows[0][3]), ("assistant", ""), ("assistant", rows[1][3]), ("", "late")]
    assert got[1].learned == rows[1][3]
    assert [tuple(t) for t in got[None].turns] == [("user", "<|im_start|>user\n")]
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_fingerprints_fall_with_edits(spark):
    base = " ".join(f"parola{i * 37 % 211}" for i in range(400))
    rows = [(base, base), (base, base[:-200] + " fine" * 40), (base, " ".join(reversed(base.split()))),
            ("", None), ("", base), ("breve", "breve")]
    table = spark.createDataFrame(rows, "a string, b string")
    like = [r[0] for r in table.select(fingerprints.likeness(
        fingerprints.fingerprint(table.a), fingerprints.fingerprint(table.b))).collect()]
    assert like[0] == like[3] == like[5] == 1.0 and like[4] == 0.0
    assert 0.3 < like[1] < 1.0 and like[2] < like[1]


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, empty):
    rng = random.Random(5)
    line = "il catalogo descrive le carte della sala grande".split()
    rows = [(i, " ".join(line * 3 + [rng.choice("abcdefgh") for _ in range(20)])) for i in range(60)] + [(99, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = language_model.score_texts(table, table.doc_id % 10 == 0).collect()
    assert all(r.score > r.base_score for r in got if r.held_out)
    assert next(r.n_tokens for r in got if r.doc_id == 99) == 1
    assert language_model.score_texts(empty, empty.doc_id % 10 == 0).count() == 0


def test_language_model_uses_contexts_of_more_than_two_words(spark):
    rng = random.Random(8)
    # "uno" and "due" depend on the third word before them, "tre" and "sei" on the second.
    phrases = ["rosso sala grande uno", "verde sala grande due", "blu carta tre", "nero carta sei"]
    rows = [(i, " ".join(rng.choice(phrases) for _ in range(10))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = [r.score for r in language_model.score_texts(table, table.doc_id % 10 == 0).collect() if r.held_out]
    # Ten free choices among four phrases and the end cost about 7.5; guessing "uno" or "due" would cost 1.5 more.
    assert sum(got) / len(got) > -8.2


def _tree_scores(texts, held_out):
    """The word suffix tree over plain dictionaries."""
    tokens = [["<s>", *(text or "").lower().split(), "</s>"] for text in texts]
    learned = [t for i, t in enumerate(tokens) if not held_out(i)]
    words = Counter(w for t in learned for w in t[1:])
    total = sum(words.values())
    chance = {(i, j): ((words[w] - 0.75) if words[w] else 0.75 * len(words)) / total
              for i, t in enumerate(tokens) for j, w in enumerate(t) if j}
    for length in range(1, max(map(len, tokens))):
        after = {}
        for i, t in enumerate(tokens):
            for j in range(length, len(t)):
                after.setdefault(tuple(t[j - length:j]), []).append((i, j))
        retained = False
        for places in after.values():
            count = Counter(tokens[i][j] for i, j in places if not held_out(i))
            seen = count.total()
            if seen < 2:
                continue
            before = {tokens[i][j]: chance[i, j] for i, j in places}
            if length == 1:  # a word seen once counts as seldom as the discount
                before = {w: max(words[w] - 0.75, 0.75) / total for w in before}
            if sum(n * math.log(n / seen / before[w]) - 8 for w, n in count.items()) > 0:
                retained = True
                for i, j in places:
                    chance[i, j] = (count[tokens[i][j]] + 2 * chance[i, j]) / (seen + 2)
        if length > 1 and not retained:
            break
    return [sum(math.log10(chance[i, j]) for j in range(1, len(t))) for i, t in enumerate(tokens)]


def test_language_model_finds_long_contexts_in_few_rounds(spark, monkeypatch):
    rng = random.Random(3)
    # The passage begins at any of its words, and its last word depends on where: every length tells something.
    passage = [f"parola{i}" for i in range(40)]
    texts = [" ".join([f"inizio{i % 40}", *passage[i % 40:], f"fine{i % 40}", *(rng.choice("abcdefgh") for _ in range(i % 7))])
             for i in range(600)] + ["", None, "Inizio3 parola3"]
    rounds = []
    monkeypatch.setattr(language_model, "materialize", lambda df, store=language_model.materialize: rounds.append(1) or store(df))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(table, table.doc_id % 11 == 0).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(_tree_scores(texts, lambda i: i % 11 == 0), rel=1e-5)
    assert len(rounds) < 16


def test_encoding_equals_the_tokenizers_library(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    codec, library = bpe.BytePairCodec(bpe.read_definition(path)), tokenizers.Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = [t or "" for t in _texts()] + ["".join(rng.choice(
        ["a", "aa", "é", "Σ", "!", "'s", "1", " ", "\n", "漢", "😀", "\x1c", "<|endoftext|>"]) for _ in range(n)) for n in range(150)]
    for text in texts:
        ids = codec.encode(text)
        want = library.encode(text, add_special_tokens=False).ids
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == want
        assert codec.token_text(ids) == library.decode(want, skip_special_tokens=False)
    assert "".join(codec.decode(codec.encode("Perché no 😀"))).split() == ["perché", "no", "😀"]
    definition = bpe.read_definition(path)
    assert bpe.encode_texts(docs, definition).columns == [*docs.columns, "token_ids"]
    assert bpe.encode_texts(empty, definition).count() == 0


def test_encoder_looks_up_few_tokens_per_word():
    class Counted(dict):
        asked = 0

        def __contains__(self, token):
            self.asked += 1
            return super().__contains__(token)

    codec = bpe.BytePairCodec(bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    tokens = codec.transducer.halves = Counted(codec.transducer.halves)
    rng = random.Random(4)
    words = ["".join(rng.choice(["th", "er", "ing", "tion", "a", "on", "st"]) for _ in range(5)) for _ in range(300)]
    codec.encode(" ".join(words))
    assert tokens.asked < 1.5 * sum(map(len, words))


def test_encoder_searches_known_words_and_beginnings_only_once():
    codec = bpe.BytePairCodec(bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    first = codec.encode("Low, é \n lower")
    codec._word = None  # nothing new needs the pattern
    assert codec.encode("Low,\u2003é lower") == first
    codec.transducer.split("thingstation")
    codec.transducer.lengths = {tail: n for tail, n in codec.transducer.lengths.items() if tail.endswith("</w>")}
    assert "".join(codec.transducer.split("thingstations")) == "thingstations</w>"


def test_long_words_are_encoded_in_parts_as_in_one():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    codec, library = bpe.BytePairCodec(bpe.read_definition(path)), tokenizers.Tokenizer.from_file(path)
    rng = random.Random(6)
    for size in (1, 2, 3, 4, 5, 99, 100, 101, 400, 5000):
        word = "".join(rng.choice("abinthere") for _ in range(size))
        want = library.encode(word, add_special_tokens=False).ids
        assert codec.encode(word) == b"".join(i.to_bytes(4, "little") for i in want)


def test_main_text_leaves_out_what_surrounds_the_article():
    page = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li>Menu</li></ul></nav>"
            "<div class='ad'>Buy now</div><article><h1>Title &amp; more</h1><p><b>First\n  part.<br><p>Second &eacute;.</p><p>No.</p>"
            "<div class='comments'><p>I like it</p></div></article><aside>See also</aside><footer>(c)</footer>")
    assert main_text(page) == "Title & more\n\nFirst part.\n\nSecond é.\n\nNo."
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == ""


def test_main_text_keeps_all_sections_of_an_article():
    long, short = "carta antica " * 115, "nota breve " * 18
    sections = (f"<section>{f'<p>{long}</p>' * 10}</section><section><h2>Notes</h2>{f'<p>{short}</p>' * 12}</section>")
    links = "<ul>" + "<li><a href='/x'>Another page of this site</a></li>" * 9 + "</ul>"
    want = "\n\n".join(["Title", *[long.strip()] * 10, "Notes", *[short.strip()] * 12])
    for around in ("<article>{}</article>", "<main>{}</main>", "<div>{}</div>"):
        article = around.format(f"<h1>Title</h1>{sections}")
        assert main_text(f"<body><div>Site name</div>{article}<div>{links}</div><div>All rights reserved</div></body>") == want
    assert main_text(f"<h1>Title</h1>{sections}") == want


ARTICLE = "".join(f"<p>{'Il ponte sul fiume fu costruito in pietra da maestri venuti dalla valle. ' * 4}{i}</p>" for i in range(5))
SIDE = "<div class='sidebar'><p>Altri articoli e notizie che non parlano del ponte, con molte parole da leggere.</p></div>"


@pytest.mark.parametrize("start, end", [
    ("<div class='content with-sidebar'>", "</div>"), ("<div class='layout no-sidebar'>", "</div>"),
    ("<div class='wrapper has-menu'>", "</div>"), ("<form action='/'>", "</form>"), ("<div id='page-menu'><main>", "</main></div>"),
    ("<div class='widget'>", "</div>")])
def test_frames_with_misleading_names_keep_their_article(start, end):
    # Made-up pages: real sidebars, menus and comments stay out.
    comments = "<div class='comments'>" + "<p>Che bel ponte, ci sono stato anch'io e lo ricordo molto bene.</p>" * 40 + "</div>"
    html = f"<html><body>{start}{ARTICLE}{SIDE}<ul class='menu'><li>Home</li></ul>{end}{comments}</body></html>"
    assert main_text(html).split("\n\n") == [p.removeprefix("<p>") for p in ARTICLE.split("</p>")[:-1]]


def test_extracted_table(spark):
    from scriptorium.llm.pages import extract_text
    rows = [(1, f"<body>{ARTICLE}</body>", "old"), (2, None, "old"), (3, "", None), (None, "<p>ciao  &amp;\n te</p>", "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert got[1].count("\n\n") == 4 and got[2] == got[3] == "" and got[None] == "ciao & te"
    assert extract_text(pages.limit(0)).collect() == []


def test_mix_gives_every_source_its_target(spark):
    # Made-up sources in order of their names, so the small ones have the weights 5, 2 and 1.
    sizes = {"a": [10], "b": [70], "c": [20], "d": [4000, 1, 0], "e": [9000], "f": [0], None: [300]}
    rows = [(i, " ".join(["parola"] * n), source) for i, (source, n) in enumerate((s, n) for s, own in sizes.items() for n in own)]
    pieces, placed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = {r.doc_id: r.n for r in pieces.groupBy("doc_id").agg({"n_words": "sum"}).toDF("doc_id", "n").collect()}
    got, target = {}, {}
    for r in placed.collect():
        got[r.source] = got.get(r.source, 0) + taken.get(r.doc_id, 0)
        target[r.source] = r.target
        assert taken.get(r.doc_id, 0) <= 3 * r.size
    assert (target["a"], target["b"], target["c"]) == (30, 210, 60)
    assert all(abs(got[s] - target[s]) <= max(3, 0.02 * target[s]) for s in sizes)
