"""Near duplicates, scoring, main text, language and toxicity on small made-up rows."""

from __future__ import annotations

import collections
import math
import random

import pytest

from advertlake.llm import katz, language, main_text, near_duplicates, toxicity

SCHEMA = "doc_id long, text string, n long"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies with a word changed, exact copies, short, empty and null ones."""
    draw = random.Random(3)
    made: list[str | None] = [None, "", "  ", "one two", "One two", "a b c d e"]
    for _ in range(12):
        words = [f"w{draw.randrange(60)}" for _ in range(draw.choice([30, 80]))]
        made.append(" ".join(words))
        for _ in range(draw.randrange(5)):
            copy = list(words)
            copy[draw.randrange(len(copy))] = "changed"
            made.append(" ".join(copy))
    return made + made[6:10]


def all_pairs(texts: list[str | None], width: int, percent: int) -> list[tuple[int, int]]:
    """Size and component of each text, from comparing every two."""
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set() for w in words]
    component = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return [(len(s), c) for s, c in zip(sets, component)]


def test_near_duplicates_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    found = near_duplicates.similar_components(docs, width=4, percent=85).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == all_pairs(texts, 4, 85)
    assert near_duplicates.similar_components(docs.limit(0)).count() == 0


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_links_close_to_the_threshold_are_kept(spark, width, percent):
    """Made-up copies that lose, gain or change so many words that about half of them just miss a link."""
    draw, made = random.Random(width), []
    for size in (24, 60, 150, 400):
        words = [f"w{size}_{i}" for i in range(size)]
        for _ in range(30):
            copy = words[draw.randrange(size // 8):size - draw.randrange(size // 8)]
            for _ in range(draw.randrange(1 + size // 40)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10**6)}"
            made.append(" ".join(copy + [f"y{draw.randrange(10**6)}" for _ in range(draw.randrange(1 + size // 12))]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(made)], SCHEMA)
    found = near_duplicates.similar_components(docs, width, percent).orderBy("doc_id").collect()
    expected = all_pairs(made, width, percent)
    assert [(r.n_shingles, r.component_id) for r in found] == expected
    assert 4 < len({c for _, c in expected}) < len(made)


def test_back_off_probabilities(spark, texts, monkeypatch):
    monkeypatch.setattr(katz, "KEYS", 50)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA)
    runs = {i: [*(t or "").lower().split(), ""] for i, t in enumerate(texts)}
    learnt = [i for i in runs if not katz.every_seventh(i)]
    one = collections.Counter(w for i in learnt for w in runs[i])
    two = collections.Counter(p for i in learnt for p in zip(["", *runs[i]], runs[i]))
    three = collections.Counter(t for i in learnt for t in zip(["", *runs[i]], runs[i], runs[i][1:]))
    keep = [katz.discounts([sum(v == k for v in c.values()) for k in range(1, 7)]) for c in (one, two, three)]
    total = sum(one.values())

    def cut(n: int, kept: list) -> float:
        return n * (kept[n] if n <= 5 else 1)

    single = {w: cut(n, keep[0]) / total for w, n in one.items()}
    unknown = 1 - sum(single.values())

    def chance(before: str, word: str) -> float:
        if before not in one:
            return single.get(word, unknown)
        after = {w: cut(n, keep[1]) for (v, w), n in two.items() if v == before}
        size = one[before] + (sum(after.values()) >= one[before] - 1e-9)
        if word in after:
            return after[word] / size
        return (size - sum(after.values())) / size / (1 - sum(single[w] for w in after)) * single.get(word, unknown)

    def longer(first: str, before: str, word: str) -> float:
        if (first, before) not in two:
            return chance(before, word)
        after = {w: cut(n, keep[2]) for (u, v, w), n in three.items() if (u, v) == (first, before)}
        size = two[first, before] + (sum(after.values()) >= two[first, before] - 1e-9)
        if word in after:
            return after[word] / size
        return (size - sum(after.values())) / size / (1 - sum(chance(before, w) for w in after)) * chance(before, word)

    for before in ["", "w1", "changed", "unseen"]:
        assert abs(sum(chance(before, w) for w in [*one, "unseen"]) - 1) < 1e-9
    for first, before in [("", "one"), next(p for p in two if "" not in p), ("unseen", "w1")]:
        assert abs(sum(longer(first, before, w) for w in [*one, "unseen"]) - 1) < 1e-9
    for row in katz.score_corpus(docs, katz.every_seventh).collect():
        run = runs[row.doc_id]
        each = [chance("", run[0]), *(longer(*t) for t in zip(["", *run], run, run[1:]))]
        assert row.score == pytest.approx(sum(map(math.log10, each)))
        assert (row.n_tokens, row.train_tokens) == (len(run), total)


def test_main_text(spark):
    pages = [
        (1, "http://a.org/x/1", "<body><nav>Menu</nav><article><h1>T &amp; t</h1><p>One\n two<br>three<p>Four</article><div class='comments'>No</div>"),
        (2, "http://a.org/x/2", "<div>Site line</div><p>Own text</p><div>All rights</div>"),
        (3, "http://a.org/x/3", "<div>Site line</div><p>Other text</p><script>var t='</p>'</script><div>All rights</div>"),
        (4, None, None),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    found = {r.page_id: r.text for r in main_text.extract_main_text(df).collect()}
    assert found[1] == "T & t\nOne two three\nFour"
    assert found[4] == ""
    assert {2, 3} <= found.keys()
    near = main_text.page_blocks(pages[2][2])
    assert main_text.own_text(main_text.page_blocks(pages[1][2]), near) == "Own text"


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(1)
    for _ in range(200):
        a, b = ([draw.choice("abcd") for _ in range(draw.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert len(main_text.shared_lines(a, b)) == best[-1][-1]


def test_language_evidence(spark):
    english, french = "the weather was there with them and other things", "le temps est avec les autres choses que nous avons"
    rows = [(i, (english, french)[i % 2], ("en", "fr")[i % 2], "org", "h", "h") for i in range(60)]
    rows += [(100, english, None, None, None, None), (101, None, None, None, None, None), (102, "123", "en", "org", "h", "h")]
    df = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string, domain string")
    found = {r.id: r for r in language.identify(df).collect()}
    assert all(found[i].language == ("en", "fr")[i % 2] and found[i].accepted for i in range(60))
    assert found[100].language == "en" and found[100].accepted
    assert not found[101].accepted and not found[102].accepted
    assert language.identify(df.limit(0)).count() == 0


def test_texts_in_no_declared_language_are_not_accepted(spark):
    """Made-up sentences; the last ones are Polish, Russian, Chinese and random letters."""
    draw = random.Random(6)
    words = {"en": "the weather was there with them and other things", "fr": "le temps est avec les autres choses que nous avons"}
    rows = [(i, " ".join(draw.choices(words[name].split(), k=20)), name if i % 3 else None) for i in range(120) for name in [("en", "fr")[i % 2]]]
    other = [
        "Wczoraj wieczorem poszliśmy do kina, żeby zobaczyć nowy film o podróży w kosmos.",
        "Вчера вечером мы пошли в кино, чтобы посмотреть новый фильм.",
        "昨天晚上我们去电影院看了一部关于太空旅行的新电影。", "xqzvk jwpfh gzzkq vbxnm qwrtp lkjhg zxcvb",
    ]
    rows = [(i, text, name, None, "h", "h") for i, text, name in [*rows * 20, *((200 + i, text, None) for i, text in enumerate(other))]]
    df = spark.createDataFrame(rows, "id long, text string, declared string, suffix string, host string, domain string")
    found = {r.id: r for r in language.identify(df).collect()}
    assert all(found[i].language == ("en", "fr")[i % 2] and found[i].accepted for i in range(120))
    assert not any(found[200 + i].accepted or found[200 + i].language for i in range(4))


def test_disguised_words_are_restored_and_scored(spark):
    """Made-up texts; a mild insult stands for what labels call toxic."""
    draw = random.Random(4)
    plain = ["window", "garden", "letter", "morning", "music", "street", "bottle", "candle"]
    rows = [(i, " ".join([*draw.choices(plain, k=9), *(["blockhead"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.train(docs.select("id", "text"), docs.select("id", "toxic"))
    odd = ["you bl0ckhead", "bloooockhead", "b.l.o.c.k.h.e.a.d", "b l o c k h e a d", "garden street", "", None]
    scored = toxicity.score_texts(spark.createDataFrame(list(enumerate(odd)), "id long, text string"), model)
    assert [r.predicted for r in scored.orderBy("id").collect()] == [1, 1, 1, 1, 0, 0, 0]


def test_weights_count_every_labelled_text(spark):
    """Made-up texts; a mild insult stands for what labels call toxic."""
    n = 60_000
    docs = spark.range(n).selectExpr("id", "if(id % 4 = 0, 'garden blockhead', 'garden window') as text", "int(id % 4 = 0) as toxic")
    model = toxicity.train(docs.select("id", "text"), docs.select("id", "toxic"))
    toxic, clean = n // 4, n - n // 4
    assert model.weights["^blockhead$"] == pytest.approx(math.log((toxic + 0.25) * (clean + 1) / (0.25 * (toxic + 1))), abs=1e-9)


@pytest.fixture(scope="module")
def insults(spark):
    """A model learnt from made-up texts, in which a mild insult stands for what labels call toxic."""
    draw = random.Random(5)
    plain = ["window", "garden", "letter", "morning", "music", "street", "bottle", "candle", "2024", "1999", "4711"]
    rows = [(i, " ".join([*draw.choices(plain, k=9), *(["idiot", "scum"] if i % 4 == 0 else [])]), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "id long, text string, toxic int")
    return toxicity.train(docs.select("id", "text"), docs.select("id", "toxic"))


@pytest.mark.parametrize("text", ["i d i o t", "i, d i o t.", "1 d 1 0 t", "i\u2003d\u2003i\u2003o\u2003t"])
def test_spelled_out_words_are_found_among_long_ones(insults, text):
    """Made-up texts."""
    around = "непереводимость достопримечательность " * 5
    assert insults.score(f"{around}{text} {around}".encode()) > 0.7
    assert insults.score(around.encode()) < 0.7


@pytest.mark.parametrize("text", ["1d107", "idi07", "iddiott", "s...c...u...m", "$cum", "1di0+"])
def test_every_disguise_is_decoded(insults, text):
    """Made-up disguises of the insults; numbers and common doubled letters are none."""
    assert insults.score(text.encode()) > 0.7
    assert max(map(insults.score, [b"1999", b"4711 2024", b"letter", b"bottle,street"])) < 0.7


@pytest.mark.parametrize("text", ["id iot", "you idi ot!", "ID  IOT", "sc um", "music,garden/" * 400 + "s" + "." * 700 + "cum"])
def test_cut_words_are_found(insults, text):
    """Made-up texts; pieces that do not follow one another are no word."""
    assert insults.score(text.encode()) > 0.7
    assert max(map(insults.score, [b"sc garden um", b"id", b"music id garden iot"])) < 0.7


def test_only_words_that_may_be_telling_are_decoded(insults, monkeypatch):
    """Made-up words with doubled letters, none of which shares a sequence with an insult."""
    decoded = []
    restore = toxicity.restore
    monkeypatch.setattr(toxicity, "restore", lambda run, model: decoded.append(run) or restore(run, model))
    fresh = toxicity.ToxicWords(insults.weights, insults.model, insults.slope, insults.middle)
    assert fresh.score(" ".join(f"{a}{b}{b}{a}" for a in "aeu" for b in "fghkln").encode()) < 0.7
    assert not decoded
    assert fresh.score(b"iddiott") > 0.7
    assert decoded == ["iddiott"]


@pytest.mark.parametrize("mark", [",", "/", "\u00a0"])
def test_words_late_in_a_run_without_spaces_are_decoded(insults, mark):
    """Made-up runs, also longer than what is decoded at once."""
    for many in (12, 3000):
        run = mark.join(["garden", "music"] * many)
        assert insults.score(f"{run}{mark}1d10t".encode()) > 0.7
        assert insults.score(run.encode()) < 0.7


@pytest.mark.parametrize("html, text", [
    ('<article><h2 id="how-to-search">How</h2><p>Look.</p></article>', "How\nLook."),
    ('<article><div class="long-form"><p>A story.</p></div></article>', "A story."),
    ('<body><section id="related-work"><p>Earlier work.</p></section><div class="site-nav">Menu</div><div class="cookie-notice">Yes</div></body>', "Earlier work."),
    ('<article><section id="notice"><p>Notice this.</p></section><div class="share-links">Share</div></article>', "Notice this."),
])
def test_names_that_only_mention_a_menu_or_form_keep_their_text(html, text):
    assert "\n".join(main_text.page_blocks(html).blocks) == text
