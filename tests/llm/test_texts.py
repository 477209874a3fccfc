"""Text operators against brute force, round trips and held-out labels, on made-up texts."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from depthbook.llm import bpe, host_rules, mixing, page_text, quality, simhash, token_files, toxicity

DOCS = "doc_id bigint, text string, lang string, source string, n_words string, score string"
LONG = "word " * 30_000 + "x" * 5_000
ODD_TEXTS = [None, "", " \t\n", "one", "It's  ÜBER cool\x1c 12½ <|endoftext|> ok", "a b c a b c a b c", LONG,
             "# * $ %\nsame line\nsame line\n\nsame line", "漢字 👩‍👩‍👧 ́e İstanbul ΟΔΟΣ", "one"]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column but the id, empty, very long and repeated texts, and clashing extra columns."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "s", "clash", None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCS)


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_bpe_equals_the_library_and_decodes(odd):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = by_id(odd.select("doc_id", bpe.encode("text").alias("ids")).select("doc_id", "ids", bpe.decode("ids").alias("back")))
    for i, text in enumerate(ODD_TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids and found[i]["back"] == library.decode(ids, skip_special_tokens=False)


def test_token_files_give_back_every_record_in_order(spark, odd, tmp_path):
    data, library = str(tmp_path / "data"), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    token_files.write_token_files(odd, data)
    index = token_files.write_index(spark, data, str(tmp_path / "index"))
    start, found = 0, by_id(index)
    for i, text in enumerate(ODD_TEXTS):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[i]["start"], found[i]["n_tokens"], found[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    picked = by_id(token_files.read_tokens(spark, index.where("doc_id in (3, 5)")))
    assert picked[3]["ids"] == [*library.encode("one", add_special_tokens=False).ids, 2] and set(picked) == {3, 5}
    assert token_files.read_tokens(spark, index.where("doc_id = 77")).count() == 0


def test_shuffled_reads_leave_other_files_alone(spark, odd, tmp_path):
    data = str(tmp_path / "data")
    token_files.write_token_files(odd.repartition(4), data)
    index = token_files.write_index(spark, data, str(tmp_path / "index"))
    wanted = index.where("doc_id = 3").first()["file"]
    for file in (tmp_path / "data").glob("part-*"):
        if not wanted.endswith(file.name):
            file.write_bytes(b"made-up damage")
    assert [r["doc_id"] for r in token_files.read_tokens(spark, index.where("doc_id = 3")).collect()] == [3]


def test_a_damaged_record_is_noticed():
    good = token_files.record(b"12345678ab")
    assert bytes(token_files.read_record(memoryview(good), 0)[0]) == b"12345678ab"
    for place in range(len(good)):
        with pytest.raises(ValueError):
            token_files.read_record(memoryview(good[:place] + bytes([good[place] ^ 1]) + good[place + 1:]), 0)


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(odd):
    found = by_id(simhash.near_duplicate_groups(odd))
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == {i: brute_fingerprint(t) for i, t in enumerate(ODD_TEXTS)}
    assert [found[i]["component_id"] for i in (0, 1, 2, 3, 9)] == [0, 0, 0, 3, 3]
    assert sorted(r["doc_id"] for r in simhash.without_near_duplicates(odd).collect()) == [0, 3, 4, 5, 6, 7, 8]
    assert simhash.near_duplicate_groups(odd.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_what_brute_force_connects(spark, distance):
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    low = [centre ^ i for i in range(700)] if distance == 2 else []  # a bucket too large for pairs
    prints = {*low, *(rng.getrandbits(64) for _ in range(50))}
    for base in list(prints)[:60]:
        prints.add(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    links = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint bigint"), distance)
    components = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    root = {p: p for p in signed}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in signed:
        for b in signed:
            if a < b and ((a ^ b) % 2**64).bit_count() <= distance and find(a) != find(b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    assert {p: components.get(p, p) for p in signed} == {p: find(p) for p in signed}


def test_rules_equal_brute_force(odd):
    found = by_id(host_rules.judged_documents(odd))
    for i, text in enumerate(ODD_TEXTS[:6] + ODD_TEXTS[7:]):
        i += i > 5
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[j:j + 5]) for j in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {k for j, w in enumerate(windows) if times[w] > 1 for k in range(j, j + 5)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
    assert found[7]["n_dup_lines"] == 2 and found[7]["n_symbols"] == 4 and [i for i, r in found.items() if r["kept"]] == [7]


def test_a_bad_host_takes_its_good_documents_along(spark):
    fine = " ".join(f"w{i}" for i in range(20))
    rows = [(i, fine if host == "good" or i % 20 == 0 else "short", host) for host in ("good", "bad") for i in
            (range(100) if host == "good" else range(100, 200))] + [(200, fine, "new"), (201, fine, None)]
    kept = by_id(host_rules.judged_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
    assert kept[5]["kept"] and kept[200]["kept"] and kept[201]["kept"]
    assert not kept[100]["base_failed"] and not kept[100]["kept"]


def test_rows_without_an_id_of_their_own_are_judged_and_kept_once(spark):
    fine, other = (" ".join(f"{w}{i}" for i in range(30)) for w in "ab")
    rows = [(None, fine), (None, "short"), (1, other), (1, other), (1, "short"), (2, other)]
    docs = spark.createDataFrame([(i, t, f"s{n}", n) for n, (i, t) in enumerate(rows)], "doc_id bigint, text string, source string, host int")
    good = corpus_pipeline.keep_good_texts(spark, docs, "")
    assert good.columns == docs.columns
    assert sorted(r["host"] for r in good.collect()) == [0, 2, 3, 5]
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r["text"], r["doc_id"] or 0) for r in left.collect()) == [(fine, 0), (other, 1), ("short", 1)]


def labelled_texts(spark, spoil, label):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    rows = []
    for i in range(400):
        text = [rng.choice(words) for _ in range(rng.randint(20, 120))]
        bad = i % 4 == 0
        rows.append((i, " ".join(spoil(text, rng) if bad else text), int(bad)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, bad int")
    return docs.select("doc_id", "text"), docs.select("doc_id", F.col("bad").alias(label) if label == "toxic" else (1 - F.col("bad")).alias(label)), rows


def test_quality_ranks_held_out_documents(spark, odd):
    docs, labels, rows = labelled_texts(spark, lambda text, _: [w + "###" for w in text], "quality")
    found = by_id(quality.scored(docs, labels, F.col("doc_id") % 5 != 0))
    assert all((found[i]["score"] >= quality.THRESHOLD) == (not bad) for i, _, bad in rows if i % 5 == 0)
    assert len(by_id(quality.scored(odd, labels.limit(0), F.lit(True)))) == len(ODD_TEXTS)


def test_toxicity_finds_held_out_passages(spark, odd):
    docs, labels, rows = labelled_texts(spark, lambda text, rng: text + ["vile" + rng.choice(["ness", "r", "st"])] + text, "toxic")
    net = toxicity.fit(docs, labels, F.col("doc_id") % 5 != 0)
    found = {r["doc_id"]: r["s"] for r in docs.select("doc_id", toxicity.toxicity("text", net).alias("s")).collect()}
    right = [(found[i] >= toxicity.THRESHOLD) == bool(bad) for i, _, bad in rows if i % 5 == 0]
    assert np.mean(right) > 0.95
    late = spark.createDataFrame([(LONG + " vileness",), (LONG,)], "text string").select(toxicity.toxicity("text", net)).collect()
    assert late[0][0] > late[1][0]
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity("text", net)).collect())


def test_mix_shares_shortages_among_siblings_first(spark):
    rows = [(i, "word " * 10, "a", "small" if i < 10 else "large") for i in range(100)] + [(i, "word " * 10, "b", "only") for i in range(100, 200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    weights = {("lang", "a"): 1, ("lang", "b"): 1, ("source", "small"): 9, ("source", "large"): 1}
    read = {r["source"]: r["n"] for r in mixing.mixed(docs, levels, weights).groupBy("levels.source").agg(F.sum("n_tokens").alias("n")).collect()}
    # small can fill 400 of its 900 tokens; its sibling takes the other 500 on top of its own 100.
    assert read == {"small": 400, "large": 600, "only": 1000}


def test_languages_without_a_weight_share_with_the_named_ones(spark):
    langs = {"en": 300, "de": 50, "fr": 50, None: 150, "nl": 50}
    rows = [(f"{lang}{i}", "word " * 100, lang, "s") for lang, n in langs.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")
    mix = mixing.mixed(docs, mixing.document_levels(), mixing.LANGUAGE_WEIGHTS)
    read = {r["lang"]: r["n"] for r in mix.groupBy("levels.lang").agg(F.sum("n_tokens").alias("n")).collect()}
    even = {lang: n ** mixing.EVENNESS for lang, n in langs.items()}
    weights = {"en": 0.55, "de": 0.15, "fr": 0.15, "(none)": even[None] / sum(even.values()), "nl": even["nl"] / sum(even.values())}
    assert {lang: pytest.approx(60_000 * w / sum(weights.values()), abs=100) for lang, w in weights.items()} == read


def test_mix_of_odd_documents(odd):
    rows = mixing.mixed(odd, mixing.document_levels()).select("doc.doc_id", "epoch").collect()
    assert {r["doc_id"] for r in rows} <= {3, 4, 5, 6, 7, 8, 9} and len(rows) == len(set(rows))
    assert mixing.mixed(odd.limit(0), mixing.document_levels()).count() == 0


def test_page_text_leaves_out_furniture(spark):
    story, more = "A long story &amp; " + "told " * 40, "And more " + "of it " * 30
    page = f"""<html><head><title>T</title><style>p</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
      <nav><ul><li><a href=/>Home</a><li><a>News</a></ul></nav><div class="notice">We use cookies for a better site, as all do.</div>
      <article><h1>Title</h1><p>{story}<br><p>Short.</p><!-- <p>no</p> --><script>"</p>"</script><p>{more}</p>
      <section class="comments"><p>Nice {'really ' * 30}</p></section></article><form>Name <input></form><footer>&copy; us</footer>"""
    texts = [r[0] for r in spark.createDataFrame([(page,), (None,), ("",), ("<p>",)], "html string").select(page_text.page_text("html")).collect()]
    clean = lambda t: " ".join(t.replace("&amp;", "&").split())
    assert texts == ["\n".join(["Title", clean(story), "Short.", clean(more)]), "", "", ""]


@pytest.mark.parametrize("wrapper", ["div class='content with-sidebar'", "form action=/", "div", "div id=search-page", "header"])
def test_page_text_inside_a_wrapper_of_the_whole_page(wrapper):
    story, more = " ".join(["told"] * 40), " ".join(["more"] * 30)
    page = f"""<body><{wrapper}><ul class=nav><li><a href=/>Home</a><li><a href=/n>News</a></ul><h1>A title of a page</h1><p>{story}</p>
      <p>A short one of seven words here.</p><p>{more}</p><div class=sidebar><p>Read what others read, each week.</p></div></{wrapper.split()[0]}>
      <footer>&copy; us</footer>"""
    assert page_text.main_text(page).split("\n") == ["A title of a page", story, "A short one of seven words here.", more]


STORY = " ".join(["told"] * 40)


@pytest.mark.parametrize("page, blocks", [
    (f"<div class='post has-comments'><p>{STORY}</p></div>", [STORY]),
    (f"<article class='post comments-open'><p>{STORY}</p><div class='comment-list'><p>{STORY}</p></div></article>", [STORY]),
    (f"""<p class="a"">{STORY}</p><p data-x=don't>{STORY}</p><p title="a > b">{STORY}</p>""", [STORY] * 3),
    (f"<article><p>{STORY}</p><ul><li><a href=/a>Source one</a><li><a href=/b>Source two</a></ul></article>", [STORY, "Source one", "Source two"])])
def test_page_text_is_whole(page, blocks):
    assert page_text.main_text(page).split("\n") == blocks


def test_page_text_in_many_marked_parts():
    parts = [" ".join([f"word{i}"] * 30) for i in range(10)]
    page = "".join(f"<div class='search-result' id=r{i}><p>{part}</p></div>" for i, part in enumerate(parts))
    assert page_text.main_text(page).split("\n") == parts
    long = " ".join(["long"] * 150)
    assert long in page_text.main_text(f"<p>{' '.join(['plain'] * 400)}</p><div class='no-sidebar'><p>{long}</p></div>")


@pytest.mark.parametrize("icon", ["<svg/>", "<svg class='a>b' />", "<svg-icon name=x></svg-icon>", "<svg><title>no</title></svg>", "<button-row>"])
def test_page_text_goes_on_after_an_icon(icon):
    story = " ".join(["told"] * 40)
    assert page_text.main_text(f"<article><p>{icon}{story}</p><p>{story}</p></article>") == f"{story}\n{story}"


def test_quality_learns_from_every_pair_of_labelled_documents(spark):
    rng = np.random.default_rng(3)
    n = len(quality.features_of(b""))
    good = np.arange(400) % 3 == 0
    x = rng.normal(size=(400, n)) + good[:, None] * np.linspace(0, 1, n)
    rows = spark.createDataFrame([(v.tolist(), int(g)) for v, g in zip(x, good)], "x array<double>, label int")
    weights, _ = quality.fit_preferences(rows)
    # At the least loss over all pairs, listed here one by one, the slope is zero.
    spread = x.std(axis=0)
    pairs = ((x[good][:, None] - x[~good]) / spread).reshape(-1, n)
    loses = 1 / (1 + np.exp(pairs @ (weights * spread)))
    assert np.abs(pairs.T @ loses / len(pairs) - quality.RIDGE * weights * spread).max() < 1e-3
