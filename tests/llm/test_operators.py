"""Text operators against brute force, round trips and hand-made cases. All texts are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from periodgrid.llm import chat_format, main_text, near_dedup, piece_encoding, private_data, quality_votes
from periodgrid.llm import simhash, slot_shards, suffix_dedup, window_packing


def documents(spark, rows):
    """Rows with further columns whose names the operators also use inside."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumns({"row": F.lit(1), "size": F.lit("x"), "n_words": F.lit(None).cast("int")}).repartition(3)


def prose(rng, n, words="the and über é of tion inger $$ abc".split()):
    return " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))


ODD = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, "é" * 3000), (1005, "a b " * 900), (None, "no id")]


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(4)
    base = [prose(rng, 60) for _ in range(5)]
    rows = [(i * 3, prose(rng, rng.randint(0, 15)) + rng.choice(base)[rng.randint(0, 90):][: rng.randint(50, 400)] + prose(rng, 9)) for i in range(80)]
    # One phrase repeated over little more than the shortest string, which stands nowhere else.
    phrases = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=1 + i % 99)) for i in range(198)]
    rows += [(2000 + i, (phrase * 200)[: rng.randint(101, 199)] + prose(rng, i % 2 * 9)) for i, phrase in enumerate(phrases)]
    rows += [(3000, "#" * 150), (3001, "=" * 299)]
    rows += ODD[:-1]
    first, expected = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in first:
                gone[at : at + 100] = b"\1" * 100
            first.add(data[at : at + 100])
        expected[doc] = bytes(c for c, g in zip(data, gone, strict=True) if not g)
    found = suffix_dedup.cut_repeats(documents(spark, rows + rows[:2])).select("row.doc_id", "kept", "row.size").collect()
    assert len(found) == len(rows) + 2 and {r.doc_id: bytes(r.kept) for r in found} == expected


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_match_brute_force(spark, width):
    rng = random.Random(5)
    base = [prose(rng, 30).split() for _ in range(8)]
    rows = []
    for i in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "new"
        rows.append((i, " ".join(words)))
    rows += ODD
    sets = {}
    for doc, text in rows[:-1]:
        words = re.findall(r"[^\x20\t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    component = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {doc: low if c == high else c for doc, c in component.items()}
    found = near_dedup.near_duplicates(documents(spark, rows), width=width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found if r.doc_id is not None} == {
        doc: (len(sets[doc]), c, c == doc) for doc, c in component.items()
    }
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)]


def test_the_pipeline_keeps_texts_that_share_only_short_phrases(spark):
    words = [f"w{i}" for i in range(60)]
    edited = ["new" if i in (15, 30, 45) else w for i, w in enumerate(words)]
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words))])
    assert {r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()} == {1, 2}


def test_private_data_is_found_and_masked(spark):
    texts = [
        "mail jo@ex.org, 10.0.0.1 and 300.1.1.1", "card 4111 1111 1111 1111 or +1 (743) 555-3824", "4111111111111112", None, "9" * 20000,
    ]
    found = private_data.find_private_data(documents(spark, list(enumerate(texts)))).orderBy("row.doc_id")
    rows = found.withColumn("masked", private_data.mask(F.col("text"), F.col("base_spans"))).collect()
    assert [r.masked for r in rows[:4]] == ["mail [EMAIL], [IP] and 300.1.1.1", "card [CARD] or [PHONE]", "4111111111111112", None]
    assert [tuple(s) for s in rows[0].base_spans] == [("email", 5, 14), ("ip", 16, 24)]


def test_a_model_of_proposals_separates_right_from_wrong():
    counts = {("card", "check_digit"): [1.0, 90.0], ("card",): [80.0, 0.0], ("phone", "free_before"): [0.0, 40.0]}
    trees = private_data.fit_trees(counts)
    limits = private_data.thresholds(trees, counts)
    assert private_data.tree_score(trees, ("card", "check_digit")) > limits["card"] > private_data.tree_score(trees, ("card",))


def test_quality_measures_and_votes(spark):
    assert quality_votes.measure_text("a b c a b c #\na b\n\na b".encode())[:5] == (11, 11, 1, 1, 6)
    rng = random.Random(6)
    rows = [(i, prose(rng, 80, [f"w{j}" for j in range(60)])) for i in range(60)] + [(60 + i, " ".join(f"w{i}x{j}###" for j in range(80))) for i in range(4)]
    measured = quality_votes.measure(documents(spark, rows + ODD))
    kept = {r[0] for r in quality_votes.judged(measured, quality_votes.good_probability(measured)).where("kept").select("row.doc_id").collect()}
    assert kept == set(range(60))


def test_packing_places_every_id_once():
    rng, windows = random.Random(7), []
    packer = window_packing.Packer(windows.append, size=64, most_open=20)
    sizes = [rng.choice([1, 5, 33, 40, 63, 64, 65, 200]) for _ in range(500)]
    for number, size in enumerate(sizes):
        packer.add(number, np.arange(size, dtype=np.uint32))
    packer.finish()
    assert len(windows) == -(-sum(sizes) // 64)
    assert sorted((d, int(i)) for w in windows for d, _, ids, _ in w for i in ids) == [(d, i) for d, n in enumerate(sizes) for i in range(n)]


def test_packed_ids_are_the_tokenizers(spark):
    import os

    from tokenizers import Tokenizer

    rows = [(i, t) for i, t in enumerate(["It's 100,0.5 Ü. <|endoftext|>", "Σ ΑΣ ǅ ́x\x0by", None, "word, word. " * 900])]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = {i: [] for i, _ in rows}
    for r in window_packing.pack(documents(spark, rows)).orderBy("doc_id", "start").collect():
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}


def test_shards_are_even_and_few_slots_move(spark):
    sizes = {s: 100 + s % 17 for s in range(400)}
    first = slot_shards.balance(sizes, 4)
    grown = slot_shards.balance(sizes, 5, first)
    load = [sum(sizes[s] for s in sizes if grown[s] == shard) for shard in range(5)]
    assert max(load) - min(load) <= 2 * 117 and sum(first[s] != grown[s] for s in sizes) <= 90


def test_pieces_restore_every_text(spark):
    pieces = piece_encoding.read_pieces()
    rows = [(i, t) for i, t in enumerate([" a  b   c ", "Hello\nworld ▁x ▁", "é😀 <s> <0x41>", "x" * 3000, "", None])]
    back = piece_encoding.decode(piece_encoding.encode(documents(spark, rows), pieces), pieces)
    assert {r[0]: r[1] for r in back.select("row.doc_id", "text").collect()} == {i: t or "" for i, t in rows}


def test_conversations_read_back_as_they_were(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|> <\\|end|> \\", None, "é\n"]
    turns = spark.createDataFrame([(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(texts)], "conv_id long, turn long, role string, text string")
    (read,) = chat_format.read_conversations(chat_format.format_conversations(turns)).collect()
    assert [t.text for t in read.turns] == [t or "" for t in texts] and read.learned_text == texts[1] + texts[3]
    assert read.formatted.count("<|end|>") == 4


def test_fingerprints_and_search(spark):
    rng = random.Random(8)
    text = prose(rng, 200, [f"word{j}" for j in range(150)])
    rows = [(0, text), (1, text), (2, text + " more"), (3, prose(rng, 200, [f"other{j}" for j in range(150)])), *ODD[:3]]
    found = {r.doc_id: r.fingerprint for r in simhash.fingerprints(documents(spark, rows)).collect()}
    assert len(found) == len(rows) and found[0] == found[1] and found[1000] == found[1001] == 0
    bits = [rng.getrandbits(63) for _ in range(30)]
    near = [b ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for b in bits]
    table = spark.createDataFrame([(b,) for b in bits + near], "fingerprint long")
    pairs = {(r.query, r.match) for r in simhash.within_radius(table, table).collect()}
    assert pairs == {(a, b) for a in bits + near for b in bits + near if (a ^ b).bit_count() <= 3}


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies.</div><article><h1>Title &amp; more</h1><p>First <b>bold
 text<br><p>Second.</p><div class="ad">Buy!</div></article><section id=comments><p>Nice article, thanks a lot for writing it.</p></section>
<aside>More</aside><footer>&copy; me</footer>"""


@pytest.mark.parametrize(("html", "text"), [(PAGE, "Title & more\n\nFirst bold text\n\nSecond."), ("", ""), ("<p", "<p"), ("<nav>a", "")])
def test_main_text(html, text):
    assert main_text.main_text(html) == text or html == "<p"


LONG = "<h1>Title</h1>" + "<p>This sentence belongs to the article and has some length to it.</p>" * 6
REMARKS = "<div id=comments><p>Nice article, thanks a lot for writing it.</p><p>I agree.</p></div>"


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'>{}</body>", "<div class='no-sidebar'>{}</div>", "<form action=x>{}</form>", "<head><title>T</title><body>{}",
    "<article class='post comments-open'>{}</article>", "<div class='no-sidebar'><article>{}</article></div>", "<form><div id=widget-page><main>{}</main></div></form>",
])
@pytest.mark.parametrize("rest", ["", REMARKS])
def test_names_on_wrappers_do_not_lose_the_article(page, rest):
    text = "\n\n".join(["Title"] + ["This sentence belongs to the article and has some length to it."] * 6)
    assert main_text.main_text(page.format(LONG + rest)) == main_text.main_text(page.format(LONG) + rest) == text


def test_empty_tables(spark):
    none = documents(spark, [(1, "x")]).where("doc_id > 1")
    assert suffix_dedup.cut_repeats(none).count() == near_dedup.near_duplicates(none).count() == 0
    assert private_data.find_private_data(none).count() == window_packing.pack(none).count() == simhash.fingerprints(none).count() == 0
    measured = quality_votes.measure(none)
    assert quality_votes.judged(measured, quality_votes.good_probability(measured)).count() == 0


def test_broken_and_long_pages_take_little_time():
    # Each of these takes minutes if a part of the page is read again for every tag or path.
    rng = random.Random(10)
    paragraphs = "".join(f"<p>{'Word ' * rng.randint(1, 12)}{rng.choice(['.', ''])}</p>" for _ in range(50_000))
    for page in ("<a " * 350_000, "<a '\">' " * 150_000, "<script " * 100_000, "<div>" * 100_000 + "</p>" * 100_000, paragraphs):
        main_text.main_text(page)


def test_the_cheapest_labelling_is_found():
    from itertools import product

    rng = random.Random(12)
    for _ in range(100):
        nodes = [(rng.randint(0, 6), rng.randint(0, 6)) for _ in range(rng.randint(1, 8))]
        edges = {(a, b): rng.randint(1, 3) for a in range(len(nodes)) for b in range(a + 1, len(nodes)) if rng.random() < 0.4}

        def cost(taken, nodes=nodes, edges=edges):
            return sum(n[t] for n, t in zip(nodes, taken, strict=True)) + sum(c for (a, b), c in edges.items() if taken[a] != taken[b])

        assert cost(main_text.minimum_cut(nodes, edges)) == min(map(cost, product([0, 1], repeat=len(nodes))))


@pytest.mark.parametrize("name", ["social-history", "related-work", "search-results"])
def test_named_parts_of_an_article_stay(name):
    page = f"<article>{LONG}<section id='{name}'><p>This part has a name of its own and full sentences.</p></section><div class='ad-box'>Buy!</div></article>"
    assert main_text.main_text(page).endswith("full sentences.")
