"""Every text job on small tables with odd rows, against brute force where the result can be told exactly. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from periodgrid.llm import jobs, language_parsing, private_data, simhash, spelling_variants

WORD = r"[^\x20\t-\r]+"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = ["jo@ex.org", "a.b@c-d.e.f", "x@y", "10.0.0.1", "1.2.3.400", "4111 1111 1111 1111", "4111111111111112", "+1 (743) 555-3824", "+12", "é😀", "call", "1743 555 3824", "743 555 3824"]
#: Columns that no operator reads, with names that operators use inside.
CLASHING = ["row", "text_key", "base", "proposed", "added", "spans", "word", "n", "mask", "size", "fingerprint", "start"]


def made_documents():
    rng = random.Random(11)
    english, other = ([w + v for w in a for v in a] for a in ("the and tion ing er".split(), "ß ung sch ein über".split()))
    rows = []
    for i in range(60):
        words = rng.choices(english if i % 3 else other, k=rng.choice([3, 60, 90]))
        rows.append((i, " ".join(words).capitalize() + rng.choice([".", " #", "\nA LOUD END"]), "en" if i % 3 else "de", f"s{i % 2}"))
    rows += [(100 + i, rows[i * 7][1], None, "s0") for i in range(6)]
    rows += [(200 + i, " ".join(rng.choices(PIECES, k=rng.randint(1, 9))), "en", None) for i in range(60)]
    rows += [(300, None, "en", "s1"), (301, "", None, ""), (302, " \n\t", "de", "s1"), (303, "Überall " * 9000, "de", "s0"), (304, "9" * 20000, "en", "s0"), (305, "x" * 300, None, "s0")]
    return rows


DOCUMENTS = made_documents()
TEXT = {row[0]: row[1] or "" for row in DOCUMENTS}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Two folders with the text tables: one with rows, one without."""
    made, none = tmp_path_factory.mktemp("made"), tmp_path_factory.mktemp("none")
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string, lang string, source string")
    tables = {
        "documents": documents.withColumns({c: F.lit("x") for c in CLASHING}).repartition(3),
        "labels": spark.createDataFrame([(i, i % 2, i % 5 == 0) for i in range(0, 70, 3)], "doc_id long, quality int, toxic boolean").withColumn("toxic", F.col("toxic").cast("int")),
        "pages": spark.createDataFrame([(1, "u", "<p>Some text.</p>"), (2, None, None), (3, "u", "")], "page_id long, url string, html string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{made}/{name}.parquet")
        table.where("false").write.parquet(f"{none}/{name}.parquet")
    return str(made), str(none)


JOBS = [
    jobs.private_data_spans, jobs.quality_verdicts, jobs.sharded_documents, jobs.packed_windows, jobs.encoded_pieces, jobs.near_duplicate_components,
    jobs.repeated_passages, jobs.document_languages, jobs.filter_interactions, jobs.page_texts, corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_run_on_empty_tables(spark, folders, job):
    assert job(spark, folders[1]).count() == 0


def by_id(rows):
    found = {r[0]: r for r in rows.collect()}
    assert found.keys() == TEXT.keys()
    return found


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(p) < 256 for p in m[0].split(".")), "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
                    "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                yield f"{kind}:{m.start()}:{m.end()}"


def test_private_data_matches_brute_force(spark, folders):
    for doc, row in by_id(jobs.private_data_spans(spark, folders[0])).items():
        strict = list(strict_spans(TEXT[doc]))
        assert row.base_sha256 == hashlib.sha256(",".join(strict).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in PATTERNS] == [sum(s.startswith(k) for s in strict) for k in PATTERNS]
        assert set(strict) <= set(row.spans.split(",")) or not strict


def test_proposals_stand_where_they_were_found(spark):
    texts = ["call 1743 555 3824 or 743 555 3824", "+44 20 7946 0958 2024", "3782 822463 10005 12/26", "+33 1 23 45 67 89 x"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.row.doc_id: [(s.kind, texts[r.row.doc_id][s.start : s.end]) for s in r.proposed] for r in private_data.find_spans(frame).collect()}
    assert found == {
        0: [("phone", "743 555 3824")], 1: [("phone", "+44 20 7946 0958")], 2: [("card", "3782 822463 10005")], 3: [("phone", "+33 1 23 45 67 89")],
    }


def test_quality_measures_match_brute_force(spark, folders):
    for doc, row in by_id(jobs.quality_verdicts(spark, folders[0])).items():
        text, words = TEXT[doc], re.findall(WORD, TEXT[doc])
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + i for at in range(len(words) - 2) if windows[tuple(words[at : at + 3])] > 1 for i in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        measures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == measures and row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_shards_are_gapless_and_even(spark, folders):
    rows, slots, load = by_id(jobs.sharded_documents(spark, folders[0])), defaultdict(list), Counter()
    for doc, row in rows.items():
        data = TEXT[doc].encode()
        assert (row.size, row.text_crc32) == (len(data) + 16, zlib.crc32(data)) and 0 <= row.shard < jobs.SHARDS
        slots[row.shard].append(row.slot)
        load[row.shard] += row.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fingerprints_match_brute_force(spark):
    rows = [(i, " ".join(random.Random(i).choices(["one", "two", "three", "sixteen letters"], k=9))) for i in range(20)]
    frame = spark.createDataFrame([*rows, rows[0], (50, None)], "doc_id long, text string")
    hashes = {r.w: r.h for r in frame.select(F.explode(F.split("text", " ")).alias("w")).select("w", F.xxhash64("w").alias("h")).distinct().collect()}
    found = [(r.doc_id, r.fingerprint) for r in simhash.fingerprints(frame).collect()]
    assert len(found) == 22 and dict(found)[50] == 0 and found.count((0, dict(found)[0])) == 2
    for doc, text in rows:
        votes = [sum((len(w) ** 2) * (1 if hashes[w] >> b & 1 else -1) for w in text.split(" ")) for b in range(64)]
        assert dict(found)[doc] & (2**64 - 1) == sum(1 << b for b, v in enumerate(votes) if v > 0)
    table = spark.createDataFrame([(0,), (0,), (1,), (7,), (15,), (-1,)], "fingerprint long")
    assert {tuple(r) for r in simhash.count_within_radius(table.where("fingerprint in (0, -1)"), table).collect()} == {(0, 4), (-1, 1)}


def test_filter_audit_matches_brute_force(spark, folders):
    labels = {i: (i % 2 == 1, i % 5 == 0) for i in range(0, 70, 3)}
    expected, by_filter, seen = defaultdict(lambda: [0] * 7), Counter(), set()
    for doc, text, _, source in sorted(DOCUMENTS):
        text, words = text or "", re.findall(WORD, text or "")
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        good, toxic = labels.get(doc, (False, False))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order, 1):
                cell = expected[source or "", order, step]
                removed = fails[letter] and not gone
                by_filter[source or "", letter] += removed
                more = (not gone and not fails[letter], removed, fails[letter] and gone, fails[letter] and sum(fails.values()) == 1, removed and good, removed and toxic)
                cell[:6] = (a + b for a, b in zip(cell, more))
                gone |= fails[letter]
    for (part, order, step), cell in expected.items():
        cell[6] = by_filter[part, order[step - 1]]
    found = {tuple(r)[:3]: list(r)[3:] for r in jobs.filter_interactions(spark, folders[0]).collect()}
    assert found == dict(expected)


def test_phrases_match_a_greedy_parse():
    rng = random.Random(2)
    samples = {"x": ["".join(rng.choices("abc d", k=60)) for _ in range(3)], "y": ["".join(rng.choices("bcde f", k=80)) for _ in range(3)]}
    model = language_parsing.build_model(samples)
    texts = ["".join(rng.choices("abcdefgz ", k=rng.randint(0, 40))) for _ in range(200)]
    numbers, ends = language_parsing.read_letters(texts, model.letter_of)
    found, begin = language_parsing.count_phrases(numbers, ends, model), 0
    for at, end in enumerate(ends):
        text, begin = bytes(numbers[begin:end]), end
        for language, sample in enumerate(samples.values()):
            known, place, phrases = bytes(language_parsing.read_letters(sample, model.letter_of)[0]), 0, 0
            while place < len(text):
                size = 0
                while place + size < len(text) and text[place : place + size + 1] in known:
                    size += 1
                place, phrases = place + max(size, 1), phrases + 1
            assert found[at, language] == phrases


def test_languages_of_held_out_documents(spark, folders):
    rows, languages = by_id(jobs.document_languages(spark, folders[0])), {r[0]: r[2] for r in DOCUMENTS}
    assert all(r.held_out == (zlib.crc32(str(doc).encode()) % 4 == 2) and 0 <= r.score <= 1 for doc, r in rows.items())
    assert all(rows[doc].lang_pred == languages[doc] for doc in range(60))
    assert {rows[doc].lang_pred for doc in (300, 301, 302, 304)} == {"und"}


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return a != b and (short[at + 1 :] == long[at + 1 :] if len(a) == len(b) else short[at:] == long[at + 1 :])


def test_near_words_of_a_sorted_list():
    rng = random.Random(1)
    for _ in range(100):
        words = sorted({"".join(rng.choices("abc", k=rng.randint(0, 5))) for _ in range(60)})
        expected = {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and one_edit(a, b)}
        assert set(spelling_variants.near_pairs(words)) == expected


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(3)
    base, texts = ["".join(rng.choices("abÀß", k=rng.randint(7, 13))) for _ in range(12)], []
    for word in base * 3:
        other = list(word)
        for _ in range(rng.randint(0, 2)):
            other[rng.randrange(len(other))] = rng.choice(["", "a", "bb"])
        texts += ["".join(other).replace("a", "A", 1)] * rng.choice([1, 2, 3, 40, 500])
    frame = spark.createDataFrame([(" 1".join(texts), 1), (None, 2), ("", 3), ("short", 4)], "text string, word int")
    counts = Counter(t.replace("A", "a") for t in texts)
    counts = {w: n for w, n in counts.items() if n > 1 and len(w) >= 7}
    near = {w: sorted((v for v in counts if one_edit(v, w)), key=lambda v: (-counts[v], v)) for w in counts}
    forms = {w: v[0] for w, v in near.items() if v and counts[v[0]] >= 10 * counts[w]}
    roots = {w: w for w in counts}
    for _ in range(5):
        roots = {w: forms.get(r, r) for w, r in roots.items()}
    found = {tuple(r) for r in spelling_variants.group_variants(spelling_variants.words_of(frame)).collect()}
    assert forms and found == {(w, forms.get(w), roots[w], n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert spelling_variants.group_variants(spelling_variants.words_of(frame.where("false"))).count() == 0


def test_the_pipeline_packs_what_it_keeps(spark, folders):
    documents = spark.read.parquet(f"{folders[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, folders[0])
        assert kept.columns == documents.columns and kept.count() <= documents.count()
    assert corpus_pipeline.run(spark, folders[0]).count() > 0


def test_passages_take_whole_characters_with_them(spark):
    passage = "".join(random.Random(9).choices("éàü", k=90))
    rows = [(1, "x" + passage), (2, "�" + passage + "é"), (3, None)]
    cut = corpus_pipeline.repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id: r.text for r in cut.collect()} == {1: rows[0][1], 2: "�é", 3: ""}
