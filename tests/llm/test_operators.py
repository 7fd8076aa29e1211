"""The training-data operators against brute force, round trips and planted cases, on rows made up here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tripmarts.llm import (
    bpe, jaccard_join, language_id, license_scan, line_dedup, mixture, quality_model, quality_rules, top_k, toxicity,
)
from tripmarts.llm.known_licenses import KNOWN_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, size int"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdefghiklmnorstu", k=rng.randint(2, 8))) for _ in range(4000)]


def prose(n: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def rows():
    """Near copies of one text, exact copies, and odd texts; ``size`` clashes with a derived column's name."""
    base = prose(120).split()
    texts = [None, "", " \n\t", "one", "Two words", "one", "é <|endoftext|>  '''s\r\n\n x", prose(9000)]
    texts += [" ".join(base)] * 3
    for k in range(70):
        copy = base.copy()
        for at in rng.sample(range(120), k % 5):
            copy[at] = rng.choice(VOCABULARY)
        texts.append(" ".join(copy))
    texts += [prose(60) + "\n" + prose(12) for _ in range(20)]
    return [(i, text, None, [None, "a", "b", "c"][i % 4], 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def components(rows, width, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        w = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, min(len(w), 1)))}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if both and group[i] != group[j] and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, rows, width, percent):
    got = jaccard_join.near_duplicate_groups(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(rows, width, percent)


def test_encoding_equals_the_library_and_decodes(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_texts(docs, path)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == {i: library.encode(text or "", add_special_tokens=False).ids for i, text, *_ in rows}
    assert {r.doc_id: r.text for r in bpe.decode_ids(encoded, path).collect()} == {i: text or "" for i, text, *_ in rows}


def test_mixture_meets_targets(docs):
    taken = mixture.mix_sources(docs, max_epochs=3).toPandas()
    again = mixture.mix_sources(docs.repartition(5), max_epochs=3).toPandas()
    assert taken.set_index("doc_id").taken.to_dict() == again.set_index("doc_id").taken.to_dict()
    assert (taken.taken <= 3 * taken["size"]).all()
    sums = taken.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert ((sums.target - sums.taken).abs() <= 1).all()
    assert abs(taken.taken.sum() - taken["size"].sum()) <= 4


def test_mixed_corpus_repeats_documents(docs):
    taken = mixture.mix_sources(docs)
    mixed = mixture.repeat_documents(docs, taken)
    assert mixed.columns == docs.columns
    texts = {r.doc_id: r.text for r in docs.collect()}
    copies = Counter()
    for r in mixed.collect():
        assert r.text == texts[r.doc_id]
        copies[r.doc_id] += 1
    parts = Counter()
    for r in taken.collect():
        assert (copies[r.doc_id] > 0) == (r.taken > 0)
        if copies[r.doc_id] * r["size"] != r.taken:
            parts[r.target, r.source_size] += 1
            assert abs(copies[r.doc_id] * r["size"] - r.taken) < r["size"]
    assert all(n == 1 for n in parts.values())


def test_mixed_texts_stay_whole(spark):
    docs = spark.createDataFrame([(1, "a b\nc d"), (2, "e f\ng h"), (3, "i j\nk l")], "doc_id long, text string")
    taken = spark.createDataFrame([(1, 4, 1), (2, 4, 5), (3, 4, 7)], "doc_id long, size long, taken long")
    got = Counter(r.text for r in mixture.repeat_documents(docs, taken).collect())
    assert got == {"a b\nc d": 1, "e f\ng h": 1, "i j\nk l": 2}


def test_targets_stop_at_the_bound(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 10), (None, 90)], "source string, source_size long")
    assert {r.source: r.target for r in mixture.source_targets(sizes).collect()} == {"a": 700.0, "b": 30.0, None: 270.0}


def test_rule_statistics_equal_brute_force(docs, rows, spark):
    extra = [(900, "a b c a b c a\nx #1\nx #1\n \n", None, None, 1), (901, prose(200) + " " + prose(3) + "\n" + prose(150) * 2, None, None, 1)]
    got = quality_rules.filter_by_votes(docs.unionByName(spark.createDataFrame(extra, SCHEMA))).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        text = dict((x[0], x[1]) for x in rows + extra)[r.doc_id] or ""
        w = WORD.findall(text)
        seen = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        covered = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))
        assert not (r.base_failed and r.kept)


def test_repeated_lines_go_and_offsets_stay(spark):
    shared, own = prose(60), prose(30)
    rows = [(1, f"{own}\n{shared}", "x"), (2, f"short line\n{shared.upper()}!\nshort line", "y"), (3, None, None), (4, shared, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut string")
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[1].text == rows[0][1] and got[1].removed_spans == []
    assert got[2].text == "short line\nshort line" and got[2]["cut"] == "y"
    start, length = got[2].removed_spans[0]
    assert rows[1][1][start : start + length] == f"{shared.upper()}!\n"
    assert got[3].text is None and got[4].text == ""


def test_repeated_passages_inside_lines_go(spark):
    passage = f"{prose(12)}. Yes. {prose(15)}. {prose(2)}."
    rows = [(1, f"{prose(20)}. {passage} {prose(9)}."), (2, f"{prose(11)}. {passage} {prose(10)}.\n{prose(3)}")]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[1].removed_spans == []
    assert got[2].text == rows[1][1].replace(passage + " ", "")
    assert [tuple(x) for x in got[2].removed_spans] == [(rows[1][1].index(passage), len(passage) + 1)]


def test_runs_of_short_lines_go(spark):
    verse = "\n".join(prose(3) for _ in range(6))
    chinese = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(40))
    rows = [(1, f"Title\n{verse}\n{prose(20)}"), (2, f"{prose(2)}\n{verse}\nTitle"), (3, chinese), (4, f"Title\n{chinese}\nTitle")]
    # A refrain overlaps itself; its first two lines stay.
    rows.append((5, "\n".join(["one two three four"] * 5)))
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == rows[0][1] and got[2] == rows[1][1].replace(verse + "\n", "")
    assert got[3] == chinese and got[4] == "Title\nTitle"
    assert got[5] == "one two three four\none two three four"


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BUCKET_ROWS", 40)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 3)
    data = [(i, [rng.gauss(0, 1) * (1 + i % 7) for _ in range(8)]) for i in range(200)]
    data += [(200, data[0][1]), (201, data[0][1]), (202, None), (203, [None] * 8), (204, [float("nan")] * 8), (205, [0.0] * 8)]
    vectors = top_k.scaled_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>"))
    x = {r.vec_id: r.x for r in vectors.collect()}
    assert set(x) == {*range(202), 205}
    expected = []
    for q in (i for i in x if i % 20 == 0 or i == 205):
        scores = sorted((-sum(a * b for a, b in zip(x[q], x[v])), v) for v in x if v != q)[:10]
        expected += [(q, rank, v, -s) for rank, (s, v) in enumerate(scores, 1)]
    got = top_k.top_k(vectors, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") == 205))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_licenses_are_found_despite_differences(spark):
    text = dict(reversed(KNOWN_TEXTS))["MIT"]
    rows = [(1, "Copyright (c) 2020 Someone\n\n" + text.replace("Software", "SOFTWARE").replace(". ", ".\n")),
            (2, "Hello.\nreleased under the mit licence"), (3, "nothing"), (4, None), (5, "")]
    got = {r.doc_id: (r.license_id, r.notices) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", got[1][1]), 2: (None, ["MIT"]), 3: (None, []), 4: (None, []), 5: (None, [])}


@pytest.mark.parametrize("file, license_id", [
    ("Apache-2.0", "Apache-2.0"), ("GPL-2", "GPL-2.0"), ("GPL-3", "GPL-3.0"), ("LGPL-2.1", "LGPL-2.1"),
    ("LGPL-3", "LGPL-3.0"), ("MPL-2.0", "MPL-2.0"), ("CC0-1.0", "CC0-1.0"),
])
def test_long_licenses_are_found(spark, file, license_id):
    path = Path("/usr/share/common-licenses", file)
    if not path.exists():
        pytest.skip("this system has no copies of the licences")
    text = path.read_text(encoding="utf-8")
    rows = [(1, text), (2, " ".join(text.upper().split(" "))), (3, text[: len(text) // 2])]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.license_id for r in got} == {1: license_id, 2: license_id, 3: None}


def test_classifiers_on_held_out_rows(spark):
    # Made-up junk and a made-up insult mark the labels.
    rows, labels = [], []
    for i in range(600):
        words = prose(80).split()
        toxic, good = i % 3 == 0, i % 4 != 0
        if toxic:
            words[i % 80] = "blockhead"
        rows.append((i, " ".join(words if good else [w + "###" for w in words])))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    truth = spark.createDataFrame(labels + [(902, None, None)], "doc_id long, quality int, toxic int")
    seen = truth.filter("doc_id < 400")
    for found, place in (
        (quality_model.score_quality(docs, quality_model.fit_quality(docs, seen)), 1),
        (toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, seen)), 2),
    ):
        scores = {r.doc_id: r.score for r in found.collect()}
        assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
        assert sum((scores[row[0]] >= 0.5) == row[place] for row in labels[400:]) >= 190


def test_language_by_compression(spark):
    stems = {"aa": ["kor", "vak", "tik", "zun"], "bb": ["lae", "mio", "sea", "rui"]}
    rows = [(i, " ".join("".join(rng.choices(stems[lang], k=2)) for _ in range(60)), lang) for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    docs = spark.createDataFrame(rows + [(90, None, "aa"), (91, "12 !", None)], "doc_id long, text string, lang string")
    found = language_id.identify(docs, language_id.language_dictionaries(docs.filter("doc_id < 40")))
    got = {r.doc_id: r.lang_pred for r in found.collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[90] == got[91] == "und"


def test_every_drawn_text_is_in_the_dictionary(spark):
    names = ["".join(rng.choices("abcdefgh", k=12)) for _ in range(300)]
    docs = spark.createDataFrame([(i, f"{name} {prose(200)}", "aa") for i, name in enumerate(names)], "doc_id long, text string, lang string")
    dictionary = language_id.language_dictionaries(docs)["aa"]
    assert len(dictionary) <= language_id.DICTIONARY_BYTES and all(name.encode() in dictionary for name in names)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        jaccard_join.near_duplicate_groups(docs), mixture.mix_sources(docs), quality_rules.filter_by_votes(docs),
        line_dedup.remove_repeated_lines(docs), license_scan.scan_licenses(docs), bpe.encode_texts(docs, path),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)),
        language_id.identify(docs, language_id.language_dictionaries(docs)),
        top_k.top_k(top_k.scaled_vectors(vectors), F.col("vec_id") % 100 == 0),
    ):
        assert result.collect() == []


def families(size: int) -> list[tuple[int, str]]:
    """Three families of near copies that share a third of their text with each other."""
    shared, rows = prose(150), []
    for family in range(3):
        own = prose(250).split()
        for k in range(size):
            copy = own.copy()
            copy[rng.randrange(250)] = f"own{family}x{k}"
            rows.append((len(rows), shared + " " + " ".join(copy)))
    return rows


def test_template_families_are_compared_in_proportion(spark, monkeypatch):
    compared = []
    plain = jaccard_join._stray_links

    def counting(entries, described, percent):
        lists = entries.groupBy("hub", "token").agg((F.sum("stray") * F.sum(1 - F.col("stray"))).alias("pairs"))
        compared.append(lists.agg(F.sum("pairs")).first()[0] or 0)
        return plain(entries, described, percent)

    monkeypatch.setattr(jaccard_join, "_stray_links", counting)
    totals = []
    for size in (150, 300):
        compared.clear()
        rows = families(size)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_groups(docs, 3, 80).collect()}
        assert found == {i: i // size * size for i in range(3 * size)}
        totals.append(sum(compared))
    assert totals[1] <= 2.5 * max(totals[0], size)


def test_repeated_passages_equal_brute_force(spark):
    """Every run of whole sentences that is long enough and was there before goes, however long it is."""
    known = [prose(rng.randint(2, 9)).capitalize() + "." for _ in range(25)]
    texts = [rng.choice([" ", "\n"]).join(rng.choices(known, k=rng.randint(1, 9))) for _ in range(60)]
    seen: dict[str, tuple[int, int]] = {}
    expected = {}
    for doc_id, text in enumerate(texts):
        row = line_dedup.sentences(text)
        gone = set()
        runs = [(i, j) for i in range(len(row)) for j in range(i, len(row)) if sum(s.size for s in row[i : j + 1]) >= 8]
        for i, j in sorted(runs):
            words = " ".join(s.words for s in row[i : j + 1])
            first = seen.setdefault(words, (doc_id, j))
            if first[0] != doc_id or i > first[1]:
                gone |= set(range(i, j + 1))
        expected[doc_id] = gone
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {i: set() for i in expected}
    for row in line_dedup.repeated_passages(docs).collect():
        found[row.doc_id] |= set(range(row.span >> 32, (row.span & 0xFFFFFFFF) + 1))
    assert found == expected


def test_passages_are_shuffled_once_and_not_stored(spark):
    rows = [(k, "\n".join(f"Line {n % 9} of {k % 5} has just enough words to be compared here." for n in range(k % 12))) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = line_dedup.repeated_passages(docs)
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The dealing out above and the shuffle by digest.
    assert plan.count("Exchange") == 2 and "MapInArrow" in plan
    together = line_dedup.repeated_passages(docs.coalesce(1))
    assert found.count() > 0 and sorted(found.collect()) == sorted(together.collect())
