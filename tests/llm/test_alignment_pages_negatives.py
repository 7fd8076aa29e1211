"""Token alignment, page texts and hard negatives against brute force, on rows made up here."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tripmarts.llm import alignment, hard_negatives, page_text


def test_alignment_equals_brute_force(spark):
    texts = ["", None, "Hello world, hello", " two  spaces", "▁ stays out", "<|endoftext|> a", "é 日本 👩‍👧 ok\n", "hello world", "x" * 300]
    folder = os.environ["TOKENIZER_DIR"]
    vocabularies = alignment.read_vocabularies(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    encoders = alignment._Encoders(vocabularies)
    linked, expected = {}, {}
    for i, text in enumerate(texts):
        sides = encoders.byte_level.encode_ordinary(f" {text}"), encoders.pieces.encode(text or "")
        spelled = [[known[t] for t in ids] for ids, known in zip(sides, (vocabularies.byte_level, vocabularies.pieces))]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelled):
            expected[i], linked[i] = (0, 0, 0, 0, ""), []
            continue
        a, b = ([(t, sum(map(len, s[:k])), sum(map(len, s[: k + 1]))) for k, t in enumerate(ids)] for ids, s in zip(sides, spelled))
        linked[i] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(t[0]) for t in side if start < t[2] <= end) for side in (a, b)))
            start = end
        expected[i] = (len(a), len(b), len(groups), len(linked[i]), ";".join(groups))
    counts = Counter(pair for pairs in linked.values() for pair in set(pairs))
    best = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = alignment.with_link_statistics(alignment.align_texts(docs, vocabularies)).collect()
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) for r in rows} == expected
    assert {r.doc_id: (r.n_best, r.count_sum) for r in rows} == {
        i: (sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs)) for i, pairs in linked.items()
    }


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    random = np.random.default_rng(4)
    vectors = random.normal(0.3, 1, (200, 6)).round(1)
    labels = [int(k) for k in random.integers(0, 3, 200)]
    odd = [(900, None, [1.0] * 6), (901, 1, None), (902, 1, [float("nan")] * 6), (903, 1, [None] * 6), (904, 2, [1.0])]
    frame = spark.createDataFrame([(i, labels[i], vectors[i].tolist()) for i in range(200)] + odd, "vec_id long, label int, embedding array<double>")
    scaled = np.floor(256 * vectors).astype(np.int64)
    expected = set()
    for anchor in range(0, 200, 10):
        scores = scaled @ scaled[anchor]
        order = sorted(range(200), key=lambda i: (-scores[i], i))
        for p in [i for i in order if i != anchor and labels[i] == labels[anchor]][:5]:
            near = [i for i in order if labels[i] != labels[anchor] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            expected |= {(anchor, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(near[:3], 1)}
    rows = hard_negatives.labelled_vectors(frame, F.col("label"))
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 50


def test_exact_scores_of_large_numbers():
    random = np.random.default_rng(4)
    a, b = (random.integers(-(10**7), 10**7, (rows, 90)) for rows in (300, 20))
    assert (np.concatenate([scores for _, scores in hard_negatives.exact_scores(a, b)]) == a @ b.T).all()


def test_site_templates_go_and_articles_stay(spark):
    """The box and the tagline have telling names nowhere; they go because the site repeats them."""
    marked = "<body><nav><a>Menu</a></nav><article><h1>Title {0} &amp; more<p>Body  {0}<br>text<div class=x7>Rate us</div></article><footer>f</footer>"
    plain = "<body><div>Our tagline</div><div><p>Story number {0} is long enough</p></div>"
    pages = [(i, f"http://A.example/{i}", marked.format(i)) for i in range(8)]
    pages += [(i, f"https://b.example:80/{i}", plain.format(i)) for i in range(10, 18)]
    pages += [(20, None, plain.format(20)), (21, "http://c.example", None), (22, "http://c.example", ""), (23, "http://c.example", "<![odd <p>x")]
    found = {r.page_id: r.text for r in page_text.extract_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i} & more\n\nBody {i} text" for i in range(8))
    assert all(found[i] == f"Story number {i} is long enough" for i in range(10, 18))
    assert found[20].startswith("Our tagline") and found[21] == found[22] == "" and len(found) == 20
