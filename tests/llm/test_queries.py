"""The jobs over an input folder and the corpus pipeline, on small tables made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from tripmarts.llm import queries
from tripmarts.sources.storage import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# ``key``, ``row``, ``taken_id`` and ``score`` clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, key int, row string, taken_id long, score double"
GOOD = "river stone garden letter window morning paper quiet field market".split()
BAD = "grub vile scum rotten filth curse spite wretch loathe venom".split()


def documents() -> list[tuple]:
    """Two kinds of text that words tell apart, odd texts, a copy, and a line that many texts share."""
    rng = random.Random(11)
    texts = [None, "", " \n\t", "one", "# * | <b>"]
    for k in range(115):
        own = [rng.choice(BAD if k % 3 == 0 else GOOD) + rng.choice(["", "s", "ly"]) for _ in range(rng.randint(40, 120))]
        texts.append(" ".join(own) + ("\nall of these texts end with this same long line of words" if k % 4 == 0 else ""))
    texts.append(texts[6])
    return [(i, t, None if i % 9 == 0 else "en", [None, "a", "b", "c"][i % 4], 1, "x", i, 0.5) for i, t in enumerate(texts)]


def label(doc_id: int) -> int:
    return int(doc_id >= 5 and (doc_id - 5) % 3 == 0)


def folder_of(spark, docs, labels) -> str:
    folder = fresh_dir(spark, "texts")
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs():
    return documents()


@pytest.fixture(scope="module")
def folder(spark, docs):
    return folder_of(spark, docs, [(d[0], 1 - label(d[0]), label(d[0])) for d in docs])


@pytest.mark.parametrize("job,parts,held,kind", [("document_quality", 3, 1, 0), ("document_toxicity", 5, 0, 1)])
def test_classifiers_never_learn_from_held_out_labels(spark, docs, folder, job, parts, held, kind):
    def out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % parts == held

    rows = {r.doc_id: r for r in getattr(queries, job)(spark, folder).collect()}
    assert rows.keys() == {d[0] for d in docs}
    for r in rows.values():
        assert r.held_out == out(r.doc_id) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    asked = [r for r in rows.values() if r.held_out and r.doc_id >= 5 and r.doc_id < 120]
    right = sum(r.predicted == (label(r.doc_id) if kind else 1 - label(r.doc_id)) for r in asked)
    assert right >= 0.9 * len(asked)
    turned = [(d[0], (1 - label(d[0])) ^ out(d[0]), label(d[0]) ^ out(d[0])) for d in docs]
    again = getattr(queries, job)(spark, folder_of(spark, docs, turned)).collect()
    assert {r.doc_id: r.score for r in again} == pytest.approx({i: r.score for i, r in rows.items()})


def test_source_mixture_equals_filling_step_by_step(spark, docs, folder):
    size = {d[0]: len(WORD.findall(d[1] or "")) for d in docs}
    sizes = Counter()
    for d in docs:
        sizes[d[3]] += size[d[0]]
    weights = dict(zip(["a", "b", "c", None], [1, 2, 3, 1]))
    left, target = float(sum(sizes.values())), {}
    while weights:
        offer = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in offer if offer[s] > 3 * sizes[s]]
        for s in full or list(offer):
            target[s] = min(offer[s], 3 * sizes[s])
            left -= target[s]
            del weights[s]
    source = {d[0]: d[3] for d in docs}
    taken = Counter()
    for r in queries.source_mixture(spark, folder).collect():
        assert (r["size"], r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(target[source[r.doc_id]]) and 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_voted_quality_counts(spark, docs, folder):
    found = {r.doc_id: r for r in queries.voted_quality(spark, folder).collect()}
    for doc_id, text, *_ in docs:
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeats = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        r = found[doc_id]
        failed = len(words) < 50 or 100 * len(repeats) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeats), failed,
        )
        assert not (failed and r.kept)


def test_token_digests_equal_the_library(spark, docs, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: tuple(r)[1:] for r in queries.token_digests(spark, folder).collect()}
    for doc_id, text, *_ in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids
        parts = ",".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        assert found[doc_id] == (len(ids), *(hashlib.sha256(p.encode()).hexdigest() for p in parts))


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    """Small buckets and blocks, so that queries skip some; lengths differ, and some vectors can't take part."""
    monkeypatch.setattr(queries.top_k, "BUCKET_ROWS", 40)
    monkeypatch.setattr(queries.top_k, "QUERY_BLOCK", 3)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) * 4 ** (i % 5) for _ in range(4 if i % 11 else 3)]) for i in range(0, 4000, 5)]
    rows += [(4000, None), (4100, [1.0, None, 2.0, 0.0]), (4200, [math.inf, 0.0, 0.0, 0.0]), (4300, [0.0] * 4), (4301, [0.0] * 4)]
    folder = fresh_dir(spark, "vectors")
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and None not in v and math.inf not in v}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()} == expected
