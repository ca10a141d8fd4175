"""Spelling variants, repeated passages and ranked search against brute force.

All texts are made up for the tests; some are deliberately odd.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from chartrank.llm import ranking, repeats, spellings
from chartrank.llm.common import drop_stored

DOC = "doc_id long, text string, digest string, word string, spans array<int>"


def prose(rng, count):
    return " ".join("".join(rng.choice(("ka", "lo", "mi", "ten", "sûr", "ba")) for _ in range(rng.randint(1, 5))) for _ in range(count))


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    shared = prose(rng, 60)
    texts = [prose(rng, rng.randint(1, 200)) for _ in range(40)]
    texts += [f"{prose(rng, 30)} {shared[:n]}{prose(rng, 30)}" for n in (150, 198, 199, 200, 201, 240, 300, 300)]
    texts += [shared[50:], shared, "x" * 199, "y" * 200, "y" * 201, "ab" * 150, "日本語のテキスト" * 40, "\n" * 5000]
    texts += [texts[3], texts[3][:-40] + "END", "", None, None, " \t", "word " * 300_000, "word " * 250_000 + shared]
    return texts


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    rows = [(i, t, "d", "w", [1]) for i, t in enumerate(odd_texts)] + [(None, odd_texts[5], None, None, None), (1, odd_texts[1], None, None, None)]
    yield spark.createDataFrame(rows, DOC).repartition(5)
    drop_stored(spark)


def covered(texts: list[bytes], least: int) -> list[bytes]:
    """For each text a byte per byte, 1 where a repeated window covers it."""
    seen = Counter(hash(t[i : i + least]) for t in texts for i in range(len(t) - least + 1))
    out = []
    for t in texts:
        marks, end = bytearray(len(t)), 0
        for i in range(len(t) - least + 1):
            if seen[hash(t[i : i + least])] > 1:
                end, start = i + least, max(end, i)
                marks[start:end] = b"\1" * (end - start)
        out.append(bytes(marks))
    return out


@pytest.mark.parametrize("array_bytes", [repeats.ARRAY_BYTES, 1000])
def test_repeats_equal_brute_force(docs, array_bytes):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.select("doc_id", "text").collect()]
    want = []
    for (doc_id, data), marks in zip(rows, covered([d for _, d in rows], 200)):
        kept = bytes(b for b, m in zip(data, marks) if not m)
        want.append((doc_id, len(data), kept, len([run for run in marks.split(b"\0") if run])))
    got = [(r["doc_id"], r["n_bytes"], bytes(r["kept"]), r["n_spans"]) for r in repeats.remove_repeats(docs, array_bytes=array_bytes).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def python_steps(node, above=0):
    """The most Python steps that one task of a physical plan runs at once."""
    here = 0 if "Exchange" in node.nodeName() else above + (node.nodeName() in ("MapInArrow", "ArrowEvalPython"))
    children = node.children()
    return max([here, *(python_steps(children.apply(i), here) for i in range(children.size()))])


def test_removing_repeats_needs_one_python_worker_for_each_task(spark):
    docs = spark.createDataFrame([(1, "ab " * 200), (2, "nothing here"), (3, None)], "doc_id long, text string")
    plan = repeats.remove_repeats(docs)._jdf.queryExecution().executedPlan().initialPlan()
    assert python_steps(plan) == 1


def test_maximal_repeats_list_all_their_places():
    passage = prose(random.Random(2), 80).encode()
    texts = [b"a1" + passage + b"1", b"b2" + passage + b"2", b"c" + passage[:250] + b"!", b"nothing here"]
    found = {(t, offset, length) for t, offset, length, _ in repeats.maximal_repeats(texts, 200)}
    assert found == {(0, 2, len(passage)), (1, 2, len(passage)), (2, 1, 250)}
    assert len({passage for *_, passage in repeats.maximal_repeats(texts, 200)}) == 1


def test_repeated_passages_hold_equal_bytes(docs, spark):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.where("doc_id is not null").collect()}
    groups = defaultdict(set)
    for r in repeats.repeated_passages(docs.where("length(text) < 10000")).where("doc_id is not null").collect():
        groups[r["passage"]].add(texts[r["doc_id"]][r["start"] : r["start"] + r["size"]][:200])
    assert groups and all(len(g) == 1 and len(next(iter(g))) == 200 for g in groups.values())


def test_spellings_equal_brute_force(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice("abcéñ") for _ in range(rng.randint(6, 10))) for _ in range(300)] + ["z" * 60, "z" * 61, "×÷×÷×÷×", "aaaaaaab", "aaaaaab"]
    uses = Counter({w: rng.choice((1, 2, 3, 20, 300, 5000)) for w in base})
    for word in base[:150]:
        at = rng.randrange(len(word))
        uses[word[:at] + rng.choice(("", "q", word[at] + "r")) + word[at + 1 :]] += rng.choice((2, 25))
    rows = [(w, n - 1) for w, n in uses.items()] + [(w, 1) for w in uses] + [(None, 5)]
    got = spellings.group_spellings(spark.createDataFrame(rows, "word string, n long")).collect()

    known = {w: n for w, n in uses.items() if len(w) >= 7 and n >= 2}
    shorter = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}
    near = {w: {v for v in known if v != w and (v in shorter(w) or w in shorter(v) or len(v) == len(w) and sum(a != b for a, b in zip(v, w)) == 1)} for w in known}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-known[v], v), default=None)
        if best and known[best] >= 10 * known[w]:
            form[w] = best
    root = lambda w: root(form[w]) if w in form else w
    want = {(w, n, len(near[w]), form.get(w), known.get(form.get(w)), root(w)) for w, n in known.items()}
    assert len(form) > 20 and {tuple(r) for r in got} == want and len(got) == len(want)
    assert spellings.group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0


def test_a_split_vocabulary_gives_the_same_pairs(spark, monkeypatch):
    rng = random.Random(6)
    words = sorted({"".join(rng.choice("abc") for _ in range(7)) for _ in range(600)})
    vocabulary = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    pairs = lambda: sorted(tuple(sorted((r["word"], r["other"]))) for r in spellings.near_words(vocabulary).collect())
    whole = pairs()
    monkeypatch.setattr(spellings, "MAX_BLOCKS", 64)
    assert pairs() == whole and len(set(whole)) == len(whole) > 100


def test_word_counts_take_whole_texts(spark, docs, odd_texts):
    got = {r["word"]: r["n"] for r in spellings.word_counts(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), 1).collect()}
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    assert got == Counter(w for t in odd_texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)))


@pytest.mark.parametrize("shard, block", [(2_000_000, 8_000_000), (300, 200)])
def test_search_equals_brute_force(spark, docs, odd_texts, shard, block):
    rng = random.Random(8)
    queries = [(i, " ".join(rng.choice(odd_texts[:60]).split()[:20])) for i in range(12)]
    queries += [(20, None), (21, "unheardof"), (22, "word WORD word"), (23, "日本語のテキスト" * 40)]
    terms = lambda text: re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    rows = [(r["doc_id"], Counter(terms(r["text"]))) for r in docs.collect()]
    count, length = sum(1 for _, t in rows if t), sum(sum(t.values()) for _, t in rows)
    holding = Counter(t for _, found in rows for t in found)
    want = []
    for item, text in queries:
        scored = []
        for doc_id, found in rows:
            norm = 25 + 75 * sum(found.values()) * count // length
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 8 * norm))
                for t in terms(text) if found[t])
            scored += [(-score, doc_id is not None, doc_id or 0)] if score > 0 else []
        want += [(item, i, d if named else None, -s) for i, (s, named, d) in enumerate(sorted(scored)[:10], 1)]
    found = ranking.search(spark.createDataFrame(queries, "item_id long, text string"), docs, shard_postings=shard, block_chars=block)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert ranking.search(spark.createDataFrame(queries, "item_id long, text string"), docs.limit(0)).count() == 0
