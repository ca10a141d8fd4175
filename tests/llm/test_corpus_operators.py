"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, URLs and labels are made up for the tests; some are deliberately odd.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chartrank.llm import language, merkle, mixing, nearest, packing, quality, quotes, simhash, toxicity, url_filter
from chartrank.llm.common import connected_components, drop_stored

DOC = "doc_id long, text string, lang string, source string, extra map<string,int>, score string"
LONG = "word " * 60_000


def words(rng, count, syllables=("ka", "lo", "mi", "ten", "sur", "ba")):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randint(1, 300)), "x", f"s{i % 4}", {"a": 1}, "9") for i in range(60)]
    rows += [(60, None, None, None, None, None), (61, "", "x", "s1", None, None), (62, " \n\t", "x", None, None, None), (63, LONG, "x", "s2", None, None)]
    rows += [(None, "no id", "x", "s1", None, None), rows[5], rows[5], (64, rows[5][1], "x", "s0", None, None)]
    return spark.createDataFrame(rows, DOC)


def test_url_verdicts_equal_brute_force(spark):
    rng = random.Random(1)
    urls = [f"{s}://{h}{p}" for s in ("http", "HTTPS") for h in ("A.Example.com", "www.example.com", "example.com", "x.net", "net", "com", "b.org", "")
            for p in ("", "/", "/en/", "/en", "/es/a?b", "/fr/#c", "?/en/", "/EN/")]
    urls += [None, "", "no scheme", "a://b://c/d", "http://" + "a." * 5000 + "net/es/", *[f"http://{words(rng, 1)}.com/{i}" for i in range(300)]]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(url_filter.CRAWL_RULES, "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest[: min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])]
        path = rest[len(host) :]
        path = path[: min([path.find(c) for c in "?#" if c in path] or [len(path)])]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in url_filter.CRAWL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert got[i] == (host, path, best[1], best[2]), url
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


@pytest.mark.parametrize("local_keys", [3_000_000, 300, 0])  # more keys than this are narrowed down by Spark
def test_cascade_separates_listed_keys_exactly(spark, monkeypatch, local_keys):
    monkeypatch.setattr(url_filter, "LOCAL_KEYS", local_keys)
    universe = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    levels = url_filter.build_cascade(universe, universe.where("key like '%7'"), 20_000)
    assert len(levels) > 1
    rows = universe.select("key", *url_filter.key_hashes(F.col("key"))).toPandas()
    member = url_filter.listed(levels, rows["h1"].to_numpy(), rows["h2"].to_numpy())
    assert (member == rows["key"].str.endswith("7").to_numpy()).all()


def test_both_toxicity_dictionaries_are_trained(spark):
    rng = random.Random(4)
    greek = [words(rng, 4000, ("και", "λό", "μι", "τεν")) for _ in range(40)]
    latin = [words(rng, 300, ("ka", "lo", "mi", "ten")) for _ in range(400)]
    insults = ["zwurbelkopf", "plimpfnase", "grottelhans"]  # invented
    rude = [" ".join(w if rng.random() < 0.9 else rng.choice(insults) for w in text.split()) for text in latin[:200]]
    toxic, ordinary = toxicity.train_dictionaries(rude, latin[200:] + greek)
    assert toxic[:4] == ordinary[:4] == bytes.fromhex("37a430ec")  # how trained dictionaries begin
    assert len(toxic) == len(ordinary) and "λό".encode() in toxic  # long texts of any script take part
    assert all(w.encode() in toxic and w.encode() not in ordinary for w in insults)
    distance = toxicity.Distance(toxic, ordinary)
    assert distance.features(rude[0])[0] > 1 > distance.features(latin[0])[0] + 0.5


def test_edit_fingerprints_follow_their_definition(spark, odd_docs):
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = {r["doc_id"]: r for r in merkle.edit_fingerprints(docs).collect()}
    ids = sorted(texts, reverse=True)
    assert sorted(got) == sorted(ids)
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        text, cut = texts[doc_id], len(texts[doc_id]) // 3
        edited = text[: len(text) - cut] + texts[after][:cut]
        row = got[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row["fingerprint"] == row["edited_fingerprint"]) == (text == edited)
    by_text = defaultdict(set)
    for doc_id, row in got.items():
        by_text[row["fingerprint"]].add(texts[doc_id])
    assert all(len(same) == 1 for same in by_text.values())
    assert merkle.edit_fingerprints(odd_docs).count() == odd_docs.count()
    assert merkle.edit_fingerprints(odd_docs.limit(0)).count() == 0


def test_changed_paragraphs_are_located(spark):
    df = spark.createDataFrame([("a\nb\n\nc\nd", "a\nB\n\nc\nd\ne")], "x string, y string")
    row = df.select(merkle.changed_paragraphs(merkle.merkle_tree(F.col("y")), merkle.merkle_tree(F.col("x"))).alias("c")).first()
    assert [tuple(c) for c in row["c"]] == [(0, 1), (1, 2)]


def brute_fingerprint(text):
    tokens = [w for w in (text or "").translate(str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})).encode().split()]
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rng = random.Random(5)
    base = words(rng, 400).split()
    near = []
    for i in range(25):
        base[rng.randrange(400)] = "changed"
        near.append((100 + i, " ".join(base), "x", "s", None, None))
    docs = odd_docs.unionByName(spark.createDataFrame(near, DOC))
    prints = [(r["doc_id"], brute_fingerprint(r["text"])) for r in docs.collect()]
    group = {f: f for _, f in prints}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if bin(a ^ b).count("1") <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    first = defaultdict(lambda: None)
    for doc_id, f in prints:
        if doc_id is not None and (first[group[f]] is None or doc_id < first[group[f]]):
            first[group[f]] = doc_id
    got = Counter((r["doc_id"], r["fp"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert got == Counter((d, f, first[group[f]]) for d, f in prints)
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


def test_the_index_of_fingerprints_is_not_broadcast(spark, tmp_path):
    spark.range(1000).select(F.xxhash64("id").alias("fp")).write.parquet(str(tmp_path / "prints"))
    pairs = simhash.close_pairs(spark.read.parquet(str(tmp_path / "prints")))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_documents_are_not_broadcast(spark, odd_docs):
    """Whatever is joined grows with the documents, and a broadcast gathers it on the driver."""
    for found in (simhash.near_duplicates(odd_docs), simhash.keep_one(odd_docs)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_different_texts_that_share_an_id_are_kept(spark):
    rng = random.Random(12)
    one, two = words(rng, 80), words(rng, 80)
    docs = spark.createDataFrame([(1, one), (1, two), (2, one), (1, one)], "doc_id long, text string")
    assert sorted(tuple(r) for r in simhash.keep_one(docs).collect()) == sorted([(1, one), (1, two)])


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["vertex"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_quotes_are_linked_through_nested_and_partial_replies(spark):
    rows = [
        (1, "How do the ovens work here?\nThey look rather old."),
        (2, "> How do the  OVENS work\n> here?\nPress the red button twice."),  # wrapped differently
        (3, ">> They look rather old.\n> Press the red button twice.\n\nThanks, that helped a lot."),
        (4, "Unrelated question about trains."),
        (5, "> Nobody has ever written this.\nIndeed."),
        (6, None), (None, "x"), (7, ">" * 20_000 + " deep\n" + LONG), (7, ""),
    ]
    got = {r["message_id"]: r for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: r["parent_id"] for i, r in got.items()} == {1: None, 2: 1, 3: 2, 4: None, 5: None, 6: None, 7: None}
    assert [(got[i]["conversation_id"], got[i]["turn"]) for i in (1, 2, 3)] == [(1, 1), (1, 2), (1, 3)]
    assert (got[2]["text"], got[3]["text"], got[5]["text"]) == ("Press the red button twice.", "Thanks, that helped a lot.", "Indeed.")


def test_repeated_messages_keep_their_own_conversations(spark):
    # Made-up chats that open with the same question; the last two run side by side.
    rows = [
        (1, "How do I reset the oven?"), (2, "> How do I reset the oven?\nHold the red button."),
        (11, "How do I reset the oven?"), (12, "> How do I reset the oven?\nPull the plug for a minute."),
        (21, "Is the train late?"), (22, "Is the museum open on Sunday?"),
        (23, "> Is the train late?\nI am afraid it is."), (24, "> Is the museum open on Sunday?\nI am afraid it is."),
        (25, ">> Is the train late?\n> I am afraid it is.\nThen I will walk."),
    ] + [(100 + i, "> How do I reset the oven?\nSame here.") for i in range(300)]
    got = {r["message_id"]: r["parent_id"] for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: got[i] for i in (1, 2, 11, 12, 23, 24, 25)} == {1: None, 2: 1, 11: None, 12: 11, 23: 21, 24: 22, 25: 23}
    assert {got[100 + i] for i in range(300)} == {11}


def test_short_messages_are_found_by_their_quotes(spark):
    # Made-up chat turns.
    rows = [(1, "Shall I book the table?"), (2, "> Shall I book the table?\nYes"), (3, "Shall I call them?"), (4, "> Shall I call them?\nYes"),
            (5, ">> Shall I book the table?\n> Yes\nDone"), (6, "> Done\nThanks!"), (7, "> Thanks!\n:)")]
    got = {r["message_id"]: r["parent_id"] for r in quotes.link_quotes(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: 5, 7: 6}


def test_neighbours_reach_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[10:60] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest.nearest_neighbours(table, table.where("vec_id % 100 in (0, 11)")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    found = total = 0
    for query, near in got.items():
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 9))) if i != query][:20]
        assert len(near) == 20 and query not in dict(near)
        assert all(abs(scores[i] - s) < 1e-9 for i, s in near)
        found, total = found + len({i for i, _ in near} & set(order)), total + 20
    assert len(got) == 60 and found / total >= 0.9
    few = nearest.nearest_neighbours(table.where("vec_id < 4"), table.where("vec_id < 2"))
    assert few.count() == 6 and nearest.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_packing_round_trip(spark, odd_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    special = spark.createDataFrame([(70, "a <|endoftext|> b ’tis   \n\n 12", "x", "s", None, None)], DOC)
    docs = odd_docs.unionByName(special).dropDuplicates(["doc_id"])
    stored = packing.token_pieces(docs, path).toPandas()
    for r in docs.collect():
        own = stored[stored["doc_id"].isna() if r["doc_id"] is None else stored["doc_id"] == r["doc_id"]].sort_values("piece")
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        assert (own["length"].iloc[1:] == 1024).all() and own["start"].tolist() == [0, *own["length"].cumsum()][:-1]
    places = packing.packed_documents(docs, path).toPandas()
    for _, own in places.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()][:-1] and own["length"].sum() <= 1024
    assert len(places) == len(stored) and set(places["ids_crc32"]) == {zlib.crc32(b) for b in stored["ids"]}
    assert places["sequence_id"].nunique() <= places["length"].sum() / 1024 * 1.1 + 1
    assert packing.packed_documents(docs.limit(0), path).count() == 0


def test_patterns_use_every_piece_once():
    rng = random.Random(4)
    for lengths in ([1] * 3000, [600] * 5 + [1024] * 3, [rng.randint(1, 1024) for _ in range(5000)], [341] * 7 + [342] * 2 + [512]):
        patterns = packing.fill_patterns(Counter(lengths))
        used = Counter()
        for times, pattern in patterns:
            assert sum(pattern) <= 1024
            used.update({n: k * times for n, k in Counter(pattern).items()})
        assert used == Counter(lengths)
        assert sum(t for t, _ in patterns) <= sum(lengths) / 1024 * 1.02 + 5 or lengths[0] == 600


def test_mix_meets_targets(spark, odd_docs):
    rng = random.Random(6)
    more = spark.createDataFrame([(1000 + i, words(rng, rng.randint(5, 60)), "x", "abcd"[i % 7 % 4], None, None) for i in range(2000)], DOC)
    rows = mixing.mix_sources(more.unionByName(odd_docs)).collect()
    assert len(rows) == 2000 + odd_docs.count()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode().split()) and 0 <= r["copies"] <= 3
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    order = sorted(s for s in size if s is not None) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, free = {}, set(order)
    while True:
        rest = sum(size.values()) - sum(want.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * size[s]}
        if not over:
            break
        want |= {s: 3 * size[s] for s in over}
        free -= over
    want |= share
    for s in order:
        assert target[s] == pytest.approx(want[s])
        if s and len(s) == 1:
            assert abs(taken[s] - want[s]) <= 30
    again = {(r["doc_id"], r["copies"]) for r in mixing.mix_sources(more.unionByName(odd_docs).repartition(5)).collect()}
    assert again == {(r["doc_id"], r["copies"]) for r in rows}
    assert mixing.mix_sources(more.limit(0)).count() == 0


def area_under_curve(good, bad):
    return np.mean([(g > b) + (g == b) / 2 for g in good for b in bad])


def test_classifiers_on_unseen_texts(spark, odd_docs):
    rng = random.Random(8)
    rows = []
    for i in range(900):
        kind = ("plain", "rude", "poor")[i % 9 % 4 % 3]
        lang, syllables = ("aa", ("ka", "lo", "mi", "ten")) if i % 2 else ("bb", ("sch", "ur", "eit", "ver"))
        text = words(rng, rng.randint(60, 200), syllables)
        if kind == "rude":  # an invented insult
            text = " ".join(w + " zwurbelkopf" * (j % 25 == 3) for j, w in enumerate(text.split()))
        rows.append((i, text.upper().replace(" ", "!! ") if kind == "poor" else text, lang, kind, None, None))
    docs = spark.createDataFrame(rows, DOC)
    labels = docs.select("doc_id", (F.col("source") == "rude").cast("int").alias("toxic"), (F.col("source") != "poor").cast("int").alias("quality"))
    everything = docs.unionByName(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    kind = {r[0]: r[3] for r in rows}
    unseen = lambda scores, folds, fold: {i: s for i, s in scores.items() if i in kind and i >= 100 and zlib.crc32(str(i).encode()) % folds == fold}

    model = toxicity.toxicity_model(docs, labels)
    scored = toxicity.score_toxicity(everything, model, ["doc_id"]).collect()
    assert len(scored) == everything.count() and all(0 <= r["toxicity"] <= 1 for r in scored)
    held = unseen({r["doc_id"]: r["toxicity"] for r in scored}, 4, 2)
    assert area_under_curve([s for i, s in held.items() if kind[i] == "rude"], [s for i, s in held.items() if kind[i] != "rude"]) > 0.95

    scored = quality.score_quality(everything, quality.quality_model(docs, labels), ["doc_id"]).collect()
    held = unseen({r["doc_id"]: r["quality"] for r in scored}, 5, 0)
    assert area_under_curve([s for i, s in held.items() if kind[i] != "poor"], [s for i, s in held.items() if kind[i] == "poor"]) > 0.95

    found = {r["doc_id"]: r for r in language.identify(everything, language.language_identifier(everything), ["doc_id"]).collect()}
    held = unseen(found, 4, 2)
    assert np.mean([r["lang_pred"] == rows[i][2] for i, r in held.items()]) > 0.98
    assert np.mean([r["accepted"] for r in held.values()]) > 0.98
    blank = everything.where("trim(coalesce(text, '')) rlike '^\\\\s*$'").select("doc_id").collect()
    assert {found[r["doc_id"]]["lang_pred"] for r in blank if r["doc_id"] >= 61} <= {"und"}

    nothing = docs.limit(0)
    assert toxicity.score_toxicity(everything, toxicity.toxicity_model(nothing, labels.limit(0)), ["doc_id"]).count() == everything.count()
    assert quality.score_quality(nothing, quality.quality_model(nothing, labels), ["doc_id"]).count() == 0
    assert {r["lang_pred"] for r in language.identify(odd_docs, language.language_identifier(nothing), ["doc_id"]).collect()} == {"und"}


def test_every_sequence_of_a_language_counts(spark):
    rng = np.random.default_rng(3)  # made-up text in a script of many characters
    text = "".join(map(chr, rng.integers(0x4E00, 0x9F00, 400_000)))
    docs = spark.createDataFrame([(i, text, "zz") for i in range(8)], "doc_id long, text string, lang string")
    grams = np.unique(language.packed(text, language.letter_table()))
    assert len(language.language_identifier(docs).models.grams) >= len(grams)


def made_up_languages(spark, texts):
    """Documents in invented languages, so many of each."""
    rng = random.Random(9)
    syllables = {"aa": ("ka", "lo", "mi", "ten"), "bb": ("sch", "ur", "eit", "ver"), "rare": ("zo", "qui", "pax", "dru"), "other": ("zo", "qui", "pex", "dri", "woh")}
    rows = [(lang, words(rng, rng.randint(60, 200), syllables[lang])) for lang, count in texts.items() for _ in range(count)]
    return spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(rows)], "doc_id long, text string, lang string")


def test_languages_with_few_texts_have_limits_too(spark):
    known = made_up_languages(spark, {"aa": 300, "bb": 300, "rare": 8})
    unknown = made_up_languages(spark, {"other": 50})
    found = language.identify(unknown, language.language_identifier(known), ["doc_id"]).collect()
    assert any(r["lang_pred"] == "rare" for r in found) and not any(r["accepted"] for r in found)


@pytest.mark.parametrize("left_out", ["en", "de"])
def test_a_language_left_out_of_training_is_rejected(spark, sf001, left_out):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text", "lang").where("lang is not null")
    identifier = language.language_identifier(docs.where(F.col("lang") != left_out))
    found = language.identify(docs, identifier, ["doc_id", "lang"])
    found = found.where("chars > 0 and pmod(crc32(cast(doc_id as string)), 4) = 2").groupBy((F.col("lang") == left_out).alias("unknown"))
    share = {r["unknown"]: r["share"] for r in found.agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert share[True] < 0.05 and share[False] > 0.95


def test_models_are_probabilities():
    letters = language.letter_table()
    counts = {lang: [np.zeros(0, np.uint64), np.zeros(0, np.int64)] for lang in "ab"}
    for lang, text in (("a", "abra cadabra abra"), ("b", "banana bandana")):
        language.merge(counts[lang], [language.packed(text, letters)])
    models = language.Models({k: tuple(v) for k, v in counts.items()})
    context = language.packed("abr", letters)[-2] >> np.uint64(16) << np.uint64(16)
    chars = np.array(sorted({ord(c) for c in "abrcdn "}), dtype=np.uint64)
    assert np.allclose(models.probability(context + chars, 4).sum(axis=0) + models.probability(np.array([context + np.uint64(999)]), 4)[0], 1)


def test_stored_intermediates_are_removed(spark):
    drop_stored(spark)


def test_a_text_of_two_million_spaces_is_packed(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, " " * 2_000_000), (2, "plain")], "doc_id long, text string")
    got = packing.packed_documents(docs, tokenizer).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r["doc_id"]: r["n"] > 1 for r in got} == {1: True, 2: True}


def test_messages_of_many_lines_are_parsed_in_one_go(spark):
    lines = [f"{'> ' * (i // 3 % 3)}line {i}" for i in range(100_000)]
    started = time.monotonic()
    found = spark.createDataFrame([("\n".join(lines),)], "text string").select(quotes.passages(F.col("text")).alias("p")).first()["p"]
    assert time.monotonic() - started < 30
    assert len(found) == len(lines) // 3 + 1 and found[1] == (1, "line 3\nline 4\nline 5")


def test_letters_beyond_the_basic_plane_make_a_language(spark):
    letters = language.letter_table()
    gothic, deseret = (language.packed("".join(map(chr, range(start, start + 20))), letters) for start in (0x10330, 0x10450))
    assert len(gothic) > 15 and not set(gothic.tolist()) & set(deseret.tolist())


def test_a_few_long_documents_do_not_keep_a_source_from_its_target(spark):
    rng = random.Random(9)
    sizes = {s: [rng.randint(4000, 9000) for _ in range(3)] + [20] * 200 for s in "abc"} | {"d": [rng.randint(50, 900) for _ in range(10)]}
    rows = [(1000 * i + j, "w " * n, s) for i, (s, own) in enumerate(sizes.items()) for j, n in enumerate(own)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for source in sizes:
        own = [r for r in got if r["source"] == source]
        untaken = min((r["size"] for r in own if not r["copies"]), default=20)
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= untaken
        assert all(0 <= r["copies"] <= 3 for r in own)
