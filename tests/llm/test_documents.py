"""Document operators against brute-force versions on small rows."""

import math
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import common, decontamination, language, licenses, mixing, secret_scan, simhash

WORDS = [f"w{i}" for i in range(400)]


def words(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


def frame(spark, texts, **more):
    rows = [(i, t, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {k} string" for k in more))


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(20)]
    star = [(100, i) for i in range(101, 130)]
    got = common.connected_components(spark.createDataFrame(chain + star + [(7, 7), (3, 2)], "a long, b long"))
    assert {r["node"]: r["root"] for r in got.collect()} == (
        {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)})


def test_masks_cover_every_pair_within_the_radius():
    rng = random.Random(1)
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        for _ in range(2000):
            flipped = sum(1 << i for i in rng.sample(range(64), radius))
            assert any(m & flipped == 0 for m in masks)


@pytest.mark.parametrize("direct", [2000, 3])
def test_simhash_groups_equal_all_pairs(spark, direct):
    rng = random.Random(2)
    base = words(rng, 400)
    texts = [" ".join(words(rng, 30)) for _ in range(40)] + [" ".join(base)] * 5
    for i in range(60):
        near = list(base)
        near[rng.randrange(400)] = "x"
        texts.append(" ".join(near))
    got = simhash.near_duplicates(frame(spark, texts), direct=direct).orderBy("doc_id").collect()
    prints = np.array([simhash.fingerprint(t, 3) for t in texts], np.int64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    label = np.arange(len(texts))
    while (least := np.where(near, label, len(texts)).min(1)).tolist() != label.tolist():
        label = least
    assert [r["component_id"] for r in got] == label.tolist()
    assert [int(r["fingerprint"], 16) for r in got] == [int(p) % 2**64 for p in prints]


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    got = language.document_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id")
    right, total = got.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert right > 0.98 * total > 0


def test_language_ngrams_span_the_cuts_of_long_texts(monkeypatch):
    rng = random.Random(11)
    text = "".join(rng.choice("abc  .\U0001F600") for _ in range(500))
    whole = np.sort(np.concatenate(list(language.gram_buckets(text))))
    for piece in (1, 2, 7, 100):
        monkeypatch.setattr(language, "_PIECE", piece)
        assert np.array_equal(np.sort(np.concatenate(list(language.gram_buckets(text)))), whole)


def test_language_posteriors_equal_plain_naive_bayes(spark):
    rng = random.Random(12)
    letters = {"aa": "abcde", "bb": "cdefg"}
    labelled = [("".join(rng.choice(letters[k] + " ") for _ in range(40)), k) for k in letters for _ in range(10)]
    asked = ["".join(rng.choice("abcdefg ") for _ in range(6)) for _ in range(40)]

    def grams(text):
        text = re.sub(" +", " ", text)
        return [text[i:i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)]

    counts = {k: Counter(g for text, lang in labelled if lang == k for g in grams(text)) for k in letters}
    size = {k: sum(c.values()) + (1 << language.BUCKET_BITS) for k, c in counts.items()}
    model = language.fit(frame(spark, [t for t, _ in labelled], lang=[k for _, k in labelled]))
    got = language.predict(frame(spark, asked), *model).orderBy("doc_id").collect()
    for text, row in zip(asked, got):
        odds = {k: math.prod((counts[k][g] + 1) / size[k] * 1e4 for g in grams(text)) for k in letters}
        best = max(sorted(odds), key=odds.get)
        assert row["lang_pred"] == best and row["score"] == pytest.approx(odds[best] / sum(odds.values()))


def test_language_counts_come_from_few_jobs(spark):
    """All partitions are read at once, not one job after the other."""
    docs = frame(spark, [f"text number {'x' * i}" for i in range(40)], lang=["en", "de"] * 20).repartition(20)
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    languages, log_prob = language.fit(docs)
    assert jobs() - before < 12
    assert languages == ["de", "en"] and np.allclose(np.exp(log_prob).sum(0), 1)


def test_language_model_and_limits_come_from_every_labelled_document(spark):
    rng = random.Random(13)
    texts = ["".join(rng.choice("abcde ") for _ in range(rng.randrange(5, 9))) for _ in range(9000)]
    languages, labelled = language.learnable(frame(spark, texts, lang=["en"] * len(texts)))
    buckets = [np.concatenate(list(language.gram_buckets(t))) for t in texts]
    whole = np.bincount(np.concatenate(buckets), minlength=1 << language.BUCKET_BITS) + 1.0
    counts = language.count_grams(languages, labelled)
    assert np.array_equal(counts[:, 0], whole)
    means = []
    for text, own in zip(texts, buckets):  # each scored by the counts of all others
        at, n = np.unique(own, return_counts=True)
        if text.strip():
            means.append(n @ np.log((whole[at] - n) / (whole.sum() - n.sum())) / n.sum())
    median = np.median(means)
    below = np.quantile(median - np.array(means), 1 - language.RARE, method="higher")
    assert language.least_log_probs(languages, labelled, counts) == {"en": pytest.approx(median - language.REACH * below)}


def test_masks_hit_every_stretch_with_three_substitutions():
    from itertools import combinations
    for bad in combinations(range(decontamination.STRETCH), decontamination.STRETCH - decontamination.AGREE):
        assert any(not {at + p for p in mask} & set(bad) for mask in decontamination.MASKS
                   for at in range(decontamination.STRETCH - mask[-1]))


def test_contamination_tolerates_substitutions(spark):
    rng = random.Random(4)
    items = [words(rng, 40), words(rng, 15), words(rng, 8)]
    changed = list(items[0])
    for at in (3, 13, 22, 30):
        changed[at] = "other"
    clean = words(rng, 100)
    texts = [" ".join(clean[:50] + changed + clean[50:]), " ".join(items[1]).upper() + "!", " ".join(clean),
             " ".join(clean[:9] + items[0][20:]), " ".join(clean[:9] + items[0][:11] + clean[9:]), " ".join(items[2])]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = decontamination.find_contamination(frame(spark, texts), benchmark)
    assert {tuple(r) for r in got.collect()} == {(0, 0, 50, 36), (1, 1, 0, 15), (3, 0, -11, 20), (5, 2, 0, 8)}


def plain_contamination(texts, items):
    """Every alignment of every text and item, counted token by token."""
    out = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            found = []
            for at in range(1 - len(item), len(text)):
                same = [0 <= at + k < len(text) and text[at + k] == w for k, w in enumerate(item)]
                if len(item) < decontamination.STRETCH:
                    hit = all(same) and (len(item) >= decontamination.ALONE or len(text) == len(item))
                else:
                    hit = any(sum(same[k:k + decontamination.STRETCH]) >= decontamination.AGREE for k in range(len(item) - 14))
                if hit:
                    found.append((sum(same), -at))
            if found:
                equal, at = max(found)
                out.add((d, i, -at, equal))
    return out


def test_contamination_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE", 16)
    rng = random.Random(11)
    items = [words(rng, n) for n in (1, 3, 5, 9, 14, 15, 16, 30, 60)] + [["w1"] * 6, ["w1"] * 20]
    texts = [words(rng, 80) for _ in range(30)] + [list(i) for i in items] + [["w1"] * 90, [], ["w2"]]
    for text in texts[:24]:  # plant an item in whole, with substitutions or without its beginning
        item = list(rng.choice(items))
        for k in rng.sample(range(len(item)), min(len(item), rng.randrange(4))):
            item[k] = "other"
        text[rng.randrange(60):60] = item[rng.choice((0, 0, len(item) // 3)):]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {tuple(r) for r in decontamination.find_contamination(frame(spark, [" ".join(t) for t in texts]), benchmark).collect()}
    assert got == plain_contamination(texts, items)


def test_mix_meets_its_targets_and_shards_are_disjoint(spark):
    rng = random.Random(5)
    source = [rng.choice("aaaaabc") for _ in range(300)] + [None] * 3
    docs = frame(spark, [" ".join(words(rng, rng.randrange(0, 60))) for _ in source], source=source)
    plan = mixing.mix(docs, shards=5, block_words=200).cache()
    per = mixing.taken_words(plan).groupBy("source_size").agg(F.sum("taken").alias("t"), F.max("target").alias("g"),
                                                             F.max(F.col("taken") - 3 * F.col("size")).alias("over"))
    for r in per.collect():
        assert abs(r["t"] - r["g"]) <= 1 and r["over"] <= 0
    assert plan.where("words > 0 and shard is null").isEmpty()
    assert {r[0] for r in plan.select("shard").distinct().collect()} - {None} == set(range(5))
    again = mixing.mix(docs.repartition(7), shards=5, block_words=200)
    key = ["doc_id", "words", "shard", "position"]
    assert again.select(key).exceptAll(plan.select(key)).isEmpty()
    assert sum(mixing.leaf_sizes(1003, 7)) == 1003 and max(mixing.leaf_sizes(1003, 7)) <= 144


def test_mix_targets_equal_weights_shared_step_by_step(spark):
    rng = random.Random(13)
    for sizes in ([5, 900, 40, 3000, 0, 7], [10, 10, 10], [1, 1, 10_000, 2], [0, 0]):
        names = rng.sample([None, "B", "a", "b", "\u00e9", "\uffee", "\U0001F600"], len(sizes))
        source = sorted((n for n in names if n is not None)) + [None] * (None in names)
        weight, size = dict(zip(source, [5, 2, 1] * 3)), dict(zip(names, sizes))
        target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes)), set(names)
        while left > 1e-9 and open_:  # hand out what is left by weight and take back what is above three times the size
            total = sum(weight[n] for n in open_)
            for n in open_:
                target[n] += left * weight[n] / total
            left = sum(max(target[n] - 3 * size[n], 0) for n in open_)
            open_ = {n for n in open_ if target[n] < 3 * size[n]}
            target = {n: min(t, 3.0 * size[n]) for n, t in target.items()}
        rows = spark.createDataFrame(list(size.items()), "source string, size long")
        got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
        assert got == pytest.approx(target)


def test_secret_spans_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(14)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", '"', "'", "AKIA", "0123456789abcdef", "ZZ99",
             "deadbeef", "abcdefghijklmnop", "\U0001F600", "\n", "x", "/+_.-"]  # made-up credentials
    texts = ["".join(rng.choice(parts) for _ in range(60)) for _ in range(150)]
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [("assign", assign, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16)]
    got = secret_scan.scan(frame(spark, texts), str(tmp_path / "ledger")).orderBy("doc_id").collect()
    seen = Counter()
    for text, row in zip(texts, got):
        spans = sorted((m.start(), order, m.end(), kind) for order, (kind, pattern, group, least) in enumerate(rules)
                       for m in re.finditer(pattern, text) if len(m[group]) >= least)
        assert [tuple(s) for s in row["spans"]] == [(kind, start, end) for start, _, end, kind in spans]
        seen.update(kind for *_, kind in spans)
    assert min(seen[kind] for kind, *_ in rules) > 5


def test_secret_spans_and_the_ledger(spark, tmp_path):
    # made-up credentials
    texts = ['\U0001F600 API_key = "abcdefghijkl" and password:short', "AKIA1234567890ABCD " + "0f" * 8, None,
             "token=secret: abcdefghijklmn", "nothing"]
    rules, ledger = secret_scan.RULES, str(tmp_path / "ledger")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secret_scan.scan(frame(spark, texts), ledger).collect()}
    assert got == {0: [("assign", 2, 25)], 1: [("access", 0, 18), ("hex", 19, 35)], 2: [], 3: [], 4: []}
    scanned = spark.read.parquet(ledger).count()
    assert scanned == 3 * len(texts)
    newer = (*rules[:2], secret_scan.Rule("hex", r"[0-9a-f]{4,}", 0, 4, version=2))
    more = frame(spark, [*texts, "cafe"])
    found = secret_scan.scan(more, ledger, newer).orderBy("doc_id").collect()
    assert [tuple(s) for s in found[5]["spans"]] == [("hex", 0, 4)]
    assert spark.read.parquet(ledger).count() == scanned + len(texts) + 3  # one rule for the old blobs, all for the new


def test_license_digest_ignores_layout_and_names(spark):
    text = licenses.KNOWN[0][1]
    texts = ["Copyright (c) 2001 A. Person\n\n" + text.upper().replace("SUBLICENSE", "sub-licence"), text + " more",
             "intro\n* released under the MIT licence\nAll rights reserved", "", None, "?!"]
    got = licenses.find_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r["license"] for r in got] == ["MIT", None, None, None, None, None]
    assert got[2]["notices"] == ["MIT", "all-rights-reserved"]
    assert [r["text_digest"] is None for r in got] == [False, False, False, True, True, True]


@pytest.mark.parametrize("width", [40, 72, 79, 120, 5000])
def test_license_digest_ignores_line_breaks(spark, width):
    """Wherever lines break, also before the word copyright."""
    titles = {name: titles[0] for name, titles in licenses.TITLES.items()}
    full = [(name, text) for name, text in licenses.KNOWN if name in titles and len(text) > 100]
    texts = [f"{titles[name]}\n\nCopyright (c) 2020, A. Person\nAll rights reserved.\n\n" + textwrap.fill(text, width)
             for name, text in full]
    got = licenses.find_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r["license"] for r in got] == [name for name, _ in full]


def test_contamination_of_odd_and_missing_rows(odd_documents, no_documents):
    items = odd_documents.select(F.col("doc_id").alias("item_id"), "text", "score")
    got = decontamination.find_contamination(odd_documents.where("doc_id <> 4"), items.where("item_id <> 4"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(5, 5), (6, 6), (7, 7)}
    # a text that repeats a word 150,000 times
    repeated = spark_items(odd_documents, "word " * 30)
    assert [tuple(r) for r in decontamination.find_contamination(odd_documents, repeated).collect()] == [(4, 1, 0, 30)]
    assert decontamination.find_contamination(no_documents, items.where("item_id <> 4")).collect() == []


def spark_items(docs, *texts):
    return docs.sparkSession.createDataFrame(list(enumerate(texts, 1)), "item_id long, text string")


def test_word_pattern_is_ascii_blanks_only():
    assert re.findall(common.WORD, "a\u00a0b\x1cc d\x0be") == ["a\u00a0b\x1cc", "d", "e"]
