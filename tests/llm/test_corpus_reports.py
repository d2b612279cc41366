"""Filter orders, quality rules and phrases against brute force on made-up documents."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from triagekit.llm.filter_audit import audit_filters, neighbour_swaps
from triagekit.llm.phrases import mine_phrases
from triagekit.llm.quality_rules import DIRECTIONS, STATISTICS, apply_quality_rules, describe_texts, fit_trees, learn_quality

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, part string"
# Made-up documents: copies across parts, missing texts and parts, symbols, capitals and repeated lines.
ROWS = [(5, "same text", "en"), (3, "same text", "fr"), (9, "same text", "en"), (1, None, None), (2, "", "en"), (4, " \n ", ""),
        (6, " ".join(f"w{i}" for i in range(250)), "en"), (7, " ".join(f"w{i % 50}" for i in range(250)), "en"),
        (8, "LOUD " + " ".join(f"é{i}" for i in range(199)), "fr"), (10, "a | b\r\na | b\r\na | c\n\na | b\r", "fr"),
        (11, "one two three four five six seven eight nine " * 3, "en"), (12, "x " * 30 + "\n" + "x " * 30, "en"), (None, "no id", "en")]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(*r, "clash") for r in ROWS], SCHEMA).repartition(3).cache()


def found(df, keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_every_order_is_visited_once():
    for n in range(6):
        order, seen = list(range(n)), [tuple(range(n))]
        for i in neighbour_swaps(n):
            order[i:i + 2] = order[i + 1], order[i]
            seen.append(tuple(order))
        assert sorted(seen) == sorted(permutations(range(n)))


def test_filter_orders(spark, table):
    labels = spark.createDataFrame([(5, 1, 1), (6, 1, 0), (8, 0, 1), (9, 1, None), (9, 0, 0), (99, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = {5, 6, 9}, {5, 8}
    fails = {}
    for i, text, _ in ROWS:
        text = text or ""
        words = re.findall(WORD, text)
        fails[i] = {f for f, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": any((t or "") == text and j is not None and (i is None or j < i) for j, t, _ in ROWS)}.items() if failed}
    want = {}
    for part in {lang or "" for *_, lang in ROWS}:
        ids = [i for i, _, lang in ROWS if (lang or "") == part]
        shares = Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                out = {i for i in left if f in fails[i]}
                left -= out
                shares[f] += len(out)
                want[part, "".join(order), step] = [len(left), len(out), sum(f in fails[i] for i in ids) - len(out), sum(fails[i] == {f} for i in ids),
                                                    len(out & good), len(out & toxic)]
        for (p, order, step), values in want.items():
            if p == part:
                values.append(shares[order[step - 1]])
    got = {k: [v[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")]
           for k, v in found(audit_filters(table, labels), ("part", "filter_order", "step")).items()}
    assert got == want
    assert audit_filters(table.limit(0), labels).count() == 0


def test_rows_alike_in_id_and_text_all_pass(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a", "en"), (2, "a", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    first = found(audit_filters(docs, labels), ("filter_order", "step"))["EABCD", 1]
    assert (first["kept"], first["removed"], first["good_lost"]) == (2, 1, 0)


def test_statistics_of_texts(table):
    got = found(describe_texts(table), ["doc_id"])
    for i, text, lang in ROWS:
        text = text or ""
        words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
        runs = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        repeated = {k for j in range(len(words) - 7) if runs[tuple(words[j:j + 8])] > 1 for k in range(j, j + 8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                len(re.findall("[A-Z]", text)), len(re.findall("[.,;:!?]", text)), len(set(words)), len(lines))
        assert tuple(got[i,][s] for s in STATISTICS) == want, text
        assert got[i,]["part"] == "clash" and "text" not in got[i,]
    assert describe_texts(table.limit(0)).count() == 0


def test_constrained_features_never_raise_a_score():
    rng = np.random.default_rng(1)
    x = rng.random((3000, len(DIRECTIONS)))
    good = (x[:, 0] + np.sin(9 * x[:, 5]) + rng.normal(0, 0.3, len(x)) < 0.7).astype(float)
    good[x[:, 1] > 0.8] = 1  # against the constraint
    trees = fit_trees(x, good, DIRECTIONS)
    assert ((trees.scores(x) > 0) == good)[x[:, 1] < 0.8].mean() > 0.85
    for f in np.flatnonzero(DIRECTIONS):
        steps = np.repeat(x[:200], 21, axis=0)
        steps[:, f] = np.tile(np.linspace(-0.1, 1.1, 21), 200)
        assert (np.diff(trees.scores(steps).reshape(200, 21), axis=1) <= 1e-12).all()


def test_quality_of_documents_held_out(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labelled = describe_texts(docs.join(spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality"), "doc_id")).cache()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    judged = apply_quality_rules(labelled.where(held_out), learn_quality(labelled.where(~held_out))).where("not base_failed")
    right, rows = judged.select(F.sum((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert right >= 0.95 * rows > 50


def test_quality_rules_without_labels(spark, table):
    described = describe_texts(table)
    trees = learn_quality(described.withColumn("quality", F.lit(None).cast("int")))
    got = found(apply_quality_rules(described, trees), ["doc_id"])
    assert {i for i, in got if got[i,]["kept"]} == {6, 8}
    assert not got[1,]["kept"] and got[1,]["base_failed"]


def brute_phrases(rows, least, top):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(w)
            counts.setdefault(lang, Counter()).update(tuple(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = [p for p in f if len(p) > 1 and f[p] >= least]
        inside = {}
        for q in phrases:
            for i in range(len(q)):
                for j in range(i + 1, len(q) + 1):
                    if j - i < len(q):
                        inside[q[i:j]] = max(inside.get(q[i:j], 0), f[q])
        found = []
        for p in phrases:
            if inside.get(p, 0) < f[p]:
                score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases(spark):
    rng = np.random.default_rng(3)
    chain = [f"{c}{i}" for i in range(6) for c in ("a", "É", "the")]
    rows = [(None, "en"), ("", None), ("Kept together always here now. kept TOGETHER always here now", "en")] * 4
    for i in range(120):  # made-up texts in which a few words follow each other often
        w = [chain[min(int(rng.exponential(3)), len(chain) - 1)] for _ in range(60)]
        rows.append((" ".join(x + (",", "", "", "\n", "\t")[int(rng.integers(5))] for x in w), ("en", "fr", None)[i % 3]))
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for least, top in ((5, 10_000), (8, 7)):
        assert sorted(map(tuple, mine_phrases(docs, least=least, top=top).collect())) == brute_phrases(rows, least, top)
    assert mine_phrases(docs, least=10 ** 6).count() == 0
    assert mine_phrases(docs.limit(0)).count() == 0
