"""Operators on documents against brute force, round trips and held-out texts."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from triagekit.llm import similar_documents
from triagekit.llm.language_id import identify_language, learn_languages
from triagekit.llm.pseudonyms import pseudonymise
from triagekit.llm.repeated_passages import remove_repeated_passages
from triagekit.llm.sentence_pieces import decode_pieces, encode_pieces
from triagekit.llm.similar_documents import Similarity, keep_one_of_similar_documents, link_similar_documents
from triagekit.llm.source_mixing import mix_sources, mixed_documents, source_targets
from triagekit.llm.token_files import EliasFano, TokenFile, read_token_files, write_token_files


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("sketch_bits", [27, 10])  # the small sketch lets most windows through
def test_repeated_passages(docs, no_docs, rows, sketch_bits):
    seen = Counter(tuple(w[i:i + 35]) for _, t, *_ in rows for w in [words(t)] for i in range(len(w) - 34))
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs, sketch_bits=sketch_bits).collect()}
    for i, text, lang, source, _ in rows:
        w = words(text)
        gone = {j for s in range(len(w) - 34) if seen[tuple(w[s:s + 35])] > 1 for j in range(s, s + 35)}
        assert got[i]["text"] == " ".join(x for j, x in enumerate(w) if j not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["source"]) == (len(w), len(gone), source)
    assert remove_repeated_passages(no_docs).count() == 0


def test_similar_documents(docs, no_docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert group[2] == 0 and group[7] == 6 and group[9] == 8
    assert link_similar_documents(no_docs).count() == 0


def test_three_words_in_all(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string").coalesce(1)
    assert [tuple(r) for r in link_similar_documents(docs).select("doc_id", "n_shingles", "component_id").collect()] == [(1, 1, 1)]


def test_one_of_similar_documents_stays_whatever_the_ids(spark):
    rows = [(None, "alone and without an id", "a"), (None, "both lack an id", "a"), (None, "Both lack an id", "b"),
            (7, "the same row twice", "a"), (7, "the same row twice", "a"), (7, "one id for another text", "a"),
            (None, "only one has an id", "a"), (9, "only one has an id", "b"), (3, None, "a"), (None, " ", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = keep_one_of_similar_documents(docs)
    got = [tuple(r) for r in kept.collect()]
    both = [r for r in got if r in rows[1:3]]
    assert kept.columns == docs.columns and len(both) == 1
    assert Counter(got) == Counter([rows[0], *both, *rows[4:6], *rows[7:]])


def test_families_of_edited_copies_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "BLOCK_SETS", 3)
    random = np.random.default_rng(5)
    texts = []
    for i in range(60):  # made-up copies of one text, each with up to six words changed
        w = [f"w{j}" for j in range(120)]
        for j in random.integers(0, 120, i % 7):
            w[j] = f"x{i}"
        texts.append(w)
    sets = [{tuple(w[j:j + 5]) for j in range(116)} for w in texts]
    group = list(range(60))
    for _ in group:
        for a in range(60):
            for b in range(60):
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in link_similar_documents(docs).collect()}
    assert got == dict(enumerate(group)) and len(set(group)) > 3


def test_overlap_bounds():
    rule = Similarity()
    for n in range(1, 60):
        for m in rule.partners(n, 100):
            shared = rule.overlap(n, m)
            assert 100 * shared >= 75 * (n + m - shared) and 100 * (shared - 1) < 75 * (n + m - shared + 1)
            assert rule.least(n) <= shared and rule.wanted(n) <= min(rule.spare(n), rule.spare(m))


def test_mix_meets_targets(docs, no_docs, rows):
    mix, report = mix_sources(docs, block_words=16)
    got = report.collect()
    sizes = {i: len(words(t)) for i, t, *_ in rows}
    assert {r["doc_id"]: r["size"] for r in got} == sizes
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    for source in ("web", None):
        mine = [r for r in got if rows[r["doc_id"]][3] == source]
        assert sum(r["taken"] for r in mine) == pytest.approx(mine[0]["target"], abs=len(mine))
    texts = mixed_documents(docs, mix)
    assert texts.columns == docs.columns
    assert sum(len(words(r["text"])) for r in texts.collect()) == mix.agg(F.sum("n_words")).first()[0]
    assert mix_sources(no_docs)[1].count() == 0


def test_full_sources_pass_on_what_they_cannot_take():
    targets = source_targets({"a": 10, "b": 1000, None: 1000})
    assert targets["a"] == 20 and sum(targets.values()) == pytest.approx(1.5 * 2010)
    assert targets["b"] == pytest.approx(2995 * 2 / 3) and targets[None] == pytest.approx(2995 / 3)


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data; the second card number has a wrong check digit.
    text = ("Call +1 (385) 555-0163 or jo.do@mail.example.com, card 4111 1111 1111 1111, born 1984-02-29, from 192.0.2.17; "
            "order 4111111111111112, part 12-34, version 1.2.3, 2024-13-45.")
    rows = [(1, text, 5), (2, "again: 4111111111111111 / 192.0.2.17", 5), (3, None, 5), (4, "", 5), (5, "nothing here", 5)]
    got = {r["doc_id"]: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string, n_pseudonyms int"), "k").collect()}
    shape = re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} or \w+@mail.invalid, card (\d{4} \d{4} \d{4} \d{4}), born (\d{4}-\d\d-\d\d), "
                         r"from ([\d.]+); order 4111111111111112, part 12-34, version 1.2.3, 2024-13-45.", got[1]["text"])
    card, born, address = shape.groups()
    digits = [int(d) for d in reversed(card.replace(" ", ""))]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert (card, born, address) != ("4111 1111 1111 1111", "1984-02-29", "192.0.2.17")
    assert got[2]["text"] == f"again: {card.replace(' ', '')} / {address}"
    assert [got[i]["text"] for i in (3, 4, 5)] == [None, "", "nothing here"]
    assert [got[i]["n_pseudonyms"] for i in (1, 2, 3, 4, 5)] == [5, 2, 0, 0, 0]


def test_cards_next_to_other_numbers(spark):
    # Made-up texts around well-known test card numbers; {} stands for the card.
    cards = ["4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111", "3782 822463 10005"]
    around = ["{} 12/27", "{} 123", "order 12 {}", "12 {} 12/27 123", "{} 1227 900", "{} 12th", "{}-123", "no. 7 8 {}, paid"]
    both = "4111111111111111 5500 0000 0000 0004 123-45-6789 4111111111111111 10.0.0.1"
    # In threes, a grouping that no issuer uses; the long row of numbers has no card.
    texts = [a.format(c) for c in cards for a in ["{}", *around]] + [both, "411 111 111 111 111 1", "7 " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = [(r["text"], r["n_pseudonyms"]) for r in pseudonymise(docs, "k").orderBy("doc_id").collect()]
    for i, card in enumerate(cards):
        alone, *others = got[i * (len(around) + 1):(i + 1) * (len(around) + 1)]
        assert alone[0] != card and re.sub(r"\d", "0", alone[0]) == re.sub(r"\d", "0", card)
        assert others == [(a.format(alone[0]), 1) for a in around]
    assert got[-3][1] == 5 and not set(got[-3][0].split()) & set(both.split())
    assert got[-2][1] == 1 and got[-2][0] != texts[-2]


def test_cards_far_into_a_row_of_numbers(spark):
    # Made-up tables of numbers with a well-known test card number near their thousandth place.
    texts = ["5 " * n + "4111 1111 1111 1111" + " 5" * 40 for n in range(990, 1003)]
    got = pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "k").collect()
    assert all("4111 1111 1111 1111" not in r["text"] and re.sub(r"\d", "0", r["text"]) == re.sub(r"\d", "0", texts[r["doc_id"]]) for r in got)


def test_languages_of_held_out_documents(spark, sf001, docs, no_docs):
    table = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(table.where(~held))
    right = identify_language(table.where(held), model).agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    odd = {r["doc_id"]: r for r in identify_language(docs, model).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 and odd[i]["rejected"] for i in (3, 4, 5))
    nothing = learn_languages(no_docs)
    assert {r["lang_pred"] for r in identify_language(docs, nothing).collect()} == {"und"}


def test_no_labelled_document_is_rejected(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("text", "lang")
    short = table.selectExpr("substring_index(trim(text), ' ', 1) AS text", "lang").where(r"text rlike '\\p{L}'")
    docs = table.where(r"text rlike '\\p{L}'").union(short)
    assert identify_language(docs, learn_languages(docs, sample_texts=20)).where("rejected").isEmpty()


def test_languages_of_few_texts_with_many_copies(spark):
    # Made-up words; every text has so many copies that a sample of rows would mostly miss it.
    texts = [(f"{word} {word}{end}", word) for word in ("kalo", "miste", "rufa", "ónka") for end in ("ta", "ne")]
    docs = spark.createDataFrame(texts, "text string, lang string")
    model = learn_languages(docs.crossJoin(spark.range(200)), sample_texts=2)
    assert len(model.languages) == len(texts)
    assert all(r["lang_pred"] == r["lang"] for r in identify_language(docs, model).collect())


def test_token_files_round_trip(docs, no_docs, rows, scratch):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    files = write_token_files(docs, f"file://{scratch}/tokens", path, end_id=2)
    got = {r["doc_id"]: r for r in read_token_files(files).collect()}
    start = 0
    for i, text, *_ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    file = TokenFile(files.orderBy("first_id").first()["path"])
    assert [len(file.document(i)) for i in range(len(file.doc_ids))] == [got[i]["n_tokens"] for i in file.doc_ids]
    assert read_token_files(write_token_files(no_docs, f"file://{scratch}/none", path, end_id=2)).count() == 0


def test_token_ids_of_awkward_texts(spark, scratch):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts with special tokens, and with white space of all kinds at every place.
    texts = ["a<|endoftext|>b", "x <|endoftext|> y", " lead", "trail ", "two  blanks", "tab\t next", "a \n b", "no\u00a0break \u00a0here", "don't  \n\n", "x", " ",
             "中文 中文 é👍🏽 x", "word word Word", "word", "\n", "a\n b\n\n c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r["ids_crc32"] for r in read_token_files(write_token_files(docs, f"file://{scratch}/t", path, end_id=2)).collect()}
    for i, text in enumerate(texts):
        assert got[i] == zlib.crc32(np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4").tobytes()), text


def test_elias_fano():
    for ends in ([], [0], [5], [1, 1, 1], np.cumsum(np.random.default_rng(0).integers(1, 900, 2000))):
        ends = np.array(ends, np.int64)
        index = EliasFano.encode(ends)
        assert index.values().tolist() == ends.tolist() == [index.select(i) for i in range(len(ends))]


def test_pieces_equal_the_library_and_restore_texts(spark, docs, rows):
    from sentencepiece import SentencePieceProcessor

    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    more = ["  two  blanks ", "tab\tand 中文 ｆ 👍🏽", "aaaaaaaaaa aaa", "<s> </s>", "\n"]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(more)], "doc_id long, text string"))
    want = dict([(i, t) for i, t, *_ in rows] + [(100 + i, t) for i, t in enumerate(more)])
    library = SentencePieceProcessor(model_file=path)
    for r in decode_pieces(encode_pieces(texts, path), path).collect():
        assert r["piece_ids"] == (None if want[r["doc_id"]] is None else library.encode(want[r["doc_id"]]))
        assert r["decoded"] == want[r["doc_id"]]
