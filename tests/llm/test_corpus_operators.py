"""Corpus operators on small made-up rows, against brute force, with odd rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import byte_bpe, decontamination, interpolated_lm, language_id, license_scan, packing, quality_classifier, quality_rules, shingle_join, toxicity

SCHEMA = "doc_id long, text string, lang string, score int, kept int, component_id int"
LOWER = {i: i + 32 for i in range(65, 91)}


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, near copies, repeats and odd texts."""
    rng = random.Random(7)
    syllables = "an er the on in re at nd st es en of te ed or ti hi as to".split()
    def prose(words: int) -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)) + "."
    texts = [prose(rng.randint(1, 120)) for _ in range(60)]
    base = prose(150).split()
    for _ in range(25):
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return [*texts, *texts[:5], None, "", "  \n\t ", "one", "one two", "one two", "Same Same " * 40, "é!" * 3000, "1 2 3", "***"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", 1, 2, 3) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "a text without an id", None, 1, 2, 3)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.default_rank_file())


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, size, percent):
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = words_of((row.text or "").translate(LOWER))
        sets[row.doc_id] = frozenset(zip(*(words[k:] for k in range(size)), strict=False)) if len(words) >= size else frozenset([tuple(words)] if words else [])
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs, size, percent).where("doc_id is not null").collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_all_links_between_different_sets_are_listed(docs, monkeypatch):
    monkeypatch.setattr(shingle_join, "SETS_TOGETHER", 4)
    monkeypatch.setattr(shingle_join, "SHINGLES_TOGETHER", 50)
    sets = {}
    for row in docs.where("doc_id is not null").collect():
        words = words_of((row.text or "").translate(LOWER))
        sets[row.doc_id] = frozenset(zip(*(words[k:] for k in range(3)), strict=False)) if len(words) >= 3 else frozenset([tuple(words)] if words else [])
    first = {s: min(i for i in sets if sets[i] == s) for s in sets.values() if s}
    want = {(i, j) for a, i in first.items() for b, j in first.items() if a != b and 100 * len(a & b) >= 90 * len(a | b)}
    assert len(want) > 50
    assert sorted(tuple(r) for r in shingle_join.links(docs, 3, 90).collect()) == sorted(want)
    counts = collections.Counter(i for i, _ in want)
    got = {r.doc_id: r.n_links for r in shingle_join.near_duplicates_with_links(docs, 3, 90).where("doc_id is not null").collect()}
    assert got == {i: counts[first[s]] if s else 0 for i, s in sets.items()}


def test_one_of_each_group_stays(docs):
    kept = shingle_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert texts.count("one two") == 1
    assert "a text without an id" in texts


@pytest.mark.parametrize("filter_bits", [1, 20])
def test_dropped_ids_leave_all_other_rows(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(shingle_join, "DROP_FILTER_BITS", filter_bits)
    rows = spark.range(2_000).selectExpr("if(id % 100 = 0, null, id) as doc_id", "cast(id as string) as word", "id as bits")
    dropped = spark.range(0, 2_000, 7).withColumnRenamed("id", "dropped_id")
    got = sorted(r.bits for r in shingle_join._without_ids(rows, dropped).collect())
    assert got == [i for i in range(2_000) if i % 7 or i % 100 == 0]


def test_quality_statistics_match_brute_force(docs):
    for row in quality_rules.judge(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        words, places = words_of(row.text), collections.defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i : i + 8])].append(i)
        repeated = {p + k for found in places.values() if len(found) > 1 for p in found for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_language_model_base_score_is_exact(docs):
    some = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r.doc_id: r for r in interpolated_lm.score_corpus(some, F.col("doc_id") % 3 == 0).collect()}
    tokens = {r.doc_id: [*words_of((r.text or "").translate(LOWER)), None] for r in some.collect()}
    counts = collections.Counter(w for i, t in tokens.items() if i % 3 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    assert got.keys() == tokens.keys()
    for i, t in tokens.items():
        want = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert got[i].base_score == pytest.approx(want, rel=1e-9)
        assert got[i].score < 0


@pytest.mark.parametrize(("group_bytes", "fan_out"), [(4_000_000, 256), (20_000, 3), (20_000, 2)])
def test_language_model_counts_real_word_pairs(docs, monkeypatch, group_bytes, fan_out):
    monkeypatch.setattr(interpolated_lm, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(interpolated_lm, "FAN_OUT", fan_out)
    some = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("held_out", F.col("doc_id") % 3 == 0)
    tokens = {r.doc_id: [None, *words_of((r.text or "").translate(LOWER)), None] for r in some.collect()}
    trained = [t for i, t in tokens.items() if i % 3]
    singles, pairs = collections.Counter(w for t in trained for w in t[1:]), collections.Counter(p for t in trained for p in zip(t, t[1:], strict=False))
    for row in interpolated_lm.count_tokens(some).collect():
        text = tokens[row.doc_id]
        assert row.word_counts == [singles[w] for w in text[1:]]
        assert row.pair_counts == [pairs[p] for p in zip(text, text[1:], strict=False)]


def test_language_model_backs_off_after_unseen_words(spark):
    rows = [(k, "left right " * 20 + f"rare{k} end") for k in range(1, 30)] + [(0, "left right"), (100, "unseen right"), (200, "right left")]
    scored = interpolated_lm.score_corpus(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 100 == 0)
    score = {r.doc_id: r.score for r in scored.collect()}
    assert score[0] > score[200] > score[100] > -20


def test_encoding_matches_the_library_and_decodes(docs, ranks):
    encoding = byte_bpe.encoder(ranks)
    rows = byte_bpe.digests(docs, ranks).join(docs.select("doc_id", "text"), "doc_id").collect()
    for row in rows:
        ids = encoding.encode_ordinary(row.text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


def test_long_texts_are_cut_where_the_pattern_cuts(ranks):
    encoding, rng = byte_bpe.encoder(ranks), random.Random(1)
    for _ in range(500):
        text = "".join(rng.choices("ab 1\n\t    é's_-!\x1c漢", k=50))
        assert byte_bpe.encode_text(encoding, text, rng.choice([2, 3])).tolist() == encoding.encode_ordinary(text)
    assert len(byte_bpe.encode_text(encoding, " " * 300_000)) > 0


def test_packing_loses_no_token(docs, ranks):
    pieces = {}
    for matrix in packing.packed_matrices(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), ranks, row_length=64, rows_per_matrix=4).collect():
        ids = np.frombuffer(matrix.ids, "<u2")
        assert len(ids) == matrix.n_rows * 64 == matrix.cu_seqlens[-1]
        for low, high, doc, piece in zip(matrix.cu_seqlens, matrix.cu_seqlens[1:], matrix.doc_ids, matrix.pieces, strict=False):
            assert low // 64 == (high - 1) // 64
            if piece is not None:
                pieces[doc, piece] = ids[low:high].tolist()
    encoding = byte_bpe.encoder(ranks)
    for row in docs.where("doc_id is not null").collect():
        got = [t for key in sorted(k for k in pieces if k[0] == row.doc_id) for t in pieces[key]]
        assert got == encoding.encode_ordinary(row.text or "")


def test_items_are_found_inside_long_documents(spark):
    rng = random.Random(3)
    item = " ".join(f"item{k}" for k in range(20))
    noise = [f"w{rng.randrange(900)}" for _ in range(5000)]
    rows = [(1, " ".join([*noise[:2500], item.upper().replace(" ", ",  "), *noise[2500:]])), (2, " ".join(noise)), (3, item[: len(item) // 2]), (4, None), (1, item)]
    found = decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, item), (9, item), (8, "too short"), (7, None)], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.containment) for r in found.collect()] == [(1, 9, 1.0)]


def test_license_phrases_and_templates(spark):
    rows = [(1, "x\nReleased under the MIT License.\ncc by-nc"), (2, "This work is licensed under the GNU General Public License, version 3."), (3, None), (4, "the license")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.scan(docs, license_scan.order_templates(docs)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 2, 6, "cc-by-nc,mit")
    assert (got[2].labels, got[2].base_labels, got[2].first_word) == ("gpl", "", None)
    assert [(got[k].n_words, got[k].labels, got[k].score) for k in (3, 4)] == [(0, "", 0.0), (2, "", 0.0)]


def test_wrapped_license_notices_and_full_texts(spark):
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided"
    mpl = "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */"
    mit = "\n".join(textwrap.wrap(dict(reversed(license_scan.FULL_TEXTS))["mit"], 60))
    short = "Released under the\n\nMIT-License\nReleased under the MIT License"
    rows = [(1, f"import os\n{bsd}"), (2, mpl), (3, f"Copyright\n\n{mit}\nprint(1)"), (4, short), (5, bsd.split("\n")[0]), (6, "modification, are permitted")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = {r.doc_id: [(hit.line, hit.label) for hit in r.template_lines] for r in license_scan.scan(docs, license_scan.order_templates(docs)).collect()}
    assert got == {1: [(1, "bsd")], 2: [(0, "mpl-2")], 3: [(2, "mit")], 4: [(0, "mit"), (3, "mit")], 5: [], 6: []}


def test_scattered_words_are_no_license(spark):
    rng = random.Random(5)
    scattered = [f"w{k}" for k in range(1200)]
    for at, word in zip(rng.sample(range(1200), 5), "released under the mit license".split(), strict=True):
        scattered[at] = word
    rows = [(1, "all rights were discussed, seats reserved, copyright explained"), (2, " ".join(scattered)), (3, "Copyright 2020 Some Name. All rights\nreserved.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan(docs, license_scan.order_templates(docs)).collect()} == {1: "", 2: "", 3: "all-rights-reserved"}


def longest_common(a: list[str], b: list[str]) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], last + 1 if x == y else max(row[k], row[k - 1])
    return row[-1]


def test_license_labels_match_all_blocks(spark):
    rng, templates = random.Random(9), [("a", "one two three four five six seven eight nine ten"), ("b", "two two four one"), ("c", "ten nine eight one two two three")]
    words = "one two three four five six seven eight nine ten other".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(200)]
    for _, text in templates * 60:
        changed = text.split()
        for _ in range(rng.randint(0, 2)):
            changed.insert(rng.randrange(len(changed)), rng.choice(words))
        del changed[rng.randrange(len(changed))]
        texts.append(" ".join(rng.choices(words, k=3) + changed + rng.choices(words, k=3)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan(docs, license_scan.order_templates(docs, templates, 80), {}).collect()}
    for k, text in enumerate(texts):
        found, want = text.split(), set()
        for label, template in templates:
            own = template.split()
            for low in range(len(found)):
                block = found[low : low + len(own) + max(3, len(own) // 4)]
                if 100 * len(set(block) & set(own)) >= 80 * len(set(own)) and 100 * longest_common(block, own) >= 80 * len(own):
                    want.add(label)
        assert got[k] == ",".join(sorted(want))
    assert len(set(got.values())) > 4


def test_classifiers_on_held_out_rows(spark):
    """Held-out accuracy on the shared tables' labelled documents."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id", "left")
    languages = language_id.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert languages.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    grades = quality_classifier.document_grades(spark, folder).where(language_id.held_out_fifth()).join(truth.where("quality is not null"), "doc_id")
    assert grades.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95
    toxic = toxicity.document_toxicity(spark, folder).where("held_out").join(truth.where("toxic is not null"), "doc_id")
    assert toxic.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.95


def test_copies_of_a_toxicity_voter_count_as_one():
    """Made-up votes: six good voters, and a weak one that fires more often on clean texts."""
    rng = np.random.default_rng(0)
    toxic = rng.random(4000) < 0.3
    good = np.column_stack([rng.random(4000) < np.where(toxic, 0.5, 0.01) for _ in range(6)])
    weak = rng.random(4000) < np.where(toxic, 0.05, 0.1)
    once, often = (toxicity.posterior_labels(np.column_stack([good, *[weak] * copies])) for copies in (1, 10))
    assert abs(once - often).max() < 0.1
    assert often[weak & ~good.any(1)].max() < 0.5
    assert ((often > 0.5) == toxic).mean() > 0.95


def test_language_filter_drops_unknown_languages_and_noise(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = language_id.fit(documents)
    texts = [
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem.",
        "xqzj kkwv qqpt zzxc vbnq wrtp lkjh gfds qzxw " * 4, None, "12 + 34",
        "All human beings are born free and equal in dignity and rights. They are endowed with reason and conscience.", "hello there",
    ]
    kept = language_id.keep_identified(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    assert sorted(r.doc_id for r in kept.collect()) == [5, 6]
    written = documents.where("text is not null").join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"), "doc_id", "left_semi")
    assert language_id.keep_identified(written, model).count() == written.count() > 300


def test_decontamination_finds_short_items_and_rows_without_an_id(spark):
    items = spark.createDataFrame([(1, "Two words"), (2, "alpha beta gamma delta epsilon zeta eta theta"), (3, "..."), (4, None)], "item_id long, text string")
    rows = [(1, "here are two, words!"), (2, "two other words"), (None, "x alpha beta gamma delta epsilon zeta eta theta y"), (None, "clean"), (None, None), (3, ""), (4, "words two")]
    documents = spark.createDataFrame([(*row, k) for k, row in enumerate(rows)], "doc_id long, text string, item_id int")
    assert sorted(r.item_id for r in decontamination.without_items(documents, items).collect()) == [1, 3, 4, 5, 6]
    assert [(r.doc_id, r.item_id, r.containment) for r in decontamination.find_items(documents, items).collect()] == [(1, 1, 1.0)]


def test_pipeline_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    dropped = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in result.values())
    assert sum(quality == 0 for doc, quality in dropped.items() if doc in result) <= 2
    found = {r.doc_id for r in decontamination.contaminated_documents(spark, folder).select("doc_id").distinct().collect()}
    assert not found & result.keys()
    groups = shingle_join.near_duplicates(documents).collect()
    single = {r.doc_id for r in groups if r.doc_id == r.component_id} - found - {doc for doc, quality in dropped.items() if quality == 0}
    missing = [doc for doc in single if doc not in result and dropped.get(doc) == 1]
    assert len(missing) <= 3


def test_odd_and_empty_tables(spark, docs, ranks):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    for some in (docs, docs.limit(0)):
        held = some.withColumn("held_out", F.lit(False))
        count = some.count()
        results = [
            quality_rules.judge(some), interpolated_lm.score_corpus(some, F.lit(False)), shingle_join.near_duplicates(some),
            language_id.identify(held, language_id.fit(held)), quality_classifier.grade(some, quality_classifier.fit(some, quality_classifier.graded_labels(labels))),
            license_scan.scan(some, license_scan.order_templates(some)), toxicity.score(held, toxicity.fit(some, labels)), byte_bpe.digests(some, ranks),
        ]
        assert [r.count() for r in results] == [count] * len(results)
        packing.packed_matrices(some, ranks).count()
    languages = {r.doc_id: r.lang_pred for r in language_id.identify(docs.withColumn("held_out", F.lit(False)), language_id.fit(docs)).collect()}
    blank = [r.doc_id for r in docs.collect() if r.doc_id is not None and not re.search(r"[^\W\d_]", r.text or "")]
    assert {languages[i] for i in blank} == {"und"}
