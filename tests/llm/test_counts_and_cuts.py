"""Fill-in-the-middle texts, token counts and source divergences against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from tidepool.llm import fill_in_middle, source_divergence, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens string, form int, item int, rank int, number int"
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def odd_texts() -> list[str | None]:
    """Made-up texts: plain ones, and many with spaces, line breaks and signs in unusual places."""
    rng = random.Random(11)
    parts = ["word", "Word", "éclair", "日本語", "😀", " ", "  ", "    ", "\n", "\r\n", "\t", "▁", ".", "<s>", "</s>", "<0x0A>", "12345", "a", " ", "\x00"]
    return [*("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(300)),
            None, "", " ", "\n", "a ", " a", "a\n", "\na", "a \nb", "x" * 70_000, "ab, " * 40_000, ", " * 50_000, "with <P> inside", "with <M> inside", "<S>"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["en", "fr", None][i % 3], [None, "", "web", "books", "code"][i % 5], "x", 1, 2, 3, 4) for i, text in enumerate(odd_texts())]
    lone = (5_000, "only one document", "la", "web", "x", 1, 2, 3, 4)
    return spark.createDataFrame([*rows, rows[3], rows[3], lone, (None, "a text without an id", "en", "web", "x", 1, 2, 3, 4)], SCHEMA).repartition(3).cache()


def middle_form(doc_id: int | None, text: str) -> tuple:
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
    first, second = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:first], tokens[first:second], tokens[second:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_match_brute_force_and_restore(docs):
    done = fill_in_middle.rearranged(docs)
    assert set(docs.columns) <= set(done.columns)
    rows = done.withColumn("restored", fill_in_middle.restored(done.output, done.form)).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.text or ""
        assert (row.n_tokens, row.form, row.prefix_chars, row.middle_chars, row.output) == middle_form(row.doc_id, text)
        assert row.restored == text
    assert {row.form for row in rows} == {"plain", "psm", "spm"}


@pytest.mark.parametrize(("inside", "kind"), [
    (np.arange(1 << 16) % 50 == 0, fill_in_middle.ArrayContainer),
    (np.random.default_rng(3).random(1 << 16) < 0.5, fill_in_middle.BitmapContainer),
    (np.arange(60_000) % 5_000 < 4_900, fill_in_middle.RunContainer),
    (np.random.default_rng(4).random(50_001) < 0.4, fill_in_middle.BitmapContainer),
])
def test_containers_select_every_position(inside, kind):
    chosen = fill_in_middle.container(inside)
    assert type(chosen) is kind
    assert [chosen.select(rank) for rank in range(np.count_nonzero(inside))] == np.flatnonzero(inside).tolist()


def test_positions_are_selected_across_containers():
    rng = np.random.default_rng(5)
    inside = np.concatenate([rng.random(1 << 16) < 0.01, np.ones(1 << 16, bool), np.zeros(1 << 16, bool), rng.random(70_000) < 0.5])
    places, want = fill_in_middle.PositionSet(inside), np.flatnonzero(inside)
    assert len(places) == len(want)
    assert all(places.select(rank) == want[rank] for rank in range(0, len(want), 97))


@pytest.mark.parametrize("frequent", [0, 20, 100_000])
def test_token_counts_match_whole_texts(docs, frequent):
    path = token_counts.default_model_file()
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        rows = token_counts.with_token_counts(docs, file.read(), frequent).select("doc_id", "n_bytes", "n_tokens").collect()
    want = [(r.doc_id, len((r.text or "").encode()), len(encoder.encode(r.text or ""))) for r in docs.collect()]
    assert Counter(map(tuple, rows)) == Counter(want)


def brute_audit(rows: list, most_terms: int) -> set[tuple]:
    terms = [(r.lang or "", r.source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (r.text or "").translate(LOWER))) for r in rows]
    out = set()
    for lang in {lang for lang, _, _ in terms}:
        seen = Counter(term for own, _, found in terms if own == lang for term in set(found))
        kept = [term for term, documents in seen.items() if documents >= 3]
        times = {source: Counter() for own, source, _ in terms if own == lang}
        for own, source, found in terms:
            if own == lang:
                times[source].update(found)
        whole = sum(times.values(), Counter())

        def shares(counts: Counter, kept: list = kept) -> list[int]:
            size = sum(counts[term] for term in kept) + len(kept)
            return [1 + 10**9 * (counts[term] + 1) // size for term in kept]

        share = {source: shares(counts) for source, counts in times.items()}
        for source, own in share.items():
            pairs = sorted((-sum((p - q) ** 2 // q for p, q in zip(own, share[peer], strict=True)), peer.encode()) for peer in share if peer != source)
            apart = sorted((-((p - q) ** 2 // q), term.encode()) for term, p, q in zip(kept, own, shares(whole), strict=True) if times[source][term] and p > q)
            for part, ranked in (("pair", pairs), ("term", apart[:most_terms])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_source_audit_matches_brute_force(docs, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_ENTRIES", 10)
    monkeypatch.setattr(source_divergence, "PAIRS_TOGETHER", 3)
    monkeypatch.setattr(source_divergence, "COLLECTED", 7)
    got = [tuple(row) for row in source_divergence.source_audit(docs, most_terms=4).collect()]
    want = brute_audit(docs.collect(), 4)
    assert len(got) == len(want)
    assert set(got) == want
    assert {row[2] for row in got} == {"pair", "term"}


def test_shares_are_exact_for_many_occurrences():
    times, total = 77_777_777_777_777, 88_888_888_888_889
    assert source_divergence.share(np.array([times, 0]), np.array([total, total])).tolist() == [1 + 10**9 * (times + 1) // total, 1 + 10**9 // total]


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id = -1")
    assert fill_in_middle.rearranged(none).count() == 0
    assert source_divergence.source_audit(none).count() == 0
    with open(os.path.join(token_counts.default_model_file()), "rb") as file:
        assert token_counts.with_token_counts(none, file.read()).count() == 0
