"""Operators against plain programs that do the same on small tables."""

import os
import random
import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from bibliolake.llm import decontamination, ngram_model, pii, queries, repetition, sharding, simhash
from bibliolake.llm.text import split_words

KEYED = "doc_id long, text string"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


BASE = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit, digits: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit, digits: all(int(part) <= 255 for part in hit.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda hit, digits: 12 <= len(digits) <= 19 and luhn(digits)),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit, digits: 9 <= len(digits) <= 15),
]


def test_personal_data_matches_plain_patterns(spark):
    """All addresses and numbers are made up."""
    draw = random.Random(2)
    parts = ["0", "1", "25", "300", ".", ".", "-", " ", "+", "(", ")", "@", "a", "b.c", "é", "😀", "_", "%", "x@y.z",
             "4111111111111111", "4000 0000 0000 0002", "+1 (414) 555-7134", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(3000)]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), KEYED)).collect()
    for doc_id, spans in found:
        expected = sorted(
            (m.start(), rank, m.end())
            for rank, (pattern, valid) in enumerate(BASE)
            for m in re.finditer(pattern, texts[doc_id])
            if valid(m[0], re.sub("[^0-9]", "", m[0]))
        )
        assert [(s.start, s.rank, s.end) for s in spans if s.rank < len(BASE)] == expected, texts[doc_id]


def test_context_and_checksums_decide(spark):
    """The account, whose check digits are right, and the numbers are made up."""
    rows = [(1, "IBAN GB82 WEST 1234 5698 7654 32."), (2, "IBAN GB83 WEST 1234 5698 7654 32."), (3, "call 414-555-7134"), (4, "part 414-555-7134")]
    masked = pii.redact_personal_data(spark.createDataFrame(rows, KEYED))
    got = {row.doc_id: row.text for row in masked.collect()}
    assert got == {1: "IBAN [IBAN].", 2: rows[1][1], 3: "call [LOCAL_PHONE]", 4: rows[3][1]}


def test_context_reaches_over_earlier_numbers(spark):
    """The numbers are made up."""
    far = "x" * 30
    rows = [(1, "phone: 414-555-7134 or 414-555-7135"), (2, f"phone: 414-555-7134 {far} 414-555-7135")]
    masked = pii.redact_personal_data(spark.createDataFrame(rows, KEYED))
    got = {row.doc_id: row.text for row in masked.collect()}
    assert got == {1: "phone: [LOCAL_PHONE] or [LOCAL_PHONE]", 2: f"phone: [LOCAL_PHONE] {far} 414-555-7135"}


def test_account_numbers_end_where_their_country_says(spark):
    """The accounts, whose check digits are right, are made up."""
    accounts = ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947"]
    behind = [" The", " BIC", " BIC ABCDEF12", " 18", " A", ", then", "\n2", " " + accounts[0], ""]
    rows = list(enumerate(f"to {account}{after}" for account in accounts for after in behind))
    masked = pii.redact_personal_data(spark.createDataFrame(rows, KEYED))
    expected = [f"to [IBAN]{after}".replace(accounts[0], "[IBAN]") for _ in accounts for after in behind]
    assert [row.text for row in masked.orderBy("doc_id").collect()] == expected


def test_repeats_match_comparison_of_all_suffixes():
    draw = random.Random(1)
    for _ in range(100):
        texts = [" ".join(draw.choices("abc", k=draw.randrange(25))) for _ in range(4)] + ["a " * 9, None]
        expected = []
        for words in ((text or "").split() for text in texts):
            for i in range(len(words)):
                common = [next((k for k in range(len(words)) if max(i, j) + k >= len(words) or words[i + k] != words[j + k]), 0)
                          for j in range(len(words)) if j != i]
                expected.append(max(common, default=0))
        assert repetition.repeat_lengths(split_words(pa.array(texts))).tolist() == expected


@pytest.mark.parametrize(
    "n_words, passages, passage_words, kept",
    [(1600, 1, 150, False), (2000, 1, 60, False), (1000, 4, 20, False), (2000, 1, 40, True), (1000, 2, 20, True)],
)
def test_long_repeats_decide_where_windows_do_not(n_words, passages, passage_words, kept):
    """Either one long passage or many short ones, each said twice."""
    words = [f"w{i}" for i in range(n_words - passages * passage_words)]
    for i in range(passages):
        words += words[i * 100 : i * 100 + passage_words] + [f"between{i}"]
    result = dict(zip(repetition.MEASURES.names, repetition.measured(pa.array([" ".join(words)]), repetition.Limits())))
    assert (result["base_failed"][0].as_py(), result["kept"][0].as_py()) == (False, kept)


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
def test_close_pairs_are_all_pairs_within_the_radius(radius):
    draw = np.random.default_rng(0)
    prints = draw.choice(draw.integers(0, 2**63, 20, dtype=np.uint64), 300)
    for _ in range(4):
        prints = np.where(draw.random(300) < 0.7, prints ^ (np.uint64(1) << draw.integers(0, 64, 300, dtype=np.uint64)), prints)
    got = {pair for a, b in simhash.close_pairs(prints, np.full(300, 300), radius) for pair in zip(a.tolist(), b.tolist())}
    assert got == {(i, j) for i in range(300) for j in range(i + 1, 300) if int(prints[i] ^ prints[j]).bit_count() <= radius}


@pytest.mark.parametrize("bucket_rows", [4096, 8])
def test_near_duplicate_groups(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    draw = random.Random(3)
    texts = []
    for _ in range(12):
        words = draw.choices([f"w{i}" for i in range(500)], k=200)
        for _ in range(8):
            words = [*words]
            words[draw.randrange(200)] = "changed"
            texts.append(" ".join(words))
    prints = [simhash.majority_bits(simhash.shingle_hashes(text.encode(), 3)) % 2**64 for text in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), KEYED)).collect()
    assert {row.doc_id: row.component_id for row in found} == dict(enumerate(group))


def test_leaks_are_found_and_clean_documents_left(spark):
    draw = random.Random(4)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    items = [words(draw.randrange(14, 60)) for _ in range(30)]
    docs, planted = [], set()
    for doc_id in range(120):
        text, item = words(100), doc_id % 30
        if doc_id < 60:
            passage = [*items[item]]
            if doc_id >= 30:
                passage[-1] = "changed"
            text[40:40] = passage
            planted.add((doc_id, item))
        docs.append((doc_id, " ".join(text).title()))
    benchmark = spark.createDataFrame([(i, ", ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, KEYED), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == planted
    assert all(row.start == 40 and row.similarity >= 0.8 for row in found)


def test_leaks_with_words_changed_in_the_middle_are_all_found(spark):
    """Two changed words alter 10 of 96 shingles: a similarity of 0.81."""
    draw = random.Random(6)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    items = [words(100) for _ in range(600)]
    docs = []
    for doc_id, item in enumerate(items):
        passage = [*item]
        passage[30], passage[60] = "changed", "altered"
        docs.append((doc_id, " ".join(words(20) + passage + words(20))))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(docs, KEYED), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(i, i) for i in range(600)}
    assert max(row.differing_bits for row in found) > decontamination.RADIUS


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_matches_counting(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_model, "TOKENS_PER_SHARD", 500)
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["The", "the", "a", "b", "c", "d", "é"], k=draw.randrange(40))) for _ in range(80)] + [None, "new words"]
    split = lambda text: (text or "").encode().lower().split() + [b"\n"]
    grams, contexts = [Counter() for _ in range(order + 1)], [Counter() for _ in range(order + 1)]
    for words in map(split, texts[:60]):
        for k in range(1, order + 1):
            for i in range(len(words) - k + 1):
                grams[k][tuple(words[i : i + k])] += 1
                contexts[k][tuple(words[i : i + k - 1])] += 1
    docs = spark.createDataFrame(list(enumerate(texts)), KEYED)
    model = ngram_model.train(docs.where("doc_id < 60"), order)
    assert model.shards > 1
    for row in ngram_model.score(docs, model).collect():
        words, base, whole = split(texts[row.doc_id]), 0, 0
        for i, word in enumerate(words):
            chance = (grams[1][(word,)] + 0.5) / (model.tokens + 0.5 * (len(grams[1]) + 1))
            base += log10(chance)
            for k in range(2, min(order, i + 1) + 1):
                context = tuple(words[i - k + 1 : i])
                chance = (grams[k][(*context, word)] + ngram_model.PRIOR * chance) / (contexts[k][context] + ngram_model.PRIOR)
            whole += log10(chance)
        assert abs(row.base_score - base) < 1e-9
        assert abs(row.score - whole) < 0.02 * len(words)


def test_language_model_keeps_no_file_open(tmp_path):
    folder = f"file://{tmp_path}"
    for i in range(300):
        ngram_model.save(folder, f"level{i}", np.arange(i, dtype=np.uint32))
    before = len(os.listdir("/proc/self/fd"))
    levels = [ngram_model.load(folder, f"level{i}") for i in range(300)]
    assert len(os.listdir("/proc/self/fd")) <= before + 5
    assert all((level == np.arange(i)).all() and level.dtype == np.uint32 for i, level in enumerate(levels))


def test_language_model_scores_see_two_words_of_context(spark, tmp_path):
    """Word pairs alone make both sums equal."""
    usual, swapped = ["in the morning", "on the table"], ["in the table", "on the morning"]
    rows = list(enumerate(usual * 50 + swapped))
    spark.createDataFrame(rows, KEYED).write.parquet(str(tmp_path / "documents.parquet"))
    score = {rows[row.doc_id][1]: row.score for row in queries.language_model_scores(spark, str(tmp_path)).collect()}
    assert sum(score[text] for text in usual) > sum(score[text] for text in swapped) + 0.5


def test_shards_are_balanced_and_keep_copies_together(spark):
    draw = random.Random(6)
    texts = ["x" * draw.randrange(2000) for _ in range(600)] + ["a copy"] * 300
    rows = sharding.assign_shards(spark.createDataFrame(list(enumerate(texts)), KEYED), 4).collect()
    load, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for row in rows:
        load[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
        homes[texts[row.doc_id]].add(row.shard)
    assert max(load.values()) - min(load.values()) <= 10
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(home) == 1 for home in homes.values())
