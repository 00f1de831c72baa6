"""Cases that plain examples miss. All texts and numbers are made up."""

import os
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from bibliolake.llm import decontamination, language, ngram_model, packing, pii, sharding, toxicity

KEYED = "doc_id long, text string"
ITEMS = "item_id long, text string"


def _shingles(text):
    words = text.split()
    return [" ".join(words[i : i + 5]) for i in range(len(words) - 4)] if len(words) >= 5 else [text] * bool(words)


def _alike(a, b):
    a, b = Counter(a), Counter(b)
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_leaks_are_those_of_a_comparison_of_all_windows(spark):
    """Documents hold items whole, edited, in halves, repeated, and split before they are quoted."""
    draw = random.Random(4)
    words = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items = [words(draw.choice([5, 12, 30, 60, 90])) for _ in range(25)] + [["a", "b"] * 15, ["only", "three", "words"]]
    docs = [" ".join(words(60)), "only three words", "here only three words", "a b " * 40, ""]
    for item in items:
        half = len(item) // 2
        docs.append(" ".join(words(20) + item + words(20)))
        docs.append(" ".join(item[:half] + words(70) + item[half:]))
        docs.append(" ".join(item[:half] + words(70) + item[half:] + words(9) + item[:half] + ["new"] + item[half:]))
        docs.append(" ".join(words(5) + [w if i % 17 else "x" for i, w in enumerate(item)] + words(5) + item[:half] * 3))
    expected = set()
    for d, doc in enumerate(docs):
        shingles = _shingles(doc)
        for i, item in enumerate(items):
            own = _shingles(" ".join(item))
            starts = range(max(len(shingles) - len(own), 0) + 1)
            if max(_alike(shingles[s : s + len(own)], own) for s in starts) >= 0.8:
                expected.add((d, i))
    found = decontamination.find_leaks(
        spark.createDataFrame(list(enumerate(docs)), KEYED), spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], ITEMS)
    )
    assert {(row.doc_id, row.item_id) for row in found.collect()} == expected


def test_near_fingerprints_share_a_listed_value():
    draw = random.Random(1)
    for _ in range(500):
        bits = draw.sample(range(64), decontamination.RADIUS)
        changed = [sum(1 << b % 16 for b in bits if b // 16 == block) for block in range(4)]
        assert set(changed) & set(decontamination.CHANGES)


def test_words_that_hold_other_words_are_no_context(spark):
    rows = ["basically 414-555-7134", "historically 414-555-7134", "call 414-555-7134", "Telephone: 414-555-7134"]
    masked = pii.redact_personal_data(spark.createDataFrame(list(enumerate(rows)), KEYED)).orderBy("doc_id").collect()
    assert [row.text for row in masked] == [*rows[:2], "call [LOCAL_PHONE]", "Telephone: [LOCAL_PHONE]"]


def test_dotted_capitals_before_a_mark_keep_their_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = packing.WordEncoder(path)
    text = "İ. İ, Sİ. ǅ, ß. plain. ﬁ, É."
    got, _ = encoder.ids(pa.array([text]))
    assert got.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_short_texts_are_counted_in_small_portions():
    sizes = []
    batch = pa.RecordBatch.from_pydict({"text": ["short text"] * 10_000})
    for part in language.slices([batch], "text", rows=language.ROWS):
        sizes.append(part.num_rows)
    assert max(sizes) <= language.ROWS and sum(sizes) == 10_000


def test_a_rare_label_is_learnt(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_DOCUMENTS", 1000)
    draw = random.Random(6)
    clean = lambda: " ".join(draw.choices(["river", "stone", "garden", "window", "letter", "music"], k=12)) + "."
    rows = [(i, f"{clean()} You zorbling grunfik! {clean()}" if i % 400 == 0 else clean() * 2, int(i % 400 == 0)) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id % 1200 != 0"))
    scores = {row.doc_id: row.score for row in toxicity.score(docs.where("doc_id % 1200 = 0 or doc_id < 300"), model).collect()}
    assert all((score >= 0.5) == (doc_id % 400 == 0) for doc_id, score in scores.items())


def test_every_row_is_written_to_one_shard(spark, tmp_path):
    rows = [(None, "a"), (1, "b"), (1, "c"), (1, "c"), (2, None)]
    assigned = sharding.write_shards(spark.createDataFrame(rows, KEYED), f"{tmp_path}/shards", 2)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert Counter((row.doc_id, row.text) for row in written.collect()) == Counter(rows)
    assert assigned.count() == 5 and {"doc_id", "shard", "slot"} <= set(assigned.columns)


def test_a_very_long_item_that_repeats_itself_gets_one_window(spark):
    texts = ["a b c " * 20_000, "a b c " * 25_000, "c b a " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), KEYED)
    items = spark.createDataFrame([(7, texts[0])], ITEMS)
    found = decontamination.find_leaks(docs, items).orderBy("doc_id").collect()
    assert [(row.doc_id, row.item_id, row.start, row.similarity) for row in found] == [(0, 7, 0, 1.0), (1, 7, 0, 1.0)]


def test_leaks_of_shared_and_missing_keys(spark):
    """Texts under one key are not read as one, and repeated rows count once."""
    item = "one two three four five six seven eight nine ten"
    docs = [(1, "one two three four five six"), (1, "six seven eight nine ten"), (2, item), (2, item), (None, item), (3, None)]
    items = [(5, item), (5, "another question with more than five words"), (5, item), (None, item)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, KEYED), spark.createDataFrame(items, ITEMS)).collect()
    assert {(row.doc_id, row.item_id, row.similarity) for row in found} == {(2, 5, 1.0), (2, None, 1.0)} and len(found) == 2


def test_sequences_of_a_large_batch_are_counted_in_little_memory(tmp_path):
    hashes, _, _ = ngram_model.hashed_words(pa.array([" ".join(f"w{i}" for i in range(1000))]))
    hashes, folder = np.sort(hashes), f"file://{tmp_path}"
    ngram_model.save(folder, f"words{hashes[0]}", hashes)
    ngram_model.save(folder, f"counts{hashes[0]}", np.ones(len(hashes), np.int64))
    model = ngram_model.Model(folder, 3, [int(hashes[0])], [len(hashes)], 4, len(hashes))
    frame = SimpleNamespace(select=lambda *_: SimpleNamespace(mapInArrow=lambda count, _: count))
    draw = random.Random(9)
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(f"w{draw.randrange(1000)}" for _ in range(2000)) for _ in range(1500)]})
    tracemalloc.start()
    counted = 0
    for part in ngram_model.count_sequences(frame, "text", model)(iter([batch])):
        counted += sum(int(np.frombuffer(rows, np.uint32).reshape(4, -1)[3].sum()) for rows in part.column("rows").to_pylist())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted == 2000 * 1500 and peak < 150 << 20, peak


def test_new_words_are_encoded_a_few_at_a_time():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer, sizes = encoder.tokenizer, []

    def encode(words, **options):
        sizes.append(len(words))
        return tokenizer.encode_batch_fast(words, **options)

    encoder.tokenizer = SimpleNamespace(encode_batch_fast=encode)
    texts = [" ".join(f"word{i}, Zeile{i}." for i in range(begin, begin + 20_000)) for begin in (0, 10_000)]
    ids, start = encoder.ids(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(start, start[1:])] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert max(sizes) <= 10_000
