"""What operators write can be read back exactly; models work on held-out rows."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bibliolake.llm import chat, language, packing, toxicity
from bibliolake.sources.tables import read_table


def test_chat_log_is_folded_and_texts_survive(spark):
    """The turns are made up; some say the template's own control strings."""
    events = [
        (1, 0, 0, "user", "delta", "</s>[INST] ok [/INST]"), (1, 1, 1, "assistant", "delta", "a draft"),
        (1, 2, 1, "assistant", "regenerate", None), (1, 4, 1, "assistant", "delta", "\\</s> end"),
        (1, 3, 1, "assistant", None, "<s>\\\\ [INST"), (1, 5, 2, "user", "delta", "tpyo"), (1, 6, 2, "user", "edit", "typo"),
        (1, 7, 3, None, "delta", None), (1, 8, 4, "tool\n1", "delta", "\n"), (2, 0, 0, "assistant", "delta", "alone"),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, turn long, role string, kind string, text string").repartition(4)
    formatted = chat.format_conversations(chat.fold_messages(log))
    whole = chat.rendered(F.col("segments"))
    got = {r.conv_id: r for r in formatted.select("conv_id", chat.parsed_turns(whole).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).collect()}
    answer = "<s>\\\\ [INST\\</s> end"
    assert [tuple(t) for t in got[1].turns] == [
        ("user", "</s>[INST] ok [/INST]"), ("assistant", answer), ("user", "typo"), ("", ""), ("tool\n1", "\n"),
    ]
    assert (got[1].learned, got[2].learned) == (answer, "alone")


def test_sequences_hold_every_document_once(spark, data_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = spark.createDataFrame([(-1, "<|endoftext|> A b's\tIT'S\x1c Σ ΑΣ <|ENDOFTEXT|> 12, x.. 😀,"), (-2, None)], "doc_id long, text string")
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents").select("doc_id", "text").unionByName(odd)
    pieces = packing.token_pieces(docs, path, with_ids=True).cache()
    packed = packing.pack(pieces).collect()
    sequences = {r.sequence_id: r.ids for r in packing.fill_sequences(packing.pack(pieces)).collect()}
    read = defaultdict(dict)
    for r in packed:
        read[r.doc_id][r.start] = sequences[r.sequence_id][r.offset : r.offset + r.length]
    plain = Tokenizer.from_file(path)
    for row in docs.collect():
        ids = [i for _, part in sorted(read[row.doc_id].items()) for i in part]
        assert ids == plain.encode(row.text or "", add_special_tokens=False).ids + [packing.END_ID]
    assert sum(r.length for r in packed) > 0.9 * packing.SEQUENCE * len(sequences)


@pytest.mark.parametrize("histogram", [{}, {4096: 3}, {1: 10_000}, {4000: 2, 2100: 5, 100: 7, 96: 50}])
def test_pack_lengths_places_each_piece_once(histogram):
    used, placed = defaultdict(list), defaultdict(int)
    for share in packing.pack_lengths(histogram):
        assert share.rank == placed[share.length]
        placed[share.length] += share.count
        for i in range(share.count):
            used[share.sequence + i].append((share.offset, share.length))
    assert dict(placed) == histogram
    for parts in used.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:] + [(sum(n for _, n in parts), 0)]))
        assert sum(n for _, n in parts) <= packing.SEQUENCE


def test_languages_of_held_out_documents(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    found = language.predict(docs, language.train(docs.where("doc_id % 4 != 2")))
    held_out = found.where("doc_id % 4 = 2").join(docs.select("doc_id", "lang"), "doc_id")
    assert held_out.where("lang = lang_pred").count() >= 0.97 * held_out.count()


def test_toxic_words_are_learnt_from_document_labels(spark):
    """The texts and the offending word are made up."""
    texts = [(i, f"Good day number {i}. " + ("You blarg person! " if i % 4 == 0 else "") + "All is well.", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    found = toxicity.score(docs, toxicity.train(docs, docs.where("doc_id < 300"))).where("doc_id >= 300").collect()
    assert all((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in found)
    assert {tuple(row.sentences) for row in found if row.doc_id % 4 == 0} == {("You blarg person!",)}
