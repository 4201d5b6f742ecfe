"""Near duplicates, decontamination and the text models on small rows made up for the tests."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from tidemark.llm.decontamination import contained_items, without_items
from tidemark.llm.mixing import mix_documents
from tidemark.llm.near_duplicates import keep_one_of_each, near_duplicates
from tidemark.llm.ordinal import CumulativeLink, word_shape
from tidemark.llm.quality_rules import judge_documents
from tidemark.llm.toxicity import StringKernelSVM

LONG = [f"w{i * i % 97}x{i}" for i in range(120)]
EDITS = [" ".join([*LONG[:k], "new", *LONG[k + 1 :]]) for k in range(0, 120, 12)]
TEXTS = [*EDITS, " ".join(LONG), " ".join(LONG), " ".join(LONG[:60]), "a b", "a b", "", None]
SCHEMA = "doc_id long, text string, source string, text_hash string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "s", "own") for i, t in enumerate(texts)], SCHEMA)


def shingles(text):
    words = (text or "").lower().split()
    width = min(5, len(words))
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()


def test_near_duplicates_count_every_link(spark):
    sets = [shingles(t) for t in TEXTS]
    links = dict.fromkeys(range(len(TEXTS)), 0)
    for a, b in combinations(range(len(TEXTS)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    got = near_duplicates(frame(spark, TEXTS)).collect()
    assert {r.doc_id: r.n_links for r in got} == links
    assert {r.doc_id: r.class_id for r in got} == {**dict.fromkeys(range(12), 0), 12: 12, 13: 13, 14: 13, 15: 15, 16: 16}
    kept = keep_one_of_each(frame(spark, TEXTS).union(frame(spark, TEXTS[:1])))
    assert kept.columns == ["doc_id", "text", "source", "text_hash"]
    assert sorted(r.doc_id for r in kept.collect()) == [0, 12, 13, 15, 16]


def test_revisions_stay_one_group(spark):
    texts = []
    for story in range(20):
        words = [f"s{story}w{i}" for i in range(180)]
        for revision in range(10):  # similar to the one before (0.88), not to the one before that
            texts.append(" ".join(words))
            for at in (18 * revision + 4, 18 * revision + 13):
                words[at] = f"s{story}r{revision}a{at}"
    got = near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: r.n_links for r in got} == {i: 1 if i % 10 in (0, 9) else 2 for i in range(200)}
    assert {r.doc_id: r.class_id for r in got} == {i: i // 10 * 10 for i in range(200)}
    assert sorted(r.doc_id for r in keep_one_of_each(frame(spark, texts)).collect()) == [*range(0, 200, 10)]


def test_rows_of_unicode_spaces_stay(spark):
    spaces = "".join(c for c in map(chr, range(0x110000)) if c.isspace())
    texts = [*spaces, spaces, "a\u00a0b", "a b"]
    kept = keep_one_of_each(frame(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == [*range(len(spaces) + 2)]


def test_items_inside_documents(spark):
    items = spark.createDataFrame([(1, " ".join(LONG[20:50])), (2, "too short"), (3, None)], "item_id long, text string")
    docs = frame(spark, [" ".join(LONG), " ".join(LONG[:30]), "", None, " ".join(["pre", *LONG[20:47]])])
    assert sorted((r.doc_id, r.item_id) for r in contained_items(docs, items).collect()) == [(0, 1), (4, 1)]
    assert sorted(r.doc_id for r in without_items(docs, items).collect()) == [1, 2, 3]


def test_quality_threshold_follows_the_trusted_texts(spark):
    words = [f"word{i}" for i in range(100)]
    good = [" ".join(words[i:] + words[:i]) for i in range(100)]
    # Made-up junk: three words in a hundred set it apart.
    junk = [text.replace("word20 ", "zzap ").replace("word50 ", "qqik ").replace("word80 ", "xxon ") for text in good[1:20]]
    docs = frame(spark, good + junk).withColumn("trusted_id", F.lit(1))  # a column of the table's own
    got = judge_documents(docs, spark.range(100).toDF("doc_id")).collect()
    assert not any(r.kept for r in got if r.doc_id >= 100)
    assert sum(r.kept for r in got if r.doc_id < 100) >= 90


def test_mixture_repeats_whole_rows(spark):
    docs = frame(spark, ["a b c", "d e f", ""])
    mixed = mix_documents(docs, share=2.0)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == [0, 0, 1, 1, 2]
    assert mix_documents(docs.where(F.lit(False))).isEmpty()


def test_models_separate_what_they_learned():
    clean = [f"The river runs past house {i} and the old mill." for i in range(60)]
    # Only the insult sets these texts apart; all their other words are in clean ones too.
    toxic = [f"The river runs past nitwit house {i} and the old mill." for i in range(60)]
    machine = StringKernelSVM.fit(clean + toxic, [0] * 60 + [1] * 60)
    low, high, gapped, empty = machine.scores(["The mill runs.", "What a nitwit.", "What a n-i-t-wwit.", ""])
    assert max(low, empty) < 0.5 < min(high, gapped)
    # Altered and hidden insults, made up: inside joined words, after many letters, and with a foreign letter.
    hidden = ["What a well_nitwit_then.", "the_house_on_the_hill_and_the_mill_by_the_river_nitwit", "What a nitxwit.",
              "themillbythehouseonthehillandthemillbytheriver" * 20 + "nitwitandmore"]
    assert machine.scores(hidden).min() > 0.5
    assert max(machine.scores(["the_house_on_the_hill_and_the_mill_by_the_river_runs", "themillbythehouseonthehill" * 50])) < 0.5
    junk = ["BUY!! NOW!! " * 9 for _ in range(40)]
    model = CumulativeLink.fit(junk + toxic[:40] + clean[:40], [0] * 40 + [1] * 40 + [2] * 40)
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    grades = model.tails([junk[0], toxic[50], clean[50]]).sum(axis=1)
    assert grades[0] < grades[1] < grades[2]


def test_shape_covers_the_whole_word():
    assert word_shape("ab-" * 20 + "Z9") == "a-" * 20 + "A0"
