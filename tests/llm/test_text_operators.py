"""Operators on texts against plain Python versions, and on empty and odd tables."""

import os
import zlib

import numpy as np
import plain
import pytest
from lexigraph.llm import (decontaminate, licenses, line_dedup, mixing, ngram_join, quality, quality_rules,
                           sanitize, sharding, token_files)
from pyspark.sql import functions as F


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def test_repeated_lines(odd_docs, odd_texts):
    got = line_dedup.drop_repeated_lines(odd_docs).withColumn("sha", F.sha2("kept_text", 256))
    assert rows(got, "doc_id", "n_lines", "n_dropped", "sha") == plain.repeated_lines(odd_texts)


def test_contamination(spark, odd_docs, odd_texts):
    items = [(1, " ".join(odd_texts[12][1].split()[20:45])), (2, "ONE"), (3, None), (10, odd_texts[15][1][:300]), (4, "")]
    got = decontaminate.contamination(odd_docs, spark.createDataFrame(items, "item_id int, text string"))
    got = got.withColumn("sha", F.sha2(F.array_join("items", ","), 256)).withColumn("k", F.size("items"))
    assert rows(got, "doc_id", "n_words", "n_hit", "k", "sha", "contaminated") == plain.contamination(odd_texts, items)


def test_contamination_in_many_blocks(odd_docs, odd_texts, spark, monkeypatch):
    blocks = decontaminate.phrase_blocks
    monkeypatch.setattr(decontaminate, "phrase_blocks", lambda items: blocks(items, 20))
    words = odd_texts[12][1].split()
    items = [(k, " ".join(words[k:k + 15])) for k in range(20, 30)] + [(40, None), (41, odd_texts[15][1][:300])]
    got = decontaminate.contamination(odd_docs, spark.createDataFrame(items, "item_id int, text string"))
    got = got.withColumn("sha", F.sha2(F.array_join("items", ","), 256)).withColumn("k", F.size("items"))
    assert rows(got, "doc_id", "n_words", "n_hit", "k", "sha", "contaminated") == plain.contamination(odd_texts, items)


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "red big fox ran home"), (2, "red fox ran"), (3, "red")], "doc_id int, text string")
    items = spark.createDataFrame([("a", "red fox ran")], "item_id string, text string")
    index = decontaminate.build_index(docs)
    found = lambda slop: rows(decontaminate.phrase_matches(index, items, slop=slop).where(F.size("matches") > 0), "id")
    assert found(0) == [(2,)]
    assert found(1) == [(1,), (2,)]


def test_text_counts(odd_docs, odd_texts):
    got = quality_rules.apply_rules(odd_docs)
    assert rows(got, "doc_id", *quality_rules.COUNTS, "base_failed") == plain.text_counts(odd_texts)
    assert not got.where("kept and base_failed").count()


def test_limits_follow_sources(spark):
    plainly = " ".join(f"w{k}" for k in range(60))
    docs = [(i, plainly, "en", "prose") for i in range(300)] + [(i, plainly + " |" * 30, "en", "tables") for i in range(300, 600)]
    docs.append((600, plainly + " |" * 30, "en", "prose"))
    got = quality_rules.apply_rules(spark.createDataFrame(docs, "doc_id int, text string, lang string, source string"))
    assert rows(got.where("not kept"), "doc_id") == [(600,)]


def test_junk_does_not_raise_its_own_limit(spark):
    # Made-up junk: an eighth of one source's texts and most of another's are full of signs.
    plainly, junk = (" ".join(f"w{k}{signs}" for k in range(60)) for signs in ("", "|||"))
    docs = [(i, junk if i % 8 == 0 else plainly, "en", "mixed") for i in range(800)]
    docs += [(i, plainly if i % 8 == 0 else junk, "en", "bad") for i in range(800, 1040)]
    docs += [(i, plainly, "en", "clean") for i in range(1040, 1440)]
    got = quality_rules.apply_rules(spark.createDataFrame(docs, "doc_id int, text string, lang string, source string"))
    assert rows(got.where("not kept"), "doc_id") == [(i,) for i, text, *_ in docs if text == junk]


def test_personal_data(odd_docs, odd_texts):
    got = sanitize.sanitize(odd_docs).select("doc_id", F.array_join(F.transform(
        "spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","))
    assert rows(got) == plain.personal_data(odd_texts)


def test_telling_terms(spark):
    # Made-up people: a nickname stands beside one address in every text that has it.
    docs = [(i, f"word{i} said Zorro wrote to hero@mail.example.com with thanks") for i in range(8)]
    docs += [(i, f"they said thanks wrote with the word{i}") for i in range(8, 80)]
    df = spark.createDataFrame(docs, "doc_id int, text string")
    got = sanitize.sanitize(df).join(df, "doc_id").select("doc_id", sanitize.redact(F.col("text"), F.col("spans")))
    first = dict(rows(got))
    assert first[0] == "word0 said  wrote to [email] with thanks"
    assert first[70] == docs[70][1]


def test_terms_beside_data_seen_once(spark):
    # Made-up people: each address stands in one text, beside a name that no other text has.
    names = ["Zorro", "Quixote", "Figaro"]
    docs = [(i, f"they said {name} wrote to box{i}@mail.example.com with thanks") for i, name in enumerate(names)]
    docs += [(i, f"they said thanks and wrote with the word {i}") for i in range(3, 2000)]
    df = spark.createDataFrame(docs, "doc_id int, text string")
    got = sanitize.sanitize(df).join(df, "doc_id").select("doc_id", sanitize.redact(F.col("text"), F.col("spans")))
    changed = {i: text for i, text in rows(got) if text != docs[i][1]}
    assert changed == dict.fromkeys(range(3), "they said  wrote to [email] with thanks")


def test_telling_terms_at_the_ends_of_a_text(spark):
    # Made-up people: their names open and close the texts.
    docs = [(i, "Zorro <hero@mail.example.com> or +1 (875) 555-8822 Quixote") for i in range(3)]
    docs = [(i, text + "!" * i) for i, text in docs] + [(i, f"thanks for word {i}") for i in range(3, 80)]
    got = sanitize.sanitize(spark.createDataFrame(docs, "doc_id int, text string"))
    terms = dict(rows(got.select("doc_id", F.filter("spans", lambda s: s["kind"] == "term")["start"])))
    assert terms[0] == terms[1] == [0, 51]


def test_similar_documents(odd_docs, odd_texts):
    assert rows(ngram_join.similar_documents(odd_docs)) == plain.similar_documents(odd_texts)


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files(spark, odd_docs, odd_texts, tmp_path, bits):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(odd_docs, str(tmp_path / "t"), path, bits=bits)
    want, start = [], 0
    for i, text in odd_texts:
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows(token_files.read_token_files(spark, str(tmp_path / "t"))) == want


def test_licenses(spark):
    texts = ["a b c\nReleased under the MIT License.\nd e", "It is under the public gaze, version 3.", None,
             "w " * 50 + "This work is licensed under the GNU General Public License, version 3. " + "v " * 9]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert rows(got, "doc_id", "licenses") == [(0, ["MIT"]), (1, []), (2, []), (3, ["GPL-3.0"])]


def test_neighbouring_licenses(spark):
    notice = "This work is licensed under the GNU General Public License, version {}. "
    texts = [notice.format(3) + notice.format(2), notice.format(2) + notice.format(3), notice.format(2) * 2,
             notice.format(3) + "It has many changes and some repairs since version 2."]
    got = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    both = ["GPL-2.0", "GPL-3.0"]
    assert rows(got, "doc_id", "licenses") == [(0, both), (1, both), (2, ["GPL-2.0"]), (3, ["GPL-3.0"])]


def test_license_headers(spark):
    texts = {
        "GPL-3.0": """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.""",
        "LGPL-2.1": """ * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.""",
        "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007",
        "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is "
               "hereby granted, provided that",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring "
                   "rights to this work.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "MIT": "// SPDX-License-Identifier: MIT",
        "All-Rights-Reserved": "All rights reserved."}
    around = " ".join(f"w{k}" for k in range(20))
    docs = [(name, f"{around}\n{text}\n{around}") for name, text in texts.items()]
    got = licenses.scan_licenses(spark.createDataFrame(docs, "doc_id string, text string"))
    assert dict(rows(got, "doc_id", "licenses")) == {name: [name] for name in texts}


def test_mix_passes_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 5, "x"), (2, "c", "t", 6, "y")],
                                 "doc_id int, text string, source string, _hash int, _at string")
    got = mixing.in_mixed_order(docs)
    assert got.columns == docs.columns and rows(got) == rows(docs)


def test_one_more_row_moves_a_limit_only_a_little(spark):
    def limit(n):
        docs = [(i, " ".join(f"w{k}" for k in range(60)), "en", "small" if i < n else "large") for i in range(n + 900)]
        docs = [(i, t + " |" * (i % 40 if s == "large" else i % 5), l, s) for i, t, l, s in docs]
        df = quality_rules.measure(spark.createDataFrame(docs, "doc_id int, text string, lang string, source string"))
        words = F.col("n_words").cast("double")
        df = df.withColumns({"chars_per_word": F.col("word_chars") / words, "symbols_per_word": F.col("n_symbols") / words,
                             "dup_lines_per_word": F.lit(0.0), "repeat_share": F.lit(0.0)})
        return quality_rules.limits(df, 5.0, 50).where("of_source = 'small'").first()["most_symbols_per_word"]
    few, more, many = limit(199), limit(200), limit(201)
    assert abs(more - few) < 0.02 * few and abs(many - more) < 0.02 * more


def test_shards(odd_docs, odd_texts):
    got = sharding.shard_documents(odd_docs, 5).toPandas()
    texts = {i: t or "" for i, t in odd_texts}
    assert sorted(got.doc_id) == sorted(texts)
    assert all(len(texts[r[0]].encode()) + 16 == r[1] for r in got.itertuples(index=False))
    assert got.groupby(got.doc_id.map(texts)).shard.nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)


def test_differencing_beats_a_greedy_split():
    sizes = np.random.default_rng(1).integers(1, 1000, 400)
    loads = np.zeros((400, 7), np.int64)
    loads[:, 0] = sizes
    part = sharding.difference(loads)[:, 0]
    total = np.bincount(part, sizes, 7)
    assert total.max() - total.min() <= 10


def test_fair_schedule_stays_within_a_block():
    shares = [500, 333, 120, 46, 1]
    done = np.zeros(5)
    for slot, (source, block) in enumerate(mixing.fair_schedule(shares), 1):
        assert block == done[source]
        done[source] += 1
        assert np.abs(done - np.array(shares) / 1000 * slot).max() < 1
    assert done.tolist() == shares


def test_exact_weights_over_a_long_mix():
    weights = [1 / 3, 0.0001, 0.5, *[0.1666 / 50] * 50]
    shares = mixing.whole_shares(weights)
    total, done = sum(weights), np.zeros(len(weights))
    for slot, (source, _) in enumerate(mixing.fair_schedule(shares, [60_000] * len(weights)), 1):
        done[source] += 1
        if slot % 7 == 0:
            assert np.abs(done - np.array(weights) / total * slot).max() < 1
        if slot == 50_000:
            break
    assert done[1] in (4, 5, 6)


def test_sources_that_run_out_leave_their_slots_to_the_others():
    order = [source for source, _ in mixing.fair_schedule([3, 2, 1], [3, 20, 10])]
    assert len(order) == 33 and sorted(order[:6]) == [0, 0, 0, 1, 1, 2]
    assert all(abs(order[6:n].count(1) - 2 / 3 * (n - 6)) < 2 for n in range(6, 33))


def test_mix_keeps_every_document(odd_docs, odd_texts):
    got = mixing.in_mixed_order(odd_docs, block_bytes=2000)
    assert got.columns == odd_docs.columns
    assert rows(got, "doc_id") == [(i,) for i, _ in odd_texts]


def test_mix_of_very_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 5)
    docs = [(i, "word " * (i % 12 + 1), f"s{i % 12}" if i % 12 else None) for i in range(240)]
    df = spark.createDataFrame(docs, "doc_id int, text string, source string")
    for weights in (None, {"s1": 2.0, "s11": 1.0}):
        got = mixing.mix_sources(df, weights, block_bytes=100)
        assert rows(got, "doc_id", "source") == [(i, source) for i, _, source in docs]
        assert got.select("slot", "place", "row_hash").distinct().count() == 240


@pytest.mark.parametrize("weights", [None, {"s0": 5.0, "s1": 5.0, "s2": 3.0, "s3": 2.0, "s4": 1.0, "s5": 1.0, "s6": 1.0}])
def test_the_smallest_of_many_sources_keep_their_own_weights(spark, monkeypatch, weights):
    monkeypatch.setattr(mixing, "MOST_SOURCES", 3)
    size = {"s0": 900, "s1": 800, "s2": 300, "s3": 200, "s4": 150, "s5": 100, "s6": 50}
    docs = [(f"{s}-{k}", "x" * 10, s) for s, n in size.items() for k in range(n)]
    rows = mixing.mix_sources(spark.createDataFrame(docs, "doc_id string, text string, source string"), weights,
                              block_bytes=100).orderBy("slot", "place", "row_hash").collect()
    assert len(rows) == len(docs)
    share = weights or {s: (10 * n) ** 0.5 for s, n in size.items()}
    # Each source goes at its own weight until it runs out; then the others go on by theirs.
    done, time = dict.fromkeys(size, 0.0), 0.0
    for n, row in enumerate(rows, 1):
        done[row.source] += 1
        while sum(min(size[s], share[s] * time) for s in size) < n - 1e-6:
            left = {s: share[s] for s in size if share[s] * time < size[s] - 1e-9}
            step = (n - sum(min(size[s], share[s] * time) for s in size)) / sum(left.values())
            time += min(step, *((size[s] - share[s] * time) / share[s] for s in left)) + 1e-12
        assert all(abs(done[s] - min(size[s], share[s] * time)) <= 25 for s in size)  # two blocks and a half
    first_out = min(max(r.slot for r in rows if r.source == s) for s in size)
    assert all(r.on_target == (r.slot <= first_out) for r in rows)


def test_quality_on_held_out_texts(spark):
    rng = np.random.default_rng(3)
    names = [f"w{k}" for k in range(400)]
    good = lambda: " ".join(rng.choice(names, 80))
    bad = lambda: " ".join(np.repeat(rng.choice(names, 10), 8))
    docs = [(i, good() if i % 2 else bad()) for i in range(600)] + [(600, None), (601, "")]
    df = spark.createDataFrame(docs, "doc_id int, text string")
    model = quality.fit_quality(df, df.where("doc_id < 400").selectExpr("doc_id", "doc_id % 2 as quality"))
    got = dict(rows(quality.score_quality(df, model)))
    assert np.mean([(got[i] >= 0.5) == bool(i % 2) for i in range(400, 600)]) > 0.95
    assert got[600] == got[601]


def test_quality_reads_the_documents_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(number):
        read.add(1)
        return f"word{number} and more"

    docs = spark.range(50).select(F.col("id").alias("doc_id"), text("id").alias("text"))
    quality.fit_quality(docs, spark.range(50).selectExpr("id as doc_id", "id % 2 as quality"))
    assert read.value == 50


def test_empty_tables(spark, odd_docs, tmp_path):
    none = odd_docs.limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for run in (line_dedup.drop_repeated_lines, quality_rules.apply_rules, sanitize.sanitize, licenses.scan_licenses,
                ngram_join.similar_documents, sharding.shard_documents, mixing.mix_sources,
                lambda d: decontaminate.contamination(d, items),
                lambda d: quality.score_quality(d, quality.fit_quality(d, labels))):
        assert run(none).count() == 0


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"w{k}" for k in range(80))
    docs = spark.createDataFrame([(None, text), (None, text), (3, text), (3, text), (4, None)], "doc_id int, text string"
                                 ).withColumns({"lang": F.lit(None).cast("string"), "source": F.lit(None).cast("string")})
    for run in (line_dedup.drop_repeated_lines, quality_rules.apply_rules, sanitize.sanitize, licenses.scan_licenses,
                ngram_join.similar_documents, sharding.shard_documents, mixing.mix_sources):
        assert run(docs).count() == 5
