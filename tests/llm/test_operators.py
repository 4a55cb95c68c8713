"""Each operator against a plain version of the same rule, on small made-up rows."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import redacted, with_language, without_copies
from platewise.llm.language import identify_languages
from platewise.llm.licences import Scanner, TEMPLATES
from platewise.llm.minhash import near_duplicates, one_of_each_group
from platewise.llm.packing import pack, pack_documents, text_encoder
from platewise.llm.personal_data import find_personal_data, redact_personal_data
from platewise.llm.sharding import assign_shards, jump_hash
from platewise.llm.shingles import shingle_sets
from platewise.llm.top_products import largest_products
from platewise.llm.vector_groups import Forest, _turned, near_vectors
from platewise.llm.word_bpe import WordBpe, encoding_digests

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_shingle_sets_of_short_long_and_missing_texts():
    texts = pa.array([None, "", " \t", "One", "one two", "one TWO three", "a b c a b c", "x " + "y" * 2_000_000])
    sizes = [n for _, _, bounds in shingle_sets(texts, 3) for n in np.diff(bounds)]
    assert sizes == [0, 0, 0, 1, 1, 1, 3, 1]


def test_near_duplicates_keep_one_row_of_each_group(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:-2])), (2, " ".join(words[:-2])), (None, " ".join(words)),
            (5, " ".join(words[:50])), (6, ""), (7, None), (8, "short"), (9, "SHORT")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("clash"))
    found = {(r.doc_id, r.n_shingles): r.component_id for r in near_duplicates(documents, words=3, percent=85).collect()}
    assert found == {(1, 98): 1, (2, 96): 1, (None, 98): 1, (5, 48): 5, (6, 0): 6, (7, 0): 7, (8, 1): 8, (9, 1): 8}
    kept = one_of_each_group(documents, words=3, percent=85)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 6, 7, 8] and kept.columns == documents.columns
    assert near_duplicates(documents.where("false")).count() == 0


def _vectors(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(120, 8))
    base[60:] = base[:60] + 0.1 * random.normal(size=(60, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, base[0].tolist()), (204, [1.0, 2.0])]
    return base, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_vector_links_equal_all_pairs(spark):
    base, frame = _vectors(spark)
    near = np.vstack([base, base[:1]])
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    near, ids = near @ near.T >= 0.95, [*range(120), 203]
    reach = near.copy()
    for _ in range(7):
        reach = reach @ reach
    expected = {i: (int(n.sum()) - 1, ids[int(r.argmax())]) for i, n, r in zip(ids, near, reach)}
    expected |= {i: (0, i) for i in (200, 201, 202, 204)}
    for sizes in ({"leaf_rows": 16}, {"leaf_rows": 64, "block_rows": 20}):
        found = near_vectors(frame, **sizes).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert near_vectors(frame.where("false")).count() == 0


def test_the_forest_finds_pairs_at_the_threshold_and_compares_few_others():
    random = np.random.default_rng(1)
    share = []
    for count in (5_000, 40_000):
        units = random.normal(size=(count, 64))
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        pairs = count // 20
        units[:pairs] = _turned(units[pairs:2 * pairs], 0.95, random)
        forest = Forest(units[random.permutation(count)[:20_000]], int(np.ceil(np.log2(count / 64))), 0.95, 0.005)
        row, leaf = forest.leaves(units)
        own = np.split(leaf, np.searchsorted(row, np.arange(1, count)))
        assert sum(not set(own[i]) & set(own[i + pairs]) for i in range(pairs)) <= pairs // 1000
        share.append((np.unique(leaf, return_counts=True)[1].astype(float) ** 2).sum() / count ** 2)
    assert share[0] < 0.25 and share[1] < 0.06


def test_largest_products_equal_all_products(spark):
    base, frame = _vectors(spark)
    whole = np.floor(1024 * np.vstack([base, np.zeros((1, 8)), base[:1]]))
    ids = [*range(120), 201, 203]
    expected = {}
    for query in range(0, 120, 20):
        ranked = sorted((-int(whole[i] @ whole[query]), ids[i]) for i in range(len(ids)) if i != query)[:5]
        expected |= {(query, n + 1): (i, -s) for n, (s, i) in enumerate(ranked)}
    found = largest_products(frame, "vec_id % 20 = 0 AND vec_id < 120", k=5, bucket_rows=10, slab_rows=40, query_rows=4)
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()} == expected


def test_encoding_equals_the_library(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library, own = Tokenizer.from_file(path), WordBpe(path)
    texts = ["", "The internationalization's 42nd  test!?", "<|endoftext|>x ÄΣ İ 中文 💡\x1cé", "ab" * 4000, "thethething" * 300]
    for text in texts:
        ids = np.frombuffer(own.encode(text), dtype="<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids).decode() == library.decode(ids.tolist(), skip_special_tokens=False)
    rows = spark.createDataFrame([(1, None), (None, "a b")], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in encoding_digests(rows, path).collect()} == {1: 0, None: 2}


def test_packing_fills_sequences_without_gaps(spark):
    lengths = np.random.default_rng(2).integers(1, 101, 3000)
    sequence, offset = pack(lengths, 100)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 100 and len(filled) <= 1.02 * lengths.sum() / 100
    order = np.lexsort((offset, sequence))
    ends = offset[order] + lengths[order]
    same = sequence[order][1:] == sequence[order][:-1]
    assert (offset[order][1:][same] == ends[:-1][same]).all() and (offset[order][1:][~same] == 0).all()
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    text = "one two " * 2000
    ids = np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [0], dtype="<u4")
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first = pack_documents(rows, path).where("doc_id = 1 AND piece = 0").first()
    assert first.length == len(ids) % 2048 and first.ids_crc32 == zlib.crc32(ids[:first.length].tobytes())


def test_very_long_white_space_is_encoded():
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    text = "one" + " " * 1_100_000 + "two<|endoftext|> é"
    assert text_encoder(path)(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = np.arange(20_000)
    before, after = jump_hash(keys, 40), jump_hash(keys, 41)
    assert set(after[before != after]) == {40} and 0.015 < (before != after).mean() < 0.035
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text")).union(spark.createDataFrame([(None, None)], "a long, b string"))
    placed = assign_shards(rows, shards=7, block_rows=100).toPandas()
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard")["slot"])
    assert Counter(placed["size"]) == {18: 3000, 16: 1}


def test_languages_of_documents_not_learned_from(spark):
    english, german = "the cat and the dog were in the house with them", "der hund und die katze waren mit ihnen in dem haus"
    rows = [(i, english if i % 2 else german, "en" if i % 2 else "de") for i in range(40)]
    rows += [(100, "the house and the dog", None), (101, "die katze und das haus", None), (102, "12 !?", None), (103, None, "en"), (104, "привет", None)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") < 40)
    label = {r.doc_id: r.lang_pred for r in found.collect()}
    assert [label[i] for i in (100, 101, 102, 103)] == ["en", "de", "und", "und"] and label[104] in ("de", "en")


def test_language_stage_with_unknown_scripts_and_without_labels(spark):
    texts = ["the cat and the dog", "привет как дела", "12 !?", None, "the letter π is greek"]
    for labelled, stay in ((True, [0, 4]), (False, [0, 1, 4])):
        rows = spark.createDataFrame([(i, t, "en" if labelled and i == 0 else None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
        assert sorted(r.doc_id for r in with_language(spark, rows, "").collect()) == stay
        found = {r.doc_id: (r.basis, r.score) for r in identify_languages(rows, F.lit(True)).collect()}
        assert found[1] == ("unknown script" if labelled else "nothing learned", 0) and found[2] == found[3] == ("no letters", 0)


def test_every_label_is_learned_wherever_its_rows_are(spark):
    # Made-up words; the last language stands only at the end of the rows.
    english = spark.range(12_000).select(F.concat(F.lit("the cat and the dog number "), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"), F.lit("en").alias("lang"))
    copies = spark.range(6_000).select(F.lit("the very same text of the house").alias("text"), F.lit("en").alias("lang"))
    finnish = spark.createDataFrame([("kissa ja koira ovat talossa", "fi"), ("koira ja kissa", "fi")], "text string, lang string")
    rows = english.union(copies).union(finnish).coalesce(1)
    found = identify_languages(rows, F.lit(True), keep=["lang"]).groupBy("lang", "lang_pred").count().collect()
    assert {(r["lang"], r["lang_pred"]): r["count"] for r in found} == {("en", "en"): 18_000, ("fi", "fi"): 2}


def test_licence_statements_and_their_wording():
    scanner = Scanner(TEMPLATES)
    text = "Some prose. RELEASED!! UNDER!! THE!! MIT!! LICENSE!! More.\nThis work is licensed under the GNU General Public License, version 3. End"
    found = list(scanner.scan(text))
    assert [(name, changes) for _, _, name, _, changes in found] == [("MIT", ""), ("GPL-3.0", "")]
    assert text[found[1][0]:found[1][1]] == "This work is licensed under the GNU General Public License, version 3"
    assert not list(scanner.scan("She reserved a table and asked for permission."))


def test_neighbouring_licence_statements_are_all_found():
    text = "All rights reserved. Licensed under the Apache License, Version 2.0. Released under the MIT License."
    assert [hit[2] for hit in Scanner(TEMPLATES).scan(text)] == ["all-rights-reserved", "Apache-2.0", "MIT"]


def test_usual_wordings_of_licences():
    scanner = Scanner(TEMPLATES)
    cases = {
        "Licensed under the MIT License": "MIT", "Licensed under the Apache License 2.0": "Apache-2.0", "SPDX-License-Identifier: MIT": "MIT",
        "Licensed under the GNU General Public License, version 3": "GPL-3.0", "Licensed under the GNU Lesser General Public License v3.0": "LGPL-3.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0", "This project is licensed under the terms of the MIT license": "MIT",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0", "SPDX-License-Identifier: BSD-3-Clause": "BSD", "Licensed under the GPLv3": "GPL-3.0",
        "Licensed under the Apache License, Version 1.1": None, "Released under the Eclipse Public License": None, "Her licence was under the seat": None}
    for text, licence in cases.items():
        assert [hit[2] for hit in scanner.scan(f"This is a story. {text}. The end of it")] == [licence] * bool(licence), text


def test_personal_data_at_its_limits(spark):
    # Made-up addresses and numbers.
    texts = ["é a@b.co-m_x@c.org", "+1 (555) 555-1234", "256.1.1.1 1.2.3.4.5", "4111 1111 1111 1111", "4111 1111 1111 1112", None, "", "a" * 50_000 + "@"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in find_personal_data(rows).collect()}
    assert [spans[i] for i in range(8)] == ["email:2:10,email:10:18", "phone:0:17", "ip:10:17", "card:0:19", "", "", "", ""]
    redacted = {r.doc_id: r.text for r in redact_personal_data(rows).collect()}
    assert [redacted[i] for i in range(6)] == ["é [EMAIL][EMAIL]", "[PHONE]", "256.1.1.1 [IP].5", "[CARD]", "4111 1111 1111 1112", None]


def test_personal_data_in_looser_formats(spark):
    # Made-up numbers and addresses.
    noise = [f"on 2024-01-{i:02d} order {10_000_000 + i} came" for i in range(10, 29)]
    for more in ([], noise + [f"call +1 (555) 555-12{i}" for i in range(10, 60)]):
        texts = ["call (555) 555-1234 now", "write to jo at example dot org", "on 2024-01-31 it rained", *more]
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        redacted = {r.doc_id: r.text for r in redact_personal_data(rows).collect()}
        assert redacted[0] == "call [NUMBER] now" and "example" not in redacted[1] and redacted[2] == texts[2]
        assert all(redacted[texts.index(t)] == t for t in more if t in noise)


def test_other_documents_do_not_change_what_is_redacted(spark):
    # Made-up numbers, tokens and addresses.
    texts = ["call 555-123-4567", "token=abcd1234efgh5678ijkl", "look at the dot there", "order 2504982509303916", "commit 0f9a8b7c6d5e4f3a2b1c0d9e8f7a6b5c4d3e2f1a",
             "die enkeitlichenzuversch und Donaudampfschifffahrt", "THE INTERNATIONALISATION", "the token geschwindigkeitsmesser"]
    others = ["tel 030 12345678", "on 2024-01-31", "jo at example dot org", "+1 (555) 555-1234"]
    found = []
    for more in ([], others[:1], others):
        rows = spark.createDataFrame(list(enumerate(texts + more)), "doc_id long, text string")
        found.append({r.doc_id: r.text for r in redact_personal_data(rows).collect()})
    assert [found[0][i] for i in range(8)] == ["call [NUMBER]", "token=[SECRET]", *texts[2:]]
    assert found[0].items() <= found[1].items() <= found[2].items() and found[1][8] == "tel [NUMBER]"
    assert find_personal_data(rows.where("false")).count() == 0


def test_base_spans_equal_plain_regular_expressions(spark):
    """Random texts of the characters that matter; all of it is made up."""
    random = np.random.default_rng(4)
    parts = ["a@b.co", "@", ".", "-", "+", " ", "(", ")", "1.2.3.4", "255", "999", "4111 1111 1111 1111", "4111111111111112", "+1 555 555 1234", "x", "é", "\n", "0"]
    texts = ["".join(random.choice(parts, size=random.integers(1, 14))) for _ in range(1500)]
    digits = lambda hit: [int(c) for c in hit if c.isdigit()]
    luhn = lambda d: sum(n if i % 2 == 0 else sum(divmod(2 * n, 10)) for i, n in enumerate(reversed(d))) % 10 == 0
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda hit: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda hit: all(int(n) <= 255 for n in hit.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda hit: 16 <= len(digits(hit)) <= 19 and luhn(digits(hit))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: 8 <= len(digits(hit)) <= 15)}
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for row in found.collect():
        spans = ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, texts[row.doc_id]) if valid(m[0]))
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest(), texts[row.doc_id]


def test_stages_leave_other_columns_alone_whatever_their_names(spark):
    """All words and addresses are made up for the test."""
    names = ["score", "basis", "lang_pred", "spans", "_id", "_key", "_hash", "key", "row", "hash", "id", "kept_id"]
    text = "the quick brown fox jumps over the lazy dog near mail@example.org today"
    rows = [(1, text, "en", *names), (2, text, "en", *names), (3, "½ ① ②", None, *names), (4, None, None, *names),
            (5, "another text altogether with several words in it", "en", *names)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long, text string, lang string", *(f"{n} string" for n in names)]))
    for stage in (with_language, without_copies, redacted):
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", *names]
        assert {tuple(r)[3:] for r in docs.collect()} == {tuple(names)}
    assert {r.doc_id: r.text for r in docs.collect()} == {1: text.replace("mail@example.org", "[EMAIL]"), 5: rows[4][1]}


def test_words_keep_their_marks_and_need_letters(spark):
    rows = [(1, "हिन्दी भाषा", "hi"), (2, "plain english words", "en"), (3, "½ ① ② ³", None)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True), keep=["doc_id"])
    found = {r.doc_id: r for r in found.collect()}
    assert (found[3].lang_pred, found[3].score, found[3].basis) == ("und", 0.0, "no letters")
    assert [(s.language, s.words) for s in found[1].spans] == [("hi", 2)]
