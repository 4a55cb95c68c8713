"""Piece encoding, token alignment and ranked search against plain versions, on small made-up rows."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from platewise.llm.alignment import align_tokens
from platewise.llm.piece_bpe import PieceBpe, encode_pieces, piece_digests
from platewise.llm.ranked_search import search_documents, terms_of

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD_TEXTS = [None, "", " ", "   ", "a", "The cat sat.", "The cat sat.", "▁", "x ▁ y", "\x00\n\t ", "<s> <0x41> <|endoftext|>",
             "naïve 日本語 हिन्दी 👍🏽", "==== ---- ....", "tab\tand\nline", "don't  stop   now"]


def test_pieces_equal_the_library():
    model, library = PieceBpe(PIECES), SentencePieceProcessor(model_file=PIECES)
    draw = random.Random(3)
    letters = ["ab a", "=-- ", "  \n\tx", "aeiou nrst", "▁ a", "日本語中文 ", "0123456789.,", "<0x41>s/", "\x00😀👍a", "the ing er "]
    texts = [t for t in ODD_TEXTS if t] + ["a" * 50_000, " " * 50_000 + "b", "日本" * 20_000]
    texts += ["".join(draw.choices(draw.choice(letters), k=draw.randrange(40))) for _ in range(4000)]
    for text in texts:
        ids = library.encode(text)
        assert model.encode(text).tolist() == ids
        assert model.decode(np.array(ids, dtype="<u4")) == library.decode(ids)


def test_encoded_rows_keep_their_ids_and_texts(spark):
    rows = list(enumerate(ODD_TEXTS)) + [(None, "a"), (1, "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tokens", F.lit("clash"))
    found = encode_pieces(frame, PIECES).collect()
    assert Counter((r.doc_id, r.decoded) for r in found) == Counter((i, (t or "").replace("▁", " ")) for i, t in rows)
    digest = {r.doc_id: r for r in piece_digests(frame.where("doc_id = 5"), PIECES).collect()}[5]
    ids = SentencePieceProcessor(model_file=PIECES).encode("The cat sat.")
    assert (digest.n_tokens, digest.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
    assert encode_pieces(frame.where("false"), PIECES).count() == 0


def _plain_alignment(texts):
    """Walk both token sequences side by side, one document after the other."""
    left, right = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    left.encode_special_tokens = True
    aligned, holders = [], Counter()
    for text in texts:
        a = b = links = groups = ()
        if text and "▁" not in text:
            found, b = left.encode(" " + text, add_special_tokens=False), right.encode(text)
            a = found.ids
            # A byte-level token has one letter per byte.
            symbols = [len(left.id_to_token(i)) for i in a]
            sizes = [1 if right.is_byte(i) else len(right.id_to_piece(i).replace("▁", " ").encode()) for i in b]
            ends_a, ends_b = np.cumsum(symbols).tolist(), np.cumsum(sizes).tolist()
            links = [(x, y) for x, ex, nx in zip(a, ends_a, symbols) for y, ey, ny in zip(b, ends_b, sizes) if ex - nx < ey and ey - ny < ex]
            cuts = sorted(set(ends_a) & set(ends_b))
            groups = [",".join(str(x) for x, e in zip(a, ends_a) if lo < e <= hi) + "|" + ",".join(str(y) for y, e in zip(b, ends_b) if lo < e <= hi)
                      for lo, hi in zip([0, *cuts], cuts)]
        aligned.append((a, b, links, groups))
        holders.update(set(links))
    best = Counter()
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    return [(len(a), len(b), len(groups), len(links), sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links),
             ";".join(groups)) for a, b, links, groups in aligned]


def test_alignment_equals_a_walk_over_both_sides(spark):
    draw = random.Random(4)
    words = ["the", "then", "other", "catalogue", "naïve", "日本語", "1234567", "don't", "\n", "...", "👍🏽"]
    texts = ODD_TEXTS + [" ".join(draw.choices(words, k=draw.randrange(1, 30))) for _ in range(60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("unit", F.lit("clash")).repartition(3)
    found = {r.doc_id: r for r in align_tokens(frame, BYTES, PIECES, with_groups=True).collect()}
    for number, expected in enumerate(_plain_alignment(texts)):
        r = found[number]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == expected
        assert r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.n_a else "")
    assert align_tokens(frame.where("false"), BYTES, PIECES).count() == 0


def _plain_search(documents, items):
    terms = [(i, Counter(terms_of(t))) for i, t in documents]
    count, length = sum(1 for _, c in terms if c), sum(sum(c.values()) for _, c in terms)
    held = Counter(t for _, c in terms for t in c)
    for item, text in items:
        scores = []
        for i, c in terms:
            size = 8 * (10 + 90 * sum(c.values()) * count // length)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + size))
                        for t in set(terms_of(text)) if c[t])
            if score:
                scores.append((-score, i is None, i))
        yield from ((item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:10], 1))


def test_terms():
    found = terms_of("Don't STOP, É2_b\u00a0c\u2003d 日本")
    assert [t.decode() for t in found] == ["don", "t", "stop", "É2", "b\u00a0c\u2003d", "日本"]
    assert terms_of(None) == terms_of(" .,\x7f") == []


@pytest.mark.parametrize("grid, at_once", [(16_384, 1_000_000), (7, 1_000_000), (64, 40)])
def test_search_equals_scoring_every_document(spark, grid, at_once):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    documents = [(i, " ".join(draw.choices(words, weights=range(1, 61), k=draw.randrange(1, 50)))) for i in range(300)]
    documents += [(i + 300, documents[i][1]) for i in range(40)] + [(900, None), (901, ""), (902, "w1 " * 5000), (None, "w1 w2 rare")]
    items = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 12)))) for i in range(30)] + [(90, None), (91, "unseen"), (92, "W1 rare")]
    found = search_documents(spark.createDataFrame(documents, "doc_id long, text string").withColumn("size", F.lit("clash")),
                             spark.createDataFrame(items, "item_id long, text string"), grid_documents=grid, terms_at_once=at_once)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == list(_plain_search(documents, items))


def test_search_in_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(nothing, items).count() == 0
    assert search_documents(items.withColumnRenamed("item_id", "doc_id"), items.where("false")).count() == 0
