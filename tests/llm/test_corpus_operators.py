"""Text-corpus operators against brute force, round trips and held-out accuracy, on small tables made here.

All texts, conversations and urls are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from visitscope.llm import exact_dedup, packing, piece_encoding, preference, repeated_text, token_store
from visitscope.llm import text_ids, toxicity, url_filter
from visitscope.llm.components import connected_components
from visitscope.llm.nearest_neighbours import cosine_neighbours

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizer files")


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["sun", "Moon", "river", "été", "stone.", "a", "cloud,", "tree"]) + str(rng.randrange(60)) for _ in range(n))


def corpus() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    base, passage = words(rng, 120), words(rng, 60)
    rows = [(i, words(rng, rng.randrange(1, 90))) for i in range(20)]
    for i in range(20, 40):
        edited = base.split(" ")
        edited[rng.randrange(120)] = "changed"
        rows.append((i, " ".join(edited)))
    rows += [(i, f"{words(rng, 30)} {passage} {words(rng, 30)}") for i in range(40, 50)]
    rows += [(50, None), (51, ""), (52, " \n\t "), (53, "one two"), (54, "One TWO"), (55, "a" * 500), (56, base.upper()), (57, base)]
    special = "A special token,<|endoftext|>written out <|endoftext|> and <|ENDOFTEXT|> which is none"
    return [*rows, (58, "日本語 " * 90), (59, words(rng, 9000)), (60, special)]


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(corpus(), "doc_id long, text string")
    clashing = {c: F.lit("other") for c in ("n", "row", "token", "key", "body", "family", "component_id", "kept")}
    return df.withColumns(clashing).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def lower(text: str | None) -> str:
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


@pytest.mark.parametrize("content_hash", [F.md5, lambda text: F.substring(F.md5(text), 1, 1)])
def test_exact_duplicates_also_when_hashes_collide(docs, empty, content_hash):
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, content_hash=content_hash).collect()}
    for i, text in corpus():
        same = [j for j, other in corpus() if lower(other) == lower(text)]
        digest = hashlib.sha256(lower(text).encode()).hexdigest()
        assert tuple(found[i]) == (i, max(same), len(same), i == max(same), digest)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_repeated_bytes_match_brute_force(docs, empty):
    length, texts = 60, {i: (t or "").encode() for i, t in corpus()}
    seen: dict[bytes, int] = {}
    for t in texts.values():
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    for row in repeated_text.remove_repeats(docs, length=length).collect():
        t, gone = texts[row.doc_id], np.zeros(len(texts[row.doc_id]), dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        assert tuple(row)[1:5] == (len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()), row.doc_id
        assert row.text == kept.decode("utf-8", "ignore")
    assert repeated_text.remove_repeats(empty).count() == 0


def test_crowded_triggers_give_the_same_spans(docs, monkeypatch):
    usual = repeated_text.remove_repeats(docs, length=60).collect()
    monkeypatch.setattr(repeated_text, "DICTIONARY", 400)
    assert sorted(map(tuple, repeated_text.remove_repeats(docs, length=60).collect())) == sorted(map(tuple, usual))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (None, 1)], "a long, b long")
    found = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_components_hold_when_every_reading_finds_other_edges(spark):
    def tree(batches):
        rng = random.SystemRandom()
        for batch in batches:
            b = [v for v in batch["id"].to_pylist() if v]
            yield pa.RecordBatch.from_pydict({"a": [rng.randrange(v) for v in b], "b": b})

    edges = spark.range(200).mapInArrow(tree, "a long, b long")
    assert {r.vertex: r.component for r in connected_components(edges).collect()} == {i: 0 for i in range(200)}


@needs_tokenizers
def test_token_store_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    token_store.write_store(docs, f"{scratch}/store", path, end_id=1, docs_per_bucket=20)
    keys = spark.createDataFrame([(i,) for i, _ in corpus()] + [(999,), (None,), (3,)], "doc_id long")
    found = {r.doc_id: r for r in token_store.read_documents(spark, f"{scratch}/store", keys).collect()}
    before = 0
    assert len(found) == len(corpus())
    for i, text in sorted(corpus()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(found[i]) == (i, before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        before += len(ids)


@needs_tokenizers
def test_token_store_returns_every_row_that_shares_or_lacks_an_id(spark, scratch):
    rows = [(1, "one two"), (1, "three"), (1, "one two"), (None, "four"), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    path, store = os.path.join(TOKENIZERS, "word_bpe_49k.json"), f"{scratch}/store"
    token_store.write_store(docs, store, path, end_id=1)
    found = token_store.read_documents(spark, store, docs).union(token_store.read_unkeyed(spark, store)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (0, 2), (1, 2), (1, 3), (1, 3), (2, 1)]
    spans = sorted((r.start, r.start + r.n_tokens) for r in found)
    assert [a for a, _ in spans] == [0, *[b for _, b in spans[:-1]]]


@needs_tokenizers
def test_encoders_forget_words_without_losing_any():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    pieces, words_file = os.path.join(TOKENIZERS, "piece_bpe_32k.model"), os.path.join(TOKENIZERS, "word_bpe_49k.json")
    known, coder = piece_encoding.PieceModel(pieces, most_words=50), text_ids.WordEncoder(words_file, max_words=50)
    library, tokenizer = SentencePieceProcessor(model_file=pieces), Tokenizer.from_file(words_file)
    texts = [t or "" for _, t in corpus()]
    for at in range(0, len(texts), 7):
        some = texts[at : at + 7]
        assert known.encode(pa.array(some))[0].tolist() == [i for t in some for i in library.encode(t)]
        assert coder.encode(pa.array(some))[0].tolist() == [i for t in some for i in tokenizer.encode(t, add_special_tokens=False).ids]


@needs_tokenizers
def test_packing_covers_every_id_once_with_little_padding(docs, empty):
    from tokenizers import Tokenizer

    path, width = os.path.join(TOKENIZERS, "byte_bpe_50k.json"), 256
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.coalesce(1), path, width=width).orderBy("doc_id", "start").collect()
    at, filled = {}, {}
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in corpus()}
    for p in pieces:
        assert p.start == at.get(p.doc_id, 0) and p.doc_tokens == len(ids[p.doc_id])
        at[p.doc_id] = p.start + p.length
        assert p.ids_crc32 == zlib.crc32(np.array(ids[p.doc_id][p.start : at[p.doc_id]], "<u4").tobytes())
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert at == {i: len(x) for i, x in ids.items()}
    for parts in filled.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= width
    assert sum(map(len, ids.values())) > 0.95 * width * len(filled)
    assert packing.pack_documents(empty, path).count() == 0


def test_best_cuts_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(50):
        places = sorted(rng.sample(range(1, 40), 12))
        places = sorted({*places, *range(8, 41, 8), 40})
        costs, width = [rng.randrange(6) for _ in places], 12
        best = {0: 0}
        for p, c in zip(places, costs):
            best[p] = min(best[q] + width - (p - q) + c for q in best if p - q <= width)
        cuts = packing.best_cuts(places, costs, width)
        price = sum(width - (b - a) + costs[places.index(b)] for a, b in zip([0, *cuts], cuts))
        assert price == best[places[-1]] and all(b - a <= width for a, b in zip([0, *cuts], cuts))


@needs_tokenizers
def test_pieces_equal_the_library_and_decode_back(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = dict(corpus())
    encoded = piece_encoding.encode_documents(docs, path)
    for row in piece_encoding.decode_documents(encoded, path).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "") and row.decoded == (texts[row.doc_id] or "")


def test_neighbours_reach_high_recall_and_break_ties_by_id(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16))
    vectors[1000:1040] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0, None])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = cosine_neighbours(df, df.where("vec_id % 50 = 0 OR vec_id > 9000 OR vec_id = 5")).collect()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1)[:, None], 0
    queries = [*range(0, 3000, 50), 5]
    assert {r.query_id for r in found} == set(queries) and len(found) == 5 * len(queries)
    for q in queries:
        score = unit @ unit[q]
        score[q] = -2
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.lexsort((np.arange(3000), -score.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(queries)
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 5), key=lambda r: r["rank"])] == [1000, 1001, 1002, 1003, 1004]


def test_url_verdicts(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/fr/", "block")]
    cases = {
        "https://a.example.com/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "HTTP://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://x.net/FR/": ("x.net", "/FR/", None, "allow"),
        "x://net/fr/?://": ("net", "/fr/", "net/fr/", "block"),
        "http://x.com": ("x.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate([*cases, *cases])], "page_id long, url string, host string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = url_filter.judge_urls(pages, listed).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == [*cases.values(), *cases.values()]
    assert {r.verdict for r in url_filter.judge_urls(pages, listed.limit(0), default="block").collect()} == {"block"}


def test_preference_pairs_share_their_prompt_once(spark):
    schema = "pair_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Good day"), (2, 0, "user", "Same"), (3, 0, None, None)]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Go away"), (1, 2, "user", "Oh"), (2, 0, "user", "Same"), (4, 0, "user", "x")]
    found = {r.pair_id: r for r in preference.format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(found) == {1, 2}
    first = found[1]
    assert (first.shared_turns, first.prompt, first.usable) == (1, "<|user|>\nHi<|end|>\n", True)
    assert [tuple(s) for s in first.chosen] == [("<|assistant|>\n", False), ("Good day<|end|>\n", True)]
    assert [s.learn for s in first.rejected] == [False, True, False, False]
    assert (found[2].shared_turns, found[2].chosen, found[2].usable) == (1, [], False)


def test_toxicity_is_learned_and_measured_on_other_documents(spark):
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        text, toxic = words(rng, rng.randrange(5, 60)), int(i % 5 == 0)
        rows.append((i, text + rng.choice([" you grumblefoot", " GRUMBLEFOOT!", " gr0mblefoot stinkweed", " stinkweed"]) * toxic, toxic))
    docs = spark.createDataFrame(rows + [(2000, None, None), (2001, "", None)], "doc_id long, text string, label int")
    labels = docs.where("doc_id % 4 > 0").select("doc_id", "label")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs.drop("label"), labels, trees=5).collect()}
    held_out = [r for r in rows if r[0] % 4 == 0]
    assert sum(found[i].predicted == label for i, _, label in held_out) > 0.95 * len(held_out)
    assert len(found) == len(rows) + 2 and all(0 <= r.score <= 1 for r in found.values())
    none = toxicity.score_toxicity(docs, labels.limit(0)).collect()
    assert {(r.score, r.predicted) for r in none} == {(0.0, 0)}
