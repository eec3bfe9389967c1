"""Scoring text for toxicity with gradient-boosted trees over a few dense features.

The features are rates per word: words of a learned lexicon, the same near a second-person pronoun,
second-person pronouns, capitals, punctuation, and words written with symbols or digits in place of
letters.  An isotonic regression turns the trees' margins into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitscope.llm.byte_hashes import PieceTable, distinct_pieces, piece_bytes
from visitscope.llm.text_ids import all_places, text_bytes, text_slices, word_starts

#: Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer "
    "ihnen usted ustedes vosotros".split()
)
#: Digits and symbols that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")
#: A lexicon entry is a word's first letters: so many at least and at most.
STEM = (4, 9)
#: Words from a second-person pronoun within which a lexicon word counts as aimed at someone.
NEAR = 5
TRIM = re.compile(r"^[\W_]+|[\W_]+$")


def plain(word: str) -> tuple[str, bool]:
    """A word in lower case without the marks around it, and whether symbols inside stood for letters."""
    word = TRIM.sub("", word.lower())
    if word.isalpha() or not any(map(str.isalpha, word)):
        return word, False
    return "".join(c for c in word.translate(DISGUISES) if c.isalpha()), True


def stems(word: str) -> list[str]:
    """The lexicon entries that cover a plain word, shortest first."""
    return [word[:n] for n in range(STEM[0], min(len(word), STEM[1]) + 1)]


class FeatureReader:
    """Computes the features of whole texts, judging every distinct word once."""

    def __init__(self, lexicon: dict[str, float], most_words: int = 1_000_000):
        self.lexicon, self.judged = lexicon, PieceTable(most_words)

    def judge(self, piece: bytes) -> tuple[float, int]:
        """Of one word: its lexicon weight, and as bits whether it is second person, all capitals, or disguised."""
        raw = piece.decode("utf-8", "replace")
        word, disguised = plain(raw)
        weight = max((self.lexicon.get(s, 0.0) for s in stems(word)), default=0.0)
        return weight, (word in SECOND_PERSON) + 2 * (len(word) > 1 and raw.isupper()) + 4 * (disguised and weight > 0)

    def read(self, texts: pa.Array) -> np.ndarray:
        """One row of features per text; a null or empty text has zeros only."""
        data, offsets = text_bytes(texts)
        docs = len(offsets) - 1
        if not len(data):
            return np.zeros((docs, 11))
        cuts = all_places(len(data), word_starts(data), offsets)
        keys, example, piece = distinct_pieces(data, cuts)
        if self.judged.full:
            self.judged.forget()
        new = ~self.judged.find(keys)[1]
        if new.any():
            weights, marks = zip(*map(self.judge, piece_bytes(data, cuts, example[new])))
            self.judged.add((keys[0][new], keys[1][new]), (np.array(weights, dtype=np.float64).view(np.uint64), np.array(marks)))
        weight, marks = self.judged.find(keys)[0][:, piece]
        weight = weight.view(np.float64)
        you, shouting, disguised = ((marks >> np.uint64(i) & np.uint64(1)).astype(np.float64) for i in range(3))
        doc = np.searchsorted(offsets, cuts[:-1], side="right") - 1
        total = lambda values: np.bincount(doc, weights=values, minlength=docs)

        hits, spoken = np.flatnonzero(weight), np.flatnonzero(you)
        aimed = np.zeros(len(weight))
        if len(hits) and len(spoken):
            after = np.searchsorted(spoken, hits)
            for at in (np.maximum(after - 1, 0), np.minimum(after, len(spoken) - 1)):
                close = (np.abs(spoken[at] - hits) <= NEAR) & (doc[spoken[at]] == doc[hits])
                aimed[hits[close]] = 1
        strongest = np.zeros(docs)
        np.maximum.at(strongest, doc[hits], weight[hits])

        def share(*ranges: tuple[int, int]) -> np.ndarray:
            table = np.zeros(256, dtype=np.int64)
            for low, high in ranges:
                table[low : high + 1] = 1
            sums = np.concatenate([[0], np.cumsum(table[data])])
            return np.diff(sums[offsets]) / np.maximum(1, np.diff(offsets))

        words = np.maximum(1, np.bincount(doc, minlength=docs))
        return np.column_stack(
            [
                np.log1p(np.bincount(doc, minlength=docs)), total(weight > 0) / words, total(weight) / words, strongest,
                total(aimed) / words, total(you) / words, total(shouting) / words, total(disguised) / words,
                share((65, 90)), share((33, 33), (44, 46), (58, 59), (63, 63)), share((35, 38), (42, 43), (64, 64), (94, 95)),
            ]
        )


def featurize(docs: DataFrame, lexicon: dict[str, float], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and an array of features for every row of ``docs`` (with a text column)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = FeatureReader(lexicon)
        for batch in batches:
            for rows in text_slices(batch, "text"):
                found = pa.array(list(reader.read(rows["text"])), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*[rows[c] for c in keep], found], names=[*keep, "features"])

    rows = docs.select(*dict.fromkeys([*keep, "text"]))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keep).schema)
    return rows.mapInArrow(run, f"{schema}, features array<double>")


def learn_lexicon(labelled: DataFrame, size: int = 600, least: int = 4) -> dict[str, float]:
    """The ``size`` stems that mark toxic texts best, with the log-odds of their rate per word.

    ``labelled`` has text and label (0 or 1); stems found in fewer than ``least`` toxic texts are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, texts = (Counter(), Counter()), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                words = Counter(plain(w)[0] for w in (text or "").split())
                found = Counter()
                for word, n in words.items():
                    for stem in stems(word):
                        found[stem] += n
                found[""] = sum(words.values())
                uses[label].update(found)
                if label:
                    texts.update(found.keys())
        names = list(uses[0] | uses[1])
        columns = [names, [uses[1][s] for s in names], [uses[0][s] for s in names], [texts[s] for s in names]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns[:1]] + [pa.array(c, pa.int64()) for c in columns[1:]],
                                         names=["stem", "bad", "good", "texts"])

    found = (
        labelled.select("text", "label")
        .mapInArrow(count, "stem string, bad long, good long, texts long")
        .groupBy("stem")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.sum("texts").alias("texts"))
        .where(F.col("texts") >= least)
        .withColumn("odds", F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5)))
        .checkpoint()
    )
    base = found.where("stem = ''").first()
    if base is None:
        return {}
    usual = math.log((base.bad + 0.5) / (base.good + 0.5))
    best = (
        found.where((F.col("odds") - usual > 1.5) & (F.col("stem") != ""))
        .orderBy(F.desc((F.col("odds") - usual) * F.sqrt("texts")), "stem")
        .limit(size)
    )
    return {r.stem: float(r.odds - usual) for r in best.collect()}


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    sample: int = 20_000,
    trees: int = 15,
    depth: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Score every whole text of ``docs`` with a model learned from ``labels`` (doc_id, label 0 or 1).

    The model is fitted on about ``sample`` labelled documents, drawn by a hash of their ids: a third finds
    the lexicon, a third grows the trees, a third calibrates them.  Null labels and ids are left out, and an
    id labelled twice counts as toxic if either label says so.  With fewer than two labels in a third,
    every score is the share of toxic labels (0 without any).  Null and empty texts are scored like others;
    repeated rows get equal scores.

    Columns: doc_id, score (0 to 1), predicted (1 from ``threshold`` on), then those named in ``carried``, as
    they are, where ``text`` is the text scored.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *[c for c in carried if c != "text"])
    known = (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("draw", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(3_000_000)))
    )
    limit = int(3_000_000 * min(1.0, sample / max(1, known.count())))
    # The drawn ids are bounded by ``sample``, so they fit in every task.
    examples = rows.join(F.broadcast(known.where(F.col("draw") < limit)), "doc_id").select(
        "text", "label", "draw", (F.col("draw") % 3).alias("part")
    )
    examples = examples.repartition(12, "draw").checkpoint()
    parts = {r.part: r for r in examples.groupBy("part").agg(F.avg("label").alias("share"), F.count(F.lit(1)).alias("n")).collect()}
    if any(parts[p].share in (0.0, 1.0) if p in parts else True for p in range(3)):
        n = sum(r.n for r in parts.values())
        flat = F.lit(sum(r.share * r.n for r in parts.values()) / n if n else 0.0)
        return rows.select("doc_id", flat.alias("score"), (flat >= threshold).cast("int").alias("predicted"), *carried)

    lexicon = learn_lexicon(examples.where("part = 0"))
    seen = (
        featurize(examples.where("part > 0"), lexicon, ["label", "part"])
        .select("label", "part", array_to_vector("features").alias("features"))
        .coalesce(3)
        .checkpoint()
    )
    trees_model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(seen.where("part = 1"))
    margin = vector_to_array("rawPrediction")[1]
    judged = trees_model.transform(seen.where("part = 2")).select(F.col("label").cast("double"), margin.alias("margin"))
    curve = IsotonicRegression(featuresCol="margin", labelCol="label").fit(judged)
    vectors = featurize(rows, lexicon, ["doc_id", *carried]).select("doc_id", *carried, array_to_vector("features").alias("features"))
    scored = curve.transform(trees_model.transform(vectors).select("doc_id", *carried, margin.alias("margin")))
    score = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", score.alias("score"), (score >= threshold).cast("int").alias("predicted"), *carried)
