"""Toxic texts and their toxic sentences, learned from labels of whole documents.

Each document is a bag of sentences of which none has a label.  A sentence's terms, its words and how
they begin, add up to its evidence, and that to the chance that the sentence is toxic.  A document is
toxic if any of its sentences is: noisy-or multiplies the chances that each is not.  The terms' weights
start from how much more often toxic documents have a term, and follow the labels' likelihood through
the noisy-or, which blames the sentences that explain a label best.  They never fall below 0, where
terms that don't help end.
A sentence without evidence adds nothing, so long texts don't turn toxic by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm import texts
from haulcast.llm.context_tree import remainder
from haulcast.session import work_dir

#: Documents of each label to learn from, at most, chosen by a hash of their key, and bytes in each of them, at most.
SAMPLE, SAMPLE_BYTES = 4000, 20_000
#: Rows of the weight table, and the bytes of a word's beginnings that are terms besides the word.
ROWS, BEGINNINGS = 1 << 21, (4, 6)
#: Documents of the sample that must have a term for it to count, and how much likelier toxic ones have it, as a logarithm.
LEAST_DOCS, LEAST_ODDS = 3, 2.0
#: Evidence that makes a sentence as likely toxic as not, steps of learning, their size, and what pulls weights to 0.
EVEN, STEPS, RATE, PULL = 6.0, 120, 0.05, 4e-5
#: Chance from which a sentence is named as toxic.
NAMED = 0.5

_WORDS = np.arange(256, dtype=np.uint8)  # ASCII punctuation parts words as spaces do
_WORDS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


def sentence_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's terms as rows of the weight table, where sentences begin in the words, and which text each is of.

    The last array has each sentence's first character in its text and its length in characters.
    """
    data, bounds = texts.utf8(column)
    plain = _WORDS[texts.lower(data)]
    starts, ends, firsts = texts.word_spans(plain, bounds)
    if not len(starts):
        return np.zeros((0, 1 + len(BEGINNINGS)), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((2, 0), np.int64)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    ended = np.cumsum(_ENDS[data])[starts]
    heads = np.flatnonzero(np.append(True, (ended[1:] != ended[:-1]) | (text[1:] != text[:-1])))
    kinds = [ends, *(np.minimum(starts + n, ends) for n in BEGINNINGS)]
    terms = np.stack([texts.mix(texts.hash_spans(plain, starts, end) + np.uint64(k)) % np.uint64(ROWS) for k, end in enumerate(kinds)], axis=1)
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    begin, end = characters[starts[heads]], characters[ends[np.append(heads[1:], len(starts)) - 1]]
    return terms.astype(np.int64), heads, text[heads], np.stack([begin - characters[bounds[text[heads]]], end - begin])


def chances(evidence: np.ndarray) -> np.ndarray:
    """The chance that sentences with this evidence are toxic; 0 without any."""
    none = 1 / (1 + np.exp(EVEN))
    return np.maximum((1 / (1 + np.exp(EVEN - np.clip(evidence, 0, 40))) - none) / (1 - none), 0)


def noisy_or(chance: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` texts the chance that one or more of its sentences is toxic."""
    return 1 - np.exp(np.bincount(text, np.log1p(-np.minimum(chance, 1 - 1e-12)), size))


@dataclass
class ToxicityModel:
    """A weight for every row of the term table."""

    weights: np.ndarray

    def sentences(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each sentence's chance to be toxic, the text it is of, and its place there."""
        terms, heads, text, places = sentence_terms(column)
        evidence = np.add.reduceat(self.weights[terms].sum(axis=1, dtype=np.float64), heads) if len(heads) else np.zeros(0)
        return chances(evidence), text, places


def fit(terms: np.ndarray, sentence: np.ndarray, document: np.ndarray, toxic: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Weights of ``terms``, numbered from 0, in ``sentence``, each in a ``document``, from the documents' labels.

    ``start`` is what the weights start from.
    """
    w, kinds, first, second = start, toxic > 0, np.zeros(len(start)), np.zeros(len(start))
    for step in range(1, STEPS + 1):
        evidence = np.bincount(sentence, w[terms], len(document))
        score = np.clip(noisy_or(chances(evidence), document, len(toxic)), 1e-3, 1)
        blame = np.where(kinds, (1 - score) / score, -1.0)[document] / (1 + np.exp(EVEN - np.clip(evidence, -40, 40)))
        slope = np.bincount(terms, blame[sentence], len(w)) / len(toxic)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        reach = RATE / (np.sqrt(second / (1 - 0.99**step)) + 1e-5)
        w = np.maximum(w + reach * (first / (1 - 0.9**step) - PULL), 0)
    return w


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled text's terms, and how many of them each of its sentences has."""
    for batch in texts.slices(batches):
        terms, heads, text, _ = sentence_terms(batch.column("text"))
        sizes = np.diff(np.append(heads, len(terms))) * terms.shape[1]
        cuts = [np.append(0, np.cumsum(np.bincount(text, x, len(batch)))).astype(np.int32) for x in (sizes, np.ones(len(text)))]
        lists = [pa.ListArray.from_arrays(pa.array(c), pa.array(v.astype(np.int32))) for c, v in zip(cuts, (terms.ravel(), sizes), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), *lists], names=["toxic", "terms", "sizes"])


def learn(docs: DataFrame, labels: DataFrame, most: int = SAMPLE, most_bytes: int = SAMPLE_BYTES) -> ToxicityModel:
    """A model from ``labels`` (``doc_id``, ``toxic`` 1 or 0) and the texts of ``docs``.

    It learns from ``most`` documents of each label at most, none of them over ``most_bytes``; only
    terms that tell the labels apart reach the driver.  Null labels, keys and texts are left out, an id with
    both labels counts as toxic, and of texts with one id the first in order is read.  Without
    documents of both labels nothing is toxic.
    """
    spark = docs.sparkSession
    weights = np.zeros(ROWS, np.float32)
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    clean, bad = (known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1))
    short = docs.where(F.octet_length("text") <= most_bytes).select("doc_id", "text").join(F.broadcast(clean.union(bad)), "doc_id")
    chosen = short.groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic"))
    chosen.select("text", "toxic").mapInArrow(_extract, "toxic int, terms array<int>, sizes array<int>").write.parquet(path := work_dir(spark, "toxicity-terms"))
    rows = spark.read.parquet(path)
    sizes = dict(rows.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return ToxicityModel(weights)
    having = rows.select("toxic", F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    odds = F.log((F.col("bad") + 0.5) / (F.col("n") - F.col("bad") + 0.5) * ((sizes[0] + 1) / (sizes[1] + 1)))
    telling = having.where(F.col("n") >= LEAST_DOCS).select("term", odds.alias("odds")).where(F.col("odds") >= LEAST_ODDS).toArrow()
    used, start = (telling.column(c).to_numpy() for c in ("term", "odds"))
    number = np.full(ROWS, -1, np.int32)
    number[used] = np.arange(len(used))
    shared = spark.sparkContext.broadcast(number)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, terms, lengths in zip(*(batch.column(c) for c in ("toxic", "terms", "sizes")), strict=True):
                found = shared.value[terms.values.to_numpy()]
                sentence = np.repeat(np.arange(len(lengths)), lengths.values.to_numpy())[found >= 0]
                columns = [pa.array([toxic.as_py()], pa.int32()), *(pa.array([x], pa.list_(pa.int32())) for x in (found[found >= 0], sentence.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(columns, names=["toxic", "terms", "sentences"])

    found = rows.mapInArrow(keep, "toxic int, terms array<int>, sentences array<int>").toArrow().combine_chunks()
    terms, sentence = (found.column(c).combine_chunks() for c in ("terms", "sentences"))
    document = np.repeat(np.arange(len(found)), terms.value_lengths().to_numpy())
    bags, sentence = np.unique(document << 32 | sentence.flatten().to_numpy(), return_inverse=True)
    weights[used] = fit(terms.flatten().to_numpy(), sentence, bags >> 32, found.column("toxic").to_numpy(), start)
    return ToxicityModel(weights)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and the toxic ``sentences`` of every row of ``docs``.

    ``score`` is the chance that the text is toxic, 0 for a null or empty one.  ``sentences`` holds
    ``start`` and ``length`` in characters and the ``chance`` of each sentence from ``NAMED`` on.
    Repeated rows and null keys keep a row each, an empty table gives an empty one, and other columns
    are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            chance, text, places = shared.value.sentences(batch.column("text"))
            named = chance >= NAMED
            offsets = np.append(0, np.cumsum(np.bincount(text[named], minlength=len(batch)))).astype(np.int32)
            spans = pa.StructArray.from_arrays([*(pa.array(p[named]) for p in places), pa.array(chance[named])], names=["start", "length", "chance"])
            columns = [batch.column("doc_id"), pa.array(noisy_or(chance, text, len(batch))), pa.ListArray.from_arrays(pa.array(offsets), spans)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "sentences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, score double, sentences array<struct<start:long,length:long,chance:double>>")


def toxic_from(score: Column, least: float = 0.7) -> Column:
    """1 where a score is ``least`` or more, else 0."""
    return (score >= least).cast("int")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document and where its toxic sentences are; a third of the keys is held out of training."""
    texts.prepare(spark)
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs, learn(docs, labels.where(remainder("doc_id", 3) != 1)))
    return scored.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", toxic_from(F.col("score")).alias("predicted"), "sentences")
