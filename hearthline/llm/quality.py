"""Quality classifier: boosted trees over statistics of whole documents.

One pass reads every text and keeps a short row of statistics. The trees are
fitted to a bounded sample of labelled rows and then score the statistics of
all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm import boosting
from hearthline.llm.storage import text_bytes, written

# Groups of bytes whose share of a text is one statistic each.
BYTE_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
    b" \t", b"\r\n", b".", b",", b";:", b"!", b"?", b"'\"`", b"()[]{}<>", b"#$%&*@^~", b"|",
    b"-_=+/\\", bytes(range(128, 256)),
)
REST = 7
STEP = 1 << 20
SAMPLE_ROWS = 20_000
ACCEPT = 0.3


def _group_matrix() -> np.ndarray:
    groups = np.zeros((256, len(BYTE_GROUPS)))
    for i, group in enumerate(BYTE_GROUPS):
        groups[list(group), i] = 1.0
    return groups


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of statistics per text: byte shares, lengths, and repetition of words and lines."""
    counts = np.zeros((len(texts), 256))
    rest = np.zeros((len(texts), REST))
    for i, text in enumerate(texts):
        raw = np.frombuffer(text, np.uint8)
        for start in range(0, len(raw), STEP):
            counts[i] += np.bincount(raw[start:start + STEP], minlength=256)
        words, lines = text.split(), text.split(b"\n")
        letters = sum(map(len, words))
        rest[i] = (np.log1p(len(text)), np.log1p(len(words)), letters / max(len(words), 1),
                   len(set(words)) / max(len(words), 1), np.log1p(len(lines)),
                   len(set(lines)) / len(lines), max(map(len, words), default=0))
    shares = counts @ _group_matrix() / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.hstack([shares, rest]).astype(np.float32)


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every row of ``docs``, from its whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_statistics(batch.column(1).to_pylist())
            ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "features"])

    return docs.select("doc_id", text_bytes()).mapInArrow(run, "doc_id long, features array<float>")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one id in five, by its CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def fit_quality(statistics: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> boosting.Forest:
    """Fit the trees to labelled documents outside the held-out fifth.

    At most ``sample_rows`` of them, those with the smallest hashed ids, are
    brought to the driver as statistics; texts are not.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    rows = (statistics.filter(~held_out()).join(known, "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
            .select("features", "quality").toArrow())
    values = rows.column("features").combine_chunks()
    features = values.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(BYTE_GROUPS) + REST)
    return boosting.fit(features, rows.column("quality").to_numpy().astype(float))


def score_statistics(statistics: DataFrame, forest: boosting.Forest) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(BYTE_GROUPS) + REST)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(forest.scores(rows))], ["doc_id", "score"])

    return statistics.select("doc_id", "features").mapInArrow(run, "doc_id long, score double")


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The chance that each document is good: (doc_id, held_out, score, predicted).

    Every input row gives one result row, repeated rows included. Null texts
    count as empty, and empty texts are scored like others. Rows without an id
    are scored but never learnt from. Labels other than 0 and 1 are ignored;
    with no labels at all every score is one half. ``predicted`` is 1 from a
    score of 0.3 on. Other columns of ``docs`` are not read.
    """
    statistics = written(document_statistics(docs), "statistics")
    scores = score_statistics(statistics, fit_quality(statistics, labels, sample_rows))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns.

    The trees are fitted as in :func:`score_quality` and applied to each row's
    own text, so repeated ids and rows without an id are judged one by one.
    """
    forest = fit_quality(written(document_statistics(docs), "statistics"), labels, sample_rows)

    @F.pandas_udf("double")
    def score(texts):
        return texts.__class__(forest.scores(text_statistics(texts.tolist())))

    return docs.filter(score(text_bytes()) >= ACCEPT)
