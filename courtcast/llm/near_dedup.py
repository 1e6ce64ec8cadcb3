"""Near duplicates: MinHash bands, sequential Bayesian pruning, exact confirmation.

Documents are sets of five-word shingles. Documents with the same set are merged first,
so a text with many copies counts once. The others meet in the buckets of their signature
bands. Each is first compared with the bucket's first document, which joins most near
copies in few rows. Documents of a bucket that are then still in different components are
compared block by block inside the tasks, with signatures long enough that few pairs below
the threshold leave them: first each is linked with the one most like it, which makes at most
one pair per document and comparison, then all that is still apart is compared in full. The
computing of these steps grows with the square of a group of texts that are alike but not
linked.

A candidate pair's signatures are compared in batches. A pair is dropped as soon as the
posterior probability that its similarity reaches the threshold falls below
``MISS_PROBABILITY``. Pairs that survive are confirmed on their full shingle sets.

A text with fewer than five words is one shingle. A null text or one without words is an
empty set and linked with nothing. Ids must not be null; rows that repeat an id count as
one document when their texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.llm.components import components
from courtcast.llm.storage import stored
from courtcast.llm.word_windows import blocks, mix, words_of

SHINGLE = 5
THRESHOLD_PERCENT = 80
BANDS, ROWS = 36, 5  # a pair at the threshold shares no band with probability 7e-7
BATCH = 30
MISS_PROBABILITY = 1e-7
LONG = 1024  # values of the long signatures that tell apart what is left in a bucket
BLOCK = 512
_MULTIPLIERS = mix(np.arange(1, max(BANDS * ROWS, LONG) + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = words_of(texts, fold_case=True)
    windows = words.windows(SHINGLE)
    for i in range(len(texts)):
        first, end = words.first[i], words.first[i + 1]
        if end - first >= SHINGLE:
            yield np.unique(windows[first:end - SHINGLE + 1])
        else:
            yield words.whole(i) if end > first else windows[:0]


def signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, n_shingles, set_key (equal for equal sets) and signature (binary) of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                sets = list(shingle_sets(texts))
                size = np.array([len(s) for s in sets])
                full = np.flatnonzero(size)
                found = np.zeros((len(sets), BANDS * ROWS), "<u4")
                key = np.zeros(len(sets), np.uint64)
                if len(full):
                    values, starts = np.concatenate(sets), np.cumsum(size[full]) - size[full]
                    key[full] = np.add.reduceat(mix(values), starts)
                    for k, by in enumerate(_MULTIPLIERS[:BANDS * ROWS]):
                        found[full, k] = np.minimum.reduceat(values * by, starts) >> np.uint64(32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(size, pa.int64()), pa.array(key.view(np.int64)),
                     pa.array([row.tobytes() for row in found], pa.binary())],
                    ["id", "n_shingles", "set_key", "signature"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        sign, f"id {id_type}, n_shingles long, set_key long, signature binary")


def fewest_matches(threshold: float, compared: range, miss: float = MISS_PROBABILITY) -> dict[int, int]:
    """After n compared values: the fewest matches that keep a pair.

    With a uniform prior and m matches in n the chance of a similarity of at least t is
    the sum over j <= m of C(n + 1, j) t^j (1 - t)^(n + 1 - j).
    """
    bounds = {}
    for n in compared:
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        bounds[n] = m
    return bounds


def likely_pairs(pairs: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose signatures do not rule the threshold out."""
    bounds = fewest_matches(threshold, range(BATCH, BANDS * ROWS + 1, BATCH))

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), "<u4").reshape(-1, BANDS * ROWS)
                           for k in (2, 3))
            alive, matches = np.arange(len(left)), np.zeros(len(left), int)
            for n, least in bounds.items():
                matches[alive] += (left[alive, n - BATCH:n] == right[alive, n - BATCH:n]).sum(1)
                alive = alive[matches[alive] >= least]
            yield pa.RecordBatch.from_arrays([batch.column(k).take(pa.array(alive)) for k in (0, 1)], ["a", "b"])

    side = lambda name: signed.select(F.col("id").alias(name), F.col("signature").alias(f"signature_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "signature_a", "signature_b")
            .mapInArrow(prune, pairs.schema))


def confirmed_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have a Jaccard similarity of at least ``percent``."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("b"), "b").join(side("a"), "a")
            .select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("both"))
            .where(100 * F.col("shared") >= percent * (F.col("both") - F.col("shared"))).select("a", "b"))


def full_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id and shingles (array of 64-bit hashes) of the documents in ``wanted``."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch.column(1)):
                sets = list(shingle_sets(texts))
                offsets = np.cumsum([0] + [len(s) for s in sets])
                values = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)],
                    ["id", "shingles"])

    texts = docs.select(F.col(id_col).alias("id"), text_col).join(wanted, "id", "left_semi")
    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(collect, f"id {id_type}, shingles array<long>").dropDuplicates(["id"])


def split_buckets(shared: DataFrame, labels: DataFrame) -> DataFrame:
    """bucket, id and component of the rows in buckets that hold several components."""
    rows = (shared.join(labels.withColumnRenamed("node", "id"), "id", "left")
            .withColumn("component", F.coalesce("component", "id")))
    split = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.count(F.lit(1)).alias("n")).where("low <> high")
    return stored(rows.join(stored(split.select("bucket", "n"), "split-buckets"), "bucket"), "split-bucket-rows")


def leader_pairs(shared: DataFrame) -> DataFrame:
    """Pairs of each bucket's first document with its others."""
    first = stored(shared.groupBy("bucket").agg(F.min("id").alias("a")), "bucket-leaders")
    return shared.join(first, "bucket").where("id > a").select("a", F.col("id").alias("b")).distinct()


def long_signatures(sets: DataFrame) -> DataFrame:
    """id and LONG one-byte MinHash values of each shingle set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = []
            for shingles in batch.column(1):
                values = shingles.values.to_numpy().view(np.uint64)
                least = [(values[k:k + 64, None] * _MULTIPLIERS[None, :LONG]).min(0) for k in range(0, len(values), 64)]
                signed.append((np.min(least, 0) >> np.uint64(32)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed, pa.binary())], ["id", "long"])

    return sets.mapInArrow(sign, f"id {sets.schema['id'].dataType.simpleString()}, long binary")


def remaining_pairs(rows: DataFrame, sets: DataFrame, threshold: float, closest: bool) -> DataFrame:
    """Likely pairs (a, b) among all documents of a bucket that are in different components.

    A bucket is cut into parts of about BLOCK documents, and each task compares two parts. A
    pair that meets in several buckets is reported by the first of them. With ``closest``,
    each document is only paired with the one most like it in each comparison.
    """
    least = fewest_matches(threshold, range(LONG, LONG + 1))[LONG]
    parts = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("id"), parts)
    signed = long_signatures(sets).join(rows.groupBy("id").agg(F.collect_set("bucket").alias("buckets")), "id")
    dealt = (rows.withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "part", "id", "component")
             .join(stored(signed, "long-signatures"), "id"))

    def compare(block: pa.Table) -> pa.Table:
        ids, component, part = (block[name].to_numpy() for name in ("id", "component", "part"))
        signed = np.frombuffer(b"".join(block["long"].to_pylist()), np.uint8).reshape(-1, LONG)
        buckets, here = [set(own) for own in block["buckets"].to_pylist()], block["bucket"][0].as_py()
        crossing = block["low"][0].as_py() != block["high"][0].as_py()
        found = []
        for i in range(len(ids)):
            if closest:
                with_ = np.flatnonzero((component != component[i]) & ((part != part[i]) | (not crossing)))
                matches = (signed[with_] == signed[i]).sum(1)
                near = with_[[matches.argmax()]] if matches.max(initial=0) >= least else with_[:0]
                found.append((np.minimum(ids[i], ids[near]), np.maximum(ids[i], ids[near])))
                continue
            with_ = np.flatnonzero((component != component[i]) & (ids > ids[i]) & ((part != part[i]) | (not crossing)))
            near = with_[(signed[with_] == signed[i]).sum(1) >= least]
            near = np.array([j for j in near if min(buckets[i] & buckets[j]) == here], np.int64)
            found.append((np.repeat(ids[i], len(near)), ids[near]))
        return pa.table([np.concatenate(side) for side in zip(*found)], ["a", "b"])

    id_type = rows.schema["id"].dataType.simpleString()
    return dealt.groupBy("bucket", "low", "high").applyInArrow(compare, f"a {id_type}, b {id_type}").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """id, n_shingles and component_id of every row.

    ``component_id`` is the smallest id that can be reached over links between documents
    whose similarity is at least ``percent``, the document's own id included.
    """
    signed = stored(signatures(docs, id_col, text_col), "signatures")
    same = stored(signed.where("n_shingles > 0").groupBy("set_key", "n_shingles")
                  .agg(F.min_by(F.struct("id", "signature"), "id").alias("first")), "distinct-sets")
    single = same.select("first.*")

    in_band = F.expr(f"transform(sequence(0, {BANDS - 1}), "
                     f"k -> xxhash64(k, substring(signature, k * {4 * ROWS} + 1, {4 * ROWS})))")
    banded = single.select("id", F.explode(in_band).alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    shared = stored(banded.join(stored(crowded, "shared-buckets"), "bucket", "left_semi"), "bucket-rows")

    sets = stored(full_sets(docs, shared.select("id").distinct(), id_col, text_col), "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return stored(confirmed_pairs(stored(pairs, "likely-pairs"), sets, percent), "near-pairs")

    links = confirmed(likely_pairs(leader_pairs(shared), single, percent / 100))
    for closest in (True, False):
        rest = split_buckets(shared, components(links))
        links = stored(links.unionByName(confirmed(remaining_pairs(rest, sets, percent / 100, closest))), "near-links")
    labels = components(links)

    groups = same.select("set_key", "n_shingles", F.col("first.id").alias("node")).join(labels, "node", "left").select(
        "set_key", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return (signed.select("id", "n_shingles", "set_key")
            .join(stored(groups, "set-components"), ["set_key", "n_shingles"], "left")
            .select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates."""
    dropped = near_duplicates(docs, id_col, text_col, percent).where("id <> component_id").select(F.col("id").alias(id_col))
    return docs.join(stored(dropped.distinct(), "dropped-near-copies"), id_col, "left_anti").select(*docs.columns)
