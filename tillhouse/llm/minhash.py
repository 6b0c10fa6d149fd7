"""Near-duplicate detection using one-permutation MinHash, LSH banding and star graphs.

Each shingle is hashed once to build a signature, and empty bins are densified as in Shrivastava,
"Optimal Densification for Fast and Accurate Minwise Hashing" (2017). Documents that match on a
band share a bucket, buckets become star graphs, and candidates are verified on full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import arrays, stars
from tillhouse.llm.arrays import Texts
from tillhouse.llm.corpus import deduplicate_by_key, store, get_document_texts
from tillhouse.operators.joins import lookup


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings and operations for comparing documents.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**rows) ** bands``. With
    the defaults, this is 5 in a million at the threshold and falls quickly above it.

    Attributes:
        shingle_words: number of words per shingle.
        threshold: minimum Jaccard similarity between the shingle sets of matching documents.
        bands: number of LSH bands. A document is assigned to one bucket per band.
        rows: number of bins per band.
        seed: random seed for the probe order used to densify empty bins.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 6
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        for rows in arrays.iter_chunk_slices(texts):
            words = Texts.of(texts[rows]).lowered().words()
            shingles = arrays.ngram_hashes(words.values, self.shingle_words)
            for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                if end - start >= self.shingle_words:
                    hashes = np.sort(shingles[start : end - self.shingle_words + 1])
                    yield hashes[np.append(True, hashes[1:] != hashes[:-1])]
                else:
                    yield arrays.ngram_hashes(
                        words.values[start:end], max(end - start, 1)
                    )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash per bin of a sorted, non-empty set, densifying empty bins."""
        starts = np.searchsorted(shingles, self._bin_floors)
        filled = starts < np.append(starts[1:], len(shingles))
        empty = np.flatnonzero(~filled)
        probes = self._probes[empty]
        starts[empty] = starts[
            probes[np.arange(len(empty)), filled.take(probes).argmax(axis=1)]
        ]
        return shingles[starts]

    def sketch(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each document's shingle count, set digest (null if empty) and LSH buckets."""
        signatures = np.zeros((len(documents), self.bands, self.rows), np.uint64)
        sizes, digests = [], []
        for row, shingles in enumerate(self.shingle_sets(documents["text"])):
            sizes.append(len(shingles))
            digests.append(
                blake2b(shingles, digest_size=16).digest() if len(shingles) else None
            )
            if len(shingles):
                signatures[row] = self.signature(shingles).reshape(
                    self.bands, self.rows
                )
        return stars.build_sketch_batch(documents["doc_id"], sizes, digests, signatures)

    def judge(self, texts: pa.Array) -> stars.PairMatcher:
        """Build a matcher that compares one text against others by exact Jaccard similarity."""
        sets = list(self.shingle_sets(texts))
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = arrays.offsets(sizes)
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        threshold = Fraction(self.threshold).limit_denominator(10**6)

        def match_candidates(
            centre: int, others: np.ndarray, _groups: np.ndarray
        ) -> np.ndarray:
            in_centre = np.zeros(len(vocabulary), np.int32)
            in_centre[shingle_ids[offsets[centre] : offsets[centre + 1]]] = 1
            intersection = np.add.reduceat(in_centre.take(shingle_ids), offsets[:-1])[
                others
            ]
            union = sizes[centre] + sizes[others] - intersection
            return intersection * threshold.denominator >= union * threshold.numerator

        return match_candidates

    def screen(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Apply prefix filtering to drop star members that cannot reach the similarity threshold.

        With shingles ordered rarest first, matching sets share a shingle in the first ``1 - t`` of
        each set, and in the first ``(1 - t) / (1 + t)`` of the smaller one (Xiao et al., 2008).
        This drops pages that share a bucket only because of boilerplate, and only documents that
        can be the smaller side of a pair need to probe for matches.
        """

        def explode_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = list(self.shingle_sets(batch["text"]))
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(shingles) for shingles in sets]
            )
            return pa.record_batch(
                {"doc_id": doc_ids, "shingle": np.concatenate(sets).view("i8")}
            )

        member_texts = lookup(
            texts, members.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        shingles = member_texts.mapInArrow(
            lambda batches: map(
                explode_shingles, arrays.rebatch_by_size(batches, "text")
            ),
            "doc_id long, shingle long",
        )
        by_doc = Window.partitionBy("doc_id")
        rel_rank = (
            F.row_number().over(by_doc.orderBy("count", "shingle")) - 1
        ) / F.count("*").over(by_doc)
        prefix_fraction = 1 - self.threshold + 1e-6
        prefixes = store(
            lookup(shingles, shingles.groupBy("shingle").count(), "shingle")
            .withColumn("rarer", rel_rank)
            .where((F.col("count") > 1) & (F.col("rarer") <= prefix_fraction))
            .withColumn(
                "leads", F.col("rarer") <= prefix_fraction / (1 + self.threshold)
            )
        )
        overlaps = prefixes.groupBy("shingle").agg(
            F.expr("count(*) > 1 AND any(leads) AS may_link")
        )
        eligible = lookup(
            prefixes, overlaps.where("may_link"), "shingle", "inner"
        ).groupBy("doc_id")
        candidates = members.join(
            store(eligible.agg(F.bool_or("leads").alias("leads"))), "doc_id"
        )
        probe_plan = candidates.groupBy("centre").agg(
            F.expr("count_if(leads) < count_if(asks) AS fewer")
        )
        return lookup(candidates, probe_plan, "centre").withColumn(
            "asks", F.expr("if(fewer, leads, asks)")
        )

    @cached_property
    def _bin_floors(self) -> np.ndarray:
        bins = self.bands * self.rows
        return np.array([2**64 * index // bins for index in range(bins)], np.uint64)

    @cached_property
    def _probes(self) -> np.ndarray:
        """Probe order for each bin: a random permutation of all bins, shared by all documents."""
        bins = self.bands * self.rows
        return np.argsort(
            arrays.mix64(np.arange(bins**2) + self.seed * bins**2).reshape(bins, bins)
        )


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), block_size: int = 250_000
) -> DataFrame:
    """Group documents into connected components of near-duplicate pairs.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    becomes a single shingle. Null texts and texts without words never match. Rows with a null
    ``doc_id`` are dropped, and rows with the same ``doc_id`` are deduplicated by keeping the
    maximum text. Other columns are ignored.

    Args:
        documents: DataFrame with ``doc_id`` and ``text`` columns.
        minhash: similarity threshold and LSH settings.
        block_size: approximate maximum shingles a task compares at once. Does not affect results.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        its group) and ``kept`` (whether the two ids are equal). Empty if the input is empty.
    """
    texts = get_document_texts(documents)
    sketches = store(
        texts.mapInArrow(
            lambda batches: map(minhash.sketch, batches), stars.SKETCH_SCHEMA
        )
    )
    groups = stars.find_duplicate_groups(
        texts, sketches, minhash.judge, block_size, minhash.screen
    )
    return groups.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("group_id").alias("component_id"),
        (F.col("group_id") == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    dropped = store(
        near_duplicate_groups(documents, minhash).where("NOT kept").select("doc_id")
    )
    unique = deduplicate_by_key(documents, "doc_id", "text")
    return unique.join(dropped, unique["doc_id"] == dropped["doc_id"], "left_anti")
