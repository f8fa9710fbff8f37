"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with token combinations.

1. A frequency sketch over the corpus orders the shingles and partitions them into classes.
2. Each document gets a digest of its shingle set, prefix signatures and a small bitmap. Documents with identical
   sets are deduplicated, keeping the smallest id.
3. Documents that share a signature become candidate pairs if they pass the size and positional filters.
4. A bitmap filter prunes most false positives. The remaining pairs are verified against their actual shingles.

Inputs need ``doc_id`` and ``text`` columns; others are ignored. A text that is null or has no words has an empty
set and matches nothing. Texts are never truncated. Each id must identify one text: duplicate rows count once, and
rows with a null id are excluded. The threshold is inclusive. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
)

from ledgerfold.llm.prefix_signatures import PrefixScheme, parity_bitmap
from ledgerfold.llm.ragged import lengths_to_offsets
from ledgerfold.llm.shingles import (
    build_frequency_sketch,
    hashed_shingle_sets,
    shingle_set,
)
from ledgerfold.llm.texts import map_texts, struct_array
from ledgerfold.operators.frames import summarize
from ledgerfold.operators.graphs import connected_components
from ledgerfold.operators.joins import attach, get_distinct_join_keys
from ledgerfold.sources.scratch import materialize

BLOCK_ROWS = 256


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for the similarity join.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and ``representative``, the smallest id with the same set.
    ``postings`` is an inverted index from signature to representatives, limited to shared signatures.
    """

    texts: DataFrame
    width: int
    threshold: Fraction
    members: DataFrame
    bitmaps: DataFrame
    postings: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        sketch_bits: int = 23,
        list_length: float = 64,
    ) -> JaccardJoin:
        """Index shingles of ``width`` words to find pairs with a similarity of at least ``threshold``.

        The broadcast sketch takes ``2 ** sketch_bits`` bytes. Tokens are combined when their document frequency
        may exceed ``list_length``. These two parameters only affect performance, never the result.
        """
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        texts = docs.selectExpr("doc_id", "string(text) AS text").where(
            "doc_id IS NOT NULL"
        )
        ratio = Fraction(threshold).limit_denominator(10_000)
        scheme = PrefixScheme.of(
            ratio,
            build_frequency_sketch(texts, width, sketch_bits),
            texts.count(),
            list_length,
        )
        profiles = materialize(
            texts.select("doc_id", _build_profile(scheme, width).alias("set")).select(
                "doc_id", "set.*"
            )
        )
        members = materialize(_assign_representatives(profiles))
        duplicate_ids = get_distinct_join_keys(
            members.where("doc_id != representative"), ["doc_id"]
        )
        postings = materialize(
            _shared_postings(profiles.join(duplicate_ids, "doc_id", "left_anti"))
        )
        return cls(
            texts,
            width,
            ratio,
            members,
            profiles.select("doc_id", "n_shingles", "bitmap"),
            postings,
        )

    def pairs(self) -> DataFrame:
        """Return all matching representative pairs: ``one`` (smaller id), ``other`` (larger id) and ``similarity``.

        Together with ``members`` this is the full join result. Its size is quadratic in near-duplicate cluster size.
        """
        return self._verified(
            self._candidates(self.postings.withColumn("component", col("doc_id")))
        )

    def link_counts(self) -> DataFrame:
        """Count similar documents per ``doc_id`` as ``n_links``. Exact duplicates are counted without pairing them."""
        group_sizes = summarize(self.members, ["representative"], copies="count(*)")
        directed_edges = self.pairs().selectExpr(
            "stack(2, one, other, other, one) AS (source, representative)"
        )
        neighbor_counts = attach(
            directed_edges, group_sizes, ["representative"]
        ).select("source", "copies")
        partial_counts = group_sizes.selectExpr(
            "representative", "copies - 1 AS links"
        ).union(neighbor_counts)
        totals = summarize(partial_counts, ["representative"], n_links="sum(links)")
        return attach(self.members, totals, ["representative"]).select(
            "doc_id", "n_links"
        )

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        The first pass compares each posting list's documents with a single hub, which connects a near-duplicate
        cluster at linear cost. The second compares all candidates not yet connected, so no connection is missed.
        """
        edges = materialize(self._verified(self._star_candidates()))
        postings = materialize(
            _with_component(
                self.postings, "doc_id", connected_components(edges, "one", "other")
            )
        )
        edges = edges.unionByName(
            materialize(self._verified(self._candidates(postings)))
        )
        members = _with_component(
            self.members, "representative", connected_components(edges, "one", "other")
        )
        return members.selectExpr("doc_id", "n_shingles", "component AS component_id")

    def _star_candidates(self) -> DataFrame:
        """Pair each posting list's documents with its hub, the one with the fewest tokens rarer than the signature."""
        hubs = summarize(
            self.postings,
            ["signature"],
            hub="min(struct(n_shingles - room, doc_id, n_shingles, room))",
        )
        spokes = attach(
            self.postings.selectExpr("signature", "struct(*) AS spoke"),
            hubs,
            ["signature"],
            "inner",
        )
        spoke, hub = col("spoke"), col("hub")
        return _id_pairs(
            spokes.where((spoke.doc_id != hub.doc_id) & self._may_link(spoke, hub)),
            spoke,
            hub,
        )

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Generate the candidate pairs whose ``component`` values differ.

        Documents in a posting list's largest component are never joined with each other. Long lists are salted into
        blocks, and only documents outside the largest component are replicated to every block.
        """
        component_sizes = summarize(
            postings, ["signature", "component"], members="count(*)"
        )
        list_stats = summarize(
            component_sizes,
            ["signature"],
            largest="max(struct(members, component)).component",
            blocks=f"int(ceil(sum(members) / {BLOCK_ROWS}))",
            components="count(*)",
        )
        unresolved = attach(
            postings,
            list_stats.where("components > 1").drop("components"),
            ["signature"],
            "inner",
        )
        salted = unresolved.selectExpr(
            "signature", "pmod(hash(doc_id), blocks) AS block", "struct(*) AS host"
        )
        probes = unresolved.where("component != largest")
        probes = probes.selectExpr(
            "signature",
            "explode(sequence(0, blocks - 1)) AS block",
            "struct(*) AS guest",
        )
        left, right = col("guest"), col("host")
        is_canonical_pair = (right.component == right.largest) | (
            left.component < right.component
        )
        candidates = probes.join(salted, ["signature", "block"]).where(
            is_canonical_pair & self._may_link(left, right)
        )
        return _id_pairs(candidates, left, right)

    def _may_link(self, left: Column, right: Column) -> Column:
        return self._suffices(
            least(left.room, right.room), left.n_shingles + right.n_shingles
        )

    def _suffices(self, overlap: Column, sizes: Column) -> Column:
        """Check whether ``overlap`` shared shingles meet the threshold for two sets whose sizes sum to ``sizes``."""
        return (
            overlap * self.threshold.denominator
            >= (sizes - overlap) * self.threshold.numerator
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        bitmap_pairs = _join_pair_documents(materialize(candidates), self.bitmaps)
        sizes = expr("first.n_shingles + second.n_shingles")
        max_overlap = shiftright(
            sizes - _hamming_distance(col("first.bitmap"), col("second.bitmap")), 1
        )
        text_pairs = _join_pair_documents(
            materialize(
                bitmap_pairs.where(self._suffices(max_overlap, sizes)).select(
                    "one", "other"
                )
            ),
            self.texts,
        )
        overlaps = text_pairs.select(
            "one",
            "other",
            inline(array(_make_overlap_udf(self.width)("first.text", "second.text"))),
        )
        matches = overlaps.where(self._suffices(col("overlap"), col("sizes")))
        return matches.selectExpr(
            "one", "other", "overlap / (sizes - overlap) AS similarity"
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the document with the smallest id in each connected component, preserving all columns.

    Rows with a null id or no words are retained, as are duplicate rows of a retained document.
    """
    duplicates = materialize(
        JaccardJoin.of(docs, width, threshold)
        .components()
        .where("doc_id != component_id")
    )
    duplicates = get_distinct_join_keys(duplicates, ["doc_id"])
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _build_profile(scheme: PrefixScheme, width: int) -> Column:
    def to_list_array(rows: list[np.ndarray], dtype: type) -> pa.Array:
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(row) for row in rows]),
            np.concatenate(rows).astype(dtype),
        )

    def profile_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = list(hashed_shingle_sets(texts, width))
        signatures, skipped_counts = zip(*map(scheme.signatures, shingle_sets))
        return struct_array(
            n_shingles=[len(tokens) for tokens in shingle_sets],
            digest=[xxhash.xxh3_128_digest(tokens) for tokens in shingle_sets],
            bitmap=to_list_array(
                [parity_bitmap(tokens) for tokens in shingle_sets], np.int64
            ),
            signature=to_list_array(signatures, np.int64),
            lost=to_list_array(skipped_counts, np.int32),
        )

    schema = "n_shingles long, digest binary, bitmap array<long>, signature array<long>, lost array<int>"
    return map_texts(profile_batch, schema, col("text"))


def _assign_representatives(profiles: DataFrame) -> DataFrame:
    min_ids = summarize(
        profiles.where("n_shingles > 0"), ["digest"], smallest="min(doc_id)"
    )
    joined = attach(
        profiles.select("doc_id", "n_shingles", "digest").distinct(),
        min_ids,
        ["digest"],
    )
    return joined.selectExpr(
        "doc_id", "n_shingles", "coalesce(smallest, doc_id) AS representative"
    )


def _shared_postings(profiles: DataFrame) -> DataFrame:
    """Return a row per shared ``signature`` and document. ``room`` bounds the overlap if this is the first match."""
    postings = profiles.select(
        "doc_id", "n_shingles", inline(arrays_zip("signature", "lost"))
    )
    counts = (
        profiles.select(explode("signature").alias("signature"))
        .groupBy("signature")
        .count()
    )
    shared = attach(
        postings,
        counts.where("count > 1").select("signature"),
        ["signature"],
        "left_semi",
    )
    return shared.selectExpr(
        "signature", "doc_id", "n_shingles", "n_shingles - lost AS room"
    )


def _with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    joined = attach(df, components.withColumnRenamed("node", node_col), [node_col])
    return joined.withColumn("component", coalesce("component", node_col))


def _id_pairs(df: DataFrame, left: Column, right: Column) -> DataFrame:
    ids = left.doc_id, right.doc_id
    return df.select(least(*ids).alias("one"), greatest(*ids).alias("other")).distinct()


def _join_pair_documents(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add both documents' rows to each pair as ``first`` and ``second``. Only referenced rows are shuffled."""
    doc_ids = get_distinct_join_keys(
        pairs.selectExpr("explode(array(one, other)) AS doc_id"), ["doc_id"]
    )
    lookup = docs.join(doc_ids, "doc_id", "left_semi").selectExpr(
        "doc_id", "struct(*) AS row"
    )
    with_first = attach(pairs, lookup.toDF("one", "first"), ["one"], "inner")
    return attach(with_first, lookup.toDF("other", "second"), ["other"], "inner")


def _hamming_distance(left: Column, right: Column) -> Column:
    """Compute the Hamming distance of two bitmaps, XOR-folding the longer one to the length of the shorter."""
    length = least(size(left), size(right))

    def xor_fold(bitmap: Column, index: Column) -> Column:
        indices = sequence(index, size(bitmap) - 1, length)
        return aggregate(
            indices, lit(0).cast("long"), lambda acc, i: acc.bitwiseXOR(get(bitmap, i))
        )

    def add_distance(acc: Column, index: Column) -> Column:
        return acc + bit_count(xor_fold(left, index).bitwiseXOR(xor_fold(right, index)))

    return aggregate(sequence(lit(0), length - 1), lit(0), add_distance)


def _make_overlap_udf(width: int):
    """Build a UDF over two text columns that returns their shared shingle count and the sum of their set sizes."""

    def compute_overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        overlaps, sizes = np.zeros((2, len(left_texts)), np.int64)
        for i, text_pair in enumerate(zip(left_texts, right_texts)):
            left, right = (
                shingle_set(text.as_buffer().to_pybytes(), width) for text in text_pair
            )
            overlaps[i], sizes[i] = len(left & right), len(left) + len(right)
        return struct_array(overlap=overlaps, sizes=sizes)

    return arrow_udf(compute_overlap, "overlap long, sizes long")
