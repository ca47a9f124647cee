"""Near duplicates by SimHash: every pair of fingerprints within the radius is found.

Fingerprints are compared through covering locality-sensitive hashing.  The bits get the nonzero
vectors of a small binary space; a table masks the bits whose vector has an odd product with the
table's own vector.  The vectors of ``radius`` differing bits never span the space, so some table
masks none of them and both fingerprints fall into one bucket there, whatever the pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize
from .components import connected_components
from .words import text_blocks

BITS = 64


def covering_masks(radius: int) -> list[int]:
    """``2 ** (radius + 1) - 1`` masks of 64 bits, as signed integers."""
    vectors = 2 ** (radius + 1)
    masks = []
    for table in range(1, vectors):
        bits = [b for b in range(BITS) if (table & (b % (vectors - 1) + 1)).bit_count() % 2]
        masks.append(_signed(sum(1 << b for b in bits)))
    return masks


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def fingerprint(text: str, shingle: int, seed: int = 42) -> int:
    """Each bit is set if it is set in over half of the shingles' hashes; 0 without a word."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint long) of every row; a null text counts as an empty one."""
    def compute(frames):
        for part in text_blocks(frames):
            yield pd.DataFrame({"doc_id": part["doc_id"],
                                "fingerprint": [fingerprint(t, shingle) for t in part["text"]]})

    return docs.select("doc_id", "text").mapInPandas(
        compute, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``radius`` bits, of a column of distinct ones.

    In a bucket, fingerprints can differ only in the bits that its table leaves out.  Two of them are
    within 2 bits exactly if flipping at most one bit in each leads to the same value.  So members
    meet at such values, and each is linked to the smallest there: rows grow with the members,
    however large a bucket is, and no pair is tried.  For a radius of 1 the value must be a member.
    """
    if radius not in (1, 2):
        raise ValueError("the radius must be 1 or 2 bits")
    buckets = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m)) for m in covering_masks(radius)])).alias("table", "bucket"))
    shared = buckets.groupBy("table", "bucket").agg(F.count("*").alias("n")).where("n > 1").select("table", "bucket")
    members = materialize(buckets.join(shared, ["table", "bucket"]).select("table", "fingerprint"))
    free = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << b)) for b in range(BITS) if not (m >> b) & 1])
                     for m in covering_masks(radius)])
    meeting = members.select("fingerprint", F.explode(F.get(free, F.col("table"))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")).distinct()
    if radius == 1:
        meeting = meeting.join(prints.select(F.col("fingerprint").alias("value")), "value", "left_semi")
        return meeting.where("value <> fingerprint").select(F.col("fingerprint").alias("src"), F.col("value").alias("dst"))
    least = meeting.groupBy("value").agg(F.min("fingerprint").alias("dst"), F.count("*").alias("n")).where("n > 1")
    return (meeting.join(least, "value").where("fingerprint <> dst")
            .select(F.col("fingerprint").alias("src"), "dst").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint string, component_id): the smallest doc_id reachable over links of ``radius`` bits.

    Equal texts share a fingerprint and so a component.  Texts without a word have fingerprint zero
    and are linked like any other.  Rows with a null doc_id keep their row; repeated rows stay.
    """
    prints = materialize(fingerprints(docs, shingle))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    labels = connected_components(links(nodes.select("fingerprint"), radius))
    # Only linked fingerprints have a label; any other is a component of its own.
    named = materialize(nodes.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                        .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
