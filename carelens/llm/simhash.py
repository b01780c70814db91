"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits, each the majority vote of the shingles' hashes. Two
documents are linked if their fingerprints differ in few bits.

Candidates come from the pigeonring principle. Cut the bits into a ring of one
more segments than bits may differ. Wherever the differing bits lie, some
segment starts a chain that keeps within its proportional budget at every
length: its first segment is equal, its first two differ in one bit at most,
and so on. Fingerprints are grouped by what a chain's first two segments allow,
the longer chains are checked within the groups, and what passes gets the full
Hamming check. A group yields one link per member at most, not all pairs.

Groups above a limit are never compared. Their members are grouped by the
values halfway to any possible partner instead, which is exact, too, and needs
no comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.tables import stored
from carelens.llm.workers import release
from carelens.operators.components import connected_components

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text's shingles as an unsigned integer (0 without words)."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - last].tolist(), ends[last:].tolist())),
        np.uint64,
        len(words) - last,
    )
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, bits): each row's fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], [key, "bits"])

    rows = docs.select(F.col(key), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, bits long")


def _ring(max_bits: int) -> list[tuple[np.uint64, np.uint64]]:
    """(shift, mask) of each of the ring's segments, as even as they go."""
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [(np.uint64(a), np.uint64((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]


def _chain_groups(bits: np.ndarray, start: int, ring: list[tuple[np.uint64, np.uint64]]) -> np.ndarray:
    """The groups of each fingerprint for chains from segment ``start``; one row each.

    A group is named by two segments. A fingerprint joins its own group and
    those that have one more bit set in the second segment: of two
    fingerprints that differ there in one bit, one joins the other's group.
    Where the bit is set already, the column repeats the own group.
    """
    (shift, mask), (next_shift, next_mask) = ring[start], ring[(start + 1) % len(ring)]
    width = int(next_mask).bit_length()
    more = np.array([0, *(1 << i for i in range(width))], np.uint64)
    second = ((bits >> next_shift) & next_mask)[:, None] | more
    first = ((bits >> shift) & mask)[:, None]
    return (np.uint64(start) << np.uint64(58)) | (first << np.uint64(width)) | second


def _within_chain(difference: np.ndarray, start: np.ndarray, ring: list[tuple[np.uint64, np.uint64]]) -> np.ndarray:
    """Whether the chains from ``start`` keep within their budgets at every length."""
    each = np.stack([np.bitwise_count((difference >> shift) & mask) for shift, mask in ring])
    spent, fits = np.zeros(len(difference), int), np.ones(len(difference), bool)
    for k in range(len(ring)):
        spent += each[(start + k) % len(ring), np.arange(len(difference))]
        fits &= spent <= k
    return fits


def _small_group_links(bits: np.ndarray, groups: np.ndarray, ring: list) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs within small groups, comparing rows at growing distances. ``groups`` is sorted."""
    ends = np.searchsorted(groups, groups, side="right")
    starts = (groups >> np.uint64(58)).astype(int)
    at, step, ones, others = np.arange(len(bits)), 1, [bits[:0]], [bits[:0]]
    while len(at := at[at + step < ends[at]]):
        difference = bits[at] ^ bits[at + step]
        near = at[(difference != 0) & (np.bitwise_count(difference) < len(ring))]
        near = near[_within_chain(bits[near] ^ bits[near + step], starts[near], ring)]
        ones.append(bits[near])
        others.append(bits[near + step])
        step += 1
    return np.concatenate(ones), np.concatenate(others)


def _spanning_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """One link for each row that another one reaches, found by breadth-first search."""
    rest, ones, others, queue = np.unique(bits), [bits[:0]], [bits[:0]], []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        here = queue.pop()
        near = np.bitwise_count(rest ^ here) <= max_bits
        if near.any():
            found, rest = rest[near], rest[~near]
            ones.append(found)
            others.append(np.full(len(found), here))
            queue.extend(found)
    return np.concatenate(ones), np.concatenate(others)


def _halfway_links(bits: DataFrame, max_bits: int) -> DataFrame:
    """(one, other): links among ``bits`` through the values halfway between partners.

    Two fingerprints are within ``max_bits`` exactly if some value is within
    half of it (rounded down) of one and the rest of it of the other. All that
    meet at a value are linked to one of its nearer ones.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    masks = [sum(1 << i for i in c) for n in range(far + 1) for c in combinations(range(BITS), n)]
    masks = np.array(masks, np.uint64)
    is_near = np.bitwise_count(masks) <= near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64):
                columns = [(own ^ masks).view(np.int64), np.full(len(masks), own).view(np.int64), is_near]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["value", "one", "near"])

    met = bits.mapInArrow(run, "value long, one long, near boolean")
    lead = met.where("near").groupBy("value").agg(F.min("one").alias("other"))
    return met.join(lead, "value").where("one != other").select("one", "other").distinct()


def fingerprint_links(distinct: DataFrame, max_bits: int, group_limit: int = 4096) -> DataFrame:
    """(one, other): links whose components are those of all pairs within ``max_bits``.

    ``distinct`` holds each fingerprint once, in the column ``bits``. Groups of
    more than ``group_limit`` rows go by the values halfway between partners.
    """
    ring = _ring(max_bits)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for start in range(len(ring)):
                groups = _chain_groups(bits, start, ring)
                kept = np.ones(groups.shape, bool)
                kept[:, 1:] = groups[:, 1:] != groups[:, :1]
                rows = np.nonzero(kept)[0]
                columns = [groups[kept].view(np.int64), bits[rows].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = bits = np.empty(0, np.uint64)
        passed_on = None  # the large group whose rows are being passed on
        for batch in chain(batches, [None]):
            if batch is not None:
                new = [c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns]
                groups, bits = np.concatenate((groups, new[0])), np.concatenate((bits, new[1]))
            if not len(groups):
                continue
            # The last group may go on in the next batch; once it is large, it needn't be kept.
            open_from = int(np.flatnonzero(groups == groups[-1])[0])
            over = len(groups) - open_from > group_limit or groups[-1] == passed_on
            cut = len(groups) if batch is None or over else open_from
            g, b, groups, bits = groups[:cut], bits[:cut], groups[cut:], bits[cut:]
            if not cut:
                continue
            heads = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
            sizes = np.diff(np.r_[heads, len(g)])
            size = np.repeat(sizes, sizes)
            large = size > group_limit
            if passed_on is not None:
                large |= g == passed_on
            passed_on = g[-1] if over else None
            small = size <= 16
            found = [_small_group_links(b[small & ~large], g[small & ~large], ring)]
            for head, n in zip(heads[sizes > 16], sizes[sizes > 16]):
                if not large[head]:
                    found.append(_spanning_links(b[head : head + n], max_bits))
            found.append((b[large], b[large]))
            columns = [np.concatenate(side).view(np.int64) for side in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["one", "other"])

    placed = distinct.select("bits").mapInArrow(spread, "place long, bits long")
    grouped = placed.repartition("place").sortWithinPartitions("place")
    found = stored(grouped.mapInArrow(compare, "one long, other long"), "fingerprint-links")
    # A row that is linked to itself stands for a member of a large group.
    crowded = found.where("one = other").select(F.col("one").alias("bits")).distinct()
    links = found.where("one != other")
    return links if crowded.isEmpty() else links.union(_halfway_links(crowded, max_bits))


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Fingerprint and component of every document.

    Words are what ASCII white space separates, with A-Z in lower case. A text
    of fewer words than a shingle is one shingle; a NULL or wordless text has
    the fingerprint zero and is linked like any other.

    Returns one row per input row: ``key``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key reachable over links of at most
    ``max_bits`` differing bits. Rows may repeat and share keys. A NULL key is
    never a component's name while another key is in it.
    """
    marked = stored(fingerprints(docs, shingle_words, key, text), "fingerprints")
    first = marked.groupBy("bits").agg(F.min(key).alias("first"))
    parts = connected_components(fingerprint_links(first, max_bits), "one", "other")
    first = first.join(parts, F.col("bits") == F.col("node"), "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("root")
    )
    names = first.groupBy("root").agg(F.min("first").alias("component_id"))
    named = first.join(names, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        key, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
