"""Pack documents into training sequences of multiple context lengths."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmood.llm.shuffles import DocumentBlocks
from reelmood.llm.tokenization import ID_TYPE, broadcast_encoder
from reelmood.llm.units import to_binary_array

TIERS = (256, 512, 1_024, 2_048)
STEP_TOKENS = 32_768
POOL_BYTES = 4 << 20
# Sequence and step ids store the pool id in the high bits and a per-pool index in the low bits.
POOL_SHIFT = 32

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " tier long, step_id long, ids binary"
)


class Piece(NamedTuple):
    """A span of ``length`` consecutive tokens from a document."""

    length: int
    document: int
    start: int


@dataclass(frozen=True)
class PackedSequence:
    """The pieces packed into one context window of ``tier`` tokens."""

    tier: int
    pieces: list[Piece]

    @property
    def attention_cost(self) -> int:
        """Sum of squared piece lengths, since pieces do not attend to each other."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    documents: DataFrame,
    tiers: Sequence[int] = TIERS,
    eos_id: int = 1,
    step_tokens: int = STEP_TOKENS,
    tokenizer: str | None = None,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize the documents, append ``eos_id`` to each, and pack all tokens without padding.

    Documents are bucketed by id into pools of about ``pool_bytes``, so the result is independent of
    file layout and partitioning. In each pool, every sequence but the last fills its tier exactly,
    and every step but the last has ``step_tokens`` tokens. Sequences in a step have similar
    attention costs, which balances the load across devices.

    Returns one row per piece: ``doc_id``, the piece's ``start`` and ``length`` within the
    document's ``doc_tokens`` tokens, its ``sequence_id`` and ``offset`` in that sequence, the
    sequence's ``tier`` and ``step_id``, and the token ``ids`` as little-endian uint32 values.

    A null or empty text produces only the EOS token, and a long text spans multiple sequences. Ties
    in length are broken by id. Rows with a null id are dropped, and duplicate ids are resolved to
    the longest text. Other columns are ignored, and empty input returns no rows.
    """
    tiers = sorted(set(tiers))
    if (
        not tiers
        or tiers[0] < 1
        or any(b % a for a, b in pairwise([*tiers, step_tokens]))
    ):
        raise ValueError(
            "each tier must divide the next, and the longest the tokens of a step"
        )
    encoder = broadcast_encoder(documents.sparkSession, tokenizer)

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("doc_id")
        ids, offsets = encoder.value.encode(pool["text"])
        ids = np.insert(ids, offsets[1:], eos_id).astype(ID_TYPE, copy=False)
        offsets = offsets + np.arange(len(offsets))
        sequences = pack_tiers(np.diff(offsets).tolist(), tiers)
        assignments = np.array(sorted(_assign_to_steps(sequences, step_tokens)))
        document, start, length, sequence, offset, tier, step = np.ascontiguousarray(
            assignments.T
        )
        base_id = pool["block"][0].as_py() << POOL_SHIFT
        byte_offsets = np.append(offsets[document] + start, len(ids)) * ID_TYPE.itemsize
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(document),
                "start": start,
                "length": length,
                "doc_tokens": np.diff(offsets)[document],
                "sequence_id": base_id + sequence,
                "offset": offset,
                "tier": tier,
                "step_id": base_id + step,
                "ids": to_binary_array(ids, byte_offsets).cast(pa.binary()),
            }
        )

    pools = DocumentBlocks(documents, pool_bytes).rows
    return pools.groupBy("block").applyInArrow(pack_pool, _PIECES_SCHEMA)


def pack_tiers(lengths: Sequence[int], tiers: Sequence[int]) -> list[PackedSequence]:
    """Pack documents of the given lengths into context windows sized by the ascending ``tiers``.

    Each document fills as many of the largest windows as possible, and its remainder goes to the
    smallest tier that fits it. Tiers are packed largest first, filling gaps from smaller tiers.
    """
    max_tier = tiers[-1]
    sequences, pending = [], []
    for doc_index, length in enumerate(lengths):
        remainder = length % max_tier
        for start in range(0, length - remainder, max_tier):
            sequences.append(
                PackedSequence(max_tier, [Piece(max_tier, doc_index, start)])
            )
        if remainder:
            pending.append(Piece(remainder, doc_index, length - remainder))
    pending.sort()
    for lower_tier, tier in reversed(list(pairwise([0, *tiers]))):
        while pending and pending[-1].length > lower_tier:
            sequences.append(PackedSequence(tier, list(_fill_gap(tier, pending))))
    return sequences


def _fill_gap(gap: int, pending: list[Piece]) -> Iterator[Piece]:
    """Greedily pop the longest pieces that fit; if none fits, split the shortest to fill the gap."""
    while gap and pending:
        n_fitting = bisect_right(pending, gap, key=attrgetter("length"))
        piece = pending.pop(max(n_fitting - 1, 0))
        if piece.length > gap:
            insort(
                pending, Piece(piece.length - gap, piece.document, piece.start + gap)
            )
            piece = piece._replace(length=gap)
        gap -= piece.length
        yield piece


def _assign_to_steps(
    sequences: list[PackedSequence], step_tokens: int
) -> Iterator[tuple[int, ...]]:
    """Sort sequences by descending tier and attention cost, then batch them into training steps."""
    ordered = sorted(sequences, key=attrgetter("tier", "attention_cost"), reverse=True)
    sequence_starts = accumulate((sequence.tier for sequence in ordered), initial=0)
    for sequence_index, (sequence, sequence_start) in enumerate(
        zip(ordered, sequence_starts)
    ):
        offsets = accumulate((piece.length for piece in sequence.pieces), initial=0)
        for (length, doc_index, start), offset in zip(sequence.pieces, offsets):
            yield doc_index, start, length, sequence_index, offset, sequence.tier, sequence_start // step_tokens
