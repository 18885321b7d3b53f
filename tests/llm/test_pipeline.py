"""The whole way from documents to packed sequences."""

from __future__ import annotations

from collections import Counter, defaultdict

import corpus_pipeline

from airlens.llm import similar_texts
from airlens.llm.tables import corpus


def test_kept_documents_are_packed_once_and_copies_are_gone(spark, small_root):
    pieces = corpus_pipeline.run(spark, small_root).collect()
    docs = {r.doc_id: r.text for r in corpus(spark, small_root).collect()}
    kept = {r.doc_id for r in pieces}
    assert 0.3 * len(docs) < len(kept) < len(docs) and kept <= set(docs)

    sets = Counter(similar_texts.shingles(docs[doc_id]).tobytes() for doc_id in kept)
    assert max(sets.values()) == 1

    sequences, starts = defaultdict(list), defaultdict(list)
    for r in pieces:
        sequences[r.sequence_id].append((r.offset, r.length))
        starts[r.doc_id].append((r.piece, r.start, r.length))
    for parts in (*sequences.values(), *([x[1:] for x in sorted(found)] for found in starts.values())):
        end = 0
        for at, length in sorted(parts):
            assert at == end
            end += length
    assert all(sum(length for _, length in parts) <= 2048 for parts in sequences.values())
