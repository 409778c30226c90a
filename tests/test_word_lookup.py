"""Test that a broadcast word lookup uses about as much Python worker memory as its raw text."""

from __future__ import annotations

import pickle
import sys
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmood.functions import batches
from reelmood.operators import lookup


def test_broadcast_lookup_avoids_per_word_python_objects(spark, monkeypatch):
    original_share, payloads = lookup.share, []
    monkeypatch.setattr(
        lookup, "share", lambda *args: payloads.append(args[1]) or original_share(*args)
    )
    lookup_df = spark.range(20_000).select(
        F.col("id").cast("string").alias("word"), "id"
    )
    df = spark.range(1).select(F.lit(["19999", "x", "0", "", "707"]).alias("tokens"))
    actual = lookup.lookup_tokens(df, "tokens", lookup_df, "ids").first()
    assert actual.ids == [19_999, None, 0, None, 707]
    pickled_payload = pickle.dumps(payloads[0])
    tracemalloc.start()
    pickle.loads(pickled_payload)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < sys.getsizeof("10000") * 20_000


@pytest.mark.parametrize("n_words", range(9))
def test_sorted_lookup_finds_words_at_every_position(n_words):
    words = ["", "B", "a", "ab", "z", "é", "\uffff", "😀"][:n_words]
    tokens = [*reversed(words), "aa", "a", "", "😀😀"]
    positions = batches.lookup_sorted_positions(
        pa.array(words, pa.string()), pa.array(tokens)
    )
    assert positions.tolist() == [
        words.index(token) if token in words else -1 for token in tokens
    ]
