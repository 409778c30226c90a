"""Test that accent folding in the JVM matches Unicode normalisation for every code point."""

from __future__ import annotations

import random
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from reelmood.functions.accents import drop_nonspacing_marks, fold_compatible
from tests.support import get_physical_plan

RULES = [
    (fold_compatible, "NFKD", lambda char: unicodedata.combining(char) == 0),
    (drop_nonspacing_marks, "NFD", lambda char: unicodedata.category(char) != "Mn"),
]
# ASCII, accented, compatibility, Hangul and non-BMP characters, combining marks and a line feed.
MIXED_UNICODE_CHARS = "aZ \n\x00éß…ﬃ½™가힣한̣́ো中😀𝐀🄪\U0001d15e"


@pytest.mark.parametrize(("fold", "form", "is_kept"), RULES)
def test_folding_matches_unicode_normalisation(spark, fold, form, is_kept):
    all_chars = map(chr, range(sys.maxunicode + 1))
    assigned = [
        char
        for char in all_chars
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        " ".join(assigned[start : start + 500])
        for start in range(0, len(assigned), 500)
    ]
    rng = random.Random(1)
    texts += [
        "",
        *MIXED_UNICODE_CHARS,
        *("".join(rng.choices(MIXED_UNICODE_CHARS, k=8)) for _ in range(300)),
    ]
    df = spark.createDataFrame([(text,) for text in [None, *texts]], "text string")
    folded = dict(df.select("text", fold(F.col("text"))).collect())
    assert folded.pop(None) is None
    for text in texts:
        assert folded[text] == "".join(
            filter(is_kept, unicodedata.normalize(form, text))
        )


@pytest.mark.parametrize("fold", [fold_compatible, drop_nonspacing_marks])
def test_folding_avoids_python_udfs_and_builds_lookup_maps_once(spark, fold):
    plan = get_physical_plan(
        spark.range(1).select(fold(F.col("id").cast("string")).alias("folded"))
    )
    assert "Python" not in plan and "str_to_map" not in plan
