"""Quality filtering with interpretable rules learned from labels. No Python runs on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.decision_list import DecisionList, learn_decision_list
from reelmood.llm.examples import MAX_EXAMPLES, sample_labelled_examples
from reelmood.llm.shuffles import save_table, text_or_empty
from reelmood.llm.text_statistics import quality_metrics, text_counts

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that reject documents with quality 0 in ``labels`` (``doc_id, quality``).

    Rules are fitted on at most ``max_examples`` labelled documents (see
    :func:`sample_labelled_examples`), excluding those that already fail the base checks. No rules
    are learned unless both classes are present.
    """
    with_metrics = _with_quality_metrics(
        sample_labelled_examples(documents, labels, "quality", max_examples)
    )
    is_junk = (F.col("document.label") == 0).alias("is_junk")
    metric_names = list(quality_metrics())
    examples = save_table(
        with_metrics.filter(~F.col("base_failed")).select(is_junk, *metric_names)
    )
    return learn_decision_list(examples, metric_names, "is_junk", min_precision)


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each document, without a shuffle.

    ``base_failed`` is true if a text has fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEAT_PERCENT`` of its words in repeated n-grams. Otherwise it is kept unless one of
    ``rules`` matches; ``rule`` holds the first match.

    The result also contains ``doc_id``, the counts and metrics from
    :mod:`reelmood.llm.text_statistics`, and the input row as the struct ``document``. Each input
    row produces one output row, regardless of its id. Null text is treated as empty and so fails
    the base checks. Long texts are not truncated, and empty input produces no rows.
    """
    evaluated = _with_quality_metrics(documents).withColumn("rule", rules.first_match())
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def _with_quality_metrics(documents: DataFrame) -> DataFrame:
    # Wrap the counts in a generator so they are evaluated once, however often later filters use them.
    counts = F.inline_outer(F.array(text_counts(text_or_empty())))
    with_counts = documents.select("doc_id", F.struct("*").alias("document"), counts)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return with_counts.withColumns({**quality_metrics(), "base_failed": base_failed})
