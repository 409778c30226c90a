"""Reference SQL statements keyed by job name, for the jobs that define one."""

from __future__ import annotations

from reelmood.catalog import JOBS
from reelmood.plans import (
    cleaning_sql,
    corpus_sql,
    deliveries_sql,
    embeddings_sql,
    features_sql,
    feed_sql,
    models_sql,
)
from reelmood.streaming import deliveries_sql as delivery_stream_sql
from reelmood.streaming import feed_sql as feed_stream_sql
from reelmood.streaming import retraining_sql

MODULES = [
    cleaning_sql,
    corpus_sql,
    features_sql,
    embeddings_sql,
    models_sql,
    feed_sql,
    deliveries_sql,
    delivery_stream_sql,
    feed_stream_sql,
    retraining_sql,
]
STATEMENTS = {
    name.lower(): statement
    for module in MODULES
    for name, statement in vars(module).items()
    if name.lower() in JOBS
}
