from dataclasses import replace

import numpy as np
import pytest
from intentloop.plans.training.features import vocabulary_with_idf
from intentloop.session import configured
from intentloop.sources.formats import create_df
from tests.support import assert_matches_reference_sql, collect_rows

EXAMPLE_SCHEMA = "text string, category string, sample_weight int"

# Synthetic support tickets.
TICKETS = [
    ("my savings pot is locked", "locked", 2),
    ("who froze the joint wallet", "locked", 2),
    ("what does the overdraft cost", "fees", 1),
    ("there is a charge nobody mentioned", "fees", 1),
    ("please shut the junior account", "closing", 1),
    ("remove travel cover entirely", "closing", 1),
]


def examples(spark, rows):
    records = [dict(zip(("text", "category", "sample_weight"), row)) for row in rows]
    return create_df(spark, records, EXAMPLE_SCHEMA)


def predictions(model, df):
    return [row["prediction"] for row in collect_rows(model.transform(df))]


def test_vocabulary_matches_reference_sql_with_many_shuffle_partitions(
    spark, tiny, monkeypatch
):
    monkeypatch.setattr("intentloop.operators.vocabulary._MOST_FINALISTS", 5000)
    with configured(spark, {"spark.sql.shuffle.partitions": "70"}):
        assert_matches_reference_sql(
            vocabulary_with_idf(spark, tiny), tiny, "vocabulary_with_idf"
        )
