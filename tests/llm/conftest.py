"""Small tables with odd rows, all made up for the tests."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))

from llm_texts import CLASHING, odd_texts


@pytest.fixture(scope="session")
def documents(spark):
    df = spark.createDataFrame(odd_texts(), "doc_id bigint, text string").repartition(3)
    return df.withColumns({c: F.lit("extra") for c in CLASHING})


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
