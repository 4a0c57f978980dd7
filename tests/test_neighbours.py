"""Nearest rows against a full matrix of dissimilarities."""

import numpy as np
import pytest

from lodestar.operators import neighbours


def test_no_rows(spark):
    assert neighbours.nearest_rows(spark.createDataFrame([], "id string, features array<double>"), 10).count() == 0
