"""Tests for saving indexes and classifiers and loading them for use in another job. All data is synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from fairstars.llm.classifier import Classifier
from fairstars.llm.permutation_index import build_index, load_index
from fairstars.llm.quality import assess_quality, train_quality_model
from tests.llm.support import documents, generate_text
from tests.support import make_df


@pytest.mark.parametrize("n_rows", [0, 200])
def test_loaded_index_matches_original(spark, tmp_path, n_rows):
    rows = list(enumerate(np.random.RandomState(0).normal(size=(n_rows, 8)).tolist()))
    vectors = make_df(spark, rows, "vec_id long, embedding array<double>")
    index = build_index(vectors, n_pivots=32, depth=8, segment_rows=80)
    index.save(str(tmp_path))
    neighbors = sorted(load_index(spark, str(tmp_path)).search(vectors, 3).collect())
    assert len(neighbors) == 3 * n_rows and neighbors == sorted(
        index.search(vectors, 3).collect()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        index.save(str(tmp_path))


def test_loaded_classifier_matches_original(spark, tmp_path):
    docs = documents(
        spark,
        [
            (n, generate_text(80, n) if n % 2 else generate_text(80, n).upper())
            for n in range(40)
        ],
    )
    model = train_quality_model(
        docs,
        make_df(spark, [(n, n % 2) for n in range(30)], "doc_id long, quality int"),
    )
    model.save(spark, f"{tmp_path}/model")
    predictions = sorted(
        assess_quality(docs, Classifier.load(spark, f"{tmp_path}/model")).collect()
    )
    assert predictions == sorted(assess_quality(docs, model).collect())
    assert [row.doc_id for row in predictions if row.kept] == list(range(1, 40, 2))
