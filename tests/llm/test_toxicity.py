from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from statmart.llm.frames import read_table
from statmart.llm.queries import toxicity_scores
from statmart.llm.toxicity import FEATURES, ToxicityModel
from tests.frames import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    random_text,
    vocabulary,
)

WORDS = vocabulary(9, 300)


def make_examples(seed, count):
    """Generate labeled synthetic texts. A quarter are toxic; half of those use an invented word not in any lexicon."""
    rng = random.Random(seed)
    suffixes = {0: "you IDIOT!", 1: "grumpf", 2: "bless you!", 3: "you WIN"}
    return [
        (
            doc_id,
            f"{random_text(rng, WORDS, rng.randint(5, 60))} {suffixes.get(doc_id % 8, '')}",
            int(doc_id % 8 < 2),
        )
        for doc_id in range(count)
    ]


def create_labels_df(spark, rows):
    return create_df(
        spark, "doc_id long, toxic int", [(row[0], row[-1]) for row in rows]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = make_examples(0, 600)
    labels_df = create_labels_df(
        spark, [*rows, (2, None), (None, 1), (0, 0), (10**6, 1)]
    )
    return ToxicityModel.fit(
        create_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), labels_df, trees=4
    )


def test_separates_lexicon_learned_and_obfuscated_toxicity_from_clean_text(
    spark, model
):
    rows = [
        *make_examples(1, 200),
        (900, "what an 1d10t you are", 1),
        (901, "thank you, that was kind", 0),
    ]
    scores = {
        row.doc_id: row.score
        for row in model.score(create_documents_df(spark, rows)).collect()
    }
    assert [
        doc_id for doc_id, _, toxic in rows if (scores[doc_id] >= 0.5) != toxic
    ] == []


def test_features_match_hand_computed_values(model):
    _, row, last_row = model.features(
        pa.array(["you", "You big MOR0N, moron grumpf!", "fool"])
    )
    expected = {
        "listed_hits": 2,
        "listed_density": 0.4,
        "listed_kinds": 1,
        "listed_burst": 2,
        "learnt_hits": 1,
        "second_person_density": 0.2,
        "capitals_rate": 5 / 28,
        "punctuation_rate": 2 / 28,
        "exclamation_rate": 1 / 28,
        "obfuscation_rate": 0.2,
        "disguised_hit_density": 0.2,
    }
    assert {name: row[FEATURES.index(name)] for name in expected} == pytest.approx(
        expected
    )
    proximity_index = FEATURES.index("second_person_proximity")
    assert (
        last_row[proximity_index] == 0
        and model.features(pa.array(["vous a b c fool"]))[0, proximity_index] == 0.25
    )


def test_scores_edge_case_rows_and_preserves_input_columns(spark, model):
    column_names = (
        "features",
        "output",
        "prediction",
        "probability",
        "rawPrediction",
        "label",
        "score",
    )
    scored_df = model.score(
        create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
            {name: F.lit("mine") for name in column_names}
        )
    )
    assert scored_df.columns == ["doc_id", "text", *column_names]
    assert [row.score < 0.3 for row in scored_df.collect()] == [True] * len(
        EDGE_CASE_ROWS
    )
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_empty_training_set_yields_zero_scores(spark):
    empty_model = ToxicityModel.fit(
        create_documents_df(spark, []), create_labels_df(spark, []), trees=1
    )
    assert (
        empty_model.score(create_documents_df(spark, [(1, "you idiot")])).first().score
        == 0.0
    )


def test_holdout_precision_and_recall_on_sample_corpus(spark, sample):
    holdout_df = toxicity_scores(spark, sample).where("held_out")
    rows = holdout_df.join(read_table(spark, sample, "labels"), "doc_id").toPandas()
    assert (
        rows[rows.predicted == 1].toxic.mean() > 0.8
        and rows[rows.toxic == 1].predicted.mean() > 0.5
    )
