import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.comparing import collect_sorted_rows
from tests.datasets import frame
from tests.llm.samples import EDGE_CASE_TEXTS, documents, make_random_text
from tillbook.llm import jobs
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.toxicity import TrainingConfig

LABELS_SCHEMA = "doc_id long, label int"


def make_labelled_comments(count: int) -> list[tuple[int, str, int]]:
    """Generate synthetic comments where word pairs determine the label and no single word is predictive."""
    rng, rows = random.Random(0), []
    for doc_id in range(count):
        is_hostile = rng.random() < 0.5
        targets_people = rng.random() < 0.5
        verb = rng.choice(
            ["banish", "despise"] if is_hostile else ["welcome", "praise"]
        )
        target = rng.choice(
            ["elves", "dwarfs"] if targets_people else ["cruelty", "bullying"]
        )
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(5, 40))] + [
            verb,
            target,
        ]
        rows.append(
            (
                doc_id,
                " ".join(rng.sample(words, len(words))),
                int(is_hostile == targets_people),
            )
        )
    return rows


def fitted(spark, rows, config: TrainingConfig = TrainingConfig()):
    labels_df = frame(
        spark, LABELS_SCHEMA, [(doc_id, label) for doc_id, _, label in rows]
    )
    return config.fit(documents(spark, [row[:2] for row in rows]), labels_df)


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    rows = make_labelled_comments(2500)

    def compute_accuracy(config: TrainingConfig) -> float:
        scores = collect_sorted_rows(
            fitted(spark, rows[:2000], config).score(
                documents(spark, [row[:2] for row in rows[2000:]])
            )
        )
        return np.mean([(score >= 0.5) == rows[doc_id][2] for doc_id, score in scores])

    assert (
        compute_accuracy(TrainingConfig(factors=0))
        < 0.6
        < 0.95
        < compute_accuracy(TrainingConfig())
    )


def test_edge_case_scores_depend_only_on_full_text(spread_out):
    # The insult is synthetic test data.
    rows = [
        (n, make_random_text(30, n) + " numbskull" * 3 * (n % 5 == 0), int(n % 5 == 0))
        for n in range(300)
    ]
    edge_cases = [
        (400, None, 0),
        (401, "", 1),
        (401, "", 0),
        (None, "numbskull", 0),
        (402, "numbskull", None),
        (403, "a", 7),
    ]
    model = fitted(
        spread_out,
        rows + edge_cases,
        TrainingConfig(rows_per_label=100, bytes_per_label=15_000),
    )

    toxic_suffix_text = make_random_text(20_000, 999) + " NUMBSKULLS!" * 400
    input_df = documents(
        spread_out,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (None, "fine"),
            (20, toxic_suffix_text),
            *[(21, rows[0][1])] * 2,
        ],
    )
    scores = collect_sorted_rows(model.score(input_df))
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [20, 21, 21]
    assert scores[1][1] == scores[2][1] == pytest.approx(1 / (1 + np.exp(-model.bias)))
    assert collect_sorted_rows(model.keep_clean(input_df)) == collect_sorted_rows(
        input_df.filter("doc_id IS NULL OR doc_id < 20")
    )


def test_empty_training_set_predicts_non_toxic_and_empty_input_returns_no_rows(spark):
    model = fitted(spark, [])
    assert collect_sorted_rows(model.score(documents(spark, [(1, "anything")]))) == [
        (1, pytest.approx(1 / 3))
    ]
    assert model.score(documents(spark, [])).collect() == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, spread_out, sample_dir, tmp_path
):
    scored_df = jobs.score_toxicity(spark, sample_dir).cache()
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out in collect_sorted_rows(scored_df, "doc_id", "held_out")
    )
    eval_df = scored_df.join(labels_df, "doc_id")
    toxic, predicted, scores = np.array(
        collect_sorted_rows(eval_df.filter("held_out"), "toxic", "predicted", "score")
    ).T
    assert (toxic == predicted).mean() >= 0.93
    assert (scores[toxic == 1, None] > scores[toxic == 0]).mean() >= 0.95

    flipped_labels_df = eval_df.select(
        "doc_id", "quality", expr("if(held_out, 1 - toxic, toxic) AS toxic")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted_rows(
        jobs.score_toxicity(spread_out, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
