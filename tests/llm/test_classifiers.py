"""Tests for the quality and toxicity classifiers on held-out data. All toxic examples are synthetic."""

import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from carelake.llm.additive_model import AdditiveModel
from carelake.llm.chain_crf import ChainCrf, TokenSequences
from carelake.llm.corpus import sample_labelled_documents
from carelake.llm.quality import fit_quality_model, quality_score
from carelake.llm.queries import quality_scores, toxicity_scores
from carelake.llm.toxicity import fit_on_labels, fit_on_spans, predict_toxicity
from tests.compare import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, write_corpus
from tests.tables import make_df, read_records


def labels(spark, records):
    return make_df(spark, "doc_id bigint, label int", records)


@pytest.mark.parametrize(
    ("report", "kind", "rare"),
    [(quality_scores, "quality", 0), (toxicity_scores, "toxic", 1)],
)
def test_held_out_precision_and_recall(spark, large_sample_dir, report, kind, rare):
    predicted = dict(
        rows(
            report(spark, large_sample_dir)
            .where("held_out")
            .select("doc_id", "predicted")
        )
    )
    expected = {
        row["doc_id"]: row[kind]
        for row in read_records(large_sample_dir, "labels")
        if row["doc_id"] in predicted
    }
    expected_ids, predicted_ids = (
        {doc_id for doc_id in expected if label_by_id[doc_id] == rare}
        for label_by_id in (expected, predicted)
    )
    assert len(expected_ids & predicted_ids) > max(
        0.88 * len(expected_ids), 0.97 * len(predicted_ids)
    )


@pytest.mark.parametrize(
    ("report", "folds", "fold"), [(quality_scores, 5, 0), (toxicity_scores, 3, 1)]
)
def test_scores_ignore_held_out_labels_language_and_source(
    spark, sample_dir, tmp_path, report, folds, fold
):
    train_labels = [
        row
        for row in read_records(sample_dir, "labels")
        if zlib.crc32(b"%d" % row["doc_id"]) % folds != fold
    ]
    stripped_docs = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in reversed(read_records(sample_dir, "documents"))
    ]
    stripped_dir = write_corpus(tmp_path, documents=stripped_docs, labels=train_labels)
    full_scores, stripped_scores = (
        dict(rows(report(spark, data_dir).select("doc_id", "score")))
        for data_dir in (sample_dir, stripped_dir)
    )
    assert full_scores == pytest.approx(stripped_scores)


def test_sample_respects_limit_and_excludes_invalid_labels(spark):
    docs = documents(
        spark, [*((n, None) for n in range(50)), (1, None), (None, "no id")]
    )
    edge_case_labels = labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (99, 1)]
    )
    assert rows(sample_labelled_documents(docs, edge_case_labels, 10)) == [(1, None, 1)]
    assert (
        sample_labelled_documents(
            docs, labels(spark, [(n, 0) for n in range(50)]), 10
        ).count()
        == 10
    )


def test_empty_labels_give_neutral_quality_and_zero_toxicity(spark):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    quality_model = fit_quality_model(docs, labels(spark, []))
    toxicity_model = fit_on_labels(docs, labels(spark, []))
    scores_df = docs.select(
        quality_score(quality_model), predict_toxicity(toxicity_model)["score"]
    )
    assert rows(scores_df) == [(0.5, pytest.approx(0))] * len(EDGE_CASE_TEXTS)


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(1).normal(size=(6_000, 4))
    targets = ((features[:, 1] > 0.3) ^ (features[:, 3] > -0.3)).astype(int)
    main_effects_model, interaction_model = (
        AdditiveModel.fit(features[:4_000], targets[:4_000], pairs=pairs)
        for pairs in (0, 1)
    )
    accuracies = [
        np.mean((model.probabilities(features[4_000:]) > 0.5) == targets[4_000:])
        for model in (main_effects_model, interaction_model)
    ]
    assert interaction_model.terms[-1].features == (1, 3)
    assert accuracies[0] < 0.75 < 0.95 < accuracies[1]


def test_crf_marginals_match_brute_force_enumeration():
    weights = np.random.default_rng(2).normal(size=14) * 2
    bounds = [0, 0, 7, 8, 14, 14]
    unary_marginals, pairwise_marginals = ChainCrf(weights, -0.5, 1.7).marginals(
        TokenSequences(np.arange(14)[None], np.array(bounds))
    )
    for start, stop in pairwise(bounds[1:-1]):
        tag_sequences = np.array(list(product((0, 1), repeat=stop - start)))
        positive_pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
        potentials = np.exp(
            tag_sequences @ (weights[start:stop] - 0.5)
            + 1.7 * positive_pairs.sum(axis=1)
        )
        assert unary_marginals[start:stop] == pytest.approx(
            potentials @ tag_sequences / potentials.sum()
        )
        assert pairwise_marginals[start:stop] == pytest.approx(
            [0, *potentials @ positive_pairs / potentials.sum()]
        )


def test_span_model_learns_phrase_and_returns_character_offsets(spark):
    rng, examples = Random(3), []
    for n in range(300):
        prefix = generate_text(rng, rng.randint(1, 20))
        phrase = ["rotten turnip", "turnip", "rotten"][n % 3]
        spans = (
            [{"start": len(prefix) + 1, "stop": len(prefix) + 14}]
            if n % 3 == 0
            else None
        )
        examples.append((f"{prefix} {phrase} {generate_text(rng, 9)}", spans))
    model = fit_on_spans(
        make_df(
            spark, "text string, spans array<struct<start: int, stop: int>>", examples
        )
    )
    docs = documents(
        spark,
        enumerate(
            ["é😀 an Rotten turnip! on", "an turnip on rotten", "turnip er", None]
        ),
    )
    predictions = [
        row[0]
        for row in docs.orderBy("doc_id").select(predict_toxicity(model)).collect()
    ]
    assert [
        (prediction.score > 0.7, prediction.spans) for prediction in predictions
    ] == [(True, [(6, 19)]), *[(False, [])] * 3]


def test_does_not_overfit_to_rare_words_in_duplicated_toxic_text(spark):
    rng = Random(4)
    duplicated_text = f"{generate_text(rng, 80)} quartz blockhead"
    toxic_texts = [f"{duplicated_text} {n}" for n in range(60)] + [
        f"{generate_text(rng, 30)} blockhead {generate_text(rng, 30)}"
        for _ in range(40)
    ]
    docs = documents(
        spark, enumerate([*toxic_texts, *(generate_text(rng, 60) for _ in range(200))])
    )
    model = fit_on_labels(docs, labels(spark, [(n, int(n < 100)) for n in range(300)]))
    held_out_docs = documents(
        spark,
        [
            (0, f"{generate_text(rng, 60)} quartz"),
            (1, f"{generate_text(rng, 60)} blockhead"),
        ],
    )
    assert rows(
        held_out_docs.select("doc_id", predict_toxicity(model)["score"] > 0.7)
    ) == [(0, False), (1, True)]
