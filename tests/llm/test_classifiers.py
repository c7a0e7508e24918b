"""Test the classifiers on held-out texts and their optimisers against reference calculations."""

import math
import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fairsketch.llm import toxicity as toxicity_module
from fairsketch.llm.classifiers import (
    ConstantClassifier,
    sample_labelled_texts,
    sigmoid,
)
from fairsketch.llm.gru import Network
from fairsketch.llm.quality import (
    dual_coordinate_descent,
    fit_quality,
    log_count_ratios,
)
from fairsketch.llm.toxicity import _extract_word_features, fit_toxicity
from tests.builders import get_query_plan
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_docs_df,
    generate_text,
    with_clashing_columns,
    check_and_drop_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, label int"
# Synthetic insults in an invented language.
INSULTS = ["grawlix", "snarfblat", "snarfblaten", "snarfblats", "quimpo"]


def junk(seed: int) -> str:
    """Generate synthetic low-quality text by corrupting every word."""
    corrupt_word = [
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w} {w} {w} {w}",
        lambda w: f"{w} |",
    ][seed % 3]
    return " ".join(map(corrupt_word, generate_text(40, seed).split()))


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(20 + seed % 150, seed).split()
    for insult in rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def make_labeled_examples(seeds, make_minority_text, minority_label):
    return [
        (
            (seed, make_minority_text(seed), minority_label)
            if seed % 4 == 0
            else (seed, generate_text(20 + seed % 150, seed), 1 - minority_label)
        )
        for seed in seeds
    ]


def fit_model(spark, fit, rows):
    df = make_docs_df(spark, rows, "doc_id long, text string, label int")
    return fit(df.drop("label"), df.drop("text"), "label")


def accuracy(model, rows) -> float:
    _, texts, labels = zip(*rows)
    return np.mean((model.score_texts(pa.array(texts)) >= 0.5) == labels)


@pytest.fixture(scope="module")
def quality(spark):
    return fit_model(spark, fit_quality, make_labeled_examples(range(400), junk, 0))


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_model(
        spark, fit_toxicity, make_labeled_examples(range(400), insulting, 1)
    )


def test_quality_accuracy_on_held_out_texts(quality):
    assert accuracy(quality, make_labeled_examples(range(400, 800), junk, 0)) >= 0.99


def test_toxicity_accuracy_on_held_out_texts(toxicity):
    assert (
        accuracy(toxicity, make_labeled_examples(range(400, 800), insulting, 1)) >= 0.99
    )


def test_detects_single_insult_regardless_of_position_or_inflection(toxicity):
    words = generate_text(90, 1000).split()
    texts = [
        " ".join([*words[:position], "Grawlix,", *words[position:]])
        for position in range(91)
    ]
    texts += [
        f"{LONG_TEXT} quimpo",
        f"{generate_text(9, 1)} snarfblatting {generate_text(9, 2)}",
    ]
    assert (toxicity.score_texts(pa.array(texts)) >= 0.5).all()
    assert toxicity.score_texts(pa.array([LONG_TEXT])) < 0.5
    assert toxicity.score_texts(pa.array(["", " \n"])).tolist() == [0, 0]


def test_toxicity_score_ignores_case_and_unicode_punctuation(toxicity):
    plain_texts = [insulting(seed) for seed in range(400, 420)]
    quoted_upper_texts = [
        " ".join(f"«¡{word.upper()}!»" for word in text.split()) for text in plain_texts
    ]
    assert (
        toxicity.score_texts(pa.array(quoted_upper_texts))
        == toxicity.score_texts(pa.array(plain_texts))
    ).all()


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark):
    toxic_text = f"{insulting(148)} harmless bystander"
    near_duplicate_rows = [(1000 + i, f"{toxic_text} {i}", 1) for i in range(60)]
    model = fit_model(
        spark,
        fit_toxicity,
        make_labeled_examples(range(400), insulting, 1) + near_duplicate_rows,
    )
    assert (
        model.score_texts(pa.array([f"{generate_text(30, 5)} harmless bystander"]))
        < 0.5
    )


def test_network_learns_word_order(spark):
    def make_example(seed):
        words = generate_text(10 + seed % 40, seed).split()
        phrase = "quimpo you" if seed % 2 else "you quimpo"
        words.insert(random.Random(seed).randrange(len(words)), phrase)
        return seed, " ".join(words), seed % 2

    model = fit_model(spark, fit_toxicity, map(make_example, range(1500)))
    assert accuracy(model, map(make_example, range(1500, 2000))) >= 0.97


def test_trains_in_chunks_when_texts_exceed_window_limit(spark, monkeypatch):
    monkeypatch.setattr(toxicity_module, "MAX_WINDOWS_AT_ONCE", 60)
    model = fit_model(
        spark, fit_toxicity, make_labeled_examples(range(400), insulting, 1)
    )
    assert accuracy(model, make_labeled_examples(range(400, 800), insulting, 1)) >= 0.99


def test_vocabulary_keeps_all_features_meeting_min_document_frequency():
    text = " ".join(f"w{i}" for i in range(210_000))
    word_vocab, _ = toxicity_module._build_vocabularies(
        pa.array([text, f"{text} rare", text])
    )
    assert len(word_vocab) == 210_000


def scalar_gru(input_weights, recurrent_weights, inputs) -> list[list[float]]:
    hidden_size = len(recurrent_weights[0])
    states = []
    state = [0.0] * hidden_size
    for x in inputs:
        input_proj = [
            math.fsum(w * value for w, value in zip(row, x)) for row in input_weights
        ]
        hidden_proj = [
            math.fsum(w * value for w, value in zip(row, state))
            for row in recurrent_weights
        ]
        gates = [1 / (1 + math.exp(-a - b)) for a, b in zip(input_proj, hidden_proj)]
        candidate = [
            math.tanh(input_proj[i] + gates[i - hidden_size] * hidden_proj[i])
            for i in range(2 * hidden_size, 3 * hidden_size)
        ]
        state = [
            prev + update * (value - prev)
            for prev, update, value in zip(state, gates, candidate)
        ]
        states.append(state)
    return states


def test_toxicity_score_matches_max_window_logit_of_scalar_gru(toxicity):
    input_weights, recurrent_weights, attention, output_weights, (bias,) = (
        param.tolist() for param in toxicity.network
    )

    def embed_word(word):
        x, (_, feature_groups) = [1.0], _extract_word_features(pa.array([word]))
        for (vocab, vectors), features in zip(toxicity.embeddings, feature_groups):
            columns = [
                vocab.get_loc(feature)
                for feature in features.values
                if feature in vocab
            ]
            x += [math.tanh(sum(row[columns].tolist())) for row in vectors]
        return x

    def compute_logit(window):
        backward_states = scalar_gru(
            input_weights[1], recurrent_weights[1], window[::-1]
        )[::-1]
        states = [
            a + b
            for a, b in zip(
                scalar_gru(input_weights[0], recurrent_weights[0], window),
                backward_states,
            )
        ]
        attention_weights = [math.exp(np.dot(attention, state)) for state in states]
        return (
            np.average(
                [np.dot(output_weights, state) for state in states],
                weights=attention_weights,
            )
            + bias
        )

    for text in [
        *(generate_text(n, n) for n in (1, 32, 33, 56, 57)),
        insulting(404),
        insulting(533),
    ]:
        embeddings = [embed_word(word) for word in text.split()]
        starts = range(0, max(len(embeddings) - 8, 1), 24)
        max_logit = max(
            compute_logit(embeddings[start : start + 32]) for start in starts
        )
        (score,) = toxicity.score_texts(pa.array([text]))
        assert math.log(score / (1 - score)) == pytest.approx(max_logit, abs=1e-3)


def reference_ngrams(text: str) -> set[tuple]:
    def classify_byte(byte: int) -> str:
        char_classes = (
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
            chr(byte),
        )
        return (
            "wide"
            if byte > 127
            else next(chars for chars in char_classes if chr(byte) in chars)
        )

    words = text.encode().split()
    shapes = [
        (
            *(
                classify_byte(word[position])
                for position in (0, (len(word) - 1) // 2, -1)
            ),
            word == prev_word,
        )
        for word, prev_word in zip(words, [None, *words])
    ]
    ngram_specs = [(words, 1), (words, 2), (shapes, 1), (shapes, 3)]
    return {
        tuple(tokens[i : i + n])
        for tokens, n in ngram_specs
        for i in range(len(tokens) - n + 1)
    }


def test_quality_scores_match_reference_ngram_model(spark):
    _, texts, labels = zip(*(rows := make_labeled_examples(range(80), junk, 0)))
    class_counts = [Counter(), Counter()]
    for text, label in zip(texts, labels):
        class_counts[label].update(reference_ngrams(text))
    vocab = [
        ngram
        for ngram, n_texts in (class_counts[0] + class_counts[1]).items()
        if n_texts >= 3
    ]
    neg_counts, pos_counts = (
        np.array([counts[ngram] + 1 for ngram in vocab]) for counts in class_counts
    )
    ratios = np.log(pos_counts / pos_counts.sum() / (neg_counts / neg_counts.sum()))

    def featurize(text):
        ngrams = reference_ngrams(text)
        scaled = ratios * [ngram in ngrams for ngram in vocab]
        return np.append(scaled / np.linalg.norm(scaled), 1)

    signed_features = np.array(
        [featurize(text) * (2 * label - 1) for text, label in zip(texts, labels)]
    )
    gram_matrix, duals = signed_features @ signed_features.T, np.zeros(len(texts))
    for _ in range(20_000):
        duals = np.clip(duals - (gram_matrix @ duals - 1) / gram_matrix.trace(), 0, 1)
    held_out_texts = [
        text for _, text, _ in make_labeled_examples(range(80, 120), junk, 0)
    ]
    expected = [
        1 / (1 + math.exp(-2 * duals @ signed_features @ featurize(text)))
        for text in held_out_texts
    ]
    scores = fit_model(spark, fit_quality, rows).score_texts(pa.array(held_out_texts))
    # Training converges to within 0.05 of each margin, which changes a score by at most half that.
    assert scores == pytest.approx(expected, abs=0.025)


def test_decision_threshold_is_inclusive(spark):
    docs_df = make_docs_df(spark, [(1, "any text")])
    for score, predicted in ((0.5, 1), (math.nextafter(0.5, 0), 0)):
        assert (
            ConstantClassifier(score).classify(docs_df).first().predicted == predicted
        )


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_rows_are_scored_once_without_shuffle(spark, request, name):
    model = request.getfixturevalue(name)
    scored_df = model.classify(
        with_clashing_columns(make_docs_df(spark, EDGE_CASE_ROWS))
    )
    rows = scored_df.select("score", "predicted").collect()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5) for score, predicted in rows
    )
    assert rows[0] == rows[1] == rows[2] and rows[5] == rows[6]
    assert (
        check_and_drop_clashing_columns(scored_df.drop("score", "predicted"))
        == EDGE_CASE_ROWS
    )
    assert (
        "Exchange" not in get_query_plan(scored_df)
        and get_query_plan(scored_df).count("score_batch") == 1
    )
    assert model.classify(make_docs_df(spark, [])).isEmpty()


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_fewer_than_two_classes_yields_constant_classifier(spark, fit):
    for rows, score in (([], 0), ([(1, "some words", 1), (2, "more", None)], 1)):
        assert fit_model(spark, fit, rows).score_texts(pa.array(["any text"])) == score


def test_sample_contains_distinct_untruncated_texts_within_limits(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((seed, generate_text(10, seed)) for seed in range(10, 60)),
    ]
    label_rows = [
        (1, 1),
        (4, 1),
        (5, 0),
        (5, 1),
        (6, None),
        (None, 1),
        *((i, 0) for i in range(10, 99)),
    ]
    docs_df = with_clashing_columns(make_docs_df(spark, rows))
    sample = sample_labelled_texts(
        docs_df,
        make_docs_df(spark, label_rows, LABEL_SCHEMA),
        "label",
        20,
        1000,
        seed=0,
    )
    assert sorted(sample.texts.filter(sample.labels).to_pylist()) == [
        "",
        "the same row twice",
    ]
    negative_texts = sample.texts.filter(~sample.labels).to_pylist()
    assert 900 < len("".join(negative_texts).encode()) <= 1000 and set(
        negative_texts
    ) < {text for _, text in rows}


def test_log_count_ratios_match_hand_computed_values():
    ratios = log_count_ratios(np.array([[0, 5, 1], [3, 1, 0]]))
    assert ratios == pytest.approx(
        [np.log((4 / 6) / (1 / 7)), np.log((2 / 6) / (6 / 7)), 0]
    )


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(60, 4))
    signs = np.sign(x[:, 0] + 0.5 + rng.normal(size=60))
    rows = [(np.arange(4), values) for values in x]
    solution = np.append(
        *dual_coordinate_descent(rows, signs, 4, 0.5, rng, tolerance=1e-7)
    )

    def loss(w):
        return w @ w / 2 + 0.5 * np.maximum(1 - signs * (x @ w[:4] + w[4]), 0).sum()

    assert all(
        loss(solution) < loss(solution + step) for step in rng.normal(0, 1e-3, (300, 5))
    )


@pytest.fixture
def network_and_windows():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(5, 3, 4))
    x[:, 0], x[3:, :, 1] = 1, 0
    return Network(*(weights.astype(float) for weights in Network.random(3, 2, rng))), x


def test_backpropagation_matches_finite_differences(network_and_windows):
    (network, x), labels = network_and_windows, np.array([1, 0, 0, 1])
    d_weights, d_x = network.gradients(
        x, lambda logits: (sigmoid(logits) - labels) / len(labels)
    )

    def perturbed_loss(values, index, delta):
        values[index] += delta
        logits = network.logits(x)
        values[index] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for values, gradient in [*zip(network, d_weights), (x[:, 1:], d_x[:, 1:])]:
        for index in np.ndindex(values.shape):
            numeric_gradient = (
                perturbed_loss(values, index, 1e-6)
                - perturbed_loss(values, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numeric_gradient, abs=1e-7)


def test_padding_does_not_change_window_logit(network_and_windows):
    network, x = network_and_windows
    assert network.logits(x)[1] == pytest.approx(network.logits(x[:3, :, 1:2])[0])
