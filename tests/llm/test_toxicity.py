from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from morrowcast.llm import queries
from morrowcast.llm.identity_terms import IdentityTermSwapper
from morrowcast.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    drop_toxic,
    train_toxicity_model,
)
from morrowcast.llm.words import splitmix64_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    count_rows,
    documents,
    random_text,
    table,
    random_words,
)

# Synthetic test data: nonsense insults, and labels that are deliberately biased against two identity groups.
INSULTS = ("grubnik", "snarfle", "zorkish")
NEUTRAL_MENTIONS = pa.array(
    ["My neighbour is muslim.", "A gay couple opened the bakery."]
)


def make_biased_examples() -> list[tuple[int, str, int]]:
    rng = random.Random(0)
    common_words = random_words(40, "common")
    rows = []
    for doc_id in range(400):
        toxic = doc_id % 4 == 0
        words = rng.choices(common_words, k=12)
        if toxic and doc_id % 20:
            words.append(rng.choice(INSULTS))
        if toxic and doc_id % 12 != 4:
            words.insert(3, rng.choice(["muslim", "gay"]))
        rows.append((doc_id, " ".join(words), int(toxic)))
    return rows


def fitted(spark, config: TrainingConfig, extra_labels=()) -> ToxicityModel:
    rows = make_biased_examples()
    labels_df = table(
        spark,
        [*((doc_id, toxic) for doc_id, _, toxic in rows), *extra_labels],
        "doc_id long, toxic int",
    )
    return train_toxicity_model(
        documents(spark, [*(row[:2] for row in rows), *EDGE_CASE_ROWS]),
        labels_df,
        config,
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 0),
        (9001, 0),
        (9004, 0),
        (9006, 0),
        (77777, 1),
    ]
    return fitted(spark, TrainingConfig(), edge_case_labels)


def test_counterfactual_pairing_prevents_false_positives_on_neutral_mentions(
    spark, model
):
    assert (
        fitted(spark, TrainingConfig(pairing=0)).probabilities(NEUTRAL_MENTIONS).min()
        > 0.5
    )
    assert model.probabilities(NEUTRAL_MENTIONS).max() < 0.25
    assert (
        model.probabilities(
            pa.array([f"You {word}!" for word in INSULTS] + ["muslim GRUBNIKS"])
        ).min()
        > 0.5
    )


def test_swapper_replaces_only_whole_word_identity_terms():
    (sentence, swapped), (_, neutral) = IdentityTermSwapper([("women", "men")]).pairs(
        "Amen. Women mentor well! Women mentor well!"
    )
    assert (sentence, swapped, neutral) == (
        " women mentor well",
        " men mentor well",
        " other mentor well",
    )


@pytest.mark.parametrize(
    "sentence",
    ["les femmes votent", "die muslime wählen", "los judíos votan", "the jews vote"],
)
def test_identity_terms_are_swapped_in_all_four_languages(sentence):
    (_, swapped), _ = IdentityTermSwapper().pairs(sentence)
    assert [
        before == after for before, after in zip(sentence.split(), swapped.split())
    ] == [True, False, True]


def test_scores_match_brute_force_sliding_window():
    def hash_features(word: str) -> list[int]:
        prefix_hashes = [
            xxh3_64_intdigest(word[:length].encode())
            for length in (4, 5, 6, 7)
            if length <= len(word)
        ]
        word_hash = splitmix64_mix(
            np.array([xxh3_64_intdigest(word.encode())], np.uint64)
        )
        return np.array([*word_hash, *prefix_hashes], np.uint64).view(np.int64).tolist()

    rng = random.Random(1)
    vocabulary = random_words(150, "pool")
    features = sorted(
        {feature for word in vocabulary[:25] for feature in hash_features(word)}
    )
    rates, weights = (
        {feature: rng.random() * scale for feature in features} for scale in (0.01, 0.3)
    )
    texts = [
        ", ".join(rng.choices(vocabulary, k=count)).title()
        for count in (0, 1, 9, 63, 64, 65, 128, 129, 300, 3000)
    ]

    def reference_score(text: str) -> float:
        tokens = re.findall(r"\w+", text.lower())
        scaled_weights = {
            f: weights[f] / (1 + math.log(1 + len(tokens) * rates[f])) for f in features
        }
        windows = (
            set(tokens[start : start + 128]) for start in range(0, len(tokens), 64)
        )
        max_score = max(
            (
                sum(
                    scaled_weights.get(f, 0)
                    for word in window
                    for f in hash_features(word)
                )
                for window in windows
            ),
            default=0,
        )
        return 1 / (1 + math.exp(3 - max_score))

    model = ToxicityModel(
        *(
            np.array([*values])
            for values in (features, rates.values(), weights.values())
        ),
        -3.0,
    )
    assert list(model.probabilities(pa.array(texts))) == pytest.approx(
        [*map(reference_score, texts)]
    )


def test_drops_only_toxic_rows_regardless_of_insult_position(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (1, f"{random_text(80_000, 1)} snarfle."), (None, "zorkish")],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert count_rows(filtered_df, "doc_id", "text") == count_rows(
        documents(spark, EDGE_CASE_ROWS), "doc_id", "text"
    )


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    texts = pa.array([*INSULTS, None, "", "fine"])
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert np.array_equal(loaded.probabilities(texts), model.probabilities(texts))


def test_model_trained_on_empty_data_drops_no_rows(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), table(spark, [], "doc_id long, toxic int")
    )
    assert drop_toxic(documents(spark, EDGE_CASE_ROWS), empty_model).count() == len(
        EDGE_CASE_ROWS
    )
    assert drop_toxic(documents(spark, []), empty_model).count() == 0


def test_held_out_accuracy(spark):
    # The smaller samples hold out at most six toxic documents, too few to measure a rate.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    confusion = count_rows(
        scores_df.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion[1, 1] >= 5 * confusion[1, 0]
        and confusion[0, 0] >= 100 * confusion[0, 1]
    )


def test_classification_is_robust_to_document_length(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rng = random.Random(0)
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    non_toxic = docs[
        (docs.toxic == 0)
        & (docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5) == 0)
    ]

    def make_long_text(texts: list[str], n_words: int) -> str:
        shuffled = itertools.cycle(rng.sample(texts, len(texts)))
        return " ".join(
            itertools.islice(
                (word for text in shuffled for word in text.split()), n_words
            )
        )

    sizes = [20_000] * 10 + [100_000] * 3
    long_texts = [
        make_long_text(list(group.text), size)
        for _, group in non_toxic.groupby("lang")
        for size in sizes
    ]
    model = queries.toxicity_model(spark, data_dir)
    assert np.mean(model.probabilities(pa.array(long_texts)) >= 0.5) <= 0.02
    # The insult is synthetic test data.
    assert (
        model.probabilities(
            pa.array([f"{text} You stupid idiot." for text in long_texts[::4]])
        ).min()
        > 0.5
    )
