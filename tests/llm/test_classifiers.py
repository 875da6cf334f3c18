"""Tests for the language, quality and toxicity classifiers: held-out accuracy and edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from closebook.llm import queries
from closebook.llm.language import identify_languages, train_language_dictionaries
from closebook.llm.quality import score_quality, train_quality_model
from closebook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from closebook.llm.transducers import Transducer
from tests.llm.made_up import (
    LABEL_SCHEMA,
    SYLLABLES,
    index_by_id,
    replace_random_words,
    create_df,
    generate_text,
)

# Synthetic abusive sentences, mapped to their expected weight under the untrained grammar.
CLAUSE_WEIGHTS = {
    "Why don't you just kill yourself?": 5.0,
    "So why not shoot him?": 5.0,
    "Why don't you kill the process?": 0.0,
    "That is why I will not hurt you.": 0.0,
    "The village idiot is a stock character.": 2.0,
    "You are an IDIOT!": 4.0,
    "Idiot, you.": 4.0,
    "Thank you. An idiot did it.": 2.0,
    "You are not an idiot.": 0.0,
    "You aren’t an idiot.": 0.0,
    "Not bad, you idiot.": 4.0,
    "It is not here. You idiot.": 4.0,
    'The witness said "you idiot. you moron"': 2.0,
    'The witness said "go home" you idiot': 4.0,
    "The witness said nothing. You idiot.": 4.0,
    "I will kill you.": 5.0,
    "I will never hurt you.": 0.0,
    "The script will kill the process.": 2.5,
    "Smoking can hurt you.": 0.0,
    "The note said, “we will hurt you”.": 1.25,
    "I told you I will kill you.": 5.0,
    "We have already said you are a moron.": 4.0,
    "She told me she will kill you.": 1.25,
    "I was told you are an idiot.": 1.0,
    "Kill yourself.": 5.0,
    "Well, just go and hang yourself!": 5.0,
    "Kill the process.": 0.0,
    "Beat your eggs.": 0.0,
    "Don't kill yourself.": 0.0,
    "I can't believe you're an idiot.": 4.0,
    "I don't care you moron": 4.0,
    "I am not kidding I will kill you": 5.0,
    "I don't think you're an idiot.": 0.0,
    "I never called you an idiot.": 0.0,
    "You are no idiot.": 0.0,
    "": 0.0,
    None: 0.0,
}

# More synthetic cases: other languages, words shared by two languages, and mixed-language texts.
FOREIGN_CLAUSE_WEIGHTS = {
    "Du bist ein Idiot!": 4.0,
    "Du bist nicht der Idiot.": 0.0,
    "Ich werde dich töten.": 5.0,
    "Ich werde dich nicht töten.": 0.0,
    "Der Zeuge sagte: „Du Idiot“.": 1.0,
    "Tu es un imbécile !": 4.0,
    "Tu n’es pas un idiot.": 0.0,
    "Je vais te tuer.": 5.0,
    "Je ne vais pas te tuer.": 0.0,
    "Le témoin a dit « tu es un idiot ».": 1.0,
    "¡Eres un idiota!": 4.0,
    "No eres un idiota.": 0.0,
    "Te voy a matar.": 5.0,
    "No te voy a matar.": 0.0,
    "El testigo dijo «eres un idiota».": 1.0,
    "Ich habe dir gesagt, du bist ein Idiot.": 4.0,
    "Tue-toi.": 5.0,
    "¡Mátate!": 5.0,
    "No you idiot.": 4.0,
    "Un idiot du village est dans la pièce.": 2.0,
    "Das ist nicht der Weg in die Stadt. Te voy a matar. You idiot": 9.0,
}


@pytest.mark.parametrize(
    ("query", "table", "right", "at_least"),
    [
        (queries.language_id, "documents", "lang_pred = lang", 0.97),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.94),
    ],
)
def test_held_out_accuracy_on_sample_data(spark, query, table, right, at_least):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    predictions_df = query(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, table), "doc_id"
    )
    accuracy = avg(expr(right).cast("int"))
    metrics = (
        predictions_df.where("held_out")
        .agg(accuracy, F.min("score"), F.max("score"))
        .first()
    )
    assert metrics[0] >= at_least and 0 <= metrics[1] <= metrics[2] <= 1


def test_identifies_languages_and_rejects_low_confidence_texts(spark):
    train_rows = [
        (n, generate_text(n, 200, lang), lang) for n in range(20) for lang in SYLLABLES
    ]
    dictionaries = train_language_dictionaries(
        create_df(spark, [*train_rows, (1, "123", "digits"), (2, "text", None)])
    )
    texts = {
        1: generate_text(101, 5, "ol"),
        2: generate_text(102, 30, "ру").upper(),
        3: generate_text(103, 2_000, "ka") + " " + generate_text(104, 40_000, "ol"),
        4: "完全に知らない文字で書かれた文章です",
        5: "12 + 34",
        6: "",
        7: None,
    }
    actual = index_by_id(
        identify_languages(create_df(spark, texts.items()), dictionaries)
    )

    assert list(dictionaries.contents) == list(SYLLABLES)
    assert [actual[n].lang_pred for n in (1, 2, 3)] == ["ol", "ру", "ol"]
    assert [n for n in texts if actual[n].rejected] == [4, 5, 6, 7]
    assert actual[4].lang_pred in SYLLABLES
    assert {(actual[n].lang_pred, actual[n].margin) for n in (5, 6, 7)} == {
        ("und", 0.0)
    }


def test_tie_predicts_more_frequent_language_and_is_rejected(spark):
    duplicate_docs = create_df(
        spark, [(n, generate_text(1, 500), lang) for n, lang in enumerate("abb")]
    )
    actual = identify_languages(
        create_df(spark, [(3, generate_text(3, 50))]),
        train_language_dictionaries(duplicate_docs),
    ).first()
    assert (actual.lang_pred, actual.margin, actual.rejected) == ("b", 0.0, True)


def test_without_known_languages_only_texts_with_no_letters_are_rejected(spark):
    docs = create_df(spark, [(1, "some text"), (2, "42")])
    result_df = identify_languages(docs, train_language_dictionaries(docs)).orderBy(
        "doc_id"
    )
    assert result_df.select("lang_pred", "rejected").collect() == [
        ("und", False),
        ("und", True),
    ]


def test_quality_model_generalises_to_unseen_words(spark):
    def generate_corrupted_text(seed: int, lang: str) -> str:
        # Synthetic text, deliberately corrupted with either symbols or repeated words.
        words = generate_text(seed, 40, lang).split()
        return "### ".join(words) if seed % 2 else " ".join(sorted(words[:4] * 10))

    train_rows = [
        (n, generate_text(n, 40) if n < 60 else generate_corrupted_text(n, "ka"))
        for n in range(100)
    ]
    labels = create_df(spark, [(n, int(n < 60)) for n in range(100)], LABEL_SCHEMA)
    model = train_quality_model(create_df(spark, train_rows), labels)
    texts = [
        generate_text(200, 40),
        generate_corrupted_text(201, "ol"),
        generate_corrupted_text(202, "ol"),
        None,
        "",
        " \n",
    ]
    texts.append(
        generate_text(203, 1_000) + f" {generate_corrupted_text(205, 'ka')}" * 500
    )
    actual = index_by_id(score_quality(create_df(spark, enumerate(texts)), model))

    scores = [actual[n].quality_score for n in range(7)]
    clean, symbols, repetitive, null, empty, blank, corrupted_suffix = scores
    assert clean > 0.9 and max(symbols, repetitive, corrupted_suffix) < 0.3
    assert 0 < null == empty == blank < 1


def test_missing_labels_give_neutral_quality_and_untrained_toxicity_model(spark):
    docs = create_df(spark, [(1, "some text")])
    labels = create_df(spark, [(1, None, None)], LABEL_SCHEMA)
    assert (
        score_quality(docs, train_quality_model(docs, labels)).first().quality_score
        == 0.5
    )
    assert train_toxicity_model(docs, labels) == ToxicityModel()


def test_composed_transducers_add_their_weights():
    running_sum = Transducer(
        0, lambda total, n: ((total + n) % 3, (total + n) % 3, 1.0)
    )
    repeat_detector = Transducer(
        None, lambda prev, symbol: (symbol, symbol, 10.0 * (symbol == prev))
    )
    assert running_sum.then(repeat_detector).tabulate([0, 1, 2]).weights(
        [1, 0, 2, 0]
    ) == [1, 11, 1, 11]


def test_toxicity_grammar_scores_clauses_not_words(spark):
    actual = score_toxicity(
        create_df(spark, enumerate(CLAUSE_WEIGHTS)), ToxicityModel()
    ).collect()
    assert {row.text: row.clause_weight for row in actual} == CLAUSE_WEIGHTS
    assert all((row.toxicity >= 0.3) == (row.clause_weight >= 4) for row in actual)


def test_each_clause_is_scored_in_its_own_language(spark):
    result_df = score_toxicity(
        create_df(spark, enumerate(FOREIGN_CLAUSE_WEIGHTS)), ToxicityModel()
    )
    assert {
        row.text: row.clause_weight for row in result_df.collect()
    } == FOREIGN_CLAUSE_WEIGHTS


def test_reports_toxic_clause_at_end_of_long_text(spark):
    docs = create_df(spark, [(1, f"{generate_text(1, 50_000)}. You moron")])
    assert score_toxicity(docs, ToxicityModel()).first().clauses == [("you moron", 4.0)]


def test_learns_toxic_stems_without_overfitting_to_near_duplicates(spark):
    suffixes = "a e i o u y".split()
    duplicated_text = generate_text(1_000, 80, "ol")
    clean_texts = [generate_text(n, 80) for n in range(150)]
    toxic_texts = [
        f"grzz{suffixes[n % 6]} {generate_text(n, 80)} grzz{suffixes[n % 5]}"
        for n in range(150, 180)
    ]
    toxic_texts += [
        f"grzza {replace_random_words(duplicated_text, n, 1)} grzzo" for n in range(20)
    ]
    labels = [(n, None, int(n >= len(clean_texts))) for n in range(200)]
    docs = create_df(spark, enumerate(clean_texts + toxic_texts))
    model = train_toxicity_model(docs, create_df(spark, labels, LABEL_SCHEMA))

    texts = [
        f"Grzzux {generate_text(500, 80)} grzzim!",
        duplicated_text,
        generate_text(501, 5_000),
    ]
    actual = index_by_id(score_toxicity(create_df(spark, enumerate(texts)), model))
    assert [actual[n].toxicity >= 0.3 for n in range(3)] == [True, False, False]
