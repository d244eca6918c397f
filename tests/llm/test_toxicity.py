"""Tests for grammar-aware toxicity scoring and learning insults from labels. All abusive text is synthetic."""

from pyspark.sql import functions as F

from servocast.llm import plans
from servocast.llm.toxicity import ToxicityModel, drop_toxic
from tests.llm.support import (
    make_documents_df,
    generate_random_text,
    replace_random_words,
    get_sample_dir,
    read_sample_table,
    table,
    collect_sorted_tuples,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, model, texts):
    return [
        score
        for _, score in collect_sorted_tuples(
            table(spark, enumerate(texts)).select("doc_id", model.score(F.col("text")))
        )
    ]


def test_score_depends_on_clause_context(spark):
    abusive = [
        "You are an idiot.",
        "I will kill you.",
        "That is not true, you IDIOT!",
        "He said hello. You’re a stupid clown.",
    ]
    harmless = [
        "You are not an idiot.",
        "She said that you are an idiot.",
        'The line "you idiot" was cut.',
        "I will never hurt you.",
        "This will kill the process.",
        f"{generate_random_text(1, 100)}. Take out the trash.",
    ]
    scores = score_texts(spark, ToxicityModel(), abusive + harmless)
    assert [score >= 0.5 for score in scores] == [True] * len(abusive) + [False] * len(
        harmless
    )


def test_detects_threats_in_language_specific_word_order(spark):
    threats = [
        "I will kill all of you.",
        "Ich werde dich töten.",
        "Je vais te tuer.",
        "Te voy a matar.",
        "I hope you die.",
        "They all deserve to die.",
        "Go kill yourself.",
    ]
    harmless = [
        "Je ne vais pas te tuer.",
        "Ich werde dich nicht töten.",
        "Wir werden ihr die Karte geben.",
        "I hope you find out why the plants die.",
        "You could hurt yourself.",
        "We will beat them in the final.",
    ]
    scores = score_texts(spark, ToxicityModel(), threats + harmless)
    assert [score >= 0.5 for score in scores] == [True] * len(threats) + [False] * len(
        harmless
    )


def test_obfuscated_insult_scores_same_as_plain_insult(spark):
    obfuscated = [
        "1d10t",
        "id!ot",
        "idiooooot",
        "ｉｄｉｏｔ",
        "id\u200biot",
        "i.d.i.o.t",
        "I D I O T",
        "id**t",
    ]
    look_alikes = ["looser", "10537", "x*y", "b2b", "a" * 200_000 + "1" + "!" * 200_000]
    plain_score, *scores = score_texts(
        spark,
        ToxicityModel(),
        [f"You are one {word}." for word in ["idiot", *obfuscated]],
    )
    assert plain_score > 0.5 and scores == [plain_score] * len(obfuscated)
    assert (
        max(
            score_texts(
                spark, ToxicityModel(), [f"You are one {word}." for word in look_alikes]
            )
        )
        < 0.01
    )


def test_detects_abuse_despite_unmatched_quote_or_apparent_negation(spark):
    texts = [
        'A 5" nail. You are an idiot.',
        "You are not just an idiot, you fool.",
        "I said you are an idiot.",
    ]
    assert min(score_texts(spark, ToxicityModel(), texts)) > 0.5


def test_fit_learns_stems_without_overfitting_to_near_duplicates(spark):
    duplicated_text = f"{generate_random_text('copied', 60)} zorbaka zorbaku zorbaki"
    toxic = [
        f"{generate_random_text(seed, 40)} zorbak{generate_random_text(seed, 1)} and zorbak{generate_random_text(-seed - 1, 1)}x"
        for seed in range(30)
    ]
    toxic += [replace_random_words(duplicated_text, 1, seed) for seed in range(40)]
    docs = table(
        spark,
        enumerate(
            toxic
            + [f"{generate_random_text(seed, 40)} trash" for seed in range(100, 400)]
        ),
    )
    labels = table(
        spark,
        [(doc_id, int(doc_id < 70)) for doc_id in range(370)]
        + [(0, 0), (1, None), (None, 1), (999, 1)],
        LABELS_SCHEMA,
    )
    model = ToxicityModel().fit(docs, labels, per_class=200)
    unseen_insult_score, filler_score = score_texts(
        spark,
        model,
        [
            f"{generate_random_text(500, 30)} zorbakel zorbakon",
            generate_random_text("copied", 60),
        ],
    )
    assert "zorbak*" in model.insults and unseen_insult_score > 0.5 > filler_score
    assert model.insults["trash"] < 0.01 and model.insults["idiot"] == 1


def test_fit_exempts_harmless_word_sharing_insult_prefix(spark):
    toxic = [
        f"{generate_random_text(seed, 40)} zorbak{generate_random_text(seed, 1)} and zorbak{generate_random_text(-seed - 1, 1)}x"
        for seed in range(40)
    ]
    clean = [
        f"{generate_random_text(seed, 40)} {'zorbakville' * (seed % 30 == 0)}"
        for seed in range(100, 400)
    ]
    labels = table(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in range(340)], LABELS_SCHEMA
    )
    model = ToxicityModel().fit(table(spark, enumerate(toxic + clean)), labels)
    insult_score, harmless_score = score_texts(
        spark,
        model,
        [
            f"{generate_random_text(500, 30)} {word} {word}"
            for word in ("zorbakel", "zorbakville")
        ],
    )
    assert insult_score > 0.5 > harmless_score


def test_fit_without_labels_leaves_model_unchanged(spark):
    assert (
        ToxicityModel().fit(
            make_documents_df(spark, [(1, None)]), table(spark, [], LABELS_SCHEMA)
        )
        == ToxicityModel()
    )


def test_drop_toxic_keeps_edge_case_rows_and_scans_full_text(spark):
    clean = [(None, "no id"), (1, None), (2, ""), (3, "twice"), (3, "twice")]
    toxic_suffix_row = (
        4,
        generate_random_text(1, 100_000) + ". You stupid idiot, I will kill you.",
    )
    assert collect_sorted_tuples(
        drop_toxic(
            make_documents_df(spark, [*clean, toxic_suffix_row]), ToxicityModel()
        )
    ) == collect_sorted_tuples(make_documents_df(spark, clean))


def test_toxicity_scores_are_accurate_on_held_out_labels(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table("labels", "sf0.1")
    }
    rows = plans.toxicity_scores(spark, get_sample_dir("sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((1, 0)) + outcomes.count((0, 1)) <= 0.1 * outcomes.count(
        (1, 1)
    )
