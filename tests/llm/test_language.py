import math
import random

import pytest
from pyspark.sql import functions as F

from switchboard.llm import language
from tests.conftest import data_root


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def models(labelled):
    return language.train(labelled.where("doc_id % 2 = 0"))


def test_probabilities_of_the_next_character_add_up_to_one():
    text = language.letters("the cat sat on the mat and the dog sat on the cat")
    counts = {}
    for i in range(len(text) - 3):
        counts[text[i:i + 4]] = counts.get(text[i:i + 4], 0) + 1
    probability, weight = language.kneser_ney(counts)
    single = [c for c in probability if len(c) == 1]

    def next_is(context, char):
        if context + char in probability:
            return probability[context + char]
        if not context:
            return 0
        return weight.get(context, 1) * next_is(context[1:], char)

    unseen = 1 / (len(single) + 1) * weight[""]
    for context in ("", "a", "at", " th", "the", "qqq"):
        passed = math.prod(weight.get(context[i:], 1) for i in range(len(context)))
        assert sum(next_is(context, c) for c in single) + passed * unseen == pytest.approx(1, abs=1e-9)


def test_sorted_hash_arrays_give_the_probabilities_of_the_models():
    texts = {"a": "the cat sat on the mat and the dog sat on the cat", "b": "der hund und die katze sitzen auf der matte", "c": "aa ab"}
    counts = {name: language.gram_counts([text]) for name, text in texts.items()}
    models = language.Models.of(counts)

    def by_hand(found, gram):
        probability, weight = found
        if gram in probability:
            return math.log(probability[gram])
        return math.log(weight.get(gram[:-1], 1)) + by_hand(found, gram[1:]) if len(gram) > 1 else language.UNSEEN

    for text in (*texts.values(), "that hound", "ж", "a"):
        plain = language.letters(text)
        totals = models.totals(plain)
        for at, name in enumerate(models.languages):
            found = language.kneser_ney(counts[name])
            expected = [by_hand(found, plain[max(i - 3, 0):i + 1]) for i in range(1, len(plain))]
            assert models.logarithms(plain, at) == pytest.approx(expected, abs=1e-4)
            assert totals[at] == pytest.approx(sum(expected), abs=1e-3)


def test_every_language_is_learned(spark):
    """250 languages, each with an alphabet of its own."""
    rows = [(i, " ".join(chr(0x4E00 + 20 * i + (i + j * j) % 20) * 2 for j in range(12)), f"l{i:03}") for i in range(250)]
    models = language.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert len(models.languages) == 250 and all(models.identify(text)[0] == name for _, text, name in rows)


def test_accuracy_on_documents_not_learned_from(labelled, models):
    found = language.identified(labelled.where("doc_id % 2 = 1 and n_chars > 30"), models, keep=True)
    right, accepted = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right >= 0.99 and accepted >= 0.99


def test_other_languages_are_rejected(models):
    for text in ("Съешь ещё этих мягких французских булок, да выпей чаю. " * 4, "いろはにほへと ちりぬるを わかよたれそ つねならむ " * 4,
                 "Ξεσκεπάζω την ψυχοφθόρα βδελυγμία " * 4):
        assert not models.identify(text)[2]


def test_a_language_with_few_documents_does_not_take_foreign_text(spark, labelled):
    dutch = ["de kat zit op de mat en kijkt naar buiten", "morgen gaan wij met de trein naar het strand",
             "het regent al de hele dag in de stad", "zij leest een boek over de geschiedenis van het land",
             "de kinderen spelen in de tuin achter het huis", "ik heb vandaag brood en kaas gekocht op de markt",
             "hij werkt sinds vorig jaar bij een klein bedrijf", "wij eten vanavond soep met groenten uit de tuin",
             "de winkel is op zondag de hele dag gesloten", "kun je mij vertellen hoe laat het nu is"]
    draw = random.Random(1)
    noise = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(60))
    foreign = [noise, "Съешь ещё этих мягких французских булок, да выпей чаю. " * 4,
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. " * 4]
    for n in (1, 10):
        few = spark.createDataFrame([(10**12 + i, t, "nl") for i, t in enumerate(dutch[:n])], "doc_id bigint, text string, lang string")
        models = language.train(labelled.select("doc_id", "text", "lang").union(few))
        assert [models.identify(t)[2] for t in foreign] == [False] * 3
        assert all(models.identify(t)[::2] == ("nl", True) for t in dutch[:n])
    alone = language.train(few)
    assert alone.identify(dutch[0])[2] and not alone.identify(foreign[1])[2]


def test_odd_texts(documents, odd_texts, models):
    rows = language.identified(documents(odd_texts), models).collect()
    assert len(rows) == len(odd_texts)
    assert all((r.lang_pred, r.score, r.accepted) == ("und", 0, False) for r in rows if r.doc_id in (1, 2, 3))
    assert all(0 <= r.score <= 1 for r in rows)
    kept = language.identified(documents(odd_texts), models, keep=True)
    assert set(kept.columns) == {*documents([]).columns, "lang_pred", "accepted"}


def test_nothing_to_learn_from(documents):
    for texts in ([], [None]):
        models = language.train(documents(texts))
        assert [r.lang_pred for r in language.identified(documents(["some text"]), models).collect()] == ["und"]
    one = language.train(documents(["a single document to learn from"]))
    assert one.identify("another document")[0] == "en"
