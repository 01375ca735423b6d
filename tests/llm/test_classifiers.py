"""Language and toxicity predictions on held-out documents and on odd rows."""

from __future__ import annotations

import pytest

from parcelkit.llm.language import document_languages, identify, learn_prototypes, profiles
from parcelkit.llm.tables import sampled
from parcelkit.llm.toxicity import Lexicon, document_toxicity, learn_lexicon, score_documents, train_lexicon

#: Made up for these tests.
ODD = [(1, None, "en"), (2, "", "en"), (3, "12 34 ... !!", None), (4, "der und die " * 9000, "de"), (None, "the and of", "en"), (4, "der und die", "de")]


def odd(spark):
    return spark.createDataFrame([(*row, 0.5) for row in ODD], "doc_id long, text string, lang string, score double")


def test_languages_of_held_out_documents(spark, small_dir):
    found = document_languages(spark, small_dir).alias("f").join(spark.read.parquet(f"{small_dir}/documents.parquet").alias("d"), "doc_id")
    rows = found.select("held_out", "lang_pred", "d.lang", "f.score").collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 1000 and held
    assert sum(r.lang_pred == r.lang for r in held) > 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_rows(spark):
    prototypes = learn_prototypes(odd(spark))
    assert set(prototypes) == {"de", "en"}
    found = identify(odd(spark), prototypes).collect()
    assert sorted((r.doc_id or 0, r.language) for r in found) == [(0, "en"), (1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de")]
    assert {r.language for r in identify(odd(spark), {}).collect()} == {"und"}
    assert identify(odd(spark).limit(0), learn_prototypes(odd(spark).limit(0))).count() == 0


def test_profiles_do_not_depend_on_neighbours_or_case():
    together = profiles(["abc def", "xyz", "ABC  def!"])
    assert together[0] == pytest.approx(profiles(["abc def"])[0])
    assert together[0] == pytest.approx(together[2])


def test_toxicity_of_held_out_documents(spark, tiny_dir, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    rows = document_toxicity(spark, small_dir).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = ([r for r in rows if r.toxic == label] for label in (1, 0))
    assert sum(r.predicted for r in toxic) > 0.7 * len(toxic)
    assert sum(r.predicted for r in clean) < 0.02 * len(clean)
    assert document_toxicity(spark, tiny_dir).where("score is null or score < 0 or score > 1").count() == 0


def lexicon():
    """Learned from made-up sentences: "nastig" is toxic except in "nastig weather"."""
    pool = ["man", "such", "a", "today", "plain", "words", "house", "river", "green", "walks", "sees", "old"]
    sentences = [f"{pool[i % 12]} {pool[i // 12 % 12]} {{}} {pool[i * 7 % 12]} {pool[i * 5 // 3 % 12]}" for i in range(400)]
    harmless = [(text.format("nastig weather"), 0) for text in sentences[:60]]
    return learn_lexicon([(text.format("nastig"), 1) for text in sentences[60:200]] + harmless + [(text.format("cat"), 0) for text in sentences[200:]])


def test_disguised_terms_are_found_and_exceptions_hold():
    learned = lexicon()
    disguised = ["such a nastig man", "such a N4ST1G man", "such a nаstіg man", "such a nastigs man"]
    assert all(learned.score(text) >= 0.7 for text in disguised)
    assert all(learned.score(text) < 0.7 for text in ["nastig weather today", "a nasal tig", "", "..."])
    assert learned.score("such a nastig man " + "plain words " * 20000) < learned.score("such a nastig man")


def test_toxicity_of_odd_rows(spark):
    found = score_documents(odd(spark), lexicon()).collect()
    assert len(found) == len(ODD) and not any(r.toxic for r in found)
    assert score_documents(odd(spark).limit(0), Lexicon()).count() == 0
    labels = spark.createDataFrame([(1, 1), (None, 1), (4, None)], "doc_id long, toxic int")
    assert not any(r.toxic for r in score_documents(odd(spark), train_lexicon(odd(spark), labels)).collect())


def test_the_order_of_documents_does_not_change_the_lexicon():
    """Made-up sentences, many of which share their lowest word pair."""
    sentences = [(f"a b {'nastig' if i % 2 else 'kind'} word{i % 50} rest{i}", i % 2) for i in range(300)]
    one, other = learn_lexicon(sentences), learn_lexicon(sentences[::-1])
    assert (one.weights, one.exceptions, one.slope, one.middle) == (other.weights, other.exceptions, other.slope, other.middle)


def test_the_smallest_share_of_a_table_still_selects_rows(spark):
    rows = spark.range(20_000_000)
    assert 1 <= sampled(rows, "id", 5e-7).count() <= 40
    assert sampled(rows, "id", 1.0).count() == 20_000_000
