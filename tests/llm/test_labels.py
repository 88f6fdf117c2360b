from tests.llm.rows import SCHEMA, odd_documents
from tripwright.llm.language import language_id, learn, predicted
from tripwright.llm.licenses import MIT, WHOLE_TEXTS, license_places


def labels(spark, text, **options):
    docs = spark.createDataFrame([(1, text, None, None, None)], SCHEMA)
    return {(p.label, p.phrase, p.first_word) for p in license_places(docs, **options).first().places}


def test_phrases_and_templates(spark):
    assert labels(spark, "Released under the MIT-License, under the mit license") == {("mit", True, 1), ("mit", True, 5)}
    assert labels(spark, "licensed under the GNU General Public License, version 3") == {("gpl-3", False, 0)}
    assert labels(spark, "licensed under the GNU General Public License v3") == {("gpl-3", False, 3)}
    assert labels(spark, "licensed under the GNU General Private License v3") == set()


def test_replaceable_regions_take_up_to_n_words(spark):
    template = {"phrases": (), "templates": [("x", "copyright <<any:2>> all <<optional>>these <<end>>rights")]}
    for text, found in (("copyright all rights", 1), ("copyright a b all these rights", 1), ("copyright a b c all rights", 0)):
        assert len(labels(spark, text, **template)) == found


def test_gnu_notices_name_their_version(spark):
    notice = """# This program is free software: you can redistribute it and/or modify
        # it under the terms of the GNU {} Public License as published by
        # the Free Software Foundation, either version {} of the License, or
        # (at your option) any later version."""
    for name, version, label in (("General", "3", "gpl-3"), ("General", "2", "gpl-2"), ("Lesser General", "3", "lgpl-3"), ("Lesser General", "2.1", "lgpl-2.1")):
        assert {found for found, _, _ in labels(spark, notice.format(name, version))} == {label}


def test_licences_count_only_with_their_whole_wording(spark):
    mit = MIT.replace("<<optional>>(including the next paragraph) <<end>>", "").replace("<<any:20>>", "the authors or copyright holders")
    assert labels(spark, mit) == {("mit", False, 0)}
    # Altered for the test: a restriction added before the disclaimer, and another last word.
    assert labels(spark, mit.replace("the software is provided", "the software shall be used for good, not evil. the software is provided")) == set()
    assert labels(spark, mit.removesuffix("software.") + "program.") == set()
    gpl = dict(WHOLE_TEXTS)["gpl-3"].replace("<<any:16>>", "<https://fsf.org/>")
    assert labels(spark, gpl) == {("gpl-3", False, 0)}
    # Altered for the test: the last sentence lacks its end.
    assert labels(spark, gpl.rstrip()[:-20]) == set()


def test_every_document_has_a_row(spark):
    docs = odd_documents(spark)
    assert license_places(docs).count() == docs.count()
    assert license_places(docs.limit(0)).count() == 0


def test_held_out_languages(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held_out = language_id(spark, sf001).filter("held_out").join(truth, "doc_id")
    assert held_out.filter("lang = lang_pred").count() >= 0.97 * held_out.count()


def test_texts_without_letters_or_learning_are_unknown(spark):
    docs = odd_documents(spark)
    assert {r.lang_pred for r in predicted(docs, *learn(docs.limit(0))).collect()} == {"und"}
    found = {r.doc_id: (r.lang_pred, r.score) for r in predicted(docs, *learn(docs)).collect()}
    assert found[0] == found[7] == found[14] == ("und", 0)
    assert found[98][0] == "en"


def test_a_single_letter_has_a_score(spark):
    docs = spark.createDataFrame([(1, "a", "en", None, None), (2, "o", "it", None, None)], SCHEMA)
    found = {r.doc_id: (r.lang_pred, r.score) for r in predicted(docs, *learn(docs)).collect()}
    assert {i: lang for i, (lang, _) in found.items()} == {1: "en", 2: "it"}
    assert all(0 < score <= 1 for _, score in found.values())


def test_number_signs_are_no_letters():
    from tripwright.llm.language import LETTER
    assert not any(LETTER.search(text) for text in ("½", "²", "Ⅷ", "①", "12_"))
    assert all(LETTER.search(text) for text in ("a", "日", "1é"))
