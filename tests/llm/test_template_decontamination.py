"""Benchmark questions in documents. Questions and documents are made up for the tests."""

from __future__ import annotations

from quotelab.llm.template_decontamination import contaminated_documents

QUESTION = "Anna buys 12 apples and gives 5 of them to Peter, how many apples does Anna have left?"
VARIANT = "Clara buys 31 apples and gives 8 of them to Boris, how many apples does Clara have left?"
OTHER = "Maria buys 77 apples and gives 9 of them to Oscar, how many apples does Maria have left?"
FILLER = "The weather stayed calm for the rest of the week and nobody spoke about it. "


def leaks(spark, texts, questions):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    asked = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    rows = contaminated_documents(docs, asked).collect()
    assert len({(r.doc_id, r.item_id) for r in rows}) == len(rows)
    return {(r.doc_id, r.item_id): r.reparameterised for r in rows}


def test_each_place_of_a_question_is_judged_by_itself(spark):
    texts = [
        QUESTION,
        f"{QUESTION} {VARIANT}",
        f"{VARIANT} {FILLER * 3}{OTHER}",
        f"{VARIANT} {OTHER} {FILLER}{QUESTION}",
        f"{FILLER}{VARIANT} {FILLER}He gives 6 of them to Paul.",
        FILLER,
    ]
    assert leaks(spark, texts, [QUESTION]) == {(0, 0): False, (1, 0): False, (2, 0): True, (3, 0): False, (4, 0): True}


def test_questions_of_placeholders_are_found_as_exact_copies(spark):
    questions = ["What is 12 + 7", "Who Was The First King Of Spain", "3, 5, 8, 13, 21, 34", "Yes", "", "?!"]
    texts = [
        "What is 12 + 7",
        f"{FILLER}Q: what is 12 + 7? A: 19",
        "What is 12 + 8",
        f"{FILLER}Who was the first king of Spain? {FILLER}",
        "Go on with 3, 5, 8, 13, 21, 34 please",
        "3, 5, 8, 13, 21, 35 and 5, 8, 13, 21, 34",
        "Yes of course",
        "yes",
    ]
    found = leaks(spark, texts, questions)
    assert found == dict.fromkeys([(0, 0), (1, 0), (3, 1), (4, 2), (7, 3)], False)


def test_copies_in_any_letter_case(spark):
    forms = [QUESTION.lower(), QUESTION.upper(), QUESTION.title(), VARIANT]
    texts = [f"{FILLER}{form} {FILLER}" for form in forms] + [FILLER.upper()]
    assert leaks(spark, texts, [QUESTION]) == {(0, 0): False, (1, 0): False, (2, 0): False, (3, 0): True}


def test_odd_tables(spark):
    """Null, empty, very long and repeated texts, columns named like results, and no rows."""
    rows = [(None, QUESTION), (None, QUESTION), (1, None), (2, ""), (3, FILLER * 2_000 + QUESTION), (4, QUESTION), (4, FILLER)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 item_id", "2 text_hash", "3 coverage")
    asked = spark.createDataFrame([(1, QUESTION), (0, QUESTION), (None, None)], "item_id long, text string").selectExpr("*", "1 doc_id")
    found = contaminated_documents(docs, asked).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in found) == [(0, 0), (3, 0), (4, 0)]
    assert contaminated_documents(docs.limit(0), asked).collect() == []
    assert contaminated_documents(docs, asked.limit(0)).collect() == []
