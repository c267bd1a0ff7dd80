"""Personal data is found in ordinary spellings and replaced without clashes. All people and numbers are made up."""

import pytest
from pyspark.sql import functions as F

from beatline.llm import pii


@pytest.mark.parametrize("text, hidden", [
    ("Kevin Brown went home.", ["Kevin", "Brown"]),
    ("John Smith spoke. Later John left, and Smith too.", ["John", "Smith"]),
    ("Call 06 12 34 56 78.", ["12 34"]),
    ("Call 030 12345678.", ["12345678"]),
    ("Llama al 612 345 678.", ["345"]),
    ("My name is Zoltan Kovacs; Zoltan for short.", ["Zoltan", "Kovacs"]),
    ("Dr. Jean-Pierre Dupont", ["Jean", "Pierre", "Dupont"]),
    ("John@mail.example.com of John Smith", ["John", "mail", "Smith"]),
])
def test_found_and_replaced(text, hidden):
    new, n = pii.pseudonymise(text, "key")
    assert n and not any(part in new for part in hidden)


@pytest.mark.parametrize("text", ["On 01.02.2024 10:15 it rained.", "It cost 600 000 000 in New York.", "Version 10.2.1", ""])
def test_other_text_stays(text):
    assert pii.pseudonymise(text, "key") == (text, 0)


def test_a_given_name_keeps_its_gender_and_is_the_same_everywhere():
    new, _ = pii.pseudonymise("Mary Jones met John Jones. Mary laughed.", "key")
    words = new.replace(".", "").split()
    assert words[0] == words[5] and words[0].endswith("ia") and words[3].endswith("o") and words[1] == words[4]


def test_surrogates_stay_distinct_even_if_all_of_their_length_are_taken(spark):
    numbers = [("phone", f"{i:02}") for i in range(100)]
    names = [("given", "john"), ("surname", pii.surrogate("given", "john", 0, "key")), ("surname", "smith")]
    again = {(r.kind, r.entity): r.attempt for r in pii.further_attempts(
        spark.createDataFrame(numbers + names, "kind string, entity string"), "key").collect()}
    made = [pii.surrogate(*entity, again.get(entity, 0), "key") for entity in numbers + names]
    assert len(set(made)) == len(made) and not set(made) & {entity for _, entity in numbers + names}
    assert again["given", "john"] > 0


def test_columns_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "Kevin Brown", 7), (2, None, 8)], "_attempts long, text string, text_hash long")
    rows = pii.replace_personal_data(docs.withColumn("row", F.lit("x")), "key").orderBy("_attempts").collect()
    assert [(r["_attempts"], r["text_hash"], r["row"], r["n_replaced"]) for r in rows] == [(1, 7, "x", 2), (2, 8, "x", 0)]
    assert pii.replace_personal_data(docs.where("false"), "key").count() == 0
