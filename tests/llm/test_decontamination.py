from __future__ import annotations

from plandelta.llm.decontamination import contaminated

# made-up questions and documents
QUESTION = "A baker named Ruth sells 12 loaves for 30 dollars each morning. How much money does Ruth earn with 12 loaves after 5 days of steady work?"
OTHER = "Which planet has the most moons according to the latest count by astronomers?"
CHANGED = QUESTION.replace("Ruth", "Omar").replace("12", "75").replace("30", "48").replace("5 days", "9 weeks")
MIXED = "A baker named Omar sells 75 loaves for 48 dollars each morning. How much money does Lena earn with 31 loaves after 9 weeks of steady work?"
FILLER = "Rain fell over the valley while the last train left without anyone noticing the open gate. "


def test_finds_copies_and_new_values(spark):
    rows = [(1, FILLER + QUESTION + " " + FILLER), (2, FILLER + CHANGED), (3, FILLER * 3), (4, FILLER + QUESTION[:60]), (5, None), (6, " "),
            (7, FILLER * 3000 + OTHER), (8, QUESTION), (8, QUESTION), (None, OTHER), (9, "Yes."), (10, MIXED)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, item_id string, key int")
    bench = spark.createDataFrame([(1, QUESTION), (2, OTHER), (3, None), (4, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.verbatim for r in contaminated(docs, bench).collect()}
    assert got == {(1, 1): True, (2, 1): False, (7, 2): True, (8, 1): True, (None, 2): True}
    assert contaminated(docs.where("false"), bench).count() == 0
    assert contaminated(docs, bench.where("false")).count() == 0


def test_boilerplate_shared_by_all_items_is_no_leak(spark):
    frame = "Read the passage below and choose the best answer from the list that follows it"
    items = [(i, f"{frame} {' '.join(f'topic{i}word{k}' for k in range(20))}") for i in range(60)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, frame + " " + FILLER) for i in range(50)] + [(99, items[7][1])], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated(docs, bench).collect()] == [(99, 7)]


def test_words_beside_any_white_space_are_known(spark):
    question = "Which\u00a0zymurgist brewed\u3000quinoa ale near the old harbour before the war ended and later sold it to sailors?"
    docs = spark.createDataFrame([(1, FILLER + question + " " + FILLER), (2, FILLER)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert [(r.doc_id, r.share, r.verbatim) for r in contaminated(docs, bench).collect()] == [(1, 1.0, True)]


def test_each_copy_is_judged_by_itself(spark):
    aside = "The old miller told everybody who asked him about it on market day, and quite a lot more besides. "
    parted = QUESTION.replace("How much", aside * 4 + "How much")
    rows = [(1, f"{MIXED} {QUESTION}"), (2, f"{CHANGED} {QUESTION} {MIXED}"), (3, f"{MIXED} {FILLER * 9}{CHANGED}"), (4, f"{MIXED} " * 300), (5, f"{MIXED} " * 300 + QUESTION),
            (6, f"{MIXED} {FILLER}{QUESTION[:-20]}"), (7, parted), (8, f"{MIXED} {MIXED} {parted}")]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")
    bench = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    found = contaminated(docs, bench).collect()
    assert {r.doc_id: r.verbatim for r in found if r.doc_id != 8} == {1: True, 2: True, 3: False, 5: True, 6: True, 7: True}
    assert len(found) == 7 and all(0.8 <= r.share <= 1 for r in found)


def test_numbers_in_words(spark):
    changed = CHANGED.replace("75", "twenty-five").replace("9 weeks", "seven weeks")
    spelled = QUESTION.replace("12", "twelve").replace("5 days", "five days")
    docs = spark.createDataFrame([(1, f"{FILLER}{changed} {FILLER}"), (2, spelled), (3, MIXED.replace("31", "eleven")), (4, QUESTION)], "doc_id long, text string")
    for question, exact in ((QUESTION, 4), (spelled, 2)):
        bench = spark.createDataFrame([(1, question)], "item_id long, text string")
        assert {r.doc_id: r.verbatim for r in contaminated(docs, bench).collect()} == {i: i == exact for i in (1, 2, 4)}
