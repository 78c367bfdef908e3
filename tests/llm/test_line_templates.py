"""Boilerplate lines in invented documents."""

from __future__ import annotations

import random

from changelake.llm.line_templates import documents_without_boilerplate, drop_recurring_lines


def prose(n):
    return " ".join("".join(random.choice("abcdefghij") for _ in range(random.randrange(3, 9))) for _ in range(n))


def test_templates_go_and_prose_and_copies_stay(spark):
    random.seed(2)
    texts, clean = [], []
    for k in range(60):
        own = [prose(9) for _ in range(3)]
        noise = [f"Page {k} of 60 printed for reader {prose(1)} on request", "All rights reserved by the made-up press"]
        texts.append("\n".join([own[0], noise[0], own[1], noise[1], own[2]]))
        clean.append("\n".join(own))
    copied = "\n".join(prose(12) for _ in range(4))
    texts += [copied] * 50 + [None, "", "\n\n", "word " * 5000]
    clean += texts[60:]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, leaf string")
    rows = {r["doc_id"]: r for r in drop_recurring_lines(docs, min_documents=10).collect()}
    assert [rows[i]["text"] for i in range(len(texts))] == clean
    assert all(rows[i]["__dropped"] == (2 if i < 60 else 0) and rows[i]["leaf"] == "clash" for i in rows)


def test_lines_go_whatever_their_hash(spark):
    random.seed(3)
    footers = [(f"{prose(6)} footer", f"{prose(7)} notice") for _ in range(12)]
    texts = ["\n".join([prose(9), prose(8), prose(10), *pair]) for pair in footers for _ in range(24)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["__dropped"] for r in drop_recurring_lines(docs).collect()} == {2}


def test_copies_neither_protect_a_line_nor_lose_their_own(spark):
    random.seed(4)
    footer = "All rights reserved by the made-up press"
    own = [prose(9) for _ in range(8)]
    near = ["\n".join([*own[:k % 8], prose(7), *own[k % 8 + 1:]]) for k in range(300)]
    texts = ["\n".join([*own, footer])] * 400 + ["\n".join([prose(9), prose(8), footer]) for _ in range(30)] + near
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == [t.removesuffix("\n" + footer) for t in texts]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_recurring_lines(docs).collect() == []


def test_plan_has_no_python(spark, small_tables_dir):
    plan = documents_without_boilerplate(spark, small_tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
