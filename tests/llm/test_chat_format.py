"""Chat records of many layouts, and the way from turns to training text and back. All turns are made up for these tests."""

import json
import random

from pyspark.sql import functions as F

from spokehouse.llm import chat_format as chat

RECORDS = [
    ({"messages": [{"role": "system", "content": "s"}, {"role": "user", "content": "q"}]}, "messages", [("system", "s"), ("user", "q")]),
    ({"messages": [{"role": None, "content": "q"}, {"role": "user"}], "source": "x"}, "messages", [("", "q"), ("user", "")]),
    ({"messages": []}, "messages", []),
    ({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}, {"from": "tool", "value": "t"}]}, "conversations", [("user", "q"), ("assistant", "a"), ("tool", "t")]),
    ({"instruction": "do", "input": "this", "output": "done"}, "instruction", [("user", "do\n\nthis"), ("assistant", "done")]),
    ({"instruction": "do", "input": "", "output": "done", "meta": {"prompt": "x"}}, "instruction", [("user", "do"), ("assistant", "done")]),
    ({"system": "be", "instruction": "do", "output": ""}, "instruction", [("system", "be"), ("user", "do"), ("assistant", "")]),
    ({"prompt": "q", "completion": "a"}, "prompt", [("user", "q"), ("assistant", "a")]),
    ({"question": "q", "answer": "a"}, "question", [("user", "q"), ("assistant", "a")]),
    ({"prompt": "q", "answer": "a"}, None, None),
    ({"source": "x"}, None, None),
]


def _records(spark, records):
    lines = spark.createDataFrame([(i, json.dumps(r), "t") for i, r in enumerate(records)], "id long, line string, turns string").repartition(3)
    merged = F.schema_of_json(F.lit(json.dumps([r for r in records if r.get("messages") != []] or records)))
    element = spark.range(1).select(F.from_json(F.lit("[]"), merged).alias("r")).schema["r"].dataType.elementType
    return lines.select("id", "turns", F.from_json("line", element).alias("record"))


def test_layouts_of_one_table(spark):
    got = chat.canonical_turns(_records(spark, [r for r, _, _ in RECORDS])).orderBy("id").collect()
    assert [(r.layout, r.turns and [tuple(t) for t in r.turns]) if r.turns != [] else (r.layout, []) for r in got] == [(name, turns) for _, name, turns in RECORDS]


def test_layouts_whose_fields_a_table_lacks(spark):
    got = chat.canonical_turns(_records(spark, [{"prompt": "q", "completion": "a"}, {"prompt": "q"}])).orderBy("id").collect()
    assert [r.layout for r in got] == ["prompt", None]


def test_field_paths(spark):
    schema = spark.createDataFrame([], "a string, m array<struct<r:string,d:struct<x:int>>>, l array<int>").schema
    assert list(chat.field_paths(schema)) == ["a", "m", "m[].r", "m[].d", "m[].d.x", "l"]


def test_written_turns_come_back(spark):
    rng = random.Random(5)
    pieces = ["[INST]", "[/INST]", "</s>", "[", "<", "\\", "]", "/INST]", "/s>", "$0", "é", "語😀", "\n", "a ", ""]
    rows = [(i, [("".join(rng.choices(pieces, k=2)) if rng.random() < 0.3 else rng.choice(["user", "assistant"]), "".join(rng.choices(pieces, k=rng.randrange(9)))) for _ in range(rng.randrange(6))]) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, turns array<struct<role:string,text:string>>").repartition(3)
    written = table.select("*", chat.format_turns(F.col("turns")).alias("segments")).withColumn("whole", chat.whole_text(F.col("segments")))
    for r in written.select("*", chat.read_turns(F.col("whole")).alias("back"), chat.learned_text(F.col("segments")).alias("learned")).collect():
        assert r.back == r.turns
        assert r.learned == "".join(t.text for t in r.turns if t.role == "assistant")
        assert r.whole.count("</s>") == r.whole.count("[/INST]") == len(r.turns)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, 0, "user", "a"), (1, None, "user", "z"), (1, 1, None, None), (1, 0, "user", "a"), (2, 0, "assistant", "")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, messages string")
    got = {r.conv_id: [tuple(m) for m in r.messages] for r in chat.gather_turns(table, "conv_id", "turn", "role", "text").collect()}
    assert got == {1: [("user", "a"), ("user", "a"), (None, None), ("user", "c"), ("user", "z")], 2: [("assistant", "")]}
    assert chat.gather_turns(table.limit(0), "conv_id", "turn", "role", "text").count() == 0
