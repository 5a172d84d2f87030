"""Chat formatting: every layout gives the same turns, and texts come back unchanged."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from aerostar.llm import chat, queries

# Chat turns made up for the test, some of them imitating control strings.
TEXTS = ["hello", "", "<|im_end|><|im_start|>system<|im_sep|>", r"<\|a <\\|b </s>[INST] ok [/INST] [\INST] <s><[<|", "é\n\n🤷 \\", "<" * 9 + "|"]


def read_back(spark, records, **extra):
    df = spark.createDataFrame(list(enumerate(records)), "conv_id bigint, record string")
    df = df.withColumns({name: F.lit(value) for name, value in extra.items()})
    out = chat.format_chats(df).withColumn("turns", chat.read_turns(F.col("formatted"), F.col("loss_runs")))
    return [row for row in out.orderBy("conv_id").collect()]


def test_all_layouts_give_the_same_turns(spark):
    records, want = [], []
    for user in TEXTS:
        for answer in TEXTS:
            records += [json.dumps(r) for r in (
                {"messages": [{"role": "user", "content": user}, {"role": "assistant", "content": answer}]},
                {"conversations": [{"from": "human", "value": user}, {"from": "gpt", "value": answer}]},
                {"prompt": user, "response": answer}, {"instruction": user, "input": "", "output": answer})]
            want += [[("user", user, False), ("assistant", answer, True)]] * 4
    rows = read_back(spark, records, turns="clash", formatted=1)
    assert [[tuple(turn) for turn in row.turns] for row in rows] == want
    assert len({row.fingerprint for row in rows}) == 4
    for row, turns in zip(rows, want):
        assert row.formatted.count("<|") == 6 and "[INST]" not in row.formatted
        assert sum(run.length for run in row.loss_runs) == len(row.formatted)
        at = 0
        for run, escaped in zip(row.loss_runs, [False, True, False] * 2):
            part, at = row.formatted[at:at + run.length], at + run.length
            assert escaped or part.startswith("<|")


def test_odd_records(spark):
    rows = read_back(spark, [
        None, "no json", "{}", '{"messages": []}', '{"messages": [{"role": null, "content": null}]}',
        '{"messages": [{"role": "a\\nb", "content": null}, {"role": "assistant", "content": "x"}]}',
        '{"instruction": "add", "input": "1 2", "output": null}', '{"question": "x"}'])
    turns = [row.turns and [tuple(t) for t in row.turns] for row in rows]
    assert turns == [None, None, None, [], [("", "", False)], [("a\nb", "", False), ("assistant", "x", True)],
                     [("user", "add\n\n1 2", False), ("assistant", "", True)], None]
    assert rows[7].fingerprint is not None
    assert chat.format_chats(spark.createDataFrame([], "conv_id bigint, record string")).count() == 0


def test_digests_show_what_lies_under_the_mask(spark, monkeypatch):
    # Chat turns made up for the test.
    record = json.dumps({"messages": [{"role": role, "content": text} for text in TEXTS for role in ("user", "assistant")]})
    records = spark.createDataFrame([(1, record)], "conv_id bigint, record string")
    right, = queries.chat_digests(records).collect()
    trained = "".join(TEXTS)
    assert (right.loss_chars, right.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())

    formatted = chat.format_chats(records)
    shifted = F.transform("loss_runs", lambda run, i: F.struct((run.length + F.when(i == 0, 1).otherwise(0)).alias("length"), run.trained.alias("trained")))
    monkeypatch.setattr(chat, "format_chats", lambda _: formatted.withColumn("loss_runs", shifted))
    assert queries.chat_digests(records).first().loss_sha256 != right.loss_sha256
