import random
import re

from pyspark.sql import functions as F

from tabforge.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, parts string, key string"

# Chats made up for the tests; some texts imitate the template's marks.
ODD = [None, "", "plain", r"\### Assistant: </turn> ok", "</turn><assistant>", r"\b\l\g\\b", "<|image|>", "a\nb\n", "🙂 é", "\\", "<", r"\\<"]


def made_chats(spark):
    draw = random.Random(1)
    rows = [(c, t, draw.choice(["user", "assistant", "<assistant>", "", None]), draw.choice(ODD), "x", "x")
            for c in range(60) for t in range(draw.randint(1, 6))]
    rows += [rows[0], rows[0], (None, 1, "user", "a", "x", "x"), (99, None, "assistant", "late\\", "x", "x"), (99, 0, "user", None, "x", "x")]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_chats_read_back_as_they_were(spark):
    rows, turns = made_chats(spark)
    formatted = chat.format_chats(turns.withColumn("parts", chat.text_part(F.col("text"))))
    read = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.read_loss_text(F.col("formatted"), F.col("loss")).alias("learnt"))
    expected = {}
    escaped = lambda t: (t or "").replace("\\", "\\b").replace("<", "\\l").replace(">", "\\g")
    for c, t, role, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1], r[2] or "", escaped(r[3]))):
        expected.setdefault(c, []).append((role or "", text or ""))
    found = read.collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == expected
    assert all(r.learnt == "".join(t.text for t in r.turns if t.role == "assistant") for r in found)
    assert len(found) == len(expected)


def test_parts_leave_placeholders_in_order(spark):
    parts = """array(named_struct('type','text','text','see <this>','ref',null,'tokens',null),
        named_struct('type','image','text',null,'ref','a.png','tokens',576),
        named_struct('type','audio','text',null,'ref','b.wav','tokens',null),
        named_struct('type','text','text',' and <|image|>','ref',null,'tokens',null),
        named_struct('type','document','text',null,'ref','c.pdf','tokens',1000))"""
    turns = spark.range(1).selectExpr("id conv_id", "0 turn", "'user' role", f"{parts} parts")
    turns = turns.union(spark.range(1).selectExpr("id", "1", "'assistant'", f"cast(null as array<{chat.PART}>)"))
    row = chat.format_chats(turns).first()
    assert re.findall(r"<\|(\w+)\|>", row.formatted) == ["image", "audio", "document"]
    assert [(a.type, a.ref, a.tokens) for a in row.attachments] == [
        ("image", "a.png", 576), ("audio", "b.wav", None), ("document", "c.pdf", 1000)]
    assert row.attached_tokens == 1576
    assert [tuple(s) for s in row.loss] == [(1, 11, 11)]


def test_no_chats_and_no_python(spark, capsys):
    _, turns = made_chats(spark)
    assert chat.chat_digests(turns.limit(0)).count() == 0
    chat.chat_digests(turns).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
