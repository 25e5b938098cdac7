from __future__ import annotations

from plandelta.llm.secrets import example_findings, features, find_secrets, redact, train_scanner
from pyspark.sql import functions as F

# made-up credentials and look-alikes
HEX = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"
KEY = "ghp_9fK2mQx7LbT4vRz1WnY8sHc3JdP6aGe5UoXi"


def test_scan_and_redact(spark):
    rows = [(1, f'see token = "{HEX}"### and more', [HEX]), (2, f"merged commit {HEX} into main", []), (3, f"export API_TOKEN={KEY}", [KEY]),
            (4, "password = YOUR_API_KEY_1234", []), (5, None, []), (6, "", []), (7, "nothing but ordinaryWords here 4785380592391139", []),
            (8, "word " * 50_000 + f"secret: {HEX} {HEX}", [HEX, HEX]), (None, f"token = {KEY}", [KEY])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t, _ in rows], "doc_id long, text string, secrets string, word int")
    found = find_secrets(docs).persist()
    assert [[s.value for s in r.secrets] for r in found.collect()] == [want for *_, want in rows]
    clean = [r.text for r in redact(found).collect()]
    assert clean[0] == 'see token = "[secret]"### and more' and clean[1] == rows[1][1] and clean[4] is None
    assert find_secrets(docs.where("false")).count() == 0


def test_every_value_of_a_word_is_judged(spark):
    rows = [(f'clientSecret="{KEY}"', [KEY]), (f"accessToken={KEY}", [KEY]), (f"accessToken={HEX}", [HEX]), (f"https://api.example.com/v1/items?token={HEX}", [HEX]),
            (f'{{"id":"a1b2c3d4","token":"{HEX}"}}', [HEX]), (f'{{"token":"{HEX}","commit":"{HEX[::-1]}"}}', [HEX]), (f'{{"commit":"{HEX}","page":"a1b2c3d4"}}', []),
            (f'{{"id":"a1b2c3d4","tokens":["{HEX}","{KEY}","{HEX[::-1]}"]}}', [HEX, KEY, HEX[::-1]]), (f'{{"password":{{"id":"a1b2c3d4","value":"{HEX}"}}}}', ["a1b2c3d4", HEX]),
            ("[" + '{"id":"a1b2c3d4"},' * 20_000 + f'{{"token":"{HEX}"}}]', [HEX])]
    found = find_secrets(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")).persist()
    assert [[s.value for s in r.secrets] for r in found.orderBy("doc_id").collect()] == [want for _, want in rows]
    assert not any(HEX in r.text or KEY in r.text for r in redact(found).where("doc_id != 6").collect())


def test_held_out_findings(spark):
    findings = example_findings(spark, 6000).withColumn("held", F.crc32(F.col("value").cast("binary")) % 5 == 0)
    scanner = train_scanner(findings.where("not held"))
    scored = findings.where("held").withColumn("said", (scanner(features(F.col("value"), F.col("before"), F.col("after"))) >= 0.5).cast("int"))
    right, n = scored.agg(F.sum((F.col("said") == F.col("is_secret")).cast("int")), F.count("*")).first()
    assert n > 500 and right >= 0.95 * n
