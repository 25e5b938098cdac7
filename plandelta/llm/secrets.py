"""Find credentials in text and tell them from hashes, ids and placeholders.

Long words that mix letters with digits or capitals are candidates. A random forest, trained on
labelled findings, removes the false ones by their shape and neighbourhood. The forest is turned into a
column expression, so a scan is one pass over the table without a shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

VALUE = r"((?=[A-Za-z_+/.~-]*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9_+/.~-]{8,}={0,2})"
#: Where a named part of a word starts, as in JSON, a web address or a list of settings.
NAMED_PART = r"(?=[,;&?|#]\W{0,8}[\w.-]{1,64}\W{0,3}[=:])"
NEAR = 64  # characters
#: Words beside a value that speak for a credential, or for something harmless.
SECRET_WORDS = "token|secret|passw|pwd|api|key|auth|bearer|credential|private|login|access"
HARMLESS_WORDS = "sha1|sha256|md5|commit|checksum|digest|hash|revision|uuid|build|version|order|invoice|example|sample|dummy|placeholder|image|file|url"
#: Frequent pairs of letters in European languages, and word parts common in names and paths.
PAIRS = "th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|ed|is|it|al|ar|st|to|nt|ng|se|ou|io|le|ve|co|me|de|ro|ra|li|ch|ei|ie|qu|ue|un"
WORD_PARTS = """your|example|placeholder|change|secret|password|token|user|account|name|file|image|data|test|value|config|service|client|server|index|
report|version|release|update|create|delete|number|order|item|list|page|time|date|form|text|table|string|object|class|module|type|event|message|admin""".replace("\n", "")
FEATURES = ["length", "digits", "capitals", "transitions", "letter_pairs", "dictionary", "path", "secret_near", "harmless_near", "assigned"]


def features(value: Column, before: Column, after: Column) -> Column:
    """Numbers about a candidate and the words around it."""
    size, low = F.length(value).cast("double"), F.lower(value)
    turns = r"(?<=[a-z])(?=[0-9A-Z])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z])(?=[0-9])"

    def share(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    def near(words: str) -> Column:
        return F.lower(F.concat_ws(" ", before, after)).rlike(words).cast("double")

    numbers = [size, share(value, "[0-9]"), share(value, "[A-Z]"), share(value, turns), share(low, f"(?={PAIRS})"),
               1 - F.length(F.regexp_replace(low, WORD_PARTS, "")) / size, share(value, r"[/.~]|-(?=[a-z])"),
               near(SECRET_WORDS), near(HARMLESS_WORDS), before.rlike(r"[=:]\W*$").cast("double")]
    return F.struct(*[n.alias(name) for n, name in zip(numbers, FEATURES)])


def train_scanner(findings: DataFrame, trees: int = 30, depth: int = 6, seed: int = 11):
    """Column function from features to the share of trees that see a secret.

    ``findings`` has ``value``, the text ``before`` and ``after`` it, and ``is_secret`` (0 or 1).
    """
    rows = findings.where("value is not null and is_secret in (0, 1)").select(
        features(F.col("value"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))).alias("f"), F.col("is_secret").cast("double").alias("label"))
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.select("f.*", "label"))
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=seed).fit(table)
    return lambda f: sum((_votes(tree.toDebugString.split("\n")[1:], f) for tree in forest.trees), F.lit(0.0)) / trees


def _votes(lines: list[str], f: Column) -> Column:
    """A printed tree as nested conditions."""
    def node() -> Column:
        line = lines.pop(0).strip()
        if line.startswith("Predict:"):
            return F.lit(float(line.split()[1]))
        _, _, number, _, bound = line.rstrip(")").split()
        below = node()
        lines.pop(0)  # the matching "Else"
        return F.when(f[FEATURES[int(number)]] <= float(bound), below).otherwise(node())

    return node()


def example_findings(spark: SparkSession, n: int = 6000) -> DataFrame:
    """Made-up findings to start with, until a team has labelled its own: random strings in
    the formats of common credentials, and harmless strings that look alike."""
    def random(kind: str, size: int) -> Column:
        hexadecimal = F.concat(*[F.sha2(F.concat(F.col("id").cast("string"), F.lit(f"{kind}{i}")), 256) for i in range(2)])
        mixed = F.regexp_replace(F.base64(F.unhex(hexadecimal)), r"[+/=\s]", "")
        return F.substring(hexadecimal if kind == "hex" else F.upper(mixed) if kind == "upper" else mixed, 1, size)

    def pick(*choices: str) -> Column:
        return F.element_at(F.array(*map(F.lit, choices)), (F.pmod(F.xxhash64("id", F.lit(len(choices))), F.lit(len(choices))) + 1).cast("int"))

    ask = pick("token =", "api_key:", "password =", "secret:", "Authorization: Bearer", "export ACCESS_KEY=", "the login password is", "auth_token =", "client_secret=", "mit token =")
    tell = pick("commit", "sha256:", "md5 checksum", "revision", "file", "order number", "build", "uuid =", "the digest was", "see", "image url:", "and")
    plain = pick("of the", "and then", "en la", "und die", "", "was sent to")
    size = (16 + F.pmod(F.xxhash64("id"), F.lit(48))).cast("int")
    cases = [
        (random("hex", 40), ask, 1), (random("hex", 32), ask, 1), (F.substring(random("any", 64), F.lit(1), size), ask, 1),
        (F.concat(F.lit("AKIA"), random("upper", 16)), F.when(F.col("id") % 3 == 0, plain).otherwise(ask), 1),
        (F.concat(F.lit("ghp_"), random("any", 36)), F.when(F.col("id") % 3 == 0, plain).otherwise(ask), 1), (random("any", 12), ask, 1),
        (random("hex", 40), tell, 0), (random("hex", 32), tell, 0),
        (F.concat_ws("-", *[F.substring(random("hex", 36), 1 + 5 * i, 4) for i in range(5)]), tell, 0),
        (F.concat(pick("userAccount", "releaseVersion", "getOrderList", "imageFile", "reportPage", "configService"), F.col("id").cast("string")), F.when(F.col("id") % 2 == 0, plain).otherwise(ask), 0),
        (F.concat(pick("src/main/report", "assets/image", "docs/release/version", "www.example.com/page"), F.col("id").cast("string"), F.lit(".html")), plain, 0),
        (pick("YOUR_API_KEY_1234", "changeMe1234", "example-token-0000", "placeholder123", "xxxxxxxx1234"), ask, 0),
        (F.concat(pick("thereafter", "Einheitungen", "mentelles", "ciones"), F.col("id") % 100), plain, 0),
        (F.concat(pick("anna", "info", "mail", "hello.you"), F.col("id") % 90, F.lit(".example.com")), plain, 0),
    ]
    options = F.array(*[F.struct(value.cast("string").alias("value"), before.alias("before"), F.lit(label).alias("is_secret")) for value, before, label in cases])
    return spark.range(n).select(F.element_at(options, (F.col("id") % len(cases) + 1).cast("int")).alias("x")).select("x.*", F.lit("").alias("after"))


def find_secrets(docs: DataFrame, scanner=None, text_col: str = "text", min_share: float = 0.5) -> DataFrame:
    """``docs`` with ``secrets``: (word, value, score) of every finding, in text order.

    ``word`` counts the words before it. A finding is a candidate that ``min_share`` of the trees
    take for a secret. Null and blank texts have an empty list. Other columns and repeated rows pass through; an older column
    ``secrets`` is replaced. Without a ``scanner`` one is trained on the example findings.
    """
    scanner = scanner or train_scanner(example_findings(docs.sparkSession))
    words = docs.drop("secrets").withColumn("__words", F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\s\x00-\x1f]+"))

    def around(i: Column, start: int, size: int) -> Column:
        first = F.greatest(i + start, F.lit(0))
        return F.concat_ws(" ", F.slice("__words", first + 1, F.greatest(F.least(i + start + size, F.size("__words")) - first, F.lit(0))))

    def candidates(word: Column, i: Column) -> Column:
        """All values of a word. It is split where named parts start, and these where values start; no word holds the two marks."""
        parts = F.transform(F.split(F.regexp_replace(word, VALUE, "\x01$1\x02"), NAMED_PART), lambda part: F.split(part, "\x01"))
        return F.when((F.length(word) >= 8) & word.rlike(VALUE), F.flatten(F.flatten(F.transform(F.array(parts), lambda all_: F.transform(
            all_, lambda part, n: F.transform(F.slice(part, 2, F.size(part)), lambda piece, k: candidate(i, all_, n, part, piece, k)))))))

    def candidate(i: Column, parts: Column, n: Column, part: Column, piece: Column, k: Column) -> Column:
        """A value with the text before it in its part. The first part goes on from the words before; another has a name of its own,
        and where that tells nothing, the part before it may."""
        start = F.when(k > 0, F.right(part[0], F.lit(NEAR))).otherwise("")
        name = F.when(k > 1, F.substring(part[1], 1, NEAR)).otherwise("")
        inside = F.translate(F.concat(start, name, part[k]), "\x02", "")
        telling = F.lower(inside).rlike(f"{SECRET_WORDS}|{HARMLESS_WORDS}")
        wider = F.when(telling, inside).otherwise(F.concat_ws(" ", F.substring(F.translate(F.array_join(F.slice(F.get(parts, n - 1), 1, 2), ""), "\x02", ""), 1, NEAR), inside))
        return F.struct(i.alias("word"), F.split_part(piece, F.lit("\x02"), F.lit(1)).alias("value"),
                        F.when(n > 0, wider).otherwise(F.concat_ws(" ", around(i, -3, 3), inside)).alias("before"),
                        F.when(n > 0, "").otherwise(around(i, 1, 2)).alias("after"))

    found = words.withColumn("secrets", F.flatten(F.filter(F.transform("__words", candidates), lambda c: c.isNotNull()))).drop("__words")
    described = F.transform("secrets", lambda c: F.struct(c["word"].alias("word"), c["value"].alias("value"), features(c["value"], c["before"], c["after"]).alias("f")))
    scored = F.transform(described, lambda c: F.struct(c["word"].alias("word"), c["value"].alias("value"), scanner(c["f"]).alias("score")))
    return found.withColumn("secrets", F.filter(scored, lambda c: c["score"] >= min_share))


def redact(found: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of every value in ``secrets``, wherever it stands in the text."""
    longest_first = F.reverse(F.array_sort(F.transform("secrets", lambda s: F.struct(F.length(s["value"]).alias("n"), s["value"].alias("value")))))
    return found.withColumn(text_col, F.aggregate(longest_first, F.col(text_col), lambda text, s: F.replace(text, s["value"], F.lit(mark))))


def secret_scan_job(spark, data_dir: str) -> DataFrame:
    """Every document with the number of secrets in it, their digests and scores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_secrets(docs).select("doc_id", F.size("secrets").cast("long").alias("n_secrets"), F.transform("secrets", lambda s: F.struct(
        s["word"].alias("word"), F.sha2(s["value"], 256).alias("value_sha256"), F.round(s["score"], 4).alias("score"))).alias("secrets"))
