"""Secret scan: keys, tokens and passwords in texts, judged by a random forest.

One pattern proposes every long run of key-like characters that holds a digit,
another whatever is assigned to a word such as password or token.  Most of these
are harmless: commit hashes, file names, numbers, parts of links, plain words.
Every place is judged by what stands before it.  A random forest removes
them by length, character transitions, how much of the value is dictionary
words, path characters, and the words next to it.  It is trained from labelled findings by Spark's own learner, and its
trees become one SQL expression, so a scan is a single pass over the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A run of at least 16 key-like characters with a digit among them.
KEY_LIKE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"

#: Words common in file names, links and identifiers, which keys hold only by chance.
DICTIONARY = ("image", "photo", "index", "report", "version", "release", "article", "page", "file", "item", "user", "data",
              "test", "home", "news", "post", "view", "list", "page", "draft", "final", "copy", "video", "audio", "archive")
SECRET_WORDS = r"(?i)(token|secret|passw|passphrase|pwd|api.?key|credential|auth|private|access)[^ ]{0,12}[ ]?[=:]?[ ]?[\"']?$"
HARMLESS_WORDS = r"(?i)(commit|sha|hash|checksum|revision|order|invoice|number|phone|isbn|call|id|file|image|see|author[a-z]*)[ =:#\"']*$"

#: At least 6 characters after a secret word and = or :, up to the closing quote or the next blank.
#: The first two conditions only spare most places the long one.
ASSIGNED = (r"""(?<=[=: "'])(?<=[=:] ?["']?)(?<=(?i:token|secret|passw|passphrase|pwd|api.?key|credential|auth|private|access)[^ ]{0,12} ?[=:] ?["']?)"""
            r"""(?:(?<=")[^"\r\n]{6,}+(?=")|(?<=')[^'\r\n]{6,}+(?=')|(?<=["'])[^\s"']{6,}+|(?<!["'])[^\s"']\S{4,}[^\s.,;"')])""")
CANDIDATE = f"{ASSIGNED}|{KEY_LIKE}"

#: What stands after such words in plain prose, forms and type descriptions.
PLAIN_VALUES = ("required", "optional", "string", "public", "private", "integer", "boolean", "invalid", "expired", "missing", "unknown",
                "denied", "granted", "limited", "restricted", "changed", "forgotten", "enabled", "disabled", "please", "default", "number")

FEATURES = ("size", "changes", "digits", "capitals", "letters", "distinct", "covered", "slashes", "dashes", "in_path", "secret_word", "harmless_word", "symbols", "plain")


def _features(value: Column, before: Column) -> dict[str, Column]:
    size = F.length(value).cast("double")
    share = lambda pattern: (size - F.length(F.regexp_replace(value, pattern, ""))) / size
    found = {
        "size": size,
        "changes": (F.size(F.split(value, r"(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])")) - 1) / size,
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "letters": share("[a-z]"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))).cast("double"),
        "covered": share(f"(?i){'|'.join(DICTIONARY)}"), "slashes": share("/"), "dashes": share("[_-]"),
        "in_path": before.rlike(r"[/.\\]$").cast("double"),
        "secret_word": before.rlike(SECRET_WORDS).cast("double"), "harmless_word": before.rlike(HARMLESS_WORDS).cast("double"),
        "symbols": share("[^A-Za-z0-9/_-]"), "plain": value.rlike(f"(?i)^({'|'.join(PLAIN_VALUES)})\\b").cast("double"),
    }
    return {name: found[name] for name in FEATURES}


def seed_findings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Labelled findings (value, before, secret) in usual shapes; all values are made up from hashes."""
    number, digest = F.col("id"), F.sha2(F.col("id").cast("string"), 256)
    capitals = F.upper(F.translate(F.substring(F.base64(F.unhex(digest)), 1, 16), "+/=", "XYZ"))
    mixed = F.translate(F.base64(F.unhex(digest)), "+/=", "aZ9")
    decimal = F.translate(digest, "abcdef", "012345")
    word = F.get(F.array(*map(F.lit, DICTIONARY)), (number % len(DICTIONARY)).cast("int"))
    name = F.concat_ws("-", word, F.get(F.array(*map(F.lit, DICTIONARY)), (number * 7 % len(DICTIONARY)).cast("int")), F.substring(decimal, 1, 4))
    letters = F.translate(digest, "0123456789", "ghijklmnop")
    plain = F.get(F.array(*map(F.lit, PLAIN_VALUES)), (F.floor(number / 7) % len(PLAIN_VALUES)).cast("int"))
    short = (6 + F.floor(number / 7) % 10).cast("int")
    shapes = [  # value, what stands before it, whether it is a secret
        (F.concat(F.lit("AKIA"), capitals), "with the key ", 1), (F.concat(F.lit("AKIA"), capitals), "and then ", 1),
        (F.substring(digest, 1, 40), 'token = "', 1), (F.substring(digest, 1, 18), "password=", 1), (F.substring(mixed, 1, 32), "secret: ", 1),
        (F.concat(F.lit("ghp_"), F.substring(mixed, 1, 36)), "use ", 1), (F.substring(mixed, 1, 40), "api_key=", 1),
        (F.substring(digest, 1, 40), "in commit ", 0), (digest, "checksum ", 0), (F.substring(decimal, 1, 16), "paid with ", 0),
        (F.substring(decimal, 1, 19), "order ", 0), (name, "the ", 0), (F.concat(name, F.lit("/"), word), "example.org/", 0),
        (F.concat_ws("-", F.substring(decimal, 1, 3), F.substring(decimal, 4, 4), F.substring(decimal, 8, 6)), "call ", 0),
        (F.concat(F.initcap(F.substring(letters, F.lit(1), short)), F.substring(decimal, 1, 4), F.lit("!")), "password=", 1),
        (F.substring(mixed, F.lit(1), short), "password: ", 1), (F.substring(letters, F.lit(1), short), 'pwd = "', 1),
        (F.concat_ws(" ", *(F.substring(letters, i, 6) for i in (1, 9, 17, 25))), 'passphrase = "', 1), (F.substring(letters, 1, 32), "api_key=", 1),
        (plain, "password: ", 0), (plain, "access: ", 0), (plain, "token=", 0), (F.initcap(F.substring(letters, F.lit(1), short)), "author: ", 0)]
    pick = (number % len(shapes)).cast("int")
    return spark.range(rows).select(*(F.get(F.array(*(F.lit(s[i]) if i else s[i] for s in shapes)), pick).alias(n)
                                      for i, n in enumerate(("value", "before", "secret"))))


def _tree_votes(node, features: Column) -> Column:
    """A fitted tree as nested conditions; a leaf votes for its class."""
    if not node.subtreeDepth():
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[FEATURES[split.featureIndex()]] <= split.threshold(), _tree_votes(node.leftChild(), features)).otherwise(
        _tree_votes(node.rightChild(), features))


class SecretForest:
    """The fitted forest: what share of the trees takes a finding for a secret."""

    def __init__(self, findings: DataFrame, trees: int = 20, depth: int = 5):
        rows = findings.select(F.col("secret").cast("double").alias("label"), *(c.alias(n) for n, c in _features(F.col("value"), F.col("before")).items()))
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).select("label", "features")
        fitted = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.6", seed=11).fit(vectors)
        self._roots = [tree._call_java("rootNode") for tree in fitted.trees]

    def score(self, features: Column) -> Column:
        return reduce(lambda a, b: a + b, (_tree_votes(root, features) for root in self._roots)) / len(self._roots)


def _starts(pieces: Column, values: Column) -> Column:
    """Where each value stands in a text that was split at the values."""
    begin = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))

    def following(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["piece"])
        return F.struct((start + F.length(pair["value"])).alias("end"), F.array_append(state["starts"], start).alias("starts"))

    pairs = F.zip_with(F.slice(pieces, F.lit(1), F.size(values)), values, lambda p, v: F.struct(p.alias("piece"), v.alias("value")))
    return F.aggregate(pairs, begin, following)["starts"]


def find_secrets(documents: DataFrame, forest: SecretForest, limit: float = 0.5, text_column: str = "text") -> DataFrame:
    """All columns of ``documents``, ``n_candidates`` and ``secrets``.

    A value is a secret if its score exceeds ``limit`` at any place where it is
    proposed.  ``secrets`` holds every place where such a value stands, as
    (value, start, score) with the start in code points and the value's highest
    score.  A null or empty text has none.  Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    values = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))

    def described(value: Column, start: Column) -> Column:
        near = F.least(start, F.lit(32))
        return F.struct(value.alias("value"), F.substring(text, start - near + 1, near).alias("before"))

    def places(secret: Column) -> Column:
        literal = F.concat(F.lit(r"\Q"), F.replace(secret["value"], F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        pieces = F.split(text, literal, -1)
        return F.transform(_starts(pieces, F.array_repeat(secret["value"], F.size(pieces) - 1)), lambda start: F.struct(
            secret["value"].alias("value"), start.cast("long").alias("start"), secret["score"].alias("score")))

    rows = documents.drop("n_candidates", "secrets").withColumn("secrets", values).withColumn("n_candidates", F.size("secrets").cast("long"))
    starts = F.when(F.size("secrets") > 0, _starts(F.split(text, CANDIDATE, -1), F.col("secrets"))).otherwise(F.array().cast("array<int>"))
    measured = F.transform("secrets", lambda s: F.struct(s["value"].alias("value"), F.struct(
        *(c.alias(n) for n, c in _features(s["value"], s["before"]).items())).alias("features")))
    scored = F.transform("secrets", lambda s: F.struct(forest.score(s["features"]).alias("score"), s["value"].alias("value")))
    judged = F.transform(F.array_distinct(F.transform("secrets", lambda s: s["value"])), lambda v: F.struct(
        v.alias("value"), F.array_max(F.filter("secrets", lambda s: s["value"] == v))["score"].alias("score")))
    return (rows.withColumn("secrets", F.zip_with("secrets", starts, described)).withColumn("secrets", measured).withColumn("secrets", scored)
            .withColumn("secrets", F.filter("secrets", lambda s: s["score"] > limit)).withColumn("secrets", judged)
            .withColumn("secrets", F.array_sort(F.flatten(F.transform("secrets", places)), lambda a, b: (a["start"] - b["start"]).cast("int"))))


def redacted(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with every occurrence of each secret replaced, longer ones first."""
    longest = F.array_sort(F.array_distinct(F.transform(secrets, lambda s: s["value"])), lambda a, b: F.length(b) - F.length(a))
    return F.aggregate(longest, text, lambda rest, value: F.replace(rest, value, F.lit(mark)))
