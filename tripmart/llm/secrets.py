"""Secrets in texts: a pattern proposes candidates and a random forest throws out the false ones.

Candidates are long runs of token characters with a digit, and, whatever their length and characters, the values
assigned to a password, secret or key and those in the user part of a URL.  The forest looks at a candidate's
length, how its characters change from class to class, how much of it is made of dictionary words, the path it was
found under and the words around it.  It is trained on labelled findings; where none are given, on
``example_findings``.  The trained trees become one column expression, so texts are scanned where they lie.

A null or empty text has no candidates; a null path is an ordinary one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.expressions import let
from tripmart.plans.common import input_table

TOKEN = r"(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}={0,2}"
SECRET_NAME = r"(?i:passw|passphrase|pwd|secret|token|key|credential|auth)[\w.\-]{0,60}[\"'`\])]{0,2}[ \t]{0,8}"
# What stands before an assigned value; the first two conditions are cheap and rule out most places.
ASSIGNED = rf"(?<=[=:> \t\"'`])(?<=[=:]>?[ \t]{{0,8}}[\"'`]?)(?<={SECRET_NAME}[=:]{{1,2}}>?[ \t]{{0,8}}[\"'`]?)"
# A quoted value may have spaces, unless a token or another assignment follows one of them.
QUOTED = "|".join(rf"(?<={q})(?:(?!\s[^\s\w]{{0,8}}{TOKEN}|\s[\w.\-]{{0,60}}{SECRET_NAME}[=:])(?:\\.|[^\\\n{q}]))++(?={q})" for q in "\"'`")
# Other values end at a space, without closing punctuation, or where the next parameter begins.
BARE = r"(?![\"'`=>])(?:(?![,;.)\]}\"'`]+(?!\S)|[;&][ \t]*[\w.\-]{1,60}=)\S)++"
# A password in a URL may have up to 1,000 characters: a longer search from every colon would take time with the square of a text.
USER_PART = r"(?<=[\w.\-%+/]:)(?!//)[^\s/]{1,1000}(?=@[\w\[])|(?<=://)[^\s/:@]{1,1000}(?=@)"
# A URL is no value itself, but its parts can be.
CANDIDATE = rf"{USER_PART}|{ASSIGNED}(?![A-Za-z][\w+.\-]{{0,20}}://)(?:{QUOTED}|{BARE})|(?<![A-Za-z0-9+/_\-]){TOKEN}"
# Code points around a candidate that are read as its neighbours.
BEFORE, AFTER = 40, 20
REDACTED = "[secret]"
THRESHOLD = 0.5
TREES, DEPTH, SEED = 24, 6, 11

SECRET_WORDS = r"(?i)(passw|passphrase|pwd|secret|(?<![a-z])key|token|api.?key|access.?key|auth|bearer|credential|private)\W*\w*\W*$"
HARMLESS_WORDS = r"(?i)(sha\d*|md5|commit|checksum|digest|uuid|guid|build|version|order|invoice|card|isbn|phone|revision|etag)\W*\w*\W*$"
PASSWORD_ASSIGNED = r"(?i)(passw|passphrase|pwd|secret)[\w.\-]*[\"'`\])]{0,2}[ \t]*(=+>?[ \t]*[\"'`]?|:[ \t]*[\"'`]|:)$"
USER_BEFORE = r"(://|[\w.\-%+/]:)$"
MAIL_BEFORE = r"(?i)(mail|mailto|contact|from|to|cc|author|support):$"
PLACEHOLDER = (
    r"(?i)^(none|null|nil|true|false|undefined|required|optional|string|str|text|value|password|passwd|secret|token|key|git|"
    r"changeme|redacted|hidden|self\..*|.*[(\[].*[)\]].*|\W+|x+|<.*|[$%]?\{.*|\$\w+|%\w|\[.*|(os|process|env|config|settings)\..*)$"
)
ISSUED_PREFIX = r"(?<![A-Za-z0-9])(AKIA|ASIA|gh[pousr]_|glpat-|sk_live_|sk-|xox[abp]-|AIza|eyJ)"
EXAMPLE_PATH = r"(?i)(test|example|sample|fixture|docs?/|readme)"
DICTIONARY = (
    "(?i)(account|archive|backup|build|cache|client|cluster|config|customer|data|default|deploy|document|error|event|example|"
    "file|image|index|invoice|module|network|number|order|page|product|project|release|report|sample|server|service|session|"
    "staging|station|system|table|test|update|user|version|video|your)"
)
FEATURES = ("length", "changes", "distinct", "letters", "word_share", "issued", "example_path", "secret_near", "harmless_near", "letter_case", "assigned", "user_part", "placeholder")
FINDING = "before string, candidate string, after string, path string, is_secret int"


def finding_features(before: Column, candidate: Column, after: Column, path: Column) -> Column:
    """A struct of FEATURES."""
    size = F.char_length(candidate)
    classes = F.translate(
        candidate,
        "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
        "a" * 26 + "A" * 26 + "0" * 10,
    )
    yes = lambda found: F.coalesce(found, F.lit(False)).cast("double")
    values = {
        "length": size.cast("double"),
        "changes": F.char_length(F.regexp_replace(classes, r"(.)\1*", "$1")) / size,
        "distinct": F.size(F.array_distinct(F.split(candidate, ""))) / size,
        "letters": F.char_length(F.regexp_replace(candidate, "[^A-Za-z]", "")) / size,
        "word_share": 1 - F.char_length(F.regexp_replace(candidate, DICTIONARY, "")) / size,
        "issued": yes(F.rlike(candidate, F.lit(ISSUED_PREFIX))),
        "example_path": yes(F.rlike(path, F.lit(EXAMPLE_PATH))),
        "secret_near": yes(F.rlike(before, F.lit(SECRET_WORDS))),
        "harmless_near": yes(F.rlike(before, F.lit(HARMLESS_WORDS)) | F.rlike(after, F.lit(r"(?i)^\W*(checksum|digest|commit)"))),
        "letter_case": yes(F.rlike(candidate, F.lit("[a-z].*[A-Z]"))),
        "assigned": yes(F.rlike(before, F.lit(PASSWORD_ASSIGNED))),
        "user_part": yes(F.rlike(before, F.lit(USER_BEFORE)) & ~F.rlike(before, F.lit(MAIL_BEFORE)) & F.startswith(after, F.lit("@"))),
        "placeholder": yes(F.rlike(candidate, F.lit(PLACEHOLDER))),
    }
    return F.struct(*[values[name].alias(name) for name in FEATURES])


def example_findings(spark: SparkSession, rows: int = 10000) -> DataFrame:
    """Labelled findings made up for training: issued keys and passwords against ids, digests, numbers and names."""
    code = lambda n: F.substring(F.sha2(F.concat(F.lit(f"{n}:"), F.col("id").cast("string")).cast("binary"), 256), 1, n)
    mixed = lambda n: F.substring(F.translate(F.base64(F.unhex(F.sha2(F.col("id").cast("string").cast("binary"), 256))), "+/=", "xyz"), 1, n)
    digits = lambda n: F.substring(F.conv(code(15), 16, 10), 1, n)
    dashed = F.concat_ws("-", code(8), F.substring(code(12), 9, 4), F.substring(code(16), 13, 4), F.substring(code(32), 17, 12))
    name = lambda *parts: F.concat(*[F.lit(p) for p in parts], F.substring(digits(16), 1, 4))
    letters = lambda n: F.translate(code(n), "0123456789", "ghijklmnop")
    cased = lambda n: F.translate(mixed(n), "0123456789", "GhIjKlMnOp")
    size = F.pmod("id", F.lit(9)).cast("int")
    short = lambda whole: F.left(whole, size + 6)
    broken = F.concat(mixed(3), F.lit("!"), F.substring(mixed(12), 4, 3), F.lit("#"), short(F.substring(mixed(30), 7, 20)))
    word = F.left(letters(12), size + 2)
    numbered = F.concat(word, F.left(digits(4), F.pmod("id", F.lit(4)).cast("int") + 1))
    kinds: list[tuple[str, Column, str, str, int]] = [
        ("use the key ", F.concat(F.lit("AKIA"), F.upper(mixed(16))), " here", "src/app", 1),
        ("", F.concat(F.lit("ghp_"), mixed(36)), "", "src/app", 1),
        ("password=", code(18), " and then", "src/app", 1),
        ("db password: ", mixed(20), "", "config/app", 1),
        ('token = "', code(40), '"', "src/app", 1),
        ("Authorization: Bearer ", mixed(40), "", "logs/web", 1),
        ("api_key: ", code(32), ",", "config/app", 1),
        ("commit ", code(40), " fixes it", "notes", 0),
        ("sha256: ", code(64), "", "downloads", 0),
        ("the file ", code(32), " was read", "notes", 0),
        ("uuid ", dashed, " of the row", "src/app", 0),
        ("card ", digits(16), " was charged", "notes", 0),
        ("call or pay ", digits(16), " today", "notes", 0),
        ("see ", name("customer-report-archive-"), " for more", "notes", 0),
        ("password=", name("your-password-example-"), "", "docs/readme", 0),
        ('token = "', name("sample_test_token_"), '"', "tests/fixture", 0),
        ("at ", name("/data/images/station_"), "", "src/app", 0),
        ("password=", broken, " and", "src/app", 1),
        ("db password: ", broken, "", "config/app", 1),
        ('secret_key = "', broken, '"', "src/app", 1),
        ("the key: ", broken, "", "notes", 1),
        ("password: ", short(mixed(20)), " and", "notes", 1),
        ("pwd=", short(code(20)), ";", "config/app", 1),
        ("password=", short(letters(20)), "", "src/app", 1),
        ('"password": "', short(cased(20)), '"', "config/app", 1),
        ("password: ", short(cased(20)), "", "notes", 1),
        ('passphrase = "', F.concat_ws(" ", word, letters(5), letters(7)), '"', "config/app", 1),
        ("postgres://admin:", short(mixed(20)), "@db.host/main", "config/app", 1),
        ("connect to root:", short(letters(20)), "@db1", "notes", 1),
        ("amqp://user:", broken, "@queue", "src/app", 1),
        ("password=", numbered, ",", "src/app", 1),
        ("password: ", numbered, " and", "notes", 1),
        ("db_password=", F.concat(F.left(letters(5), F.lit(3)), digits(1), numbered), "", "config/app", 1),
        ("pwd=", F.left(letters(12), size + 4), "", "config/app", 1),
        ("password: ", word, " for it", "notes", 0),
        ("the key: ", word, " and more", "notes", 0),
        ("sort_key=", word, ", reverse", "src/app", 0),
        ("token: ", word, "", "notes", 0),
        ("author: ", word, " wrote", "notes", 0),
        ("mailto:", short(mixed(20)), "@mail.host", "notes", 0),
        ("email:", word, "@mail.host", "notes", 0),
        *[(before, F.lit(value), "", "src/app", 0) for before in ("password=", 'secret = "') for value in ("None", "${DB_PASSWORD}", "getpass()")],
        ("ssh://", F.lit("git"), "@code.host", "src/app", 0),
    ]
    made = F.array(*[F.struct(F.lit(b).alias("before"), c.alias("candidate"), F.lit(a).alias("after"), F.lit(p).alias("path"), F.lit(y).alias("is_secret")) for b, c, a, p, y in kinds])
    return spark.range(rows).select(F.get(made, F.pmod(F.xxhash64("id"), F.lit(len(kinds))).cast("int")).alias("f")).select("f.*")


def tree_expression(node, features: Column) -> Column:
    """A trained tree as nested conditions; each leaf gives the share of secrets among its findings."""
    if node.getClass().getSimpleName() == "LeafNode":
        harmless, secret = node.impurityStats().stats()
        return F.lit(secret / (harmless + secret))
    split = node.split()
    below = features[FEATURES[split.featureIndex()]] <= split.threshold()
    return F.when(below, tree_expression(node.leftChild(), features)).otherwise(tree_expression(node.rightChild(), features))


def train_forest(findings: DataFrame) -> Callable[[Column], Column]:
    """A function from a struct of FEATURES to the chance that the finding is a secret."""
    features = finding_features(*map(F.col, ("before", "candidate", "after", "path")))
    rows = findings.select(F.col("is_secret").cast("double").alias("label"), features.alias("f")).select("label", "f.*")
    table = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).cache()
    model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(table)
    table.unpersist()
    roots = [tree.rootNode() for tree in model._java_obj.trees()]
    return lambda features: sum(tree_expression(root, features) for root in roots) / float(len(roots))


def found_in(text: Column, path: Column, forest: Callable[[Column], Column]) -> Column:
    """All candidates of a text in order, each with the text that leads up to it and its score."""

    def judged(parts: Column, candidates: Column) -> Column:
        # The name a value is assigned to can be a candidate too.
        before = lambda i: F.right(F.concat(F.coalesce(F.get(candidates, i - 1), F.lit("")), parts[i]), F.lit(BEFORE))
        features = lambda c, i: finding_features(before(i), c, F.left(parts[i + 1], F.lit(AFTER)), path)
        return F.transform(candidates, lambda c, i: F.struct(c.alias("candidate"), let(features(c, i), forest).alias("score")))

    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    return let(F.split(text, CANDIDATE), lambda parts: let(candidates, lambda found: judged(parts, found)))


def scan(docs: DataFrame, path: str = "source", findings: DataFrame | None = None) -> DataFrame:
    """The documents' candidates: ``doc_id``, ``position`` in order, ``length``, ``sha256``, ``score`` and ``is_secret``.

    Values are given as digests, so that the report leaks nothing.
    """
    forest = train_forest(example_findings(docs.sparkSession) if findings is None else findings)
    rows = docs.where(F.rlike("text", F.lit(CANDIDATE)))
    found = rows.select("doc_id", F.posexplode(found_in(F.col("text"), F.col(path), forest)).alias("position", "found"))
    return found.select(
        "doc_id",
        "position",
        F.char_length("found.candidate").alias("length"),
        F.sha2(F.col("found.candidate").cast("binary"), 256).alias("sha256"),
        F.round("found.score", 6).alias("score"),
        (F.col("found.score") >= THRESHOLD).alias("is_secret"),
    )


def redact(docs: DataFrame, path: str = "source", findings: DataFrame | None = None) -> DataFrame:
    """The documents with each secret replaced; ``n_chars``, where present, follows the new text."""
    forest = train_forest(example_findings(docs.sparkSession) if findings is None else findings)
    text = F.col("row.text")
    kept = lambda f: F.when(f["score"] >= THRESHOLD, F.lit(REDACTED)).otherwise(f["candidate"])
    between = lambda found: F.array_join(
        F.transform(F.split(text, CANDIDATE), lambda part, i: F.concat(part, F.coalesce(kept(F.get(found, i)), F.lit("")))), ""
    )
    clean = F.when(F.rlike(text, F.lit(CANDIDATE)), let(found_in(text, F.col(f"row.`{path}`"), forest), between)).otherwise(text)
    packed = docs.select(F.struct("*").alias("row")).select("row", clean.alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.when(F.col("clean").eqNullSafe(text), F.col("row.n_chars")).otherwise(F.char_length("clean")) if "n_chars" in docs.columns else None}
    return packed.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret-like string in the documents and whether it is judged a secret, to decide what to rotate and redact."""
    return scan(input_table(spark, data_dir, "documents"))
