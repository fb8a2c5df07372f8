"""Finding personal data and secrets in texts.

Patterns propose spans.  Mail addresses, network addresses, card numbers and
phone numbers have formats that can be checked, and a span that passes is
redacted.  Two more patterns propose whatever might be a secret or a personal
number in another notation, far too many and overlapping the others.  Boosted
trees judge those by their format and by what stands before them.  The least
score that selects a span is calibrated on examples the trees never saw, so that
hardly any harmless text is redacted.

The trees are trained on made-up examples, and then become one column expression.  So all spans of a text are found and judged within its row.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns of the checked kinds, in the order in which spans that start together are listed.
#: A look-behind, or the end of the last match, spares the pattern futile starts inside a run.
CHECKED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]+(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Patterns whose spans the trees judge.
#: The short look-behinds of the last spare most places the long one.
PROPOSED = {
    "secret": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{16,}+",
    "number": r"(?<![0-9])[(]?[0-9]{3}[).\x20-]{1,2}[0-9]{2,3}[.\x20-][0-9]{4}(?![0-9])",
    "credential": r"""(?i)(?<=[=:\x20"'])(?<=[=:]\x20?["']?)"""
                  r"""(?<=(?:password|passphrase|passwd|pwd|secret|token|key)["']?\x20?[=:]\x20?["']?)"""
                  r"""[^\s"'<>,;=:\x5B-\x5D{}()]{6,}+(?![(\[])""",
}
KINDS = [*CHECKED, *PROPOSED]
#: What a text must hold to have a span of a kind.  These tests begin with a rare character, so they rule most
#: texts out at a fraction of the time that the patterns take, which look behind every character.
SIGNS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){13}",
    "phone": "+",
    # Of 16 characters in a row, a digit among them has 8 before it or 8 after it.
    "secret": r"[0-9](?:(?=[A-Za-z0-9+/_=-]{8})|(?<=[A-Za-z0-9+/_=-]{9}))",
    "number": r"[0-9]{3}[).\x20-]{1,2}[0-9]{2,3}[.\x20-][0-9]{4}",
    "credential": r"""[=:](?<=(?i:password|passphrase|passwd|pwd|secret|token|key)["']?\x20?[=:])""",
}
CONTEXT_CHARS = 16
#: Matches of a text are placed and compared in blocks of this many, so that the work grows in proportion.
BLOCK = 512
EXAMPLES = 12_000
TREES = 16
DEPTH = 5
PRECISION = 0.995

#: Words that name what follows as private; parts of longer words such as hotel or author do not.
NAMES = (r"token|secret(?!ar)|passw|passphrase|pwd|(?<![a-z])((api|access|private)?keys?|auth|authori[sz]ation|bearer"
         r"|ssn|phone|telephone|mobile|tel|call|fax)(?![a-z])")
#: Made-up parts of the examples.
_WORDS = """chapter book release notes version item catalogue photograph summer garden hotel best places visit london
    internationalisation report quarterly results index table section heading python library system network driver
    update install guide how make bread recipe strasse wohnung haus geschichte maison jardin histoire ville casa
    mercado noticias ciudad encode string convert request handler test case returns image thumbnail background by id to of
    with get set utf rsa sha der las und all new""".split()
_PLAIN = ["as seen in the ", "between ", "of all, ", "a hotel called ", "the author of ", "title: ", 'file = "', ""]
_NAMED = ['token = "', "api_key: ", "secret = ", "call me on ", "her ssn is ", "phone: ", "tel ", "the key "]
_PASSWORD = ["the password=", 'pwd: "']
#: What stands after a name and a colon where no secret is given.
_EMPTY = """required optional string secret password default changed unknown hidden missing boolean integer redacted
    undefined disabled enabled expired invalid example placeholder xxxxxxxx ******** ........""".split()

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
_FOUND = "array<struct<start:int,end:int,before:string,value:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed only once."""
    return F.transform(F.array(value), use)[0]


def _last(text: Column) -> Column:
    """The end of a text, as much as the trees look at."""
    return F.right(text, F.lit(CONTEXT_CHARS))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of at most BLOCK members; one empty array if there are none."""
    return _bound(items, lambda a: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(a), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(a, i, BLOCK)))


def _may_hold(text: Column, kind: str) -> Column:
    """Whether a text has the sign of a kind; single characters are looked up without a pattern."""
    return text.contains(SIGNS[kind]) if len(SIGNS[kind]) == 1 else text.rlike(SIGNS[kind])


def _matches(text: Column, kind: str) -> Column:
    """All matches of a kind's pattern with their places in code points, end exclusive, and the text before each.

    A text without the sign of the kind has none.
    """
    pattern = (CHECKED | PROPOSED)[kind]
    none = F.expr(f"cast(array() as {_FOUND})")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
                       lambda gap, value: F.struct(F.length(gap).alias("gap"), _last(gap).alias("near"),
                                                     value.alias("value")))

    def place(done: Column, part: Column) -> Column:
        begin = done["at"] + part["gap"]
        end = begin + F.length(part["value"])
        before = _last(F.concat(done["tail"], part["near"]))
        return F.struct(end.alias("at"), _last(F.concat(before, part["value"])).alias("tail"),
                        F.concat(done["found"], F.array(F.struct(begin.alias("start"), end.alias("end"),
                                                                 before.alias("before"),
                                                                 part["value"].alias("value")))).alias("found"))

    def place_block(done: Column, block: Column) -> Column:
        placed = F.aggregate(block, F.struct(done["at"].alias("at"), done["tail"].alias("tail"), none.alias("found")),
                             place)
        return _bound(placed, lambda p: F.struct(
            p["at"].alias("at"), p["tail"].alias("tail"),
            F.concat(done["found"], F.array(p["found"])).alias("found")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"),
                     F.expr(f"cast(array() as array<{_FOUND}>)").alias("found"))
    return F.when(_may_hold(text, kind) & text.rlike(pattern), F.aggregate(
        _blocks(steps), start, place_block, lambda done: F.flatten(done["found"]))).otherwise(none)


def _passes(kind: str, value: Column) -> Column:
    """Whether a match of a checked kind is what it looks like."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "")
                        .rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _features(value: Column, before: Column) -> dict[str, Column]:
    """What the trees see of a span and of the text before it."""
    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, "")).cast("double")

    def longest(pattern: str) -> Column:
        return F.array_max(F.transform(F.split(value, pattern), F.length)).cast("double")

    def holds(text: Column, pattern: str) -> Column:
        return text.rlike(pattern).cast("double")

    size = F.length(value).cast("double")
    runs = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "#"), "[A-Z]+", "^"), "[a-z]+", "~")
    name = F.lower(F.concat(before, F.regexp_extract(value, "^[A-Za-z_-]+=", 0)))
    return {
        "size": size,
        "digits": count("[^0-9]") / size,
        "capitals": count("[^A-Z]") / size,
        "marks": count("[A-Za-z0-9]") / size,
        "turns": F.length(F.regexp_replace(runs, "[^#^~]", "")) / size,
        "vowels": count("[^AEIOUYaeiouy]") / F.greatest(count("[^A-Za-z]"), F.lit(1.0)),
        "spelled": F.length(F.regexp_replace(value, "[A-Z]?[a-z]{3,}|[A-Z]{4,}", "")) / size,
        "longest_word": longest("[^A-Za-z]+"),
        "longest_cluster": longest("[^B-DF-HJ-NP-TV-XZb-df-hj-np-tv-xz]+"),
        "hex": holds(value, "^([A-Za-z_-]+=)?([0-9a-f]+|[0-9A-F]+)$"),
        "grouped_hex": holds(value, "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"),
        "dashed": holds(value, "^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
        "bracketed": holds(value, r"^\([0-9]{3}\)"),
        "spaced": holds(value, r"\x20[0-9]{4}$"),
        "named": holds(name, NAMES),
        "varied": F.size(F.array_distinct(F.split(F.lower(value), ""))).cast("double"),
        "parts": F.size(F.split(value, "[^A-Za-z0-9]")).cast("double"),
        "password": holds(name, r"(passw[a-z]*|passphrase|pwd)[\x20\"']*[=:][\x20\"']*$"),
    }


def examples(spark: SparkSession, rows: int = EXAMPLES) -> DataFrame:
    """Made-up spans with the text before them: id, value, before, label.

    The text before a span is drawn without regard to the span.  Random keys and
    numbers in a personal notation are private after any text.  Words with numbers in
    them are harmless, unless they are given as a password.  Notations that serve
    both, such as plain digits, are private where the text before names them so.
    """
    draw = random.Random(1)
    made = []
    while len(made) < rows:
        x, y, z = draw.randint(100, 999), draw.randint(10, 99), draw.randint(1000, 9999)
        u, v, w = draw.choices(_WORDS, k=3)
        s = draw.choice("-_/-_") if draw.random() < 0.8 else ""
        size = draw.randint(16, 43)
        h = "".join(draw.choices("0123456789abcdef", k=64))
        c = "".join(draw.choices(string.ascii_letters + string.digits, k=size))
        k = "".join(draw.choices(string.ascii_letters + string.digits + "+/", k=size))
        keys = [h[:size], h, h[:40], h[:size].upper(), k, k + "=", k.replace("+", "-").replace("/", "_"), c, c,
                c.lower(), c.upper(), f"sk_live_{c}", f"{u}={c}", f"key={h[:size]}"]
        numbers = [f"({x}) {y}5-{z}", f"{x}-{y}5-{z}", f"{x}.{y}5.{z}", f"{x}-{y}-{z}", f"{x} {y}5-{z}", f"({x}) {y}5 {z}"]
        harmless = [s.join(map(str, parts)) for parts in (
            (u, v, y), (u, x, v, w), (y, u, v, w), (u, v, w, z), (u, f"{v}{y}", w), (f"{u}={v}", w, y),
            (u, y % 10, v, "v", x % 10, w), (f"{u}{y}", f"{v}{x}", w))]
        harmless += [f"{z}-{y}-{y}-{u}-{v}", f"{u}{v.title()}{y}{w.title()}", f"{u.upper()}{x}{v.title()}{w.upper()}",
                     f"{u}{v.title()}{y % 10}{w.title()}{u.title()}{x % 100}{v.title()}", f"{u.title()}{v.title()}{w.title()}{y}",
                     f"{u}_{v}_{x}".upper(), f"/{u}/{v}{y}/{w}", "-" * size + str(y), f"{x}. {y} {z}", f"{x}. {y}0 {z}"]
        shared = [f"{z}{x}{y}{z}{x}", f"{z}-{y}-{y}/{z}-{y}-{y}", f"{x} {y}5 {z}", f"{x} {y} {z}",
                  "-".join((h[:8], h[8:12], h[12:16], h[16:20], h[20:32]))]
        before = draw.choice(_PLAIN + _NAMED + _PASSWORD)
        if draw.random() < 0.3:
            before = draw.choice(_PASSWORD + _NAMED[:3])
            made.append((len(made), *draw.choice([
                (draw.choice([c[:draw.randint(8, 15)], f"{u}{v.title()}{y}", f"{u}-{v}-{w}", f"{u}{v}{w}!", h[:12]]), before, 1.0),
                (draw.choice(_EMPTY), before, 0.0)])))
            continue
        value, private = draw.choice([
            (draw.choice(keys), True), (draw.choice(numbers), True), (draw.choice(harmless), before in _PASSWORD),
            (draw.choice(harmless), before in _PASSWORD), (draw.choice(shared), before in _NAMED + _PASSWORD)])
        if any(re.fullmatch(PROPOSED[kind], value) for kind in ("secret", "number")):
            made.append((len(made), value, before, float(private)))
    return spark.createDataFrame(pa.table(dict(zip(("id", "value", "before", "label"), map(list, zip(*made))))))


def _tree_expression(lines: list[str], feature) -> Column:
    """A tree's printed form as nested conditions; takes its lines off the list."""
    line = lines.pop(0)
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    index, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree_expression(lines, feature)
    lines.pop(0)
    return F.when(feature(int(index)) <= float(threshold), low).otherwise(_tree_expression(lines, feature))


class SpanJudge:
    """Boosted trees over the features of a span, and the least score that selects it."""

    def __init__(self, model: GBTClassificationModel, threshold: float):
        self._trees = [(weight, [line.strip() for line in tree.toDebugString.splitlines()[1:] if line.strip()])
                       for tree, weight in zip(model.trees, model.treeWeights)]
        self.threshold = threshold

    def selects(self, features: Column, names: list[str]) -> Column:
        margin = sum((_tree_expression(list(lines), lambda i: features[names[i]]) * weight
                      for weight, lines in self._trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin)) >= self.threshold


def train_judge(spark: SparkSession, precision: float = PRECISION) -> SpanJudge:
    """Train the trees on two thirds of the examples and calibrate their threshold on the rest."""
    features = _features(F.col("value"), F.col("before"))
    rows = VectorAssembler(inputCols=list(features), outputCol="features") \
        .transform(examples(spark).withColumns(features)).select("id", "label", "features").coalesce(1)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(rows.where("id % 3 > 0"))
    scored = model.transform(rows.where("id % 3 = 0")) \
        .groupBy(vector_to_array("probability")[1].alias("score")) \
        .agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    good = n = 0
    threshold = 1.0
    for row in scored:
        good, n = good + row["good"], n + row["n"]
        if good < precision * n:
            break
        threshold = row["score"]
    return SpanJudge(model, max(threshold - 1e-9, 0.5))


def find_private_data(docs: DataFrame, text_col: str = "text", judge: SpanJudge | None = None) -> DataFrame:
    """Add ``checked`` and ``spans`` to documents: what to redact in each text.

    Both are arrays of (start, rank, end, kind) in code points, end exclusive, in
    order of start and kind.  ``checked`` holds the spans whose format was checked;
    ``spans`` holds these and the spans that the trees selected, none of
    which overlaps a checked one.  Spans of different kinds may overlap.

    Null and empty texts have no spans.  Every row is judged by itself, so
    repeated rows get equal results.  Columns of the input named checked or spans are replaced.
    """
    judge = judge or train_judge(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))

    def span(s: Column, kind: str) -> Column:
        return F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"),
                        F.lit(kind).alias("kind"))

    def checked(kind: str) -> Column:
        passing = F.filter(_matches(text, kind), lambda s: _passes(kind, s["value"]))
        return F.transform(passing, lambda s: span(s, kind))

    docs = docs.withColumn("checked", F.array_sort(F.concat(*map(checked, CHECKED))))
    names: list[str] = list(_features(F.lit(""), F.lit("")))

    def described(s: Column, kind: str) -> Column:
        return F.struct(span(s, kind).alias("span"), F.struct(
            *(f.alias(name) for name, f in _features(s["value"], s["before"]).items())).alias("features"))

    def proposed(kind: str) -> Column:
        return F.flatten(F.transform(_blocks(_matches(text, kind)), lambda block: clear(block, kind)))

    def clear(block: Column, kind: str) -> Column:
        """The chosen spans of a block of neighbours that overlap none of the checked ones."""
        near = F.filter("checked", lambda s: (s["start"] < F.element_at(block, -1)["end"])
                        & (block[0]["start"] < s["end"]))
        free = _bound(near, lambda near: F.filter(block, lambda m: ~F.exists(
            near, lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))))
        judged = F.filter(F.transform(free, lambda m: described(m, kind)), lambda c: judge.selects(c["features"], names))
        return F.when(F.size(block) > 0, F.transform(judged, lambda c: c["span"])) \
            .otherwise(F.expr(f"cast(array() as {SPANS})"))

    return docs.withColumn("spans", F.array_sort(F.concat("checked", *map(proposed, PROPOSED))))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the ``spans`` of each text by their kind in brackets.

    Overlapping spans become one, named after the first.  A text without spans stays as it is, null included.
    """
    text, spans = F.col(text_col), F.col("spans")

    def until(place: Column, part: Column, from_: Column) -> Column:
        return F.substring(part["text"], from_ - part["base"] + 1, place - from_)

    def step(part: Column, s: Column) -> Column:
        end = F.greatest(part["at"], s["end"])
        tag = F.concat(until(s["start"], part, part["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(part["base"].alias("base"), part["text"].alias("text"), end.alias("at"),
                        F.concat(part["done"], F.when(s["start"] < part["at"], "").otherwise(tag)).alias("done"))

    def step_block(so_far: Column, block: Column) -> Column:
        """Only the part of the text that the block's spans lie in is searched for them."""
        size = F.array_max(F.transform(block, lambda s: s["end"])) - so_far["at"]
        start = F.struct(so_far["at"].alias("base"), F.substring(text, so_far["at"] + 1, size).alias("text"),
                         so_far["at"].alias("at"), F.lit("").alias("done"))
        return _bound(F.aggregate(block, start, step), lambda p: F.struct(
            p["at"].alias("at"), F.concat(so_far["done"], F.array(p["done"])).alias("done")))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("done"))
    clean = F.aggregate(_blocks(spans), start, step_block, lambda end: F.concat(
        F.array_join(end["done"], ""), F.substring(text, end["at"] + 1, F.length(text))))
    return docs.withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(text))
