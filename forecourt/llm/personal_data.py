"""Personal data in texts: wide candidates, judged by boosted trees.

E-mail and IP addresses, card and phone numbers of strict form always count.
Beside them, generators with high recall propose everything that looks like an
address or a longer number. Gradient-boosted trees find those of other forms
among them, such as national phone numbers and addresses written name(at)host.

The trees learn from candidates with a known answer: strict e-mail addresses and
phone numbers, numbers that a word before them names, dates and the like. They
don't see what made the answer known. A phone number loses its country code, an
address its way of writing @, and the words before are left out, so that a
number of another form is judged like its strict equal. The score from which a
candidate is taken is calibrated on held-out candidates for `MIN_PRECISION`.
Candidates count by their features, of which there are few, so all are used.

The trees become one SQL expression, so that texts are judged in place.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.spans import count_of, find_spans, in_order, listed, n_digits, scan
from forecourt.llm.tables import written
from forecourt.sources.raw_zone import evaluate_once

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}+@(?={_HOST}+\.{_HOST}){_HOST}(?:[A-Za-z0-9.-](?<!\.\.))*(?<={_HOST})"
IP = r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"
CARD = r"[0-9](?:[0-9\x20-](?<![\x20-][\x20-]))*(?<=[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: What may be an address or a number, whatever its exact form.
ADDRESS_LIKE = r"(?<![^\s<>()])[^\s@<>()]{1,80}(?:@|\((?:at|AT)\))[^\s@<>()]{3,120}"
NUMBER_LIKE = r"(?<![0-9A-Za-z])[+(]?[0-9][0-9().\x20/-]{5,30}[0-9](?![0-9A-Za-z])"

KINDS = ("email", "ip", "card", "phone")
MIN_PRECISION = 0.99
CONTEXT_CHARS = 24
FEATURES = ("address", "host", "name", "digits", "groups", "first_group", "last_group", "dots", "slashes")
#: Words that name the number after them.
PERSONAL_WORD = r"(?i)\b(?:phone|telephone|tel|telefon|mobile|mobil|cell|call|fax)(?:\x20(?:no|nr|number|us|me))?[^\p{L}0-9]{0,4}$"
OTHER_WORD = r"(?i)\b(?:order|invoice|isbn|issn|ref|reference|version|id|page|pages|serial|part|model|account|batch|case|doi|sku)(?:\x20(?:no|nr|number))?[^\p{L}0-9]{0,4}$"
#: Dates, spans of years, decimals and amounts with a fraction.
_YEAR = "(?:19|20)[0-9]{2}"
OTHER_NUMBER = rf"^(?:{_YEAR}([-/.\x20])[0-9]{{1,2}}\1[0-9]{{1,2}}(?:\x20.*)?|[0-9]{{1,2}}([-/.\x20])[0-9]{{1,2}}\2{_YEAR}|{_YEAR}\x20?[-/]\x20?{_YEAR}|[0-9]+\.[0-9]+)$"
#: Known not to be personal, so that the trees also have such examples where texts have none.
OTHER_EXAMPLES = {
    "address": ("user@localhost", "f(at)x", "3@4.5", "x1@y2"),
    "number": (
        "2024-05-17", "17.05.2024", "1999-2003", "3.14159265", "12345678", "123456789", "1234567890", "12345678901", "123456789012",
        "1 000 000", "10 000 000", "100 000 000", "1 000 000 000", "1 2 3 4 5 6 7", "10 20 30 40 50 60", "2001 2002 2003", "12/34/56/78",
    ),
}


def _luhn(match: Column) -> Column:
    """Whether the digits pass the checksum of card numbers."""
    digits = F.transform(F.split(F.reverse(F.regexp_replace(match, "[^0-9]", "")), ""), lambda d: d.cast("int"))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def strict_spans(text: Column) -> Column:
    """Addresses and numbers of strict form; matches that fail their kind's test are dropped."""
    parts = lambda s: F.split(s["match"], r"\.")
    small = lambda s: F.forall(parts(s), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.right(p, F.lit(3)).cast("int") <= 255))
    return F.concat(
        find_spans(text, "email", EMAIL, sign="@"),
        F.filter(find_spans(text, "ip", IP, sign=r"[0-9]\.[0-9]"), small),
        F.filter(find_spans(text, "card", CARD, sign="[0-9]"), lambda s: n_digits(s["match"]).between(12, 19) & _luhn(s["match"])),
        F.filter(find_spans(text, "phone", PHONE, sign=r"\+[0-9]"), lambda s: n_digits(s["match"]).between(9, 15)),
    )


def _features(span: Column) -> Column:
    """Numbers that describe a candidate, without what sets strict forms apart."""
    is_address = span["kind"] == "address"
    # Without the country code, and the 0 that may stand in its place.
    number = F.regexp_replace(span["match"], r"^\(?(?:\+|00)(?:[0-9]{1,3}(?![0-9]))?[^0-9]*|^\(", "")
    number = F.regexp_replace(number, "^0", "")
    groups = F.filter(F.split(number, "[^0-9]+"), lambda g: g != "")
    address = F.regexp_replace(span["match"], r"\((?:at|AT)\)", "@")
    values = {
        "address": is_address,
        "host": is_address & address.rlike(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}(?![A-Za-z0-9])"),
        "name": is_address & address.rlike("^[A-Za-z][A-Za-z0-9._%+-]*@"),
        "digits": F.when(~is_address, n_digits(number)),
        "groups": F.when(~is_address, F.size(groups)),
        "first_group": F.when(~is_address, F.length(F.get(groups, F.lit(0)))),
        "last_group": F.when(~is_address, F.length(F.element_at(groups, -1))),
        "dots": ~is_address & number.contains("."),
        "slashes": ~is_address & number.contains("/"),
    }
    return F.struct(*[F.coalesce(values[name].cast("double"), F.lit(0.0)).alias(name) for name in FEATURES])


def _answer(span: Column) -> Column:
    """Whether a candidate is personal data, as far as its strict form or the word before it tells; else null."""
    match, confirmed = span["match"], span["confirmed"]
    named = span["before"].rlike(PERSONAL_WORD) & n_digits(match).between(7, 15)
    number = (
        F.when(confirmed, F.when(match.rlike(r"^\(?\+"), True))
        .when(_only_strict(span), None)
        .when(named, True)
        .when(span["before"].rlike(OTHER_WORD) | match.rlike(OTHER_NUMBER) | (n_digits(match) < 7), False)
    )
    return F.when(span["kind"] == "address", F.when(match.contains("@"), confirmed)).otherwise(number)


def _only_strict(span: Column) -> Column:
    """Whether the strict forms alone decide: addresses with @, IP addresses, and numbers as long as a card's."""
    long = (n_digits(span["match"]) >= 13) & ~span["match"].rlike("^00")
    return F.when(span["kind"] == "address", span["match"].contains("@")).otherwise(long | span["match"].rlike(r"^[0-9]+(?:\.[0-9]+){3}$"))


def _confirmed(proposed: Column, strict: Column) -> Column:
    """The proposed spans, each with whether a strict one overlaps it, in two passes over both by start.

    Of the strict spans that start before a proposed one or with it, the furthest
    end decides; of those that start later, the first start does.
    """
    event = "struct<start:int,later:int,end:int,kind:string,match:string,before:string,after:string,confirmed:boolean>"

    def marked(s: Column, later: Column, confirmed: Column) -> Column:
        return F.struct(
            s["start"].alias("start"), later.alias("later"), s["end"].alias("end"),
            *[s[name].alias(name) for name in ("kind", "match", "before", "after")], confirmed.alias("confirmed"),
        )

    def from_left(furthest: Column, s: Column) -> tuple[Column, Column]:
        return F.when(s["later"] == 0, F.greatest(furthest, s["end"])).otherwise(furthest), marked(s, s["later"], furthest > s["start"])

    def from_right(first: Column, s: Column) -> tuple[Column, Column]:
        return F.when(s["later"] == 0, s["start"]).otherwise(first), marked(s, s["later"], s["confirmed"] | (first < s["end"]))

    both = F.array_sort(
        F.concat(
            F.transform(strict, lambda s: marked(s, F.lit(0), F.lit(True))),
            F.transform(proposed, lambda s: marked(s, F.lit(1), F.lit(False))),
        )
    )
    seen = scan(both, F.lit(0), event, from_left)
    return F.filter(scan(F.reverse(seen), F.lit(2**31 - 1), event, from_right), lambda s: s["later"] == 1)


def candidates(docs: DataFrame) -> DataFrame:
    """Add `strict`, and `wide`: the proposed spans with features, the known answer or null, and whether the trees may add them."""
    found = evaluate_once(
        docs,
        strict=strict_spans(F.col("text")),
        proposed=F.concat(
            find_spans(F.col("text"), "address", ADDRESS_LIKE, CONTEXT_CHARS, sign=r"@|\((?:at|AT)\)"),
            find_spans(F.col("text"), "number", NUMBER_LIKE, CONTEXT_CHARS, sign="[0-9]"),
        ),
    )
    wide = F.transform(
        _confirmed(F.col("proposed"), F.col("strict")),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            s["kind"].alias("kind"),
            _answer(s).alias("answer"),
            (~s["confirmed"] & ~_only_strict(s) & F.coalesce(_answer(s), F.lit(True))).alias("open"),
            _features(s).alias("features"),
        ),
    )
    short = F.transform("strict", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return evaluate_once(found, wide=wide).withColumn("strict", short).drop("proposed")


def _tree(lines: list[str], features: Column) -> Column:
    """The SQL expression of a tree from its printed form: nested If, Else and Predict lines."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return F.lit(float(line.split(":")[1]))
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _tree(lines, features)
    lines.pop(0)
    return F.when(features[FEATURES[int(feature)]] <= float(limit), below).otherwise(_tree(lines, features))


def score(model: GBTClassificationModel, features: Column) -> Column:
    """The weighted sum of the trees' predictions; above 0 they speak for personal data."""
    total = F.lit(0.0)
    for tree, weight in zip(model.trees, model.treeWeights, strict=True):
        total = total + weight * _tree(tree.toDebugString.splitlines()[1:], features)
    return total


def _other_examples(wide: DataFrame) -> DataFrame:
    """The features of OTHER_EXAMPLES."""
    spans = [F.struct(F.lit(kind).alias("kind"), F.lit(match).alias("match")) for kind, matches in OTHER_EXAMPLES.items() for match in matches]
    return wide.sparkSession.range(1).select(F.explode(F.array(*spans)).alias("span")).select(_features(F.col("span")).alias("features"))


def train(wide: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Trees and the calibrated least score, from the columns answer, features and held_out.

    Equal candidates are one row with their number as its weight. None if no
    candidate is known to be personal: there is nothing to learn.
    """
    known = wide.where("answer is not null").groupBy("features", "answer", "held_out").agg(F.count("*").alias("n"))
    others = _other_examples(wide).select("features", F.lit(False).alias("answer"), F.explode(F.array(F.lit(False), F.lit(True))).alias("held_out"), F.lit(1).alias("n"))
    rows = written(
        known.unionByName(others).select(F.col("answer").cast("double").alias("label"), "features.*", "held_out", F.col("n").cast("double").alias("n")),
        "training-candidates",
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
    learn = vectors.transform(rows.where("not held_out")).coalesce(4)
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="n", maxIter=10, maxDepth=3, seed=1).fit(learn)
    scored = rows.where("held_out").select("label", "n", F.round(score(model, F.struct(*FEATURES)), 2).alias("score"))
    least = float("inf")
    # Each score must hold by itself: many sure candidates above don't make up for doubtful ones.
    for r in scored.groupBy("score").agg((F.sum(F.col("label") * F.col("n")) / F.sum("n")).alias("right")).orderBy(F.desc("score")).collect():
        if r["right"] < MIN_PRECISION:
            break
        least = r["score"]
    return model, least


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `found`, an array of (start, end, kind), to doc_id and text, in order and for whole texts.

    The strict kinds come with all their spans. Candidates that the trees select
    and that overlap none of those have the kind `address` or `number`. A null
    text has none. Repeated rows give a row each; other columns are kept.
    """
    judged = written(candidates(docs.withColumn("text", F.coalesce("text", F.lit("")))), "judged-candidates")
    each = judged.select(F.xxhash64("text").alias("text_hash"), F.inline("wide"))
    learned = train(each.select("answer", "features", (F.pmod(F.xxhash64("text_hash", "start"), F.lit(5)) == 0).alias("held_out")))
    more = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    if learned:
        model, least = learned
        taken = F.filter("wide", lambda s: s["open"] & (F.round(score(model, s["features"]), 2) >= least))
        more = F.transform(taken, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return judged.withColumn("found", in_order(F.concat("strict", more), (*KINDS, "address", "number"))).drop("strict", "wide")


def summarise(found: DataFrame) -> DataFrame:
    """Counts and lists of the spans: doc_id, n_<kind>, base_sha256 (of the strict kinds) and spans."""
    strict = F.filter("found", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id",
        *[count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def redact(found: DataFrame) -> DataFrame:
    """Put <kind> in place of every span of the column text; overlapping spans become one."""

    def add(at: Column, s: Column) -> tuple[Column, Column]:
        kept = F.substring(F.col("text"), at + 1, F.greatest(s["start"] - at, F.lit(0)))
        mark = F.when(s["start"] >= at, F.concat(kept, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")
        return F.greatest(at, s["end"]), mark

    parts = scan(F.col("found"), F.lit(0), "string", add)
    rest = F.substring(F.col("text"), F.array_max(F.col("found.end")) + 1, F.length("text"))
    clean = F.concat(F.array_join(parts, ""), rest)
    return found.withColumn("text", F.when(F.size("found") > 0, clean).otherwise(F.col("text"))).drop("found")
